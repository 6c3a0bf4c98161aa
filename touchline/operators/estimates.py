"""Approximate statistics computed from bounded-size sketches and histograms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions.dates import utc_date
from touchline.functions.expressions import exprs
from touchline.operators.groups import Batches, iter_groups
from touchline.operators.staging import finished_matches, to_match_sides
from touchline.operators.standings import SEASON_TEAM_KEYS
from touchline.sources.partitions import repartition_by_key

# 2**15 HyperLogLog registers take 32 KB and give a standard error of about 0.6%.
SKETCH_BITS = 15

# A quantile's rank error is at most 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2_000

INTERVAL_LEVELS = (0.05, 0.95)

# With this many resamples, a bound is five percentage points off its quantile level for about one team in a billion.
BOOTSTRAP_RESAMPLES = 1_200


def build_monthly_team_sketches(matches: DataFrame) -> DataFrame:
    """Aggregate finished staged matches by UTC month into a match count and a mergeable HLL sketch of team ids."""
    finished = (
        finished_matches(matches)
        .filter("match_date IS NOT NULL")
        .withColumn("played_on", utc_date("match_date"))
    )
    return (
        to_match_sides(finished)
        .groupBy(*exprs("trunc(played_on, 'month') AS month"))
        .agg(
            *exprs(
                "count_if(is_home) AS match_rows",
                f"hll_sketch_agg(team_id, {SKETCH_BITS}) AS teams",
            )
        )
    )


def active_teams(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into match counts and approximate distinct teams per month, per year and overall."""
    periods = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')) AS period"
    return (
        sketches.selectExpr("*", periods)
        .groupBy("period")
        .agg(
            *exprs(
                "sum(match_rows) AS match_rows",
                "hll_sketch_estimate(hll_union_agg(teams)) AS active_teams",
            )
        )
    )


def feed_delay_quantiles(updates: DataFrame) -> DataFrame:
    """Estimate quantiles of the update-to-arrival latency in seconds, per competition and overall (null id)."""
    delays = updates.selectExpr(
        "update_id",
        "competition.id AS competition_id",
        "(unix_micros(received_at) - unix_micros(lastupdated)) / 1000000 AS delay",
    )
    quantiles = (
        f"percentile_approx(delay, array(0.5D, 0.9D, 0.99D), {QUANTILE_ACCURACY})"
    )
    return (
        delays.dropna()
        .distinct()
        .rollup("competition_id")
        .agg(
            *exprs(
                "count(*) AS updates",
                "max(delay) AS max_delay",
                f"{quantiles} AS quantiles",
            )
        )
        .selectExpr(
            "*",
            "quantiles[0] AS delay_p50",
            "quantiles[1] AS delay_p90",
            "quantiles[2] AS delay_p99",
        )
        .drop("quantiles")
    )


def goal_average_intervals(results: DataFrame, seed: int) -> DataFrame:
    """Compute each team's mean goals per season, with a 90% bootstrap confidence interval.

    Resampling needs only a histogram of the team's goals scored, not its individual matches.
    """
    frequencies = (
        to_match_sides(results).groupBy(*SEASON_TEAM_KEYS, "goals_scored").count()
    )
    team_stats = (
        repartition_by_key(frequencies, *SEASON_TEAM_KEYS)
        .groupBy(*SEASON_TEAM_KEYS)
        .agg(
            *exprs(
                "sum(count) AS matches_played",
                "sum(double(goals_scored) * count) / sum(count) AS mean_goals",
                "sort_array(collect_list(array(goals_scored, count))) AS histogram",
            )
        )
    )

    def add_bounds(batches: Batches) -> Batches:
        for batch in batches:
            for group in iter_groups(batch, ["matches_played"]):
                lower, upper = _bootstrap_bounds(
                    group["histogram"], group["matches_played"][0].as_py(), seed
                )
                means = group.drop_columns("histogram")
                yield means.append_column("lower_bound", lower).append_column(
                    "upper_bound", upper
                )

    schema = (
        team_stats.drop("histogram")
        .schema.add("lower_bound", "double")
        .add("upper_bound", "double")
    )
    return team_stats.sortWithinPartitions("matches_played").mapInArrow(
        add_bounds, schema
    )


def _bootstrap_bounds(
    histograms: pa.ListArray, num_matches: int, seed: int
) -> np.ndarray:
    """Return quantiles of the resampled means, indexed by [level, team], for teams with the same number of matches.

    A team's sorted goal counts form a step function. A resample's total is the sum of each increment times the
    number of draws at or after its position, so one set of draws can be reused for all teams.
    """
    goals, counts = histograms.flatten().flatten().to_numpy().reshape(-1, 2).T
    team_idx, bin_starts = np.divmod(np.cumsum(counts) - counts, num_matches)
    positions, column_idx = np.unique(bin_starts, return_inverse=True)
    increments = np.zeros((len(histograms), len(positions)))
    increments[team_idx, column_idx] = np.where(
        bin_starts == 0, goals, np.diff(goals, prepend=0)
    )
    cum_counts = np.array(
        list(
            _sample_cumulative_counts(
                positions,
                0,
                num_matches,
                np.full(BOOTSTRAP_RESAMPLES, num_matches),
                seed,
            )
        )
    )
    return (
        np.quantile(
            increments @ (num_matches - cum_counts),
            INTERVAL_LEVELS,
            axis=1,
            method="inverted_cdf",
        )
        / num_matches
    )


def _sample_cumulative_counts(
    positions: np.ndarray, low: int, high: int, draws: np.ndarray, seed: int
) -> Iterator[np.ndarray]:
    """For each sorted position, yield how many of each resample's ``draws`` from ``[low, high)`` fall below it.

    The range is bisected recursively and each split is seeded by its bounds, so the result for one position does
    not depend on which other positions are requested.
    """
    if len(positions) and positions[0] == low:
        yield np.zeros_like(draws)
        positions = positions[1:]
    if len(positions):
        mid = (low + high) // 2
        left_counts = np.random.default_rng([abs(seed), low, high]).binomial(
            draws, (mid - low) / (high - low)
        )
        yield from _sample_cumulative_counts(
            positions[positions < mid], low, mid, left_counts, seed
        )
        for right_counts in _sample_cumulative_counts(
            positions[positions >= mid], mid, high, draws - left_counts, seed
        ):
            yield left_counts + right_counts
