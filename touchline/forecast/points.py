"""Compute final points analytically from match predictions, without sampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs
from touchline.functions.numbers import to_thousandths
from touchline.operators.skew import semi_join_skewed, with_position
from touchline.operators.standings import SEASON_TEAM_KEYS
from touchline.sources.partitions import repartition_by_key
from touchline.sources.scratch import materialize

MIN_REPORTED_PROBABILITY = 1e-6

# Tail probabilities below this are smaller than the rounding error of the others, so they are trimmed.
_NEGLIGIBLE_PROBABILITY = 1e-20


def project_standings(standings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add each team's expected points and re-rank the standings of the seasons that have predictions."""
    expected_points = materialize(
        predictions.withColumn(
            "gain", to_thousandths("3 * win_probability + draw_probability")
        )
        .groupBy(*SEASON_TEAM_KEYS)
        .agg(*exprs("count(*) AS predicted_matches", "sum(gain) AS gain"))
    )
    teams = standings.filter("team_id IS NOT NULL").select(
        *SEASON_TEAM_KEYS, "total_points", "current_position"
    )
    teams_to_project = semi_join_skewed(teams, expected_points, "season_id")
    projected = teams_to_project.join(
        expected_points, list(SEASON_TEAM_KEYS), "left"
    ).selectExpr(
        *teams.columns,
        "coalesce(predicted_matches, 0) AS predicted_matches",
        "1000 * coalesce(total_points, 0) + coalesce(gain, 0) AS thousandths",
    )
    ranked = with_position(
        projected,
        "projected_position",
        ["season_id"],
        ["thousandths"],
        "current_position",
    )
    return ranked.selectExpr(
        *teams.columns,
        "predicted_matches",
        "thousandths / 1000 AS projected_points",
        "projected_position",
    )


def compute_final_points_distribution(
    standings: DataFrame, predictions: DataFrame, fan_in: int = 1024
) -> DataFrame:
    """Compute each predicted team's probability of finishing on exactly, and on at least, each points total.

    A team's distribution is the convolution of its per-fixture distributions. These are combined about
    ``fan_in`` at a time, in as many passes as the team with the most fixtures needs.
    """
    mass = "(win_probability + draw_probability + loss_probability)"
    distributions = materialize(
        predictions.selectExpr(
            *SEASON_TEAM_KEYS,
            "xxhash64(fixture_id) AS slot",
            "0L AS lowest",
            f"""IF({mass} = 0, array(1D),
                   array(loss_probability / {mass}, draw_probability / {mass}, 0D, win_probability / {mass})
                ) AS chances""",
        )
    )
    num_slots = (
        distributions.groupBy(*SEASON_TEAM_KEYS)
        .count()
        .selectExpr("coalesce(max(count), 1)")
        .first()[0]
    )
    while True:
        num_slots = -(-num_slots // fan_in)
        distributions = _convolve(
            distributions.selectExpr(
                *SEASON_TEAM_KEYS,
                f"pmod(slot, {num_slots}) AS slot",
                "lowest",
                "chances",
            )
        )
        if num_slots == 1:
            break
    return (
        distributions.join(
            standings.select(*SEASON_TEAM_KEYS, "total_points"),
            list(SEASON_TEAM_KEYS),
            "left",
        )
        .selectExpr("*", "posexplode(chances) AS (above_lowest, probability)")
        .filter(f"probability > {MIN_REPORTED_PROBABILITY}")
        .selectExpr(
            *SEASON_TEAM_KEYS,
            "coalesce(total_points, 0) + lowest + above_lowest AS final_points",
            "probability",
            "least(tails[above_lowest], 1D) AS at_least_probability",
        )
    )


def _convolve(distributions: DataFrame) -> DataFrame:
    """Convolve the distributions of each team and slot.

    ``chances`` is the probability mass function (PMF) starting at ``lowest``; ``tails`` holds its tail probabilities.
    """
    keys = [*SEASON_TEAM_KEYS, "slot"]

    def convolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, min_points, pmfs in _convolve_groups(batch["parts"]):
                columns = [
                    *batch.select(keys).take(row_idx).columns,
                    *_trim_distributions(min_points, pmfs),
                ]
                yield pa.record_batch(
                    columns, names=[*keys, "lowest", "chances", "tails"]
                )

    collect_sorted = exprs("sort_array(collect_list(struct(lowest, chances))) AS parts")
    grouped = (
        repartition_by_key(distributions, *keys).groupBy(*keys).agg(*collect_sorted)
    )
    return grouped.mapInArrow(
        convolve_batches,
        f"{distributions.schema.toNullable().toDDL()}, tails ARRAY<DOUBLE>",
    )


def _convolve_groups(
    groups: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Convolve all groups in lockstep, yielding row indices, minimum points and PMFs as groups complete."""
    distributions = groups.flatten()
    counts = groups.value_lengths().to_numpy()
    offsets = np.cumsum(counts) - counts
    row_idx = np.arange(len(groups))
    min_points = np.zeros(len(groups), np.int64)
    pmfs = np.ones((len(groups), 1))
    for step in range(counts.max(initial=0)):
        current = distributions.take(offsets[row_idx] + step)
        min_points = min_points + current.field("lowest").to_numpy()
        pmfs = _convolve_arrays(pmfs, current.field("chances"))
        done = counts[row_idx] == step + 1
        if done.any():
            yield row_idx[done], min_points[done], pmfs[done]
            row_idx = row_idx[~done]
            min_points = min_points[~done]
            pmfs = pmfs[~done]


def _convolve_arrays(pmfs: np.ndarray, kernels: pa.ListArray) -> np.ndarray:
    lengths = kernels.value_lengths().to_numpy()
    padded_kernels = np.zeros((len(kernels), lengths.max()))
    padded_kernels[np.arange(lengths.max()) < lengths[:, None]] = (
        kernels.flatten().to_numpy()
    )
    result = np.zeros((len(pmfs), pmfs.shape[1] + padded_kernels.shape[1] - 1))
    for shift, weights in enumerate(padded_kernels.T):
        result[:, shift : shift + pmfs.shape[1]] += weights[:, None] * pmfs
    return result


def _trim_distributions(min_points: np.ndarray, pmfs: np.ndarray) -> list[pa.Array]:
    """Return each row's minimum points, PMF and tail probabilities, with negligible values trimmed from both ends."""
    is_significant = pmfs > _NEGLIGIBLE_PROBABILITY
    keep_mask = (is_significant.cumsum(axis=1) > 0) & (
        _tail_probabilities(is_significant) > 0
    )
    offsets = np.append(0, keep_mask.sum(axis=1).cumsum()).astype(np.int32)
    trimmed = [
        pa.ListArray.from_arrays(offsets, values[keep_mask])
        for values in (pmfs, _tail_probabilities(pmfs))
    ]
    return [pa.array(min_points + is_significant.argmax(axis=1)), *trimmed]


def _tail_probabilities(values: np.ndarray) -> np.ndarray:
    return values[:, ::-1].cumsum(axis=1)[:, ::-1]
