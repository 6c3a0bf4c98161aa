"""Aggregate finishing positions over all scenarios without shuffling a row per team and scenario.

A whole season is ranked in the partition that sampled it. In a split season, a team has one row per *ending*:
its final totals, with the list of scenarios that produce them. An idle team (no remaining fixtures) has a single
row covering all scenarios. The endings are range-partitioned by table order, with the range ID in ``stretch``.
A team's position is then the number of teams in higher ranges, one count per scenario, plus its rank in its range.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.forecast import merit
from touchline.forecast.scenarios import FinalTables
from touchline.functions.expressions import exprs, comma_separated
from touchline.operators.groups import Batches
from touchline.operators.standings import SEASON_TEAM_KEYS, TABLE_CRITERIA
from touchline.sources.partitions import get_task_slots
from touchline.sources.ranges import KeyRanges
from touchline.sources.scratch import materialize_with_metrics

TOP_PLACES = 4
BOTTOM_PLACES = 3

# Up to this many idle teams per season are cheaper to rank with the active teams than to merge in afterwards.
IDLE_TEAMS_THRESHOLD = 32

# Target total number of scenario IDs across the endings of one range.
STRETCH_LOAD = 4_000_000
_RANGES_PER_TASK = 8

_COUNT_COLUMNS = ("top", "bottom", "places")
_COUNTS_SCHEMA = comma_separated(
    f"{name} BIGINT" for name in (*SEASON_TEAM_KEYS, *_COUNT_COLUMNS)
)


def count_finishing_positions(
    tables: FinalTables, idle_teams: DataFrame, scenarios: int
) -> DataFrame:
    """Count each team's ``top`` and ``bottom`` finishes, and sum its finishing positions as ``places``.

    ``idle_teams`` are the teams excluded from ``tables``. Their seasons must be split.
    """
    counts = _count_positions_by_table(tables.whole_merits(), scenarios)
    # Estimate range boundaries from the first few scenarios. Bitwise NOT ranks the lowest team ID highest.
    sample_size = min(scenarios, merit.BLOCK_SIZE)
    precedence = "~team_id AS precedence"
    idle_teams = idle_teams.select(*SEASON_TEAM_KEYS, *TABLE_CRITERIA)
    sample = (
        tables.split_rows(sample_size)
        .select(*idle_teams.columns)
        .union(idle_teams)
        .selectExpr("*", precedence)
    )
    sort_exprs = (
        f"bigint({name}) AS {name}"
        for name in ("season_id", *TABLE_CRITERIA, "precedence")
    )
    keys, metrics = materialize_with_metrics(
        sample.selectExpr(*sort_exprs), "count(*) AS rows"
    )
    if metrics["rows"]:
        key_ranges = KeyRanges(keys, math.ceil(STRETCH_LOAD / scenarios) * sample_size)
        endings = tables.split_endings().unionByName(
            idle_teams, allowMissingColumns=True
        )
        endings = key_ranges.numbered(
            endings.selectExpr("*", precedence), "stretch", "team_id"
        ).drop("precedence")
        num_partitions = max(
            math.ceil(key_ranges.count / _RANGES_PER_TASK),
            get_task_slots(keys.sparkSession),
        )
        counts = counts.union(
            _count_positions_by_range(
                endings.repartition(num_partitions, "season_id", "stretch"), scenarios
            )
        )
    return counts.groupBy(*SEASON_TEAM_KEYS).agg(
        *exprs(*(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS))
    )


def _count_positions_by_table(merits: DataFrame, scenarios: int) -> DataFrame:
    """Count positions in each partition's final tables. The low bits of a merit identify its team."""

    def count_positions(batches: Batches) -> Batches:
        for blocks, values, ids in merit.iter_block_groups(batches, "season_id"):
            num_teams = int(blocks["precedence"].to_numpy().max())
            tables = values.reshape(-1, num_teams, merit.BLOCK_SIZE).transpose(0, 2, 1)[
                ids[::num_teams] < scenarios
            ]
            worst_first = np.sort(tables) & merit.MAX_TEAMS
            top = np.bincount(
                worst_first[:, -TOP_PLACES:].ravel(), minlength=num_teams + 1
            )
            bottom = np.bincount(
                worst_first[:, :BOTTOM_PLACES].ravel(), minlength=num_teams + 1
            )
            position_sums = np.bincount(
                worst_first.ravel(), np.tile(np.arange(num_teams, 0.0, -1), len(tables))
            )
            team_idx = blocks["precedence"][:num_teams].to_numpy()
            yield from _build_counts_table(
                blocks[:num_teams],
                top[team_idx],
                bottom[team_idx],
                position_sums[team_idx],
            ).to_batches()

    return merits.mapInArrow(count_positions, _COUNTS_SCHEMA)


def _count_positions_by_range(endings: DataFrame, scenarios: int) -> DataFrame:
    """Count positions for each ending. A higher ``stretch`` holds higher-ranked endings."""
    partition_clause = "PARTITION BY season_id, scenario_id"
    range_offsets = counted_endings(endings, scenarios).selectExpr(
        "season_id",
        "stretch",
        "scenario_id",
        f"sum(teams) OVER ({partition_clause} ORDER BY stretch DESC) - teams AS ahead",
        f"sum(teams) OVER ({partition_clause}) AS table_size",
    )
    cogrouped = endings.groupBy("season_id", "stretch").cogroup(
        range_offsets.groupBy("season_id", "stretch")
    )
    return cogrouped.applyInArrow(_count_range_positions, _COUNTS_SCHEMA)


def counted_endings(endings: DataFrame, scenarios: int) -> DataFrame:
    """Count the ``teams`` per season, ``stretch`` and scenario."""

    def count_teams(group: pa.Table) -> pa.Table:
        id_lists = group["scenario_ids"].combine_chunks()
        team_counts = (
            np.bincount(id_lists.flatten().to_numpy(), minlength=scenarios)
            + id_lists.null_count
        )
        keys = group.select(["season_id", "stretch"]).take(np.zeros(scenarios, int))
        return keys.append_column(
            "scenario_id", pa.array(np.arange(scenarios))
        ).append_column("teams", pa.array(team_counts))

    schema = "season_id BIGINT, stretch INT, scenario_id BIGINT, teams BIGINT"
    return endings.groupBy("season_id", "stretch").applyInArrow(count_teams, schema)


def _count_range_positions(endings: pa.Table, others: pa.Table) -> pa.Table:
    endings = endings.sort_by(
        [*((name, "descending") for name in TABLE_CRITERIA), ("team_id", "ascending")]
    )
    teams_ahead = others.sort_by("scenario_id")["ahead"].to_numpy()
    bottom_cutoff = others["table_size"][0].as_py() - BOTTOM_PLACES
    id_lists = endings["scenario_ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    cum_lengths = np.cumsum(lengths)
    cum_idle = np.cumsum(lengths == 0)

    # A stable sort by scenario preserves table order within each scenario.
    ending_idx = np.repeat(np.arange(len(endings)), lengths)[
        np.argsort(ids, kind="stable")
    ]
    num_active = np.bincount(ids, minlength=len(teams_ahead))
    positions = (
        np.arange(1, len(ids) + 1)
        + np.repeat(teams_ahead - np.cumsum(num_active) + num_active, num_active)
        + cum_idle[ending_idx]
    )
    top = np.bincount(ending_idx[positions <= TOP_PLACES], minlength=len(endings))
    bottom = np.bincount(ending_idx[positions > bottom_cutoff], minlength=len(endings))
    position_sums = np.bincount(ending_idx, positions, len(endings))

    idle_idx = np.flatnonzero(lengths == 0)
    position_sums[idle_idx] = (
        teams_ahead.sum()
        + cum_lengths[idle_idx]
        + len(teams_ahead) * cum_idle[idle_idx]
    )
    # Any other idle team has too many idle teams above and below it to finish in the top or bottom places.
    for row in {*idle_idx[:TOP_PLACES], *idle_idx[-BOTTOM_PLACES:]}:
        positions = (
            teams_ahead
            + np.bincount(ids[: cum_lengths[row]], minlength=len(teams_ahead))
            + cum_idle[row]
        )
        top[row], bottom[row] = np.sum(positions <= TOP_PLACES), np.sum(
            positions > bottom_cutoff
        )
    return _build_counts_table(endings, top, bottom, position_sums)


def _build_counts_table(
    teams: pa.Table | pa.RecordBatch, *counts: np.ndarray
) -> pa.Table:
    columns = [
        *(teams[name] for name in SEASON_TEAM_KEYS),
        *(values.astype(np.int64) for values in counts),
    ]
    return pa.table(columns, names=[*SEASON_TEAM_KEYS, *_COUNT_COLUMNS])
