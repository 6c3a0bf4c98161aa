"""Encode a team's standing as one sortable integer, its *merit*, which Spark can sum and compare between teams.

From most to least significant, the bits hold points, goal difference, goals scored and a team ID tiebreaker.
A final table is then a ``sum`` and its champion a ``max_by``, both compiled hash aggregates that need no sort.
The hash lookup costs more than the aggregate update, so each row holds a ``block`` of scenarios, one per *lane*.
Until aggregation, the goals of four lanes are packed into a 64-bit *word* and are compared and added together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.forecast.draws import (
    GOAL_COLUMNS,
    MAX_ALIAS_CELLS,
    MAX_TABULATED_RATE,
    random_bits_sql,
    alias_sample_sql,
)
from touchline.functions.expressions import exprs
from touchline.operators.groups import Batches, iter_groups
from touchline.operators.staging import side_select_exprs

# A larger block would make the generated method too long for the JVM to compile.
_LANE_BITS = 3
BLOCK_SIZE = 1 << _LANE_BITS
_LANES = range(BLOCK_SIZE)

# Bit offset of each lane in a word. A lane's high bit stays clear so that subtraction never borrows from the next.
_LANE_SHIFTS = range(0, 64, 16)
_LANE_HIGH_BIT = 1 << (_LANE_SHIFTS.step - 1)
_LANE_LOW_BITS = sum(1 << shift for shift in _LANE_SHIFTS)
_WORD_INDICES = range(BLOCK_SIZE // len(_LANE_SHIFTS))

# Column prefixes of the increment to each total. Lanes are unsigned, so goal difference is stored with a bias.
_INCREMENT_NAMES = ("points", "lead", "scored")
_GOAL_DIFF_BIAS = _LANE_HIGH_BIT - 1

# Maximum number of fixtures whose summed goals fit in a lane.
MAX_FIXTURES = _LANE_HIGH_BIT // MAX_ALIAS_CELLS


class _BitField(NamedTuple):
    """The bit field of one total in the merit. Values are biased by half the range, and 0 encodes null."""

    total: str
    lowest_bit: int
    half_range: int
    most_per_fixture: int

    def fits(self) -> str:
        upper_bound = f"abs(double({self.total})) + {self.most_per_fixture} * remaining"
        return f"coalesce({upper_bound} < {self.half_range}, remaining = 0)"

    def weighed(self, amount: str) -> str:
        return f"shiftleft(bigint({amount}), {self.lowest_bit})"

    def read(self) -> str:
        bits = f"shiftright(merit, {self.lowest_bit}) & {2 * self.half_range - 1}"
        return f"nullif({bits}, 0) - {self.half_range} AS {self.total}"


_BIT_FIELDS = _POINTS, _DIFFERENCE, _GOALS = (
    _BitField("total_points", 48, 1 << 14, 3),
    _BitField("goal_difference", 30, 1 << 17, MAX_ALIAS_CELLS),
    _BitField("goals_scored", 13, 1 << 16, MAX_ALIAS_CELLS),
)

# Maximum number of teams per tile that the bits below the totals can identify.
MAX_TEAMS = (1 << _GOALS.lowest_bit) - 1
_DECODE_TEAM_ID_SQL = f"get(team_ids, int(teams - (merit & {MAX_TEAMS}))) AS team_id"

# True if a team's totals fit their bit fields, or stay null, for every outcome of its remaining fixtures.
IS_PACKABLE = " AND ".join(
    [
        *map(_BitField.fits, _BIT_FIELDS),
        f"coalesce(top_rate, 0) <= {MAX_TABULATED_RATE}",
        f"remaining <= {MAX_FIXTURES}",
    ]
)


def count_blocks(scenarios: int) -> int:
    """Return the number of blocks needed to hold the scenarios."""
    return math.ceil(scenarios / len(_LANES))


def final_merits(sides: DataFrame, *carried: str) -> DataFrame:
    """Compute each team's ``merit_<lane>`` for the blocks in [``start``, ``stop``) from its sides in each ``tile``.

    Each side includes its team's current totals. A team without fixtures has a single side with null rates.
    """
    keys = ["tile", "season_id", "team_id", *carried]
    side_exprs = []
    sum_exprs = []
    goal_diff_exprs = []
    merit_exprs = []
    for word in _WORD_INDICES:
        scored, conceded = (f"{column}_{word}" for column in GOAL_COLUMNS)
        side_exprs += side_select_exprs(
            **{
                scored: (f"home_{word}", f"away_{word}"),
                conceded: (f"away_{word}", f"home_{word}"),
            }
        )
        points = f"{_packed_gte_sql(scored, conceded)} & plays | shiftleft(~{_packed_gte_sql(conceded, scored)} & plays, 1)"
        sum_exprs += [
            f"sum({scored}) AS {scored}",
            f"sum({conceded}) AS {conceded}",
            f"sum({points}) AS points_{word}",
        ]
        goal_diff_exprs.append(
            f"{_packed_goal_diff_sql(scored, conceded)} AS lead_{word}"
        )
        for shift in _LANE_SHIFTS:
            increments = (
                f"shiftright({name}_{word}, {shift}) & {2 * _LANE_HIGH_BIT - 1}"
                for name in _INCREMENT_NAMES
            )
            merit_exprs.append(
                f"base + ({' | '.join(map(_BitField.weighed, _BIT_FIELDS, increments))}) AS merit_{len(merit_exprs)}"
            )
    # Unlike inline, explode lets adaptive query execution prune the whole plan when there are no sides.
    sampled = _drawn_words(_get_tile_fixtures(sides, *carried)).selectExpr(
        "*", "explode(teams) AS team"
    )
    team_goals = sampled.selectExpr("*", "team.*").selectExpr("*", *side_exprs)
    totals = team_goals.groupBy("block", *keys, "base").agg(*exprs(*sum_exprs))
    return totals.selectExpr("*", *goal_diff_exprs).selectExpr(
        "block", *keys, *merit_exprs
    )


def _get_tile_fixtures(sides: DataFrame, *carried: str) -> DataFrame:
    """Return one row per tile and fixture, so it is sampled only once, listing its ``teams`` that are in the tile."""
    precedence = "dense_rank() OVER (PARTITION BY tile, season_id ORDER BY team_id DESC NULLS FIRST)"
    totals = " + ".join(
        field.weighed(f"coalesce({field.total} + {field.half_range}, 0)")
        for field in _BIT_FIELDS
    )
    base = (
        f"{totals} + {precedence} - {_DIFFERENCE.weighed(str(_GOAL_DIFF_BIAS))} AS base"
    )
    sampling_exprs = (
        f"coalesce(IF(is_home, {if_home}_{name}, {if_away}_{name}), {default}) AS {venue}_{name}"
        for venue, (if_home, if_away) in (
            ("home", GOAL_COLUMNS),
            ("away", GOAL_COLUMNS[::-1]),
        )
        for name, default in (("stream", "0L"), ("mask", "0L"), ("table", "array(0L)"))
    )
    plays_mask = f"IF(scored_rate IS NULL, 0L, {_LANE_LOW_BITS}L) AS plays"
    fixture_keys = exprs(
        "tile", "season_id", *carried, "start", "stop", plays_mask, *sampling_exprs
    )
    teams = "collect_list(struct(team_id, base, is_home IS TRUE AS is_home)) AS teams"
    return sides.selectExpr("*", base).groupBy(*fixture_keys).agg(*exprs(teams))


def _drawn_words(fixtures: DataFrame) -> DataFrame:
    """Return one row per fixture and ``block``, with sampled goals packed into ``home_<word>`` and ``away_<word>``."""
    random_exprs, word_exprs = [], []
    for venue in ("home", "away"):
        random_exprs += [
            f"{random_bits_sql(venue, f'shiftleft(block, {_LANE_BITS}) | {lane}')} AS {venue}_luck_{lane}"
            for lane in _LANES
        ]
        goals = (alias_sample_sql(venue, f"{venue}_luck_{lane}") for lane in _LANES)
        for word, lanes in enumerate(batched(goals, len(_LANE_SHIFTS))):
            shifted = (
                f"shiftleft({lane}, {shift})"
                for lane, shift in zip(lanes, _LANE_SHIFTS, strict=True)
            )
            word_exprs.append(f"{' | '.join(shifted)} AS {venue}_{word}")
    blocks = fixtures.selectExpr("*", "explode(sequence(start, stop - 1)) AS block")
    return blocks.selectExpr("*", *random_exprs).selectExpr("*", *word_exprs)


def _packed_gte_sql(goals: str, other_goals: str) -> str:
    """Return SQL for a word in which each lane's low bit is set if ``goals >= other_goals`` in a single fixture."""
    return f"shiftright(({goals} | {MAX_ALIAS_CELLS * _LANE_LOW_BITS}L) - {other_goals}, {MAX_ALIAS_CELLS.bit_length() - 1})"


def _packed_goal_diff_sql(goals: str, other_goals: str) -> str:
    """Return SQL for ``_GOAL_DIFF_BIAS + goals - other_goals`` in each lane. Flipping the sign bit avoids overflow."""
    return f"({goals} + ({other_goals} ^ {_GOAL_DIFF_BIAS * _LANE_LOW_BITS - 2**63}L)) ^ shiftleft(1L, 63)"


def unpack_standings(merits: DataFrame, scenarios: int) -> DataFrame:
    """Return one row per team and ``scenario_id``, with the totals decoded from its merit."""
    return _with_unpacked_totals(_explode_scenarios(merits, scenarios, "merit"))


def tile_leaders(merits: DataFrame, scenarios: int) -> DataFrame:
    """Like :func:`unpack_standings`, but return only the top team per tile and scenario."""
    leader_aggs = [f"max(merit_{lane}) AS merit_{lane}" for lane in _LANES]
    leader_aggs += [
        f"max_by(team_id, merit_{lane}) AS team_id_{lane}" for lane in _LANES
    ]
    return _with_unpacked_totals(
        _explode_scenarios(
            _aggregate_by_tile_block(merits, *leader_aggs),
            scenarios,
            "merit",
            "team_id",
        )
    )


def scenario_id_type(scenarios: int) -> tuple[str, type]:
    """Return the narrowest SQL and NumPy integer types used to store the scenario IDs."""
    return ("SMALLINT", np.int16) if scenarios <= 1 << 15 else ("INT", np.int32)


def group_by_final_totals(merits: DataFrame, scenarios: int) -> DataFrame:
    """Return one row per team and distinct final totals, with the ``scenario_ids`` that produce them."""
    sql_type, numpy_type = scenario_id_type(scenarios)

    def collect_scenario_ids(batches: Batches) -> Batches:
        for blocks, values, ids in iter_block_groups(
            batches, "tile", "season_id", "precedence"
        ):
            values = values[ids < scenarios]
            ids = ids[ids < scenarios]
            order = np.argsort(values)
            starts = np.flatnonzero(np.diff(values[order], prepend=-1))
            id_lists = pa.ListArray.from_arrays(
                np.append(starts, len(ids)), ids[order].astype(numpy_type)
            )
            team_keys = blocks.select(["season_id", "team_id"]).take(
                np.zeros(len(starts), int)
            )
            yield team_keys.append_column(
                "merit", pa.array(values[order[starts]])
            ).append_column("scenario_ids", id_lists)

    schema = f"season_id BIGINT, team_id BIGINT, merit BIGINT, scenario_ids ARRAY<{sql_type}>"
    return _with_unpacked_totals(merits.mapInArrow(collect_scenario_ids, schema)).drop(
        "merit"
    )


def iter_block_groups(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Group a partition of :func:`final_merits` by key.

    Yields each group's rows sorted by block, a matrix of their merits and a matrix of the matching scenario IDs.
    """
    if not (non_empty := [batch for batch in batches if len(batch)]):
        return
    rows = pa.concat_batches(non_empty)
    rows = rows.append_column(
        "precedence", pa.array(rows["merit_0"].to_numpy() & MAX_TEAMS)
    )
    for name in ("season_id", "team_id"):
        rows = rows.set_column(
            rows.schema.get_field_index(name), name, rows[name].cast(pa.int64())
        )
    for blocks in iter_groups(
        rows.sort_by([(key, "ascending") for key in (*keys, "block")]), keys
    ):
        values = np.column_stack(
            [blocks[f"merit_{lane}"].to_numpy() for lane in _LANES]
        )
        yield blocks, values, BLOCK_SIZE * blocks["block"].to_numpy()[
            :, None
        ] + np.arange(BLOCK_SIZE)


def tile_ties(merits: DataFrame, scenarios: int) -> DataFrame:
    """Like :func:`tile_leaders`, plus a ``shared`` flag that is true if the runner-up is tied on points."""
    is_tied = f"shiftright(merit ^ get(ladder, int(teams) - 2), {_POINTS.lowest_bit}) <=> 0 AS shared"
    leaders = _collect_sorted_merits(merits, scenarios).selectExpr(
        "*", "element_at(ladder, -1) AS merit"
    )
    return _with_unpacked_totals(leaders.selectExpr("*", is_tied, _DECODE_TEAM_ID_SQL))


def _collect_sorted_merits(merits: DataFrame, scenarios: int) -> DataFrame:
    """Collect the teams' merits into an ascending ``ladder`` array per tile and scenario."""
    sorted_merits = (
        f"sort_array(collect_list(merit_{lane})) AS ladder_{lane}" for lane in _LANES
    )
    tables = _aggregate_by_tile_block(
        merits,
        *sorted_merits,
        "sort_array(collect_list(team_id)) AS team_ids",
        "count(*) AS teams",
    )
    return _explode_scenarios(tables, scenarios, "ladder")


def _aggregate_by_tile_block(merits: DataFrame, *aggregates: str) -> DataFrame:
    keys = merits.drop("team_id", *(f"merit_{lane}" for lane in _LANES)).columns
    return (
        merits.groupBy(*exprs("tile + block AS tile_order"), *keys)
        .agg(*exprs(*aggregates))
        .drop("tile_order")
    )


def _explode_scenarios(blocks: DataFrame, scenarios: int, *names: str) -> DataFrame:
    first_id = f"shiftleft(block, {_LANE_BITS})"
    lanes = f"explode(sequence(0, int(least({scenarios} - {first_id}, {len(_LANES)})) - 1)) AS lane"
    lane_values = (
        f"CASE lane {' '.join(f'WHEN {n} THEN {name}_{n}' for n in _LANES)} END AS {name}"
        for name in names
    )
    return blocks.selectExpr("*", lanes).selectExpr(
        "*", f"{first_id} | lane AS scenario_id", *lane_values
    )


def _with_unpacked_totals(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *map(_BitField.read, _BIT_FIELDS))
