"""Simulate season outcomes as DataFrame rows, aggregated in the partition that sampled them.

A row per scenario is 10,000 times the input, so the input is repartitioned *before* it is exploded. A tile is a
bounded subset of a season's teams, each with all its fixtures, for a range of scenarios. Grouping by tile needs no
further shuffle, so a single-part season never shuffles scenario rows, and a larger one merges its tiles' leaders.
A team with over 128 fixtures left, or with null or out-of-range values, is salted instead and summed row by row.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from touchline.forecast import merit
from touchline.forecast.draws import (
    GoalAliasTables,
    build_fixture_sides,
    simulate_sides,
)
from touchline.functions.expressions import exprs, comma_separated
from touchline.operators.skew import attach
from touchline.operators.standings import SEASON_TEAM_KEYS, TABLE_CRITERIA
from touchline.sources.partitions import repartition_by_key, get_task_slots
from touchline.sources.scratch import materialize, materialize_with_metrics

SCENARIO_KEYS = ("season_id", "scenario_id")

# Load is measured in fixture sides. A team's totals row costs about as much as this many sides.
_TEAM_LOAD = 4

# Upper bound on the mean load of a season's parts. Leaves headroom for a part to get twice its share of the teams.
MAX_PARTITION_LOAD = merit.MAX_TEAMS * _TEAM_LOAD // 2

# Target work (load times scenarios) per task, and the approximate maximum per tile.
TASK_LOAD = 4_000_000

_TableReader = Callable[[DataFrame, int], DataFrame]
_MergeFunction = Callable[[DataFrame], DataFrame]


def sample_scenario_scores(fixtures: DataFrame, scenarios: int, seed: int) -> DataFrame:
    """Sample one score per rated fixture and zero-based ``scenario_id``. Goals that overflow 64 bits are null."""
    fixtures = materialize(fixtures)
    home_sides = build_fixture_sides(fixtures, seed).filter("is_home")
    partitioned = GoalAliasTables(fixtures).dealt(
        home_sides, lambda sides: repartition_by_key(sides, "scored_stream")
    )
    return simulate_sides(partitioned, 0, scenarios).selectExpr(
        "season_id",
        "fixture_id",
        "team_id AS home_team_id",
        "opponent_team_id AS away_team_id",
        "scenario_id",
        "try_cast(scored AS BIGINT) AS home_goals",
        "try_cast(conceded AS BIGINT) AS away_goals",
    )


class FinalTables:
    """Each team's final totals in every scenario.

    ``teams`` are standings rows with the count of ``remaining`` fixture sides and their maximum rate, ``top_rate``.
    Extra season-level columns are passed through, and opponents need not be in ``teams``. A team without
    fixtures keeps its totals. A null total stays null, and a total or increment that overflows 64 bits gives null.

    A season is *whole* if each of its tiles holds all its teams. It is *split* if it is large, has a salted team
    or matches the ``split_if`` predicate.
    """

    def __init__(
        self,
        teams: DataFrame,
        fixtures: DataFrame,
        scenarios: int,
        seed: int,
        part_load: int = MAX_PARTITION_LOAD,
        split_if: str = "false",
    ):
        self._scenarios = scenarios
        self._goal_tables = GoalAliasTables(fixtures)
        self._carried = teams.drop(
            *SEASON_TEAM_KEYS, *TABLE_CRITERIA, "remaining", "top_rate"
        ).columns
        teams = teams.selectExpr("*", f"NOT ({merit.IS_PACKABLE}) AS is_salted")
        season_stats = teams.groupBy("season_id").agg(
            *exprs(
                f"sum(remaining + {_TEAM_LOAD}) AS load", "max(is_salted) AS has_salted"
            )
        )
        sides = attach(
            build_fixture_sides(fixtures, seed), teams, SEASON_TEAM_KEYS, "inner"
        )
        sides = sides.unionByName(
            teams.filter("remaining = 0"), allowMissingColumns=True
        )
        sides = attach(sides, season_stats, ["season_id"]).selectExpr(
            "*",
            f"ceil(load / {min(part_load, MAX_PARTITION_LOAD)}) AS parts",
            f"IF(is_salted, 'salted', IF(has_salted OR parts > 1 OR ({split_if}), 'split', 'whole')) AS kind",
        )
        side_load = f"1 + {_TEAM_LOAD} / greatest(remaining, 1)"
        load_metrics = (
            f"sum(IF(kind = '{kind}', {side_load}, 0)) AS {kind}"
            for kind in ("whole", "split", "salted")
        )
        self._sides, self._loads = materialize_with_metrics(sides, *load_metrics)

    def rows(self) -> DataFrame:
        """Return one row per season, ``scenario_id`` and team."""
        return self._team_rows("whole", "split")

    def whole_merits(self) -> DataFrame:
        """Return the :func:`merit.final_merits` of the whole seasons. Each final table is in a single partition."""
        return merit.final_merits(
            self._dealt("whole", "team_id", merit.count_blocks(self._scenarios))
        )

    def split_endings(self) -> DataFrame:
        """Return the ``scenario_ids`` for each team and distinct final totals in the split seasons."""
        endings = merit.group_by_final_totals(
            self._team_merits("split"), self._scenarios
        )
        if not self._loads["salted"]:
            return endings
        ids = f"collect_list(CAST(scenario_id AS {merit.scenario_id_type(self._scenarios)[0]})) AS scenario_ids"
        return endings.unionByName(
            self._salted().groupBy(*SEASON_TEAM_KEYS, *TABLE_CRITERIA).agg(*exprs(ids))
        )

    def split_rows(self, scenarios: int) -> DataFrame:
        """Return the :meth:`rows` of the split seasons, sampling only the first ``scenarios`` scenarios."""
        limited = copy.copy(self)
        limited._scenarios = scenarios
        return limited._team_rows("split")

    def champions(self) -> DataFrame:
        """Return the top row of each final table. If a tile holds the whole table, its leader is the champion."""
        return self._combined(
            merit.tile_leaders, merit.tile_leaders, scenario_champions
        )

    def top_points(self) -> DataFrame:
        """Return :meth:`champions` with a ``shared`` flag that is true if another team is tied on points."""
        return self._combined(
            merit.tile_ties, merit.tile_ties, _resolve_champions_and_ties, "shared"
        )

    def _combined(
        self,
        read_whole: _TableReader,
        read_split: _TableReader,
        merge: _MergeFunction,
        *extra_columns: str,
    ) -> DataFrame:
        """Union the results of the whole seasons with the merged partial results of the split seasons."""
        columns = [
            *SCENARIO_KEYS,
            "team_id",
            *TABLE_CRITERIA,
            *self._carried,
            *extra_columns,
        ]

        def read_tiles(kind: str, reader: _TableReader) -> DataFrame:
            tiles = self._dealt(kind, "team_id", merit.count_blocks(self._scenarios))
            rows = reader(merit.final_merits(tiles, *self._carried), self._scenarios)
            return rows.select(*(name for name in columns if name in rows.columns))

        result = read_tiles("whole", read_whole)
        partials = [read_tiles("split", read_split)] if self._loads["split"] else []
        partials += [self._salted()] if self._loads["salted"] else []
        if partials:
            result = result.unionByName(
                merge(
                    reduce(
                        partial(DataFrame.unionByName, allowMissingColumns=True),
                        partials,
                    )
                )
            )
        return result

    def _team_rows(self, *kinds: str) -> DataFrame:
        """Return the rows for teams of the given kinds, plus those of the salted teams."""
        rows = merit.unpack_standings(self._team_merits(*kinds), self._scenarios)
        rows = rows.select(*SCENARIO_KEYS, "team_id", *TABLE_CRITERIA, *self._carried)
        return rows.unionByName(self._salted()) if self._loads["salted"] else rows

    def _team_merits(self, *kinds: str) -> DataFrame:
        """Compute merits from single-team tiles, which avoids replicating each side every few hundred scenarios."""
        steps = merit.count_blocks(self._scenarios)
        num_ranges = self._ranges(f"(remaining + {_TEAM_LOAD})", steps)
        tiles = self._tiles(
            kinds, "xxhash64(range, season_id, team_id)", num_ranges, steps
        )
        return merit.final_merits(tiles, *self._carried)

    def _salted(self) -> DataFrame:
        tiles = self._dealt("salted", "team_id, scored_stream", self._scenarios)
        increments = dict(
            zip(TABLE_CRITERIA, ("points", "scored - conceded", "scored"), strict=True)
        )
        final_totals = (
            f"try_add(max({name}), try_cast(sum(IF(remaining > 0, {increment}, 0)) AS BIGINT)) AS {name}"
            for name, increment in increments.items()
        )
        return (
            simulate_sides(tiles, "start", "stop")
            .groupBy(*SCENARIO_KEYS, "team_id", *self._carried)
            .agg(*exprs(*final_totals))
        )

    def _dealt(self, kind: str, hash_keys: str, steps: int) -> DataFrame:
        """Hash-partition the sides of one kind into tiles that each hold one part of a season."""
        num_ranges = self._ranges("load / parts", steps)
        tile_expr = f"shiftleft(xxhash64(season_id) ^ (pmod(xxhash64({hash_keys}), parts) * {num_ranges} + range), 32)"
        return self._tiles([kind], tile_expr, num_ranges, steps)

    def _ranges(self, load: str, steps: int) -> str:
        return f"least({steps}, ceil({load} * {self._scenarios} / {TASK_LOAD}))"

    def _tiles(
        self, kinds: Sequence[str], tile_expr: str, num_ranges: str, steps: int
    ) -> DataFrame:
        """Replicate sides of the given kinds per [``start``, ``stop``) range of steps and repartition by ``tile``."""
        load = sum(self._loads[kind] or 0 for kind in kinds)
        num_partitions = max(
            math.ceil(load * self._scenarios / TASK_LOAD),
            get_task_slots(self._sides.sparkSession),
        )

        def repartition_by_tile(sides: DataFrame) -> DataFrame:
            replicated = sides.selectExpr(
                "*", f"explode(sequence(0L, {num_ranges} - 1)) AS range"
            )
            bounds = (
                f"range * {steps} DIV {num_ranges} AS start",
                f"(range + 1) * {steps} DIV {num_ranges} AS stop",
            )
            return replicated.selectExpr(
                "*", f"{tile_expr} AS tile", *bounds
            ).repartition(num_partitions, "tile")

        return self._goal_tables.dealt(
            self._sides.filter(self._sides["kind"].isin(*kinds)), repartition_by_tile
        )


def scenario_champions(final_tables: DataFrame, *aggregates: str) -> DataFrame:
    """Return the top row of each final table, with any extra aggregates. Each task shuffles one row per table."""
    # Bitwise NOT ranks the lowest team ID first. Null compares lowest, so it ranks last on every criterion.
    best = f"max(struct({comma_separated(TABLE_CRITERIA)}, ~team_id AS precedence)) AS best"
    leaders = final_tables.groupBy(*SCENARIO_KEYS).agg(*exprs(best, *aggregates))
    totals = (f"best.{name}" for name in TABLE_CRITERIA)
    return leaders.selectExpr("*", "~best.precedence AS team_id", *totals).drop("best")


def _resolve_champions_and_ties(leaders: DataFrame) -> DataFrame:
    """Select champions and flag a tie on points, either within a tile or if the first and last top teams differ."""
    tied_in_tile = "coalesce(shared, false)" if "shared" in leaders.columns else "false"
    first = f"max(struct(total_points, {tied_in_tile} AS shared, ~team_id, team_id))"
    last = "max(struct(total_points, team_id IS NULL, team_id))"
    return scenario_champions(
        leaders, f"{first}.shared OR NOT {first}.team_id <=> {last}.team_id AS shared"
    )
