"""Fixture importance: how often each fixture outcome co-occurs with a title for either team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.forecast.draws import (
    GOAL_COLUMNS,
    MAX_TABULATED_RATE,
    GoalAliasTables,
    build_fixture_sides,
    random_bits_sql,
    simulate_sides,
    alias_sample_sql,
)
from touchline.forecast.merit import BLOCK_SIZE
from touchline.functions.expressions import exprs, comma_separated
from touchline.operators.skew import attach
from touchline.operators.standings import SEASON_TEAM_KEYS
from touchline.sources.partitions import repartition_by_key
from touchline.sources.scratch import materialize

# (home outcome, away outcome), keyed by the home side's points.
_OUTCOMES_BY_POINTS = {3: ("win", "loss"), 1: ("draw", "draw"), 0: ("loss", "win")}
_SIDE_FLAGS = {"team_id": "true", "opponent_team_id": "false"}
_FIXTURE_KEYS = ("season_id", "fixture_id", *_SIDE_FLAGS)


def count_outcomes(
    fixtures: DataFrame, champions: DataFrame, scenarios: int, seed: int
) -> DataFrame:
    """Count the scenarios per fixture side and ``outcome``, and those in which that side also wins the title.

    Joining scores to champions would shuffle a row per fixture and scenario. Instead, each fixture is joined to a
    title bitmap for each team (one bit per scenario), and its scores are regenerated from the seed.
    """
    title_bitmaps = materialize(_build_title_bitmaps(champions))
    home_sides = build_fixture_sides(fixtures, seed).filter("is_home")
    for team_col in _SIDE_FLAGS:
        home_sides = attach(
            home_sides,
            title_bitmaps.toDF("season_id", team_col, f"{team_col}_titles"),
            ["season_id", team_col],
        )
    partitioned = GoalAliasTables(fixtures).dealt(
        home_sides, lambda sides: repartition_by_key(sides, "season_id", "fixture_id")
    )
    is_tabulated = " AND ".join(
        f"({goal_col}_rate <= {MAX_TABULATED_RATE}) IS TRUE"
        for goal_col in GOAL_COLUMNS
    )
    tabulated_counts = _counted(
        _build_outcome_bitmaps(partitioned.filter(is_tabulated), scenarios)
    )
    outcome_flags = (
        f"bigint(points <=> {points}) AS outcome_{points}"
        for points in _OUTCOMES_BY_POINTS
    )
    fallback_counts = _counted(
        simulate_sides(
            partitioned.filter(f"NOT ({is_tabulated})"), 0, scenarios
        ).selectExpr("*", *outcome_flags)
    )
    sum_exprs = (
        f"sum({name}) AS {name}"
        for name in tabulated_counts.drop(*_FIXTURE_KEYS).columns
    )
    fixture_counts = (
        tabulated_counts.union(fallback_counts)
        .groupBy(*exprs(f"struct({comma_separated(_FIXTURE_KEYS)}) AS fixture"))
        .agg(*exprs(*sum_exprs))
    )

    stack_rows = [
        f"{is_home}, '{outcome}', fixture.{team_col}, scenarios_{points}, {team_col}_{points}"
        for points, outcomes in _OUTCOMES_BY_POINTS.items()
        for (team_col, is_home), outcome in zip(
            _SIDE_FLAGS.items(), outcomes, strict=True
        )
    ]
    unpivot_expr = f"stack({len(stack_rows)}, {comma_separated(stack_rows)}) AS (is_home, outcome, team_id, scenario_count, title_count)"
    return fixture_counts.selectExpr(
        "fixture.season_id", "fixture.fixture_id", unpivot_expr
    ).select(
        "fixture_id",
        "is_home",
        "outcome",
        *SEASON_TEAM_KEYS,
        "scenario_count",
        "title_count",
    )


def _build_outcome_bitmaps(sides: DataFrame, scenarios: int) -> DataFrame:
    """Return a row per side and scenario block starting at ``scenario_id``, with ``outcome_<points>`` bitmaps."""
    lanes = [
        (goal_col, lane) for lane in range(BLOCK_SIZE) for goal_col in GOAL_COLUMNS
    ]
    random_exprs = (
        f"{random_bits_sql(goal_col, f'scenario_id | {lane}')} AS {goal_col}_luck_{lane}"
        for goal_col, lane in lanes
    )
    goal_exprs = (
        f"{alias_sample_sql(goal_col, f'{goal_col}_luck_{lane}')} AS {goal_col}_{lane}"
        for goal_col, lane in lanes
    )

    def less_than_mask_sql(left: str, right: str) -> str:
        return " | ".join(
            f"(shiftright({left}_{lane} - {right}_{lane}, 63) & {1 << lane})"
            for lane in range(BLOCK_SIZE)
        )

    # Non-nullable columns need no null checks, which keeps the generated method short enough for the JVM to compile.
    defaults = {
        f"{goal_col}_{name}": default
        for goal_col in GOAL_COLUMNS
        for name, default in (("mask", "0"), ("table", "array(0L)"))
    }
    sides = sides.withColumns(
        {
            name: F.expr(f"coalesce({name}, {default})")
            for name, default in defaults.items()
        }
    )
    blocks = sides.selectExpr(
        "*", f"explode(sequence(0L, {scenarios - 1}L, {BLOCK_SIZE}L)) AS scenario_id"
    )
    sampled = blocks.selectExpr("*", *random_exprs).selectExpr("*", *goal_exprs)
    active_lanes_expr = f"shiftleft(1L, int(least({scenarios} - scenario_id, {BLOCK_SIZE}))) - 1 AS drawn"
    masks = sampled.selectExpr(
        "*",
        active_lanes_expr,
        f"{less_than_mask_sql('conceded', 'scored')} AS won",
        f"{less_than_mask_sql(*GOAL_COLUMNS)} AS lost",
    )
    return masks.selectExpr(
        "*",
        "drawn & won AS outcome_3",
        "drawn & ~(won | lost) AS outcome_1",
        "drawn & lost AS outcome_0",
    )


def _counted(outcomes: DataFrame) -> DataFrame:
    """Count, per fixture, the set bits in each outcome bitmap and in its intersection with each team's title bitmap."""
    word_index = "int(scenario_id >> 6)"
    bit_offset = "int(scenario_id & 63)"
    title_exprs = (
        f"coalesce(shiftrightunsigned(get({team_col}_titles, {word_index}), {bit_offset}), 0) AS {team_col}_won"
        for team_col in _SIDE_FLAGS
    )
    count_exprs = []
    for points in _OUTCOMES_BY_POINTS:
        count_exprs.append(f"sum(bit_count(outcome_{points})) AS scenarios_{points}")
        count_exprs += [
            f"sum(bit_count(outcome_{points} & {team_col}_won)) AS {team_col}_{points}"
            for team_col in _SIDE_FLAGS
        ]
    return (
        outcomes.selectExpr("*", *title_exprs)
        .groupBy(*_FIXTURE_KEYS)
        .agg(*exprs(*count_exprs))
    )


def _build_title_bitmaps(champions: DataFrame) -> DataFrame:
    """Build a bitmap of the scenarios each champion wins, as an array of 64-bit words with no trailing zero words."""
    words = champions.groupBy(
        *SEASON_TEAM_KEYS, *exprs("int(scenario_id DIV 64) AS place")
    ).agg(*exprs("bit_or(shiftleft(1L, int(scenario_id % 64))) AS bits"))
    words_by_team = words.groupBy(*SEASON_TEAM_KEYS).agg(
        *exprs("sort_array(collect_list(struct(place, bits))) AS words")
    )
    zero_padding = (
        "array_repeat(0L, word.place - coalesce(get(words, number - 1).place + 1, 0))"
    )
    return words_by_team.selectExpr(
        *SEASON_TEAM_KEYS,
        f"flatten(transform(words, (word, number) -> {zero_padding} || array(word.bits)))",
    )
