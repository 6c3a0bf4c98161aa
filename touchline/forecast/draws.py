"""Deterministic Poisson score sampling using column expressions.

A goal count is a pure function of the seed, the fixture side and the scenario ID. Each team's fixtures can
therefore be sampled on any partition and stay consistent with its opponents' samples and across task retries.
Each side's distribution is stored as an alias table (Walker, 1977), so a sample costs one hash and one array lookup.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import let
from touchline.functions.scores import match_points
from touchline.operators.skew import attach
from touchline.operators.staging import explode_sides
from touchline.sources.scratch import materialize_with_metrics

# Stored title counts are reused only if this version matches. Bump it whenever the samples for a given seed change.
DRAWS_VERSION = 1

# Rates up to MAX_TABULATED_RATE use an alias table of at most MAX_ALIAS_CELLS cells.
# Higher rates use an asymptotic quantile expansion, accurate to within 1e-6.
MAX_TABULATED_RATE = 100
MAX_ALIAS_CELLS = 256

# Broadcast the alias tables if their measured total cell count does not exceed this threshold.
BROADCAST_CELLS = 1_000_000

GOAL_COLUMNS = ("scored", "conceded")


def build_fixture_sides(fixtures: DataFrame, seed: int) -> DataFrame:
    """Explode each rated fixture into two sides, with a rate and a random stream for each of ``GOAL_COLUMNS``."""
    home_stream, away_stream = (
        f"xxhash64(bigint({seed}), season_id, fixture_id, {is_home})"
        for is_home in ("true", "false")
    )
    sides = explode_sides(
        fixtures,
        team_id=("home_team_id", "away_team_id"),
        opponent_team_id=("away_team_id", "home_team_id"),
        scored_rate=("lambda_home", "lambda_away"),
        conceded_rate=("lambda_away", "lambda_home"),
        scored_stream=(home_stream, away_stream),
        conceded_stream=(away_stream, home_stream),
    )
    return sides.drop("home_team_id", "away_team_id", "lambda_home", "lambda_away")


class GoalAliasTables:
    """Eagerly materialized alias tables for the distinct goal rates of the given fixtures."""

    def __init__(self, fixtures: DataFrame):
        rates = fixtures.selectExpr(
            "explode(array(lambda_home, lambda_away)) AS rate"
        ).distinct()
        self._tables, metrics = materialize_with_metrics(
            build_alias_tables(rates), "coalesce(sum(mask + 1), 0) AS cells"
        )
        self._are_few = metrics["cells"] <= BROADCAST_CELLS

    def dealt(
        self, sides: DataFrame, repartition: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``repartition`` to the sides and join an alias table for each of ``GOAL_COLUMNS``.

        Two tables are ten times the size of a side row, so they are joined after the shuffle if they can be broadcast.
        """
        if self._are_few:
            return _with_alias_tables(repartition(sides), F.broadcast(self._tables))
        return repartition(_with_alias_tables(sides, self._tables))


def _with_alias_tables(sides: DataFrame, alias_tables: DataFrame) -> DataFrame:
    for goal_col in GOAL_COLUMNS:
        sides = attach(
            sides,
            alias_tables.toDF(
                f"{goal_col}_rate", f"{goal_col}_mask", f"{goal_col}_table"
            ),
            [f"{goal_col}_rate"],
        )
    return sides


def simulate_sides(sides: DataFrame, start: str | int, stop: str | int) -> DataFrame:
    """Simulate ``scored``, ``conceded`` and ``points`` for each side and ``scenario_id`` in ``[start, stop)``.

    The sides must already be joined to their :class:`GoalAliasTables`. Goals are unbounded integers stored as doubles.
    """
    sample_exprs = []
    for goal_col in GOAL_COLUMNS:
        is_high_rate = f"{goal_col}_rate > {MAX_TABULATED_RATE}"
        sample_exprs += [
            f"{random_bits_sql(goal_col, 'scenario_id')} AS {goal_col}_luck",
            f"IF({is_high_rate}, {_normal_deviate_sql(f'{goal_col}_luck')}, 0D) AS {goal_col}_normal",
            f"IF({is_high_rate}, {_poisson_approximation_sql(goal_col)}, {alias_sample_sql(goal_col, f'{goal_col}_luck')}) AS {goal_col}",
        ]
    scenario_expr = (
        f"explode(sequence(bigint({start}), bigint({stop}) - 1)) AS scenario_id"
    )
    sampled = sides.selectExpr("*", scenario_expr).selectExpr("*", *sample_exprs)
    return sampled.select(
        *sides.columns,
        "scenario_id",
        *GOAL_COLUMNS,
        match_points(*GOAL_COLUMNS).alias("points"),
    )


def random_bits_sql(goal_col: str, scenario_expr: str) -> str:
    """Return SQL for the 64 random bits used to sample one of a side's ``GOAL_COLUMNS`` in a scenario."""
    return f"xxhash64({goal_col}_stream ^ ({scenario_expr}))"


def alias_sample_sql(goal_col: str, random_bits: str) -> str:
    """Return SQL that samples a goal count from a side's alias table using ``random_bits``.

    The low bits select a cell. Its entry packs the acceptance probability into the high bits and the alias
    into the low bits, so the minimum of the entry and the random bits has the sampled count in its low bits.
    """
    return f"(least({random_bits}, {goal_col}_table[int({random_bits} & {goal_col}_mask)]) & {goal_col}_mask)"


def build_alias_tables(rates: DataFrame) -> DataFrame:
    """Build an alias ``table`` for each ``rate``, along with the bit ``mask`` used to index its cells.

    The truncated tail has probability below 2**-53. Goal counts with more than one cell's worth of probability are
    contiguous. Taken in ascending order, they fill the other cells, which are visited descending with wraparound.
    """
    mean = f"least(rate, {MAX_TABULATED_RATE})"
    mask = f"shiftleft(1L, int(log2({mean} + 8.3 * sqrt({mean}) + 12)) + 1) - 1 AS mask"
    scaled_probs = f"""aggregate(sequence(1, mask), array((mask + 1) * exp(-{mean})),
        (shares, goals) -> shares || array(element_at(shares, -1) * {mean} / goals))"""

    def entry_sql(accept_prob: str, alias: str) -> str:
        return f"array(bigint((greatest(least({accept_prob}, 1 - 1e-16), 0) - 0.5) * {2**64}D) & ~mask | ({alias}) & mask)"

    def state_sql(low: str, high: str, residual: str, cells: str) -> str:
        return f"named_struct('low', {low}, 'high', {high}, 'spare', {residual}, 'cells', {cells})"

    prob_below = "shares[int((s.low - 1) & mask)]"
    prob_above = "shares[int((s.high + 1) & mask)]"
    fill_low = state_sql(
        "s.low - 1",
        "s.high",
        f"s.spare + {prob_below} - 1",
        f"{entry_sql(prob_below, 's.high')} || s.cells",
    )
    advance_high = state_sql(
        "s.low",
        "s.high + 1",
        f"s.spare + {prob_above} - 1",
        f"s.cells || {entry_sql('s.spare', 's.high + 1')}",
    )
    circular_cells = f"flatten(array_repeat(s.cells || {entry_sql('1', 's.high')}, 2))"
    table_expr = f"""aggregate(sequence(1, mask), {state_sql("first", "first", "shares[int(first)]", "array_repeat(0L, 0)")},
        (s, step) -> IF(s.spare >= 1, {fill_low}, {advance_high}),
        s -> slice({circular_cells}, int(-s.low & mask) + 1, size(shares)))"""
    first_large_index = (
        "array_position(transform(shares, share -> share >= 1), true) - 1"
    )
    rates_with_mask = rates.filter("rate >= 0").selectExpr("rate", mask)
    return rates_with_mask.selectExpr(
        "*", f"{let(table_expr, shares=scaled_probs, first=first_large_index)} AS table"
    )


def _normal_deviate_sql(random_bits: str) -> str:
    uniform = f"(shiftrightunsigned({random_bits}, 11) + 1) * {2.0**-53!r}D"
    return f"sqrt(-2 * ln({uniform})) * cos(xxhash64({random_bits}) * {math.pi / 2**63!r}D)"


def _poisson_approximation_sql(goal_col: str) -> str:
    """Return SQL for the normal asymptotic expansion of the Poisson quantile (Giles, 2016)."""
    rate, z = f"{goal_col}_rate", f"{goal_col}_normal"
    return f"""rint({rate} + sqrt({rate}) * {z} - 0.5D + (2 + {z} * {z}) * (1 / 6 - {z} / sqrt({72**2} * {rate}))
        + (3 * pow({z}, 4) + 7 * pow({z}, 2) - 16) / (810 * {rate}))"""
