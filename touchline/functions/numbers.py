"""Overflow-safe sums, rounding rules and validity checks for floating-point values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum_sql(value: str) -> str:
    """Return SQL for the exact sum of a bigint expression as a decimal.

    The high and low 32 bits are summed separately, which is fast and avoids overflow.
    """
    return f"(CAST(sum(shiftright({value}, 32)) AS DECIMAL(20, 0)) * {2**32} + sum({value} & {2**32 - 1}))"


def double_sum_sql(value: str) -> str:
    """Return SQL for the double nearest to :func:`exact_sum_sql`, avoiding high-precision decimal arithmetic."""
    return f"(sum(shiftright({value}, 32)) * {2**32}D + sum({value} & {2**32 - 1}))"


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two integers and round to 2 decimal places, half away from zero; null for a zero or null denominator.

    Scaling before dividing preserves exact ties: 23/40 gives 0.58, even though the
    nearest double to 0.575 is slightly below it.
    """
    scaled_plus_half = f"(abs({numerator} * 100D) / nullif({denominator}, 0) + 0.5D)"
    # Adding zero normalizes -0.0 to 0.0.
    return F.expr(
        f"signum({numerator}) * ({scaled_plus_half} - {scaled_plus_half} % 1) / 100D + 0D"
    )


def points_per_game(points: str, matches_played: str) -> Column:
    """Return points per match to 2 decimal places, or 0 if either input is null or no matches were played."""
    return F.coalesce(rounded_ratio(points, matches_played), F.lit(0.0))


def round_prediction(value: str) -> Column:
    """Round a goal rate or probability to 3 decimal places, half to even."""
    return F.expr(f"rint(({value}) * 1000D) / 1000D")


def to_thousandths(value: str) -> Column:
    """Convert a value with 3 decimal places to an exact integer number of thousandths."""
    return F.expr(f"CAST(rint(({value}) * 1000D) AS BIGINT)")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END")


def are_valid_goal_rates(*rates: str) -> Column:
    """Check that every rate is a valid Poisson mean: non-null, finite and non-negative."""
    all_valid = " AND ".join(
        f"{rate} >= 0 AND {rate} < double('Infinity')" for rate in rates
    )
    return F.expr(f"coalesce({all_valid}, false)")
