"""Match statuses, scores and league points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid statuses for a match that is not live.
KNOWN_STATUSES = ("SCHEDULED", "TIMED", "FINISHED", "POSTPONED", "CANCELLED")

IS_FINISHED = "status = 'FINISHED'"
IS_LIVE = "status IN ('IN_PLAY', 'PAUSED')"

_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"


def safe_integer(value: str) -> Column:
    """Parse ASCII digits with an optional sign and surrounding whitespace as a bigint; anything else is null."""
    return F.expr(safe_integer_sql(value))


def safe_integer_sql(value: str) -> str:
    """Return the SQL expression for :func:`safe_integer`."""
    # try_cast alone would also accept padding with control characters. Most scores are one byte and skip the regex.
    is_safe_to_cast = (
        f"octet_length({value}) = 1 OR {value} RLIKE r'{_INTEGER_PATTERN}'"
    )
    return f"CASE WHEN {is_safe_to_cast} THEN try_cast({value} AS BIGINT) END"


def declared_winner_id(winner_json: str) -> Column:
    """Extract the integer ``id`` from a season's winner JSON object, or null if there is none."""
    return safe_integer(
        f"to_json(try_variant_get(try_parse_json({winner_json}), '$.id'))"
    )


def match_points(
    goals_scored: str, goals_against: str, is_finished: str = "true"
) -> Column:
    """Return 3, 1 or 0 points for a win, draw or loss; null if the match is unfinished or either score is null."""
    return F.expr(match_points_sql(goals_scored, goals_against, is_finished))


def match_points_sql(goals_scored: str, goals_against: str, is_finished: str) -> str:
    """Return the SQL expression for :func:`match_points`."""
    return f"""CASE WHEN {is_finished} THEN
                 CASE WHEN {goals_scored} > {goals_against} THEN 3L
                      WHEN {goals_scored} = {goals_against} THEN 1L
                      WHEN {goals_scored} < {goals_against} THEN 0L END
               END"""


def match_outcome(home_goals: str, away_goals: str) -> Column:
    """Return ``home``, ``draw`` or ``away``, or null if either score is null."""
    return F.expr(f"""CASE WHEN {home_goals} > {away_goals} THEN 'home'
                 WHEN {home_goals} = {away_goals} THEN 'draw'
                 WHEN {home_goals} < {away_goals} THEN 'away' END""")
