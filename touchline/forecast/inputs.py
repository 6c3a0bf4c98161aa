"""Per-season validation of forecast inputs and outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs, comma_separated
from touchline.functions.keys import row_hash_sql
from touchline.functions.numbers import exact_sum_sql
from touchline.operators.predictions import FIXTURE_RATE_COLUMNS
from touchline.operators.skew import semi_join_skewed
from touchline.operators.staging import explode_sides
from touchline.operators.standings import SEASON_TEAM_KEYS

PROBABILITY_MASS_TOLERANCE = 1e-5


def check_forecast_inputs(
    standings: DataFrame, fixtures: DataFrame, require_fixtures: bool = True
) -> DataFrame:
    """Return one row per season in either input, with violation counts, rejection ``reasons`` and an ``accepted`` flag.

    A fixture is incomplete if it lacks a team or a rate. A team is unknown if it has a fixture but
    no standings row in that season.
    """
    return validate_seasons(build_season_entries(standings, fixtures), require_fixtures)


def build_season_entries(
    standings: DataFrame, fixtures: DataFrame, total_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per season and team in either input, with ``total_cols``, ``remaining`` sides and violation counts.

    ``digest`` is the sum of the team's row hashes, so a season's digests add up to an order-independent checksum.
    """
    # Count each fixture on its home side only; the away side is needed just to include the other team.
    sides = explode_sides(
        fixtures, team_id=("home_team_id", "away_team_id")
    ).selectExpr(
        *SEASON_TEAM_KEYS,
        "is_home",
        "home_team_id IS NULL OR away_team_id IS NULL OR lambda_home IS NULL OR lambda_away IS NULL AS incomplete",
        "lambda_home < 0 OR lambda_away < 0 AS negative",
        "greatest(lambda_home, lambda_away) AS top_rate",
        f"{row_hash_sql(*FIXTURE_RATE_COLUMNS)} AS hash",
    )
    hashed_standings = standings.selectExpr(
        *SEASON_TEAM_KEYS,
        *total_cols,
        "true AS in_table",
        f"{row_hash_sql('team_id', *total_cols)} AS hash",
    )
    return (
        sides.unionByName(hashed_standings, allowMissingColumns=True)
        .groupBy(*SEASON_TEAM_KEYS)
        .agg(
            *exprs(
                *(f"max({name}) AS {name}" for name in total_cols),
                "count(in_table) AS table_rows",
                "count(is_home) AS remaining",
                "max(top_rate) AS top_rate",
                "count_if(is_home) AS fixtures",
                "count_if(is_home AND incomplete) AS incomplete",
                "count_if(is_home AND negative) AS negative",
                f"{exact_sum_sql('hash')} AS digest",
            )
        )
    )


def validate_seasons(
    entries: DataFrame, require_fixtures: bool, **extra_aggs: str
) -> DataFrame:
    """Validate :func:`build_season_entries` output as in :func:`check_forecast_inputs`, adding any named aggregates."""
    rules = {
        "null_season": "season_id IS NULL",
        "no_standings": "teams = 0",
        "no_fixtures": "fixtures = 0" if require_fixtures else "false",
        "repeated_teams": "repeated_teams > 0",
        "incomplete_fixtures": "incomplete_fixtures > 0",
        "negative_rates": "negative_fixtures > 0",
        "unknown_teams": "unknown_teams > 0",
    }
    is_unknown = "team_id IS NOT NULL AND remaining > 0 AND (table_rows = 0 OR season_id IS NULL)"
    by_season = entries.groupBy("season_id").agg(
        *exprs(
            "sum(table_rows) AS teams",
            "sum(fixtures) AS fixtures",
            "sum(incomplete) AS incomplete_fixtures",
            "sum(negative) AS negative_fixtures",
            f"count_if({is_unknown}) AS unknown_teams",
            "count_if(table_rows > 1) AS repeated_teams",
            *(f"{agg_expr} AS {name}" for name, agg_expr in extra_aggs.items()),
        )
    )
    violations = comma_separated(
        f"IF({condition}, '{reason}', NULL)" for reason, condition in rules.items()
    )
    return by_season.selectExpr(
        "*", f"concat_ws(', ', {violations}) AS reasons", "reasons = '' AS accepted"
    )


def get_fixture_teams(fixtures: DataFrame) -> DataFrame:
    """Return the teams referenced by each season's fixtures, with each team's ``fixtures`` count."""
    fixture_teams = fixtures.selectExpr(
        "season_id",
        "explode(array_distinct(array(home_team_id, away_team_id))) AS team_id",
    )
    return (
        fixture_teams.filter("team_id IS NOT NULL")
        .groupBy(*SEASON_TEAM_KEYS)
        .agg(*exprs("count(*) AS fixtures"))
    )


def find_unknown_teams(fixtures: DataFrame, standings: DataFrame) -> DataFrame:
    """Return the teams that have fixtures but no standings row, considering only seasons that have standings."""
    fixtures_with_standings = filter_fixtures_with_standings(fixtures, standings)
    return get_fixture_teams(fixtures_with_standings).join(
        standings.select(*SEASON_TEAM_KEYS), list(SEASON_TEAM_KEYS), "left_anti"
    )


def filter_fixtures_with_standings(
    fixtures: DataFrame, standings: DataFrame
) -> DataFrame:
    """Keep only the fixtures whose season has standings."""
    return semi_join_skewed(
        fixtures.filter("season_id IS NOT NULL"), standings, "season_id"
    )


def check_probability_mass(titles: DataFrame) -> DataFrame:
    """Return the seasons whose title probabilities do not sum to 1, with their ``total_probability``."""
    totals = titles.groupBy("season_id").agg(
        *exprs("sum(title_probability) AS total_probability")
    )
    return totals.filter(
        f"(abs(total_probability - 1) <= {PROBABILITY_MASS_TOLERANCE}) IS NOT TRUE"
    )
