"""Team history as a type 2 slowly changing dimension (SCD), with point-in-time joins to matches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs, comma_separated
from touchline.functions.keys import surrogate_key
from touchline.operators.skew import (
    SplitWindow,
    join_as_of,
    first_row_per_key,
    lead_value,
    lag_non_null,
    row_number,
)
from touchline.operators.staging import TEAM_ATTRIBUTES, to_match_sides, stage_teams
from touchline.sources.payloads import TEAMS, parse_payload_elements
from touchline.sources.scratch import materialize

# Teams are fetched only a few times a season, so the window can use longer time blocks than for matches.
_TEAM_HISTORY_WINDOW = SplitWindow.over_time(
    ["team_id"], "valid_from", block=timedelta(weeks=13)
)


def extract_team_observations(payloads: DataFrame) -> DataFrame:
    """Parse the payloads into one staged row per team entry, dropping entries with a null id."""
    elements = parse_payload_elements(
        payloads, TEAMS.narrowed("id", "name", "coach", "venue", "founded", "crest")
    )
    return stage_teams(
        elements.filter("id IS NOT NULL"), "fetched_at", "payload_id", "position"
    )


def _build_validity_periods(
    observations: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Collapse each team's consecutive observations with equal ``attributes`` into numbered validity periods."""
    attributes_struct = f"struct({comma_separated(attributes)})"
    deduplicated = first_row_per_key(
        observations, ["team_id", "fetched_at"], "payload_id DESC, position DESC"
    )
    timeline = deduplicated.selectExpr(
        "team_id", "fetched_at AS valid_from", *attributes
    )
    changes = _TEAM_HISTORY_WINDOW.apply(
        timeline, earlier=lag_non_null(attributes_struct)
    ).filter(f"earlier IS DISTINCT FROM {attributes_struct}")
    period_starts = materialize(changes.drop("earlier"))
    return _TEAM_HISTORY_WINDOW.apply(
        period_starts, version_no=row_number(), valid_to=lead_value("valid_from")
    )


def build_team_versions(observations: DataFrame) -> DataFrame:
    """Build the SCD type 2 team dimension. ``valid_from`` is inclusive and ``valid_to`` is exclusive.

    The surrogate key hashes ``valid_from`` rather than ``version_no``, which late-arriving observations can change.
    """
    return _build_validity_periods(observations, TEAM_ATTRIBUTES).select(
        "team_id",
        "version_no",
        surrogate_key("team_id", "unix_micros(valid_from)").alias("team_key"),
        *exprs(
            *TEAM_ATTRIBUTES, "valid_from", "valid_to", "valid_to IS NULL AS is_current"
        ),
    )


def join_team_versions(matches: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each side of each validated match to the team and opponent versions valid at kickoff, if any."""
    sides = to_match_sides(matches).select(
        "match_id", "is_home", "match_date", "team_id", "opponent_team_id"
    )
    version_attributes = versions.selectExpr(
        "team_id", "valid_from", "version_no AS team_version", "coach", "stadium"
    )
    versioned_sides = join_as_of(
        sides, version_attributes, ["team_id"], "match_date", "valid_from"
    )

    def opponent_value_sql(column: str) -> str:
        match_window = "OVER (PARTITION BY match_id ORDER BY is_home)"
        return (
            f"IF(is_home, lag({column}) {match_window}, lead({column}) {match_window})"
        )

    return versioned_sides.selectExpr(
        *sides.columns,
        "team_version",
        "coach",
        "stadium",
        f"{opponent_value_sql('team_version')} AS opponent_version",
        f"{opponent_value_sql('coach')} AS opponent_coach",
    )


def build_coach_spells(results: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per continuous coaching spell at a team, with the team's results aggregated over it."""
    spells = materialize(_build_validity_periods(observations, ["coach"]))
    sides = to_match_sides(results).select("team_id", "match_date", "points")
    spell_stats = (
        join_as_of(
            sides,
            spells.select("team_id", "valid_from"),
            ["team_id"],
            "match_date",
            "valid_from",
        )
        .groupBy("team_id", "valid_from")
        .agg(
            *exprs(
                "count(*) AS matches_played",
                "count_if(points = 3) AS wins",
                "count_if(points = 1) AS draws",
                "count_if(points = 0) AS losses",
                "avg(points) AS points_per_game",
            )
        )
    )
    count_columns = ["matches_played", "wins", "draws", "losses"]
    return (
        spells.filter("coach IS NOT NULL")
        .join(spell_stats, ["team_id", "valid_from"], "left")
        .fillna(0, count_columns)
        .selectExpr(
            "team_id",
            "valid_from AS started_at",
            "valid_to AS ended_at",
            "coach",
            *count_columns,
            "points_per_game",
        )
    )
