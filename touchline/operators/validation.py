"""Deduplication, validation and quarantine of raw matches, for analyses that need clean results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs, comma_separated
from touchline.functions.scores import IS_FINISHED, KNOWN_STATUSES
from touchline.operators.sieve import split_by_bloom_filter
from touchline.operators.skew import attach
from touchline.operators.staging import finished_matches, stage_matches
from touchline.sources.scratch import materialize

IS_LEAGUE = "competition_type = 'LEAGUE'"

MATCH_FIELDS = (
    "competition_id",
    "competition_type",
    "season_id",
    "home_team_id",
    "away_team_id",
    "match_date",
    "matchday",
    "home_team_score",
    "away_team_score",
    "status",
)
_REQUIRED_FIELDS = (
    "competition_id",
    "season_id",
    "home_team_id",
    "away_team_id",
    "match_date",
    "matchday",
)

# Sentinel for a null ``lastupdated``: sorts before any real timestamp and can be negated without overflow.
_MIN_VERSION = -(2**63 - 1)


def validate_matches(raw_matches: DataFrame) -> DataFrame:
    """Return the latest version of each match id, with its ``row_count`` and a validation ``verdict``.

    The verdict is ``accepted`` or the first rule that failed. A rejected match never falls back to an
    older version. Rows tied for latest agree if and only if their max and min are equal, so a single
    aggregation detects conflicts regardless of the number of duplicates.
    """
    versions = stage_matches(
        raw_matches,
        "competition.id AS competition_id",
        "competition.type AS competition_type",
        "lastupdated",
    ).selectExpr(
        "match_id",
        "lastupdated",
        f"coalesce(unix_micros(lastupdated), {_MIN_VERSION}) AS recency",
        f"struct({comma_separated(MATCH_FIELDS)}) AS fields",
    )
    latest_versions = versions.groupBy("match_id").agg(
        *exprs(
            "count(*) AS row_count",
            "max(lastupdated) AS newest_at",
            "max(struct(recency, fields)).fields AS greatest",
            "min(struct(-recency, fields)).fields AS least",
        )
    )
    return latest_versions.selectExpr("*", "greatest.*").selectExpr(
        "match_id",
        *MATCH_FIELDS,
        "row_count",
        "newest_at",
        f"""CASE WHEN match_id IS NULL THEN 'null_id'
                 WHEN greatest <> least THEN 'conflict'
                 WHEN {" OR ".join(f"{name} IS NULL" for name in _REQUIRED_FIELDS)} THEN 'missing_field'
                 WHEN home_team_id = away_team_id THEN 'self_match'
                 WHEN (status IN {KNOWN_STATUSES}) IS NOT TRUE THEN 'bad_status'
                 WHEN {IS_FINISHED} AND (home_team_score >= 0 AND away_team_score >= 0) IS NOT TRUE THEN 'bad_score'
                 ELSE 'accepted'
            END AS verdict""",
    )


def get_accepted_matches(validation_results: DataFrame) -> DataFrame:
    """Return the matches that passed validation."""
    return validation_results.filter(
        "match_id IS NOT NULL AND verdict = 'accepted'"
    ).select("match_id", *MATCH_FIELDS)


def validated_matches(raw_matches: DataFrame) -> DataFrame:
    """Return the latest row of each match, if valid. Duplicate rows and input order do not affect the result."""
    return get_accepted_matches(validate_matches(raw_matches))


def get_validated_results(raw_matches: DataFrame) -> DataFrame:
    """Return the validated matches that are finished and therefore have both scores."""
    return finished_matches(validated_matches(raw_matches))


def get_quarantined_rows(
    raw_matches: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return every raw row that was not accepted, with all its columns and a rejection ``reason``.

    Identical rows with the same reason are collapsed into one and counted in ``row_count``.
    Only the ``id`` and ``lastupdated`` columns are required in ``raw_matches``.
    """
    row_struct = f"struct({comma_separated(raw_matches.columns)})"
    flagged_matches = validation_results.filter(
        "row_count > 1 OR verdict <> 'accepted'"
    ).withColumnRenamed("match_id", "id")
    # Raw rows are wide and nearly all valid, so prune them with a Bloom filter before grouping.
    candidate_rows, _ = split_by_bloom_filter(raw_matches, flagged_matches, "id")
    deduplicated = candidate_rows.groupBy(*raw_matches.columns).agg(
        *exprs("count(*) AS copies")
    )
    classified_rows = materialize(
        attach(
            deduplicated,
            flagged_matches.select("id", "verdict", "newest_at"),
            ["id"],
            "inner",
        ).selectExpr(
            "*",
            """CASE WHEN id IS NULL THEN 'null_id'
                    WHEN NOT (lastupdated <=> newest_at) THEN 'superseded'
                    WHEN verdict = 'conflict' THEN 'conflict'
                    ELSE 'copy'
               END AS surplus""",
        )
    )
    # Among a match's equivalent latest rows, one canonical row gets the verdict and the rest count as duplicates.
    canonical_rows = (
        classified_rows.filter("surplus = 'copy'")
        .groupBy("id")
        .agg(*exprs(f"min({row_struct}) AS bearer"))
    )
    return (
        attach(classified_rows, canonical_rows, ["id"])
        .selectExpr("*", f"bigint(bearer <=> {row_struct}) AS bears")
        .selectExpr(
            *raw_matches.columns,
            "stack(2, surplus, copies - bears, verdict, bears) AS (reason, row_count)",
        )
        .filter("row_count > 0 AND reason <> 'accepted'")
    )


def build_quarantine_report(accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count rows and distinct matches per competition and reason, including ``accepted``."""
    quarantined_rows = quarantined.selectExpr(
        "competition.id AS competition_id", "reason", "id AS match_id", "row_count"
    )
    accepted_counts = accepted.groupBy("competition_id").agg(
        *exprs("'accepted' AS reason", "count(*) AS row_count", "count(*) AS matches")
    )
    quarantined_counts = quarantined_rows.groupBy("competition_id", "reason").agg(
        *exprs("sum(row_count) AS row_count", "count(DISTINCT match_id) AS matches")
    )
    return accepted_counts.unionByName(quarantined_counts)
