"""Freshness checks and cross-source reconciliation for match data."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import timestamp_literal
from touchline.functions.expressions import exprs, comma_separated
from touchline.functions.scores import IS_LIVE
from touchline.operators import loads
from touchline.operators.feed import latest_updates
from touchline.operators.skew import attach
from touchline.operators.staging import stage_matches
from touchline.operators.validation import validated_matches
from touchline.sources.payloads import MATCHES, TEAMS

SOURCES = ("load", "responses", "feed")
COMPARED_FIELDS = (
    "season_id",
    "match_date",
    "status",
    "home_team_score",
    "away_team_score",
)

# A match still scheduled or live this long after kickoff is overdue for an update.
OVERDUE_AFTER = timedelta(hours=3)

_union_all = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def _filter_as_of(df: DataFrame, column: str, as_of: datetime) -> DataFrame:
    return df.filter(F.col(column) <= timestamp_literal(as_of))


def check_freshness(
    match_payloads: DataFrame,
    team_payloads: DataFrame,
    updates: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return each competition's fetch times for loaded responses, staleness metrics and ``fetch_due`` flag."""
    fetch_dfs, loaded = [], {}
    feeds = MATCHES.narrowed("id", "status", "utcDate"), TEAMS.narrowed("id")
    for payloads, feed in zip((match_payloads, team_payloads), feeds, strict=True):
        payloads = _filter_as_of(payloads, "fetched_at", run_time)
        loaded[feed.name], _ = loads.parse_latest_elements(payloads, feed)
        failed_df = loads.filter_new_payloads(payloads, loaded[feed.name]).selectExpr(
            "competition_id", "true AS failed"
        )
        fetch_dfs += [
            failed_df,
            loaded[feed.name]
            .selectExpr("competition_id", f"fetched_at AS {feed.name}_at")
            .distinct(),
        ]

    unfinished_df = loaded[MATCHES.name].filter(
        f"status IN ('SCHEDULED', 'TIMED') OR {IS_LIVE}"
    )
    overdue_df = unfinished_df.filter(
        F.col("utcDate") < timestamp_literal(run_time - OVERDUE_AFTER)
    )
    received_df = _filter_as_of(updates, "received_at", run_time).selectExpr(
        "competition.id AS competition_id", "id", "lastupdated"
    )
    fetch_times_df = (
        loaded[MATCHES.name].select("competition_id", "fetched_at").distinct()
    )
    changes_df = attach(
        received_df.filter("competition_id IS NOT NULL"),
        fetch_times_df,
        ["competition_id"],
    ).selectExpr(
        "competition_id",
        "IF(coalesce(lastupdated > fetched_at, lastupdated IS NOT NULL), id, NULL) AS changed",
    )
    signals_df = _union_all(
        [
            *fetch_dfs,
            overdue_df.selectExpr("competition_id", "id AS overdue").distinct(),
            changes_df.distinct(),
        ]
    )
    metrics_df = signals_df.groupBy("competition_id").agg(
        *exprs(
            "max(matches_at) AS matches_fetched_at",
            "max(teams_at) AS teams_fetched_at",
            "count(failed) AS failed_fetches",
            "count(overdue) AS overdue_matches",
            "count(changed) AS changed_matches",
        )
    )
    is_due = "matches_fetched_at IS NULL OR teams_fetched_at IS NULL OR overdue_matches + changed_matches > 0"
    return metrics_df.selectExpr("*", f"{is_due} AS fetch_due")


def compare_sources(
    raw_matches: DataFrame, payloads: DataFrame, updates: DataFrame, load_time: datetime
) -> DataFrame:
    """Reconcile each match across sources as of ``load_time``.

    Returns the sources that contain the match, the fields that differ, a verdict, the source that
    disagrees with the majority (if any) and each source's values.
    """
    source_dfs = (
        validated_matches(raw_matches),
        loads.merge_match_observations(
            loads.extract_match_observations(
                _filter_as_of(payloads, "fetched_at", load_time)
            )
        ),
        stage_matches(latest_updates(updates, received_by=load_time)),
    )
    fields_sql = f"struct({comma_separated(COMPARED_FIELDS)})"
    unioned_df = _union_all(
        df.selectExpr("match_id", f"{fields_sql} AS {name}")
        for name, df in zip(SOURCES, source_dfs)
    )
    matches_df = unioned_df.groupBy("match_id").agg(
        *exprs(*(f"max({name}) AS {name}" for name in SOURCES))
    )

    def build_labels_sql(conditions: dict[str, str]) -> str:
        return comma_separated(
            f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
        )

    is_mismatched = {
        field: f"size(array_distinct(held.{field})) > 1" for field in COMPARED_FIELDS
    }
    is_outvoted = {
        name: f"size(array_remove(held, {name})) = 2 AND size(array_distinct(held)) = 2"
        for name in SOURCES
    }
    return matches_df.selectExpr(
        "*", f"array_compact(array({comma_separated(SOURCES)})) AS held"
    ).selectExpr(
        "match_id",
        f"concat_ws(',', {build_labels_sql({name: f'{name} IS NOT NULL' for name in SOURCES})}) AS sources",
        f"concat_ws(',', {build_labels_sql(is_mismatched)}) AS differing_fields",
        """CASE WHEN size(held) = 1 THEN 'single'
                WHEN size(array_distinct(held)) = 1 THEN 'agreed'
                WHEN size(array_distinct(held)) < size(held) THEN 'outvoted'
                ELSE 'disputed' END AS verdict""",
        f"coalesce({build_labels_sql(is_outvoted)}) AS outvoted_source",
        *SOURCES,
    )
