"""Jobs that ingest and audit the landed payloads from the match data API."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.expressions import literal_table
from touchline.functions.scores import declared_winner_id
from touchline.operators import loads
from touchline.operators.skew import semi_join_skewed
from touchline.operators.team_history import (
    extract_team_observations,
    build_team_versions,
)
from touchline.plans import steps
from touchline.sources import detection
from touchline.sources.payloads import (
    MATCHES,
    HTTP_SUCCESS_FILTER,
    TEAMS,
    Feed,
    extract_element_json,
    read_payloads,
)
from touchline.sources.partitions import ensure_min_partitions
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse

NUM_LOAD_BATCHES = 2


def ingest_matches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each competition's latest valid match payload into the nested ``raw_matches`` table.

    An empty or failed payload never deletes a competition's rows. Returns the table's main columns.
    """
    raw_matches = steps.load_raw(
        Warehouse(spark, warehouse_dir),
        read_payloads(spark, data_dir, MATCHES),
        MATCHES,
    )
    return raw_matches.withColumn(
        "winner_team_id", declared_winner_id("season.winner")
    ).selectExpr(
        "competition_id",
        "payload_id",
        "id AS match_id",
        "season.id AS season_id",
        "winner_team_id",
        "hometeam.id AS home_team_id",
        "awayteam.id AS away_team_id",
        "utcdate AS match_date",
        "matchday",
        "status",
        "score.fulltime.home AS home_score",
        "score.fulltime.away AS away_score",
    )


def ingest_teams(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each competition's latest valid team payload into the nested ``raw_teams`` table.

    An empty or failed payload never deletes a competition's rows. Returns the table's main columns.
    """
    raw_teams = steps.load_raw(
        Warehouse(spark, warehouse_dir), read_payloads(spark, data_dir, TEAMS), TEAMS
    )
    return raw_teams.selectExpr(
        "competition_id",
        "payload_id",
        "id AS team_id",
        "name",
        "coach.name AS coach_name",
        "venue",
        "founded",
        "crest",
    )


def load_with_detected_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all match objects with an inferred schema and report their fields, to detect schema drift."""
    warehouse = Warehouse(spark, warehouse_dir)
    json_lines_path = warehouse.path("landing/match_lines")
    detection.write_json_lines(
        read_payloads(spark, data_dir, MATCHES).filter(HTTP_SUCCESS_FILTER),
        extract_element_json(MATCHES),
        json_lines_path,
    )
    inferred_matches = detection.read_json_with_inferred_schema(spark, json_lines_path)
    if not inferred_matches.columns:
        return literal_table(spark, [], detection.FIELD_REPORT_SCHEMA)
    stored_matches = Warehouse(
        inferred_matches.sparkSession, warehouse.root.path
    ).replace("raw_matches_detected", inferred_matches)
    return detection.build_field_report(spark, stored_matches)


def payload_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify each payload as loaded, superseded, empty, unreadable or failed.

    Unreadable payloads are written to ``unreadable_payloads`` with their bodies.
    """
    match_payloads, team_payloads = (
        loads.inspect_payloads(
            read_payloads(spark, data_dir, feed), feed.narrowed("id")
        ).selectExpr(
            f"'{feed.name}' AS feed",
            "payload_id",
            "competition_id",
            "fetched_at",
            "defect",
            "bigint(array_size(elements)) AS element_count",
            "IF(defect = 'unreadable', body, NULL) AS body",
        )
        for feed in (MATCHES, TEAMS)
    )
    inspected = materialize(match_payloads.union(team_payloads))
    unreadable = inspected.filter("defect = 'unreadable'").drop(
        "defect", "element_count"
    )
    Warehouse(spark, warehouse_dir).replace("unreadable_payloads", unreadable)
    return loads.classify_payloads(inspected)


def payload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive match payloads into a change log of added, removed, rescheduled and rescored matches."""
    return loads.detect_payload_changes(read_payloads(spark, data_dir, MATCHES))


def upsert_match_history(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Upsert one batch of payloads into ``match_history``, writing only the matches in that batch."""
    observations = loads.extract_match_observations(payloads)
    history_table = warehouse.keyed("match_history", ["match_id"], observations.schema)
    merged = loads.merge_match_observations(observations)
    if history_table.is_started():
        merged = materialize(merged)
        merged = loads.merge_match_observations(
            merged.unionByName(history_table.read().join(merged, "match_id", "semi"))
        )
    history_table.replace(merged)
    return history_table.read().select(*loads.MATCH_HISTORY_COLUMNS)


def upsert_team_history(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Upsert one batch of payloads into ``dim_team_history``, rewriting only the teams in that batch.

    A late-arriving payload can split a historical version, so all observations are retained in
    ``team_observations`` and the versions of the affected teams are rebuilt from them.
    """
    batch_observations = extract_team_observations(payloads)
    observations_table = warehouse.keyed(
        "team_observations", ["payload_id"], batch_observations.schema
    )
    upserted_observations = observations_table.replace(batch_observations)
    versions = build_team_versions(
        semi_join_skewed(observations_table.read(), upserted_observations, "team_id")
    )
    dimension_table = warehouse.keyed("dim_team_history", ["team_id"], versions.schema)
    dimension_table.replace(versions)
    return dimension_table.read()


def _iter_payload_batches(
    spark: SparkSession, data_dir: str, feed: Feed, count: int
) -> Iterator[DataFrame]:
    """Split a feed's payloads into ``count`` roughly equal batches by ``payload_id``, which is assigned on arrival."""
    payloads = read_table(spark, data_dir, feed.payload_table)
    boundaries = payloads.approxQuantile(
        "payload_id", [batch_index / count for batch_index in range(1, count)], 0.01
    )
    batch_index_sql = " + ".join(
        ["0", *(f"int(payload_id > {boundary!r}D)" for boundary in boundaries)]
    )
    return (
        ensure_min_partitions(payloads.filter(f"{batch_index_sql} = {batch_index}"))
        for batch_index in range(count)
    )


def accumulate_match_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_count: int = NUM_LOAD_BATCHES,
) -> DataFrame:
    """Upsert all match payloads, batch by batch, into a history table that retains past seasons."""
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in _iter_payload_batches(spark, data_dir, MATCHES, load_count):
        history = upsert_match_history(warehouse, batch)
    return history


def dim_team_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_count: int = NUM_LOAD_BATCHES,
) -> DataFrame:
    """Upsert all team payloads, batch by batch, into the SCD type 2 team dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in _iter_payload_batches(spark, data_dir, TEAMS, load_count):
        dimension = upsert_team_history(warehouse, batch)
    return dimension
