import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import oddities
from tests.builders import (
    create_input_df,
    make_match,
    make_payload,
    make_response_body,
    update,
)
from tests.support import assert_same_rows, parse_utc, get_final_plan, run_sql, values
from touchline.operators import loads
from touchline.plans import ingestion, quality
from touchline.plans.sql import build_query
from touchline.sources.payloads import MATCHES, body_elements
from touchline.sources.warehouse import Warehouse


def make_matches_response(*match_ids):
    return make_response_body(
        "matches", [make_match(match_id, 1, 2) for match_id in match_ids]
    )


def test_load_overwrites_only_competitions_with_newer_valid_response(
    spark, tables, warehouse_dir
):
    def load(*payloads):
        stored_df = ingestion.ingest_matches(
            spark, tables(match_payloads=payloads), warehouse_dir
        )
        return values(stored_df, "competition_id", "match_id")

    first = make_payload(1, make_matches_response(10, 11), day=5), make_payload(
        2, make_matches_response(20), competition=2, day=5
    )
    assert load(*first) == [(1, 10), (1, 11), (2, 20)]
    newer = make_payload(3, make_matches_response(12, 12), day=6)
    older = make_payload(4, make_matches_response(21), competition=2, day=1)
    assert load(newer, older) == [(1, 12), (1, 12), (2, 20)]

    stored_files = sorted(Path(warehouse_dir, "raw_matches").rglob("*"))
    unusable_payloads = [
        make_payload(5, make_matches_response(), day=9),
        make_payload(6, make_matches_response(13), day=9, status=500),
        make_payload(7, make_matches_response(14)[:-3], day=9),
    ]
    assert load(*first, *unusable_payloads) == [(1, 12), (1, 12), (2, 20)]
    assert sorted(Path(warehouse_dir, "raw_matches").rglob("*")) == stored_files
    assert values(
        spark.read.json(f"{warehouse_dir}/landing/matches"), "payload_id"
    ) == [(5,), (7,)]
    assert values(spark.read.parquet(f"{warehouse_dir}/raw_matches"), "id") == [
        (12,),
        (12,),
        (20,),
    ]


def test_load_preserves_other_competitions_in_same_bucket(spark, tables, warehouse_dir):
    first = [
        make_payload(i, make_matches_response(i), competition=i) for i in range(60)
    ]
    ingestion.ingest_matches(spark, tables(match_payloads=first), warehouse_dir)
    second = [make_payload(99, make_matches_response(99), competition=0)]
    stored_df = ingestion.ingest_matches(
        spark, tables(match_payloads=second), warehouse_dir
    )
    assert values(stored_df, "match_id") == [
        (match_id,) for match_id in [*range(1, 60), 99]
    ]


def test_superseded_bodies_are_not_parsed_even_if_later_ones_are_malformed(
    spark, monkeypatch
):
    def parse_or_raise(feed, body):
        return F.when(body.contains("superseded"), F.raise_error("parsed")).otherwise(
            body_elements(feed, body)
        )

    monkeypatch.setattr(loads, "body_elements", parse_or_raise)
    # Each competition in the loop has an older and a newer valid body, then N deliberately malformed ones (N = its id).
    superseded = '{"matches":[{"status":"superseded"}]}'
    malformed = '{"matches":[{}'
    payloads = [make_payload(i, malformed, competition=5) for i in range(3)]
    for competition in (0, 1, 3, 11, None):
        for i, body in enumerate(
            [
                superseded,
                make_matches_response(competition or 0),
                *[malformed] * (competition or 0),
            ]
        ):
            payloads.append(
                make_payload(len(payloads), body, competition=competition, day=i // 2)
            )
    loaded_df, count = loads.parse_latest_elements(
        create_input_df(spark, "match_payloads", payloads), MATCHES
    )
    assert (values(loaded_df, "competition_id", "id"), count) == (
        [(None, 0), (0, 0), (1, 1), (3, 3), (11, 11)],
        5,
    )


def test_duplicate_json_keys_keep_last_value_with_declared_or_inferred_schema(
    spark, tables, warehouse_dir
):
    duplicate_keys = r'"status":"TIMED","status":"FINISHED","referees":[{"id":"x","\u0069d":4}],"odds":{"a":1},"odds":2.0'
    data_dir = tables(
        match_payloads=[
            make_payload(1, f'{{"matches":[{{"id":1,{duplicate_keys}}},{{"id":2}}]}}')
        ]
    )
    assert values(
        ingestion.load_with_detected_schema(spark, data_dir, warehouse_dir)
    ) == [
        ("id", "integer", 2, 2),
        ("odds", "number", 1, 2),
        ("referees.id", "integer", 1, 2),
        ("status", "text", 1, 2),
    ]
    inferred = values(
        spark.read.parquet(f"{warehouse_dir}/raw_matches_detected"), "id", "status"
    )
    declared = values(ingestion.ingest_matches(spark, data_dir), "match_id", "status")
    assert inferred == declared == [(1, "FINISHED"), (2, None)]


def test_timestamps_must_be_iso_8601_strings(spark, tables):
    times = [
        5,
        "5",
        "2026",
        "2026-01-02",
        "2026-01-02T03:04:05",
        "2026-01-02T03:04:05.5+01:00",
        "2026-13-02T03:04:05Z",
    ]
    body = json.dumps(
        {
            "matches": [
                {"id": match_id, "utcDate": time} for match_id, time in enumerate(times)
            ]
        }
    )
    stored_df = ingestion.ingest_matches(
        spark, tables(match_payloads=[make_payload(1, body)])
    )
    rows = values(stored_df, "match_id", "match_date")
    valid_times = [
        parse_utc("2026-01-02"),
        parse_utc("2026-01-02T03:04:05"),
        parse_utc("2026-01-02T02:04:05.5"),
    ]
    assert [time for _, time in rows] == [None, None, None, *valid_times, None]


def test_schema_inference_preserves_empty_strings_and_case_sensitive_names(
    spark, tables
):
    body = json.dumps(
        {"matches": [{"mixed": "", "soldOut": True}, {"mixed": 5, "soldout": 1}]}
    )
    report = ingestion.load_with_detected_schema(
        spark, tables(match_payloads=[make_payload(1, body)])
    )
    assert values(report) == [
        ("mixed", "text", 2, 2),
        ("soldOut", "boolean", 1, 2),
        ("soldout", "integer", 1, 2),
    ]


def test_malformed_field_does_not_affect_other_fields(spark, tables):
    # Most fields in this element are deliberately malformed.
    element = {
        "id": 1,
        "season": {"startDate": "soon", "id": 5, "winner": {"name": "Ünïted", "id": 8}},
        "homeTeam": "unknown",
        "awayTeam": {"id": 2, "brandNew": [1, {"a": 2}]},
        "utcDate": "tomorrow at noon",
        "matchday": "first",
        "referees": {"id": 3},
        "score": {"fullTime": {"home": 2, "away": "x"}},
        "status": "Łive\n",
    }
    body = json.dumps({"matches": [element]}, indent=2)
    loaded_df = ingestion.ingest_matches(
        spark, tables(match_payloads=[make_payload(1, body)])
    )
    assert values(loaded_df) == [
        (1, 1, 1, 5, 8, None, 2, None, None, "Łive\n", "2", "x")
    ]


def test_large_body_is_parsed_without_truncation(spark, tables):
    body = json.dumps({"note": "x" * 21_000_000, "teams": [{"id": 1}]})
    assert values(
        ingestion.ingest_teams(spark, tables(team_payloads=[make_payload(1, body)])),
        "team_id",
    ) == [(1,)]


def test_ingestion_falls_back_to_response_files_without_payload_table(spark, tmp_path):
    (tmp_path / "teams").mkdir()
    for age, (competition, team_ids) in enumerate(
        [(7, []), (7, [1, 2]), (7, [3]), (8, [4])]
    ):
        file = tmp_path / "teams" / f"{age}.json"
        body = {
            "competition": {"id": competition},
            "teams": [{"id": team_id} for team_id in team_ids],
        }
        file.write_text(json.dumps(body, indent=4))
        os.utime(file, (0, 1000 - age))
    assert values(
        ingestion.ingest_teams(spark, str(tmp_path)), "competition_id", "team_id"
    ) == [(7, 1), (7, 2), (8, 4)]


def test_schema_inference_reports_every_leaf_field(spark, tables):
    elements = [
        {
            "id": 1,
            "a.b": 1.5,
            "never": None,
            "none": [],
            "winner": None,
            "referees": [],
            "goals": 1,
            "huge": 10**20,
        },
        {
            "id": 1,
            "a.b": 2,
            "winner": {"id": 3},
            "referees": [{"id": None}, {"id": 4, "tags": ["x"]}],
            "goals": "x",
        },
        {
            "id": None,
            "soldOut": False,
            "referees": [{}],
            "utcDate": "2026-01-01T00:00:00Z",
            "grid": [[], [1]],
        },
    ]
    payloads = [
        make_payload(1, json.dumps({"matches": elements}, indent=1)),
        make_payload(2, make_matches_response(5), status=500),
    ]
    report = ingestion.load_with_detected_schema(spark, tables(match_payloads=payloads))
    assert values(report) == [
        ("a.b", "number", 2, 3),
        ("goals", "text", 2, 3),
        ("grid", "integer", 1, 3),
        ("huge", "integer", 1, 3),
        ("id", "integer", 2, 3),
        ("never", "text", 0, 3),
        ("none", "text", 0, 3),
        ("referees.id", "integer", 1, 3),
        ("referees.tags", "text", 1, 3),
        ("soldOut", "boolean", 1, 3),
        ("utcDate", "text", 1, 3),
        ("winner.id", "integer", 1, 3),
    ]


def test_unparseable_payloads_are_quarantined_with_their_bodies(
    spark, tables, warehouse_dir
):
    data_dir = tables(
        match_payloads=[
            make_payload(1, make_matches_response(1)),
            make_payload(2, "<html>"),
        ],
        team_payloads=[make_payload(2, None), make_payload(3, "{}")],
    )
    ingestion.payload_audit(spark, data_dir, warehouse_dir)
    quarantined_df = Warehouse(spark, warehouse_dir).read("unreadable_payloads")
    assert values(quarantined_df, "feed", "payload_id", "body") == [
        ("matches", 2, "<html>"),
        ("teams", 2, None),
    ]


@pytest.mark.parametrize(
    ("upsert", "table", "expected"),
    [
        (ingestion.upsert_match_history, "match_payloads", "accumulate_match_history"),
        (ingestion.upsert_team_history, "team_payloads", "dim_team_history"),
    ],
)
def test_history_upsert_is_idempotent_and_order_independent(
    spark, odd_dir, warehouse_dir, upsert, table, expected
):
    payloads = sorted(
        oddities.generate_tables()[table], key=lambda row: row["fetched_at"]
    )
    newer, older = payloads[20:], payloads[:20]
    for batch in (newer, older, older):
        history_df = upsert(
            Warehouse(spark, warehouse_dir), create_input_df(spark, table, batch)
        )
    assert_same_rows(history_df, run_sql(build_query(expected), odd_dir))


def test_source_freshness_matches_hand_computed_values(spark, tables):
    matches_body = make_response_body(
        "matches", [make_match(1, 1, 2, (1, 0)), make_match(2, 1, 2, day=400)]
    )
    teams_body = '{"teams":[{"id":1}]}'
    # Competition 1 is up to date. 2 has an unfinished past match, a failed fetch and newer updates. 3 has no teams.
    payloads = [
        make_payload(1, matches_body, day=2),
        make_payload(2, make_matches_response(5), competition=2, day=1),
        make_payload(4, matches_body, competition=3),
    ]
    data_dir = tables(
        match_payloads=[
            *payloads,
            make_payload(3, None, competition=2, day=3, status=500),
            make_payload(5, matches_body, day=999),
        ],
        team_payloads=[
            make_payload(1, teams_body),
            make_payload(2, teams_body, competition=2),
        ],
        match_updates=[
            update(1, make_match(1, 1, 2), 5),
            *(update(n, make_match(5, 1, 2, competition=2), 9000) for n in (2, 3)),
        ],
    )
    day_0, day_1, day_2 = (parse_utc(f"2025-08-{day}T19:00") for day in (15, 16, 17))
    assert values(quality.source_freshness(spark, data_dir)) == [
        (1, day_2, day_0, 0, 0, 0, False),
        (2, day_1, day_0, 1, 1, 1, True),
        (3, day_0, None, 0, 0, 0, True),
    ]


def test_filter_new_payloads_does_not_shuffle_bodies(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    payloads_df = spark.range(9).selectExpr(
        "id % 3 AS competition_id",
        "id AS payload_id",
        "timestamp_seconds(id) AS fetched_at",
        "'{}' AS body",
    )
    stored_df = payloads_df.filter("payload_id IN (3, 7)")
    new_payloads_df = loads.filter_new_payloads(payloads_df, stored_df.union(stored_df))
    assert values(new_payloads_df, "payload_id") == [(2,), (5,), (6,), (8,)]
    assert "Exchange hashpartitioning" not in get_final_plan(new_payloads_df)
