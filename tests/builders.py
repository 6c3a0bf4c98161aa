"""Builders for input rows. All teams, people and results in the tests are fictional."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import parse_utc
from touchline.operators.validation import get_validated_results
from touchline.sources.tables import SCHEMAS

KICKOFF = parse_utc("2025-08-15T19:00")

_JSON_FIELD_NAMES = (
    "startDate",
    "endDate",
    "utcDate",
    "lastUpdated",
    "homeTeam",
    "awayTeam",
    "fullTime",
    "halfTime",
)


def make_match(
    match_id, home, away, score=None, *, season=2025, competition=1, day=0, **overrides
) -> dict:
    """Build a raw match row, marked finished if it has a score. ``overrides`` replace entire top-level columns."""
    goals = [None if value is None else str(value) for value in score or (None, None)]
    return {
        "id": match_id,
        "competition": {"id": competition, "name": "Test League", "type": "LEAGUE"},
        "season": {
            "id": season,
            "startdate": date(2025, 8, 15),
            "enddate": date(2026, 5, 24),
            "winner": None,
        },
        "utcdate": KICKOFF + timedelta(days=day),
        "status": "FINISHED" if score else "TIMED",
        "matchday": int(day) // 7 + 1,
        "lastupdated": KICKOFF,
        "hometeam": {"id": home},
        "awayteam": {"id": away},
        "score": {"fulltime": {"home": goals[0], "away": goals[1]}},
        **overrides,
    }


def make_team(team_id, coach="Coach", **overrides) -> dict:
    return {
        "id": team_id,
        "name": f"Team {team_id}",
        "coach": {"name": coach},
        "venue": f"Ground {team_id}",
        "founded": 1900,
        "crest": f"https://example.org/{team_id}.png",
        "lastupdated": KICKOFF,
        **overrides,
    }


def update(
    update_id, state: dict, minute: float, delay: float = 0, **overrides
) -> dict:
    """Build a feed row for a change made ``minute`` minutes after ``KICKOFF`` and received ``delay`` minutes later."""
    updated_at = KICKOFF + timedelta(minutes=minute)
    timestamps = {
        "lastupdated": updated_at,
        "received_at": updated_at + timedelta(minutes=delay),
    }
    return {**state, "update_id": update_id, **timestamps, **overrides}


def make_payload(payload_id, body, *, competition=1, day=0, status=200) -> dict:
    return {
        "payload_id": payload_id,
        "competition_id": competition,
        "fetched_at": KICKOFF + timedelta(days=day),
        "http_status": status,
        "body": body,
    }


def make_response_body(key: str, records: list, **json_kwargs) -> str:
    """Serialize records as a JSON response body, using the API's field names and timestamp format."""
    api_field_names = {name.lower(): name for name in _JSON_FIELD_NAMES}

    def to_api_format(value):
        if isinstance(value, dict):
            return {
                api_field_names.get(name, name): to_api_format(item)
                for name, item in value.items()
            }
        return (
            value.isoformat().replace("+00:00", "Z")
            if isinstance(value, date | datetime)
            else value
        )

    return json.dumps(
        {"count": len(records), key: [to_api_format(record) for record in records]},
        **json_kwargs,
    )


def make_goal_rates(
    fixture_id, home, away, home_rate, away_rate, *, season=2025, issued_at=KICKOFF
) -> list[dict]:
    """Build the home and away goal rate input rows for a fixture."""
    common_fields = {
        "fixture_id": fixture_id,
        "season_id": season,
        "issued_at": issued_at,
    }
    return [
        {
            **common_fields,
            "team_id": home,
            "opponent_team_id": away,
            "is_home": True,
            "goal_rate": home_rate,
        },
        {
            **common_fields,
            "team_id": away,
            "opponent_team_id": home,
            "is_home": False,
            "goal_rate": away_rate,
        },
    ]


def make_four_team_season() -> list[dict]:
    """Build a season with ten results and two unplayed fixtures, in which only teams 1 and 2 can still win the title."""
    games = [
        (1, 2, (2, 0)),
        (3, 4, (1, 1)),
        (2, 3, (1, 2)),
        (4, 1, (0, 1)),
        (1, 3, (1, 1)),
        (2, 4, (3, 1)),
        (2, 1, (2, 1)),
        (4, 3, (2, 2)),
        (3, 2, (0, 1)),
        (1, 4, (3, 1)),
        (3, 1, None),
        (4, 2, None),
    ]
    return [
        make_match(101 + index, *game, day=index // 2 * 7)
        for index, game in enumerate(games)
    ]


def _build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from the rows, using the schema of the named input table."""
    return spark.createDataFrame(_build_arrow_table(table_name, rows))


def create_results_df(spark: SparkSession, matches: list[dict]) -> DataFrame:
    return get_validated_results(create_input_df(spark, "raw_matches", matches))


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            _build_arrow_table(table_name, rows_by_table.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)
