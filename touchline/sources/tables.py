"""Input tables and their declared schemas. All fields are nullable so that invalid rows can still be loaded."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.files import Folder

_ID_NAME_STRUCT = "STRUCT<id: BIGINT, name: STRING>"
_GOALS_STRUCT = "STRUCT<home: STRING, away: STRING>"

# Field names match the JSON responses because JSON parsing is case-sensitive. Table columns are not.
# Goals and the declared winner are strings because the service sends mixed types for both.
_MATCH_STATE_SCHEMA = f"""
    id BIGINT,
    competition STRUCT<id: BIGINT, name: STRING, type: STRING>,
    season STRUCT<id: BIGINT, startDate: DATE, endDate: DATE, winner: STRING>,
    utcDate TIMESTAMP,
    status STRING,
    matchday BIGINT,
    lastUpdated TIMESTAMP,
    homeTeam {_ID_NAME_STRUCT},
    awayTeam {_ID_NAME_STRUCT},
    score STRUCT<fullTime: {_GOALS_STRUCT}, halfTime: {_GOALS_STRUCT}>"""

MATCH_SCHEMA = f"{_MATCH_STATE_SCHEMA}, referees ARRAY<{_ID_NAME_STRUCT}>"

TEAM_SCHEMA = f"""
    id BIGINT, name STRING, tla STRING, crest STRING, address STRING, founded BIGINT,
    venue STRING, coach {_ID_NAME_STRUCT}, lastUpdated TIMESTAMP"""

PAYLOAD_SCHEMA = "payload_id BIGINT, competition_id BIGINT, fetched_at TIMESTAMP, http_status INT, body STRING"

SCHEMAS = {
    "raw_matches": MATCH_SCHEMA.lower(),
    "raw_teams": TEAM_SCHEMA.lower(),
    "match_payloads": PAYLOAD_SCHEMA,
    "team_payloads": PAYLOAD_SCHEMA,
    "match_updates": f"update_id BIGINT, received_at TIMESTAMP, {_MATCH_STATE_SCHEMA.lower()}, match_minute BIGINT",
    "goal_rates": """
        fixture_id BIGINT, season_id BIGINT, team_id BIGINT, opponent_team_id BIGINT,
        is_home BOOLEAN, goal_rate DOUBLE, issued_at TIMESTAMP""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a Parquet file or folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_table_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of an input table's files in bytes."""
    return (Folder(spark, data_dir) / f"{name}.parquet").size()
