"""Land API responses from the match data service as JSON files and parse their bodies.

A payload is the response to a single request. It is *usable* if the request succeeded and its body is a single
well-formed JSON object in which the feed's array has at least one element.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources.files import Folder
from touchline.sources.partitions import ensure_min_partitions
from touchline.sources.tables import (
    MATCH_SCHEMA,
    PAYLOAD_SCHEMA,
    TEAM_SCHEMA,
    read_table,
)

HTTP_SUCCESS_FILTER = "http_status < 400"

# Pre-filter that needs no JSON parsing: every usable body ends with a closing brace and contains a non-empty array.
USABLE_PAYLOAD_PREFILTER = rf"{HTTP_SUCCESS_FILTER} AND endswith(btrim(body, ' \t\r\n'), '}}') AND body RLIKE r'\[\s*[^\s\]]'"

PAYLOAD_COLUMNS = ("competition_id", "payload_id", "fetched_at")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# JSON key used to wrap bodies before parsing. It is random so that a body cannot spoof the wrapper.
_SENTINEL = f"mark_{uuid.uuid4().hex}"

# Parsed as strings first, because the JSON parser would accept any number as a timestamp.
_TIMESTAMP_FIELDS = ("utcDate", "lastUpdated")


class Feed(NamedTuple):
    """A response type, defined by its JSON array key, payload and raw tables, and element schema."""

    name: str
    payload_table: str
    raw_table: str
    element_schema: str

    def narrowed(self, *fields: str) -> Feed:
        """Return a copy with the element schema pruned to ``fields``, which makes parsing much cheaper."""
        schema = StructType.fromDDL(self.element_schema)
        return self._replace(
            element_schema=StructType([schema[field] for field in fields]).toDDL()
        )

    def parsed_schema(self) -> str:
        """Return the element schema used for JSON parsing, with timestamps typed as strings."""
        return self.element_schema.replace(" TIMESTAMP", " STRING")

    def loaded_schema(self) -> StructType:
        """Return the element schema prefixed with the payload's ID and fetch time columns."""
        payload_schema = StructType.fromDDL(PAYLOAD_SCHEMA)
        return StructType(
            [
                *(payload_schema[name] for name in PAYLOAD_COLUMNS),
                *StructType.fromDDL(self.element_schema),
            ]
        )


MATCHES = Feed("matches", "match_payloads", "raw_matches", MATCH_SCHEMA)
TEAMS = Feed("teams", "team_payloads", "raw_teams", TEAM_SCHEMA)


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved response bodies as payloads, one per file, using the file modification time as ``fetched_at``."""
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).selectExpr(
        "xxhash64(_metadata.file_path) AS payload_id",
        "try_cast(get_json_object(value, '$.competition.id') AS BIGINT) AS competition_id",
        "_metadata.file_modification_time AS fetched_at",
        "200 AS http_status",
        "value AS body",
    )


def read_payloads(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's payloads for parsing from the folder named after it, falling back to its input table."""
    response_folder = Folder(spark, data_dir) / feed.name
    if response_folder.exists():
        return read_response_files(spark, response_folder.path)
    return ensure_min_partitions(read_table(spark, data_dir, feed.payload_table))


def land_payloads(payloads: DataFrame, folder: str) -> None:
    """Write successful responses as compressed JSON Lines files, leaving each body unmodified."""
    payloads.filter(HTTP_SUCCESS_FILTER).write.json(
        folder, mode="overwrite", compression="lz4", timestampFormat=_TIMESTAMP_FORMAT
    )


def read_landed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`land_payloads`, lifting the parser's string length limit to allow large bodies."""
    return (
        spark.read.schema(PAYLOAD_SCHEMA)
        .options(mode="FAILFAST", maxStringLen=2**31 - 1)
        .json(folder)
    )


def _extract_from_body(
    body: Column | str, fields_ddl: str, extract: Callable[[Column], Column]
) -> Column:
    """Parse the given fields and apply ``extract``; return null unless the body is a single error-free JSON value.

    Spark's parser stops after the first JSON value and tolerates some errors inside it. Wrapping the body in an array,
    with a sentinel as the second and last element, detects trailing text; the corrupt record column catches the rest.
    """
    parsed = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":['), body, F.lit(f',{{"{_SENTINEL}":true}}]}}')
        ),
        f"{_SENTINEL} ARRAY<STRUCT<{fields_ddl}{_SENTINEL}: BOOLEAN>>, damage STRING",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"},
    )

    def extract_if_valid(wrapper: Column) -> Column:
        values = wrapper[_SENTINEL]
        return F.when(
            F.get(values, 1)[_SENTINEL] & wrapper["damage"].isNull(),
            extract(F.get(values, 0)),
        )

    # Bind the wrapper to a lambda variable so it is parsed only once, however often its fields are referenced.
    return F.get(F.transform(F.array(parsed), extract_if_valid), 0)


def _parse_body_array(body: Column | str, feed: Feed, element_type: str) -> Column:
    return _extract_from_body(
        body,
        f"{feed.name}: ARRAY<{element_type}>, ",
        lambda response: response[feed.name],
    )


def _parse_iso_timestamp(column: str) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no time zone. Other values become null."""
    with_timezone = rf"""CASE WHEN {column} RLIKE r'^\d{{4}}-\d\d-\d\d[T ][\d:.]+[Z+-]' THEN {column}
                      WHEN {column} RLIKE r'^\d{{4}}-\d\d-\d\d[T ]' THEN {column} || 'Z'
                      WHEN {column} RLIKE r'^\d{{4}}-\d\d-\d\d$' THEN {column} || 'T00:00:00Z' END"""
    return F.expr(f"try_cast({with_timezone} AS TIMESTAMP)")


def extract_element_json(feed: Feed, body: Column | str = "body") -> Column:
    """Return each element of ``body`` as a JSON string, or null if the body is malformed or has no array."""
    return _parse_body_array(body, feed, "STRING")


def body_elements(feed: Feed, body: Column | str = "body") -> Column:
    """Parse ``body`` into an array of structs, or null if the body is malformed or has no array.

    Missing and unparseable fields are null. Only bodies that do not match the declared schema are
    parsed again, element by element, so that one bad element does not affect the others.
    """
    schema = feed.parsed_schema()
    per_element_fallback = F.transform(
        extract_element_json(feed, body),
        lambda text: F.from_json(text, schema, _STRICT_JSON_OPTIONS),
    )
    return F.coalesce(
        _parse_body_array(body, feed, f"STRUCT<{schema}>"), per_element_fallback
    )


def body_is_json_object() -> Column:
    """Return whether ``body`` is exactly one well-formed JSON object, regardless of its contents."""
    return F.coalesce(
        _extract_from_body("body", "", lambda response: response.isNotNull()),
        F.lit(False),
    )


def with_elements(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Add an ``elements`` column, which is null or empty unless the payload is usable."""
    return payloads.withColumn(
        "elements", F.when(F.expr(HTTP_SUCCESS_FILTER), body_elements(feed))
    )


def explode_elements(payloads: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``elements`` into one row per element, with its ``position`` and its fields as columns."""
    # With an inner explode, Spark would infer a filter on the array and parse each body twice.
    exploded = payloads.selectExpr(
        *passthrough_columns, "posexplode_outer(elements) AS (position, element)"
    )
    elements = exploded.filter("position IS NOT NULL").select(
        *passthrough_columns, "position", "element.*"
    )
    return elements.withColumns(
        {
            name: _parse_iso_timestamp(name)
            for name in _TIMESTAMP_FIELDS
            if name in elements.columns
        }
    )


def parse_payload_elements(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per element of each usable payload, with its position and the payload's IDs and fetch time."""
    return explode_elements(
        with_elements(payloads.filter(HTTP_SUCCESS_FILTER), feed), *PAYLOAD_COLUMNS
    )
