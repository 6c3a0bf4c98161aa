"""Test helpers for comparing results and running the jobs' SQL queries."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.sources.keyed_table import MIN_BUCKETS
from touchline.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(query).to_arrow_table()


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries. Timestamps are timezone-aware, so they compare as instants."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def keyed(data: DataFrame | pa.Table, *key_columns: str) -> dict:
    """Index rows by key and assert that the key is unique. Composite keys are tuples."""
    records = to_records(data)
    by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in records
    }
    assert len(by_key) == len(records), f"{key_columns} is not unique"
    return by_key


def values(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as a list of tuples, sorted with nulls first."""
    return sorted(
        (tuple(row[name] for name in columns or row) for row in to_records(data)),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    # Compare floats last so that floating-point error does not change the row order.
    exact_key = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_key, [round(value, 7) for value in row if isinstance(value, float)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order and small floating-point error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(values(actual), values(expected), strict=True):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def corrupt_other_buckets(spark: SparkSession, warehouse_dir: str, key: int) -> None:
    """Corrupt the files in every bucket except the one for ``key``, so that reading any of them fails."""
    key_bucket = spark.sql(f"SELECT pmod(xxhash64({key}L), {MIN_BUCKETS})").first()[0]
    files = [
        file
        for file in Path(warehouse_dir).glob("*/*/_bucket=*/*")
        if file.parent.name != f"_bucket={key_bucket}"
    ]
    assert files
    for file in files:
        file.write_text("spoilt")
