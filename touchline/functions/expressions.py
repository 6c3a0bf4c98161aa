"""Helpers for building Spark SQL expressions and small literal DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods that have no ``selectExpr`` counterpart."""
    return [F.expr(expression) for expression in expressions]


def comma_separated(names: Iterable[str]) -> str:
    """Join names or expressions into a comma-separated SQL list."""
    return ", ".join(names)


def let(body: str, **bindings: str) -> str:
    """Return SQL that evaluates each binding once and makes it available to ``body``.

    A plain alias may be inlined into a lambda and re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a report or a model, whose exact size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
