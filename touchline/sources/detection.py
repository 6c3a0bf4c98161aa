"""JSON schema inference and field profiling."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from touchline.functions.expressions import literal_table
from touchline.sources.scratch import create_scratch_folder

FIELD_REPORT_SCHEMA = (
    "field_path STRING, kind STRING, rows_with_value BIGINT, total_rows BIGINT"
)

# Schema inference only uses decimal for integers that overflow 64 bits.
_JSON_KIND_BY_TYPE = {
    "long": "integer",
    "decimal": "integer",
    "double": "number",
    "boolean": "boolean",
}


class _LeafField(NamedTuple):
    path: tuple[str, ...]
    kind: str
    has_value: str


def write_json_lines(df: DataFrame, json_array_col: Column, output_path: str) -> None:
    """Write an array column of JSON strings as JSON Lines. Non-object elements are written as empty objects.

    For duplicate keys within an object, the last value is kept, as when reading with an explicit schema.
    """

    @F.arrow_udf("string")
    def deduplicate_keys(json_strings: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and json.dumps(json.loads(text))
                for text in json_strings.to_pylist()
            ],
            pa.string(),
        )

    elements = df.select(F.explode(json_array_col).alias("element"))
    lines = elements.selectExpr(
        r"IF(startswith(element, '{'), replace(replace(element, '\n'), '\r'), '{}') AS line"
    )
    # Spark's strict parser rejects exactly the lines with duplicate keys at any depth, so only those are rewritten.
    duplicate_key_line = F.when(F.try_parse_json("line").isNull(), F.col("line"))
    lines.select(F.coalesce(deduplicate_keys(duplicate_key_line), "line")).write.mode(
        "overwrite"
    ).text(output_path)


def read_json_with_inferred_schema(spark: SparkSession, input_path: str) -> DataFrame:
    """Read JSON Lines, inferring the schema from every line so that rare fields are included.

    The result belongs to a separate session in which field names are case-sensitive.
    """
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    # Inference treats empty strings as null, so also give it copies of those lines with placeholder text.
    empty_string_pattern = r'([:,\[]\s*)""(?=\s*[,\]}])'
    filled_path = (create_scratch_folder(spark) / "filled").path
    lines = spark.read.text(input_path).filter(F.col("value").contains('""'))
    lines.select(
        F.regexp_replace("value", empty_string_pattern, '$1"text"')
    ).write.text(filled_path)
    return case_sensitive_spark.read.schema(
        case_sensitive_spark.read.json(
            [input_path, filled_path], samplingRatio=1.0
        ).schema
    ).json(input_path)


def build_field_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return one row per leaf field, with its dotted path, JSON type, and non-null and total row counts."""
    leaves = list(_iter_leaf_fields(df.schema, "", ()))
    total_rows, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count_if({leaf.has_value})" for leaf in leaves)
    ).first()
    rows = [
        (".".join(leaf.path), leaf.kind, count, total_rows)
        for leaf, count in zip(leaves, non_null_counts, strict=True)
    ]
    return literal_table(spark, rows, FIELD_REPORT_SCHEMA)


def _iter_leaf_fields(
    data_type: DataType, sql_expr: str, path: tuple[str, ...], depth: int = 0
) -> Iterator[_LeafField]:
    """Recursively yield the leaf fields under ``sql_expr``. Arrays do not add a path segment."""
    if isinstance(data_type, StructType):
        for field in data_type:
            quoted_name = "`" + field.name.replace("`", "``") + "`"
            yield from _iter_leaf_fields(
                field.dataType,
                f"{sql_expr}.{quoted_name}" if sql_expr else quoted_name,
                (*path, field.name),
                depth,
            )
    elif isinstance(data_type, ArrayType):
        lambda_var = f"item{depth}"
        for leaf in _iter_leaf_fields(
            data_type.elementType, lambda_var, path, depth + 1
        ):
            yield leaf._replace(
                has_value=f"exists({sql_expr}, {lambda_var} -> {leaf.has_value})"
            )
    else:
        yield _LeafField(
            path,
            _JSON_KIND_BY_TYPE.get(data_type.typeName(), "text"),
            f"{sql_expr} IS NOT NULL",
        )
