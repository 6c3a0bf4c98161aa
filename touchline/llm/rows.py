"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack all columns into a single ``row`` struct so they cannot collide with intermediate columns."""
    return df.select(F.struct("*").alias("row"))


def unpack_rows(
    df: DataFrame, *column_names: str, **expressions: Column | str
) -> DataFrame:
    """Expand the ``row`` struct and add the named intermediate columns and expressions.

    An added column replaces the struct field with the same name.
    """
    added_columns = {name: F.col(name) for name in column_names}
    added_columns |= {
        name: F.expr(value) if isinstance(value, str) else value
        for name, value in expressions.items()
    }
    input_columns = {}
    for name in df.schema["row"].dataType.names:
        input_columns[name.lower() if name.lower() in added_columns else name] = F.col(
            "row"
        ).getField(name)
    return df.select(
        *(
            column.alias(name)
            for name, column in (input_columns | added_columns).items()
        )
    )
