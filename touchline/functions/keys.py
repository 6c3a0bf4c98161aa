"""Surrogate keys and row hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.expressions import comma_separated

# Placeholder hashed in place of a null key part. Changing it would change existing surrogate keys.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: str) -> Column:
    """Return the lowercase hex MD5 of the parts, cast to strings and joined by ``-``. Never null."""
    return F.expr(surrogate_key_sql(*parts))


def surrogate_key_sql(*parts: str) -> str:
    """Return the SQL expression for :func:`surrogate_key`."""
    parts_sql = comma_separated(
        f"coalesce(CAST({part} AS STRING), '{NULL_KEY_PART}')" for part in parts
    )
    return f"md5(concat_ws('-', {parts_sql}))"


def row_hash_sql(*columns: str) -> str:
    """Return SQL for a null-aware 64-bit hash of the columns.

    Spark's ``xxhash64`` skips nulls, so on its own it cannot tell which of two columns was null.
    """
    return f"xxhash64({comma_separated(f'{name} IS NULL, {name}' for name in columns)})"
