"""Range partitioning for expensive DataFrames, using boundaries sampled from a cheaper source.

Spark's built-in range partitioning evaluates its input twice, once just to sample the keys. When the keys can be
derived from a few columns of an upstream table, sampling those instead lets the intermediate joins run only once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import comma_separated
from touchline.functions.search import binary_search_exprs
from touchline.sources.partitions import get_task_slots

# Approximate row limits per range. The maximum lets a task sort its range without spilling.
# Smaller ranges keep all cores busy, and the minimum avoids small files.
MOST_ROWS, FEWEST_ROWS = 1_000_000, 20_000

_SAMPLES_PER_RANGE = 100


class KeyRanges:
    """Range partitioner over the columns of ``keys``, with roughly the same number of rows in each range.

    The keys only affect balance: every row maps to some range. Hot keys are salted across adjacent ranges.
    There are ``count`` ranges, each holding at most about ``max_rows_per_range`` rows of ``keys``.
    """

    def __init__(self, keys: DataFrame, max_rows_per_range: int | None = None):
        self._columns = keys.columns
        row_count = keys.count()
        parallelism = min(get_task_slots(keys.sparkSession), row_count // FEWEST_ROWS)
        self.count = max(
            math.ceil(row_count / (max_rows_per_range or MOST_ROWS)), parallelism, 1
        )
        sample = keys.sample(
            min(_SAMPLES_PER_RANGE * self.count / max(row_count, 1), 1.0), seed=0
        )
        sorted_sample = sample.selectExpr(
            self._key("monotonically_increasing_id()")
        ).agg(F.sort_array(F.collect_list("_key")).alias("keys"))
        is_boundary = f"place > 0 AND place * {self.count}L % size(keys) < {self.count}"
        bounds_json = sorted_sample.selectExpr(
            f"to_json(filter(keys, (key, place) -> {is_boundary}))"
        ).first()[0]
        self._bounds = F.from_json(
            F.lit(bounds_json), sorted_sample.schema["keys"].dataType
        )

    def numbered(self, df: DataFrame, output_column: str, spread_by: str) -> DataFrame:
        """Add each row's zero-based range ID as ``output_column``. ``spread_by`` is hashed to salt hot keys."""
        keyed_df = df.selectExpr("*", self._key(spread_by))
        search_exprs = binary_search_exprs(
            output_column, "_key", "_bounds", self.count - 1
        )
        return (
            keyed_df.withColumn("_bounds", self._bounds)
            .selectExpr("*", *search_exprs)
            .select(*df.columns, output_column)
        )

    def cluster(
        self, df: DataFrame, spread_by: str, **derived_columns: str
    ) -> DataFrame:
        """Repartition so that each partition holds one sorted range. ``spread_by`` is hashed to salt hot keys.

        ``derived_columns`` maps column names to SQL over the other columns. They are recomputed instead of shuffled.
        """
        with_range_id = self.numbered(
            df, "_range", f"{spread_by}, spark_partition_id()"
        )
        repartitioned = with_range_id.drop(*derived_columns).repartitionById(
            self.count, "_range"
        )
        with_derived = repartitioned.withColumns(
            {name: F.expr(expr) for name, expr in derived_columns.items()}
        )
        return with_derived.select(*df.columns).sortWithinPartitions(*self._columns)

    def _key(self, salt_expr: str) -> str:
        return f"struct({comma_separated(self._columns)}, xxhash64({salt_expr}) AS _spread) AS _key"
