"""Table storage, with one Parquet folder per table under a common root."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources.files import Folder
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.scratch import (
    CODEC,
    DataFrameWithMetrics,
    store_with_metrics,
    create_scratch_folder,
)

# Higher zstd levels find coincidental matches in hash keys, which take more space to encode than the literal digits.
_COMPRESSION_OPTIONS = {"parquet.compression.codec.zstd.level": "1"}


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort so that each output file holds one sorted range of ``columns``.

    Rows are salted with their source partition ID, so a hot key can span several files.
    """
    return df.repartitionByRange(*columns, F.spark_partition_id()).sortWithinPartitions(
        *columns
    )


class _TablePaths(NamedTuple):
    """The folders involved in a table swap.

    ``table`` is the live data. ``spare`` stages writes and afterwards holds the replaced data. During a swap,
    ``aside`` holds the old table (full overwrite) or ``incoming`` holds the new partitions (partition overwrite).
    """

    table: Folder
    spare: Folder
    aside: Folder
    incoming: Folder


class Warehouse:
    """Manages the tables under a root folder. Without a root, they exist only for the lifetime of the application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root) if root else create_scratch_folder(spark)
        self._written: dict[str, StructType] = {}
        self._views: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return (self.root / name).path

    def has(self, name: str) -> bool:
        """Return whether a table exists in storage."""
        self._finish_swap(name)
        return (self.root / name).exists()

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a published view or a stored table. An empty partitioned table requires a schema."""
        if name in self._views:
            return self._views[name]
        self._finish_swap(name)
        schema = schema or self._written.get(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return the stored rows. A failed write leaves the table unchanged.

        The rows are written to the table's staging folder, which is then swapped with the live folder.
        """
        table_dir, staging_dir, backup_dir, _ = self._write_spare(
            name, df, partition_by
        )
        if table_dir.exists():
            table_dir.move_to(backup_dir)
        else:
            staging_dir.move_to(table_dir)
        self._written[name] = df.schema
        return self.read(name)

    def replace_measured(
        self, name: str, df: DataFrame, *aggregates: str
    ) -> DataFrameWithMetrics:
        """Like :meth:`replace`, but also return named aggregate metrics collected in the same pass."""
        return store_with_metrics(partial(self.replace, name), df, *aggregates)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the whole table.

        The new partitions are written to the staging folder and committed with a single rename. They are then
        swapped with the old ones one at a time. If interrupted, the next reader or writer completes the swap.
        """
        _, staging_dir, _, incoming_dir = self._write_spare(name, df, partition_column)
        staging_dir.move_to(incoming_dir)
        return self.read(name, df.schema).select(*df.columns)

    def _places(self, name: str) -> _TablePaths:
        return _TablePaths(
            self.root / name,
            *(
                self.root / f"_spare/{name}{suffix}"
                for suffix in ("", ".aside", ".incoming")
            ),
        )

    def _write_spare(
        self, name: str, df: DataFrame, partition_by: str | None
    ) -> _TablePaths:
        self._finish_swap(name)
        paths = self._places(name)
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode="static", **_COMPRESSION_OPTIONS
        )
        writer.parquet(paths.spare.path, partitionBy=partition_by, compression=CODEC)
        return paths

    def _finish_swap(self, name: str) -> None:
        """Roll any pending swap forward. This is safe because old data moves only after new data is fully written."""
        table_dir, staging_dir, backup_dir, incoming_dir = self._places(name)
        if backup_dir.exists():
            if not table_dir.exists():
                staging_dir.move_to(table_dir)
            backup_dir.move_to(staging_dir)
        if incoming_dir.exists():
            existing_partitions = set(table_dir.create().names())
            for partition in incoming_dir.data_names():
                if partition in existing_partitions:
                    (table_dir / partition).move_to(staging_dir / partition)
                (incoming_dir / partition).move_to(table_dir / partition)
            incoming_dir.move_to(staging_dir / "_markers")

    def publish_view(self, name: str, df: DataFrame) -> None:
        """Register a DataFrame as a temporary view in the session.

        This warehouse keeps reading its own view even if another warehouse later registers the same name.
        """
        df.createOrReplaceTempView(name)
        self._views[name] = self.spark.table(name)

    def publish_table(self, name: str) -> DataFrame:
        """Register a stored table in the catalog, replacing any external table or temporary view of the same name."""
        catalog = self.spark.catalog
        catalog.dropTempView(name)
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"The catalog already holds a table {name} with data of its own"
                )
            self.spark.sql(f"DROP TABLE {name}")
        return catalog.createTable(
            name, (self.root / name).uri(), "parquet", self.read(name).schema
        )

    def keyed(
        self,
        name: str,
        key: Sequence[str],
        schema: StructType | None = None,
        bucketed: bool = False,
    ) -> KeyedTable:
        """Return a table that is upserted by key rather than overwritten. A new table requires a schema."""
        return KeyedTable(self.root / name, key, schema, bucketed=bucketed)
