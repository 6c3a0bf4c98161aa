"""Upserts and deletes on plain Parquet."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.expressions import exprs, literal_table
from touchline.operators.sieve import split_by_bloom_filter
from touchline.operators.skew import attach, semi_join_skewed
from touchline.sources.files import Folder
from touchline.sources.scratch import CODEC

# A bucketed table starts with MIN_BUCKETS buckets, and doubles the count whenever they outgrow BUCKET_BYTES each.
MIN_BUCKETS = 16
BUCKET_BYTES = 32 << 20

# Once the oldest live commit exceeds this size, apply a Bloom filter before joins to avoid shuffling the whole table.
SIFTED_BYTES = 1 << 20

# Compaction skips a commit that is more than this many times the size of all later commits combined.
_COMPACTION_RATIO = 2

_BUCKET_COUNT_PREFIX = "_buckets-"


def _compute_bucket_count(size: int) -> int:
    return max(MIN_BUCKETS, 1 << (size // BUCKET_BYTES).bit_length())


class _Commit(NamedTuple):
    """A commit directory: either a single delta, or a compaction of versions ``folded_from`` through ``version``."""

    version: int
    folded_from: int | None = None

    @property
    def first(self) -> int:
        return self.version if self.folded_from is None else self.folded_from

    @property
    def name(self) -> str:
        suffix = {None: "changes", 0: "whole"}.get(
            self.folded_from, f"from{self.first:010d}"
        )
        return f"{self.version:010d}-{suffix}"

    @classmethod
    def named(cls, name: str) -> _Commit | None:
        if match := re.fullmatch(r"(\d+)-(changes|whole|from(\d+))", name):
            return cls(
                int(match[1]), None if match[2] == "changes" else int(match[3] or 0)
            )
        return None


class KeyedTable:
    """A merge-on-read table with upserts by key, at a cost proportional to the size of the change.

    Each commit is a versioned Parquet directory holding all new rows for the affected keys. A commit
    becomes visible only once its write completes, so an interrupted write leaves the previous version
    readable. Reads take each key's rows from the latest commit containing that key, with null-safe key
    matching. Once there are more than ``compact_after`` live commits, the newer ones are compacted into one.
    Much larger older commits are skipped, so a full rewrite happens only when much of the table has changed.

    A ``bucketed`` table partitions each commit by a hash of the first key column, which makes :meth:`lookup` cheap.
    Each commit records its bucket count. A table that outgrows its buckets is fully rewritten with more.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str],
        schema: StructType | None = None,
        compact_after: int = 16,
        bucketed: bool = False,
    ):
        self._folder = folder
        self._key = list(key)
        self._schema = (schema or self._stored_schema()).toNullable()
        self._compact_after = compact_after
        self._bucketed = bucketed

    def is_started(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self._live_commits())

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max((commit.version for commit in self._live_commits()), default=-1)

    def written_since(self, version: int) -> DataFrame:
        """Return all rows written after ``version``, including those that have since been superseded."""
        newer_commits = takewhile(
            lambda commit: commit.version > version, self._commits()
        )
        return self._rows_of(
            [commit for commit in newer_commits if commit.folded_from is None]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        return self._merged(self._live_commits(before))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but semi-joined to ``keys_df`` on the first key column. Scans only matching buckets."""
        commits = self._live_commits(before)
        bucket_filter = None
        if num_buckets := self._buckets(commits):
            bucket_filter = F.col("_bucket").isin(
                keys_df.agg(F.collect_set(self._bucket(num_buckets))).first()[0]
            )
        df = self._merged(commits, bucket_filter)
        if self._is_large(commits):
            df, _ = split_by_bloom_filter(df, keys_df, self._key[0])
        return semi_join_skewed(df, keys_df, self._key[0])

    def start(self, df: DataFrame, expected_bytes: int = 0) -> None:
        """Initialize the table with ``df``. Does nothing if the table already has a commit.

        The bucket count is sized for ``expected_bytes``, so a large table is not rewritten on its first upsert.
        """
        if not self.is_started():
            self._write(
                _Commit(0),
                _compute_bucket_count(expected_bytes) if self._bucketed else 0,
                df,
            )

    def size(self) -> int:
        """Return the total size in bytes of the live commits."""
        return self._size(self._live_commits())

    def replace(
        self, df: DataFrame, keys: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows for its keys, and return the rows as stored.

        Any of ``keys`` with no row in ``df`` are deleted. Streaming callers pass the batch ID as
        ``version``, so a retried batch overwrites its earlier attempt.
        """
        prior_commits = self._live_commits(version)
        if version is None:
            version = prior_commits[-1].version + 1 if prior_commits else 0
        num_buckets = self._buckets(prior_commits)
        # Skip rebucketing right after a full rewrite, since the same version cannot be fully rewritten twice.
        if self._bucketed and not (
            prior_commits and prior_commits[-1].folded_from == 0
        ):
            num_buckets = max(
                num_buckets, _compute_bucket_count(self._size(prior_commits))
            )
        if prior_commits and num_buckets != self._buckets(prior_commits):
            self._fold(prior_commits, 0, num_buckets)
        elif len(prior_commits) > max(self._compact_after, 1):
            self._fold(prior_commits, self._settled(prior_commits), num_buckets)
        commit = _Commit(version)
        self._write(commit, num_buckets, df, keys if prior_commits else None)
        return self._rows_of([commit])

    def _settled(self, commits: Sequence[_Commit]) -> int:
        """Count the oldest commits that are too large to be worth compacting, leaving at least two to compact."""
        sizes = [(self._folder / commit.name).size() for commit in commits]
        num_skipped = 0
        while num_skipped < len(sizes) - 2 and sizes[
            num_skipped
        ] > _COMPACTION_RATIO * sum(sizes[num_skipped + 1 :]):
            num_skipped += 1
        return num_skipped

    def _fold(
        self, commits: Sequence[_Commit], num_skipped: int, num_buckets: int
    ) -> None:
        """Compact all but the oldest ``num_skipped`` commits into one, keeping tombstones if older commits remain."""
        commits_to_compact = commits[num_skipped:]
        removed = (
            self._scan(commits_to_compact)
            .filter("_removed")
            .select(*self._key)
            .distinct()
            if num_skipped
            else None
        )
        commit = _Commit(
            commits_to_compact[-1].version,
            commits_to_compact[0].first if num_skipped else 0,
        )
        self._write(commit, num_buckets, self._merged(commits_to_compact), removed)

    def _buckets(self, commits: Sequence[_Commit]) -> int:
        """Return the bucket count shared by the live commits, or 0 if they are not bucketed."""
        names = (self._folder / commits[0].name).names() if commits else []
        return next(
            (
                int(name.removeprefix(_BUCKET_COUNT_PREFIX))
                for name in names
                if name.startswith(_BUCKET_COUNT_PREFIX)
            ),
            0,
        )

    def _bucket(self, num_buckets: int) -> Column:
        key_field = self._schema[self._key[0]]
        return F.pmod(
            F.xxhash64(F.col(key_field.name).cast(key_field.dataType)), num_buckets
        )

    def _size(self, commits: Sequence[_Commit]) -> int:
        return sum((self._folder / commit.name).size() for commit in commits)

    def _is_large(self, commits: Sequence[_Commit]) -> bool:
        return self._size(commits[:1]) > SIFTED_BYTES

    def _merged(
        self, commits: Sequence[_Commit], bucket_filter: Column | None = None
    ) -> DataFrame:
        def scan_data_rows(selected_commits: Sequence[_Commit]) -> DataFrame:
            return self._scan(selected_commits, bucket_filter).filter("NOT _removed")

        if len(commits) < 2:
            return scan_data_rows(commits).select(*self._schema.names)
        changes_df = self._scan(commits[1:], bucket_filter)
        if self._is_large(commits):
            candidates_df, unchanged_df = split_by_bloom_filter(
                scan_data_rows(commits[:-1]), changes_df, *self._key
            )
            result_dfs = [unchanged_df, scan_data_rows(commits[-1:])]
        else:
            candidates_df, result_dfs = scan_data_rows(commits), []
        latest_versions = changes_df.groupBy(*self._key).agg(
            *exprs("max(_version) AS _latest")
        )
        result_dfs.append(
            attach(candidates_df, latest_versions, self._key).filter(
                "_latest IS NULL OR _version = _latest"
            )
        )
        return reduce(
            DataFrame.union, (df.select(*self._schema.names) for df in result_dfs)
        )

    def _write(
        self,
        commit: _Commit,
        num_buckets: int,
        df: DataFrame,
        removed: DataFrame | None = None,
    ) -> None:
        output_df = df.selectExpr(*self._schema.names, "false AS _removed")
        if removed is not None:
            tombstones = removed.selectExpr(*self._key, "true AS _removed")
            output_df = output_df.unionByName(tombstones, allowMissingColumns=True)
        output_df = output_df.selectExpr("*", f"{commit.version}L AS _version")
        commit_dir = self._folder / commit.name
        if num_buckets:
            output_df = output_df.withColumn("_bucket", self._bucket(num_buckets)).hint(
                "rebalance", "_bucket"
            )
        output_df.write.parquet(
            commit_dir.path,
            "overwrite",
            partitionBy="_bucket" if num_buckets else None,
            compression=CODEC,
        )
        if num_buckets:
            (commit_dir / f"{_BUCKET_COUNT_PREFIX}{num_buckets}").create()
        commit_dir.mark_complete()

    def _stored_schema(self) -> StructType:
        commit = next(
            (
                commit
                for commit in self._commits()
                if (self._folder / commit.name).data_names()
            ),
            None,
        )
        if commit is None:
            raise ValueError(
                f"{self._folder.path} holds no files yet, so its schema must be given"
            )
        stored_df = self._folder.spark.read.parquet(
            (self._folder / commit.name).path, recursiveFileLookup=True
        )
        return stored_df.drop("_removed", "_version").schema

    def _rows_of(self, commits: Sequence[_Commit]) -> DataFrame:
        return self._scan(commits).filter("NOT _removed").select(*self._schema.names)

    def _scan(
        self, commits: Sequence[_Commit], bucket_filter: Column | None = None
    ) -> DataFrame:
        schema = (
            StructType(list(self._schema))
            .add("_removed", "boolean")
            .add("_version", "long")
        )
        spark = self._folder.spark
        paths = [(self._folder / commit.name).path for commit in commits]
        if not paths:
            return literal_table(spark, [], schema)
        if bucket_filter is None:
            return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        reader = spark.read.schema(schema.add("_bucket", "long"))
        return (
            reduce(DataFrame.union, map(reader.parquet, paths))
            .filter(bucket_filter)
            .drop("_bucket")
        )

    def _begun(self) -> Iterator[_Commit]:
        """List all commits, complete or not, newest first. A compacted commit precedes the last delta it covers."""
        return filter(None, map(_Commit.named, reversed(self._folder.names())))

    def _is_finished(self, commit: _Commit) -> bool:
        return (self._folder / commit.name).is_complete()

    def _commits(self) -> Iterator[_Commit]:
        """List the completed commits, newest first."""
        return filter(self._is_finished, self._begun())

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        """List the commits that make up the snapshot, oldest first, excluding those superseded by compaction."""
        live_commits = []
        for commit in self._begun():
            if (before is None or commit.version < before) and self._is_finished(
                commit
            ):
                live_commits.append(commit)
                before = commit.first
        return live_commits[::-1]
