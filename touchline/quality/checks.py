"""Data quality checks. Each check returns the rows or values that violate a rule and passes if there are none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs, comma_separated, literal_table
from touchline.operators.sieve import find_duplicate_hashes, split_by_bloom_filter

Relations = Mapping[str, DataFrame]

# At this hash width, about 0.1% of a billion distinct values collide with another value.
HASH_BITS = 40


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. A row fails if the ``broken`` predicate is true and passes if it is false or null."""

    name: str
    broken: str

    def violations(
        self, rows: DataFrame, relations: Relations | None = None, *group_cols: str
    ) -> DataFrame:
        """Return the rows that fail the check."""
        return rows.filter(self.broken)


@dataclass(frozen=True)
class GroupCheck:
    """A check on the row count per value, or combination of values, in the rows matching the ``among`` filter."""

    failures_per_violation: ClassVar[str] = "1L"

    name: str
    columns: Sequence[str]
    among: str
    broken: str

    def violations(
        self, rows: DataFrame, relations: Relations | None = None, *group_cols: str
    ) -> DataFrame:
        """Return the failing values with their ``row_count``. Each counts as one failure per ``group_cols`` group."""
        return _row_counts(rows.filter(self.among), *self.columns, *group_cols).filter(
            self.broken
        )


@dataclass(frozen=True)
class UniqueCheck(GroupCheck):
    """A uniqueness check on one or more columns, in the rows matching the ``among`` filter."""

    broken: str = "row_count > 1"

    def violations(
        self, rows: DataFrame, relations: Relations | None = None, *group_cols: str
    ) -> DataFrame:
        """Return duplicate keys. String keys are prefiltered by truncated hash, then candidates are counted exactly."""
        keys = list(dict.fromkeys([*self.columns, *group_cols]))
        rows = rows.filter(self.among).select(*keys)
        if any(dtype == "string" for _, dtype in rows.dtypes):
            hashed = rows.selectExpr(
                "*", f"shiftrightunsigned(xxhash64(*), {64 - HASH_BITS}) AS _mark"
            )
            rows, _ = split_by_bloom_filter(
                hashed, find_duplicate_hashes(hashed, "_mark", HASH_BITS), "_mark"
            )
        return _row_counts(rows, *rows.drop("_mark").columns).filter(self.broken)


@dataclass(frozen=True)
class ForeignKeyCheck:
    """A referential integrity check: every non-null value of a column must be a key of the parent relation."""

    failures_per_violation: ClassVar[str] = "row_count"

    name: str
    column: str
    parent: str
    key: str

    def violations(
        self, rows: DataFrame, relations: Relations, *group_cols: str
    ) -> DataFrame:
        """Return the orphaned values with their ``row_count``. Each orphaned row counts as one failure."""
        parent_keys = relations[self.parent].selectExpr(f"{self.key} AS {self.column}")
        return _row_counts(
            rows.dropna(subset=self.column), self.column, *group_cols
        ).join(parent_keys, self.column, "anti")


def _row_counts(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*dict.fromkeys(columns)).agg(*exprs("count(*) AS row_count"))


Check = RowCheck | GroupCheck | ForeignKeyCheck
Suite = Mapping[str, Sequence[Check]]


def not_null(column: str) -> RowCheck:
    """Build a check that flags rows where the column is null."""
    return RowCheck(f"not_null:{column}", f"`{column}` IS NULL")


def not_negative(name: str, *columns: str) -> RowCheck:
    """Build a check that flags rows where any of the columns is negative."""
    return RowCheck(name, " OR ".join(f"{column} < 0" for column in columns))


def unique(column: str) -> GroupCheck:
    """Build a check that flags duplicate non-null values."""
    return UniqueCheck(f"unique:{column}", [column], f"{column} IS NOT NULL")


def unique_combination(*columns: str) -> GroupCheck:
    """Build a check that flags duplicate composite keys, treating nulls as equal."""
    return UniqueCheck("unique_combination", columns, "true")


def row_count_per_value(name: str, column: str, expected: int) -> GroupCheck:
    """Build a check that flags values, including null, whose row count differs from ``expected``."""
    return GroupCheck(name, [column], "true", f"row_count <> {expected}")


def accepted_values(
    column: str, values: Sequence[str | int], among: str = "true"
) -> GroupCheck:
    """Build a check that flags distinct non-null values not listed in ``values``."""
    invalid_condition = (
        f"({among}) AND {column} NOT IN ({comma_separated(map(repr, values))})"
    )
    return GroupCheck(f"accepted:{column}", [column], invalid_condition, "true")


def relationship(column: str, parent: str, key: str) -> ForeignKeyCheck:
    """Build a check that flags foreign key values missing from the parent relation."""
    return ForeignKeyCheck(f"relationship:{column}", column, parent, key)


def find_violations(suite: Suite, relations: Relations) -> DataFrame:
    """Return a suite's violations as ``relation``, ``test_name``, ``failures`` and the failing row or value as JSON.

    All row checks on a relation share a single scan.
    """
    violation_dfs = []
    for relation, checks in suite.items():
        rows = relations[relation]
        row_checks = [check for check in checks if isinstance(check, RowCheck)]
        if row_checks:
            invalid_rows = rows.filter(
                " OR ".join(f"({check.broken})" for check in row_checks)
            )
            name_exprs = comma_separated(
                f"IF({check.broken}, '{check.name}', NULL)" for check in row_checks
            )
            violation_dfs.append(
                _format_violations(
                    invalid_rows,
                    relation,
                    f"explode(array_compact(array({name_exprs})))",
                    "1L",
                )
            )
        for check in checks:
            if not isinstance(check, RowCheck):
                violations = check.violations(rows, relations)
                violation_dfs.append(
                    _format_violations(
                        violations,
                        relation,
                        f"'{check.name}'",
                        check.failures_per_violation,
                    )
                )
    return reduce(DataFrame.union, violation_dfs)


def find_failed_tests_by_key(suite: Suite, relations: Relations, key: str) -> DataFrame:
    """Run a suite per ``key`` value and return each failed ``test`` as ``<relation>.<name>``, without deduplicating."""
    failure_dfs = []
    for relation, checks in suite.items():
        rows = relations[relation]
        name_exprs = (
            f"IF({check.broken}, '{relation}.{check.name}', NULL)"
            for check in checks
            if isinstance(check, RowCheck)
        )
        failure_dfs.append(
            rows.selectExpr(
                key, f"explode(array({comma_separated(name_exprs)})) AS test"
            ).dropna(subset="test")
        )
        for check in checks:
            if not isinstance(check, RowCheck):
                failure_dfs.append(
                    check.violations(rows, relations, key).selectExpr(
                        key, f"'{relation}.{check.name}'"
                    )
                )
    return reduce(DataFrame.union, failure_dfs)


def _format_violations(
    violations: DataFrame, relation: str, test_name_expr: str, failures_expr: str
) -> DataFrame:
    json_expr = (
        "to_json(struct(*), map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"
    )
    return violations.selectExpr(
        f"'{relation}' AS relation",
        f"{test_name_expr} AS test_name",
        f"{failures_expr} AS failures",
        f"{json_expr} AS violation",
    )


def summarize_test_results(suite: Suite, violations: DataFrame) -> DataFrame:
    """Return one row per test in the suite, including passing tests, with its ``failures`` count."""
    tests = [
        (relation, check.name, 0)
        for relation, checks in suite.items()
        for check in checks
    ]
    return (
        literal_table(
            violations.sparkSession,
            tests,
            "relation STRING, test_name STRING, failures BIGINT",
        )
        .union(violations.select("relation", "test_name", "failures"))
        .groupBy("relation", "test_name")
        .agg(*exprs("sum(failures) AS failures"))
        .selectExpr("*", "failures = 0 AS passed")
    )
