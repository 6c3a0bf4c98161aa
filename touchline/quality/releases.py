"""Per-season write-audit-publish for the marts, so readers only see rows that passed their data tests."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs
from touchline.operators.skew import attach
from touchline.quality import suites
from touchline.quality.checks import Relations, find_failed_tests_by_key
from touchline.sources.partitions import run_concurrently
from touchline.sources.warehouse import Warehouse

MARTS = ("dim_season", "fct_matches", "fct_season_summary")

_RELEASED_MARTS_TABLE = "released_marts"


class ReleaseStore:
    """Stores a warehouse's released marts, serving each season from the latest build in which it passed validation.

    The three marts share one table, with a struct column each, so a single commit releases a season atomically.
    An interrupted release therefore never leaves a season with data from two builds.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def offer(self, build: int, relations: Relations) -> None:
        """Validate each season independently and release those that pass. ``relations`` must include ``dim_team``.

        Rows with a failing or null season are written to ``quarantine/<build>/<mart>`` with their ``failed_tests``.
        Build numbers must increase. A build that is not newer than the last released build is ignored.
        """
        metadata_cols = "season_id", f"{build}L AS build"
        nested_marts = (
            relations[name].selectExpr(*metadata_cols, f"struct(*) AS {name}")
            for name in MARTS
        )
        rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), nested_marts
        )
        release_table = self._warehouse.keyed(
            _RELEASED_MARTS_TABLE, ["season_id"], rows.schema
        )
        if release_table.version() >= build:
            return
        validation_results = self._warehouse.replace(
            f"release_verdicts/{build}", validate_seasons(relations)
        )
        failed_seasons = validation_results.filter("NOT passed").drop("passed")

        def quarantine_mart(name: str) -> None:
            quarantined_rows = attach(
                relations[name], failed_seasons, ["season_id"], "inner"
            )
            self._warehouse.replace(f"quarantine/{build}/{name}", quarantined_rows)

        run_concurrently(
            self._warehouse.spark, *(partial(quarantine_mart, name) for name in MARTS)
        )
        release_table.replace(
            attach(rows, validation_results.filter("passed"), ["season_id"], "semi"),
            version=build,
        )

    def verdicts(self, build: int) -> DataFrame:
        """Read the stored :func:`validate_seasons` results for a build."""
        return self._warehouse.read(f"release_verdicts/{build}")

    def read(self) -> dict[str, DataFrame]:
        """Return the released marts by name, from one consistent snapshot. Each row includes its source ``build``."""
        rows = self._warehouse.keyed(_RELEASED_MARTS_TABLE, ["season_id"]).read()
        return {
            name: rows.filter(f"{name} IS NOT NULL").select(f"{name}.*", "build")
            for name in MARTS
        }


def validate_seasons(relations: Relations) -> DataFrame:
    """Return each season's ``failed_tests`` and ``passed`` flag. A null season never passes."""
    failures = find_failed_tests_by_key(
        {name: suites.WAREHOUSE_SUITE[name] for name in MARTS}, relations, "season_id"
    )
    seasons = failures.unionByName(
        relations["dim_season"].select("season_id"), allowMissingColumns=True
    )
    tests_by_season = seasons.groupBy("season_id").agg(
        *exprs("sort_array(collect_set(test)) AS failed_tests")
    )
    return tests_by_season.selectExpr(
        "*", "size(failed_tests) = 0 AND season_id IS NOT NULL AS passed"
    )


def build_release_report(
    released: Relations, **results_by_build: DataFrame
) -> DataFrame:
    """Report each season's failed test count per named build, its served build, and released row and point totals."""
    dfs = [
        df.selectExpr("season_id", f"bigint(size(failed_tests)) AS {name}")
        for name, df in results_by_build.items()
    ]
    dfs += [
        released["dim_season"].selectExpr("season_id", "build AS served_build"),
        released["fct_matches"].selectExpr(
            "season_id", "1L AS fact_rows", "points AS fact_points"
        ),
        released["fct_season_summary"].selectExpr("season_id", "1L AS summary_rows"),
    ]
    agg_exprs = [
        f"max({name}) AS {name}" for name in (*results_by_build, "served_build")
    ]
    agg_exprs += [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("fact_rows", "summary_rows", "fact_points")
    ]
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return rows.dropna(subset="season_id").groupBy("season_id").agg(*exprs(*agg_exprs))
