"""Data quality jobs: tests, audits, validation and reconciliation.

Jobs that run data tests return one row per test and write every failing row or value to the warehouse.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from touchline import clock
from touchline.operators import marts, reconciliation, validation
from touchline.operators.standings import team_goal_averages
from touchline.plans import inputs, steps
from touchline.plans.marts import build_marts
from touchline.quality import audits, suites
from touchline.quality.checks import Suite
from touchline.sources.payloads import MATCHES, TEAMS, read_payloads
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse


def run_source_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the data tests on the raw matches and teams."""
    relations = {
        name: read_table(spark, data_dir, name) for name in suites.SOURCE_SUITE
    }
    return steps.run_data_tests(
        Warehouse(spark, warehouse_dir), "sources", suites.SOURCE_SUITE, relations
    )


def run_base_model_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the data tests on the team-match rows and the goal averages."""
    team_matches = inputs.read_team_matches(spark, data_dir)
    relations = {
        "team_match_rows": team_matches,
        "team_goal_averages": team_goal_averages(team_matches),
    }
    return steps.run_data_tests(
        Warehouse(spark, warehouse_dir),
        "base_models",
        suites.BASE_MODEL_SUITE,
        relations,
    )


def run_dimension_tests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run the data tests on the team and season dimensions."""
    relations = {
        "dim_team": marts.dim_team(inputs.read_staged_teams(spark, data_dir)),
        "dim_season": marts.dim_season(
            inputs.read_staged_matches(spark, data_dir), run_date or clock.now().date()
        ),
    }
    return steps.run_data_tests(
        Warehouse(spark, warehouse_dir), "dimensions", suites.DIMENSION_SUITE, relations
    )


def _run_fact_tests(
    warehouse: Warehouse,
    data_dir: str,
    fact_table: str,
    suite: Suite,
    run_time: datetime,
) -> DataFrame:
    relations = build_marts(
        warehouse,
        *inputs.read_staged_matches_and_teams(warehouse.spark, data_dir),
        [fact_table, "dim_season"],
        run_time,
    )
    return steps.run_data_tests(warehouse, fact_table, suite, relations)


def run_match_fact_tests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the match predictions and the match fact table, and run their data tests."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _run_fact_tests(
        warehouse, data_dir, "fct_matches", suites.MATCH_FACT_SUITE, run_time
    )


def run_season_summary_tests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the season summary snapshot fact table and run its data tests, including arithmetic consistency checks."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _run_fact_tests(
        warehouse, data_dir, "fct_season_summary", suites.SEASON_SUMMARY_SUITE, run_time
    )


def check_fixture_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fixtures without exactly two team-match rows, distinguishing exact duplicates from conflicting versions."""
    return audits.repeated_fixtures(inputs.read_staged_matches(spark, data_dir))


def check_team_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams referenced by matches that are missing from or duplicated in the team table."""
    return audits.unresolved_teams(
        inputs.read_staged_matches(spark, data_dir),
        inputs.read_staged_teams(spark, data_dir),
    )


def check_standings_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the standings rows with inconsistent or negative totals."""
    return audits.broken_standings(inputs.read_season_totals(spark, data_dir))


def season_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each league season has a complete schedule and that its declared winner matches the standings."""
    return audits.season_audit(
        inputs.read_valid_matches(spark, data_dir).filter(validation.IS_LEAGUE),
        marts.dim_season(
            inputs.read_staged_matches(spark, data_dir), clock.now().date()
        ),
        inputs.read_season_totals(spark, data_dir),
    )


def validated_matches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated, validated matches, and send all other raw rows to ``quarantined_matches`` with a reason."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_matches = read_table(spark, data_dir, "raw_matches")
    validation_results = materialize(validation.validate_matches(raw_matches))
    matches, accepted_metrics = warehouse.replace_measured(
        "validated_matches",
        validation.get_accepted_matches(validation_results),
        "count(*) AS rows",
    )
    _, quarantined_metrics = warehouse.replace_measured(
        "quarantined_matches",
        validation.get_quarantined_rows(raw_matches, validation_results),
        "coalesce(sum(row_count), 0) AS rows",
    )
    row_count_diff = (
        raw_matches.count() - accepted_metrics["rows"] - quarantined_metrics["rows"]
    )
    if row_count_diff:
        raise RuntimeError(
            f"{row_count_diff} raw match rows were neither accepted nor quarantined"
        )
    return matches


def match_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted and quarantined raw match rows per competition and reason."""
    raw_matches = read_table(spark, data_dir, "raw_matches")
    validation_results = materialize(validation.validate_matches(raw_matches))
    quarantined = validation.get_quarantined_rows(
        raw_matches.select("id", "lastupdated", "competition"), validation_results
    )
    return validation.build_quarantine_report(
        validation.get_accepted_matches(validation_results), quarantined
    )


def source_freshness(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Report each competition's data age, the updates missed since its last load, and whether it needs a refetch."""
    payloads = (read_payloads(spark, data_dir, feed) for feed in (MATCHES, TEAMS))
    return reconciliation.check_freshness(
        *payloads, read_table(spark, data_dir, "match_updates"), clock.now(run_time)
    )


def reconcile_match_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Reconcile the loaded matches with the payloads and the update feed, reporting missing or mismatched records by source.

    Each source's values for the mismatched records are written to ``disputed_matches``.
    """
    raw_matches, updates = (
        read_table(spark, data_dir, name) for name in ("raw_matches", "match_updates")
    )
    payloads = read_payloads(spark, data_dir, MATCHES)
    comparison = materialize(
        reconciliation.compare_sources(
            raw_matches, payloads, updates, clock.now(load_time)
        )
    )
    Warehouse(spark, warehouse_dir).replace(
        "disputed_matches", comparison.filter("differing_fields <> ''")
    )
    return comparison.drop(*reconciliation.SOURCES)
