"""Historical reporting jobs. They read validated matches unless noted otherwise."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from touchline import clock
from touchline.forecast.season import DEFAULT_SEED
from touchline.operators import estimates, records, tables, team_history
from touchline.plans import inputs
from touchline.sources.payloads import TEAMS, read_payloads
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse

BACKFILL_DAYS = 30


def _read_team_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_history.extract_team_observations(read_payloads(spark, data_dir, TEAMS))


def backfill_daily_standings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Backfill daily standings snapshots for a date range (30 days by default), preserving other partitions."""
    last_date = last_date or clock.now().date()
    first_date = first_date or last_date - timedelta(days=BACKFILL_DAYS - 1)
    snapshots = tables.daily_standings(
        inputs.read_match_results(spark, data_dir), first_date, last_date
    )
    rebalanced = snapshots.hint("rebalance", "snapshot_date")
    stored = Warehouse(spark, warehouse_dir).replace_partitions(
        "daily_standings", rebalanced, "snapshot_date"
    )
    return stored.filter(stored["snapshot_date"].between(first_date, last_date))


def standings_by_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's cumulative points and league position by matchday."""
    return tables.standings_by_matchday(inputs.read_match_results(spark, data_dir))


def standings_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams in each season using the head-to-head tiebreaker, which the default standings omit."""
    return tables.head_to_head_standings(inputs.read_match_results(spark, data_dir))


def all_time_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each competition's all-time standings, with team names."""
    return tables.all_time_tables(
        inputs.read_match_results(spark, data_dir),
        read_table(spark, data_dir, "raw_teams"),
    )


def title_race_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which teams have clinched the title or been eliminated, and their remaining schedule strength."""
    return tables.title_race_status(inputs.read_valid_matches(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's last five results and rest days before every match."""
    return records.compute_team_form(inputs.read_match_results(spark, data_dir))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest and current winning, unbeaten, winless and losing streaks."""
    return records.compute_team_streaks(inputs.read_match_results(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the all-time head-to-head record for each pair of teams that have played each other."""
    return records.head_to_head_records(inputs.read_match_results(spark, data_dir))


def scoring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scoring and home advantage by season, competition, competition type and overall."""
    return records.scoring_rollup(inputs.read_match_results(spark, data_dir))


def matches_with_team_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each match to the home and away team versions valid at kickoff (point-in-time join)."""
    versions = materialize(
        team_history.build_team_versions(_read_team_observations(spark, data_dir))
    )
    return team_history.join_team_versions(
        inputs.read_valid_matches(spark, data_dir), versions
    )


def coach_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coach's record for each spell at a club."""
    return team_history.build_coach_spells(
        inputs.read_match_results(spark, data_dir),
        _read_team_observations(spark, data_dir),
    )


def goal_average_intervals(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each team's scoring average per season."""
    return estimates.goal_average_intervals(
        inputs.read_match_results(spark, data_dir), seed
    )


def approx_active_teams(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct team counts in the raw results per month, per year and overall, from stored sketches."""
    sketches = estimates.build_monthly_team_sketches(
        inputs.read_staged_matches(spark, data_dir)
    )
    return estimates.active_teams(
        Warehouse(spark, warehouse_dir).replace("monthly_team_sketches", sketches)
    )


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the feed's update delay, per competition and overall."""
    return estimates.feed_delay_quantiles(read_table(spark, data_dir, "match_updates"))
