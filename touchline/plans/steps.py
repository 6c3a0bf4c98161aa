"""Warehouse build steps, in dependency order. Each reads the tables and views produced by earlier steps."""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline import clock
from touchline.forecast.inputs import check_probability_mass
from touchline.forecast.season import SeasonForecast
from touchline.functions.keys import surrogate_key
from touchline.operators import loads, marts, predictions, staging, standings
from touchline.quality.checks import (
    Relations,
    Suite,
    find_violations,
    summarize_test_results,
)
from touchline.sources.partitions import run_concurrently
from touchline.sources.payloads import (
    MATCHES,
    TEAMS,
    Feed,
    land_payloads,
    read_landed_payloads,
)
from touchline.sources.ranges import KeyRanges
from touchline.sources.raw_table import RawTable
from touchline.sources.warehouse import Warehouse, cluster_by_range

log = logging.getLogger(__name__)


def read_raw(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's raw table of nested records, which is empty before the first load."""
    return RawTable(warehouse, feed).read()


def load_raw(warehouse: Warehouse, payloads: DataFrame, feed: Feed) -> DataFrame:
    """Land new payloads as JSON files and load the latest valid payload for each competition."""
    table = RawTable(warehouse, feed)
    landing_path = warehouse.path(f"landing/{feed.name}")
    new_payloads = (
        loads.filter_new_payloads(payloads, table.read())
        if warehouse.has(feed.raw_table)
        else payloads
    )
    land_payloads(new_payloads, landing_path)
    rows, row_count = loads.parse_latest_elements(
        read_landed_payloads(warehouse.spark, landing_path), feed
    )
    if row_count:
        table.replace_competitions(rows, row_count)
    log.info("%d rows loaded into %s", row_count, feed.raw_table)
    return table.read()


def store_goal_averages(warehouse: Warehouse, raw_matches: DataFrame) -> DataFrame:
    """Overwrite ``team_goal_averages``, clustered by season and team."""
    averages = standings.team_goal_averages(
        staging.to_match_sides(staging.stage_matches(raw_matches))
    )
    return warehouse.replace(
        "team_goal_averages", cluster_by_range(averages, standings.SEASON_TEAM_KEYS)
    )


def publish_views(
    warehouse: Warehouse,
    matches: DataFrame,
    totals: DataFrame,
    goal_averages: DataFrame,
) -> None:
    """Register the four views derived from staged matches."""
    team_matches = staging.team_match_rows(matches)
    warehouse.publish_view("stage_matches", matches)
    warehouse.publish_view("team_match_rows", team_matches)
    warehouse.publish_view(
        "league_standings", standings.with_table_position(totals, "current_position")
    )
    warehouse.publish_view(
        "match_features", predictions.build_match_features(team_matches, goal_averages)
    )


def publish_match_views(warehouse: Warehouse, matches: DataFrame) -> None:
    """Eagerly aggregate finished matches once and pass the results to :func:`publish_views`."""
    publish_views(
        warehouse,
        matches,
        *standings.compute_totals_and_averages(staging.to_match_sides(matches)),
    )


def publish_base_models(
    warehouse: Warehouse, raw_matches: DataFrame, raw_teams: DataFrame
) -> None:
    """Register the stored goal averages table and all five views in the session."""
    matches = staging.stage_matches(raw_matches)
    totals = standings.season_totals(staging.to_match_sides(matches))
    warehouse.publish_view("stage_teams", staging.stage_teams(raw_teams))
    publish_views(
        warehouse, matches, totals, warehouse.publish_table("team_goal_averages")
    )


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Open a warehouse with existing base models and register their views without evaluating them."""
    warehouse = Warehouse(spark, warehouse_dir)
    publish_base_models(
        warehouse, read_raw(warehouse, MATCHES), read_raw(warehouse, TEAMS)
    )
    return warehouse


def store_predictions(warehouse: Warehouse, run_time: datetime | None) -> DataFrame:
    """Overwrite ``predict_matches``, even with an empty result, so finished fixtures are never forecast.

    ``fixture_screening`` records whether each open fixture was skipped, and why.
    """
    validated, counts = warehouse.replace_measured(
        "fixture_screening",
        predictions.validate_fixtures(warehouse.read("match_features")),
        "coalesce(sum(feature_rows), 0) AS rows",
        "count(fixture_id) AS fixtures",
        "count(fixture_id, skip_reason) AS skipped",
    )
    log.info(
        "%(rows)d feature rows for %(fixtures)d fixtures; %(skipped)d skipped, see fixture_screening",
        counts,
    )
    predicted = predictions.build_match_predictions(
        predictions.get_predictable_fixtures(validated)
    )
    timestamped = predictions.with_prediction_timestamp(
        predicted, "prediction_date", clock.now(run_time)
    )
    return warehouse.replace("predict_matches", timestamped)


def store_forecast(
    warehouse: Warehouse, forecast: SeasonForecast, run_time: datetime | None
) -> DataFrame:
    """Overwrite ``forecast_titles``, or raise if any season's probabilities do not sum to 1.

    ``title_counts`` caches each season's counts with a fingerprint of its inputs, so the next forecast simulates
    only the seasons that have changed. ``rejected_seasons`` records which seasons have no forecast, and why.
    """

    def store_rejected_seasons() -> None:
        _, metrics = warehouse.replace_measured(
            "rejected_seasons",
            forecast.checks.filter("NOT accepted"),
            "count_if(fixtures > 0) AS with_fixtures",
        )
        if metrics["with_fixtures"]:
            log.warning(
                "%(with_fixtures)d seasons with fixtures cannot be forecast, see rejected_seasons",
                metrics,
            )

    def store_title_counts() -> DataFrame:
        cached_counts = (
            warehouse.read("title_counts") if warehouse.has("title_counts") else None
        )
        return warehouse.replace(
            "title_counts", forecast.title_counts(cached_counts)
        ).drop("fingerprint", "reused")

    _, titles = run_concurrently(
        warehouse.spark, store_rejected_seasons, store_title_counts
    )
    for season in check_probability_mass(titles).take(1):
        raise RuntimeError(
            f"Title probabilities of season {season.season_id} sum to {season.total_probability}"
        )
    timestamped = predictions.with_prediction_timestamp(
        titles, "prediction_timestamp", clock.now(run_time)
    )
    return warehouse.replace("forecast_titles", timestamped)


def store_titles(
    warehouse: Warehouse, run_time: datetime | None, scenarios: int, seed: int
) -> DataFrame:
    """Compute and store the title forecast from the standings view and the stored predictions."""
    fixtures = predictions.pivot_side_rates(warehouse.read("predict_matches"), "lambda")
    forecast = SeasonForecast(
        warehouse.read("league_standings"), fixtures, scenarios, seed
    )
    return store_forecast(warehouse, forecast, run_time)


def store_dim_team(warehouse: Warehouse, teams: DataFrame) -> DataFrame:
    """Overwrite ``dim_team`` from staged teams."""
    return warehouse.replace("dim_team", marts.dim_team(teams))


def store_dim_season(
    warehouse: Warehouse, matches: DataFrame, run_date: date
) -> DataFrame:
    """Overwrite ``dim_season`` from staged matches."""
    return warehouse.replace("dim_season", marts.dim_season(matches, run_date))


def store_dimensions(warehouse: Warehouse, run_date: date) -> None:
    """Overwrite both dimension tables from the staging views."""
    store_dim_team(warehouse, warehouse.read("stage_teams"))
    store_dim_season(warehouse, warehouse.read("stage_matches"), run_date)


def compute_match_fact_ranges(matches: DataFrame) -> KeyRanges:
    """Compute balanced season and team key ranges for ``fct_matches``, reading only three staged columns."""
    return KeyRanges(
        staging.to_match_sides(matches).select(
            "season_id", surrogate_key("team_id").alias("team_key")
        )
    )


def store_match_fact(
    warehouse: Warehouse, ranges: KeyRanges | None = None
) -> DataFrame:
    """Overwrite ``fct_matches``, clustered by season and team."""
    matches, *lookups = map(
        warehouse.read, ("stage_matches", "dim_team", "predict_matches")
    )
    cluster_fn = partial(
        (ranges or compute_match_fact_ranges(matches)).cluster,
        spread_by="match_id",
        team_key=marts.side_key(),
    )
    return warehouse.replace(
        "fct_matches", marts.fct_matches(matches, *lookups, arrange=cluster_fn)
    )


def store_season_summary(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Overwrite the ``run_date`` partition of ``fct_season_summary`` and return the full history."""
    league_standings = warehouse.read("league_standings")
    snapshot = marts.fct_season_summary(
        warehouse.read("forecast_titles"),
        league_standings,
        warehouse.read("dim_team"),
        run_date,
    )
    return warehouse.replace_partitions("fct_season_summary", snapshot, "snapshot_date")


def read_season_summary(
    warehouse: Warehouse, snapshot_date: date | None = None
) -> DataFrame:
    """Read the season summary history, optionally filtered to one snapshot date."""
    history = warehouse.read("fct_season_summary", marts.SEASON_SUMMARY_SCHEMA)
    return (
        history
        if snapshot_date is None
        else history.filter(f"snapshot_date = DATE '{snapshot_date}'")
    )


def run_data_tests(
    warehouse: Warehouse, name: str, suite: Suite, relations: Relations
) -> DataFrame:
    """Run a suite without failing fast, writing ``violations`` and ``outcomes`` under ``data_tests/<name>``."""
    violations = warehouse.replace(
        f"data_tests/{name}/violations", find_violations(suite, relations)
    )
    return warehouse.replace(
        f"data_tests/{name}/outcomes", summarize_test_results(suite, violations)
    )
