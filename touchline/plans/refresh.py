"""End-to-end warehouse refresh, from landed API responses to a tested star schema."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline import clock
from touchline.forecast.season import DEFAULT_SCENARIOS, DEFAULT_SEED
from touchline.operators.marts import season_overview
from touchline.plans import stages, steps
from touchline.sources.files import Folder
from touchline.sources.partitions import run_concurrently
from touchline.sources.payloads import MATCHES, TEAMS, Feed, read_payloads
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class _RefreshCheckpoint:
    """Tracks the completed stages of a refresh, using one empty marker directory per stage.

    The latest run is resumed if it is incomplete and had the same arguments. Otherwise a new run starts.
    A resumed run keeps its original ``run_time``, even if that defaulted to the current time.
    """

    def __init__(self, folder: Folder, run_time: datetime | None, *args: object):
        fingerprint = hashlib.sha256(repr((run_time, args)).encode()).hexdigest()[:16]
        runs = folder.names()
        should_resume = (
            runs
            and runs[-1].endswith(fingerprint)
            and not (folder / runs[-1]).is_complete()
        )
        name = (
            runs[-1]
            if should_resume
            else f"{len(runs):08d}-{clock.now(run_time):%Y%m%dT%H%M%S.%fZ}-{fingerprint}"
        )
        self._run = (folder / name).create()
        self.run_time = datetime.fromisoformat(name.split("-")[1])

    def stage(self, name: str, action: Callable[..., object], *args: object) -> None:
        if (self._run / name).exists():
            log.info("Stage %s is already done", name)
            return
        log.info("Running stage %s", name)
        action(*args)
        (self._run / name).create()

    def finish(self) -> None:
        self._run.mark_complete()


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
    scenarios: int = DEFAULT_SCENARIOS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load API responses, predict matches, forecast titles, build the marts and run all data tests.

    Independent stages run concurrently. After an interruption, rerunning with the same arguments resumes
    the incomplete stages. Returns a per-season overview of the stored marts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    checkpoint = _RefreshCheckpoint(
        warehouse.root / "refresh_progress", run_time, str(data_dir), scenarios, seed
    )
    run_time = checkpoint.run_time

    def load_feed(feed: Feed) -> DataFrame:
        checkpoint.stage(
            feed.raw_table,
            steps.load_raw,
            warehouse,
            read_payloads(spark, data_dir, feed),
            feed,
        )
        return steps.read_raw(warehouse, feed)

    def summarize_seasons() -> None:
        checkpoint.stage(
            "titles", steps.store_titles, warehouse, run_time, scenarios, seed
        )
        checkpoint.stage(
            "season_summary", steps.store_season_summary, warehouse, run_time.date()
        )

    raw_matches, raw_teams = run_concurrently(
        spark, partial(load_feed, MATCHES), partial(load_feed, TEAMS)
    )
    checkpoint.stage("goal_averages", steps.store_goal_averages, warehouse, raw_matches)
    # Views are session-scoped, so a resumed refresh must register them again.
    steps.publish_base_models(warehouse, raw_matches, raw_teams)
    run_concurrently(
        spark,
        partial(
            checkpoint.stage,
            "predictions",
            steps.store_predictions,
            warehouse,
            run_time,
        ),
        partial(
            checkpoint.stage,
            "dimensions",
            steps.store_dimensions,
            warehouse,
            run_time.date(),
        ),
    )
    run_concurrently(
        spark,
        summarize_seasons,
        partial(checkpoint.stage, "match_fact", steps.store_match_fact, warehouse),
    )
    checkpoint.stage("data_tests", stages.run_data_tests, spark, warehouse.root.path)
    checkpoint.finish()
    return _build_season_overview(warehouse, run_time.date())


def _build_season_overview(warehouse: Warehouse, run_date: date) -> DataFrame:
    tables = (
        warehouse.read(name)
        for name in ("dim_season", "fct_matches", "forecast_titles")
    )
    return season_overview(*tables, steps.read_season_summary(warehouse, run_date))
