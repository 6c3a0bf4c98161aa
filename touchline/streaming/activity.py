"""Streaming jobs that count or score each update exactly once: feed activity, live sessions and in-play odds.

By default, every update ID is kept in deduplication state. If the source delivers in first-arrival order
within a known delay, pass that delay as ``redelivery_horizon`` (e.g. ``"2 days"``) to let Spark evict
older IDs. The watermark is on arrival time rather than event time, so late events are still counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs
from touchline.functions.scores import IS_FINISHED, IS_LIVE
from touchline.operators.feed import full_match_rates, in_play_odds, live_scores
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse
from touchline.streaming.flow import Flow, append_to, on_changes, upsert_into

LATENESS_THRESHOLD = "INTERVAL 600 SECONDS"
SESSION_GAP = "60 minutes"


def _deduplicate_updates(
    updates: DataFrame, redelivery_horizon: str | None
) -> DataFrame:
    if redelivery_horizon is None:
        return updates.dropDuplicates(["update_id"])
    return updates.withWatermark("received_at", redelivery_horizon).dropDuplicates(
        ["update_id", "received_at"]
    )


def monitor_feed(
    updates: DataFrame, warehouse: Warehouse, redelivery_horizon: str | None = None
) -> Flow:
    """Maintain ``feed_activity``: feed volume and lateness per UTC hour of event time."""
    timestamped_updates = updates.filter("lastupdated IS NOT NULL").select(
        "update_id", "received_at", "lastupdated", "status"
    )
    hourly_stats = (
        _deduplicate_updates(timestamped_updates, redelivery_horizon)
        .groupBy(*exprs("window(lastupdated, '1 hour')"))
        .agg(
            *exprs(
                "window.start AS window_start",
                "count(*) AS updates",
                f"count_if({IS_LIVE}) AS live_updates",
                f"count_if({IS_FINISHED}) AS final_updates",
                f"count_if(received_at > lastupdated + {LATENESS_THRESHOLD}) AS late_updates",
                "max(received_at) AS last_received_at",
            )
        )
        .drop("window")
    )
    return upsert_into(hourly_stats, warehouse, "feed_activity", "window_start")


def track_live_sessions(
    updates: DataFrame, warehouse: Warehouse, redelivery_horizon: str | None = None
) -> Flow:
    """Maintain ``live_sessions``: each competition's sessions of play, split at gaps of more than an hour.

    Updates are pre-aggregated into tumbling windows as long as the session gap, so no window spans two sessions.
    Sessions are rebuilt from these windows, so a late update can merge two sessions, and even the busiest
    competition has at most one row per hour.
    """
    in_play = updates.filter(
        f"({IS_LIVE} OR {IS_FINISHED}) AND competition.id IS NOT NULL AND lastupdated IS NOT NULL"
    )
    events = in_play.selectExpr(
        "update_id",
        "received_at",
        "competition.id AS competition_id",
        "lastupdated",
        "status",
    )
    window_stats = (
        _deduplicate_updates(events, redelivery_horizon)
        .groupBy(*exprs("competition_id", f"window(lastupdated, '{SESSION_GAP}')"))
        .agg(
            *exprs(
                "window.start AS slot",
                "min(lastupdated) AS first_update_at",
                "max(lastupdated) AS last_update_at",
                "count(*) AS updates",
                f"count_if({IS_FINISHED}) AS final_updates",
            )
        )
        .drop("window")
    )
    windows_table = warehouse.keyed(
        "live_slots", ["competition_id", "slot"], window_stats.schema
    )
    sessions_table = warehouse.keyed(
        "live_sessions", ["competition_id"], window_stats.drop("slot").schema
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        affected_competitions = (
            windows_table.replace(batch_df, version=batch_id)
            .select("competition_id")
            .distinct()
        )
        sessions_table.replace(
            _sessionize_windows(
                windows_table.read().join(
                    affected_competitions, "competition_id", "semi"
                )
            ),
            version=batch_id,
        )

    return Flow(
        [on_changes(window_stats, warehouse, "live_sessions", update_sessions)],
        sessions_table.read,
    )


def _sessionize_windows(window_stats: DataFrame) -> DataFrame:
    over_clause = "OVER (PARTITION BY competition_id ORDER BY slot)"
    is_new_session = (
        f"first_update_at > lag(last_update_at) {over_clause} + INTERVAL {SESSION_GAP}"
    )
    return (
        window_stats.selectExpr("*", f"{is_new_session} AS follows_gap")
        .selectExpr("*", f"count_if(follows_gap) {over_clause} AS session")
        .groupBy("competition_id", "session")
        .agg(
            *exprs(
                "min(first_update_at) AS first_update_at",
                "max(last_update_at) AS last_update_at",
                "sum(updates) AS updates",
                "sum(final_updates) AS final_updates",
            )
        )
        .drop("session")
    )


def price_live_updates(
    updates: DataFrame,
    goal_rates: DataFrame,
    warehouse: Warehouse,
    redelivery_horizon: str | None = None,
) -> Flow:
    """Append outcome probabilities for each in-play update to ``in_play_odds``. ``goal_rates`` is a static DataFrame."""
    odds = in_play_odds(
        _deduplicate_updates(live_scores(updates), redelivery_horizon),
        materialize(full_match_rates(goal_rates)),
    )
    return Flow(
        [append_to(odds, warehouse, "in_play_odds")],
        lambda: warehouse.read("in_play_odds", odds.schema),
    )
