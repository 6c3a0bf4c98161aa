"""Streaming jobs for tables in which a late update can invalidate rows of any age.

These jobs need each match's full history. It is stored in an append-only table rather than in executor
state, and each micro-batch recomputes only the matches it contains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from touchline.functions.expressions import literal_table
from touchline.operators import feed
from touchline.operators.skew import semi_join_skewed
from touchline.sources.warehouse import Warehouse
from touchline.streaming.flow import Flow, on_changes


def _maintain_derived_table(
    events: DataFrame,
    key: str,
    warehouse: Warehouse,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> Flow:
    """Incrementally maintain a table as ``transform`` of all events so far. It must process each key independently."""
    table = warehouse.keyed(
        name, [key], transform(literal_table(warehouse.spark, [], events.schema)).schema
    )

    def recompute_affected_keys(batch_df: DataFrame, batch_id: int) -> None:
        key_range_exprs = (
            f"coalesce(min({key}), 0) AS low",
            f"coalesce(max({key}), 0) AS high",
        )
        new_events, key_range = warehouse.replace_measured(
            f"{name}_history/batch={batch_id}", batch_df, *key_range_exprs
        )
        history = warehouse.read(f"{name}_history", events.schema).select(
            *events.columns
        )
        # IDs increase over time, so this range filter lets the scan skip the files of long-finished matches.
        pruned_history = history.filter(
            history[key].between(key_range["low"], key_range["high"])
        )
        table.replace(
            transform(semi_join_skewed(pruned_history, new_events, key)),
            keys=new_events.select(key).distinct(),
            version=batch_id,
        )

    return Flow(
        [on_changes(events, warehouse, name, recompute_affected_keys)], table.read
    )


def alert_on_corrections(updates: DataFrame, warehouse: Warehouse) -> Flow:
    """Maintain ``score_corrections``: updates that change a finished match's score or retract its result."""
    events = feed.stage_updates(updates).select(
        "match_id",
        "lastupdated",
        "update_id",
        "status",
        "home_team_score",
        "away_team_score",
    )
    return _maintain_derived_table(
        events, "match_id", warehouse, "score_corrections", feed.score_corrections
    )


def settle_supplied_rates(
    goal_rates: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> Flow:
    """Maintain ``settled_rates``: each supplied rate joined to its final score, regardless of which arrives first."""
    final_scores = feed.final_scores(updates)
    events = feed.usable_rates(goal_rates).unionByName(
        final_scores, allowMissingColumns=True
    )

    def settle_from_history(history: DataFrame) -> DataFrame:
        rates = history.filter("update_id IS NULL")
        scores = history.filter("update_id IS NOT NULL")
        return feed.settle_rates(
            rates.select(*feed.RATE_COLUMNS), scores.select(*final_scores.columns)
        )

    return _maintain_derived_table(
        events, "fixture_id", warehouse, "settled_rates", settle_from_history
    )
