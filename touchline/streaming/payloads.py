"""Stream match payloads into a log table as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs
from touchline.functions.scores import IS_FINISHED
from touchline.operators.loads import inspect_payloads
from touchline.sources.payloads import MATCHES, PAYLOAD_COLUMNS, explode_elements
from touchline.sources.partitions import ensure_min_partitions
from touchline.sources.warehouse import Warehouse
from touchline.streaming.flow import Flow, on_changes


def log_matches(payloads: DataFrame, warehouse: Warehouse) -> Flow:
    """Append the elements of each usable payload to ``match_log``, preserving their nested structure.

    Other payloads are quarantined in ``unusable_payloads`` with their ``defect``. Each micro-batch overwrites
    its own partition of both tables, so replaying a batch after a restart is idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = inspect_payloads(ensure_min_partitions(batch_df), MATCHES)
        inspected = parsed.withColumn(
            "body", F.expr("IF(defect IS NULL, NULL, body)")
        ).persist()
        unusable = inspected.filter("defect IS NOT NULL").drop("elements")
        try:
            warehouse.replace(
                f"match_log/batch={batch_id}",
                explode_elements(inspected, *PAYLOAD_COLUMNS),
            )
            warehouse.replace(f"unusable_payloads/batch={batch_id}", unusable)
        finally:
            inspected.unpersist()

    (warehouse.root / "match_log").create()
    schema = explode_elements(
        inspect_payloads(payloads, MATCHES), *PAYLOAD_COLUMNS
    ).schema
    return Flow(
        [on_changes(payloads, warehouse, "match_log", write_batch)],
        lambda: warehouse.read("match_log", schema),
    )


def summarise_log(match_log: DataFrame) -> DataFrame:
    """Aggregate the match log into counts and the latest change time per payload."""
    return match_log.groupBy("payload_id", "competition_id", "fetched_at").agg(
        *exprs(
            "count(*) AS elements",
            "count(DISTINCT id) AS matches",
            f"count_if({IS_FINISHED}) AS finished",
            "max(lastupdated) AS last_change_at",
        )
    )
