"""API payload processing: selecting payloads to load, classifying load outcomes and detecting changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs, comma_separated
from touchline.functions.scores import safe_integer
from touchline.operators.skew import (
    SplitWindow,
    attach,
    lead_value,
    lag_non_null,
    top_n_per_key,
)
from touchline.sources.partitions import repartition_by_key
from touchline.sources.payloads import (
    MATCHES,
    USABLE_PAYLOAD_PREFILTER,
    PAYLOAD_COLUMNS,
    HTTP_SUCCESS_FILTER,
    Feed,
    body_elements,
    body_is_json_object,
    explode_elements,
    parse_payload_elements,
    with_elements,
)
from touchline.sources.scratch import (
    materialize,
    materialize_lookup,
    materialize_with_metrics,
)

_PAYLOAD_ORDER = "struct(fetched_at, payload_id)"

# Number of payload bodies collected per competition in the first pass of a load, and the maximum for any pass.
_FIRST_TRIES, _MOST_TRIES = 3, 256

_TRACKED_FIELDS = ("match_date", "status", "home_team_score", "away_team_score")

MATCH_HISTORY_COLUMNS = (
    "match_id",
    "payload_id",
    "season_id",
    *_TRACKED_FIELDS,
    "first_seen_at",
    "last_seen_at",
)


def parse_latest_elements(payloads: DataFrame, feed: Feed) -> tuple[DataFrame, int]:
    """Eagerly parse each competition's latest usable payload and return the nested elements and their count.

    Each pass collects a competition's few latest bodies and tries them newest first, so superseded bodies are
    never parsed. Only competitions with no usable body in that pass are retried with older payloads.
    """
    remaining = payloads.filter(USABLE_PAYLOAD_PREFILTER).select(
        *PAYLOAD_COLUMNS, "body"
    )
    usable_dfs = []
    element_count = 0
    max_attempts = _FIRST_TRIES
    while True:
        parsed, metrics = materialize_with_metrics(
            _select_latest_usable(remaining, feed, max_attempts),
            "coalesce(sum(array_size(elements)), 0) AS elements",
            f"count_if(NOT is_usable AND tries = {max_attempts}) AS unsettled",
        )
        usable_dfs.append(parsed.filter("is_usable"))
        element_count += metrics["elements"]
        if not metrics["unsettled"]:
            return (
                explode_elements(
                    reduce(DataFrame.union, usable_dfs), *PAYLOAD_COLUMNS
                ).drop("position"),
                element_count,
            )
        cursors = parsed.filter("NOT is_usable").selectExpr(
            "competition_id", f"{_PAYLOAD_ORDER} AS reached"
        )
        remaining = attach(remaining, cursors, ["competition_id"], "inner").filter(
            f"{_PAYLOAD_ORDER} < reached"
        )
        remaining = remaining.drop("reached")
        max_attempts = min(2 * max_attempts, _MOST_TRIES)


def _select_latest_usable(
    payloads: DataFrame, feed: Feed, max_attempts: int
) -> DataFrame:
    """Return the newest usable of each competition's latest ``max_attempts`` payloads, or the oldest one tried."""

    def keep_or_parse(acc: Column, payload: Column) -> Column:
        parsed = F.struct(
            payload["payload_id"],
            payload["fetched_at"],
            body_elements(feed, payload["body"]),
        )
        return F.when(F.array_size(acc["elements"]) > 0, acc).otherwise(
            parsed.cast(parsed_type)
        )

    parsed_type = f"STRUCT<payload_id: BIGINT, fetched_at: TIMESTAMP, elements: ARRAY<STRUCT<{feed.parsed_schema()}>>>"
    latest = top_n_per_key(
        payloads, ["competition_id"], "fetched_at DESC, payload_id DESC", max_attempts
    )
    candidates = F.collect_list(F.struct("_rank", "payload_id", "fetched_at", "body"))
    grouped = (
        repartition_by_key(latest, "competition_id")
        .groupBy("competition_id")
        .agg(candidates.alias("queue"))
    )
    selected = F.aggregate(
        F.sort_array("queue"), F.lit(None).cast(parsed_type), keep_or_parse
    )
    selected_df = grouped.select(
        "competition_id", F.size("queue").alias("tries"), F.inline(F.array(selected))
    )
    return selected_df.selectExpr(
        "*", "(array_size(elements) > 0) IS TRUE AS is_usable"
    )


def filter_new_payloads(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the payloads that are newer than the one stored for their competition.

    The stored payload keys are materialized and counted eagerly. Otherwise Spark would only discover how small
    that side of the join is after shuffling every body.
    """
    stored_keys = stored.select(*PAYLOAD_COLUMNS).distinct()
    watermarks = materialize_lookup(
        stored_keys.selectExpr("competition_id", f"{_PAYLOAD_ORDER} AS loaded")
    )
    return (
        attach(incoming, watermarks, ["competition_id"])
        .filter(f"loaded IS NULL OR {_PAYLOAD_ORDER} > loaded")
        .drop("loaded")
    )


def inspect_payloads(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Add the parsed ``elements`` and a ``defect`` column that gives the reason a payload is unusable, if any."""
    defect = (
        F.when(~F.expr(HTTP_SUCCESS_FILTER), "http_error")
        .when(F.expr("array_size(elements) > 0"), None)
        .when(body_is_json_object(), "empty")
        .otherwise("unreadable")
    )
    return with_elements(payloads, feed).withColumn("defect", defect)


def classify_payloads(inspected: DataFrame) -> DataFrame:
    """Classify each inspected payload of each ``feed`` by reload outcome: its defect, ``loaded`` or ``superseded``."""
    keys = ("feed", "competition_id")
    latest = (
        inspected.filter("defect IS NULL")
        .groupBy(*keys)
        .agg(*exprs(f"max({_PAYLOAD_ORDER}) AS latest"))
    )
    return attach(inspected, latest, keys).selectExpr(
        "feed",
        "payload_id",
        "competition_id",
        "coalesce(defect, IF(payload_id = latest.payload_id, 'loaded', 'superseded')) AS outcome",
        "IF(defect IS NULL, element_count, NULL) AS element_count",
    )


def _extract_tracked_fields(payloads: DataFrame) -> DataFrame:
    """Extract the tracked fields from every element of each usable match payload."""
    elements = parse_payload_elements(
        payloads, MATCHES.narrowed("id", "season", "utcDate", "status", "score")
    )
    return elements.select(
        *exprs(
            *PAYLOAD_COLUMNS,
            "position",
            "id AS match_id",
            "season.id AS season_id",
            "utcdate AS match_date",
        ),
        *(
            safe_integer(f"score.fulltime.{side}").alias(f"{side}_team_score")
            for side in ("home", "away")
        ),
        "status",
    )


def extract_match_observations(payloads: DataFrame) -> DataFrame:
    """Return one history row per match element in each payload."""
    observations = _extract_tracked_fields(payloads).selectExpr(
        "*", "fetched_at AS first_seen_at", "fetched_at AS last_seen_at"
    )
    return observations.filter("match_id IS NOT NULL").select(
        *MATCH_HISTORY_COLUMNS, "position"
    )


def merge_match_observations(observations: DataFrame) -> DataFrame:
    """Merge observations into one row per match, with its latest values and first and last seen timestamps.

    The merge is associative, commutative and idempotent, so loads can safely be split, reordered or replayed.
    """
    latest = f"max(struct(last_seen_at, payload_id, position, season_id, {comma_separated(_TRACKED_FIELDS)})) AS latest"
    merged = observations.groupBy("match_id").agg(
        *exprs(latest, "min(first_seen_at) AS first_seen_at")
    )
    return merged.select("match_id", "first_seen_at", "latest.*").select(
        *observations.columns
    )


def detect_payload_changes(payloads: DataFrame) -> DataFrame:
    """Diff each usable payload against its competition's previous one, returning added, removed and changed matches."""
    match_states = materialize(
        _extract_tracked_fields(payloads).selectExpr(
            *PAYLOAD_COLUMNS,
            "position",
            "match_id",
            f"struct({comma_separated(_TRACKED_FIELDS)}) AS state",
        )
    )
    adjacent_payloads = SplitWindow.over_time(
        ["competition_id"], "fetched_at", "payload_id"
    ).apply(
        match_states.filter("position = 0").select(*PAYLOAD_COLUMNS),
        earlier_id=lag_non_null("payload_id"),
        later_id=lead_value("payload_id"),
    )
    # Each row is the new state in its own payload's diff and the old state in the next payload's diff.
    diff_sides = adjacent_payloads.selectExpr(
        "payload_id",
        "stack(2, nvl2(earlier_id, payload_id, NULL), true, later_id, false) AS (compared_in, is_new)",
    ).filter("compared_in IS NOT NULL")
    state_pairs = (
        match_states.filter("match_id IS NOT NULL")
        .join(diff_sides, "payload_id")
        .groupBy("compared_in", "match_id", "competition_id")
        .agg(
            *exprs(
                "max_by(state, position) FILTER (WHERE NOT is_new) AS old",
                "max_by(state, position) FILTER (WHERE is_new) AS new",
            )
        )
    )

    def has_changed_sql(*fields: str) -> str:
        all_equal = " AND ".join(f"old.{field} <=> new.{field}" for field in fields)
        return f"IF(old IS NULL OR new IS NULL, NULL, NOT ({all_equal}))"

    return state_pairs.filter("old IS DISTINCT FROM new").selectExpr(
        "compared_in AS payload_id",
        "match_id",
        "competition_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        "old.status AS old_status",
        "new.status AS new_status",
        f"{has_changed_sql('match_date')} AS date_changed",
        f"{has_changed_sql('home_team_score', 'away_team_score')} AS score_changed",
    )
