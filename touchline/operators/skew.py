"""Skew-tolerant joins and windows that stay parallel when one key has a large share of all rows.

Football data naturally has hot keys: all friendlies belong to one season, one placeholder team
represents every local side, and all unknown ids are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from touchline.functions.expressions import exprs, comma_separated
from touchline.sources.partitions import get_min_shuffle_partitions
from touchline.sources.scratch import materialize_with_metrics

MATCH_BLOCK = timedelta(weeks=4)
FEED_BLOCK = timedelta(hours=1)


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` onto ``rows`` with null-safe equality on keys that may be skewed.

    Adaptive query execution (AQE) splits a skewed join only if the join shares no shuffle with an
    upstream or downstream aggregation. Joining on a struct of the keys gives it its own shuffles.
    """
    join_key_sql = f"struct({comma_separated(keys)}) AS _key"
    value_cols = [name for name in lookup.columns if name not in keys]
    return (
        rows.selectExpr("*", join_key_sql)
        .join(lookup.selectExpr(join_key_sql, *value_cols), "_key", how)
        .drop("_key")
    )


def semi_join_skewed(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys also occur in ``other``. Keys may be skewed or null on either side."""
    return attach(rows, other.select(*keys).distinct(), keys, "semi")


def find_hot_ids(rows: DataFrame, *columns: str) -> dict[str, list[int]]:
    """Find up to 100 ids per column in a single pass, including every id that occurs in over 1% of rows."""
    frequent_items = rows.freqItems(list(columns), support=0.01).first()
    return {
        column: sorted(set(ids) - {None})
        for column, ids in zip(columns, frequent_items, strict=True)
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_ids: Sequence[int],
    how: str,
) -> DataFrame:
    """Equi-join ``lookup`` onto ``rows``, salting the rows whose first key is null or in ``hot_ids``.

    Only the lookup rows for hot ids are replicated. Unlike AQE, which detects skew by compressed
    size, this also handles large numbers of identical rows.
    """
    num_salts = get_min_shuffle_partitions(rows.sparkSession)
    is_hot = (
        f"{keys[0]} IN ({comma_separated(f'{value}L' for value in hot_ids)})"
        if hot_ids
        else "false"
    )
    salted_df = rows.selectExpr(
        "*",
        f"IF({is_hot} OR {keys[0]} IS NULL, spark_partition_id() % {num_salts}, 0) AS _salt",
    )
    replicated_df = lookup.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def split_by_key_count(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into rows whose key has at most ``limit`` rows and the remaining rows (``None`` if there are none)."""
    rows, row_metrics = materialize_with_metrics(rows, "count(*) AS rows")
    if row_metrics["rows"] <= limit:
        return rows, None
    hot_keys_df, key_metrics = materialize_with_metrics(
        rows.groupBy(*keys).count().filter(f"count > {limit}").select(*keys),
        "count(*) AS keys",
    )
    if not key_metrics["keys"]:
        return rows, None
    return attach(rows, hot_keys_df, keys, "anti"), attach(
        rows, hot_keys_df, keys, "semi"
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str = "_rank"
) -> DataFrame:
    """Return the top ``n`` rows per key with their rank. Spark applies the per-key limit before the shuffle."""
    ranked_df = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {comma_separated(keys)} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked_df.filter(f"{rank_col} <= {n}")


def first_row_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order_by`` order."""
    return top_n_per_key(rows, keys, order_by, 1).drop("_rank")


class WindowFunction(NamedTuple):
    """A window function over ``value``, defined as one SQL template per :class:`SplitWindow` step.

    A template references an earlier step's result by its name in braces, and its own window spec as
    ``{window}``. ``_place`` is the row number within a block.
    """

    value: str
    inside: str
    summary: str
    carried: str
    result: str


def running_sum(amount: str) -> WindowFunction:
    """Sum ``amount``, which must not be null, over the key's rows up to and including the current row."""
    return WindowFunction(
        value=amount,
        inside="sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
        summary="max_by({inside}, _place)",
        carried="sum({summary}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        result="{inside} + coalesce({carried}, 0)",
    )


def row_number() -> WindowFunction:
    """Number the rows of each key, starting at 1."""
    return running_sum("1")


def lag_non_null(value: str) -> WindowFunction:
    """Get the last non-null ``value`` among the key's preceding rows."""
    return WindowFunction(
        value=value,
        inside="last({value}, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        summary="max_by(coalesce({value}, {inside}), _place)",
        carried="last({summary}, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        result="coalesce({inside}, {carried})",
    )


def lead_value(value: str) -> WindowFunction:
    """Get ``value``, which must not be null, from the key's next row."""
    return WindowFunction(
        value=value,
        inside="lead({value}) OVER ({window})",
        summary="min_by({value}, _place)",
        carried="lead({summary}) OVER ({window})",
        result="coalesce({inside}, {carried})",
    )


def trailing_values(value: str, n: int) -> WindowFunction:
    """Collect ``value`` from up to ``n`` rows immediately before the current row, oldest first."""
    over_clause = f"OVER ({{window}} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"

    def build_last_n_sql(array_sql: str) -> str:
        return f"reverse(slice(reverse({array_sql}), 1, {n}))"

    return WindowFunction(
        value=value,
        inside="collect_list({value}) " + over_clause,
        summary=build_last_n_sql("max_by(concat({inside}, array({value})), _place)"),
        carried=build_last_n_sql(
            "flatten(collect_list({summary}) " + over_clause + ")"
        ),
        result=build_last_n_sql("concat({carried}, {inside})"),
    )


@dataclass(frozen=True)
class SplitWindow:
    """An ordered window partitioned by ``keys`` that spreads each key's rows across tasks.

    The expressions in ``blocks`` split a key's ordered rows into consecutive blocks, and ``order``
    sorts each block. Blocks are processed in parallel. Only a one-row summary of each block is
    shuffled by key, to compute the value carried over from neighbouring blocks.
    """

    keys: Sequence[str]
    blocks: Sequence[str]
    order: str
    blocks_descend: bool = False

    @classmethod
    def over_time(
        cls,
        keys: Sequence[str],
        time_col: str,
        *tie_breakers: str,
        block: timedelta = MATCH_BLOCK,
    ) -> SplitWindow:
        """Create a window ordered by a timestamp and any tie-breakers, split into fixed-length time blocks."""
        return cls(
            keys,
            [f"floor(unix_seconds({time_col}) / {int(block.total_seconds())})"],
            comma_separated([time_col, *tie_breakers]),
        )

    def apply(self, rows: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add one column per window function, named after its keyword."""
        key_fields = {f"key{index}": key for index, key in enumerate(self.keys)}
        block_fields = {
            f"cut{index}": block_expr for index, block_expr in enumerate(self.blocks)
        }
        block_sql = f"struct({comma_separated(f'{value} AS {name}' for name, value in (key_fields | block_fields).items())})"
        direction = "DESC" if self.blocks_descend else "ASC"
        # Ordering by every column breaks ties deterministically and lets rows and summaries share one shuffle.
        order_by = comma_separated(
            [self.order, *rows.columns, *(f"_value_{name}" for name in functions)]
        )
        block_window = f"PARTITION BY _hash, _block ORDER BY {order_by}"
        cross_block_window = (
            f"PARTITION BY {comma_separated(f'_block.{name}' for name in key_fields)} "
            f"ORDER BY {comma_separated(f'_block.{name} {direction}' for name in block_fields)}"
        )

        def render_step(step: str, window: str = "") -> list[str]:
            step_exprs = []
            for name, function in functions.items():
                columns = {
                    field: f"_{field}_{name}" for field in WindowFunction._fields
                } | {"result": name}
                step_exprs.append(
                    f"{getattr(function, step).format(window=window, **columns)} AS {columns[step]}"
                )
            return step_exprs

        # The hash is the leading sort key because Spark compares numbers much faster than structs.
        keyed_df = rows.selectExpr(
            "*",
            f"xxhash64({block_sql}) AS _hash",
            f"{block_sql} AS _block",
            *render_step("value"),
        )
        partial_df = keyed_df.selectExpr(
            "*",
            f"row_number() OVER ({block_window}) AS _place",
            *render_step("inside", block_window),
        )
        summaries_df = partial_df.groupBy("_hash", "_block").agg(
            *exprs(*render_step("summary"))
        )
        carryover_df = summaries_df.selectExpr(
            "_hash", "_block", *render_step("carried", cross_block_window)
        )
        joined_df = partial_df.join(
            carryover_df.hint("merge"), ["_hash", "_block"], "left"
        )
        return joined_df.selectExpr(*rows.columns, *render_step("result"))


def ranking_window(
    keys: Sequence[str], criteria: Sequence[str], tie_breaker: str = "team_id"
) -> SplitWindow:
    """Create a window that orders each key's rows by ``criteria`` descending, then ``tie_breaker`` ascending.

    Nulls sort last in every column. The criteria are small integers such as points and goals, so
    their combinations have low cardinality regardless of the number of teams. Teams tied on all
    criteria are split into further blocks by the magnitude of the tie-breaker.
    """
    magnitude_sql = (
        f"-floor(signum({tie_breaker}) * log1p(abs(double({tie_breaker}))) * 16)"
    )
    return SplitWindow(
        keys,
        [*criteria, magnitude_sql],
        f"{tie_breaker} NULLS LAST",
        blocks_descend=True,
    )


def with_position(
    rows: DataFrame,
    position_col: str,
    keys: Sequence[str],
    criteria: Sequence[str],
    tie_breaker: str = "team_id",
) -> DataFrame:
    """Number each key's rows from 1, in the order of :func:`ranking_window`."""
    return ranking_window(keys, criteria, tie_breaker).apply(
        rows, **{position_col: row_number()}
    )


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
    block: timedelta = MATCH_BLOCK,
) -> DataFrame:
    """Join each row to its key's latest version whose ``valid_from_col`` is at or before ``time_col``.

    The version columns are null if there is no match. Ties on ``valid_from_col`` go to the greatest version
    by the other columns. Rows and versions are unioned and forward-filled in time order to avoid a range join.
    """
    value_cols = [name for name in versions.columns if name not in keys]
    version_events_df = versions.selectExpr(
        *keys,
        f"{valid_from_col} AS _at",
        f"struct({comma_separated(value_cols)}) AS _mark",
    )
    timeline_df = rows.selectExpr("*", f"{time_col} AS _at").unionByName(
        version_events_df, allowMissingColumns=True
    )
    window = SplitWindow.over_time(keys, "_at", "_mark NULLS LAST", block=block)
    return (
        window.apply(timeline_df, _valid=lag_non_null("_mark"))
        .filter("_mark IS NULL")
        .select(*rows.columns, "_valid.*")
    )
