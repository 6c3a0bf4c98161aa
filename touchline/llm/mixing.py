"""Sample sources to target mixture weights with hierarchical token budgets, using only DataFrame functions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs
from touchline.llm.grouping import salted_join_by_count
from touchline.llm.rows import pack_rows, unpack_rows
from touchline.llm.scratch import ScratchSpace, create_app_scratch, working_scratch
from touchline.llm.text import WORD_PATTERN
from touchline.sources.scratch import DataFrameWithMetrics

# Broadcast plans with up to this many leaves to avoid shuffling text. Larger plans use a salted join.
_BROADCAST_LEAVES = 100_000


@dataclass(frozen=True)
class MixtureConfig:
    """Token budget and sampling weights for a data mixture.

    The keys of ``weights`` are the columns that form the hierarchy, from the root down, such as domain,
    language and source. Each maps to relative sibling weights, keyed by column value or by a tuple of the values
    on the full path, which takes precedence. Unlisted values have weight 1, and a weight of 0 excludes a node.

    The total budget is ``tokens`` if set, and otherwise the fraction ``share`` of the corpus's tokens.
    No document is sampled more than ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str | tuple | None, float]]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        explicit_weights = (
            weight for level in self.weights.values() for weight in level.values()
        )
        values = [self.share, self.tokens or 0, *explicit_weights]
        if (
            not self.weights
            or self.max_epochs < 1
            or not all(0 <= value < math.inf for value in values)
        ):
            raise ValueError(
                "A recipe needs a level and an epoch, and finite weights and totals that are not negative"
            )


def word_count(text: Column) -> Column:
    """Count the words in a text as an approximation of its token count."""
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def sample_by_weights(
    docs: DataFrame, config: MixtureConfig, token_column: str | None = None
) -> DataFrame:
    """Sample documents so that every node in the hierarchy gets its weighted share of its parent's token budget.

    A node with too few tokens contributes all it has. The shortfall is redistributed to its siblings in proportion
    to their weights, and only what they cannot supply passes to the siblings of its ancestors. Each leaf then
    contributes full epochs, followed by the longest prefix of one more epoch, in seeded order, that fits its budget.

    Returns one row per document and ``epoch`` (zero-based), with ``n_tokens`` and ``draw``, the sort key within
    the epoch. Token counts come from ``token_column`` if given, and otherwise from the word count of the full ``text``.

    Null is treated as a regular value in the hierarchy columns and in ``doc_id``. Documents without tokens, such as
    null or empty texts, are never selected. Duplicate rows all count, and are selected together or not at all.
    A budget larger than the corpus selects all of it. Empty input returns an empty result.
    """
    row = F.col("row")
    token_count = row[token_column] if token_column else word_count(row["text"])
    rows = pack_rows(docs).select(
        "row",
        F.array(*(row[level].cast("string") for level in config.weights)).alias("path"),
        F.xxhash64("row.doc_id", "row.text").alias("identity"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
    )
    with working_scratch(docs.sparkSession) as scratch:
        doc_sizes, metrics = scratch.store_measured(
            rows.drop("row"), "coalesce(sum(n_tokens), 0) AS tokens"
        )
        leaves = scratch.store(
            doc_sizes.groupBy("path").agg(
                *exprs("sum(n_tokens) AS tokens", "count(*) AS documents")
            )
        )
        total = (
            math.floor(config.share * metrics["tokens"])
            if config.tokens is None
            else config.tokens
        )
        plan = _compute_epoch_cutoffs(
            scratch,
            doc_sizes,
            leaves.join(allocate_leaf_budgets(leaves, config, total), "path"),
            config.seed,
        )
        plan = create_app_scratch(docs.sparkSession).store_measured(
            plan, "count(*) AS leaves"
        )

    repeat_count_sql = f"IF(n_tokens > 0, epochs + IF({_sampling_hash_sql(config.seed, 'epochs')} < first_left_out, 1, 0), 0)"
    sampled = _join_sampling_plan(rows, plan).selectExpr(
        "*", f"posexplode(array_repeat(0, {repeat_count_sql})) AS (epoch, unused)"
    )
    return unpack_rows(
        sampled, "epoch", "n_tokens", draw=_sampling_hash_sql(config.seed, "epoch")
    )


def allocate_leaf_budgets(
    leaves: DataFrame, config: MixtureConfig, total: int
) -> DataFrame:
    """Split ``total`` tokens into an integer ``budget`` per leaf, given each leaf's ``path`` and ``tokens``.

    Available tokens (``supply``) are aggregated bottom-up, then budgets are allocated top-down. A node
    therefore has a shortfall only when its children combined cannot fill its budget.
    """
    levels = []
    nodes = leaves.select("path", (F.col("tokens") * config.max_epochs).alias("supply"))
    for weights in reversed(list(config.weights.values())):
        weighted = nodes.withColumn("weight", _weight_column(weights)).filter(
            "weight > 0 AND supply > 0"
        )
        levels.append(
            weighted.withColumn("parent", F.expr("slice(path, 1, size(path) - 1)"))
        )
        nodes = (
            levels[-1]
            .groupBy(F.col("parent").alias("path"))
            .agg(F.sum("supply").alias("supply"))
        )

    budgets = nodes.select("path", F.least("supply", F.lit(total)).alias("budget"))
    for children in reversed(levels):
        budgets = _allocate_sibling_budgets(
            children.join(budgets.toDF("parent", "pool"), "parent")
        )
    return budgets


def _weight_column(weights: Mapping[str | tuple | None, float]) -> Column:
    def path_ends_with(values: Sequence) -> Column:
        return F.slice("path", -len(values), len(values)) == F.array(
            *(F.lit(value).cast("string") for value in values)
        )

    rules = [
        (key if isinstance(key, tuple) else (key,), weight)
        for key, weight in weights.items()
    ]
    rules.sort(key=lambda rule: -len(rule[0]))
    case_when = reduce(
        lambda acc, rule: acc.when(path_ends_with(rule[0]), float(rule[1])),
        rules,
        F.when(F.lit(False), 1.0),
    )
    return case_when.otherwise(1.0)


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Allocate a parent's budget by water-filling: equal tokens per unit of weight, capped at each child's supply.

    The water level is the maximum, over all prefixes in ``supply / weight`` order, of the level reached by giving
    the prefix its full supply and splitting the rest by weight. Shares are rounded by the largest remainder method.
    """
    sibling_window = Window.partitionBy("parent")
    supply_asc_window = sibling_window.orderBy(F.expr("supply / weight"), "path")
    supply_desc_window = sibling_window.orderBy(
        F.desc(F.expr("supply / weight")), F.desc("path")
    )
    preceding_supply = F.sum("supply").over(supply_asc_window) - F.col("supply")
    levels = children.withColumn(
        "level",
        (F.col("pool") - preceding_supply) / F.sum("weight").over(supply_desc_window),
    )
    shares = levels.withColumn(
        "share",
        F.least("supply", F.col("weight") * F.max("level").over(sibling_window)),
    )
    unallocated = F.col("pool") - F.sum(F.floor("share")).over(sibling_window)
    remainder_rank = F.row_number().over(
        sibling_window.orderBy(
            F.expr("share = supply"), F.expr("floor(share) - share"), "path"
        )
    )
    return shares.select(
        "path",
        (F.floor("share") + (remainder_rank <= unallocated).cast("long")).alias(
            "budget"
        ),
    )


def _compute_epoch_cutoffs(
    scratch: ScratchSpace, doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's number of full ``epochs`` and the hash of the first document excluded from its partial epoch.

    The partial epoch is split into about sqrt(documents) hash ranges, and only the one containing the cutoff is sorted.
    """
    plan = scratch.store_measured(
        budgets.selectExpr(
            "path",
            "documents",
            "int(budget DIV tokens) AS epochs",
            "budget % tokens AS rest",
            "63 - int(log2(documents) / 2) AS stretch_bits",
        ),
        "count(*) AS leaves",
    )
    hashed = _join_sampling_plan(doc_sizes, plan).withColumn(
        "draw", F.expr(_sampling_hash_sql(seed, "epochs"))
    )
    hashed = hashed.withColumn("stretch", F.expr("shiftright(draw, stretch_bits)"))

    range_totals = hashed.groupBy("path", "documents", "epochs", "rest", "stretch").agg(
        F.sum("n_tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy("stretch")
    ) - F.col("tokens")
    cutoff_ranges = range_totals.withColumn(
        "room", F.col("rest") - preceding_tokens
    ).filter("0 <= room AND room < tokens")
    hash_totals = hashed.groupBy("path", "stretch", "draw").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("path", "stretch").orderBy("draw")
    )
    excluded = (
        hash_totals.join(cutoff_ranges, ["path", "stretch"])
        .withColumn("through", running_total)
        .filter("through > room")
    )
    return excluded.groupBy("path", "documents", "epochs").agg(
        F.min("draw").alias("first_left_out")
    )


def _join_sampling_plan(rows: DataFrame, plan: DataFrameWithMetrics) -> DataFrame:
    leaves, metrics = plan
    if metrics["leaves"] <= _BROADCAST_LEAVES:
        return rows.join(F.broadcast(leaves), "path")
    return salted_join_by_count(rows, leaves, ["path"], "documents")


def _sampling_hash_sql(seed: int, epoch_column: str) -> str:
    return f"xxhash64({seed}L, {epoch_column}, identity)"
