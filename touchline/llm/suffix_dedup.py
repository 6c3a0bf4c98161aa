"""Exact substring deduplication using a sparse suffix array built by distributed prefix doubling.

Sorting one suffix per byte would shuffle hundreds of times the corpus size, so only suffixes that start at
anchors are sorted. Anchors are content-defined, so identical substrings have them at the same offsets.
A phrase, about a quarter of the length threshold, links each anchor to a later one.

1. Sort and rank the suffixes by their first phrase.
2. Pair each rank with the rank 1, 2, 4, ... phrases ahead, then sort and re-rank the pairs. A suffix drops
   out once it is unique or its repeated prefix reaches the threshold.
3. This resolves every repeat up to its outermost anchors. Compare the few windows that extend beyond them
   individually, so that the result is byte-exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs
from touchline.llm.copies import deduplicate_texts, join_text_results
from touchline.llm.grouping import salted_join_by_count, rank_duplicate_keys
from touchline.llm.rows import unpack_rows
from touchline.llm.scratch import ScratchSpace, create_app_scratch, working_scratch
from touchline.llm.spans import (
    remove_byte_ranges,
    flatten_spans,
    compute_group_offsets,
    merge_ranges,
    merge_spans,
    collect_spans_by_text,
)
from touchline.llm.text import hash_spans, split_batches, text_bytes, winnow
from touchline.llm.windows import find_repeated_windows
from touchline.operators.groups import Batches, map_groups

_PHRASE_SCHEMA = (
    "name BIGINT, text_id BIGINT, start INT, stop INT, least_lead INT, most_lead INT"
)
_LEAD_SCHEMA = "rank BIGINT, text_id BIGINT, start INT, least_lead INT, most_lead INT, least_doubt INT, most_doubt INT"
_POSITION_KEYS = ["text_id", "start"]


@dataclass(frozen=True)
class _ParsingConfig:
    """Anchor spacing that guarantees every window of ``width`` bytes contains a complete phrase.

    A phrase runs from an anchor to the end of the n-gram at the anchor selected by the bytes that follow it.
    """

    width: int

    @property
    def gram(self) -> int:
        return max(1, self.width * 4 // 25)

    @property
    def reach(self) -> int:
        """Size in bytes of the winnowing window that selects one anchor."""
        return (self.width + self.gram - 1) // 2


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_bytes`` bytes that also occurs elsewhere.

    All occurrences are removed, including overlapping ones within a document. Matches are computed on the
    original input and never cross documents. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (byte offsets)
    and ``kept_bytes``, which is binary because a span boundary may split a multi-byte character.

    Each row is a separate document regardless of its id, so duplicate rows match each other. Null text is
    treated as empty. Texts shorter than ``min_bytes`` are unchanged, and long texts are searched in full.
    Empty input returns an empty result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    parsing = _ParsingConfig(min_bytes)
    with working_scratch(docs.sparkSession) as scratch:
        texts = deduplicate_texts(scratch, docs)
        phrases = texts.select("text_id", "text").mapInArrow(
            partial(_parse_phrases, parsing), _PHRASE_SCHEMA
        )
        phrases = rank_duplicate_keys(scratch, phrases, ["name"], _POSITION_KEYS)
        duplicates = texts.filter("copies > 1").selectExpr(
            "text_id", "0 AS start", "octet_length(text) AS stop"
        )
        prefixes = _run_prefix_doubling(scratch, phrases, parsing)
        resolved = scratch.store(
            merge_spans(
                prefixes.union(duplicates.filter(f"stop >= {min_bytes}")), "text_id"
            )
        )
        boundary_spans = _find_boundary_repeats(
            scratch, texts, phrases, resolved, parsing
        )
        spans = collect_spans_by_text(
            merge_spans(resolved.union(boundary_spans), "text_id")
        )
        results = texts.select("text_id", "digest", "copies").join(spans, "text_id")
        results = create_app_scratch(docs.sparkSession).store(results)

    rows = join_text_results(docs, results).withColumn(
        "removed_spans", F.expr("coalesce(spans, array())")
    )
    return unpack_rows(
        rows,
        "removed_spans",
        n_bytes="bigint(coalesce(octet_length(row.text), 0))",
        n_removed="aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start)",
        kept_bytes=F.arrow_udf(_remove_byte_spans, "binary")(
            "row.text", "removed_spans"
        ),
    )


def _parse_phrases(parsing: _ParsingConfig, batches: Batches) -> Batches:
    """Parse each text into phrases.

    A window's lead is the number of bytes before its first phrase. ``least_lead`` and ``most_lead`` bound the
    leads of the windows in which a given phrase comes first.
    """
    for batch in split_batches(batches, 64 << 10):
        texts = text_bytes(batch["text"])
        runs = winnow(texts, parsing.gram, parsing.reach)
        next_idx = np.searchsorted(runs.start, runs.anchor + 1, "right") - 1
        valid_idx = np.flatnonzero(
            (runs.anchor + 1 < runs.stop[next_idx])
            & (runs.owner == runs.owner[next_idx])
        )
        text_idx = runs.owner[valid_idx]
        start = runs.anchor[valid_idx]
        stop = runs.anchor[next_idx[valid_idx]]
        offset_columns = {
            "start": start - texts.offsets[text_idx],
            "stop": stop - texts.offsets[text_idx],
            "least_lead": start - runs.stop[valid_idx] + 1,
            "most_lead": start - runs.start[valid_idx],
        }
        yield pa.record_batch(
            {
                "name": hash_spans(texts.values, start, stop + parsing.gram).view(
                    np.int64
                ),
                "text_id": batch["text_id"].to_numpy()[text_idx],
                **{
                    name: values.astype(np.int32)
                    for name, values in offset_columns.items()
                },
            }
        )


def _run_prefix_doubling(
    scratch: ScratchSpace, phrases: DataFrame, parsing: _ParsingConfig
) -> DataFrame:
    """Return the spans of prefixes that are still repeated when they reach the length threshold."""
    meets_threshold = F.expr(f"stop + {parsing.gram} - start >= {parsing.width}")
    levels = [phrases.select("text_id", "start", "stop", "rank")]
    while not (active := levels[-1].filter(~meets_threshold)).isEmpty():
        heads = active.selectExpr("text_id", "start", "stop AS middle", "rank AS head")
        tails = levels[-1].selectExpr(
            "text_id", "start AS middle", "stop", "rank AS tail"
        )
        pairs = heads.join(tails, ["text_id", "middle"]).select(
            "text_id", "start", "stop", "head", "tail"
        )
        levels.append(
            rank_duplicate_keys(scratch, pairs, ["head", "tail"], _POSITION_KEYS)
        )
    repeats = reduce(DataFrame.unionByName, levels).filter(meets_threshold)
    return repeats.selectExpr("text_id", "start", f"stop + {parsing.gram} AS stop")


def _find_boundary_repeats(
    scratch: ScratchSpace,
    texts: DataFrame,
    phrases: DataFrame,
    resolved: DataFrame,
    parsing: _ParsingConfig,
) -> DataFrame:
    """Return spans of repeated windows, including every one that extends outside the resolved spans.

    Two windows can only match if their first phrases have the same rank and the same lead (offset in the window).
    """
    combined = phrases.unionByName(resolved, allowMissingColumns=True)
    leads = scratch.store(
        map_groups(
            combined,
            ["text_id"],
            partial(_find_unresolved_leads, parsing),
            _LEAD_SCHEMA,
        )
    )
    unresolved = leads.groupBy("rank").agg(
        *exprs(
            "min(least_doubt) AS least_wanted",
            "max(most_doubt) AS most_wanted",
            "count(*) AS members",
        )
    )
    unresolved = scratch.store(unresolved.filter("least_wanted IS NOT NULL"))
    candidates = salted_join_by_count(
        leads, unresolved, ["rank"], "members"
    ).selectExpr(
        "text_id",
        "rank AS family",
        "members",
        "start - least(most_lead, most_wanted) AS start",
        "start - greatest(least_lead, least_wanted) + 1 AS stop",
    )
    repeated = find_repeated_windows(
        scratch, texts, candidates.filter("start < stop"), parsing.width, text_bytes
    )
    return repeated.select("text_id", "start", "stop")


def _find_unresolved_leads(parsing: _ParsingConfig, batch: pa.RecordBatch) -> Batches:
    """Yield each repeated phrase's lead range for candidate windows (``*_lead``) and unresolved ones (``*_doubt``)."""
    group_offsets = compute_group_offsets(batch, ["text_id"])
    starts = group_offsets + batch["start"].to_numpy()
    stops = group_offsets + batch["stop"].to_numpy()
    is_phrase = batch["rank"].is_valid().to_numpy(zero_copy_only=False)
    phrases = batch.filter(is_phrase)
    anchors = starts[is_phrase]

    # A repeated window contains only repeated phrases, so its last bytes cannot select an anchor beyond their run.
    _, run_stops = merge_ranges(anchors, stops[is_phrase])
    max_start = (
        run_stops[np.searchsorted(run_stops, anchors, "right")]
        + parsing.reach
        - parsing.width
    )
    first = anchors - phrases["most_lead"].to_numpy()
    last = np.minimum(anchors - phrases["least_lead"].to_numpy(), max_start)

    sentinel = 1 << 62
    resolved_starts = np.concatenate(
        [[-sentinel], np.sort(starts[~is_phrase]), [sentinel]]
    )
    resolved_lasts = np.concatenate(
        [[-sentinel], np.sort(stops[~is_phrase]) - parsing.width, [sentinel]]
    )
    first_unresolved = np.maximum(
        first, resolved_lasts[np.searchsorted(resolved_starts, first, "right") - 1] + 1
    )
    last_unresolved = np.minimum(
        last, resolved_starts[np.searchsorted(resolved_lasts, last)] - 1
    )

    def to_leads(
        window_starts: np.ndarray, null_mask: np.ndarray | None = None
    ) -> pa.Array:
        return pa.array((anchors - window_starts).astype(np.int32), mask=null_mask)

    leads = {
        "least_lead": to_leads(last),
        "most_lead": to_leads(first),
        "least_doubt": to_leads(last_unresolved, first_unresolved > last_unresolved),
        "most_doubt": to_leads(first_unresolved, first_unresolved > last_unresolved),
    }
    yield pa.record_batch(
        {name: phrases[name] for name in ("rank", "text_id", "start")} | leads
    ).filter(first <= last)


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data = text_bytes(texts)
    row_idx, bounds = flatten_spans(spans)
    return remove_byte_ranges(
        data,
        data.offsets[row_idx] + bounds["start"],
        data.offsets[row_idx] + bounds["stop"],
    )
