"""Exact substring deduplication against earlier documents, using one FM-index per corpus shard.

Querying every shard with every document would be quadratic in corpus size, so passages are routed instead.
Identical windows have the same winnowing fingerprint, so a passage only needs to be sent to the shard of an
earlier document with that fingerprint. Backward search over the shard's actual words then computes the
passage's matching statistics, and intervals that meet the length threshold are removed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs
from touchline.llm.copies import deduplicate_texts, join_text_results, join_texts
from touchline.llm.fm_index import FMIndex
from touchline.llm.grouping import salted_join_by_count, rank_duplicate_keys
from touchline.llm.rows import unpack_rows
from touchline.llm.scratch import ScratchSpace, create_app_scratch, working_scratch
from touchline.llm.spans import (
    remove_byte_ranges,
    flatten_spans,
    merge_ranges,
    merge_spans,
    collect_spans_by_text,
)
from touchline.llm.text import (
    RaggedArray,
    split_batches,
    split_words,
    text_bytes,
    slice_texts,
    winnow,
)
from touchline.llm.windows import find_repeated_windows
from touchline.operators.groups import Batches, iter_groups, map_groups

_SEGMENT_SCHEMA = (
    "fingerprint BIGINT, doc_id BIGINT, text_id BIGINT, start INT, stop INT"
)
_PASSAGE_SCHEMA = "shard BIGINT, doc_id BIGINT, text_id BIGINT, start INT, text BINARY"
_CLEANED_SCHEMA = (
    "text STRING, n_words BIGINT, removed_spans ARRAY<STRUCT<start: INT, stop: INT>>"
)
_OCCURRENCE_ORDER = ["doc_id", "text_id", "start"]
_READER_KEYS = ["shard", "reader"]
_FULL_SPAN_SQL = f"array(named_struct('start', 0, 'stop', {2**31 - 1}))"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every window of ``min_words`` consecutive words that also appears in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the
    original input, and repeats within a document are kept. Replaces ``text`` with the remaining text, preserving
    its whitespace, and adds ``n_words``, ``n_removed`` and ``removed_spans`` (word offsets). ``shard_bytes`` is
    the average amount of text per index; building an index takes about 25 times that much memory.

    Rows with the same id are not deduplicated against each other, so duplicate rows get identical results. Rows
    with a null id are unchanged and do not affect other rows. Null text has no words and stays null.
    Long texts are never truncated. Empty input returns an empty result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    with working_scratch(docs.sparkSession) as scratch:
        texts = deduplicate_texts(scratch, docs).filter("doc_id IS NOT NULL")
        shared_segments = _find_shared_fingerprints(scratch, texts, min_words)
        candidate_texts = join_texts(
            shared_segments.select("text_id").distinct(),
            texts.select("text_id", "doc_id", "text"),
        )
        candidate_texts = scratch.store(candidate_texts)
        routes = scratch.store(
            _routes(scratch, candidate_texts, shared_segments, min_words)
        )
        shard_inputs = _build_shard_inputs(
            scratch, candidate_texts, routes, shard_bytes
        )
        matches = map_groups(
            shard_inputs,
            _READER_KEYS,
            partial(_search_shards, min_words),
            "text_id BIGINT, start INT, stop INT",
        )
        text_results = texts.selectExpr(
            "text_id", "digest", "copies", "doc_id AS first_doc_id"
        ).join(
            collect_spans_by_text(merge_spans(matches, "text_id")), "text_id", "left"
        )
        text_results = create_app_scratch(docs.sparkSession).store(
            text_results.filter("copies > 1 OR spans IS NOT NULL")
        )

    spans_sql = f"CASE WHEN row.doc_id > first_doc_id THEN {_FULL_SPAN_SQL} WHEN row.doc_id = first_doc_id THEN spans END"

    @F.arrow_udf(_CLEANED_SCHEMA)
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_word_spans(texts[chunk], spans[chunk], min_words)
                for chunk in slice_texts(texts)
            ]
        )

    cleaned = join_text_results(docs, text_results).select(
        "row", remove_spans("row.text", F.expr(spans_sql)).alias("cleaned")
    )
    return unpack_rows(
        cleaned.select("row", "cleaned.*"),
        "text",
        "n_words",
        "removed_spans",
        n_removed="aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start)",
    )


def _hash_words(texts: pa.Array) -> RaggedArray:
    return split_words(texts).hashes()


def _compute_fingerprints(min_words: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        word_hashes = _hash_words(batch["text"])
        segments = winnow(word_hashes, max(1, min_words // 3), min_words)
        yield pa.record_batch(
            {
                "fingerprint": segments.fingerprint,
                "doc_id": batch["doc_id"].take(segments.owner),
                "text_id": batch["text_id"].take(segments.owner),
                "start": (segments.start - word_hashes.offsets[segments.owner]).astype(
                    np.int32
                ),
                "stop": (segments.stop - word_hashes.offsets[segments.owner]).astype(
                    np.int32
                ),
            }
        )


def _find_shared_fingerprints(
    scratch: ScratchSpace, texts: DataFrame, min_words: int
) -> DataFrame:
    """Return runs of windows whose fingerprint occurs in multiple documents, with its ``rank`` and first occurrence."""
    segments = texts.select("doc_id", "text_id", "text").mapInArrow(
        partial(_compute_fingerprints, min_words), _SEGMENT_SCHEMA
    )
    segments = rank_duplicate_keys(
        scratch,
        segments,
        ["fingerprint"],
        _OCCURRENCE_ORDER,
        firsts=["doc_id", "text_id"],
    )
    counts = segments.groupBy("rank").agg(
        *exprs("count(*) AS members", "any(doc_id > first_doc_id) AS is_shared")
    )
    return scratch.store(
        salted_join_by_count(
            segments, scratch.store(counts.filter("is_shared")), ["rank"], "members"
        )
    )


def _routes(
    scratch: ScratchSpace, texts: DataFrame, shared_segments: DataFrame, min_words: int
) -> DataFrame:
    """Pair each candidate word span with an earlier ``source`` text to search. Every duplicate window is covered.

    A fingerprint that occurs twice has only one possible source. More frequent fingerprints are split by window
    content and each window is routed to its first occurrence, which avoids all-pairs comparison.
    """
    frequent = shared_segments.filter("members > 2").selectExpr(
        "text_id", "rank AS family", "members", "start", "stop"
    )
    frequent = find_repeated_windows(scratch, texts, frequent, min_words, _hash_words)
    pairs = shared_segments.filter("members = 2").withColumn(
        "stop", F.col("stop") + min_words - 1
    )
    candidates = (
        pairs.select(frequent.columns).union(frequent).filter("doc_id > first_doc_id")
    )
    return merge_spans(
        candidates.withColumnRenamed("first_text_id", "source"), "text_id", "source"
    )


def _build_shard_inputs(
    scratch: ScratchSpace, texts: DataFrame, routes: DataFrame, shard_bytes: int
) -> DataFrame:
    """Union each shard's source texts (null ``start``) with the query passages routed to it.

    To limit skew, a hot shard is replicated across several readers, each handling a subset of its passages.
    """
    sources = join_texts(
        routes.select(F.col("source").alias("text_id")).distinct(), texts
    )
    sources, metrics = scratch.store_measured(
        sources.selectExpr("doc_id", "text_id", "binary(text) AS text"),
        "coalesce(sum(length(text)), 0) AS bytes",
    )
    num_shards = metrics["bytes"] // shard_bytes + 1
    sources = sources.withColumn("shard", F.pmod(F.xxhash64("text_id"), num_shards))

    spans = merge_spans(
        routes.withColumn("shard", F.pmod(F.xxhash64("source"), num_shards)),
        "text_id",
        "shard",
    )
    passages = scratch.store(
        join_texts(collect_spans_by_text(spans), texts).mapInArrow(
            _extract_passages, _PASSAGE_SCHEMA
        )
    )
    shard_stats = passages.groupBy("shard").agg(
        *exprs(
            "count(*) AS visitors",
            f"ceil(sum(length(text)) / {2 * shard_bytes}) AS readers",
        )
    )
    shard_stats = scratch.store(shard_stats)
    queries = salted_join_by_count(passages, shard_stats, ["shard"], "visitors")
    queries = queries.withColumn(
        "reader", F.pmod(F.xxhash64("text_id", "start"), "readers")
    )
    replicated_sources = sources.join(shard_stats, "shard").withColumn(
        "reader", F.expr("explode(sequence(0L, readers - 1))")
    )
    return queries.unionByName(replicated_sources, allowMissingColumns=True).drop(
        "visitors", "readers"
    )


def _extract_passages(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        row_indices, spans = flatten_spans(batch["spans"])
        byte_starts = words.starts[words.offsets[row_indices] + spans["start"]]
        byte_stops = words.stops[words.offsets[row_indices] + spans["stop"] - 1]
        yield pa.record_batch(
            {
                "shard": spans["shard"],
                "doc_id": batch["doc_id"].take(row_indices),
                "text_id": batch["text_id"].take(row_indices),
                "start": spans["start"],
                "text": [
                    words.data[start:stop].tobytes()
                    for start, stop in zip(byte_starts, byte_stops, strict=True)
                ],
            }
        )


def _search_shards(min_words: int, batch: pa.RecordBatch) -> Batches:
    for shard in iter_groups(batch, _READER_KEYS):
        sources = shard.filter(shard["start"].is_null())
        passages = shard.filter(shard["start"].is_valid())
        index, vocabulary = _build_index(sources, min_words)
        words = split_words(passages["text"])
        word_ids = RaggedArray(
            pc.index_in(words.spellings(), vocabulary).fill_null(-1).to_numpy(),
            words.offsets,
        )
        match_starts = np.flatnonzero(
            index.matching_statistics(word_ids, passages["doc_id"].to_numpy())
            >= min_words
        )

        # Pad each passage by one position so intervals from adjacent passages are not merged.
        padded_offsets = word_ids.offsets[:-1] + np.arange(len(passages))
        match_starts += word_ids.owners()[match_starts]
        starts, stops = merge_ranges(match_starts, match_starts + min_words)
        passage_indices = np.searchsorted(padded_offsets, starts, "right") - 1
        shift = (
            passages["start"].to_numpy()[passage_indices]
            - padded_offsets[passage_indices]
        )
        yield pa.record_batch(
            {
                "text_id": passages["text_id"].take(passage_indices),
                "start": (starts + shift).astype(np.int32),
                "stop": (stops + shift).astype(np.int32),
            }
        )


def _build_index(sources: pa.RecordBatch, depth: int) -> tuple[FMIndex, pa.Array]:
    words = split_words(sources["text"])
    encoded = words.spellings().dictionary_encode()
    documents = RaggedArray(encoded.indices.to_numpy(), words.offsets)
    return (
        FMIndex(
            documents, sources["doc_id"].to_numpy(), len(encoded.dictionary), depth
        ),
        encoded.dictionary,
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array, min_words: int) -> pa.Array:
    """Remove word spans from texts. Spans are clipped to the text and ignored if then shorter than ``min_words``."""
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    row_indices, span_fields = flatten_spans(spans)
    starts = span_fields["start"]
    stops = np.minimum(span_fields["stop"], word_counts[row_indices]).astype(np.int32)
    is_long_enough = stops - starts >= min_words
    row_indices = row_indices[is_long_enough]
    starts = starts[is_long_enough]
    stops = stops[is_long_enough]

    first_words = words.offsets[row_indices] + starts
    last_words = words.offsets[row_indices] + stops - 1
    cleaned_texts = remove_byte_ranges(
        text_bytes(texts), words.starts[first_words], words.stops[last_words]
    ).view(pa.string())
    removed_spans = pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(np.int32),
        pa.StructArray.from_arrays([starts, stops], ["start", "stop"]),
    )
    columns = [
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        word_counts,
        removed_spans,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "removed_spans"])
