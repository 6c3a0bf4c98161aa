"""Finding near duplicates with MinHash (Broder, 1997), banding and connected components.

Texts that agree on a whole band of their signatures share a bucket. Buckets are never expanded into
pairs. They are cut into tiles of bounded size, in which some texts (the probes) are compared with the
others: first by their signatures, then on their full sets of shingles. A tile gives back only as many
links as it takes to connect what it found.

1. Every text is compared with the smallest text of each of its buckets. That joins most copies at a cost
   in proportion to their number.
2. Where a bucket still holds several components, the texts outside its largest component are compared
   with all the others, so no link is lost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import exprs
from touchline.llm.components import (
    connected_components,
    with_component_roots,
    assign_component_ids,
)
from touchline.llm.copies import deduplicate_texts, join_text_results, join_texts
from touchline.llm.grouping import salted_join_by_count, rank_duplicate_keys
from touchline.llm.rows import unpack_rows
from touchline.llm.scratch import ScratchSpace, create_app_scratch, working_scratch
from touchline.llm.text import (
    RaggedArray,
    expand_ranges,
    hash_ngrams,
    lengths_to_offsets,
    mix64,
    split_batches,
    split_words,
)
from touchline.operators.groups import Batches, iter_groups, map_groups

_SKETCH_SCHEMA = (
    "text_id BIGINT, n_shingles BIGINT, signature BINARY, bands ARRAY<BIGINT>"
)
_TILE_MEMBER_SCHEMA = (
    "tile BIGINT, text_id BIGINT, component BIGINT, is_probe BOOLEAN, signature BINARY"
)

# A text's contribution to tile size. The constant caps short texts per tile, as signatures are compared pairwise.
_TEXT_WEIGHT_SQL = "n_shingles + 256"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts with Jaccard similarity ``s`` share no bucket with probability ``(1 - s ** rows) ** bands``,
    which is 5e-8 at the threshold with the defaults. ``tile_shingles`` limits the size of each side of a tile,
    and therefore task memory; it does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 4
    seed: int = 0
    tile_shingles: int = 250_000

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "shingle_words, bands and rows must be positive, and threshold in (0, 1]"
            )

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching MinHash values: five standard deviations below the mean at the threshold."""
        mean = self.bands * self.rows * self.threshold
        return mean - 5 * math.sqrt(mean * (1 - self.threshold))


def find_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster documents into connected components, with an edge wherever Jaccard similarity meets the threshold.

    Each document is represented by its distinct word shingles, after splitting on ASCII whitespace and
    lowercasing A-Z. A text shorter than one shingle counts as a single shingle. Adds ``n_shingles``,
    ``component_id`` (the cluster's minimum ``doc_id``) and ``kept`` (whether that is the row's own id).

    Null or blank texts have no shingles and match nothing. Duplicate rows all get the same result.
    A row with a null id is kept only if no row in its cluster has an id. Texts are never truncated.
    Empty input returns an empty result.
    """
    with working_scratch(docs.sparkSession) as scratch:
        texts = deduplicate_texts(scratch, docs)
        search = _NearDuplicateSearch(scratch, texts, settings)
        nodes = texts.select("text_id", "digest", "copies", "doc_id").join(
            search.sizes(), "text_id"
        )
        nodes = scratch.store(with_component_roots(nodes, search.roots(), "text_id"))
        text_results = assign_component_ids(scratch, nodes, "doc_id").drop(
            "text_id", "doc_id"
        )
        text_results = create_app_scratch(docs.sparkSession).store(text_results)

    rows = join_text_results(docs, text_results)
    rows = rows.withColumn(
        "component_id", F.expr("IF(n_shingles > 0, component_id, row.doc_id)")
    )
    return unpack_rows(
        rows,
        n_shingles="coalesce(n_shingles, 0)",
        component_id="component_id",
        kept="component_id <=> row.doc_id",
    )


class _NearDuplicateSearch:
    """MinHash LSH pipeline that maps distinct texts to connected components."""

    def __init__(
        self, scratch: ScratchSpace, texts: DataFrame, settings: MinHashConfig
    ):
        self._scratch, self._settings = scratch, settings
        self._texts = texts.select("text_id", "text")
        self._sketches = scratch.store(
            self._texts.mapInArrow(
                partial(_compute_signatures, settings), _SKETCH_SCHEMA
            )
        )

    def sizes(self) -> DataFrame:
        """Return ``n_shingles`` for every text with at least one shingle."""
        return self._sketches.select("text_id", "n_shingles")

    def roots(self) -> DataFrame:
        """Compute the connected components of the similarity graph."""
        band_hashes = self._sketches.select(
            F.explode("bands").alias("band"), "n_shingles", "text_id"
        )
        buckets = rank_duplicate_keys(
            self._scratch,
            band_hashes,
            ["band"],
            ["n_shingles", "text_id"],
            firsts=["text_id"],
        )
        non_leaders = buckets.filter("text_id <> first_text_id")
        roots = connected_components(
            self._scratch, self._links(self._leader_tiles(non_leaders))
        )

        members = non_leaders.selectExpr("rank AS bucket", "text_id", "n_shingles")
        members = self._scratch.store(with_component_roots(members, roots, "text_id"))
        extra_edges = self._scratch.store(self._links(self._remaining_tiles(members)))
        if extra_edges.isEmpty():
            return roots
        return connected_components(self._scratch, extra_edges.union(roots))

    def _blocks(self, weight_sql: str) -> str:
        return f"ceil(({weight_sql}) / {self._settings.tile_shingles})"

    def _leader_tiles(self, non_leaders: DataFrame) -> DataFrame:
        """Build tiles that compare each bucket's leader with its other members, deduplicating pairs across buckets."""
        pairs = self._scratch.store(
            non_leaders.selectExpr(
                "first_text_id AS leader", "text_id", "n_shingles"
            ).distinct()
        )
        leaders = pairs.groupBy("leader").agg(
            *exprs(
                "count(*) AS led",
                f"{self._blocks(f'sum({_TEXT_WEIGHT_SQL})')} AS blocks",
            )
        )
        leaders = self._scratch.store(leaders)
        probes = leaders.selectExpr(
            "leader", "explode(sequence(0L, blocks - 1)) AS block"
        ).selectExpr(
            "xxhash64(leader, block) AS tile",
            "leader AS text_id",
            "leader AS component",
            "true AS is_probe",
        )
        targets = salted_join_by_count(pairs, leaders, ["leader"], "led").selectExpr(
            "xxhash64(leader, pmod(xxhash64(text_id), blocks))",
            "text_id",
            "text_id AS component",
            "false",
        )
        return probes.union(targets)

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that compare the texts outside a bucket's largest component with all its members, by block."""
        members = self._in_divided_buckets(members)
        large_bucket_members = members.filter("probe_blocks > 1")
        if not large_bucket_members.isEmpty():
            candidates = members.filter("probe_blocks = 1").unionByName(
                self._able_to_link(large_bucket_members)
            )
            members = self._in_divided_buckets(
                self._scratch.store(
                    candidates.select("bucket", "text_id", "n_shingles", "component")
                )
            )
        probes = members.filter("component <> largest").selectExpr(
            "*",
            "pmod(xxhash64(text_id), probe_blocks) AS row",
            "explode(sequence(0L, blocks - 1)) AS block",
        )
        targets = members.selectExpr(
            "*",
            "explode(sequence(0L, probe_blocks - 1)) AS row",
            "pmod(xxhash64(text_id), blocks) AS block",
        )
        tile_columns = ["xxhash64(bucket, row, block) AS tile", "text_id", "component"]
        return probes.selectExpr(*tile_columns, "true AS is_probe").union(
            targets.selectExpr(*tile_columns, "false")
        )

    def _in_divided_buckets(self, members: DataFrame) -> DataFrame:
        """Return the members of multi-component buckets, deduplicating buckets that have identical members."""
        component_stats = members.groupBy("bucket", "component").agg(
            *exprs(
                "count(*) AS members",
                f"sum({_TEXT_WEIGHT_SQL}) AS weight",
                "min(n_shingles) AS least_shingles",
                "bit_xor(xxhash64(text_id)) AS roll",
            )
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            *exprs(
                "sum(members) AS members",
                "min(least_shingles) AS least_shingles",
                "max(struct(weight, component)).component AS largest",
                f"{self._blocks('sum(weight)')} AS blocks",
                f"{self._blocks('sum(weight) - max(weight)')} AS probe_blocks",
                "bit_xor(roll) AS roll",
            )
        )
        mixed_buckets = self._scratch.store(
            bucket_stats.filter("probe_blocks > 0").dropDuplicates(["roll", "largest"])
        )
        return self._scratch.store(
            salted_join_by_count(
                members, mixed_buckets.drop("roll"), ["bucket"], "members"
            )
        )

    def _able_to_link(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot reach the similarity threshold with any member of another component.

        Texts that share only boilerplate fill large buckets without being similar. A text's overlap with all
        other components combined is an upper bound on its overlap with any single text in them.
        """
        texts = join_texts(
            members.select("text_id", "component").distinct(), self._texts
        )
        explode_shingles = partial(_list_shingles, self._settings.shingle_words)
        shingles = texts.mapInArrow(
            explode_shingles, "shingle BIGINT, component BIGINT, text_id BIGINT"
        )
        shingles = rank_duplicate_keys(
            self._scratch, shingles, ["shingle"], ["text_id"]
        )
        spans_components_sql = "min(component) < max(component) AS crosses"
        shingle_stats = shingles.groupBy("rank").agg(
            *exprs("count(*) AS holders", spans_components_sql)
        )
        shared_shingles = salted_join_by_count(
            shingles,
            self._scratch.store(shingle_stats.filter("crosses")),
            ["rank"],
            "holders",
        )
        shared_counts = shared_shingles.groupBy("text_id").agg(
            F.count("*").alias("shared")
        )
        max_jaccard_sql = (
            "shared / (n_shingles + greatest(least_shingles, shared) - shared)"
        )
        return (
            members.join(shared_counts, "text_id")
            .filter(f"{max_jaccard_sql} >= {self._settings.threshold - 1e-9}")
            .drop("shared")
        )

    def _links(self, tile_members: DataFrame) -> DataFrame:
        """Find similarity edges within each tile. Texts are joined only for members that pass the signature filter."""
        with_signatures = tile_members.join(
            self._sketches.select("text_id", "signature"), "text_id"
        )
        with_signatures = with_signatures.select(
            "tile", "text_id", "component", "is_probe", "signature"
        )
        candidates = map_groups(
            with_signatures,
            ["tile"],
            partial(_filter_tile_candidates, self._settings),
            _TILE_MEMBER_SCHEMA,
        )
        verify = partial(_verify_tile_candidates, self._settings)
        return map_groups(
            join_texts(candidates, self._texts),
            ["tile"],
            verify,
            "one BIGINT, other BIGINT",
        )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(pc.ascii_lower(texts)).hashes()
    lengths = words.lengths()
    # Pad each text so that one shorter than a shingle still yields a single shingle, which no longer text can have.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_words - 1), 0)
    starts = lengths_to_offsets(lengths + shingle_words - 1)[:-1]
    positions = expand_ranges(
        starts, starts + np.maximum(lengths - shingle_words + 1, lengths > 0)
    )
    shingles = RaggedArray(
        mix64(hash_ngrams(padded, shingle_words)[positions.values]), positions.offsets
    )
    for text_shingles in shingles.split():
        text_shingles.sort()
    is_first = np.append(True, shingles.values[1:] != shingles.values[:-1])[
        : len(shingles.values)
    ]
    is_first[shingles.offsets[:-1][lengths > 0]] = True
    return RaggedArray(
        shingles.values[is_first],
        lengths_to_offsets(RaggedArray(is_first, shingles.offsets).sums()),
    )


def _compute_signatures(settings: MinHashConfig, batches: Batches) -> Batches:
    """Compute MinHash signatures with multiply-add-shift hashing, a strongly universal family (Dietzfelbinger, 1996).

    Band hashes use the full MinHash values. The signature stores one byte of each, which is enough to count matches.
    """
    num_hashes = settings.bands * settings.rows
    multipliers, addends = np.random.default_rng(settings.seed).integers(
        0, 1 << 64, (2, num_hashes), np.uint64
    )
    for batch in split_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], settings.shingle_words)
        non_empty = np.flatnonzero(shingle_sets.lengths())
        keys = shingle_sets.values >> 32
        starts = shingle_sets.offsets[non_empty]
        hashed, minhashes = np.empty_like(keys), np.empty(
            (len(non_empty), num_hashes), np.uint64
        )
        for index in range(num_hashes):
            np.add(
                np.multiply(keys, multipliers[index], out=hashed),
                addends[index],
                out=hashed,
            )
            minhashes[:, index] = np.minimum.reduceat(hashed, starts)
        minhashes = mix64(minhashes)
        bands = (
            minhashes.reshape(len(non_empty), settings.bands, settings.rows)
            .sum(axis=2)
            .view(np.int64)
        )
        yield pa.record_batch(
            {
                "text_id": batch["text_id"].take(non_empty),
                "n_shingles": shingle_sets.lengths()[non_empty],
                "signature": pa.array(
                    [row.tobytes() for row in minhashes.astype(np.uint8)], pa.binary()
                ),
                "bands": pa.array(list(bands), pa.list_(pa.int64())),
            }
        )


def _list_shingles(shingle_words: int, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
        exploded = batch.select(["component", "text_id"]).take(shingle_sets.owners())
        yield exploded.add_column(
            0, "shingle", pa.array(shingle_sets.values.view(np.int64))
        )


def _find_candidates(
    settings: MinHashConfig, tile: pa.RecordBatch
) -> dict[int, np.ndarray]:
    """Map each probe to the targets in other components with a similar signature, omitting probes that have none."""
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(len(tile), -1)
    components = tile["component"].to_numpy()
    is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)
    targets = np.flatnonzero(~is_probe)
    target_signatures = signatures[targets]
    target_components = components[targets]
    candidates_by_probe = {}
    for probe in np.flatnonzero(is_probe):
        match_counts = (target_signatures == signatures[probe]).sum(
            axis=1, dtype=np.uint16
        )
        candidates = targets[
            (match_counts >= settings.least_agreement)
            & (target_components != components[probe])
        ]
        if len(candidates):
            candidates_by_probe[probe] = candidates
    return candidates_by_probe


def _filter_tile_candidates(settings: MinHashConfig, batch: pa.RecordBatch) -> Batches:
    masks = []
    for tile in iter_groups(batch, ["tile"]):
        masks.append(np.zeros(len(tile), bool))
        for probe, targets in _find_candidates(settings, tile).items():
            masks[-1][probe] = masks[-1][targets] = True
    yield batch.filter(np.concatenate(masks))


def _verify_tile_candidates(settings: MinHashConfig, batch: pa.RecordBatch) -> Batches:
    numerator, denominator = Fraction(str(settings.threshold)).as_integer_ratio()
    edges = []
    for tile in iter_groups(batch, ["tile"]):
        shingle_sets = compute_shingle_sets(tile["text"], settings.shingle_words)
        unique_shingles, shingle_ids = np.unique(
            shingle_sets.values, return_inverse=True
        )
        shingle_sets = RaggedArray(shingle_ids, shingle_sets.offsets).split()
        components = tile["component"].to_numpy().copy()
        in_probe = np.zeros(len(unique_shingles), bool)
        for probe, targets in _find_candidates(settings, tile).items():
            in_probe[shingle_sets[probe]] = True
            for target in targets[components[targets] != components[probe]]:
                overlap = int(np.count_nonzero(in_probe[shingle_sets[target]]))
                is_match = denominator * overlap >= numerator * (
                    len(shingle_sets[probe]) + len(shingle_sets[target]) - overlap
                )
                if is_match and components[target] != components[probe]:
                    edges.append((components[probe], components[target]))
                    components[components == components[target]] = components[probe]
            in_probe[shingle_sets[probe]] = False
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    yield pa.record_batch({"one": src, "other": dst})
