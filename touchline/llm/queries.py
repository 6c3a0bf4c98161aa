"""Corpus processing jobs that run the operators on the tables in a data directory, using production settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import find_benchmark_leaks
from touchline.llm.embedding_dedup import GraphSearch, find_similar_vectors
from touchline.llm.grouping import salted_join_by_count
from touchline.llm.infilling import InfillingConfig, apply_fill_in_middle, restore_texts
from touchline.llm.line_dedup import remove_repeated_lines
from touchline.llm.minhash import MinHashConfig, find_near_duplicates
from touchline.llm.mixing import MixtureConfig, sample_by_weights
from touchline.llm.quality import QualityModel, fit_quality_model, score_quality
from touchline.llm.quantization import QuantizerConfig, compress_vectors
from touchline.llm.scratch import create_app_scratch
from touchline.llm.sharding import assign_shards
from touchline.llm.substring_dedup import remove_repeated_passages
from touchline.llm.suffix_dedup import remove_repeated_bytes
from touchline.llm.token_files import write_token_files
from touchline.llm.toxicity import fit_toxicity_model, score_toxicity
from touchline.sources.scratch import create_scratch_folder

NUM_SHARDS = 40

# Minimum score at which a document is classified as high quality or toxic.
DECISION_THRESHOLD = 0.7

# Sources by domain. Unlisted sources default to "web".
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8"),
    "reference": ("src9", "src10", "src11"),
}

TRAINING_MIX = MixtureConfig(
    weights={
        "domain": {"web": 0.4, "books": 0.25, "news": 0.15, "reference": 0.2},
        "lang": {"en": 5, "de": 2, "fr": 2, "es": 2},
        "source": {"src0": 3},
    },
    share=0.8,
    max_epochs=2,
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_domain() -> Column:
    """Return an expression that maps a document's ``source`` to its domain."""
    return F.coalesce(
        *(
            F.when(F.col("source").isin(*sources), domain)
            for domain, sources in DOMAINS.items()
        ),
        F.lit("web"),
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier, using high-quality documents outside the holdout set as positive examples."""
    return fit_quality_model(
        docs, labels.filter(~_is_quality_holdout() & (F.col("quality") == 1))
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mix, returning one row per document for each epoch in which it is used."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "domain", source_domain()
    )
    return sample_by_weights(docs, TRAINING_MIX).select(
        "doc_id", "domain", "lang", "source", "epoch", "draw", "n_tokens"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes. Null text is checksummed as an empty string."""
    checksum_sql = "crc32(coalesce(text, '')) AS text_crc32"
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        checksum_sql,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=50
    )
    # The pattern skips single spaces, which make up most of the whitespace and are already normalised.
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and flag the one to keep in each cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    clustered = find_near_duplicates(
        docs, MinHashConfig(shingle_words=4, threshold=0.8)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings, returning each document's byte counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a quarter of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return _select_predictions(score_quality(docs, model), _is_quality_holdout())


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar vectors within each label, returning each vector's link count, cluster and keep flag."""
    clustered = find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), GraphSearch(threshold=0.98)
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a third of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _is_in_fold(1, of=3)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .selectExpr("doc_id", "toxic AS label")
    )
    return _select_predictions(
        score_toxicity(docs, fit_toxicity_model(docs, labels)), is_holdout
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count and closest item (lowest id on ties)."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "get(leaks, 0).edits AS edits",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of two or more lines that occur earlier in the corpus. Isolated duplicate lines are kept."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), min_lines=2
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the transformed and restored text."""
    examples = apply_fill_in_middle(
        read_corpus_table(spark, data_dir, "documents"),
        InfillingConfig(50, 80, seed=42),
    )
    text_hash = F.sha2(F.coalesce("text", F.lit("")), 256)
    restored = restore_texts(
        examples.withColumn("output_sha256", text_hash)
    ).withColumn("restored_sha256", text_hash)
    return restored.selectExpr(
        "doc_id",
        "n_units AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        "restored_sha256",
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize valid vectors to 16-byte codes, with squared error per vector and per label and a codebook hash."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    encoded, codebooks = compress_vectors(
        vectors, QuantizerConfig(parts=16, entries=64, rounds=2, scale=256)
    )
    codebooks_hash = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    scratch = create_app_scratch(spark)
    # Wrap the label in a struct to make the join key null-safe.
    encoded = scratch.store(
        encoded.selectExpr("vec_id", "code", "error", "struct(label) AS label")
    ).dropna(subset="code")
    label_stats = encoded.groupBy("label").agg(
        F.try_sum("error").alias("label_error"), F.count("*").alias("vectors")
    )
    return salted_join_by_count(
        encoded, scratch.store(label_stats), ["label"], "vectors"
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks_hash}' AS codebooks_sha256",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files and return each document's offset, token count and a checksum of the ids read back."""
    corpus = write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        create_scratch_folder(spark).path,
        end_id=0,
    )
    return corpus.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _is_quality_holdout() -> Column:
    return _is_in_fold(2, of=4)


def _select_predictions(scored: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
