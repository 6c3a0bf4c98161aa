"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages process texts of any length without truncation, pass other columns through, and return no rows for empty input.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import find_benchmark_leaks
from touchline.llm.minhash import MinHashConfig, find_near_duplicates
from touchline.llm.mixing import sample_by_weights
from touchline.llm.quality import score_quality
from touchline.llm.queries import (
    DECISION_THRESHOLD,
    NUM_SHARDS,
    TRAINING_MIX,
    train_quality_model,
    read_corpus_table,
    source_domain,
)
from touchline.llm.scratch import create_app_scratch, working_scratch
from touchline.llm.sharding import assign_shards


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including those with no words.

    Duplicate rows get the same score, so they are either all kept or all dropped.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        score_quality(_select_with_original_row(docs), model)
        .filter(F.col("score") >= DECISION_THRESHOLD)
        .select("original.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster, dropping exact duplicates of that row too.

    Documents with no words never match other documents, so one is kept per id.
    """
    kept_df = find_near_duplicates(
        _select_with_original_row(docs), MinHashConfig(shingle_words=5, threshold=0.8)
    ).filter("kept")
    hashed_df = kept_df.select(
        "doc_id", F.xxhash64("text").alias("version"), "original"
    )
    return hashed_df.dropDuplicates(["doc_id", "version"]).select("original.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicate rows get the same result."""
    checked_df = find_benchmark_leaks(
        _select_with_original_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return checked_df.filter("size(leaks) = 0").select("original.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix without upsampling, so that the shards contain no duplicates.

    A null language or source is treated as its own category. Documents with no words are never sampled.
    """
    with_domain_df = _select_with_original_row(docs, "lang", "source").withColumn(
        "domain", source_domain()
    )
    return sample_by_weights(
        with_domain_df, replace(TRAINING_MIX, max_epochs=1)
    ).select("original.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, overwriting any existing columns with those names.

    Rows with a null text or id are assigned like any other. Duplicate rows get consecutive slots in the same shard.
    """
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output. Empty input returns no rows."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with working_scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return create_app_scratch(spark).store(final_stage(spark, docs, sf_dir))


def _select_with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns plus the full row as a struct, so its output cannot overwrite any columns."""
    return docs.select("doc_id", "text", *columns, F.struct("*").alias("original"))
