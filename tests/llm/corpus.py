"""Small corpora for tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import to_records
from touchline.functions.expressions import literal_table

Doc = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "copies",
    "text_id",
    "spans",
    "_hash",
    "_salt",
    "doc",
    "path",
    "key",
    "vector",
    "a.b c",
)


def random_words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"wö{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def make_overlapping_docs(
    seed: int,
    num_docs: int,
    tokens: Sequence[str],
    separator: str,
    max_span_length: int,
) -> list[Doc]:
    """Generate documents with random ids, mixing random tokens with spans copied from previously generated text."""
    rng = random.Random(seed)
    tokenized_docs: list[list[str]] = []
    for _ in range(num_docs):
        doc_tokens: list[str] = []
        for _ in range(rng.randint(1, 5)):
            source = rng.choice([*tokenized_docs, doc_tokens])
            length = rng.randint(1, max_span_length)
            if source and rng.random() < 0.6:
                start = rng.randrange(len(source))
                doc_tokens += source[start : start + length]
            else:
                doc_tokens += rng.choices(tokens, k=length)
        tokenized_docs.append(doc_tokens)
    return list(
        zip(
            rng.sample(range(-50, 10_000), num_docs),
            map(separator.join, tokenized_docs),
            strict=True,
        )
    )


def make_edge_case_docs(text: str, other_text: str) -> list[Doc]:
    """Build null, empty and blank texts, null and extreme ids, duplicate rows and texts, and one id with two texts."""
    blank_docs = [
        (20_001, None),
        (20_002, ""),
        (20_003, " \t\n"),
        (20_004, " \t\n"),
        (None, None),
    ]
    duplicate_docs = [(20_005, text), (20_005, text), (2**63 - 1, text), (None, text)]
    return [*blank_docs, *duplicate_docs, (20_005, other_text), (None, other_text[1:])]


def documents(
    spark: SparkSession,
    docs: Iterable[Sequence],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test for column name collisions."""
    df = literal_table(spark, docs, schema).repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_checked_rows(df: DataFrame) -> list[dict]:
    """Collect the rows, asserting that column names are unique and the extra columns passed through unchanged."""
    assert len(set(df.columns)) == len(df.columns) and set(CONFLICTING_COLUMNS) <= set(
        df.columns
    )
    rows = to_records(df)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def count_rows_by(rows: Iterable[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def apply_stress_conf(spark: SparkSession) -> None:
    """Simulate large inputs by forcing shuffle joins and making groups span Arrow batches and partitions."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
