"""Test the classifiers on held-out documents and edge cases. All texts, including the insults, are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    random_text,
    collect_checked_rows,
    count_rows_by,
    random_words,
)
from touchline.functions.expressions import literal_table
from touchline.llm import quality
from touchline.llm.lexicon import Lexicon, fit_lexicons, tokenize_texts
from touchline.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from touchline.llm.toxicity import (
    fit_toxicity_model,
    score_toxicity,
    extract_toxicity_features,
)
from touchline.llm.training import sample_smallest_hashes

EDGE_CASE_DOCS = [
    *make_edge_case_docs(random_text(80, seed=1), random_text(80, seed=2)),
    (30_000, random_text(90_000, seed=3)),
]
LABELS_SCHEMA = "doc_id BIGINT, label INT"


def collect_checked_scores(scored_df, docs):
    """Return scores by document id, after asserting the invariants that hold for all rows, including edge cases."""
    rows = collect_checked_rows(scored_df)
    assert len(rows) == len(docs) and len(count_rows_by(rows, "text", "score")) == len(
        count_rows_by(rows, "text")
    )
    assert all(
        0 <= row["score"] <= (1 if (row["text"] or "").strip() else 0) for row in rows
    )
    return {row["doc_id"]: row["score"] for row in rows}


def corrupt_text(text, variant):
    words = text.split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:9] for _ in range(9)),
    ][variant]


def test_quality_model_learns_from_positive_labels_only(spark):
    texts = {doc_id: random_text(40 + doc_id % 90, doc_id) for doc_id in range(900)}
    docs = [
        (doc_id, text if doc_id % 5 else corrupt_text(text, doc_id % 3))
        for doc_id, text in texts.items()
    ] + EDGE_CASE_DOCS
    positive_labels = [
        (doc_id, 1)
        for doc_id in [*range(400), 1, None, -1, 20_001]
        if doc_id is None or doc_id % 5
    ]
    docs_df = documents(spark, docs).withColumn("score", F.lit("old"))
    model = fit_quality_model(
        docs_df, literal_table(spark, positive_labels, LABELS_SCHEMA)
    )
    assert model.prior == pytest.approx(0.8, abs=0.05)
    scores = collect_checked_scores(score_quality(docs_df, model), docs)
    assert (
        np.mean(
            [(scores[doc_id] >= 0.7) == (doc_id % 5 > 0) for doc_id in range(400, 900)]
        )
        > 0.99
    )


def test_weights_minimize_pu_risk_over_all_documents_with_few_labels(spark):
    texts = [random_text(40 + doc_id % 90, doc_id) for doc_id in range(400)]
    texts = [
        text if doc_id % 4 else corrupt_text(text, doc_id % 3)
        for doc_id, text in enumerate(texts)
    ]
    is_labeled = (np.arange(400) < 80) & (np.arange(400) % 4 > 0)
    positives_df = literal_table(
        spark, zip(np.flatnonzero(is_labeled).tolist()), "doc_id BIGINT"
    )
    model = fit_quality_model(
        documents(spark, enumerate(texts)), positives_df, max_rows=60, prior=0.75
    )
    statistics = compute_text_statistics(pa.array(texts), model.familiarity, is_labeled)
    all_features = model.departures(statistics)
    pos_features = quality.compute_out_of_fold_deviations(statistics[is_labeled])

    def compute_risk(weights):
        loss_all_as_neg, loss_pos_as_neg, loss_pos_as_pos = (
            np.logaddexp(0, x @ weights).mean()
            for x in (all_features, pos_features, -pos_features)
        )
        l2_penalty = (
            quality._DECAY / 2 * np.square(weights - quality._PRESUMED_WEIGHT).sum()
        )
        return (
            0.75 * loss_pos_as_pos
            + max(loss_all_as_neg - 0.75 * loss_pos_as_neg, 0)
            + l2_penalty
        )

    perturbations = np.vstack(
        [
            np.eye(len(model.weights)),
            np.random.default_rng(1).normal(size=(300, len(model.weights))),
        ]
    )
    perturbed_weights = np.maximum(
        model.weights + np.vstack([perturbations / 10, perturbations / -10]), 0
    )
    assert (
        compute_risk(model.weights) < min(map(compute_risk, perturbed_weights)) + 1e-5
    )


def test_rejects_gibberish_formatted_like_good_text(spark, medium_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.filter("quality = 1"))
    rng = random.Random(1)
    accepted_texts = (
        score_quality(docs_df, model)
        .filter("score >= 0.7 AND length(text) > 200")
        .toArrow()["text"]
        .to_pylist()
    )
    gibberish = [
        re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)
        for text in accepted_texts[:200]
    ]
    assert len(gibberish) == 200
    assert (
        model.probabilities(
            compute_text_statistics(pa.array(gibberish), model.familiarity)
        ).max()
        < 0.7
    )


def test_lexicon_contains_all_terms_found_by_exact_count(spark):
    toxic_words = [f"q{i:05}" for i in range(0, 90_000, 30)]
    rows = (
        [(" ".join(toxic_words), 1, 0)] * 4
        + [("fine " * 100_000 + toxic_words[0], 0, 0)] * 2
        + [("fine " * 9, 1, 0)] * 2
    )
    *_, lexicon = fit_lexicons(
        literal_table(spark, rows, "text STRING, label INT, fold INT"), folds=1
    )
    learned_terms = set(lexicon.terms.to_pylist()) - set(Lexicon({}).terms.to_pylist())
    assert len(learned_terms) > 9000 and learned_terms == {
        f"{word} "[:length] for word in toxic_words for length in range(3, 8)
    }


def test_toxicity_model_learns_inflected_terms(spark):
    def make_text(doc_id):
        words = random_words(60, doc_id, vocabulary=300)
        rng = random.Random(doc_id)
        for pos in rng.sample(range(60), 0 if doc_id % 4 else 3):
            words[pos] = "grolb" + "".join(rng.sample("aeiklmnu", 3))
        return " ".join(words)

    docs = [(doc_id, make_text(doc_id)) for doc_id in range(500)] + EDGE_CASE_DOCS
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    labels += [
        (1, 1),
        (2, 0),
        (None, 1),
        (301, None),
        (-1, 1),
        (20_001, 1),
        (20_005, 0),
    ]
    docs_df = documents(spark, docs).withColumn("score", F.lit("old"))
    scores = collect_checked_scores(
        score_toxicity(
            docs_df,
            fit_toxicity_model(docs_df, literal_table(spark, labels, LABELS_SCHEMA)),
        ),
        docs,
    )
    assert all(
        (scores[doc_id] >= 0.7) == (doc_id % 4 == 0) for doc_id in range(300, 500)
    )


@pytest.mark.parametrize(("rows", "limit"), [(0, 5), (3, 50), (5000, 1), (5000, 70)])
def test_hash_sample_matches_full_sort(spark, rows, limit):
    extremes_df = literal_table(
        spark, [(-(2**63),), (2**63 - 1,)][:rows], "draw BIGINT"
    )
    hashes_df = (
        spark.range(rows, numPartitions=4)
        .selectExpr("xxhash64(id DIV 2) AS draw")
        .union(extremes_df)
    )
    assert (
        sample_smallest_hashes(hashes_df, limit).collect()
        == sorted(hashes_df.collect())[:limit]
    )


def test_tokenizer_normalizes_obfuscated_insults():
    tokens = tokenize_texts(pa.array(["1d10t, STUUUPID!! m0r0n… idiom 2026"]))
    assert tokens.vocabulary.to_pylist() == [
        "idiot ",
        "stupid ",
        "moron ",
        "idiom ",
        "2026 ",
    ]
    assert (Lexicon({}).weigh(tokens) > 0).tolist() == [True, True, True, False, False]


def test_second_person_pronoun_counts_only_near_insult_in_same_text():
    texts = pa.array(
        ["you idiot a b c d e", "idiot a b c d e you", "idiot a b c d e f"]
    )
    near, far, absent = extract_toxicity_features(texts, Lexicon({}))
    assert (near >= far).all() and (near > far).any()
    assert (
        absent.tolist() == extract_toxicity_features(texts[2:], Lexicon({}))[0].tolist()
    )


@pytest.mark.parametrize("docs", [[], EDGE_CASE_DOCS], ids=["empty", "odd"])
def test_rejects_nothing_without_labels(spark, docs):
    docs_df = documents(spark, docs)
    labels_df = literal_table(spark, [], LABELS_SCHEMA)
    assert (
        collect_checked_scores(
            score_quality(docs_df, fit_quality_model(docs_df, labels_df)), docs
        ).get(30_000, 1)
        == 1
    )
    assert not any(
        collect_checked_scores(
            score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df)), docs
        ).values()
    )
