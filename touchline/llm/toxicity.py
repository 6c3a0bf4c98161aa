"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon, trees and calibrator are all fitted on the same labels. To avoid target leakage, each stage is
trained on out-of-fold outputs of the previous stage, which matches what it will see on new documents.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.boosting import BoostedTrees, IsotonicCalibrator
from touchline.llm.lexicon import STRONG_WEIGHT, Lexicon, fit_lexicons, tokenize_texts
from touchline.llm.rows import pack_rows, unpack_rows
from touchline.llm.scratch import working_scratch
from touchline.llm.text import split_batches
from touchline.llm.training import (
    to_list_array,
    to_matrix,
    byte_class_fractions,
    sample_labels,
    apply_text_udf,
)
from touchline.operators.groups import Batches

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself u ur "
    "du dich dir dein deine euch euer "
    "tu toi te ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros"
).split()

_BYTE_CLASSES = (string.ascii_uppercase.encode(), b"!?", string.punctuation.encode())
_NUM_FOLDS = 5

# An insult counts as directed at the reader if it is within this many words of a second-person pronoun.
_PROXIMITY_WINDOW = 4


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted lexicon, trees and calibrator that map a text to a toxicity probability."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. Texts with no words have all-zero features and score 0."""
        features = extract_toxicity_features(texts, self.lexicon)
        return self.calibration(self.trees.margins(features)) * features.any(axis=1)


def extract_toxicity_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute per-text features: lexicon term density, pronoun proximity, uppercase, punctuation and obfuscation."""
    tokens = tokenize_texts(texts)
    word_ids = tokens.numbers.values
    text_idx = tokens.numbers.owners()
    word_counts = tokens.numbers.lengths()

    def sum_by_text(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx[positions], values, len(texts))

    def rate_by_text(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return sum_by_text(positions, values) / np.maximum(word_counts, 1)

    def max_by_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_idx[positions], values)
        return maxima

    weights = lexicon.weigh(tokens)[word_ids]
    hits = np.flatnonzero(weights)
    strong_hits = np.flatnonzero(weights >= STRONG_WEIGHT)
    distinct_strong = strong_hits[
        np.unique(
            text_idx[strong_hits] << 32 | word_ids[strong_hits], return_index=True
        )[1]
    ]

    is_pronoun = pc.is_in(
        tokens.vocabulary,
        pa.array([f"{word} " for word in SECOND_PERSON_PRONOUNS], pa.large_string()),
    )
    pronouns = np.flatnonzero(is_pronoun.to_numpy(zero_copy_only=False)[word_ids])
    word_pos = np.arange(len(word_ids)) + (text_idx << 32)
    pronoun_pos = np.concatenate([[-(1 << 62)], word_pos[pronouns], [1 << 62]])
    next_idx = np.searchsorted(pronoun_pos, word_pos[hits])
    distances = np.minimum(
        pronoun_pos[next_idx] - word_pos[hits],
        word_pos[hits] - pronoun_pos[next_idx - 1],
    )

    features = [
        max_by_text(hits, weights[hits]),
        sum_by_text(distinct_strong, weights[distinct_strong]),
        sum_by_text(distinct_strong),
        rate_by_text(strong_hits),
        rate_by_text(hits),
        rate_by_text(hits, np.exp(weights[hits])),
        rate_by_text(pronouns),
        rate_by_text(hits[distances <= _PROXIMITY_WINDOW]),
        max_by_text(
            hits, np.where(distances < 1 << 31, weights[hits] / (1 + distances), 0)
        ),
        *byte_class_fractions(texts, _BYTE_CLASSES),
        rate_by_text(tokens.is_disguised[word_ids]),
        rate_by_text(tokens.is_stretched[word_ids]),
        rate_by_text(hits[(tokens.is_disguised | tokens.is_stretched)[word_ids[hits]]]),
        np.log1p(word_counts),
    ]
    return np.column_stack(features) * (word_counts > 0)[:, None]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, seed: int = 0
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents, sampled by seeded hash, with ``label`` 1 (toxic) or 0.

    Null, unknown and conflicting labels are dropped, and examples are deduplicated by text and label.
    If there are no labeled documents, the model scores every text as 0.
    """
    labeled_docs = docs.select("doc_id", "text").join(
        sample_labels(labels, max_rows, seed), "doc_id"
    )
    # Keep one text per doc_id so duplicate ids cannot push the sample above max_rows.
    examples = (
        labeled_docs.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )
    examples = examples.withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(seed), "text"), _NUM_FOLDS).cast("int")
    )
    with working_scratch(docs.sparkSession) as scratch:
        examples = scratch.store(examples)
        *fold_lexicons, lexicon = fit_lexicons(examples, _NUM_FOLDS)
        feature_table = examples.mapInArrow(
            partial(_extract_features_by_fold, fold_lexicons),
            "fold INT, label INT, features ARRAY<DOUBLE>",
        ).toArrow()

    if not len(feature_table):
        features = extract_toxicity_features(pa.array([""]), lexicon)
        folds = np.zeros(1)
        targets = np.zeros(1)
    else:
        features = to_matrix(feature_table["features"])
        folds = feature_table["fold"].to_numpy()
        targets = feature_table["label"].to_numpy()
    order = np.lexsort([folds, targets, *features.T])
    features = features[order]
    folds = folds[order]
    targets = targets[order]
    margins = np.zeros(len(targets))
    for fold in np.unique(folds):
        held_out = folds == fold
        margins[held_out] = BoostedTrees.fit(
            features[~held_out], targets[~held_out]
        ).margins(features[held_out])
    return ToxicityModel(
        lexicon,
        BoostedTrees.fit(features, targets),
        IsotonicCalibrator.fit(margins, targets),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the document is toxic, based only on its full ``text``.

    Null, empty and blank texts score 0. Identical texts get the same score regardless of other columns, including
    null ones. Empty input returns an empty result.
    """
    return unpack_rows(
        pack_rows(docs), score=apply_text_udf(model.probabilities, "row.text")
    )


def _extract_features_by_fold(lexicons: Sequence[Lexicon], batches: Batches) -> Batches:
    for batch in split_batches(batches, 1 << 20):
        for fold in batch["fold"].unique().to_pylist():
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            features = to_list_array(
                extract_toxicity_features(fold_batch["text"], lexicons[fold])
            )
            yield fold_batch.select(["fold", "label"]).append_column(
                "features", features
            )
