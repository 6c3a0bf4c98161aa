"""Quality scoring with a positive-unlabelled (PU) classifier trained on trusted documents and unlabelled text.

1. A text's features measure how far its statistics fall outside the reference ranges of trusted texts. The statistics
   include how familiar its hashed words and character n-grams are.
2. Nearly all documents without outlying statistics are good, so the class prior is estimated by comparing the fractions
   of the corpus and of the trusted documents in that region (Garg et al., 2021).
3. Given the prior, the risk on the negative class can be estimated without negative labels, and the model minimises it.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.familiarity import NgramFrequencies, fit_ngram_frequencies
from touchline.llm.risk import negative_class_loss, minimise_risk
from touchline.llm.rows import pack_rows, unpack_rows
from touchline.llm.scratch import working_scratch
from touchline.llm.text import hash_ngrams, split_words, slice_texts
from touchline.llm.training import (
    to_list_array,
    to_matrix,
    byte_class_fractions,
    sample_labels,
    apply_text_udf,
    sigmoid,
)
from touchline.operators.groups import Batches

_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    string.punctuation.encode(),
    b"\n",
)

# Fraction of trusted documents that fall outside each end of a statistic's reference range.
_OUTLIER_QUANTILE = 0.02
_MIN_SCALE = 0.1
_SHORT_TEXT_WORDS = 30
_NUM_FOLDS = 10

# Weights are regularised towards this value, so anomalies absent from the training corpus still lower a text's score.
_PRESUMED_WEIGHT, _DECAY = 5.0, 5e-4


@dataclass(frozen=True)
class QualityModel:
    """Logistic model over the deviations of a text's statistics from the reference ranges of trusted texts."""

    familiarity: NgramFrequencies
    low: np.ndarray
    high: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def departures(self, statistics: np.ndarray) -> np.ndarray:
        """Build the feature matrix: an intercept, then each statistic's negated deviations below and above its range.

        Statistics of short texts are noisy, so their deviations are downweighted.
        """
        deviations = np.hstack(
            [
                (self.low - statistics) / self.scale,
                (statistics - self.high) / self.scale,
            ]
        )
        word_counts = np.expm1(statistics[:, :1])
        penalties = (
            np.log1p(np.maximum(deviations, 0))
            * word_counts
            / (word_counts + _SHORT_TEXT_WORDS)
        )
        return np.hstack([np.ones((len(statistics), 1)), -penalties])

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good. Texts without words have all-zero statistics and score 0."""
        return sigmoid(self.departures(statistics) @ self.weights) * statistics.any(
            axis=1
        )


def compute_text_statistics(
    texts: pa.Array,
    ngram_frequencies: NgramFrequencies,
    was_counted: np.ndarray | None = None,
) -> np.ndarray:
    """Compute each text's log word count, byte class fractions, and word length, repetition and familiarity statistics."""
    words = split_words(texts)
    hashes = words.hashes()
    word_lengths = words.stops - words.starts
    text_indices = hashes.owners()
    word_counts = hashes.lengths()

    def mean_per_word(
        values: np.ndarray, indices: np.ndarray = text_indices
    ) -> np.ndarray:
        return np.bincount(indices, values, len(texts)) / np.maximum(word_counts, 1)

    def duplicate_ngram_fraction(n: int) -> np.ndarray:
        ngrams = hash_ngrams(hashes.values, n)
        ngram_text_indices = text_indices[: len(ngrams)]
        keys = np.sort(
            (ngram_text_indices << 44 | (ngrams >> 20).view(np.int64))[
                ngram_text_indices == text_indices[n - 1 :]
            ]
        )
        return mean_per_word(keys[1:] == keys[:-1], keys[1:] >> 44)

    repeats_previous_word = (hashes.values[1:] == hashes.values[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    statistics = [
        np.log1p(word_counts),
        *byte_class_fractions(texts, _BYTE_CLASSES),
        np.log1p(mean_per_word(word_lengths)),
        mean_per_word(word_lengths == 1),
        mean_per_word((word_lengths > 1) & (word_lengths <= 4)),
        mean_per_word(repeats_previous_word, text_indices[1:]),
        duplicate_ngram_fraction(1),
        duplicate_ngram_fraction(4),
        *ngram_frequencies.measure(
            texts, np.zeros(len(texts), bool) if was_counted is None else was_counted
        ),
    ]
    return np.column_stack(statistics) * (word_counts > 0)[:, None]


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    max_rows: int = 50_000,
    prior: float | None = None,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model using documents whose ``doc_id`` is in ``trusted`` as positives. No negatives are needed.

    At most ``max_rows`` trusted documents are used, sampled by seeded hash. The unlabelled risk term is computed
    over the full corpus, as is the class prior (the fraction of good documents) unless ``prior`` is given.

    Duplicate, null and unknown trusted ids have no effect, and texts without words are ignored. If there is no
    trusted text to compare against, the model accepts every text that has words.
    """
    labels = sample_labels(
        trusted.select("doc_id", F.lit(1).alias("label")), max_rows, seed
    )
    labelled = docs.select("doc_id", "text").join(labels, "doc_id", "left")
    labelled = labelled.selectExpr("text", "IF(label = 1, doc_id, NULL) AS trusted_id")
    ngram_frequencies = fit_ngram_frequencies(
        docs.join(labels, "doc_id", "semi").select("text")
    )

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array, is_trusted: pa.Array) -> pa.Array:
        was_counted = is_trusted.to_numpy(zero_copy_only=False)
        chunk_stats = (
            compute_text_statistics(texts[chunk], ngram_frequencies, was_counted[chunk])
            for chunk in slice_texts(texts)
        )
        return to_list_array(np.vstack(list(chunk_stats)))

    doc_stats = labelled.select(
        "trusted_id",
        compute_statistics("text", F.isnotnull("trusted_id")).alias("statistics"),
    )
    with working_scratch(docs.sparkSession) as scratch:
        corpus = scratch.store(doc_stats).filter("array_max(statistics) > 0")
        # Deduplicate by id so the sample stays within max_rows even if ids repeat.
        trusted_stats = (
            corpus.dropna(subset="trusted_id")
            .groupBy("trusted_id")
            .agg(F.max("statistics"))
            .toArrow()
        )
        if not len(trusted_stats):
            return _build_accept_all_model()
        trusted_stats = to_matrix(trusted_stats.sort_by("trusted_id").column(1))
        model = _fit_reference_ranges(ngram_frequencies, trusted_stats)
        positives = compute_out_of_fold_deviations(trusted_stats)
        prior = _estimate_prior(model, positives, corpus) if prior is None else prior
        unlabelled_loss = partial(
            _compute_mean_loss, corpus.select("statistics"), model
        )
        weights = minimise_risk(
            positives, unlabelled_loss, prior, model.weights, _DECAY
        )
    # Distributed floating-point sums vary in their last bits between runs. Rounding makes refits reproducible.
    return replace(model, weights=weights.round(4), prior=prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the document is good, based only on its full ``text``.

    Null, empty and blank texts score 0. Identical texts get the same score regardless of other columns, even
    null ones. Empty input returns an empty result.
    """
    score = apply_text_udf(
        lambda texts: model.probabilities(
            compute_text_statistics(texts, model.familiarity)
        ),
        "row.text",
    )
    return unpack_rows(pack_rows(docs), score=score)


def compute_out_of_fold_deviations(trusted_stats: np.ndarray) -> np.ndarray:
    """Compute features for trusted rows using ranges fitted on the other folds, so they behave like unseen rows."""
    folds = np.arange(len(trusted_stats)) % _NUM_FOLDS
    train_splits = (
        trusted_stats[(folds != fold) | (len(trusted_stats) == 1)]
        for fold in range(_NUM_FOLDS)
    )
    models = (_fit_reference_ranges(NgramFrequencies(), rows) for rows in train_splits)
    return np.vstack(
        [
            model.departures(trusted_stats[folds == fold])
            for fold, model in enumerate(models)
        ]
    )


def _compute_mean_loss(
    corpus: DataFrame, model: QualityModel, weights: np.ndarray
) -> np.ndarray:
    """Compute the mean loss in one pass over the stored statistics, summing per partition and then across partitions."""
    compute_features = replace(model, familiarity=None).departures

    def sum_partition_loss(batches: Batches) -> Batches:
        sums = np.zeros(2 + len(weights) + len(weights) ** 2)
        for batch in filter(len, batches):
            sums += np.append(
                negative_class_loss(
                    compute_features(to_matrix(batch["statistics"])), weights
                ),
                len(batch),
            )
        yield pa.record_batch({"place": np.arange(len(sums)), "amount": sums})

    totals = (
        corpus.mapInArrow(sum_partition_loss, "place BIGINT, amount DOUBLE")
        .groupBy("place")
        .sum("amount")
    )
    sums = totals.toArrow().sort_by("place").column(1).to_numpy()
    return sums[:-1] / sums[-1]


def _estimate_prior(
    scorer: QualityModel, positives: np.ndarray, corpus: DataFrame
) -> float:
    """Estimate the class prior as the ratio of the corpus fraction to the trusted fraction above a score threshold.

    The threshold minimises the ratio's upper bound. Only the bottom decile of trusted scores is searched, because
    the rest are nearly tied and would be separated only by noise.
    """
    scores = np.sort(sigmoid(positives @ scorer.weights))
    thresholds = (
        np.unique(np.quantile(scores, np.linspace(0, 0.1, 21), method="lower")) - 1e-9
    )

    @F.arrow_udf("long")
    def assign_score_bin(statistics: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(thresholds, scorer.probabilities(to_matrix(statistics)))
        )

    histogram = np.zeros(len(thresholds) + 1)
    for bin_index, count in (
        corpus.groupBy(assign_score_bin("statistics")).count().collect()
    ):
        histogram[bin_index] = count
    corpus_above = 1 - np.cumsum(histogram)[:-1] / histogram.sum()
    trusted_above = 1 - np.searchsorted(scores, thresholds) / len(scores)
    error_margin = 1 / np.sqrt(len(scores)) + 1 / np.sqrt(histogram.sum())
    best_index = np.argmin((corpus_above + error_margin) / trusted_above)
    return float(min(corpus_above[best_index] / trusted_above[best_index], 1))


def _fit_reference_ranges(
    ngram_frequencies: NgramFrequencies, trusted_stats: np.ndarray
) -> QualityModel:
    """Build the initial model, with ranges fitted on the trusted statistics and default weights."""
    low, high = np.quantile(
        trusted_stats, [_OUTLIER_QUANTILE, 1 - _OUTLIER_QUANTILE], axis=0
    )
    weights = np.full(2 * len(low) + 1, _PRESUMED_WEIGHT)
    return QualityModel(
        ngram_frequencies, low, high, high - low + _MIN_SCALE, weights, prior=1.0
    )


def _build_accept_all_model() -> QualityModel:
    model = _fit_reference_ranges(
        NgramFrequencies(), compute_text_statistics(pa.array([""]), NgramFrequencies())
    )
    return replace(model, weights=np.append(np.inf, model.weights[1:]))
