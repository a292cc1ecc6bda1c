"""Toxicity scores from logistic regression trained with FTRL-proximal.

Each text is represented as the set of its hashed word n-grams and skip-grams, so a slur has the same weight
regardless of text length. Per-coordinate learning rates let rare features converge quickly, and L1 regularization
keeps nearly all weights at exactly zero, so the model is small enough to broadcast (McMahan et al., "Ad click
prediction: a view from the trenches", 2013).

Long texts are split into passages and take the maximum passage score. Otherwise the small weights of thousands
of harmless words would add up to a false positive.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ticketlake.llm.classifiers import (
    Arrays,
    SampleLimits,
    fit_on_sample,
    score_documents,
)
from ticketlake.llm.words import (
    TokenizedTexts,
    combine_hashes,
    hash_strings,
    counts_to_offsets,
    split_words,
    hash_windows,
    sliding_windows,
)

# Punctuation stripped from both ends of each word.
PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"

PASSAGE_WORDS = 500


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters for feature extraction and FTRL training.

    Features are n-grams of up to ``max_ngram`` words, skip-grams with gaps of up to ``max_skip`` words, and stems
    (word prefixes of ``stem_lengths`` characters). Stems let the inflected forms of a slur share weights, so the
    model generalizes to forms missing from the training data.

    A feature is dropped if it occurs in fewer than ``min_documents`` texts, or if its count in toxic texts is
    within ``chance_deviations`` standard deviations of the count expected from non-toxic texts. ``alpha`` and
    ``beta`` control the learning rates, and ``l1`` and ``l2`` are per-epoch regularization strengths. Each step
    masks a ``dropout`` fraction of a text's features, so a rare slur is learned even if it always co-occurs with a
    common one. Small samples train for more than ``epochs`` epochs if needed to reach ``min_steps``.
    """

    max_ngram: int = 2
    max_skip: int = 2
    stem_lengths: tuple[int, ...] = (4, 6)
    min_documents: int = 2
    chance_deviations: float = 2.0
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 5.0
    dropout: float = 0.2
    epochs: int = 8
    min_steps: int = 20_000


class ToxicityModel(NamedTuple):
    """Sparse model of 32-bit hashed ``features`` with non-zero ``weights``. Its size is bounded by the training sample."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    settings: FtrlSettings


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    sample: SampleLimits = SampleLimits(),
) -> ToxicityModel:
    """Train on a bounded ``sample`` of the documents whose ``doc_id`` has a ``label`` (1 for toxic, 0 otherwise).

    Null labels are ignored. If there are no usable labels, the model scores every text 0.5.
    """
    features, weights, bias = fit_on_sample(
        docs, labels, sample, partial(_fit_weights, settings=settings, seed=sample.seed)
    )
    return ToxicityModel(features, weights, float(bias), settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 at or above the threshold).

    The score depends only on the row's full text. Null or empty texts are scored using the bias alone.
    Every row is scored, including those with null or duplicate IDs, and empty input gives an empty result.
    """
    arrays = [model.features, model.weights, np.array(model.bias)]
    return score_documents(
        docs, arrays, partial(_score_texts, settings=model.settings), threshold
    )


def _extract_ngram_features(
    words: TokenizedTexts, group_ids: np.ndarray, settings: FtrlSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield group IDs and feature hashes for each feature type. An n-gram takes the group ID of its first word."""
    vocabulary = pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION)
    hashes = hash_strings(vocabulary)[words.codes]
    text_ids = words.owners()

    def drop_cross_text_ngrams(
        ngrams: np.ndarray, span: int
    ) -> tuple[np.ndarray, np.ndarray]:
        in_same_text = text_ids[: len(ngrams)] == text_ids[span - 1 :]
        return group_ids[: len(ngrams)][in_same_text], ngrams[in_same_text].astype(
            np.uint32
        )

    for span in range(1, settings.max_ngram + 1):
        yield drop_cross_text_ngrams(hash_windows(hashes, span), span)
    for skip in range(1, settings.max_skip + 1):
        yield drop_cross_text_ngrams(
            combine_hashes(hashes[: -skip - 1] + np.uint64(skip), hashes[skip + 1 :]),
            skip + 2,
        )
    for length in settings.stem_lengths:
        yield group_ids, hash_strings(
            pc.utf8_slice_codeunits(vocabulary, 0, length), length
        ).astype(np.uint32)[words.codes]


def _deduplicate_occurrences(
    occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text or passage ID, 32-bit value) pairs."""
    pairs = np.sort(
        np.concatenate([group_ids << 32 | values for group_ids, values in occurrences])
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs.astype(np.uint32)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _score_texts(arrays: Arrays, texts: pa.Array, settings: FtrlSettings) -> np.ndarray:
    features, weights, bias = arrays
    words = split_words(texts)
    feature_index = pd.Index(features)
    passage_offsets = counts_to_offsets(words.counts // PASSAGE_WORDS + 1)
    unigrams = sliding_windows(words.counts, 1)
    word_passage_ids = (
        passage_offsets[unigrams.owner] + unigrams.position // PASSAGE_WORDS
    )
    lookups = (
        (passage_ids, feature_index.get_indexer(ngrams))
        for passage_ids, ngrams in _extract_ngram_features(
            words, word_passage_ids, settings
        )
    )
    passage_ids, indices = _deduplicate_occurrences(
        (passage_ids[indices >= 0], indices[indices >= 0])
        for passage_ids, indices in lookups
    )
    margins = np.bincount(passage_ids, weights[indices], minlength=passage_offsets[-1])
    return _sigmoid(bias + np.maximum.reduceat(margins, passage_offsets[:-1]))


def _fit_weights(
    examples: Iterable[pa.RecordBatch], settings: FtrlSettings, seed: int
) -> Arrays:
    text_features, labels = [], []
    for chunk in examples:
        words = split_words(chunk["text"])
        text_ids, ngrams = _deduplicate_occurrences(
            _extract_ngram_features(words, words.owners(), settings)
        )
        text_features += np.split(
            ngrams, counts_to_offsets(np.bincount(text_ids, minlength=len(chunk)))[1:-1]
        )
        labels += chunk["label"].to_pylist()
    if not labels:
        return np.empty(0, np.uint32), np.empty(0), np.array(0.0)
    features = _find_frequent_features(text_features, settings.min_documents)
    feature_index = pd.Index(features)
    sparse_rows = [
        indices[indices >= 0].astype(np.int32)
        for indices in map(feature_index.get_indexer, text_features)
    ]
    feature_values = _compute_log_count_ratios(
        sparse_rows, labels, len(features), settings.chance_deviations
    )
    weights, bias = _train_ftrl(sparse_rows, labels, feature_values, settings, seed)
    return (
        features[weights != 0],
        (weights * feature_values)[weights != 0],
        np.array(bias),
    )


def _find_frequent_features(texts: list[np.ndarray], min_documents: int) -> np.ndarray:
    """Return the features that occur in at least ``min_documents`` texts."""
    ngrams = np.concatenate(texts)
    ngrams.sort()
    shifted = ngrams[min_documents - 1 :]
    return pd.unique(shifted[shifted == ngrams[: len(shifted)]])


def _compute_log_count_ratios(
    sparse_rows: list[np.ndarray],
    labels: list[int],
    n_features: int,
    chance_deviations: float,
) -> np.ndarray:
    """Compute each feature's input value: its squared log-count ratio between toxic and non-toxic texts.

    This follows Wang and Manning, "Baselines and bigrams", 2012. The scaling keeps the hundreds of neutral
    words in a text from diluting the few informative ones. Features more common in non-toxic texts get 0, so
    harmless text can never offset abuse.
    """
    counts = np.zeros((2, n_features))
    for row, label in zip(sparse_rows, labels):
        counts[label, row] += 1
    expected = counts[0] * (counts[1].sum() + 1) / (counts[0].sum() + 1)
    adjusted_counts = counts[1] - chance_deviations * np.sqrt(expected)
    return np.log(np.maximum((adjusted_counts + 1) / (expected + 1), 1)) ** 2


def _train_ftrl(
    sparse_rows: list[np.ndarray],
    labels: list[int],
    feature_values: np.ndarray,
    settings: FtrlSettings,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Train with balanced class weights and return the feature weights and the bias.

    The bias is an extra, unregularized coordinate that is present in every row.
    """
    sparse_rows = [
        np.append(row[feature_values[row] > 0], len(feature_values))
        for row in sparse_rows
    ]
    penalty_mask, feature_values = np.append(
        np.ones(len(feature_values)), 0
    ), np.append(feature_values, 1)
    class_weights = len(labels) / 2 / np.maximum(np.bincount(labels, minlength=2), 1)
    z_accum = np.zeros(len(feature_values))
    n_accum = np.zeros(len(feature_values))

    def compute_weights(indices: np.ndarray, n_epochs: int) -> np.ndarray:
        penalty = n_epochs * penalty_mask[indices]
        z = z_accum[indices]
        inverse_rate = (settings.beta + np.sqrt(n_accum[indices])) / settings.alpha
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - settings.l1 * penalty, 0)
            / (inverse_rate + settings.l2 * penalty)
        )

    rng = np.random.default_rng(seed)
    epochs = max(settings.epochs, ceil(settings.min_steps / len(sparse_rows)))
    for epoch in range(1, epochs + 1):
        for row_index in rng.permutation(len(sparse_rows)):
            indices = sparse_rows[row_index]
            indices = indices[
                rng.random(len(indices)) >= settings.dropout * penalty_mask[indices]
            ]
            weights = compute_weights(indices, epoch)
            inputs = feature_values[indices]
            n_old = n_accum[indices]
            gradient = (
                (_sigmoid(weights @ inputs) - labels[row_index])
                * inputs
                * class_weights[labels[row_index]]
            )
            n_accum[indices] = n_new = n_old + gradient**2
            z_accum[indices] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / settings.alpha * weights
            )
    weights = compute_weights(np.arange(len(feature_values)), epochs)
    return weights[:-1], weights[-1]
