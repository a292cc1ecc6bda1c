"""A fastText-style quality classifier over supervised subword embeddings.

Words and their character n-grams are hashed into an embedding table. A document is represented by the mean of
its embeddings, which a softmax layer maps to class probabilities. The embeddings and the layer are trained
jointly with stochastic gradient descent (Joulin et al., "Bag of tricks for efficient text classification", 2017).

Mean pooling cannot detect repetition, so the last word of any trigram that has already occurred in the document
is replaced with a special token.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ticketlake.llm.classifiers import (
    LABELS,
    Arrays,
    SampleLimits,
    fit_on_sample,
    score_documents,
)
from ticketlake.llm.words import (
    TokenizedTexts,
    hash_strings,
    counts_to_offsets,
    flag_repeated_hashes,
    split_words,
    hash_windows,
    sliding_windows,
)

# Contains a space, so it cannot collide with a real word.
REPEAT_MARKER_TOKEN = "said before"


@dataclass(frozen=True)
class SubwordSettings:
    """Hyperparameters for the subword classifier.

    The embedding table has shape (``buckets``, ``dimensions``), and ``char_ngrams`` lists the n-gram lengths.
    The learning rate decays linearly from ``learning_rate`` to 0. Small samples are trained for more than
    ``epochs`` epochs if needed to reach ``min_steps``.
    """

    buckets: int = 1 << 18
    dimensions: int = 8
    char_ngrams: tuple[int, ...] = (2, 3, 4)
    learning_rate: float = 1.0
    epochs: int = 5
    min_steps: int = 10_000


class SubwordModel(NamedTuple):
    """Model parameters: one embedding per hash bucket, and one ``output`` weight column and ``bias`` per label."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    settings: SubwordSettings


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: SubwordSettings = SubwordSettings(),
    sample: SampleLimits = SampleLimits(rows_per_label=2_000, max_text_bytes=16 << 20),
) -> SubwordModel:
    """Train on a bounded ``sample`` of the documents whose ``doc_id`` has a ``label`` of 1 (good) or 0 (bad).

    Null labels are ignored. If there are no valid labels, the model scores every document 0.5.
    """
    arrays = fit_on_sample(
        docs, labels, sample, partial(_fit, settings=settings, seed=sample.seed)
    )
    return SubwordModel(*arrays, settings)


def score_quality(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and ``predicted``, which is 1 at or above the threshold.

    The score depends only on the text, which is used in full. Null or empty texts are scored by the bias alone.
    Every row is scored, including rows with null or duplicate ids, and empty input produces an empty result.
    """
    # Mean pooling and the output layer are both linear, so the logits can be precomputed for each bucket.
    arrays = [(model.embeddings @ model.output).T.copy(), model.bias]
    return score_documents(
        docs, arrays, partial(_score, settings=model.settings), threshold
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts)
    trigrams = sliding_windows(words.counts, 3)
    repeated_trigrams = trigrams.where(
        flag_repeated_hashes(
            hash_windows(words.hashes(), 3)[trigrams.start], trigrams.owner
        )
    )
    token_ids = words.codes.copy()
    token_ids[repeated_trigrams.start + 2] = len(words.vocabulary)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([REPEAT_MARKER_TOKEN], words.vocabulary.type)]
    )
    return TokenizedTexts(vocabulary, token_ids, words.counts)


def _hash_subwords(
    vocabulary: pa.Array, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and hash bucket of each whole word and each n-gram of the space-padded word."""
    padded = " " + "  ".join(vocabulary.to_numpy(zero_copy_only=False)) + " "
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    word_indices = [np.arange(len(vocabulary))]
    hashes = [hash_strings(vocabulary)]
    for width in settings.char_ngrams:
        ngrams = sliding_windows(lengths, width)
        word_indices.append(ngrams.owner)
        hashes.append(hash_windows(code_points, width)[ngrams.start])
    return np.concatenate(word_indices), (
        np.concatenate(hashes) % np.uint64(settings.buckets)
    ).astype(np.int32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _score(arrays: Arrays, texts: pa.Array, settings: SubwordSettings) -> np.ndarray:
    bucket_logits, bias = arrays
    words = _tokenize(texts)
    word_indices, buckets = _hash_subwords(words.vocabulary, settings)
    text_indices = words.owners()

    def sum_per_text(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(
            text_indices,
            np.bincount(word_indices, values)[words.codes],
            minlength=len(texts),
        )

    logit_sums = np.column_stack(
        [sum_per_text(logits[buckets]) for logits in bucket_logits]
    )
    return _softmax(logit_sums / np.maximum(sum_per_text(None), 1)[:, None] + bias)[
        :, LABELS.index(1)
    ]


def _iter_feature_bags(
    texts: pa.Array, settings: SubwordSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their weights in the mean embedding."""
    words = _tokenize(texts)
    word_indices, buckets = _hash_subwords(words.vocabulary, settings)
    buckets = buckets[np.argsort(word_indices, kind="stable")]
    subword_counts = np.bincount(word_indices)
    offsets = counts_to_offsets(subword_counts)
    for start, stop in pairwise(counts_to_offsets(words.counts)):
        token_ids, token_counts = np.unique(words.codes[start:stop], return_counts=True)
        subwords = sliding_windows(subword_counts[token_ids], 1)
        bag, bag_indices = np.unique(
            buckets[offsets[token_ids][subwords.owner] + subwords.position],
            return_inverse=True,
        )
        bucket_counts = np.bincount(bag_indices, token_counts[subwords.owner])
        yield bag, (bucket_counts / max(bucket_counts.sum(), 1)).astype(np.float32)


def _fit(
    examples: Iterable[pa.RecordBatch], settings: SubwordSettings, seed: int
) -> Arrays:
    bags, labels = [], []
    for batch in examples:
        bags += _iter_feature_bags(batch["text"], settings)
        labels += batch["label"].to_pylist()
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    output = rng.normal(size=(settings.dimensions, len(LABELS))).astype(np.float32)
    bias = np.zeros(len(LABELS), np.float32)
    epochs = max(settings.epochs, ceil(settings.min_steps / len(bags))) if bags else 0
    training_order = [
        example_index
        for _ in range(epochs)
        for example_index in rng.permutation(len(bags))
    ]
    for step, example_index in enumerate(training_order):
        buckets, weights = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = weights @ vectors
        gradient = _softmax(mean_embedding @ output + bias)
        gradient[labels[example_index]] -= 1
        gradient *= settings.learning_rate * (1 - step / len(training_order))
        embeddings[buckets] = vectors - weights[:, None] * (output @ gradient)
        output -= mean_embedding[:, None] * gradient
        bias -= gradient / len(LABELS) / settings.dimensions
    return embeddings, output, bias
