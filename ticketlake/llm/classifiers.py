"""Shared text classifier utilities for fitting on a bounded sample and scoring documents."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    xxhash64,
)

from ticketlake.llm.corpus import keep_max_per_key, null_to_empty
from ticketlake.llm.words import iter_text_chunks

LABELS = (0, 1)

Arrays = Sequence[np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a classifier's training sample.

    Up to ``rows_per_label`` documents per label are sampled by a hash of their id. They are added in random
    order without truncation, skipping any that would take the total over ``max_text_bytes``.
    """

    rows_per_label: int = 3_000
    max_text_bytes: int = 24 << 20
    seed: int = 0


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    fit: Callable[[Iterable[pa.RecordBatch]], Arrays],
) -> list[np.ndarray]:
    """Run ``fit`` in a single task on chunks of the sample's ``text`` and ``label``, and return the model arrays.

    ``labels`` must have ``doc_id`` and ``label`` columns. Rows with a null id, no matching document or a label
    outside ``LABELS`` are skipped. Rows are deduplicated, and a document with both labels is used once per label.
    """
    sample_hash = xxhash64(lit(limits.seed), "doc_id")
    matched_labels = labels.select("doc_id", col("label").cast("int")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    negatives, positives = (
        matched_labels.where(col("label") == label)
        .distinct()
        .orderBy(sample_hash, "doc_id")
        .limit(limits.rows_per_label)
        for label in LABELS
    )
    sampled_labels = (
        negatives.union(positives)
        .groupBy("doc_id")
        .agg(collect_set("label").alias("labels"))
    )
    examples = keep_max_per_key(
        _sanitize_texts(docs).join(broadcast(sampled_labels), "doc_id"),
        "doc_id",
        "text",
    )
    examples = examples.select("doc_id", "text", explode("labels").alias("label"))

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            *fit(iter_text_chunks(_limit_batch_bytes(batches, limits.max_text_bytes))),
        )
        yield pa.record_batch({"arrays": [buffer.getvalue()]})

    shuffled = examples.repartition(1).sortWithinPartitions(
        xxhash64(sample_hash), "label"
    )
    model_rows = shuffled.mapInArrow(fit_partition, "arrays binary").collect()
    return list(
        np.load(io.BytesIO(model_rows[0].arrays)).values() if model_rows else fit([])
    )


def score_documents(
    docs: DataFrame,
    model_arrays: Arrays,
    score: Callable[[Arrays, pa.Array], np.ndarray],
    threshold: float,
) -> DataFrame:
    """Broadcast the model arrays and return the ``doc_id``, ``score`` and ``predicted`` label of each row."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(list(model_arrays))

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": score(broadcast_model.value, chunk["text"]),
                }
            )

    scored = _sanitize_texts(docs).mapInArrow(
        score_partition, "doc_id bigint, score double"
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"),
        make_valid_utf8(null_to_empty("text")).alias("text"),
    )


def _limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], byte_budget: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep_mask = []
        for size in pc.binary_length(batch["text"]).to_pylist():
            keep_mask.append(size <= byte_budget)
            byte_budget -= size * keep_mask[-1]
        yield batch.filter(keep_mask)
