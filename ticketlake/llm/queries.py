"""Queries that run the corpus operators with standard parameters on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from ticketlake.llm.bpe import encode_documents
from ticketlake.llm.corpus import extract_words
from ticketlake.llm.embeddings import near_duplicate_vectors
from ticketlake.llm.jaccard import near_duplicate_groups
from ticketlake.llm.mixing import plan_mix
from ticketlake.llm.quality_classifier import score_quality, train_quality_classifier
from ticketlake.llm.quality_rules import assess_quality
from ticketlake.llm.substrings import remove_duplicate_spans
from ticketlake.llm.token_files import read_token_files, write_token_files
from ticketlake.llm.toxicity import score_toxicity, train_toxicity
from ticketlake.operators.execution import repartition_if_small
from ticketlake.session import new_work_folder
from ticketlake.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# Source weights cycle through 3, 1, 2. The total budget is 1.5x the corpus size, with at most 2 epochs per source.
STANDARD_MIX = {"weights": (3, 1, 2), "total_ratio": 1.5, "max_epochs": 2}


def get_standard_tokenizer_path(directory: str | None = None) -> str:
    """Return the standard tokenizer's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents, and return word counts and a hash of the remaining text."""
    kept_sha256 = sha2(array_join(extract_words("text"), " "), 256)
    deduplicated_df = remove_duplicate_spans(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main signals and its rule-based quality filter result."""
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed_df = assess_quality(_read_documents(spark, data_dir))
    return assessed_df.select(
        "doc_id", *signal_columns, "base_failed", "kept", "quality_probability"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = new_work_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_standard_tokenizer_path(),
        END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the ``held_out`` third from training."""
    model = train_toxicity(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )
    return _with_held_out(score_toxicity(_read_documents(spark, data_dir), model))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, excluding the ``held_out`` third from training."""
    labels = _read_training_labels(spark, data_dir, "quality")
    model = train_quality_classifier(read_table(spark, data_dir, "documents"), labels)
    return _with_held_out(score_quality(_read_documents(spark, data_dir), model))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the standard mix samples from each document."""
    return plan_mix(read_table(spark, data_dir, "documents"), **STANDARD_MIX)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_documents(
        _read_documents(spark, data_dir),
        get_standard_tokenizer_path(),
        with_decoded=True,
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~_is_held_out())
        .select("doc_id", col(label_column).alias("label"))
    )


def _with_held_out(scored_df: DataFrame) -> DataFrame:
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )
