"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the session, the previous stage's output, and the data directory. All but the last return the
``documents`` schema. Each stage's output is materialized as Parquet in the shared directory and read back, so
no stage is computed twice and losing an executor only recomputes part of one stage.

The first stage drops rows with a null id or no words and deduplicates by id. Columns outside the
``documents`` schema are dropped, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from ticketlake.llm.bpe import encode_documents
from ticketlake.llm.jaccard import drop_near_duplicates
from ticketlake.llm.mixing import mix_sources
from ticketlake.llm.quality_rules import filter_quality_documents
from ticketlake.llm.queries import STANDARD_MIX, get_standard_tokenizer_path
from ticketlake.llm.substrings import remove_duplicate_spans
from ticketlake.operators.execution import materialize, repartition_if_small
from ticketlake.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules' vote."""
    return filter_quality_documents(_select_documents(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts with no words never count as duplicates."""
    return drop_near_duplicates(_select_documents(docs))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document. Fully duplicated documents are kept with empty text."""
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return (
        remove_duplicate_spans(_select_documents(docs))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard mix. Repeats keep their original id; documents with no words are dropped."""
    mixed_df = mix_sources(docs.select(*DOCUMENT_COLUMNS), **STANDARD_MIX)
    return mixed_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, ``decoded`` text (as a model will see it), and ``n_tokens``."""
    encoded_df = encode_documents(
        _select_documents(docs), get_standard_tokenizer_path(), with_decoded=True
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_to_targets),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs.select(*DOCUMENT_COLUMNS))
