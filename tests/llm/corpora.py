"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = (
    "ba",
    "lo",
    "mi",
    "ren",
    "tu",
    "sol",
    "ka",
    "vin",
    "dor",
    "pe",
    "nal",
    "qui",
    "zé",
    "ost",
)
FUNCTION_WORDS = ("the", "of", "and", "to", "a", "in", "is", "it")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two\twords\n",
    "two WORDS",
    "no\u00a0break and\u2003wide spaces\u0085stay inside words",
    "ÉCOLE école ΣΑΣ İstanbul 漢字 🙂 e\u0301 \x00 \x1f",
    "x" * 5_000,
]


def words(n_words, seed):
    """Generate ``n_words`` random words whose n-grams are unlikely to occur elsewhere by chance."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words)]


def generate_text(n_words, seed):
    """Generate a text of ``n_words`` words, a third of them function words, split into sentences and lines."""
    rng = random.Random(seed)
    tokens = [
        rng.choice(FUNCTION_WORDS) if index % 3 == 1 else word
        for index, word in enumerate(words(n_words, seed))
    ]
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_documents_df(spark, texts, **columns):
    """Build a three-partition DataFrame from (id, text) pairs or a mapping, with extra columns passed as lists."""
    pairs = list(texts.items() if isinstance(texts, dict) else texts)
    arrays = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's own columns."""
    return df.selectExpr("*", *[f"'clash' as `{name}`" for name in names])


def read_sample_column(data_dir, table_name, column):
    """Read a column of a sample table into a dict keyed by the table's first column."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))
