"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def make_corpus_df(spark, pairs):
    sources = [[None, "web", "books"][index % 3] for index in range(len(pairs))]
    docs_df = make_documents_df(spark, pairs, lang=[None] * len(pairs), source=sources)
    return with_conflicting_columns(
        docs_df.selectExpr("*", "cast(length(text) as bigint) as n_chars"),
        "kept",
        "epoch",
        "n_removed",
    )


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path, tokenizer):
    passage = generate_text(60, "passage")
    texts = {n: generate_text(120, n) for n in range(30)} | {
        30: generate_text(120, 0),
        31: generate_text(120, 1) + " One more thing.",
        32: f"{passage}\n{generate_text(120, 32)}",
        33: f"{passage}\n{generate_text(12_000, 33)}",
        # Synthetic low-quality document.
        34: "### ".join(generate_text(120, 34).split()),
    }
    docs_df = make_corpus_df(
        spark,
        [
            *texts.items(),
            *enumerate(EDGE_CASE_TEXTS, 40),
            (None, generate_text(120, "no id")),
            (2, texts[2]),
        ],
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(sorted(docs_df.collect(), key=lambda row: row.doc_id))
    filtered, deduplicated, spans_removed, mixed, encoded = stage_outputs

    assert all(
        tuple(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        for rows in stage_outputs[:-1]
    )
    assert [row.doc_id for row in filtered] == list(range(34))
    assert [row.doc_id for row in deduplicated] == [*range(30), 32, 33]
    assert [row.text for row in spans_removed] == [
        *(row.text for row in deduplicated[:-1]),
        generate_text(12_000, 33),
    ]
    assert all(row.n_chars == len(row.text) for row in spans_removed + mixed)
    words_before, words_after = (
        sum(len(brute_force.split(row.text)) for row in rows)
        for rows in (spans_removed, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    expected = Counter(
        (row.doc_id, *tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded) == expected


def test_returns_empty_result_when_all_documents_are_filtered_out(spark, tmp_path):
    make_corpus_df(spark, list(enumerate(EDGE_CASE_TEXTS))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "ids", "decoded", "n_tokens"]
        and result_df.isEmpty()
    )
