"""Tests that anchor-based substring deduplication finds the same duplicates as hashing every window."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql
from ticketlake.definitions import load_sql_definition
from ticketlake.llm.queries import repeated_passages
from ticketlake.llm.substrings import (
    DIFFERENCE_COVERS,
    remove_duplicate_spans,
    find_duplicate_spans,
)


def assert_matches_brute_force(cleaned_rows, texts, width=50):
    expected_words = brute_force.deduplicate_words(texts, width)
    word_counts = {
        doc_id: len(brute_force.split(text)) for doc_id, text in texts.items()
    }
    actual = sorted(
        (row.doc_id, row.n_words, row.n_removed, brute_force.split(row.text))
        for row in cleaned_rows
    )
    assert actual == [
        (doc_id, word_counts[doc_id], word_counts[doc_id] - len(doc_words), doc_words)
        for doc_id, doc_words in expected_words.items()
    ]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_includes_every_offset(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_finds_single_window_duplicate_at_any_offset_pair(spark):
    texts = {}
    for first_offset in range(31):
        for second_offset in range(31):
            passage = words(50, f"{first_offset}/{second_offset}")
            doc_id = 3 * len(texts)
            texts[doc_id] = " ".join([*["first"] * first_offset, *passage])
            texts[doc_id + 1] = " ".join([*["second"] * second_offset, *passage, "end"])
            texts[doc_id + 2] = " ".join(
                [*["third"] * second_offset, *passage[:49], "too", "short"]
            )
    span_rows = find_duplicate_spans(make_documents_df(spark, texts)).collect()
    expected = {9 * pair + 1: [(pair % 31, pair % 31 + 50)] for pair in range(31 * 31)}
    assert {row.doc_id: list(map(tuple, row.spans)) for row in span_rows} == expected


@pytest.mark.parametrize("width", [1, 12, 50])
def test_span_removal_matches_brute_force_on_spliced_texts(spark, small_batches, width):
    rng = random.Random(width)
    word_lists = [words(200, "first")]
    for _ in range(80):
        doc_words = []
        for source in rng.choices(word_lists, k=3):
            start = rng.randrange(len(source) + 1)
            doc_words += source[start : start + rng.randrange(2 * width + 9)]
            doc_words += words(rng.choice([0, 1, 70]), rng.random())
        word_lists.append(doc_words)
    texts = dict(
        zip(rng.sample(range(-99, 99), len(word_lists)), map(" ".join, word_lists))
    )
    assert_matches_brute_force(
        remove_duplicate_spans(make_documents_df(spark, texts), width).collect(),
        texts,
        width,
    )


def test_preserves_extra_columns_and_whitespace_on_edge_cases(spark):
    passage = words(60, "passage")
    long_passage = words(80_000, "long")
    texts = {
        **dict(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])),
        20: " ".join(passage * 3),
        21: "Before\n\nit " + "\t".join(passage) + " and\nafter\n",
        22: " ".join(passage).upper(),
        23: " ".join(long_passage),
        24: " ".join(long_passage[:100] + ["gap"] + long_passage[-40_000:]),
        25: "again " * 500,
        26: "again " * 50,
    }
    docs_df = make_documents_df(
        spark,
        [*texts.items(), (None, texts[22]), (21, texts[21]), (21, "A lesser text")],
    )
    cleaned_df = remove_duplicate_spans(
        with_conflicting_columns(docs_df, "row", "anchors", "spans", "N_WORDS", "a.b")
    )
    rows_by_id = {row.doc_id: row for row in cleaned_df.collect()}
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "row",
        "anchors",
        "spans",
        "n_words",
        "a.b",
        "n_removed",
    ]
    assert_matches_brute_force(rows_by_id.values(), texts)
    assert [
        rows_by_id[doc_id].text for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS
    assert (rows_by_id[21].text, rows_by_id[21].anchors) == (
        "Before\n\nit and\nafter\n",
        "clash",
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(remove_duplicate_spans(make_documents_df(spark, {}))) == []
    )


def test_query_matches_sql_definition(spark, each_data_dir):
    expected = run_sql(load_sql_definition("repeated_passages"), each_data_dir)
    assert_same_table(repeated_passages(spark, each_data_dir), expected)
