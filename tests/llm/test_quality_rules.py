"""Tests that quality signals are exact and the label model estimates rule accuracies without labels."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from ticketlake.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    assess_quality,
    fit_label_model,
    filter_quality_documents,
    text_signals,
)
from ticketlake.llm.queries import quality_verdicts

BASE_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_signals_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a", "b", " ", " ", "\n", "\r", "#", "é"], k=n))
        for n in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "x\n \n \nx\nx \nx",
        generate_text(50_000, 1),
        "ho " * 100_000,
    ]
    pairs = [*enumerate(texts), (None, "no id"), (3, "same id"), (3, "same id")]
    assessed_df = assess_quality(
        with_conflicting_columns(
            make_documents_df(spark, pairs), "words", "n_words", "votes", "kept"
        )
    )
    expected = [(doc_id, *brute_force.base_signals(text)) for doc_id, text in pairs]
    assert sorted(
        collect_sorted_rows(assessed_df, "doc_id", *BASE_SIGNAL_COLUMNS), key=repr
    ) == sorted(expected, key=repr)
    assert assessed_df.where("kept is null or (base_failed and kept)").isEmpty()


def test_label_model_estimates_accuracies_from_votes_only(spark):
    rng = random.Random(0)
    accuracy_on_good = (0.99, 0.95, 0.9, 0.88)
    accuracy_on_bad = (0.9, 0.6, 0.8, 0.4)

    def sample_votes():
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        return [
            (
                ABSTAIN
                if rng.random() < 0.2
                else true_label if rng.random() < p else -true_label
            )
            for p in accuracies
        ]

    model = fit_label_model(
        spark.createDataFrame(
            [(sample_votes(),) for _ in range(30_000)], "votes array<int>"
        ),
        4,
    )
    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good + model.accuracy_on_bad == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.03
    )


@pytest.mark.parametrize("n_junk", [0, 15])
def test_filter_drops_junk_and_keeps_documents_failing_one_rule(spark, n_junk):
    clean = [generate_text(90, seed) for seed in range(100)]
    unpunctuated = [generate_text(90, -seed).replace(".", "") for seed in range(1, 6)]
    # Deliberately corrupt the text in three different ways.
    junk = [
        separator.join(text.upper().split())
        for text in clean[:n_junk]
        for separator in ("!! ", " | ", "### ")
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(clean + unpunctuated + junk)), "kept"
    )
    assert collect_sorted_rows(filter_quality_documents(docs_df), "doc_id", "kept") == [
        (doc_id, "clash") for doc_id in range(105)
    ]


def test_handles_empty_input_and_computes_signals_without_udfs_or_shuffles(spark):
    assert assess_quality(make_documents_df(spark, {})).collect() == []
    plan = get_physical_plan(
        text_signals(
            spark.range(3).selectExpr("id as doc_id", "cast(id as string) as text")
        )
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_query_agrees_with_held_out_labels(spark, each_data_dir):
    texts = read_sample_column(each_data_dir, "documents", "text")
    labels = read_sample_column(each_data_dir, "labels", "quality")
    rows = quality_verdicts(spark, each_data_dir).collect()
    expected = {
        doc_id: brute_force.base_signals(text) for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: tuple(row[name] for name in BASE_SIGNAL_COLUMNS) for row in rows
    } == expected
    labeled_rows = [
        row
        for row in rows
        if not row.base_failed and labels.get(row.doc_id) is not None
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labeled_rows) >= 0.99 * len(
        labeled_rows
    )
