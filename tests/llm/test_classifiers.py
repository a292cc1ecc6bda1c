"""Test the toxicity and quality classifiers, evaluating both on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from ticketlake.llm.classifiers import SampleLimits, fit_on_sample
from ticketlake.llm.quality_classifier import score_quality, train_quality_classifier
from ticketlake.llm.queries import quality_scores, toxicity_scores
from ticketlake.llm.toxicity import score_toxicity, train_toxicity

CLASSIFIERS = [
    (train_toxicity, score_toxicity),
    (train_quality_classifier, score_quality),
]


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def inject_phrases(text, phrases, seed):
    rng, words = random.Random(seed), text.split(" ")
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def test_toxicity_learns_skip_gram_of_individually_benign_words(spark):
    # "zork ... blat" is a synthetic insult.
    texts = {
        n: inject_phrases(
            generate_text(80, n),
            [f"zork w{n} blat"] if n % 4 == 0 else ["blat zork"],
            n,
        )
        for n in range(600)
    }
    texts[600], texts[601] = generate_text(
        30_000, "long"
    ) + " ZORK, you blat!", generate_text(30_000, "long")
    docs = make_documents_df(spark, texts)
    model = train_toxicity(
        docs, make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    predicted = collect_sorted_rows(
        score_toxicity(docs, model).where("doc_id >= 400"), "doc_id", "predicted"
    )
    assert predicted == [(n, int(n % 4 == 0)) for n in range(400, 602)]
    assert len(model.features) < 100


def test_toxicity_generalizes_to_unseen_slur_variants(spark):
    # "zorkbla" is a synthetic slur, with a different suffix in each document that contains it.
    docs = make_documents_df(
        spark,
        {
            n: inject_phrases(generate_text(80, n), [f"zorkbla{n}"] * (n % 4 == 0), n)
            for n in range(600)
        },
    )
    model = train_toxicity(
        docs, make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    predicted = collect_sorted_rows(
        score_toxicity(docs, model).where("doc_id >= 400"), "doc_id", "predicted"
    )
    assert predicted == [(n, int(n % 4 == 0)) for n in range(400, 600)]


def test_quality_generalizes_to_unseen_words_via_subword_features(spark):
    # Documents with odd ids are deliberately corrupted, either by adding a suffix to words or by repeating one word.
    corruptors = {
        1: lambda n: generate_text(60, n).replace(" ", f"{n}xx "),
        3: lambda n: f"word{n} " * 60,
    }
    docs = make_documents_df(
        spark,
        {
            n: corruptors[n % 4](n) if n % 2 else generate_text(60, n)
            for n in range(300)
        },
    )
    model = train_quality_classifier(
        docs, make_labels_df(spark, [(n, 1 - n % 2) for n in range(200)])
    )
    predicted = collect_sorted_rows(
        score_quality(docs, model).where("doc_id >= 200"), "doc_id", "predicted"
    )
    assert predicted == [(n, 1 - n % 2) for n in range(200, 300)]


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_edge_case_scores_depend_only_on_text(spark, small_batches, train, score):
    pairs = [
        *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]),
        (None, "one"),
        (3, "one"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, pairs), "label", "labels", "score"
    )
    labels_df = make_labels_df(
        spark,
        [
            *((n, n % 2) for n in range(9)),
            (3, 1),
            (3, 0),
            (None, 1),
            (9, None),
            (10, 7),
            (99, 1),
        ],
    )
    model = train(docs, labels_df)
    scored_rows = collect_sorted_rows(score(docs, model), "doc_id", "score")
    scores = dict(scored_rows)
    assert len(scored_rows) == len(pairs) and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert [scores[n] for n in (*range(9), 0, 0, 3)] == pytest.approx(
        [scores[n] for n in (*range(9, 18), 1, 2, None)]
    )
    assert np.array_equal(
        train(docs.coalesce(1), labels_df.repartition(2))[1], model[1]
    )


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_score_defaults_to_one_half_without_labels(spark, train, score):
    empty_df = make_documents_df(spark, {})
    model = train(empty_df, make_labels_df(spark, []))
    assert score(empty_df, model).collect() == []
    assert collect_sorted_rows(
        score(make_documents_df(spark, {1: "some text"}), model), "score"
    ) == [(0.5,)]


@pytest.mark.parametrize(
    "sample, sizes",
    [(SampleLimits(rows_per_label=7), [7, 5]), (SampleLimits(max_text_bytes=35), [3])],
)
def test_training_sample_respects_limits(spark, sample, sizes):
    def collect_labels(chunks):
        return [np.concatenate([chunk["label"].to_numpy() for chunk in chunks])]

    labels_df = make_labels_df(spark, [(n, int(n < 5)) for n in range(100)])
    (sampled_labels,) = fit_on_sample(
        make_documents_df(spark, {n: "ten bytes." for n in range(50)}),
        labels_df,
        sample,
        collect_labels,
    )
    assert (
        np.bincount(sampled_labels).tolist()
        if len(sizes) == 2
        else [len(sampled_labels)]
    ) == sizes


@pytest.mark.parametrize(
    "query, column, threshold, least_recall",
    [(toxicity_scores, "toxic", 0.7, 0.8), (quality_scores, "quality", 0.5, 0.98)],
)
def test_queries_are_accurate_on_held_out_documents(
    spark, data_root, query, column, threshold, least_recall
):
    sf_dir = str(data_root / "sf0.1")
    rows = query(spark, sf_dir).collect()
    labels = read_sample_column(sf_dir, "labels", column)
    assert sorted(row.doc_id for row in rows) == sorted(
        read_sample_column(sf_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    negatives, positives = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(positives) >= least_recall and np.mean(negatives) <= 0.01
