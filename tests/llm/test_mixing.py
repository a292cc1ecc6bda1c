"""Test that source mixing meets each source's budget to the nearest word."""

import math
import random
from collections import Counter
from itertools import cycle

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
from ticketlake.llm.mixing import mix_sources, plan_mix
from ticketlake.llm.queries import source_mix


@pytest.fixture(scope="module")
def corpus():
    """Return texts and sources keyed by id, including a skewed source, a tiny one, one with no words and a null one."""
    rng = random.Random(0)
    texts = [generate_text(rng.randrange(1, 60), seed) for seed in range(600)] + [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, "long"),
        "",
        "hi",
    ]
    sources = rng.choices(
        ["hot", "Zeta", "éa", "", None], [5, 1, 1, 1, 1], k=len(texts) - 2
    ) + ["mute", "tiny"]
    return dict(enumerate(texts)), dict(enumerate(sources))


def assign_cyclic_weights(sources, weights):
    return dict(
        zip(
            sorted(set(sources.values()), key=lambda source: (source is None, source)),
            cycle(weights),
        )
    )


def assert_meets_budgets(rows, texts, sources, weights, total_ratio, max_epochs):
    doc_sizes = {doc_id: len(brute_force.split(text)) for doc_id, text in texts.items()}
    source_sizes = Counter()
    for doc_id, size in doc_sizes.items():
        source_sizes[sources[doc_id]] += size
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(doc_sizes.items())
    for source, target in brute_force.mix_targets(
        source_sizes, weights, total_ratio, max_epochs
    ).items():
        source_rows = [row for row in rows if sources[row.doc_id] == source]
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5 + 1e-6
        assert sum(not count.is_integer() for count in epochs) <= 1
        assert not epochs or max(epochs) <= min(min(epochs) + 1, math.ceil(max_epochs))


@pytest.mark.parametrize(
    "weights, total_ratio, max_epochs",
    [
        ((3, 1, 2), 1.5, 2),
        ({"hot": 1, None: 4, "tiny": 2, "unknown": 9}, 0.4, 3.5),
        ((1,), 5, 2),
    ],
)
def test_each_source_meets_its_target(
    spark, small_batches, corpus, weights, total_ratio, max_epochs
):
    texts, sources = corpus
    rows = plan_mix(
        make_documents_df(spark, texts, source=sources.values()),
        weights,
        total_ratio,
        max_epochs,
    ).collect()
    weights_by_source = (
        Counter(weights)
        if isinstance(weights, dict)
        else assign_cyclic_weights(sources, weights)
    )
    assert_meets_budgets(
        rows, texts, sources, weights_by_source, total_ratio, max_epochs
    )


def test_mix_matches_plan_regardless_of_input_layout(spark, corpus):
    texts, sources = corpus
    docs = make_documents_df(spark, texts, source=sources.values())
    planned_counts = dict(
        collect_sorted_rows(
            plan_mix(docs.coalesce(1), (3, 1, 2), 1.5).where("taken > 0"),
            "doc_id",
            "taken",
        )
    )
    dirty_df = docs.union(docs.where("doc_id < 9")).union(
        make_documents_df(spark, [(None, "no id")], source=["hot"])
    )
    mixed_df = mix_sources(
        with_conflicting_columns(dirty_df, "size", "taken", "key", "epoch", "row"),
        (3, 1, 2),
        1.5,
    )
    actual_counts = Counter()
    for row in mixed_df.collect():
        assert (
            row.taken == "clash"
            and row.epoch in (0, 1)
            and texts[row.doc_id].lstrip().startswith(row.text.lstrip())
        )
        actual_counts[row.doc_id] += len(brute_force.split(row.text))
    assert actual_counts == planned_counts
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "InArrow", "Pandas")
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(make_documents_df(spark, {}, source=[]), (3, 1, 2)).collect() == []
    )


def test_query_meets_standard_budgets(spark, each_data_dir):
    texts, sources = (
        read_sample_column(each_data_dir, "documents", column)
        for column in ("text", "source")
    )
    assert_meets_budgets(
        source_mix(spark, each_data_dir).collect(),
        texts,
        sources,
        assign_cyclic_weights(sources, (3, 1, 2)),
        1.5,
        2,
    )
