"""Tests that duplicate detection gives the same results with the relayed shuffle used only for very large corpora."""

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from ticketlake.llm import shared_keys
from ticketlake.llm.jaccard import near_duplicate_groups
from ticketlake.llm.substrings import find_duplicate_spans


@pytest.fixture(autouse=True)
def always_relayed(monkeypatch):
    monkeypatch.setattr(shared_keys, "DIRECT_SHARDS", 0)


def test_relayed_shuffle_groups_near_duplicates(spark):
    texts = {
        -(2**63): generate_text(120, 0),
        1: generate_text(120, 1),
        2: generate_text(120, 0),
        2**63 - 1: generate_text(120, 1) + " More.",
        3: None,
    }
    groups = {
        row.doc_id: row.component_id
        for row in near_duplicate_groups(make_documents_df(spark, texts)).collect()
    }
    assert groups == {-(2**63): -(2**63), 1: 1, 2: -(2**63), 2**63 - 1: 1, 3: 3}


def test_relayed_shuffle_finds_duplicate_spans(spark):
    texts = {
        n: f"{generate_text(69 + n, n)} end{n}\n{generate_text(60, 'passage')}"
        for n in range(20)
    }
    spans = {
        row.doc_id: list(map(tuple, row.spans))
        for row in find_duplicate_spans(make_documents_df(spark, texts)).collect()
    }
    assert spans == {n: [(70 + n, 130 + n)] for n in range(1, 20)}


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, generate_text(500, 0)]], ids=["empty", "odd"]
)
def test_relayed_shuffle_handles_corpus_without_duplicates(spark, texts):
    assert find_duplicate_spans(
        make_documents_df(spark, list(enumerate(texts)))
    ).isEmpty()
