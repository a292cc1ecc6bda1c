"""Tests for word splitting and hashing within tasks, and for shuffling keys in packed blocks."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import make_documents_df
from ticketlake.llm.blocks import ShuffleRoute
from ticketlake.llm.shared_keys import (
    DIRECT_SHARDS,
    KEYS_PER_SHARD,
    KeyBatch,
    _build_requests,
    find_shared_keys,
)
from ticketlake.llm.words import split_words, hash_windows, sliding_windows


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text(" \t\n\v\f\r\x1c\x85\xa0ab€", max_size=12), max_size=6)
)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [brute_force.split(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.vocabulary.take(words.codes).to_pylist() == [
        word for doc_words in expected for word in doc_words
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 2), max_size=40), st.integers(1, 9))
def test_window_hashes_match_only_for_equal_windows(items, width):
    windows = [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]
    hashes = hash_windows(np.array(items, np.uint64), width).tolist()
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@pytest.mark.parametrize(
    "expected_keys", [0, 2 * DIRECT_SHARDS * KEYS_PER_SHARD], ids=["direct", "relayed"]
)
def test_returns_shared_key_positions_and_first_doc_ids(
    spark, small_batches, expected_keys
):
    def extract_numeric_keys(batch):
        words = split_words(batch["text"])
        numbers = words.vocabulary.cast(pa.int64()).to_numpy()[words.codes]
        windows = sliding_windows(words.counts, 1)
        return KeyBatch(windows.owner, numbers // 2, windows.position, numbers % 2)

    rng = np.random.default_rng(0)
    keys_by_doc = {
        doc_id: rng.zipf(1.2, rng.integers(0, 30)).tolist()
        for doc_id in range(-20, 100)
    }
    keys_by_doc[100] = [-5, -5, -5]
    docs_by_key = defaultdict(set)
    for doc_id, keys in keys_by_doc.items():
        for key in keys:
            docs_by_key[key].add(doc_id)
    docs_df = make_documents_df(
        spark,
        {doc_id: " ".join(map(str, keys)) for doc_id, keys in keys_by_doc.items()},
    )
    rows = find_shared_keys(docs_df, extract_numeric_keys, expected_keys).collect()
    assert sorted((row.doc_id, row.n_keys) for row in rows) == [
        (doc_id, len(keys)) for doc_id, keys in keys_by_doc.items()
    ]
    for row in rows:
        expected = [
            (position, min(docs_by_key[key]))
            for position, key in enumerate(keys_by_doc[row.doc_id])
            if len(docs_by_key[key]) > 1
        ]
        assert list(zip(row.positions, row.first_docs)) == expected


def test_hot_key_is_distributed_evenly_across_shards():
    _, receivers = _build_requests(
        np.arange(1_000),
        KeyBatch(np.arange(1_000), np.full(1_000, 7, np.uint64)),
        shards=10,
    )
    shard_sizes = np.bincount(receivers)
    assert len(shard_sizes) == 10 and max(shard_sizes) <= 1.05 * min(shard_sizes)


def test_relayed_shuffle_avoids_single_key_blocks():
    keys = np.random.default_rng(0).integers(2**62, size=350_000)
    direct_blocks, relayed_blocks = (
        ShuffleRoute({"key": np.int64}, lanes).send({"key": keys}, keys % 4_000**2, 0)
        for lanes in (0, 4_000)
    )
    assert len(direct_blocks) > 0.95 * len(keys) and len(relayed_blocks) == 4_000


def test_evenly_spaced_ids_are_balanced_across_relays():
    route = ShuffleRoute({"key": np.int64}, lanes=4)
    ids = np.arange(400) * 1_024
    blocks = pa.Table.from_batches(
        route.send({"key": ids}, ids, sender) for sender in ids
    )
    loads = np.bincount(
        blocks["receiver"], [len(packed) for packed in blocks["key"].to_pylist()]
    )
    assert len(loads) == 16 and max(loads) <= 1.5 * loads.mean()
