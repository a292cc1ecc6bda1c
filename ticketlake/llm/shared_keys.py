"""Find the keys, such as shingle hashes, that each document shares with at least one other document.

A corpus has about as many keys as words, and most occur once. One row per key would shuffle several times
the corpus size, so keys are shuffled as packed columns, with one block per sender/receiver pair:

1. Each chunk of documents hash-partitions its keys across the shards.
2. Each shard counts its keys, drops those found in only one document and responds to the chunks.
3. Each chunk aggregates the responses by document.

Chunks pre-aggregate to avoid skew. Only the first occurrence of a key, its leader, is sent to the key's shard,
weighted by the chunk's count. The other occurrences, its followers, are spread evenly across the shards, pass
through them and inherit the leader's result. Even a hot key found in a third of all documents therefore costs
its shard only one record per chunk.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketlake.llm.blocks import Records, ShuffleRoute
from ticketlake.llm.words import to_list_array, iter_text_chunks

KEYS_PER_SHARD = 1_000_000

# Above this shard count a chunk has under ten keys per shard, so a two-stage shuffle is used. Results are identical.
DIRECT_SHARDS = 35_000

# Used to estimate the shard count from the text size. An inaccurate value only affects shard sizes.
TYPICAL_WORD_BYTES = 6

_REQUEST_DTYPES = {
    "hash": np.int64,
    "check": np.int32,
    "position": np.int32,
    "doc_id": np.int64,
    "weight": np.int32,
}
_RESPONSE_DTYPES = {**_REQUEST_DTYPES, "first_doc": np.int64}

# Sentinel weights for pass-through records: a later occurrence of a key, and a per-document record whose
# position field stores the document's key count.
_FOLLOWER, _DOCUMENT = 0, -1

_RESULT_SCHEMA = (
    "doc_id bigint, n_keys bigint, hashes array<bigint>, positions array<int>, holders array<int>, "
    "first_docs array<bigint>"
)


class KeyBatch(NamedTuple):
    """A chunk's keys in row order. Each key is a 64-bit ``hash``, optionally extended by 32 bits in ``check``."""

    owner: np.ndarray
    hash: np.ndarray
    position: np.ndarray | int = 0
    check: np.ndarray | int = 0


def find_shared_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], KeyBatch],
    expected_keys: float,
) -> DataFrame:
    """Return one row per document, with its key count and four parallel arrays describing its shared keys.

    The arrays contain each shared key's hash, its position in this document, its document frequency (``holders``)
    and the smallest id of any document containing it. A key repeated within one document may count twice towards
    the frequency, but that alone does not make it shared. ``doc_id`` must be unique and non-null.
    """
    shards = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        ceil(expected_keys / KEYS_PER_SHARD),
    )
    n_relays = ceil(sqrt(shards)) if shards > DIRECT_SHARDS else 0
    request_route = ShuffleRoute(_REQUEST_DTYPES, n_relays)
    response_route = ShuffleRoute(_RESPONSE_DTYPES, n_relays)

    def scatter_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            doc_ids = chunk["doc_id"].to_numpy()
            yield request_route.send(
                *_build_requests(doc_ids, extract_keys(chunk), shards),
                sender=doc_ids[0],
            )

    def count_keys(blocks: pa.Table) -> pa.Table:
        shard_id = blocks["receiver"][0].as_py()
        return pa.Table.from_batches(
            [
                response_route.send(
                    *_build_responses(*request_route.receive(blocks)), sender=shard_id
                )
            ]
        )

    def gather_responses(blocks: pa.Table) -> pa.Table:
        return _aggregate_by_document(response_route.receive(blocks)[0])

    # Sorting gives each leader the smallest doc_id for its key in the chunk, and keeps chunks stable on task retry.
    requests = docs.sortWithinPartitions("doc_id").mapInArrow(
        scatter_requests, request_route.schema
    )
    responses = request_route.deliver(requests).applyInArrow(
        count_keys, response_route.schema
    )
    return response_route.deliver(responses).applyInArrow(
        gather_responses, _RESULT_SCHEMA
    )


def _build_requests(
    doc_ids: np.ndarray, keys: KeyBatch, shards: int
) -> tuple[Records, np.ndarray]:
    """Return a chunk's request records and the destination shard of each."""
    size = len(keys.owner)
    index = np.arange(len(keys.owner))
    records = _make_records(
        size,
        hash=keys.hash,
        check=keys.check,
        position=keys.position,
        doc_id=doc_ids[keys.owner],
    )
    key = _factorize_keys(records)
    leader_index = _reduce_by_key(np.minimum, key, index)
    is_leader = leader_index == index
    weight = 1 + np.bincount(key, keys.owner != keys.owner[leader_index])[key]
    records["weight"][:] = np.where(is_leader, weight, _FOLLOWER)
    receivers = np.where(
        is_leader, records["hash"] % shards, index * shards // max(size, 1)
    )

    n_keys = np.bincount(keys.owner, minlength=len(doc_ids))
    doc_records = _make_records(
        len(doc_ids), doc_id=doc_ids, position=n_keys, weight=_DOCUMENT
    )
    all_records = {
        name: np.concatenate([records[name], doc_records[name]])
        for name in _REQUEST_DTYPES
    }
    return all_records, np.concatenate([receivers, np.arange(len(doc_ids)) % shards])


def _build_responses(
    records: Records, senders: np.ndarray
) -> tuple[Records, np.ndarray]:
    """Return a shard's response records and the destination chunk of each."""
    key = _factorize_keys(records)
    is_leader = records["weight"] > 0
    doc_freq = (
        np.bincount(key, records["weight"] * is_leader)
        .clip(max=2**31 - 1)
        .astype(np.int32)[key]
    )
    records["weight"] = np.where(is_leader, doc_freq, records["weight"])
    records["first_doc"] = _reduce_by_key(np.minimum, key, records["doc_id"])
    needs_response = records["weight"] != 1
    return _filter_records(records, needs_response), senders[needs_response]


def _aggregate_by_document(records: Records) -> pa.Table:
    records = _filter_records(
        records, np.lexsort([records["position"], records["doc_id"]])
    )
    doc_records = _filter_records(records, records["weight"] == _DOCUMENT)
    records = _filter_records(records, records["weight"] != _DOCUMENT)
    key = _factorize_keys(records)
    records["weight"] = _reduce_by_key(np.maximum, key, records["weight"])
    records["first_doc"] = _reduce_by_key(np.minimum, key, records["first_doc"])
    shared_records = _filter_records(records, records["weight"] > 1)
    counts = np.diff(
        np.searchsorted(shared_records["doc_id"], doc_records["doc_id"], side="right"),
        prepend=0,
    )
    array_fields = {
        "hashes": "hash",
        "positions": "position",
        "holders": "weight",
        "first_docs": "first_doc",
    }
    return pa.table(
        {
            "doc_id": doc_records["doc_id"],
            "n_keys": doc_records["position"].astype(np.int64),
            **{
                name: to_list_array(shared_records[field], counts)
                for name, field in array_fields.items()
            },
        }
    )


def _make_records(size: int, **columns: np.ndarray | int) -> Records:
    return {
        name: np.broadcast_to(columns.get(name, 0), size).astype(dtype)
        for name, dtype in _REQUEST_DTYPES.items()
    }


def _filter_records(records: Records, indexer: np.ndarray) -> Records:
    return {name: column[indexer] for name, column in records.items()}


def _factorize_keys(records: Records) -> np.ndarray:
    """Encode the distinct keys as consecutive integers starting at 0."""
    codes, _ = pd.factorize(records["hash"])
    if records["check"].any():
        codes, _ = pd.factorize(codes << 32 | records["check"].view(np.uint32))
    return codes


def _reduce_by_key(
    reducer: np.ufunc, key: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each record, return the minimum or maximum value across all records with the same key."""
    reduced = np.empty_like(values)
    reduced[key] = values
    reducer.at(reduced, key, values)
    return reduced[key]
