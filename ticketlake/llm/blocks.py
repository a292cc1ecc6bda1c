"""Shuffle many small records as packed columnar blocks, with one row per (sender, receiver) pair.

As a sender's fan-out grows, each block holds fewer records, until packing no longer helps. With very many
receivers, records are therefore routed through a square grid of relays. Each sender writes to one row of the
grid, and each receiver reads from one column. This costs a second shuffle, but reduces the fan-out of each stage
to about the square root of the receiver count, and a relay holds about as many records as a receiver.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from ticketlake.llm.words import to_binary_array

Fields = dict[str, type]
Records = dict[str, np.ndarray]

# Relays combine records from many senders for many receivers, so each record carries its source and destination.
_ADDRESS_FIELDS = {"origin": np.int64, "target": np.int64}


class ShuffleRoute(NamedTuple):
    """Routes records with the given ``fields`` via a ``lanes`` x ``lanes`` relay grid, or directly if ``lanes`` is 0."""

    fields: Fields
    lanes: int = 0

    @property
    def schema(self) -> str:
        """The DDL schema of the packed blocks."""
        return ", ".join(
            [
                "sender bigint",
                "receiver bigint",
                *(f"`{name}` binary" for name in self._carried()),
            ]
        )

    def send(
        self, records: Records, receivers: np.ndarray, sender: int
    ) -> pa.RecordBatch:
        """Pack one sender's records into blocks addressed to their receivers, or to relays if the route uses them."""
        if not self.lanes:
            return _pack(records, receivers, sender)
        origins = np.full(len(receivers), sender, np.int64)
        relays = self._lane(origins) * self.lanes + self._lane(receivers)
        return _pack(records | {"origin": origins, "target": receivers}, relays, sender)

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Group the blocks of all senders by their final receiver."""

        def forward(relay_blocks: pa.Table) -> pa.Table:
            records = _unpack(relay_blocks, self._carried())
            return pa.Table.from_batches(
                [_pack(records, records["target"], relay_blocks["receiver"][0].as_py())]
            )

        if self.lanes:
            blocks = blocks.groupBy("receiver").applyInArrow(forward, self.schema)
        return blocks.groupBy("receiver")

    def receive(self, blocks: pa.Table) -> tuple[Records, np.ndarray]:
        """Unpack one receiver's blocks and return the records, in no particular order, and the sender of each."""
        records = _unpack(blocks, self.fields)
        if self.lanes:
            return records, _unpack(blocks, _ADDRESS_FIELDS)["origin"]
        first_field = next(iter(records))
        counts = (
            pc.binary_length(blocks[first_field]).to_numpy()
            // records[first_field].itemsize
        )
        return records, np.repeat(blocks["sender"].to_numpy(), counts)

    def _carried(self) -> Fields:
        return self.fields | _ADDRESS_FIELDS if self.lanes else self.fields

    def _lane(self, addresses: np.ndarray) -> np.ndarray:
        """Hash-partition addresses into lanes. Without hashing, evenly spaced ids would be skewed into a few lanes."""
        return (pd.util.hash_array(addresses) % np.uint64(self.lanes)).view(np.int64)


def _pack(records: Records, receivers: np.ndarray, sender: int) -> pa.RecordBatch:
    block_ids, addresses = pd.factorize(receivers)
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(len(addresses))), kind="stable"
    )
    counts = np.bincount(block_ids)
    columns = {
        name: to_binary_array(column[order], counts) for name, column in records.items()
    }
    return pa.record_batch(
        {
            "sender": np.full(len(addresses), sender, np.int64),
            "receiver": addresses,
            **columns,
        }
    )


def _unpack(blocks: pa.Table, fields: Fields) -> Records:
    return {
        name: np.frombuffer(b"".join(blocks[name].to_numpy()), dtype)
        for name, dtype in fields.items()
    }
