"""Read and write token ids as binary files of compressed byte planes.

Documents are range-partitioned and sorted by id, and each task writes one shard. A shard's token ids are split
into fixed-size chunks. Each chunk is transposed into byte planes (all low bytes, then all second bytes, and so
on), and each plane is compressed with Zstandard. High bytes have low entropy, which the compressor can only
exploit when they are contiguous.

Shard layout (all integers are little-endian):

    planes          one Zstandard frame per plane per chunk
    chunk index     int64, the compressed size of each plane
    documents       int64, all document ids, followed by their token counts
    trailer         bytes per id, ids per chunk, number of chunks, number of documents, ``MAGIC``

The ``manifest`` Parquet table in the same directory lists the shards and acts as the commit marker. Each task
attempt writes to a unique file name, so orphan files from failed or duplicate attempts are never read.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ticketlake.llm.codec import RUN_BYTES, broadcast_codec
from ticketlake.llm.corpus import total_text_bytes, get_unique_id_texts
from ticketlake.llm.words import (
    to_binary_array,
    iter_text_chunks,
    counts_to_offsets,
    iter_chunk_bounds,
)
from ticketlake.sources.files import resolve_file_system
from ticketlake.sources.folders import HadoopPath, escape_glob

MAGIC = b"PLANES01"
TRAILER_FORMAT = "<4q8s"
TRAILER_SIZE = struct.calcsize(TRAILER_FORMAT)
MANIFEST_NAME = "manifest"

# Approximate number of token ids in each batch of documents yielded on read.
TOKENS_PER_BATCH = 1 << 20

_SHARD_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"


class ShardWriter:
    """Writes documents to a single shard, buffering less than one chunk of token ids between calls."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, chunk_ids: int):
        self._stream = stream
        self._id_bytes = id_bytes
        self._chunk_ids = chunk_ids
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, "<u4")
        self._plane_sizes = []
        self._doc_ids = []
        self._lengths = []

    def add(
        self, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self._pending = np.concatenate([self._pending, token_ids.astype("<u4")])
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> dict[str, int]:
        """Flush the last chunk, write the index and trailer, and return the shard's statistics."""
        if len(self._pending):
            self._write_chunk()
        doc_ids = np.concatenate(self._doc_ids)
        lengths = np.concatenate(self._lengths, dtype=np.int64)
        for section in (self._plane_sizes, doc_ids, lengths):
            self._stream.write(np.asarray(section, "<i8").tobytes())
        n_chunks = len(self._plane_sizes) // self._id_bytes
        n_docs = len(doc_ids)
        self._stream.write(
            struct.pack(
                TRAILER_FORMAT, self._id_bytes, self._chunk_ids, n_chunks, n_docs, MAGIC
            )
        )
        return {
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "n_docs": n_docs,
            "n_tokens": lengths.sum(),
        }

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._chunk_ids])
        for plane in chunk.view(np.uint8).reshape(-1, 4).T[: self._id_bytes]:
            self._plane_sizes.append(
                self._stream.write(
                    self._compressor.compress(np.ascontiguousarray(plane))
                )
            )


class ShardReader:
    """Provides random access to a shard's token ids, decompressing only the chunks in the requested range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        trailer = file.read_at(TRAILER_SIZE, max(file.size() - TRAILER_SIZE, 0))
        if len(trailer) < TRAILER_SIZE or not trailer.endswith(MAGIC):
            raise ValueError("The file is not a complete token shard")
        self._id_bytes, self._chunk_ids, n_chunks, n_docs, _ = struct.unpack(
            TRAILER_FORMAT, trailer
        )
        n_planes = n_chunks * self._id_bytes
        index_bytes = 8 * (n_planes + 2 * n_docs)
        index = np.frombuffer(
            file.read_at(index_bytes, file.size() - TRAILER_SIZE - index_bytes), "<i8"
        )
        plane_sizes, self.doc_ids, self.lengths = np.split(
            index, [n_planes, n_planes + n_docs]
        )
        self._plane_offsets = counts_to_offsets(plane_sizes).tolist()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from offset ``start`` (inclusive) to ``stop`` (exclusive)."""
        chunk_indices = range(start // self._chunk_ids, ceil(stop / self._chunk_ids))
        buffer = np.zeros((len(chunk_indices), self._chunk_ids, 4), np.uint8)
        for chunk, chunk_index in zip(buffer, chunk_indices):
            for byte_index in range(self._id_bytes):
                plane = self._plane(chunk_index * self._id_bytes + byte_index)
                chunk[: len(plane), byte_index] = plane
        return buffer.reshape(-1).view("<u4")[start % self._chunk_ids :][: stop - start]

    def _plane(self, plane_index: int) -> np.ndarray:
        start, stop = self._plane_offsets[plane_index : plane_index + 2]
        return np.frombuffer(
            self._decompressor.decompress(self._file.read_at(stop - start, start)),
            np.uint8,
        )


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int,
    chunk_ids: int = 1 << 16,
    shard_text_bytes: int = 48 << 20,
) -> None:
    """Tokenize the documents, append ``end_id`` to each and write them in ascending ``doc_id`` order.

    The directory must be accessible to all executors and must not already contain a manifest. Null or empty text
    is written as just ``end_id``, and long text spans multiple chunks. Rows with a null id are dropped, and rows
    are deduplicated by id, keeping the one whose text sorts last. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    if not 0 <= end_id < 2**31 or min(chunk_ids, shard_text_bytes) < 1:
        raise ValueError(
            "The end id must be a token id, and chunks and shards need a size"
        )
    spark = docs.sparkSession
    output_path = HadoopPath(spark, directory)
    if output_path.holds(MANIFEST_NAME):
        raise FileExistsError(f"{directory} already holds token files")
    output_path.make_folder()
    directory, get_codec = output_path.absolute(), broadcast_codec(
        spark, tokenizer_path
    )

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = iter_text_chunks(batches, RUN_BYTES)
        if (first_batch := next(text_batches, None)) is None:
            return
        fs, path = resolve_file_system(directory)
        file_name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.planes"
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            writer = ShardWriter(
                stream,
                ceil(max(get_codec().id_limit - 1, end_id, 1).bit_length() / 8),
                chunk_ids,
            )
            for batch in chain([first_batch], text_batches):
                encoded = get_codec().encode(batch["text"])
                lengths = encoded.value_lengths().to_numpy()
                token_ids = np.insert(
                    encoded.flatten().to_numpy(), np.cumsum(lengths), end_id
                )
                writer.add(np.array(batch["doc_id"]), lengths + 1, token_ids)
            shard_stats = writer.finish()
        yield pa.RecordBatch.from_pylist([{"file": file_name, **shard_stats}])

    texts = get_unique_id_texts(docs)
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        ceil(total_text_bytes(texts) / shard_text_bytes),
    )
    sorted_df = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    # The unpartitioned window is safe here because there is only one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - col(
        "n_tokens"
    )
    sorted_df.mapInArrow(write_shard, _SHARD_SCHEMA).withColumn(
        "start", start_offset
    ).write.parquet(f"{directory}/{MANIFEST_NAME}")


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers and include the end token. A corrupt shard fails the job.
    """
    directory = HadoopPath(spark, directory).absolute()

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_file_system(directory)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _iter_document_batches(ShardReader(file), entry["start"])

    manifest_df = spark.read.schema("file string, start bigint").parquet(
        escape_glob(f"{directory}/{MANIFEST_NAME}")
    )
    shards_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return shards_df.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _iter_document_batches(
    reader: ShardReader, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    offsets = counts_to_offsets(reader.lengths)
    for start, stop in iter_chunk_bounds(reader.lengths, TOKENS_PER_BATCH):
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[start:stop],
                "start": shard_offset + offsets[start:stop],
                "n_tokens": reader.lengths[start:stop],
                "ids": to_binary_array(
                    reader.read(offsets[start], offsets[stop]),
                    reader.lengths[start:stop],
                ),
            }
        )
