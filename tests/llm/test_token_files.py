"""Tests that token files round-trip token IDs exactly and in document order."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from ticketlake.llm.queries import get_standard_tokenizer_path, token_file_index
from ticketlake.llm.token_files import (
    ShardReader,
    ShardWriter,
    read_token_files,
    write_token_files,
)


def expected_token_rows(tokenizer, texts, end_id):
    start, doc_ids = 0, sorted(texts)
    for doc_id, encoding in zip(
        doc_ids, tokenizer.encode_batch([texts[doc_id] or "" for doc_id in doc_ids])
    ):
        yield doc_id, start, len(encoding) + 1, np.array(
            [*encoding.ids, end_id], "<u4"
        ).tobytes()
        start += len(encoding) + 1


def serialize_shard(ids, id_bytes, chunk_ids):
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, id_bytes, chunk_ids)
    writer.add(np.array([1]), np.array([len(ids)]), ids)
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("id_bytes", [1, 2, 3, 4])
def test_reads_any_range_of_a_shard(id_bytes):
    ids = np.random.default_rng(0).integers(0, 256**id_bytes, 40)
    reader = ShardReader(pa.BufferReader(serialize_shard(ids, id_bytes, chunk_ids=7)))
    for start in range(41):
        for stop in range(start, 41):
            assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_byte_planes_compress_better_than_interleaved_bytes():
    ids = np.random.default_rng(0).geometric(1 / 2_000, 200_000)
    assert len(serialize_shard(ids, 2, 1 << 16)) < 0.95 * len(
        zstandard.compress(ids.astype("<u2").tobytes(), 1)
    )


def test_rejects_truncated_or_corrupt_shard():
    content = serialize_shard(np.arange(1_000), 2, 1_000)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        ShardReader(pa.BufferReader(content[:40] + b"\xff" + content[41:])).read(0, 10)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_round_trips_edge_case_documents(
    spark, small_batches, tmp_path, tokenizer, end_id
):
    output_dir = tmp_path / "token files [1]"
    texts = {
        (n - 30) ** 11: text
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(60))]
        )
    }
    texts[5] = generate_text(20_000, "long")
    docs_df = make_documents_df(
        spark, [*texts.items(), (None, "no id"), (5, texts[5]), (5, "A lesser text")]
    )
    write_token_files(
        with_conflicting_columns(docs_df, "start", "ids"),
        str(output_dir),
        get_standard_tokenizer_path(),
        end_id,
        chunk_ids=100,
    )
    shard_paths = sorted(output_dir.glob("*.planes"))
    shutil.copy(shard_paths[0], output_dir / "tokens-000000-lost-attempt.planes")
    assert len(shard_paths) > 1
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == list(
        expected_token_rows(tokenizer, texts, end_id)
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, str(output_dir), get_standard_tokenizer_path(), end_id
        )


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, {}), str(tmp_path), get_standard_tokenizer_path(), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_checksums_match_reference_tokenizer(spark, each_data_dir, tokenizer):
    expected_rows = expected_token_rows(
        tokenizer, read_sample_column(each_data_dir, "documents", "text"), 2
    )
    assert collect_sorted_rows(token_file_index(spark, each_data_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected_rows
    ]
