"""Read web archives (WARC, ISO 28500) into a DataFrame of records.

Python is only used to split each archive into records by content length. Headers are parsed with built-in
functions, so Spark can prune the fields that a job does not use.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from ticketlake.functions.columns import ColumnOrName, let

# Approximate size of each output record batch.
BATCH_BYTES = 4 << 20

# Query parameters used only for campaign and click tracking.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})\s", re.IGNORECASE
)
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_RECORD_PARTS_SCHEMA = pa.schema(
    {
        "warc_head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

RecordParts = tuple[str | None, str | None, bytes | None, str | None]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at a path or glob and parse them with ``parse_warc_records``. Each file is read by one task."""
    return parse_warc_records(spark.read.format("binaryFile").load(path))


def parse_warc_records(archives: DataFrame) -> DataFrame:
    """Parse the ``content`` of each archive, plain or gzipped, into one row per record.

    The columns are ``record_id`` (a digest if the record has none), ``warc_type``, ``target_uri``,
    ``captured_at``, ``profile``, ``payload_digest``, ``is_partial`` (truncated or segmented), ``http_status``,
    ``http_headers`` (an array of lowercase names with values), ``payload`` and ``error``. Missing or malformed
    fields are null. A corrupt archive yields the records before the corruption, followed by one row with only
    ``error`` set. Null or empty archives yield no rows, and other input columns are ignored.
    """
    schema = "warc_head string, http_head string, payload binary, error string"
    raw_records = archives.select("content").mapInArrow(_split_archives, schema)

    def extract_field(name: str) -> Column:
        return get(
            regexp_extract_all(
                "warc_head", lit(rf"\n(?i:WARC-{name}):[ \t]*<?+([^\r\n>]*[^\s>])")
            ),
            0,
        )

    def parse_header_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t"))
        return struct(lower(name).alias("name"), value.alias("value"))

    record_bytes = concat(
        concat_ws("\n", "warc_head", "http_head").cast("binary"), "payload"
    )
    header_lines = regexp_extract_all("http_head", lit(r"\n([^\s:]+:[^\r\n]*)"))
    return raw_records.select(
        coalesce(
            extract_field("Record-ID"),
            concat(lit("urn:sha256:"), sha2(record_bytes, 256)),
        ).alias("record_id"),
        lower(extract_field("Type")).alias("warc_type"),
        extract_field("Target-URI").alias("target_uri"),
        extract_field("Date").try_cast("timestamp").alias("captured_at"),
        extract_field("Profile").alias("profile"),
        extract_field("Payload-Digest").alias("payload_digest"),
        extract_field("(?:Truncated|Segment-Number)").isNotNull().alias("is_partial"),
        regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})\b", 1)
        .try_cast("int")
        .alias("http_status"),
        transform(header_lines, parse_header_line).alias("http_headers"),
        "payload",
        "error",
    )


def header(headers: ColumnOrName, name: str) -> Column:
    """Return the first value in ``http_headers`` for a lowercase header name, or null if absent."""
    return get(F.filter(headers, lambda entry: entry["name"] == name), 0)["value"]


def canonical_url(url: ColumnOrName) -> Column:
    """Canonicalize a URL the way web archives index it. Return null if it has no host.

    Removes the scheme, credentials, a leading ``www.``, ports 80 and 443, the fragment and tracking parameters.
    The host is lowercased, an empty path becomes ``/`` and the remaining parameters are sorted.
    """

    def canonicalize(stripped_url: Column) -> Column:
        base_url = substring_index(stripped_url, "?", 1)
        authority = substring_index(base_url, "/", 1)
        host = regexp_replace(
            lower(substring_index(authority, "@", -1)), r"^www\.|\.?:(80|443)?$|\.$", ""
        )
        path = substr(base_url, length(authority) + 2)
        parameters = split(substr(stripped_url, length(base_url) + 2), "&")
        filtered_parameters = F.filter(
            parameters,
            lambda parameter: (parameter != "")
            & ~parameter.rlike(TRACKING_PARAMETER_PATTERN),
        )
        query = let(
            array_join(sort_array(filtered_parameters), "&"),
            lambda query_string: when(query_string != "", query_string),
        )
        return let(
            host,
            lambda hostname: when(
                hostname != "", concat_ws("?", concat(hostname, lit("/"), path), query)
            ),
        )

    return let(
        regexp_replace(
            substring_index(trim(url), "#", 1), r"^([A-Za-z][\w+.-]*:)?//", ""
        ),
        canonicalize,
    )


def _split_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for content in batch["content"].drop_null():
            for record_parts in _split_archive(content.as_py()):
                buffer.append(record_parts)
                buffered_bytes += sum(map(len, filter(None, record_parts)))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(
                        list(zip(*buffer)), schema=_RECORD_PARTS_SCHEMA
                    )
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=_RECORD_PARTS_SCHEMA)


def _split_archive(content: bytes) -> Iterator[RecordParts]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    try:
        while warc_head := _read_header_block(stream):
            length_match = _CONTENT_LENGTH_PATTERN.search(warc_head)
            if not warc_head.startswith(b"WARC/") or length_match is None:
                raise ValueError("A record lacks its version line or its length")
            block = _read_exactly(stream, int(length_match[1]))
            if block.startswith(b"HTTP/"):
                http_head, *payload = _BLANK_LINE_PATTERN.split(block, maxsplit=1)
                yield _unfold_headers(warc_head), _unfold_headers(http_head), b"".join(
                    payload
                ), None
            else:
                yield _unfold_headers(warc_head), None, block, None
    except (ValueError, EOFError, OSError, zlib.error) as error:
        yield None, None, None, str(error)


def _read_header_block(stream: BinaryIO) -> bytes:
    """Skip leading blank lines and read up to the next blank line. Return empty bytes at EOF."""
    lines = []
    for line in stream:
        if not line.isspace():
            lines.append(line)
        elif lines:
            break
    return b"".join(lines)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read exactly ``size`` bytes, in chunks so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while size > 0:
        chunks.append(stream.read(min(size, BATCH_BYTES)))
        if not chunks[-1]:
            raise EOFError("The archive ends inside a record")
        size -= len(chunks[-1])
    return b"".join(chunks)


def _unfold_headers(header_block: bytes) -> str:
    """Decode a header block, joining each continuation line to the previous line."""
    if b"\n " in header_block or b"\n\t" in header_block:
        header_block = re.sub(rb"\r?\n[ \t]+", b" ", header_block)
    return header_block.decode(errors="replace")
