"""Tests for parsing WARC archives and resolving revisit records to their original payload and headers."""

import gzip
import random
from datetime import datetime, timedelta

from tests.llm.corpora import with_conflicting_columns
from tests.support import evaluate_column_function, collect_sorted_rows
from ticketlake.llm.revisits import resolve_revisits
from ticketlake.llm.warc import canonical_url, read_warc, parse_warc_records

# All records in this module are synthetic.
IDENTICAL_DIGEST_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def record(warc_type, name, url, second, block, *fields):
    date = (
        "never"
        if second is None
        else f"{datetime(2025, 3, 30) + timedelta(seconds=second):%Y-%m-%dT%H:%M:%SZ}"
    )
    lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Date: {date}",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    lines += [f"WARC-Record-ID: <{name}>"] * bool(name) + [
        f"WARC-Target-URI: {url}"
    ] * bool(url)
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(name, url, second, *headers, status=200, body=b"page", fields=()):
    http_head = "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode()
    return record("response", name, url, second, http_head + body, *fields)


def revisit(name, url, second, *headers, fields=()):
    http_head = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
    return record("revisit", name, url, second, http_head if headers else b"", *fields)


def make_warc_records_df(spark, *archives):
    return parse_warc_records(
        spark.createDataFrame([(archive,) for archive in archives], "content binary")
    )


def test_canonical_url_normalizes_url_variants(spark):
    expected_by_url = {
        "HTTP://WWW.Example.com:80": "example.com/",
        " https://user@example.com./#top ": "example.com/",
        "https://example.com:8443/A/b/?z=1&utm_source=feed&a=2&&gclid=x": "example.com:8443/A/b/?a=2&z=1",
        "example.com?next=http://other.example/x?y": "example.com/?next=http://other.example/x?y",
        "https:///path": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, canonical_url, expected_by_url) == list(
        expected_by_url.values()
    )


def test_reads_files_up_to_first_corrupt_record(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 200_000
    large_record = response(
        "big", "<http://a.example/>", 0, "X-Long: one", "\ttwo", "Date: 1:2 ", body=body
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(large_record)
        + gzip.compress(record("warcinfo", None, None, 0, b"x"))
    )
    (tmp_path / "b.warc").write_bytes(
        revisit("whole", "http://a.example", 1) + response("cut", "http://a", 2)[:-9]
    )
    (tmp_path / "c.warc").write_bytes(b"no archive")
    rows = read_warc(spark, str(tmp_path)).collect()
    by_type = {row.warc_type: row for row in rows}
    assert (
        sorted(row.error[:8] for row in rows if row.error) == ["A record", "The arch"]
        and len(rows) == 5
    )
    assert (by_type["response"].target_uri, by_type["response"].http_status) == (
        "http://a.example/",
        200,
    )
    assert list(map(tuple, by_type["response"].http_headers)) == [
        ("x-long", "one two"),
        ("date", "1:2"),
    ]
    assert by_type["response"].payload == body and by_type[
        "warcinfo"
    ].record_id.startswith("urn:sha256:")


def test_assigns_revisit_outcomes_and_merges_headers(spark):
    original_headers = [
        'ETag: "1"',
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "Server: old",
        "Last-Modified: Monday",
    ]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "VARY: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 5",
    ]
    records_df = make_warc_records_df(
        spark,
        response("old", "http://a", 10, 'ETag: "0"')
        + response("new", "http://a", 20, *original_headers),
        response("new", "http://a", 20, *original_headers),
        response("failed", "http://a", 21, status=503),
        response("cut", "http://a", 22, fields=["WARC-Truncated: time"]),
        response("tie1", "http://b", 5)
        + response("tie2", "http://b", 5, body=b"", fields=["WARC-Payload-Digest: d"]),
        revisit("weak tag", "https://www.A/#x", 30, *revisit_headers) * 2,
        revisit("stale tag", "http://a", 30, 'ETag: "0"', "Last-Modified: Monday"),
        revisit("same instant", "http://a", 20, 'ETag: "0"')
        + revisit("too early", "http://a", 10),
        revisit("by date", "http://a", 30, "Last-Modified: Monday")
        + revisit("bare", "http://b", 30),
        revisit(
            "by digest",
            "http://b",
            30,
            fields=[IDENTICAL_DIGEST_HEADER, "WARC-Payload-Digest: other"],
        ),
        revisit("no url", None, 30) + revisit("no date", "http://a", None),
        None,
        b"",
    )
    resolved_df = resolve_revisits(
        with_conflicting_columns(
            records_df, "outcome", "slice", "original_id", "canonical_url"
        )
    )
    assert collect_sorted_rows(
        resolved_df, "record_id", "outcome", "validator", "original_id", "payload"
    ) == [
        ("bare", "resolved", None, "tie2", b""),
        ("by date", "resolved", "last_modified", "new", b"page"),
        ("by digest", "changed", "payload_digest", "tie2", None),
        ("no date", "unlocatable", None, None, None),
        ("no url", "unlocatable", None, None, None),
        ("same instant", "resolved", "etag", "old", b"page"),
        ("stale tag", "changed", "etag", "new", None),
        ("too early", "no_original", None, None, None),
        ("weak tag", "resolved", "etag", "new", b"page"),
    ]
    merged_headers = [
        ": ".join(header)
        for header in resolved_df.where("record_id = 'weak tag'").first().http_headers
    ]
    assert merged_headers == [
        "content-length: 4",
        "server: old",
        "last-modified: Monday",
        'etag: W/"1"',
        "vary: c",
        "age: 5",
    ]
    strict_df = resolve_revisits(records_df, require_validator=True)
    assert collect_sorted_rows(
        strict_df.where("outcome = 'unverified'"), "record_id", "payload"
    ) == [("bare", None)]


def test_join_matches_brute_force_for_skewed_url(spark, small_batches):
    rng = random.Random(0)
    captures = [
        (rng.choice("hhhhhhhhabyz"), rng.randrange(9_000), f"r{n}", n % 150 == 0)
        for n in range(1_500)
    ]
    archives = [
        (response if is_response else revisit)(record_id, f"http://{host}", second)
        for host, second, record_id, is_response in captures
    ]
    responses = sorted(capture for capture in captures if capture[3])
    expected = {
        record_id: next(
            (
                candidate[2]
                for candidate in reversed(responses)
                if candidate[0] == host and candidate[1] < second
            ),
            None,
        )
        for host, second, record_id, is_response in captures
        if not is_response
    }
    resolved_df = resolve_revisits(make_warc_records_df(spark, *archives))
    assert collect_sorted_rows(resolved_df, "record_id", "original_id") == sorted(
        expected.items()
    )


def test_empty_input_returns_no_revisits(spark):
    assert resolve_revisits(make_warc_records_df(spark)).collect() == []
