"""Tests that malformed emails, lookup files and payloads cause no silent data loss. All inputs are synthetic."""

import pytest
from tests.support import evaluate_column_function, collect_sorted_rows
from ticketlake.functions.maps import json_object
from ticketlake.sources.files import resolve_file_system
from ticketlake.sources.lookups import profile_lookups, read_lookup, refresh_lookups


def test_lookup_preserves_multiline_header_and_large_integers(spark, tmp_path):
    large_number = "1" + "0" * 37
    (tmp_path / "codes.csv").write_bytes(
        f'"a\nb",c\r\n{large_number}1,x\r\n{large_number}2,y\r\n+0{large_number}2,z\r\n,\r\n'.encode()
    )
    tables = refresh_lookups(spark, str(tmp_path), str(tmp_path / "tables"))
    assert collect_sorted_rows(tables["codes"]) == [
        (None, None),
        (f"{large_number}1", "x"),
        (f"{large_number}2", "y"),
        (f"{large_number}2", "z"),
    ]
    profile = collect_sorted_rows(
        profile_lookups(spark, tables), "column_name", "kind", "n_null", "n_distinct"
    )
    assert profile == [("a\nb", "integer", 1, 2), ("c", "text", 1, 3)]


def test_read_lookup_rejects_column_names_differing_only_in_case(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("Code,code\n1,2\n")
    with pytest.raises(ValueError, match="differ in more than case"):
        read_lookup(spark, str(tmp_path / "codes.csv"))


def test_json_payload_cannot_terminate_parsing_early(spark):
    payloads = [
        '{"a":1},null] junk',
        '{"a":1},{"end":"0"}] junk',
        '{"a":1},{"b":2}',
        '{"end":1}',
    ]
    assert evaluate_column_function(spark, json_object, payloads) == [
        None,
        None,
        None,
        {"end": "1"},
    ]


def test_unknown_uri_scheme_is_not_treated_as_local_path():
    assert resolve_file_system("file:/a b/100%")[1] == "/a b/100%"
    with pytest.raises(ValueError):
        resolve_file_system("elsewhere:/x")
