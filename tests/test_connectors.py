"""Tests for the database, CSV and catalog connectors. The database runs in-process."""

import uuid
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_sorted_rows
from ticketlake.sources.catalog import union_by_pattern
from ticketlake.sources.lookups import profile_lookups, refresh_lookups
from ticketlake.sources.stored import StoredTable


def test_lookup_type_inference_and_csv_quoting(spark, tmp_path):
    source_dir = tmp_path / "csv"
    source_dir.mkdir()
    lines = [
        "n,taux.net,jour,ouvert,code_postal,note,vide,presque,grand,code",
        '+1,0.50,2024-02-29,TRUE,01234,"a, ""b""\nc",,2024-02-30,12345678901234567890,7',
        '01,.5,,false,01234,c:\\ ,"",2024-02-28,-1,8',
    ]
    (source_dir / "types [1].csv").write_bytes("\r\n".join(lines).encode())
    (source_dir / "bare.csv").write_text("code\n")
    (source_dir / "notes.txt").write_text("not a table")
    type_overrides = {"code_postal": "string", "types [1].code": "double"}
    tables = refresh_lookups(
        spark, str(source_dir), str(tmp_path / "tables"), type_overrides
    )
    assert collect_sorted_rows(tables["types [1]"]) == [
        (1, Decimal("0.5"), None, False, "01234", "c:\\ ", None, "2024-02-28", -1, 8.0),
        (
            1,
            Decimal("0.5"),
            date(2024, 2, 29),
            True,
            "01234",
            'a, "b"\nc',
            None,
            "2024-02-30",
            12345678901234567890,
            7.0,
        ),
    ]
    profile = collect_sorted_rows(
        profile_lookups(spark, tables),
        "table_name",
        "position",
        "kind",
        "n_rows",
        "n_null",
        "n_distinct",
    )
    assert [row[2:] for row in profile] == [
        ("text", 0, 0, 0),
        ("integer", 2, 0, 1),
        ("decimal", 2, 0, 1),
        ("date", 2, 1, 1),
        ("boolean", 2, 0, 2),
        ("text", 2, 0, 1),
        ("text", 2, 0, 2),
        ("text", 2, 2, 0),
        ("text", 2, 0, 2),
        ("integer", 2, 0, 2),
        ("decimal", 2, 0, 2),
    ]


def test_refresh_overwrites_data_and_schema(spark, tmp_path):
    expected_by_content = {
        "a\n1\n1\n": [(1,), (1,)],
        '\ufeffb,c\r\n1,x\n2,"y\r\nz"\r\n3,\r\n4,""\r\n\r\n': [
            (1, "x"),
            (2, "y\r\nz"),
            (3, None),
            (4, None),
        ],
    }
    for content, expected in expected_by_content.items():
        (tmp_path / "t.csv").write_bytes(content.encode())
        refresh_lookups(spark, str(tmp_path), str(tmp_path / "tables"))
        assert (
            collect_sorted_rows(StoredTable(spark, tmp_path / "tables" / "t").read())
            == expected
        )


def test_unions_tables_matching_pattern_across_schemas(spark, tmp_path):
    prefix = f"s{uuid.uuid4().hex}"
    for schema in ("a", "b"):
        spark.sql(f"CREATE SCHEMA {prefix}{schema} LOCATION '{tmp_path / schema}'")
    for name, columns in {
        "a.day_1": "1 AS x",
        "a.day_old": "0 AS x",
        "a.other": "0 AS x",
        "b.day_2": "2 AS y",
    }.items():
        spark.sql(f"CREATE TABLE {prefix}{name} USING parquet AS SELECT {columns}")
    union_df = union_by_pattern(spark, f"{prefix}_", "DAY%", exclude="%OLD")
    assert collect_sorted_rows(union_df) == [
        (f"{prefix}a.day_1", 1, None),
        (f"{prefix}b.day_2", None, 2),
    ]
    assert collect_sorted_rows(union_by_pattern(spark, f"{prefix}b", "%")) == [
        ("day_2", 2)
    ]
    with pytest.raises(LookupError):
        union_by_pattern(spark, f"{prefix}_", "night%")
