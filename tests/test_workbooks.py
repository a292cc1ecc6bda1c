"""Tests for reading and writing workbooks, emails and named files."""

import hashlib
import json
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import collect_sorted_rows, make_tickets_df
from ticketlake.reports.exports import (
    EmptySelectionError,
    export_client_workbooks,
    export_ticket_records,
)
from ticketlake.reports.selection import browse_tickets
from ticketlake.rules import Scope
from ticketlake.schema import TICKET_COLUMNS
from ticketlake.sources.files import stored_name
from ticketlake.sources.records import export_records
from ticketlake.sources.tables import read_table

NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
SHEET_PATH = "xl/worksheets/sheet1.xml"


def test_sanitized_file_names_prevent_path_traversal_and_collisions():
    # Synthetic examples of malicious attachment names.
    unsafe_names = [
        "../up.xlsx",
        "..\\up.xlsx",
        "/root.xlsx",
        "..",
        "",
        "a:b.xlsx",
        "é" * 200 + ".xlsx",
    ]
    sanitized_names = [stored_name(name, "hdfs://lake/drop") for name in unsafe_names]
    assert len(set(sanitized_names)) == len(unsafe_names)
    assert all(
        Path(name).name == name and name[0] not in "._" and len(name.encode()) < 255
        for name in sanitized_names
    )
    valid_local_names = [
        "Relevé 100% (copie).xlsx",
        "GTR ?.xlsx",
        "Tickets 10:30.xlsx",
        "_export.xlsx",
    ]
    assert [
        stored_name(name, "file:/drop") for name in valid_local_names
    ] == valid_local_names and "a:b.xlsx" not in sanitized_names


def test_exported_workbooks_contain_each_selected_ticket_once(
    spark, data_dir, tmp_path
):
    tickets_df = read_table(spark, data_dir, "tickets")
    scope = Scope(years=[2024], periods=["S1"])
    summary = export_client_workbooks(
        tickets_df, scope, str(tmp_path), rows_per_file=20
    ).collect()

    exported_rows, files_per_client = [], Counter()
    for path in tmp_path.iterdir():
        header, *rows = brute_force.read_first_sheet(path.read_bytes()).values()
        assert (
            list(header.values()) == [*TICKET_COLUMNS, "Month_clos"] and len(rows) <= 40
        )
        (client,) = {row.get(TICKET_COLUMNS.index("client"), "") for row in rows}
        files_per_client[client] += 1
        exported_rows += [tuple(row.get(column) for column in header) for row in rows]

    def to_cell_value(value):
        if isinstance(value, datetime):
            return datetime.fromtimestamp(int(value.timestamp() + 0.5))
        return None if value == "" else value

    selected_rows = browse_tickets(
        tickets_df.where("client IS NOT NULL"), scope
    ).collect()
    assert Counter(exported_rows) == Counter(
        tuple(map(to_cell_value, row)) for row in selected_rows
    )
    assert {row.client: row.n_files for row in summary} == files_per_client and max(
        files_per_client.values()
    ) > 1


def test_clients_with_similar_names_get_separate_workbooks(spark, tmp_path):
    tickets_df = make_tickets_df(
        spark,
        *[{"client": name} for name in ("A/B", "a/b", "A B", "", "..")],
        year_cloture=2024,
    )
    export_client_workbooks(tickets_df, Scope(), str(tmp_path))
    assert len({path.name.lower() for path in tmp_path.glob("*.xlsx")}) == 5
    with pytest.raises(FileExistsError):
        export_client_workbooks(tickets_df, Scope(), str(tmp_path))
    with pytest.raises(EmptySelectionError):
        export_client_workbooks(tickets_df, Scope(years=[1999]), str(tmp_path))


def test_exported_records_round_trip(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "records")
    selected_df = export_ticket_records(
        read_table(spark, data_dir, "tickets"), Scope(years=[2024]), output_dir
    )
    assert collect_sorted_rows(
        spark.read.schema(selected_df.schema).json(output_dir)
    ) == collect_sorted_rows(selected_df)


def test_export_records_writes_explicit_nulls_and_converts_nan_to_null(spark, tmp_path):
    row = (float("nan"), None, "", datetime(2024, 3, 31, 2, 30, 0, 123_456))
    export_records(
        spark.createDataFrame([row], "x double, a string, b string, t timestamp_ntz"),
        str(tmp_path / "out"),
    )
    text = "".join(
        path.read_text(encoding="utf-8") for path in (tmp_path / "out").glob("*.json")
    )
    assert json.loads(text) == {
        "x": None,
        "a": None,
        "b": "",
        "t": "2024-03-31T02:30:00.123456",
    }
