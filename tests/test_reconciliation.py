"""Tests for the change history, correction overwrite audit and mail ledger against plain Python references."""

import json
import re
from collections import defaultdict
from datetime import datetime
from unittest.mock import patch

from tests import brute_force
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    make_input_df,
    make_tickets_df,
)
from ticketlake.corrections.queries import correction_overwrite_audit
from ticketlake.definitions import load_sql_definition
from ticketlake.ingest import history, queries
from ticketlake.schema import INTEGER_COLUMNS, TICKET_COLUMNS, TIMESTAMP_COLUMNS
from ticketlake.sources.tables import read_table


def storable_updates(data_dir):
    return (
        run_sql(load_sql_definition("storable_updates"), data_dir)
        .sort_by("arrival")
        .to_pylist()
    )


def test_history_records_one_version_per_change(spark, each_data_dir):
    versions_by_ticket = defaultdict(list)
    for row in [
        *brute_force.load(each_data_dir, "tickets"),
        *storable_updates(each_data_dir),
    ]:
        versions, arrival = versions_by_ticket[row["numero_ticket"]], row.get("arrival")
        changed_columns = [
            name
            for name in history.COMPARED_COLUMNS
            if versions and versions[-1][name] != row[name]
        ]
        if changed_columns:
            versions[-1]["to_arrival"] = arrival
        if changed_columns or not versions:
            version_metadata = {
                "version_no": len(versions) + 1,
                "from_arrival": arrival,
                "to_arrival": None,
            }
            versions.append(
                {
                    **{name: row[name] for name in TICKET_COLUMNS},
                    **version_metadata,
                    "changed_columns": changed_columns,
                }
            )
    actual = queries.ticket_change_history(spark, each_data_dir).toArrow().to_pylist()
    assert len(actual) == sum(map(len, versions_by_ticket.values()))
    assert all(
        row == versions_by_ticket[row["numero_ticket"]][row["version_no"] - 1]
        for row in actual
    )


def test_history_updates_are_incremental_and_idempotent(
    spark, data_dir, tmp_path, many_partitions
):
    updates_df = read_table(spark, data_dir, "ticket_updates")
    history_table = history.history_table(spark, tmp_path)
    (median_arrival,) = updates_df.approxQuantile("arrival", [0.5], 0)
    for batch_df in (
        updates_df.where(updates_df.arrival < median_arrival),
        updates_df.where(updates_df.arrival >= median_arrival),
        updates_df,
    ):
        history.initialize_history(
            read_table(spark, data_dir, "tickets"), history_table
        )
        history.update_history(batch_df, history_table)
    assert_same_table(
        history_table.read(), queries.ticket_change_history(spark, data_dir)
    )


def test_initial_history_sizes_buckets_by_uncompressed_bytes(spark, tmp_path):
    make_tickets_df(spark, *[{}] * 2_000, description="x" * 1_000).write.parquet(
        str(tmp_path / "tickets.parquet")
    )
    history_table = history.history_table(spark, tmp_path / "history")
    with patch("ticketlake.sources.stored.BUCKET_BYTES", 100_000):
        history.initialize_history(
            read_table(spark, tmp_path, "tickets"), history_table
        )
    rows_per_file = [
        count
        for _, count in history_table.read()
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 2_000 and max(rows_per_file) < 150


def parse_field(field, text):
    try:
        if text is not None and field in INTEGER_COLUMNS:
            return int(re.fullmatch("[+-]?[0-9]+", text)[0])
        return (
            datetime.fromisoformat(text)
            if text is not None and field in TIMESTAMP_COLUMNS
            else text
        )
    except (TypeError, ValueError):
        return object()


def test_audit_classifies_outcome_of_each_approved_correction(spark, each_data_dir):
    latest_updates = {
        row["numero_ticket"]: row for row in storable_updates(each_data_dir)
    }
    expected = {}
    for change in (
        run_sql(load_sql_definition("edit_field_changes"), each_data_dir)
        .sort_by("id")
        .to_pylist()
    ):
        ticket_number, field, old_value, new_value = (
            change[name]
            for name in ("numero_ticket", "field", "old_value", "new_value")
        )
        if (
            change["status"] == "approved"
            and ticket_number is not None
            and field in TICKET_COLUMNS[1:]
        ):
            update = latest_updates.get(ticket_number, {})
            outcome_by_value = {
                parse_field(field, old_value): "reverted",
                parse_field(field, new_value): "kept",
            }
            outcome = (
                outcome_by_value.get(update[field], "replaced")
                if update
                else "untouched"
            )
            expected[ticket_number, field] = (
                ticket_number,
                field,
                change["id"],
                old_value,
                new_value,
                update.get("arrival"),
                outcome,
            )
    assert collect_sorted_rows(
        correction_overwrite_audit(spark, each_data_dir)
    ) == sorted(expected.values())


def test_audit_does_not_broadcast_ticket_updates(spark, tmp_path):
    # The edit and the updates are synthetic test data.
    old_row, new_row = (
        json.dumps({"numero_ticket": "A", "client": client})
        for client in ("before", "after")
    )
    edit = {"id": 1, "status": "approved", "old_row": old_row, "new_row": new_row}
    updates = [
        {"arrival": n, "numero_ticket": key, "etat": "Clos", "client": "before"}
        for n, key in enumerate("ABA")
    ]
    for table_name, rows in {"edit_queue": [edit], "ticket_updates": updates}.items():
        make_input_df(spark, table_name, *rows).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    audit_df = correction_overwrite_audit(spark, str(tmp_path))
    assert collect_sorted_rows(audit_df) == [
        ("A", "client", 1, "before", "after", 2, "reverted")
    ]
    assert "Broadcast" not in get_physical_plan(audit_df)
