"""Tests for the warehouse build, incremental fact table refresh and end-to-end refresh from the mailbox."""

from datetime import datetime
from pathlib import Path

import pytest
from tests.support import (
    assert_same_table,
    failing_write,
    collect_sorted_rows,
    run_sql,
    make_tickets_df,
)
from ticketlake.definitions import load_sql_definition
from ticketlake.sources.tables import read_table
from ticketlake.warehouse import build, dashboards, models

MODELS = ("dim_client", "dim_service", "dim_probleme", "dim_resolution", "fct_tickets")


def test_rebuild_after_failed_build_writes_complete_tables(spark, data_dir, tmp_path):
    tickets_df = read_table(spark, data_dir, "tickets")
    with failing_write("dim_service"), pytest.raises(OSError, match="on purpose"):
        build.build_warehouse(tickets_df.where("client IS NULL"), str(tmp_path))
    build.build_warehouse(tickets_df, str(tmp_path))
    for model_name in MODELS:
        actual_df = build.get_warehouse_table(spark, str(tmp_path), model_name).read()
        assert_same_table(actual_df, run_sql(load_sql_definition(model_name), data_dir))
    assert (
        build.get_warehouse_table(spark, str(tmp_path), "dim_date").read().count()
        == 4017
    )
    assert spark.table(build.STAGING_VIEW).count() == tickets_df.count()


def test_surrogate_key_collision_fails_unique_check_without_double_counting(
    spark, tmp_path
):
    sites = [
        {"client": "a-b", "site_client": "c", "categ": "PME"},
        {"client": "a", "site_client": "b-c"},
    ]
    tickets_df = make_tickets_df(spark, *sites, date_creation=datetime(2024, 1, 6))
    failed_checks_df = build.build_warehouse(tickets_df, str(tmp_path)).where(
        "status = 'fail'"
    )
    assert collect_sorted_rows(failed_checks_df) == [
        ("dim_client", "dim_client_id", "unique", 2, 1, "fail")
    ]
    staged_df = models.stg_tickets(tickets_df)
    summary_df = dashboards.build_quarterly_summary(
        staged_df, models.dim_client(staged_df), models.dim_date(spark)
    )
    assert collect_sorted_rows(summary_df, "categ", "n_tickets", "n_working_day") == [
        (None, 1, 0),
        ("PME", 1, 0),
    ]


def test_unique_key_deduplication_keeps_highest_ticket_number(spark):
    staged_df = models.stg_tickets(
        make_tickets_df(spark, {"description": "first"}, {"description": None})
    )
    assert models.dim_probleme(staged_df).count() == 2
    assert collect_sorted_rows(
        models.dim_probleme(staged_df, unique_key=True), "description"
    ) == [(None,)]


def test_incremental_fact_refresh_matches_full_rebuild(spark, data_dir, tmp_path):
    fact_table = build.get_warehouse_table(spark, str(tmp_path), build.FACT_TABLE)
    updates_df = read_table(spark, data_dir, "ticket_updates")
    fact_table.replace(
        models.fct_tickets(models.stg_tickets(read_table(spark, data_dir, "tickets")))
    )
    assert not build.refresh_fact(updates_df, fact_table).isEmpty()
    assert build.refresh_fact(updates_df, fact_table).isEmpty()
    updated_tickets = run_sql(load_sql_definition("updated_tickets"), data_dir)
    assert_same_table(
        fact_table.read(),
        run_sql(load_sql_definition("fct_tickets"), data_dir, tickets=updated_tickets),
    )
