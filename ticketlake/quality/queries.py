"""Standard data quality checks for the tables in a data directory."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from ticketlake.corrections.changes import pending
from ticketlake.functions.dates import month_start
from ticketlake.functions.maps import json_object
from ticketlake.functions.tickets import is_closed
from ticketlake.operators.execution import checkpoint, with_columns_once
from ticketlake.operators.joins import semi_join
from ticketlake.quality import groups, rows, sequences, tables
from ticketlake.quality.rows import Range
from ticketlake.quality.suite import Check, report_failures, run_checks
from ticketlake.rules import DEFAULT_RULES
from ticketlake.schema import SLA_DURATION, TICKET_KEY
from ticketlake.sources.tables import read_table
from ticketlake.warehouse.models import UNKNOWN_CLIENT

# Duplicate keys are always an error. Other checks only warn for up to this many failures.
FAILURE_TOLERANCE = 100
STANDARD_SUITE = (
    Check("ticket_key_unique", "tickets", "unique", {"column": TICKET_KEY}),
    Check(
        "client_not_null",
        "tickets",
        "not_null",
        {"column": "client"},
        error_above=FAILURE_TOLERANCE,
    ),
    Check(
        "blocking_has_duration",
        "tickets",
        "not_null",
        {"column": SLA_DURATION},
        where="criticite = 'Bloquant'",
        error_above=FAILURE_TOLERANCE,
    ),
    Check(
        "pause_not_negative",
        "tickets",
        "accepted_range",
        {"column": "duree_gel_mn", "min_value": 0},
        error_above=FAILURE_TOLERANCE,
    ),
    Check("update_key_unique", "ticket_updates", "unique", {"column": TICKET_KEY}),
    Check(
        "severity_accepted",
        "ticket_updates",
        "accepted_values",
        {"column": "criticite", "values": DEFAULT_RULES.severities},
        error_above=FAILURE_TOLERANCE,
    ),
    Check(
        "columns_match",
        "ticket_updates",
        "columns",
        {"to": "tickets"},
        error_above=FAILURE_TOLERANCE,
    ),
    Check(
        "decision_has_edit",
        "edit_decisions",
        "relationships",
        {"column": "edit_id", "to": "edit_queue", "field": "id"},
        error_above=FAILURE_TOLERANCE,
    ),
)


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find severities, states and flags that reports do not recognize, and leaked placeholder or test values."""
    return groups.check_listed_values(
        read_table(spark, data_dir, "tickets"),
        accepted={
            "criticite": DEFAULT_RULES.severities,
            "etat": DEFAULT_RULES.closed_states,
            "gtr_respectee": (0, 1),
        },
        not_accepted={
            "client": [UNKNOWN_CLIENT],
            "site_client": [UNKNOWN_CLIENT],
            "type_ticket": ["Test"],
        },
    )


def check_numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range durations and week numbers."""
    duration_range = Range(0, 30 * 24 * 60)
    week_range = Range(1, 53)
    ranges = {
        SLA_DURATION: duration_range,
        "duree_traitement_mn_global": duration_range,
        "duree_gel_mn": Range(min_value=0),
        "duree_retablissement_mn": Range(min_value=0, inclusive=False),
        "week_creation": week_range,
        "week_cloture": week_range,
    }
    violations = rows.check_accepted_range(
        read_table(spark, data_dir, "tickets"), ranges
    )
    return violations.select(TICKET_KEY, "column_name", "bad_value", "side")


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that violate cross-column consistency rules."""
    rules = {
        "restored_after_start": "date_retablissement >= date_debut_ticket",
        "closed_after_creation": "date_cloture >= date_creation",
        "year_matches_date": "year_cloture = year(date_cloture)",
        "durations_add_up": f"duree_traitement_mn_global = bigint({SLA_DURATION}) + duree_gel_mn",
    }
    return rows.check_expression(read_table(spark, data_dir, "tickets"), rules).select(
        TICKET_KEY, "rule", "client"
    )


def check_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets with a null or blank value in a column shown in reports."""
    columns = ["client", "site_client", "service", "criticite", "description"]
    violations = rows.check_has_text(read_table(spark, data_dir, "tickets"), columns)
    return violations.select(TICKET_KEY, "column_name", "problem")


def check_degenerate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source files in which a column is all null or constant."""
    columns = ["criticite", "niveau_resolution", "gtr_respectee", "famille_probleme"]
    return groups.check_varied(
        read_table(spark, data_dir, "tickets"), columns, by=["source_file"]
    )


def check_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients for which a column's fill rate is outside the expected range."""
    expected_rates = {
        "site_client": Range(0.95, 1),
        "famille_probleme": Range(0.95, 1),
        "date_cloture": Range(0.99, 1),
        "cause_retard_gtr": Range(0.1, 0.5),
    }
    return groups.check_not_null_proportion(
        read_table(spark, data_dir, "tickets"), expected_rates, by=["client"]
    )


def check_duplicate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents logged under several ticket numbers, matching on client, site, service and start time."""
    incident_key = ["client", "site_client", "service", "date_debut_ticket"]
    aggregates = [
        F.min(TICKET_KEY).alias("first_ticket"),
        F.max(TICKET_KEY).alias("last_ticket"),
    ]
    return groups.check_unique_combination(
        read_table(spark, data_dir, "tickets"), incident_key, aggregates
    )


def check_stale_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with no tickets loaded for a month, or none closed for 45 days, as of 2025-07-01."""
    rules = {
        "loaded": groups.FreshnessRule("ingestion_timestamp", 1, "month"),
        "closed": groups.FreshnessRule("date_cloture", 45, "day", ignore_time=True),
    }
    return groups.check_recency(
        read_table(spark, data_dir, "tickets"),
        rules,
        datetime(2025, 7, 1, 12),
        ["client"],
    )


def check_orphan_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending edits that reference a ticket that is missing or not closed."""
    pending_edits = pending(read_table(spark, data_dir, "edit_queue")).select(
        "id", "utilisateur", "old_row"
    )
    edits = with_columns_once(
        pending_edits, numero_ticket=json_object("old_row")[TICKET_KEY]
    )
    tickets = read_table(spark, data_dir, "tickets")
    orphans = tables.check_relationships(
        edits, TICKET_KEY, tickets, TICKET_KEY, to_condition=is_closed()
    )
    return orphans.select("id", TICKET_KEY, "utilisateur")


def check_equal_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each client's yearly ticket counts by stored year (reports) and by closing date (warehouse)."""
    tickets = read_table(spark, data_dir, "tickets")
    stored_year_df = tickets.select(
        "client", col("year_cloture").alias("year")
    ).dropna()
    derived_year_df = tickets.select(
        "client", year("date_cloture").alias("year")
    ).dropna()
    return tables.check_equal_rowcount(
        stored_year_df, derived_year_df, by=["client", "year"]
    )


def check_batch_smaller_than_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the update feed is smaller than the table per client and year, to detect a likely full resend."""
    by = ["client", "year_cloture"]
    batch, stored = (
        read_table(spark, data_dir, name).select(by).dropna()
        for name in ("ticket_updates", "tickets")
    )
    violations = tables.check_fewer_rows_than(batch, stored, by)
    return violations.withColumnsRenamed(
        {"count_a": "count_batch", "count_b": "count_table"}
    )


def check_site_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose distinct site count in ``tickets`` differs from their row count in ``site_locations``."""
    sites = (
        read_table(spark, data_dir, "tickets")
        .select("client", "site_client")
        .dropna(subset="site_client")
    )
    locations = read_table(spark, data_dir, "site_locations")
    side = when(col("side") == "a", "tickets").otherwise("site_locations").alias("side")
    return tables.check_cardinality_equality(
        sites.distinct(), "client", locations, "client"
    ).select(side, "client", "n")


def check_table_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the table and the update feed for tickets present in both."""
    tickets = read_table(spark, data_dir, "tickets")
    updates = read_table(spark, data_dir, "ticket_updates")
    matched_df = semi_join(tickets, updates, [TICKET_KEY])
    columns = [
        TICKET_KEY,
        "etat",
        "client",
        "criticite",
        "famille_probleme",
        "date_cloture",
        SLA_DURATION,
    ]
    return tables.check_equality(
        matched_df, semi_join(updates, matched_df, [TICKET_KEY]), columns, precision=1
    )


def check_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing from the message topic."""
    gaps = sequences.check_sequential_values(
        read_table(spark, data_dir, "ticket_messages"), "message_offset"
    )
    return gaps.selectExpr(
        "message_offset",
        "previous_value AS previous_offset",
        "message_offset - previous_value - 1 AS n_missing",
    )


def check_month_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more months in which a client had no tickets closed."""
    months = read_table(spark, data_dir, "tickets").select(
        "client", month_start("date_cloture").alias("month_start")
    )
    gaps = sequences.check_sequential_values(
        months.distinct(), "month_start", datepart="month", by=["client"]
    )
    return gaps.selectExpr(
        "client",
        "month_start",
        "previous_value AS previous_month",
        "int(months_between(month_start, previous_value)) - 1 AS n_missing",
    )


def check_overlapping_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages that have an invalid time range or overlap the next outage on the same line."""
    start = "date_debut_ticket"
    end = "date_retablissement"
    outages = (
        read_table(spark, data_dir, "tickets")
        .where(col("id") != "")
        .select(TICKET_KEY, "id", start, end)
    )
    return sequences.check_exclusive_ranges(
        outages, start, end, by=["id"], tie_breakers=[TICKET_KEY]
    )


def check_suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard suite and return each check's status. Checks that do not pass are also logged."""
    table_names = ("tickets", "ticket_updates", "edit_decisions", "edit_queue")
    results = checkpoint(
        run_checks(
            {name: read_table(spark, data_dir, name) for name in table_names},
            STANDARD_SUITE,
        )
    )
    if not report_failures(results):
        logging.getLogger(__name__).error("The check suite failed")
    return results
