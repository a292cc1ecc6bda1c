"""Periodic refresh pipeline, from email ingestion to warehouse validation."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ticketlake.ingest.archive import archive_table
from ticketlake.quality.suite import report_failures
from ticketlake.rules import DEFAULT_RULES, Rules
from ticketlake.sources.lookups import refresh_lookups
from ticketlake.sources.messages import message_folder, message_stream
from ticketlake.sources.stored import StoredTable
from ticketlake.streaming.mailbox import publish_mailed_sheets
from ticketlake.streaming.tickets import ingest_stream
from ticketlake.warehouse.build import FACT_TABLE, build_warehouse, get_warehouse_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The rebuilt fact table, the data quality check results, and whether all checks passed."""

    fact: DataFrame
    checks: DataFrame
    checks_passed: bool


def run_refresh(
    emails: DataFrame,
    tickets: StoredTable,
    csv_dir: str,
    lake_dir: str,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> RefreshResult:
    """Ingest new emails, reload the lookup tables, then rebuild and validate the warehouse.

    ``lake_dir`` holds the archive, messages, lookups, warehouse and checkpoints. A failed stage raises
    and aborts the run. The next run resumes from the checkpoints, so no email is processed twice.
    Failed data quality checks do not raise: they are logged and stored with the warehouse.
    """
    spark = tickets.spark
    with _log_stage("mailbox"):
        archive = archive_table(spark, f"{lake_dir}/archive")
        topic = message_folder(spark, f"{lake_dir}/messages")
        publish_mailed_sheets(emails, archive, topic, f"{lake_dir}/checkpoints/mailbox")
    with _log_stage("tickets"):
        source = message_stream(spark, topic.path, message_format="mailed")
        quarantine = tickets.companion("rejected_mailed_rows")
        ingest_stream(
            source,
            tickets,
            quarantine,
            f"{lake_dir}/checkpoints/tickets",
            as_of,
            rules=rules,
        )
    with _log_stage("lookups"):
        refresh_lookups(spark, csv_dir, f"{lake_dir}/lookups")
    with _log_stage("warehouse"):
        # Compact first so the five models that read the tickets do not each repeat the merge-on-read.
        if tickets.has_changes():
            tickets.compact()
        checks = build_warehouse(tickets.read(), f"{lake_dir}/warehouse")
    return RefreshResult(
        get_warehouse_table(spark, f"{lake_dir}/warehouse", FACT_TABLE).read(),
        checks,
        report_failures(checks),
    )


@contextmanager
def _log_stage(name: str) -> Iterator[None]:
    log.info("Refresh stage %s started", name)
    try:
        yield
    except Exception as error:
        error.add_note(f"The refresh stopped at its {name} stage")
        raise
    log.info("Refresh stage %s finished", name)
