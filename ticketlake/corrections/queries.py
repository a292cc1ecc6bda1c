"""Named correction queries over the tables in a data folder. Writes go to the shared folder, not the source tables."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.corrections import changes, workflow
from ticketlake.corrections.impact import sla_impact
from ticketlake.corrections.overwrites import audit_overwrites
from ticketlake.rules import STANDARD_SCOPE
from ticketlake.sources.tables import (
    read_table,
    create_working_queue,
    create_working_tickets,
)


def edit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field changed by a queued edit, with its old and new values."""
    return changes.edit_changes(read_table(spark, data_dir, "edit_queue"))


def pending_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes awaiting approval."""
    return changes.pending_changes(read_table(spark, data_dir, "edit_queue"))


def edit_notice_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digest for approvers, with the pending edit count and each edit's changes."""
    return changes.edit_digest(read_table(spark, data_dir, "edit_queue"))


def pending_edit_sla_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each client's SLA breach count if all pending edits were approved."""
    return sla_impact(
        read_table(spark, data_dir, "edit_queue"),
        read_table(spark, data_dir, "tickets"),
        STANDARD_SCOPE,
    )


def correction_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which approved corrections the update feed would keep, revert or replace."""
    return audit_overwrites(
        read_table(spark, data_dir, "edit_queue"),
        read_table(spark, data_dir, "ticket_updates"),
    )


def admin_corrected_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket table after applying the administrators' newly submitted edits."""
    tickets = create_working_tickets(spark, data_dir)
    workflow.apply_admin_edits(read_table(spark, data_dir, "edit_requests"), tickets)
    return tickets.read()


def edit_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply or queue each newly submitted edit and return its outcome."""
    requests = read_table(spark, data_dir, "edit_requests")
    return workflow.submit_edits(
        requests,
        create_working_tickets(spark, data_dir),
        create_working_queue(spark, data_dir),
    )


def edit_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each approval or rejection and return its outcome."""
    decisions = read_table(spark, data_dir, "edit_decisions")
    return workflow.review_edits(
        decisions,
        create_working_tickets(spark, data_dir),
        create_working_queue(spark, data_dir),
    )
