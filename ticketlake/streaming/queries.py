"""Entry points that run each streaming job over all input in a data directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from ticketlake.rules import STANDARD_RUN_TIME
from ticketlake.session import new_work_folder
from ticketlake.sources.tables import (
    read_table,
    stream_table,
    table_path,
    create_working_tickets,
)
from ticketlake.streaming import mailbox, monitoring
from ticketlake.streaming.decisions import follow_decisions
from ticketlake.streaming.tickets import ingest_stream


def mail_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync workbook attachments to the drop folder and return its file index."""
    work_dir = new_work_folder(spark, "drop")
    index_df = mailbox.sync_drop_folder(
        stream_table(spark, data_dir, "mails"),
        f"{work_dir}/files",
        f"{work_dir}/checkpoint",
    )
    return index_df.drop("stored_name")


def mailed_workbook_auto_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket table after importing workbook attachments through the drop folder."""
    mails_df = stream_table(spark, data_dir, "mails")
    tickets_table = create_working_tickets(spark, data_dir)
    folder = new_work_folder(spark, "drop")
    checkpoint = new_work_folder(spark, "checkpoint")
    mailbox.import_mailed_workbooks(
        mails_df, folder, tickets_table, checkpoint, STANDARD_RUN_TIME, every=None
    )
    return tickets_table.read()


def live_sla_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ticket and breach counts after processing the entire update feed."""
    updates_df = stream_table(spark, data_dir, "ticket_updates")
    tickets_df = read_table(spark, data_dir, "tickets")
    counts_table = monitoring.sla_count_table(
        spark, new_work_folder(spark, "sla-counts")
    )
    monitoring.maintain_sla_counts(
        updates_df, tickets_df, counts_table, new_work_folder(spark, "checkpoint")
    )
    return counts_table.read()


def breach_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breach alerts raised and cleared by the update feed."""
    updates_df = stream_table(spark, data_dir, "ticket_updates")
    tickets_df = read_table(spark, data_dir, "tickets")
    alerts_table = monitoring.alert_table(spark, new_work_folder(spark, "alerts"))
    monitoring.emit_breach_alerts(
        updates_df, tickets_df, alerts_table, new_work_folder(spark, "checkpoint")
    )
    return alerts_table.read()


def approved_edit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket table after applying all decisions on the edit queue."""
    queue_df = read_table(spark, data_dir, "edit_queue")
    originals_df = read_table(spark, data_dir, "tickets")
    decisions_df = stream_table(spark, data_dir, "edit_decisions")
    corrected_table = create_working_tickets(spark, data_dir)
    follow_decisions(
        decisions_df,
        queue_df,
        originals_df,
        corrected_table,
        new_work_folder(spark, "checkpoint"),
    )
    return corrected_table.read()


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of messages, malformed payloads, resends and source files for the message topic."""
    health_table = monitoring.feed_health_table(
        spark, new_work_folder(spark, "feed-health")
    )
    messages_df = stream_table(spark, data_dir, "ticket_messages")
    monitoring.monitor_feed_health(
        messages_df, health_table, new_work_folder(spark, "checkpoint")
    )
    return health_table.read()
