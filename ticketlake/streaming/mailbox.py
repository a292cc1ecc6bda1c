"""Streaming jobs that consume raw emails."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ticketlake.ingest import sheets
from ticketlake.ingest.archive import archive_mails, with_fingerprint
from ticketlake.operators.execution import cached
from ticketlake.operators.joins import semi_join
from ticketlake.operators.merge import latest_per_key
from ticketlake.session import run_in_parallel
from ticketlake.sources.files import prepare_folder, write_files
from ticketlake.sources.mail import attachments_in, mail_parts, unreadable_mails_in
from ticketlake.sources.messages import MessageSink
from ticketlake.sources.stored import StoredTable
from ticketlake.sources.workbooks import read_workbooks
from ticketlake.streaming.batches import (
    run_micro_batches,
    run_polling_loop,
    open_state_table,
)
from ticketlake.streaming.tickets import (
    import_pending_files,
    make_workbook_batch_handler,
)

POLL_INTERVAL = "10 seconds"
ATTACHMENT_ORDER = ("mail_id", "attachment_no")
ATTACHMENT_KEYS = (*ATTACHMENT_ORDER, "archive_key")
FOLDER_INDEX_SCHEMA = (
    "file_name string, mail_id bigint, attachment_no int, n_bytes bigint, sha256 string, n_versions bigint, "
    "stored_name string"
)


def publish_mailed_sheets(
    mails_df: DataFrame,
    archive_table: StoredTable,
    sink: MessageSink,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Archive each spreadsheet attachment and publish one JSON message per ticket row.

    Messages are built from the archived bytes, so every message references an archived file. Files that
    produce no messages are logged in the archive's ``skipped_files`` table, and emails with a malformed part
    are quarantined in its ``unreadable_mails`` table.
    """
    skipped_table = archive_table.companion("skipped_files")

    def publish_batch(batch_df: DataFrame, label: str) -> None:
        archive_mails(batch_df, archive_table, label)
        files_df = archive_table.read_batch(label).select(
            *ATTACHMENT_KEYS, "source_file", "received_at", "content"
        )
        with (
            cached(read_workbooks(files_df)) as sheet_rows_df,
            cached(
                sheets.locate_key(
                    sheets.dedupe_headers(
                        sheets.detect_header(sheet_rows_df, ATTACHMENT_KEYS)
                    )
                )
            ) as headers_df,
        ):
            messages_df = sheets.row_messages(
                sheet_rows_df, headers_df, ATTACHMENT_KEYS
            )
            outcomes_df = sheets.file_outcomes(
                sheet_rows_df,
                headers_df,
                ATTACHMENT_KEYS,
                has_key=col("key_index") >= 0,
            )
            skipped_df = outcomes_df.where("reason IS NOT NULL")
            write_tasks = [
                lambda: sink.append(messages_df, label),
                lambda: skipped_table.append(skipped_df, label),
            ]
            run_in_parallel(batch_df.sparkSession, write_tasks)

    run_micro_batches(mails_df, publish_batch, checkpoint, every)


def sync_drop_folder(
    mails_df: DataFrame, folder: str, checkpoint: str, every: str | None = None
) -> DataFrame:
    """Sync the latest ``.xlsx`` attachment for each file name to ``folder`` and return the folder's index.

    The index records each file's source email, the number of versions received, and its ``stored_name``,
    which differs from the original name only if the file system does not support that name. Emails with a
    malformed part are quarantined in the checkpoint's ``unreadable_mails`` table.
    """
    drop_folder = _DropFolder(
        mails_df.sparkSession, folder, checkpoint, f"{checkpoint}/unreadable_mails"
    )

    def sync_batch(batch_df: DataFrame, label: str) -> None:
        with cached(_extract_workbook_attachments(batch_df)) as parts_df:
            drop_folder.deliver(parts_df, label)

    run_micro_batches(mails_df, sync_batch, checkpoint, every)
    return drop_folder.index.read().drop("attachment_no")


def import_mailed_workbooks(
    mails_df: DataFrame,
    folder: str,
    tickets_table: StoredTable,
    checkpoint: str,
    as_of: datetime | None = None,
    every: str | None = POLL_INTERVAL,
) -> None:
    """Run the legacy pipeline, from the mailbox through the drop folder to the ticket table, as a single job.

    Each poll syncs the folder and imports every email's version of a file, including versions overwritten
    within the same batch. The latest row by email, attachment and row number wins. It then imports any files
    that were added to the folder or modified externally. Unreadable emails, skipped files and rejected rows are
    logged under the table's ``mailed`` directory. If ``every`` is None, the job stops after one poll.
    """
    audit_path = f"{tickets_table.path}/mailed"
    drop_folder = _DropFolder(
        tickets_table.spark, folder, checkpoint, f"{audit_path}/unreadable_mails"
    )
    import_batch = make_workbook_batch_handler(
        tickets_table, (*ATTACHMENT_ORDER, "file_name"), audit_path, as_of
    )

    def sync_and_import_batch(batch_df: DataFrame, label: str) -> None:
        with cached(_extract_workbook_attachments(batch_df)) as parts_df:
            versions_df = latest_per_key(
                attachments_in(parts_df), ["mail_id", "file_name"], ["attachment_no"]
            )
            run_in_parallel(
                batch_df.sparkSession,
                [
                    lambda: drop_folder.deliver(parts_df, label),
                    lambda: import_batch(versions_df, label),
                ],
            )

    def poll() -> None:
        run_micro_batches(mails_df, sync_and_import_batch, checkpoint)
        import_pending_files(
            folder,
            tickets_table,
            f"{checkpoint}/folder",
            as_of,
            passed_over=drop_folder.index.read(),
        )

    run_polling_loop(tickets_table.spark, poll, every)


class _DropFolder:
    """A folder holding the latest workbook attachment for each file name, tracked by an index table."""

    def __init__(
        self, spark: SparkSession, folder: str, checkpoint: str, quarantine_path: str
    ):
        self.folder = prepare_folder(spark, folder)
        self.unreadable = StoredTable(spark, quarantine_path)
        self.index = open_state_table(
            spark, f"{checkpoint}/index", ["file_name"], FOLDER_INDEX_SCHEMA
        )

    def deliver(self, parts_df: DataFrame, label: str) -> None:
        """Write the attachments that are newer than the folder's current files and update the index."""
        self.unreadable.append(unreadable_mails_in(parts_df), label)
        latest_df = latest_per_key(
            attachments_in(parts_df),
            ["file_name"],
            ATTACHMENT_ORDER,
            count_as="n_versions",
        )
        with cached(with_fingerprint(latest_df)) as latest_df:
            existing_df = semi_join(self.index.read(), latest_df, ["file_name"]).select(
                "file_name", struct("*").alias("known")
            )
            joined_df = latest_df.join(existing_df, "file_name", "left")
            existing_order = struct(*[f"known.{name}" for name in ATTACHMENT_ORDER])
            is_newer = col("known").isNull() | (
                struct(*ATTACHMENT_ORDER) > existing_order
            )
            written_df = write_files(joined_df.where(is_newer), self.folder)
            index_cols = {
                name: when(is_newer, col(name)).otherwise(col(f"known.{name}"))
                for name in (*ATTACHMENT_ORDER, "n_bytes", "sha256", "stored_name")
            }
            index_cols["n_versions"] = col("n_versions") + coalesce(
                "known.n_versions", lit(0)
            )
            self.index.upsert(
                joined_df.join(written_df, "file_name", "left").withColumns(index_cols),
                label,
            )


def _extract_workbook_attachments(mails_df: DataFrame) -> DataFrame:
    parts_df = mail_parts(
        mails_df.select("mail_id", "content"), [".xlsx"], any_case=False
    )
    return parts_df.withColumnRenamed("source_file", "file_name")
