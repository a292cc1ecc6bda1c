"""Streaming ticket ingestion from the message topic and the drop folder."""

from collections.abc import Callable, Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, sha2, when

from ticketlake.functions.parsing import yes_no_flag
from ticketlake.functions.text import strip
from ticketlake.ingest import sheets
from ticketlake.ingest.cleaning import (
    cast_measures,
    conform_tickets,
    with_reject_reason,
)
from ticketlake.ingest.messages import quarantined_messages, screen_messages
from ticketlake.operators.execution import cached
from ticketlake.rules import DEFAULT_RULES, Rules
from ticketlake.schema import SHEET_HEADERS, TICKET_KEY
from ticketlake.session import run_in_parallel
from ticketlake.sources.database import DatabaseTable
from ticketlake.sources.files import list_folder, with_content
from ticketlake.sources.messages import MessageStream
from ticketlake.sources.stored import StoredTable
from ticketlake.sources.workbooks import read_workbooks
from ticketlake.streaming.batches import (
    LatestVersionTracker,
    run_micro_batches,
    run_polling_loop,
)

# Drop folder workbooks use a fixed template: three title rows, exact header names and a single closed state value.
TEMPLATE_HEADER_ROW = 3
TEMPLATE_CLOSED_STATE = "Clos"
FILE_ORDER = ("modified_at", "file_name")
RECEIVED_FILES_SCHEMA = "file_name string, modified_at timestamp_ntz, content binary"


def ingest_stream(
    source: MessageStream,
    tickets: StoredTable | DatabaseTable,
    quarantine: StoredTable,
    checkpoint_dir: str,
    as_of: datetime | None = None,
    trigger_interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Upsert closed tickets from a message stream, using ``as_of`` or the current time as the ingestion timestamp.

    For each ticket, the latest valid message by the source's ordering columns replaces the whole row,
    regardless of micro-batch boundaries or the order in which batches arrive.
    """
    messages, order_cols = source
    version_tracker = LatestVersionTracker(
        tickets.spark, f"{checkpoint_dir}/versions", [TICKET_KEY], order_cols
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(screen_messages(batch_df, order_cols, rules)) as validated_df:
            valid_df = validated_df.where("reason IS NULL").drop("ingestion_timestamp")
            rejected_df = quarantined_messages(validated_df, order_cols)
            write_tasks = [
                lambda: _upsert_latest_tickets(
                    valid_df, tickets, version_tracker, as_of, batch_id
                ),
                lambda: quarantine.append(rejected_df, batch_id),
            ]
            run_in_parallel(batch_df.sparkSession, write_tasks)

    run_micro_batches(
        messages.select(*order_cols, "payload"),
        process_batch,
        checkpoint_dir,
        trigger_interval,
    )


def ingest_workbooks(
    files_df: DataFrame,
    tickets: StoredTable,
    checkpoint_dir: str,
    as_of: datetime | None = None,
    trigger_interval: str | None = None,
) -> None:
    """Upsert closed tickets from the ``.xlsx`` files in a file stream.

    Keeps the latest row per ticket by modification time, file name and row number. The audit tables
    ``imported_files`` and ``rejected_rows`` record why each file or row was rejected. Imported row versions are
    tracked alongside the table, so restarting from a new checkpoint does not overwrite later corrections.
    """
    run_micro_batches(
        _filter_workbooks(files_df),
        make_workbook_batch_handler(tickets, FILE_ORDER, tickets.path, as_of),
        checkpoint_dir,
        trigger_interval,
    )


def import_folder(
    folder: str,
    tickets: StoredTable,
    checkpoint_dir: str,
    as_of: datetime | None = None,
    poll_interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Import new and overwritten workbooks from a drop folder, either once or every ``poll_interval``."""
    run_polling_loop(
        tickets.spark,
        lambda: import_pending_files(
            folder, tickets, checkpoint_dir, as_of, files_per_batch
        ),
        poll_interval,
    )


def import_pending_files(
    folder: str,
    tickets: StoredTable,
    checkpoint_dir: str,
    as_of: datetime | None = None,
    files_per_batch: int | None = None,
    passed_over: DataFrame | None = None,
) -> None:
    """Run one poll of ``import_folder``, skipping files that match ``passed_over`` on ``file_name`` and ``sha256``.

    Spark's file source processes each path only once and ignores empty files and names such as ``_b.xlsx``.
    To work around this, new or modified files are appended to a log table, which ``ingest_workbooks`` streams.
    """
    spark = tickets.spark
    received_log = StoredTable(
        spark, f"{checkpoint_dir}/received", schema=RECEIVED_FILES_SCHEMA
    )
    pending_df = _filter_workbooks(list_folder(spark, folder))
    for file_log in (received_log, tickets.companion("imported_files")):
        if file_log.exists():
            pending_df = pending_df.join(file_log.read(), list(FILE_ORDER), "left_anti")
    with cached(pending_df):
        if n_files := pending_df.count():
            n_partitions = (
                ceil(n_files / files_per_batch)
                if files_per_batch
                else spark.sparkContext.defaultParallelism
            )
            files_df = with_content(pending_df.repartition(n_partitions), folder)
            received_log.append(
                files_df
                if passed_over is None
                else _nullify_skipped_content(files_df, passed_over)
            )
    if received_log.exists():
        files_df = received_log.stream(1 if files_per_batch else None).where(
            "content IS NOT NULL"
        )
        ingest_workbooks(files_df, tickets, checkpoint_dir, as_of)


def make_workbook_batch_handler(
    tickets: StoredTable,
    order_cols: Sequence[str],
    metadata_dir: str,
    as_of: datetime | None,
) -> Callable[[DataFrame, str], None]:
    """Return a micro-batch handler for workbook files identified and ordered by ``order_cols``.

    The version tracking and audit tables are stored under ``metadata_dir``.
    """
    version_tracker = LatestVersionTracker(
        tickets.spark,
        f"{metadata_dir}/imported_rows",
        [TICKET_KEY],
        [*order_cols, "row_idx"],
    )
    quarantine = StoredTable(tickets.spark, f"{metadata_dir}/rejected_rows")
    import_log = StoredTable(tickets.spark, f"{metadata_dir}/imported_files")

    def process_batch(files_df: DataFrame, batch_id: str) -> None:
        with (
            cached(read_workbooks(files_df)) as raw_rows_df,
            cached(
                sheets.detect_header(
                    raw_rows_df, order_cols, fixed_row=TEMPLATE_HEADER_ROW
                )
            ) as headers_df,
        ):
            has_key = _header_contains(TICKET_KEY)
            closed_df = _filter_closed_tickets(
                sheets.rename_columns(
                    raw_rows_df, headers_df.where(has_key), order_cols, SHEET_HEADERS
                )
            )
            write_tasks = [
                lambda: _upsert_latest_tickets(
                    closed_df.where("reason IS NULL"),
                    tickets,
                    version_tracker,
                    as_of,
                    batch_id,
                ),
                lambda: quarantine.append(
                    closed_df.where("reason IS NOT NULL"), batch_id
                ),
            ]
            run_in_parallel(files_df.sparkSession, write_tasks)
            import_log.append(
                sheets.file_outcomes(raw_rows_df, headers_df, order_cols, has_key),
                batch_id,
            )

    return process_batch


def _filter_workbooks(files_df: DataFrame) -> DataFrame:
    return files_df.where(col("file_name").endswith(".xlsx"))


def _nullify_skipped_content(files_df: DataFrame, passed_over: DataFrame) -> DataFrame:
    should_import = ~sha2("content", 256).eqNullSafe(col("sha256"))
    joined_df = files_df.join(
        passed_over.select("file_name", "sha256"), "file_name", "left"
    )
    return joined_df.withColumn("content", when(should_import, col("content")))


def _upsert_latest_tickets(
    raw_df: DataFrame,
    tickets: StoredTable | DatabaseTable,
    version_tracker: LatestVersionTracker,
    as_of: datetime | None,
    batch_id: str,
) -> None:
    latest_df = version_tracker.winners(raw_df)
    tickets.upsert(conform_tickets(cast_measures(latest_df), as_of), batch_id)
    version_tracker.record(latest_df, batch_id)


def _header_contains(column_name: str) -> Column:
    (header,) = [
        header for header, column in SHEET_HEADERS.items() if column == column_name
    ]
    return array_contains("header", header).eqNullSafe(True)


def _filter_closed_tickets(df: DataFrame) -> DataFrame:
    """Filter to closed tickets, parse the SLA flag and add a reject reason.

    All rows in a sheet without a state column are treated as closed. An empty SLA cell defaults to "no".
    """
    closed_df = df.where(
        ~_header_contains("etat") | (strip("etat") == TEMPLATE_CLOSED_STATE)
    )
    sla_met = when(
        _header_contains("gtr_respectee"), yes_no_flag("gtr_respectee", default=0)
    )
    return with_reject_reason(
        closed_df.withColumn("gtr_respectee", sla_met).drop("header")
    )
