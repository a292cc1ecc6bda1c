"""Command-line entry point for running ticketlake jobs from a shell or a scheduler.

The exit status is 0 on success, 1 if the job failed, 2 for invalid arguments and 3 if data quality checks failed.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ticketlake.corrections import workflow
from ticketlake.ingest import batches, history
from ticketlake.ingest.archive import archive_table
from ticketlake.plans.named import get_named_queries
from ticketlake.plans.refresh import run_refresh
from ticketlake.quality.suite import Check, report_failures, run_checks
from ticketlake.reports import charts, decks, exports
from ticketlake.reports.pack import REPORT_NAMES, write_report_pack
from ticketlake.reports.selection import DATABASE_PARTITION_COLUMN, scan_database
from ticketlake.rules import DEFAULT_RULES, Rules, Scope
from ticketlake.schema import TABLE_SCHEMAS, TICKET_KEY
from ticketlake.session import build_session
from ticketlake.sources import lookups, messages
from ticketlake.sources.database import DatabaseTable
from ticketlake.sources.mail import stream_mail_folder
from ticketlake.sources.stored import StoredTable, open_queue_table, ticket_table
from ticketlake.sources.tables import stream_files
from ticketlake.streaming import decisions, mailbox, monitoring
from ticketlake.streaming.tickets import import_folder, ingest_stream
from ticketlake.warehouse import build

EXIT_CHECKS_FAILED = 3

# A job returns False if it completed but its data quality checks failed.
Job = Callable[[SparkSession, argparse.Namespace], bool | None]

TICKETS_HELP = "tickets: Parquet data, a stored table, or jdbc:<url>#<table>"
STORED_TICKETS_HELP = "folder of the stored ticket table"
TICKET_TARGET_HELP = f"{STORED_TICKETS_HELP}, or jdbc:<url>#<table>"
SNAPSHOT_HELP = "Parquet snapshot of the tickets that the stream starts from"
CHECKPOINT_HELP = "folder in which the stream keeps its progress"
MAILS_HELP = "Parquet files of mail_id, received_at and content"
UPDATES_HELP = "Parquet files of typed ticket versions with their arrival"

OPTIONS = {
    "every": {
        "help": "keep running at this interval, such as '10 seconds', instead of stopping when caught up"
    },
    "files_per_batch": {
        "type": int,
        "help": "take a backlog in batches of this many source files",
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "the load time to stamp on rows (default: now)",
    },
    "years": {"type": int, "nargs": "+", "default": (), "help": "stored closing years"},
    "clients": {
        "nargs": "+",
        "default": (),
        "help": "exact client names (default: all)",
    },
    "periods": {
        "nargs": "+",
        "default": (),
        "help": "quarters T1 to T4 or half-years S1, S2 (default: all)",
    },
    "reports": {
        "nargs": "+",
        "default": REPORT_NAMES,
        "choices": REPORT_NAMES,
        "metavar": "REPORT",
    },
    "format": {
        "default": "parquet",
        "choices": messages.MESSAGE_FORMATS,
        "help": "format of the source",
    },
    "mode": {
        "default": "upsert",
        "choices": ("upsert", "replace"),
        "help": "keep or reset the other columns",
    },
    "unique_keys": {
        "action": "store_true",
        "help": "keep one row per key in every dimension",
    },
    "column_types": {
        "type": json.loads,
        "default": {},
        "help": 'type overrides, such as {"code": "string"}',
    },
    "login": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as user and password",
    },
    "rules": {
        "type": Rules.from_file,
        "default": DEFAULT_RULES,
        "help": "JSON file of business rules to override",
    },
    "charts": {
        "action": "store_true",
        "help": "also store each client's charts, plain and year on year",
    },
    "requests": {"help": "Parquet log of report requests, in place of one selection"},
    "once": {"action": "store_true", "help": "stop after one round"},
    "quarantine": {
        "help": "folder of the table of rejected rows (default: inside the stored ticket table)"
    },
    "raw_mails": {
        "action": "store_true",
        "help": "the source is a folder of raw mails named like 42.eml",
    },
    "cluster_by": {"nargs": "+", "default": (), "help": "columns that reads filter on"},
    "save_to": {
        "help": "new folder to write the result to as Parquet (default: print its first rows)"
    },
}
STREAM_OPTIONS = ("every", "files_per_batch")
SELECTION_OPTIONS = ("years", "clients", "periods", "login")

PARSER = argparse.ArgumentParser(prog="ticketlake", description=__doc__)
_COMMANDS = PARSER.add_subparsers(required=True, metavar="JOB")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job in the active Spark session, or a new one, and return the exit status."""
    args = PARSER.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticketlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    return EXIT_CHECKS_FAILED if args.job(spark, args) is False else 0


def command(*options: str, **required: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand. ``options`` are ``OPTIONS`` keys; ``required`` maps arguments to help text."""

    def register(job: Job) -> Job:
        parser = _COMMANDS.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        for name, help_text in required.items():
            parser.add_argument(f"--{name}", required=True, help=help_text)
        for name in options:
            parser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
        parser.set_defaults(job=job)
        return job

    return register


@command(table="new folder for the table", source="existing Parquet data")
def start_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a stored table from existing data, without copying it."""
    StoredTable(spark, args.table).start_from(args.source)


@command("cluster_by", table="folder of a stored table")
def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a stored table into one version and print the superseded subfolders that can be expired."""
    table = StoredTable(spark, args.table)
    table.compact(args.cluster_by)
    print(*table.superseded(), sep="\n")


@command(
    *STREAM_OPTIONS,
    "raw_mails",
    source=MAILS_HELP,
    archive="folder of the archive",
    output="message folder, or kafka://host:port/topic",
    checkpoint=CHECKPOINT_HELP,
)
def mail_to_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive emailed spreadsheets and publish their rows as messages."""
    archive = archive_table(spark, args.archive)
    sink = messages.message_sink(spark, args.output)
    mailbox.publish_mailed_sheets(
        _read_mail_stream(spark, args), archive, sink, args.checkpoint, args.every
    )


@command(
    *STREAM_OPTIONS,
    "raw_mails",
    source=MAILS_HELP,
    folder="the drop folder",
    checkpoint=CHECKPOINT_HELP,
)
def mail_to_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the latest emailed workbook for each file name to the drop folder."""
    mailbox.sync_drop_folder(
        _read_mail_stream(spark, args), args.folder, args.checkpoint, args.every
    )


@command(
    *STREAM_OPTIONS,
    "run_time",
    "format",
    "login",
    "quarantine",
    "rules",
    source="message files, or kafka://host:port/topic",
    table=TICKET_TARGET_HELP,
    checkpoint=CHECKPOINT_HELP,
)
def ingest_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert closed tickets from the message topic."""
    source = messages.message_stream(
        spark, args.source, args.format, args.files_per_batch
    )
    quarantine = StoredTable(spark, _quarantine_path(args, "rejected_messages"))
    ingest_stream(
        source,
        _open_target_table(spark, args),
        quarantine,
        args.checkpoint,
        args.run_time,
        args.every,
        args.rules,
    )


@command(
    *STREAM_OPTIONS,
    "run_time",
    folder="the drop folder",
    table=STORED_TICKETS_HELP,
    checkpoint=CHECKPOINT_HELP,
)
def import_workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import closed tickets from the workbooks in the drop folder, replacing matching rows."""
    tickets = ticket_table(spark, args.table)
    import_folder(
        args.folder,
        tickets,
        args.checkpoint,
        args.run_time,
        args.every,
        args.files_per_batch,
    )


@command(
    *STREAM_OPTIONS,
    "once",
    "raw_mails",
    "run_time",
    source=MAILS_HELP,
    folder="the drop folder",
    table=STORED_TICKETS_HELP,
    checkpoint=CHECKPOINT_HELP,
)
def import_mailed_workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync emailed workbooks to the drop folder and import them, by default every ten seconds."""
    mails = _read_mail_stream(spark, args)
    tickets = ticket_table(spark, args.table)
    interval = None if args.once else args.every or mailbox.POLL_INTERVAL
    mailbox.import_mailed_workbooks(
        mails, args.folder, tickets, args.checkpoint, args.run_time, interval
    )


@command(
    "rules",
    source=UPDATES_HELP,
    snapshot="Parquet tickets that a new history starts from",
    output="its folder",
)
def keep_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a batch of ticket versions to the change history."""
    history_table = history.history_table(spark, args.output)
    history.initialize_history(spark.read.parquet(args.snapshot), history_table)
    history.update_history(spark.read.parquet(args.source), history_table, args.rules)


@command("login", "quarantine", "rules", source=UPDATES_HELP, table=TICKET_TARGET_HELP)
def load_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Atomically upsert a batch of closed ticket versions."""
    quarantine = StoredTable(
        spark, _quarantine_path(args, "rejected_updates"), ["arrival"]
    )
    batches.load_closed_tickets(
        spark.read.parquet(args.source),
        _open_target_table(spark, args),
        quarantine,
        args.rules,
    )


@command(
    "mode",
    "run_time",
    source=f"{UPDATES_HELP}, with any of the columns",
    table=STORED_TICKETS_HELP,
)
def merge_columns(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch that contains a subset of the ticket columns."""
    merge = batches.upsert_tickets if args.mode == "upsert" else batches.replace_tickets
    merge(
        spark.read.parquet(args.source), ticket_table(spark, args.table), args.run_time
    )


@command(
    "years",
    "clients",
    "login",
    table="jdbc:<url>#<table>",
    output="new folder for the Parquet copy",
)
def extract_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the report columns for the selected clients and years from the operational database."""
    scan_database(
        _open_database_table(spark, args.table, args.login),
        Scope(args.years, args.clients),
    ).write.parquet(args.output)


@command(
    *SELECTION_OPTIONS,
    "reports",
    "rules",
    "charts",
    source=TICKETS_HELP,
    output="folder for the result tables",
)
def report_pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate the service reports for a selection."""
    pack = write_report_pack(
        _read_location(spark, args.source, args.login),
        _build_scope(args),
        args.output,
        args.reports,
        args.rules,
    )
    if args.charts:
        for name, build_charts in (
            ("charts", charts.dashboard_charts),
            ("year_on_year_charts", charts.year_on_year_charts),
        ):
            StoredTable(spark, f"{args.output}/{name}").replace(
                build_charts(pack, _build_scope(args), args.rules)
            )


@command(
    *SELECTION_OPTIONS,
    "requests",
    "rules",
    source=TICKETS_HELP,
    output="folder for the result tables",
)
def review_decks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate the service-review deck data for a request log or a single selection."""
    if not (args.requests or args.years):
        PARSER.error("give --requests or --years")
    tickets = _read_location(spark, args.source, args.login)
    if args.requests:
        requests = spark.read.parquet(args.requests).where("screen = 'report'")
    else:
        requests = decks.build_deck_requests(_build_scope(args), tickets)
    decks.write_decks(requests, tickets, args.output, args.rules)


@command(*SELECTION_OPTIONS, source=TICKETS_HELP, output="new folder for the workbooks")
def export_workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a selection as workbooks, separately for each client."""
    exports.export_client_workbooks(
        _read_location(spark, args.source, args.login), _build_scope(args), args.output
    ).show(truncate=False)


@command(*SELECTION_OPTIONS, source=TICKETS_HELP, output="new folder for the records")
def export_records(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a selection as JSON records."""
    exports.export_ticket_records(
        _read_location(spark, args.source, args.login), _build_scope(args), args.output
    )


@command(
    source="Parquet files of edit requests",
    table=STORED_TICKETS_HELP,
    queue="folder of the stored edit queue",
)
def submit_edits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply administrators' edits and queue the others."""
    tickets = ticket_table(spark, args.table)
    queue = open_queue_table(spark, args.queue)
    workflow.submit_edits(spark.read.parquet(args.source), tickets, queue).groupBy(
        "outcome"
    ).count().show()


@command(
    source="Parquet files of decisions",
    table=STORED_TICKETS_HELP,
    queue="folder of the stored edit queue",
)
def review_edits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process approvals and rejections of queued edits."""
    tickets = ticket_table(spark, args.table)
    queue = open_queue_table(spark, args.queue)
    workflow.review_edits(spark.read.parquet(args.source), tickets, queue).groupBy(
        "outcome"
    ).count().show()


@command(
    *STREAM_OPTIONS,
    source="Parquet files of decisions",
    queue="Parquet snapshot of the edit queue",
    snapshot=SNAPSHOT_HELP,
    output="folder of the corrected ticket table",
    checkpoint=CHECKPOINT_HELP,
)
def follow_decisions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a stream of review decisions to a ticket table."""
    corrected_table = ticket_table(spark, args.output)
    if not corrected_table.exists():
        corrected_table.start_from(args.snapshot)
    snapshots = spark.read.parquet(args.queue), spark.read.parquet(args.snapshot)
    stream = _stream(spark, args, "edit_decisions")
    decisions.follow_decisions(
        stream, *snapshots, corrected_table, args.checkpoint, args.every
    )


@command(
    *STREAM_OPTIONS,
    "rules",
    source=UPDATES_HELP,
    snapshot=SNAPSHOT_HELP,
    output="folder of the counts",
    checkpoint=CHECKPOINT_HELP,
)
def sla_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update monthly ticket and SLA breach counts."""
    updates = _stream(spark, args, "ticket_updates")
    counts = monitoring.sla_count_table(spark, args.output)
    snapshot = spark.read.parquet(args.snapshot)
    monitoring.maintain_sla_counts(
        updates, snapshot, counts, args.checkpoint, args.every, args.rules
    )


@command(
    *STREAM_OPTIONS,
    "rules",
    source=UPDATES_HELP,
    snapshot=SNAPSHOT_HELP,
    output="folder of the alerts",
    checkpoint=CHECKPOINT_HELP,
)
def breach_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Raise and clear breach alerts."""
    updates = _stream(spark, args, "ticket_updates")
    alerts = monitoring.alert_table(spark, args.output)
    snapshot = spark.read.parquet(args.snapshot)
    monitoring.emit_breach_alerts(
        updates, snapshot, alerts, args.checkpoint, args.every, args.rules
    )


@command(
    *STREAM_OPTIONS,
    source="Parquet message files, or kafka://host:port/topic",
    output="folder of the hourly figures",
    checkpoint=CHECKPOINT_HELP,
)
def feed_health(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute hourly health metrics for the message topic."""
    source = messages.message_stream(
        spark, args.source, files_per_batch=args.files_per_batch
    )
    health_table = monitoring.feed_health_table(spark, args.output)
    monitoring.monitor_feed_health(
        source.messages, health_table, args.checkpoint, args.every
    )


@command(
    "column_types", source="folder of CSV files", output="folder for the lookup tables"
)
def refresh_lookups(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the lookup tables."""
    tables = lookups.refresh_lookups(
        spark,
        args.source,
        args.output,
        lookups.DEFAULT_TYPE_OVERRIDES | args.column_types,
    )
    lookups.profile_lookups(spark, tables).show(truncate=False)


@command(
    "unique_keys", "login", source=TICKETS_HELP, warehouse="folder of the warehouse"
)
def build_warehouse(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild and validate the star schema."""
    return report_failures(
        build.build_warehouse(
            _read_location(spark, args.source, args.login),
            args.warehouse,
            args.unique_keys,
        )
    )


@command("rules", source=UPDATES_HELP, warehouse="folder of the warehouse")
def refresh_fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally merge ticket versions into the fact table."""
    fact_table = build.get_warehouse_table(spark, args.warehouse, build.FACT_TABLE)
    build.refresh_fact(spark.read.parquet(args.source), fact_table, args.rules).groupBy(
        "change"
    ).count().show()


@command(
    "run_time",
    "files_per_batch",
    "raw_mails",
    "rules",
    source=MAILS_HELP,
    table=STORED_TICKETS_HELP,
    lookups="folder of CSV files",
    lake="folder for the archive, messages, lookup tables, warehouse and checkpoints",
)
def refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the full pipeline, from mail ingestion to warehouse validation."""
    mails = _read_mail_stream(spark, args)
    tickets = ticket_table(spark, args.table)
    return run_refresh(
        mails, tickets, args.lookups, args.lake, args.run_time, args.rules
    ).checks_passed


@command(
    "login",
    suite='JSON file: {"tables": {name: path}, "checks": [the fields of a Check]}',
)
def check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a suite of data quality checks defined in a JSON file."""
    suite = json.loads(Path(args.suite).read_text(encoding="utf-8"))
    tables = {
        name: _read_location(spark, path, args.login)
        for name, path in suite["tables"].items()
    }
    return report_failures(
        run_checks(tables, [Check(**fields) for fields in suite["checks"]])
    )


@command(
    "save_to",
    name="a named query",
    data="folder that holds each table as <table>.parquet",
)
def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the named queries."""
    queries = get_named_queries()
    if args.name not in queries:
        PARSER.error(f"choose --name from {', '.join(queries)}")
    result = queries[args.name](spark, args.data)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show()


def _build_scope(args: argparse.Namespace) -> Scope:
    return Scope(args.years, args.clients, args.periods)


def _stream(
    spark: SparkSession, args: argparse.Namespace, table_name: str
) -> DataFrame:
    return stream_files(
        spark,
        args.source,
        TABLE_SCHEMAS[table_name],
        files_per_batch=args.files_per_batch,
    )


def _read_mail_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.raw_mails:
        return stream_mail_folder(spark, args.source, args.files_per_batch)
    return _stream(spark, args, "mails")


def _quarantine_path(args: argparse.Namespace, name: str) -> str:
    if not args.quarantine and args.table.startswith("jdbc:"):
        PARSER.error("a database table needs a --quarantine folder")
    return args.quarantine or f"{args.table}/{name}"


def _read_location(
    spark: SparkSession, location: str, credentials_path: Path | None
) -> DataFrame:
    if location.startswith("jdbc:"):
        table = _open_database_table(spark, location, credentials_path)
        return table.read(
            DATABASE_PARTITION_COLUMN
            if DATABASE_PARTITION_COLUMN in table.read().columns
            else None
        )
    stored_table = StoredTable(spark, location)
    return (
        stored_table.read() if stored_table.exists() else spark.read.parquet(location)
    )


def _open_database_table(
    spark: SparkSession, location: str, credentials_path: Path | None
) -> DatabaseTable:
    url, _, table_name = location.rpartition("#")
    if not url:
        PARSER.error("give a database table as jdbc:<url>#<table>")
    properties = (
        json.loads(credentials_path.read_text(encoding="utf-8"))
        if credentials_path
        else {}
    )
    return DatabaseTable(spark, url, table_name, [TICKET_KEY], properties)


def _open_target_table(
    spark: SparkSession, args: argparse.Namespace
) -> StoredTable | DatabaseTable:
    if args.table.startswith("jdbc:"):
        return _open_database_table(spark, args.table, args.login)
    return ticket_table(spark, args.table)
