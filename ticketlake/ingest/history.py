"""Retain the ticket versions that upserts overwrite (SCD Type 2), so that past reports can be audited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, expr, lit, struct
from pyspark.sql.types import StructType

from ticketlake.ingest.cleaning import get_valid_versions
from ticketlake.operators.joins import join_summary, semi_join
from ticketlake.operators.ordering import with_row_number, with_previous
from ticketlake.rules import DEFAULT_RULES, Rules
from ticketlake.schema import TICKET_COLUMNS, TICKET_KEY, TICKET_SCHEMA
from ticketlake.sources.stored import WRITES_PER_FOLD, StoredTable

# Exclude lineage columns from change detection, since they describe the load rather than the ticket.
COMPARED_COLUMNS = [
    name
    for name in TICKET_COLUMNS
    if name not in ("source_file", "ingestion_timestamp")
]

_VERSION_FIELDS = "version_no int, from_arrival bigint, to_arrival bigint, changed_columns array<string>"


def history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the history table: one row per ticket version, with its arrival validity range and changed columns."""
    schema = StructType([*TICKET_SCHEMA, *StructType.fromDDL(_VERSION_FIELDS)])
    return StoredTable(
        spark, path, [TICKET_KEY, "version_no"], schema, compact_after=WRITES_PER_FOLD
    )


def initialize_history(tickets: DataFrame, history: StoredTable) -> None:
    """Seed a new history table with the stored tickets as version 1. An existing history is left unchanged."""
    null_arrival = lit(None).cast("bigint")
    empty_array = array().cast("array<string>")
    initial_values = {
        "from_arrival": null_arrival,
        "to_arrival": null_arrival,
        "changed_columns": empty_array,
    }
    history.seed(tickets.withColumns({"version_no": lit(1), **initial_values}), tickets)


def update_history(
    updates: DataFrame, history: StoredTable, rules: Rules = DEFAULT_RULES
) -> None:
    """Add valid updates that arrived after their ticket's current version and differ from the previous version.

    Only new and newly expired versions are written. Reprocessing the same updates is idempotent.
    """
    incoming = get_valid_versions(updates, rules).withColumnRenamed(
        "arrival", "from_arrival"
    )
    current = semi_join(
        history.read().where("to_arrival IS NULL"), incoming, [TICKET_KEY]
    ).drop("to_arrival")
    new_updates = join_summary(
        incoming, current.selectExpr(TICKET_KEY, "from_arrival AS since"), [TICKET_KEY]
    )
    new_updates = new_updates.where("since IS NULL OR from_arrival > since").drop(
        "since"
    )
    arrival_order = col("from_arrival").asc_nulls_first()
    candidates = current.unionByName(new_updates, allowMissingColumns=True)
    lagged = with_previous(
        candidates, [TICKET_KEY], [arrival_order], previous=struct(*COMPARED_COLUMNS)
    )

    diff_exprs = [
        f"if(previous IS NULL OR {name} <=> previous.{name}, NULL, '{name}')"
        for name in COMPARED_COLUMNS
    ]
    changed = coalesce("changed_columns", array_compact(array(*map(expr, diff_exprs))))
    deduplicated = lagged.withColumn("changed_columns", changed).where(
        "previous IS NULL OR size(changed_columns) > 0"
    )
    versions = with_row_number(
        deduplicated.drop("previous"), [TICKET_KEY, arrival_order]
    )

    # Row numbers are global, which avoids a per-ticket window that frequently resent tickets would skew.
    offset = coalesce(F.max("version_no"), lit(1)) - F.min("position")
    numbered = join_summary(
        versions, versions.groupBy(TICKET_KEY).agg(offset.alias("shift")), [TICKET_KEY]
    )
    next_versions = versions.selectExpr(
        TICKET_KEY, "position - 1 AS position", "from_arrival AS to_arrival"
    )
    version_ranges = numbered.join(next_versions, [TICKET_KEY, "position"], "left")
    new_or_expired = version_ranges.where(
        "version_no IS NULL OR to_arrival IS NOT NULL"
    )
    history.upsert(
        new_or_expired.withColumn("version_no", expr("int(position + shift)"))
    )
