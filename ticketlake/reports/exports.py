"""Export selected tickets as workbooks or JSON records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from ticketlake.reports.selection import browse_tickets, filter_by_client_and_year
from ticketlake.rules import Scope
from ticketlake.schema import SLA_DURATION, TICKET_KEY
from ticketlake.sources.records import export_records
from ticketlake.sources.workbooks import ROWS_PER_WORKBOOK, export_workbooks

# Sheet name and month column name used in exported workbooks.
EXPORT_SHEET = "Filtrage"
EXPORT_MONTH_COLUMN = "Month_clos"


class EmptySelectionError(LookupError):
    """Raised when no tickets match the selected clients and years."""


def export_client_workbooks(
    tickets: DataFrame,
    scope: Scope,
    folder: str,
    rows_per_file: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Write the selected tickets to separate workbooks for each client and return a per-client summary."""
    tickets_with_client = tickets.where(col("client").isNotNull())
    if filter_by_client_and_year(tickets_with_client, scope).isEmpty():
        raise EmptySelectionError(
            f"No ticket for clients {list(scope.clients)} and years {list(scope.years)}"
        )
    selected = browse_tickets(tickets_with_client, scope, EXPORT_MONTH_COLUMN)
    exported = export_workbooks(
        selected,
        folder,
        "client",
        TICKET_KEY,
        EXPORT_SHEET,
        [SLA_DURATION],
        rows_per_file,
    )
    return exported.groupBy("client").agg(
        count("*").alias("n_rows"),
        F.min(TICKET_KEY).alias("first_ticket"),
        F.max(TICKET_KEY).alias("last_ticket"),
        F.sum(SLA_DURATION).alias("total_minutes"),
        count_distinct("file_name").cast("int").alias("n_files"),
    )


def export_ticket_records(tickets: DataFrame, scope: Scope, folder: str) -> DataFrame:
    """Write the selected tickets to a new folder as JSON records, and return them."""
    selected = browse_tickets(tickets, scope)
    export_records(selected, folder)
    return selected
