"""Ticket filters for reports and UI screens, and queries for the available filter values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, lit, lower, year

from ticketlake.functions.columns import ColumnOrName, all_of, as_column, literal_array
from ticketlake.functions.dates import in_periods, month_key, month_name
from ticketlake.operators.ordering import with_row_number
from ticketlake.rules import Scope
from ticketlake.sources.database import DatabaseTable

# Ticket columns required by the service reports.
REPORT_COLUMNS = (
    "numero_ticket",
    "etat",
    "date_cloture",
    "description",
    "client",
    "site_client",
    "criticite",
    "service",
    "niveau_resolution",
    "duree_traitement_mn_oceane",
    "engagement",
    "action_resolution",
    "famille_probleme",
    "type_ticket",
    "year_cloture",
)

# Partitioning by closing week keeps parallel database reads roughly balanced for any client and year filter.
DATABASE_PARTITION_COLUMN = "week_cloture"


def filter_by_client_and_year(tickets: DataFrame, scope: Scope) -> DataFrame:
    """Filter by the scope's clients and stored years. Both predicates push down to Parquet and database scans."""
    filters = {"client": scope.clients, "year_cloture": scope.years}
    return tickets.where(
        all_of([col(name).isin(*values) for name, values in filters.items() if values])
    )


def scan_database(
    tickets: DatabaseTable,
    scope: Scope,
    partition_column: str | None = DATABASE_PARTITION_COLUMN,
) -> DataFrame:
    """Read only the report columns for the scope's clients and years from the database."""
    df = filter_by_client_and_year(tickets.read(partition_column), scope).select(
        *REPORT_COLUMNS
    )
    # The database collation may ignore case or trailing spaces, so reapply the client filter in Spark.
    return (
        df.where(array_contains(literal_array(scope.clients), col("client")))
        if scope.clients
        else df
    )


def filter_reportable(tickets: DataFrame, scope: Scope) -> DataFrame:
    """Return tickets with a non-null client that match the scope's clients and stored years, ignoring periods."""
    if not scope.years:
        raise ValueError("A report needs at least one year")
    return filter_by_client_and_year(tickets, scope).where(col("client").isNotNull())


def filter_report_scope(tickets: DataFrame, scope: Scope) -> DataFrame:
    """Return the reportable tickets closed within the scope's periods.

    The year is the value stored by the source system, but the month is derived from the closing date, so
    tickets with a null closing date are always excluded.
    """
    return filter_reportable(tickets, scope).where(
        in_periods("date_cloture", scope.periods)
    )


def browse_tickets(
    tickets: DataFrame, scope: Scope, month_column: str = "month_clos"
) -> DataFrame:
    """Return full ticket rows for the scope. All filters are optional and periods are matched strictly.

    After filtering on the stored year, ``year_cloture`` is overwritten with the year of the closing date,
    and the closing month's name is added as ``month_column``.
    """
    filtered_df = filter_by_client_and_year(tickets, scope).where(
        in_periods("date_cloture", scope.periods, strict=True)
    )
    return filtered_df.withColumns(
        {"year_cloture": year("date_cloture"), month_column: month_name("date_cloture")}
    )


def search_columns(df: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """Return rows where each filtered column contains its search term (case-insensitive, no wildcards)."""
    conditions = [
        lower(as_column(name).cast("string")).contains(lower(lit(term)))
        for name, term in filters.items()
        if term
    ]
    return df.where(all_of(conditions))


def list_years(tickets: DataFrame) -> DataFrame:
    """Return the distinct stored closing years with their ``position`` in ascending order."""
    return _list_distinct_values(tickets, "year_cloture")


def list_clients(tickets: DataFrame) -> DataFrame:
    """Return the distinct clients with their ``position`` in code-point order."""
    return _list_distinct_values(tickets, "client")


def sort_by_month_label(
    df: DataFrame, label: ColumnOrName, tie_breaker: ColumnOrName
) -> DataFrame:
    """Add the ``month_key`` parsed from ``label`` and each row's ``position`` in calendar order.

    Labels that cannot be parsed as a month sort last.
    """
    return with_row_number(
        df.withColumn("month_key", month_key(label)), ["month_key", tie_breaker]
    )


def _list_distinct_values(tickets: DataFrame, column: str) -> DataFrame:
    return with_row_number(
        tickets.select(column).where(col(column).isNotNull()).distinct(), [column]
    )
