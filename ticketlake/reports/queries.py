"""Entry points that run the report and screen queries with standard selections on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc_nulls_last, regexp_replace

from ticketlake.operators.ordering import paginate
from ticketlake.operators.reshape import union_relations
from ticketlake.reports import charts, decks, exports, requests, selection, service
from ticketlake.reports.pack import write_report_pack
from ticketlake.rules import DEFAULT_RULES, STANDARD_SCOPE, Scope
from ticketlake.schema import TICKET_KEY
from ticketlake.session import run_in_parallel, new_work_folder
from ticketlake.sources.tables import read_table


def monthly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per client and month."""
    return service.monthly_incidents(
        read_table(spark, data_dir, "tickets"), STANDARD_SCOPE
    )


def monthly_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per client, month and severity."""
    return service.monthly_by_severity(
        read_table(spark, data_dir, "tickets"), STANDARD_SCOPE
    )


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's ticket distribution by severity."""
    return service.severity_distribution(
        read_table(spark, data_dir, "tickets"), STANDARD_SCOPE
    )


def monthly_by_responsibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per client, month and responsible party."""
    return service.monthly_by_responsibility(
        read_table(spark, data_dir, "tickets"), STANDARD_SCOPE
    )


def responsibility_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's ticket distribution by responsible party."""
    return service.responsibility_distribution(
        read_table(spark, data_dir, "tickets"), STANDARD_SCOPE
    )


def top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's five most affected services."""
    return service.top_services(read_table(spark, data_dir, "tickets"), STANDARD_SCOPE)


def top_resolution_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's top five support levels by ticket count."""
    return service.top_resolution_levels(
        read_table(spark, data_dir, "tickets"), STANDARD_SCOPE
    )


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's compliance with the time-to-restore SLA."""
    return service.sla_compliance(
        read_table(spark, data_dir, "tickets"), STANDARD_SCOPE
    )


def top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's ten most affected sites."""
    return service.top_sites(read_table(spark, data_dir, "tickets"), STANDARD_SCOPE)


def top_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's ten most frequent root causes."""
    return service.top_problems(read_table(spark, data_dir, "tickets"), STANDARD_SCOPE)


def sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets that breached the time-to-restore SLA."""
    return service.sla_breaches(read_table(spark, data_dir, "tickets"), STANDARD_SCOPE)


def client_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eleven reports as one table, along with the breach details, and return the report table."""
    tickets = read_table(spark, data_dir, "tickets")
    return write_report_pack(
        tickets, STANDARD_SCOPE, new_work_folder(spark, "report-pack")
    )


def year_on_year_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly incidents by severity for Q1 and Q4 of three years, positioned by month, then year."""
    scope = Scope(years=(2022, 2023, 2024), periods=("T1", "T4"))
    monthly_df = service.monthly_by_severity(
        read_table(spark, data_dir, "tickets"), scope
    )
    interleaved = charts.interleave_years(monthly_df, scope)
    return interleaved.select(
        "client", col("criticite").alias("series"), "position", "label", "n"
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one stacked chart per client of tickets by responsible party for the first half of each year."""
    scope = Scope(years=STANDARD_SCOPE.years, periods=("S1",))
    monthly_df = service.monthly_by_responsibility(
        read_table(spark, data_dir, "tickets"), scope
    )
    title = charts.CHART_TITLES["monthly_by_responsibility"]
    return charts.build_monthly_charts(
        monthly_df, title, "responsibility", DEFAULT_RULES.responsibilities
    )


def top_sites_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one bar chart per client of its ten most affected sites."""
    title = charts.CHART_TITLES["top_sites"]
    return charts.build_category_charts(
        top_sites(spark, data_dir), title, "site_client", ["position"]
    )


def client_dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten dashboard charts for each client, ready to render."""
    return charts.dashboard_charts(client_report_pack(spark, data_dir), STANDARD_SCOPE)


def review_deck_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the service-review deck data for every logged report request and return the chart series."""
    request_log = read_table(spark, data_dir, "report_requests").where(
        col("screen") == "report"
    )
    return decks.write_decks(
        request_log,
        read_table(spark, data_dir, "tickets"),
        new_work_folder(spark, "decks"),
    )


def report_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket, incident and breach counts for every logged report request."""
    request_log = read_table(spark, data_dir, "report_requests").where(
        col("screen") == "report"
    )
    return requests.summarize_report_requests(
        request_log, read_table(spark, data_dir, "tickets")
    )


def browse_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and closing date range for every logged browse or export request."""
    request_log = read_table(spark, data_dir, "report_requests").where(
        col("screen").isin("browse", "export")
    )
    return requests.summarize_browse_requests(
        request_log, read_table(spark, data_dir, "tickets")
    )


def ticket_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search tickets with one filter per column, as entered in the ticket table's filter row."""
    filters = {"description": "0%", "service": "É", "year_cloture": "202", "rsp": ""}
    matches = selection.search_columns(read_table(spark, data_dir, "tickets"), filters)
    return matches.select(
        TICKET_KEY, "client", "service", "year_cloture", "rsp", "description"
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and client filter options, each with its position in its own list."""
    tickets = read_table(spark, data_dir, "tickets")
    years, clients = run_in_parallel(
        spark,
        [
            lambda: selection.list_years(tickets),
            lambda: selection.list_clients(tickets),
        ],
    )
    options_by_kind = {
        "year": years.toDF("choice", "position"),
        "client": clients.toDF("choice", "position"),
    }
    return union_relations(
        options_by_kind, column_override={"choice": "string"}, source_column_name="kind"
    )


def ticket_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third page of tickets (100 per page), most recently closed first."""
    display_columns = [TICKET_KEY, "client", "site_client", "criticite", "date_cloture"]
    tickets = read_table(spark, data_dir, "tickets").select(*display_columns)
    order_by = [desc_nulls_last("date_cloture"), TICKET_KEY]
    return paginate(tickets, order_by, skip=200, limit=100).select(
        "position", *display_columns
    )


def source_files_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingested source files in calendar order of the month in each file name."""
    tickets = read_table(spark, data_dir, "tickets").where(
        col("source_file").isNotNull()
    )
    file_counts = tickets.groupBy("source_file").agg(count("*").alias("n_tickets"))
    label = regexp_replace("source_file", r"(?i)\.xlsx?\z", "")
    sorted_files = selection.sort_by_month_label(
        file_counts, label, tie_breaker="source_file"
    )
    return sorted_files.select("source_file", "month_key", "position", "n_tickets")


def client_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each client's tickets for the first half and last quarter of each year as workbooks."""
    scope = Scope(years=STANDARD_SCOPE.years, periods=("S1", "T4"))
    tickets = read_table(spark, data_dir, "tickets")
    return exports.export_client_workbooks(
        tickets, scope, new_work_folder(spark, "workbooks")
    )


def ticket_browse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tickets whose stored closing year is 2024 as JSON records."""
    tickets = read_table(spark, data_dir, "tickets")
    return exports.export_ticket_records(
        tickets, Scope(years=(2024,)), new_work_folder(spark, "records")
    )
