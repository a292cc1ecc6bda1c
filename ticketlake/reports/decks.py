"""Build the service-review slide deck data for a batch of logged selections.

Tickets are pre-aggregated by client, month and label, and selections are deduplicated so each is computed once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    inline,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ticketlake.functions.columns import literal_map
from ticketlake.functions.dates import period_months_column, month_label
from ticketlake.functions.tickets import is_breach
from ticketlake.operators.execution import checkpoint
from ticketlake.operators.joins import join_summary
from ticketlake.operators.ordering import with_row_number
from ticketlake.reports import charts
from ticketlake.reports.pack import apply_top_limits
from ticketlake.reports.service import (
    COUNTED_REPORTS,
    select_breach_details,
    with_report_columns,
)
from ticketlake.rules import DEFAULT_RULES, Rules, Scope
from ticketlake.session import run_in_parallel
from ticketlake.sources.stored import StoredTable

# Slide number for each chart. Slide 6 is the SLA breach table.
SLIDE_NUMBERS = {
    "monthly_incidents": 1,
    "monthly_by_severity": 2,
    "severity_distribution": 2,
    "monthly_by_responsibility": 3,
    "responsibility_distribution": 3,
    "top_services": 4,
    "top_resolution_levels": 4,
    "sla_compliance": 5,
    "top_sites": 7,
    "top_problems": 8,
}
DEFAULT_SERIES_NAME = "Donnees"

_SELECTION_COLUMNS = ["client", "years", "months"]
_MONTHLY_REPORTS = {
    name: report for name, report in COUNTED_REPORTS.items() if report.monthly
}
_LISTING_REPORTS = {
    name: report for name, report in COUNTED_REPORTS.items() if not report.monthly
}


def build_deck_requests(scope: Scope, tickets: DataFrame) -> DataFrame:
    """Build one request per client in the scope, or for every client if the scope specifies none."""
    clients = tickets.select("client").dropna().distinct()
    selected_clients = (
        clients.where(col("client").isin(*scope.clients)) if scope.clients else clients
    )
    years = lit(list(scope.years)).cast("array<int>")
    periods = lit(list(scope.periods)).cast("array<string>")
    return with_row_number(selected_clients, ["client"], "selection_id").withColumns(
        {"annees": years, "periodes": periods}
    )


def build_deck_series(
    requests: DataFrame, tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per request, chart and series, with ``slide``, ``title``, ``name``, ``labels`` and ``data``.

    Requests whose client has no tickets in the requested years produce no deck, and charts without data are omitted.
    For multi-year requests, the two monthly breakdowns are ordered by month, then year.
    """
    counts = checkpoint(_join_selections(requests, _count_by_month(tickets, rules)))
    series = _build_monthly_series(counts, rules).unionByName(
        _build_deck_listing_series(counts)
    )
    return join_summary(
        _with_selection(requests), series, _SELECTION_COLUMNS, "inner"
    ).select(
        "selection_id",
        "report",
        "series_no",
        literal_map(SLIDE_NUMBERS)[col("report")].alias("slide"),
        charts.chart_title(col("annees")).alias("title"),
        "name",
        "labels",
        "data",
    )


def build_deck_breaches(
    requests: DataFrame, tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the SLA breaches for each distinct selection of ``client``, ``years`` and ``months``."""
    breaches = with_report_columns(tickets.where(is_breach(rules)), rules)
    return select_breach_details(
        _join_selections(requests, breaches).where("in_period"), "years", "months"
    )


def write_decks(
    requests: DataFrame, tickets: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the series to ``folder/series``, sorted by selection, and the breaches to ``folder/breaches``."""
    spark = tickets.sparkSession
    series_table = StoredTable(spark, f"{folder}/series")
    breaches_table = StoredTable(spark, f"{folder}/breaches")

    def write_series() -> None:
        series = build_deck_series(requests, tickets, rules)
        series_table.replace(
            series.repartition("selection_id").sortWithinPartitions(
                "selection_id", "slide"
            )
        )

    run_in_parallel(
        spark,
        [
            write_series,
            lambda: breaches_table.replace(
                build_deck_breaches(requests, tickets, rules)
            ),
        ],
    )
    return series_table.read()


def _with_selection(requests: DataFrame) -> DataFrame:
    years = sort_array(array_distinct(array_compact("annees")))
    return requests.where("client IS NOT NULL").withColumns(
        {"years": years, "months": period_months_column("periodes")}
    )


def _join_selections(requests: DataFrame, df: DataFrame) -> DataFrame:
    """Join ``df`` to the distinct selections on client and year, flagging the selected months as ``in_period``."""
    selections = (
        _with_selection(requests)
        .select(*_SELECTION_COLUMNS)
        .distinct()
        .withColumn("year", explode("years"))
    )
    joined = join_summary(df, selections, ["client", "year"], "inner")
    return joined.withColumn("in_period", array_contains("months", col("month_no")))


def _count_by_month(tickets: DataFrame, rules: Rules) -> DataFrame:
    entries = [
        struct(
            lit(name), col(report.label) if report.label else lit(""), report.weight()
        )
        for name, report in COUNTED_REPORTS.items()
    ]
    entry_array = array(
        *[
            entry.cast("struct<report: string, label: string, n: int>")
            for entry in entries
        ]
    )
    exploded = with_report_columns(tickets, rules).select(
        "client", "year", "month_no", inline(entry_array)
    )
    return exploded.groupBy("client", "year", "month_no", "report", "label").agg(
        F.sum("n").alias("n")
    )


def _build_monthly_series(counts: DataFrame, rules: Rules) -> DataFrame:
    """Build one series per year for the overall monthly chart, and one per label for each monthly breakdown."""
    report = col("report")
    years = col("years")
    months = col("months")
    labels_by_report = {
        name: spec.series(rules) or [""] for name, spec in _MONTHLY_REPORTS.items()
    }
    labels = literal_map(labels_by_report, "array<string>")[report]
    always_included = report.isin(
        [name for name, spec in _MONTHLY_REPORTS.items() if spec.incidents_only]
    )
    map_entry = struct(concat_ws("/", "label", "year", "month_no"), "n")
    map_entries = collect_list(
        when(col("in_period") & array_contains(labels, col("label")), map_entry)
    )
    grouped = counts.where(always_included | col("in_period")).groupBy(
        *_SELECTION_COLUMNS, "report"
    )

    def build_series(name: Column, label: Column, series_years: Column) -> Column:
        def build_point(month: Column, year: Column) -> Column:
            suffix = when(size(series_years) > 1, charts.year_suffix(year)).otherwise(
                ""
            )
            n = coalesce(col("cells")[concat_ws("/", label, year, month)], lit(0))
            return struct(
                concat(month_label(month), suffix).alias("label"), n.alias("n")
            )

        points = flatten(
            transform(
                months,
                lambda month: transform(
                    series_years, lambda year: build_point(month, year)
                ),
            )
        )
        return struct(name.alias("name"), points.alias("points"))

    series_by_year = transform(
        years, lambda year: build_series(year.cast("string"), lit(""), array(year))
    )
    series_by_label = transform(labels, lambda label: build_series(label, label, years))
    exploded_series = posexplode(
        when(labels[0] == "", series_by_year).otherwise(series_by_label)
    )
    return (
        grouped.agg(map_from_entries(map_entries).alias("cells"))
        .select(*_SELECTION_COLUMNS, "report", exploded_series)
        .selectExpr(
            "*",
            "pos + 1 AS series_no",
            "col.name",
            "col.points.label AS labels",
            "col.points.n AS data",
        )
        .drop("pos", "col")
    )


def _build_deck_listing_series(counts: DataFrame) -> DataFrame:
    period_counts = counts.where("in_period AND label IS NOT NULL")
    totals = period_counts.groupBy(*_SELECTION_COLUMNS, "report", "label").agg(
        F.sum("n").alias("n")
    )
    series = charts.build_listing_series(
        apply_top_limits(totals, _LISTING_REPORTS, _SELECTION_COLUMNS),
        _SELECTION_COLUMNS,
    )
    return series.withColumns(
        {"series_no": lit(1), "name": coalesce("name", lit(DEFAULT_SERIES_NAME))}
    )
