"""Reshape reports into the formats used by charts and slides."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    first,
    format_string,
    lit,
    sort_array,
    struct,
    substring,
    when,
)

from ticketlake.functions.columns import (
    ColumnOrName,
    as_column,
    index_in,
    literal_array,
    literal_map,
)
from ticketlake.functions.dates import month_label, period_months
from ticketlake.operators.reshape import union_all
from ticketlake.reports.service import COUNTED_REPORTS
from ticketlake.rules import DEFAULT_RULES, Rules, Scope

# Chart title for each report.
CHART_TITLES = {
    "monthly_incidents": "Évolution globale",
    "monthly_by_severity": "Évolution par criticité",
    "severity_distribution": "Distribution Criticité",
    "monthly_by_responsibility": "Évolution responsabilités",
    "responsibility_distribution": "Répartition responsabilités",
    "top_services": "Top 5 Services Impactés",
    "top_resolution_levels": "Niveaux de traitement",
    "sla_compliance": "Taux de respect GTR",
    "top_sites": "Top Sites Récurrents",
    "top_problems": "Top Problèmes Récurrents",
}
# Legend labels for the non-monthly charts that have a legend.
DATASET_LABELS = {"top_sites": "Incidents", "top_problems": "Occurrences"}
# These charts are sorted by label; other non-monthly charts are sorted by descending count.
SORTED_BY_LABEL = ("severity_distribution", "responsibility_distribution")


def chart_title(years: Column) -> Column:
    """Return the chart title for each row's ``report``. Two reports append the selected ``client`` or years."""
    report = col("report")
    years = years.cast("array<string>")
    client_suffix = concat(lit("- "), "client")
    years_suffix = format_string("(%s)", concat_ws(", ", years))
    suffix = when(report == "monthly_incidents", client_suffix).when(
        report == "severity_distribution", years_suffix
    )
    return concat_ws(" ", literal_map(CHART_TITLES)[report], suffix)


def year_suffix(year: Column) -> Column:
    """Return the two-digit year suffix appended to month labels in multi-year charts."""
    return concat(lit(" ("), substring(year.cast("string"), -2, 2), lit(")"))


def interleave_years(monthly_df: DataFrame, scope: Scope) -> DataFrame:
    """Add ``position`` and ``label`` columns that order rows by month, then year, for year-on-year comparison.

    Labels have the form ``Janvier (23)``, or just ``Janvier`` when the scope has one year.
    """
    years = scope.sorted_years
    months = period_months(scope.periods)
    label = month_label("month_no")
    if len(years) > 1:
        label = concat(label, year_suffix(col("year")))
    position = index_in("month_no", months) * len(years) + index_in("year", years)
    return monthly_df.withColumns({"position": position, "label": label})


def build_monthly_charts(
    monthly_df: DataFrame,
    title: str,
    series_column: str | None = None,
    series_order: Sequence[str] = (),
) -> DataFrame:
    """Aggregate a zero-filled monthly report into one chart per client.

    ``labels`` holds the months. ``datasets`` has one entry per year and value of ``series_column``,
    stacked by year, with ``data`` aligned to the labels. Without a series column, datasets are
    labelled by year. The size of every collected array is bounded by the report's grid.
    """
    year = col("year").cast("string")
    label, sort_key = (
        (col(series_column), index_in(series_column, series_order))
        if series_column
        else (year, lit(0))
    )
    datasets = monthly_df.groupBy(
        "client", "year", label.alias("label"), sort_key.alias("place")
    ).agg(
        _collect_ordered(month_label("month_no"), "month_no").alias("labels"),
        _collect_ordered("n", "month_no").alias("data"),
    )
    return datasets.groupBy("client").agg(
        lit(title).alias("title"),
        first("labels").alias("labels"),
        _collect_ordered(
            struct("label", year.alias("stack"), "data"), "year", "place"
        ).alias("datasets"),
    )


def build_category_charts(
    report_df: DataFrame,
    title: Column | str,
    label_column: str,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = ("client",),
) -> DataFrame:
    """Aggregate a top-N or distribution report into one chart per client, with ``labels`` and ``data`` arrays."""
    return report_df.groupBy(*by).agg(
        lit(title).alias("title"),
        _collect_ordered(label_column, *order_by, label_column).alias("labels"),
        _collect_ordered("n", *order_by, label_column).alias("data"),
    )


def build_listing_series(listings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate each non-monthly report into one series with a nullable ``name``, ``labels`` and ``data``."""
    report = col("report")
    sort_key = when(report.isin(*SORTED_BY_LABEL), 0).otherwise(-col("n"))
    series = build_category_charts(
        listings,
        literal_map(DATASET_LABELS)[report],
        "label",
        [sort_key],
        [*by, "report"],
    )
    return series.withColumnRenamed("title", "name")


def dashboard_charts(
    pack: DataFrame, scope: Scope, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build all charts for each client in a scope's stored report pack, in the ``build_monthly_charts`` format."""
    report = col("report")
    listings = pack.where(
        report.isin(
            [name for name, spec in COUNTED_REPORTS.items() if not spec.monthly]
        )
    )
    datasets = array(_unstacked_dataset()).alias("datasets")
    charts = [
        build_listing_series(listings, ["client"]).select(
            "client", "report", "labels", datasets
        )
    ]
    for name, spec in COUNTED_REPORTS.items():
        if spec.monthly:
            series_column = "label" if spec.label else None
            chart = build_monthly_charts(
                pack.where(report == name),
                CHART_TITLES[name],
                series_column,
                spec.series(rules),
            )
            charts.append(chart.withColumn("report", lit(name)).drop("title"))
    return _with_chart_title(union_all(charts), scope)


def year_on_year_charts(
    pack: DataFrame, scope: Scope, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build charts for the pack's two monthly breakdowns, with one dataset per label, ordered by month, then year."""
    labels_by_report = {
        name: spec.series(rules)
        for name, spec in COUNTED_REPORTS.items()
        if spec.monthly
    }
    series_position = array_position(
        literal_map(labels_by_report, "array<string>")[col("report")], col("name")
    )
    points = interleave_years(
        pack.withColumnRenamed("label", "name").where(series_position > 0), scope
    )
    series = points.groupBy("client", "report", "name").agg(
        _collect_ordered("label", "position").alias("labels"),
        _collect_ordered("n", "position").alias("data"),
    )
    datasets = _collect_ordered(_unstacked_dataset(), series_position).alias("datasets")
    return _with_chart_title(
        series.groupBy("client", "report").agg(
            first("labels").alias("labels"), datasets
        ),
        scope,
    )


def _unstacked_dataset() -> Column:
    return struct(
        col("name").alias("label"), lit(None).cast("string").alias("stack"), "data"
    )


def _with_chart_title(charts: DataFrame, scope: Scope) -> DataFrame:
    title = chart_title(literal_array(scope.years)).alias("title")
    return charts.select("client", "report", title, "labels", "datasets")


def _collect_ordered(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    sort_keys = [
        as_column(key).alias(f"key_{index}") for index, key in enumerate(order_by)
    ]
    return sort_array(
        collect_list(struct(*sort_keys, as_column(value).alias("value")))
    )["value"]
