"""Combine any or all of the eleven reports into one table, computing the counts in a single scan of the tickets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    desc,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from ticketlake.functions.columns import literal_map
from ticketlake.operators.execution import with_columns_once
from ticketlake.operators.ordering import top_per_group
from ticketlake.operators.reshape import union_all
from ticketlake.operators.series import zero_filled_counts
from ticketlake.reports.service import (
    COUNTED_REPORTS,
    CountedReport,
    classify_tickets,
    month_axes,
    sla_breaches,
)
from ticketlake.rules import DEFAULT_RULES, Rules, Scope
from ticketlake.schema import TICKET_KEY
from ticketlake.session import run_in_parallel
from ticketlake.sources.stored import StoredTable

BREACH_REPORT = "sla_breaches"
REPORT_NAMES = (*COUNTED_REPORTS, BREACH_REPORT)
PACK_KEY = ("client", "report", "year", "month_no", "label")


def report_pack(
    tickets: DataFrame,
    scope: Scope,
    report_names: Sequence[str] = REPORT_NAMES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the requested reports in long format: client, report, year, month_no, label and ``n``.

    Year and month are null for non-monthly reports. Each SLA breach is a row labelled with its ticket number.
    """
    if not report_names or set(report_names) - set(REPORT_NAMES):
        raise ValueError(
            f"Choose reports from {list(REPORT_NAMES)}, not {list(report_names)}"
        )
    reports = {
        name: report for name, report in COUNTED_REPORTS.items() if name in report_names
    }
    counts = _counts(tickets, scope, reports, rules) if reports else None
    report_dfs = []
    if monthly_reports := {
        name: report for name, report in reports.items() if report.monthly
    }:
        report_dfs.append(
            _zero_fill_monthly_reports(counts, scope, monthly_reports, rules)
        )
    if listing_reports := {
        name: report for name, report in reports.items() if not report.monthly
    }:
        report_dfs.append(apply_top_limits(counts, listing_reports, ["client"]))
    if BREACH_REPORT in report_names:
        entry = _build_report_entry(BREACH_REPORT, TICKET_KEY, monthly=False, n=lit(1))
        report_dfs.append(
            sla_breaches(tickets, scope, rules).select("client", inline(array(entry)))
        )
    return union_all(report_dfs).select(*PACK_KEY, "n")


def write_report_pack(
    tickets: DataFrame,
    scope: Scope,
    folder: str,
    report_names: Sequence[str] = REPORT_NAMES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the pack to ``folder/reports`` and the breach details to ``folder/breaches``; return the pack."""
    spark = tickets.sparkSession
    pack = report_pack(tickets, scope, report_names, rules)
    reports_table = StoredTable(spark, f"{folder}/reports")
    breaches_table = StoredTable(spark, f"{folder}/breaches")
    write_tasks = [lambda: reports_table.replace(pack)]
    if BREACH_REPORT in report_names:
        write_tasks.append(
            lambda: breaches_table.replace(sla_breaches(tickets, scope, rules))
        )
    run_in_parallel(spark, write_tasks)
    return reports_table.read()


def apply_top_limits(
    counts: DataFrame, reports: Mapping[str, CountedReport], by: Sequence[str]
) -> DataFrame:
    """Apply each report's top-N limit. Without a limit, each label is ranked in its own partition, so all are kept."""
    report = col("report")
    limit = literal_map({name: spec.top for name, spec in reports.items()}, "int")[
        report
    ]
    listings = counts.where(report.isin(*reports)).withColumn(
        "alone", when(limit.isNull(), col("label"))
    )
    max_limit = max(spec.top or 1 for spec in reports.values())
    ranked = top_per_group(
        listings, [*by, "report", "alone"], [desc("n"), "label"], max_limit
    )
    return ranked.where(limit.isNull() | (col("position") <= limit))


def _build_report_entry(
    report_name: str, label_column: str | None, monthly: bool, n: Column
) -> Column:
    """Build a struct holding one ticket's contribution to one report."""
    period_columns = [
        col(name) if monthly else lit(None).cast("int").alias(name)
        for name in ("year", "month_no")
    ]
    label = col(label_column) if label_column else lit(None).cast("string")
    return struct(
        lit(report_name).alias("report"),
        *period_columns,
        label.alias("label"),
        n.cast("bigint").alias("n"),
    )


def _counts(
    tickets: DataFrame, scope: Scope, reports: Mapping[str, CountedReport], rules: Rules
) -> DataFrame:
    """Compute the raw counts for all the given reports.

    Predicate pushdown on ``report`` is blocked above the aggregation, so that the monthly and non-monthly
    branches reuse the same shuffle instead of each scanning the tickets.
    """
    entries = [
        _build_report_entry(
            name, report.label, report.monthly, when(report.includes(), report.weight())
        )
        for name, report in reports.items()
    ]
    exploded = classify_tickets(tickets, scope, rules).select(
        "client", inline(array(*entries))
    )
    counts = (
        exploded.where("n IS NOT NULL").groupBy(*PACK_KEY).agg(F.sum("n").alias("n"))
    )
    return with_columns_once(
        counts.withColumnRenamed("report", "name"), report=col("name")
    ).drop("name")


def _zero_fill_monthly_reports(
    counts: DataFrame, scope: Scope, reports: Mapping[str, CountedReport], rules: Rules
) -> DataFrame:
    """Zero-fill one grid over the labels of all monthly reports, then filter each report to its own labels."""
    report, placeholder_label = col("report"), ""
    labels_by_report = {
        name: spec.series(rules) or [placeholder_label]
        for name, spec in reports.items()
    }
    axes = month_axes(scope) | {
        "label": sorted(
            {label for labels in labels_by_report.values() for label in labels}
        )
    }
    monthly_counts = counts.where(report.isin(*reports)).fillna(
        {"label": placeholder_label}
    )
    grid = zero_filled_counts(monthly_counts, ["client", "report"], axes, col("n"))
    is_report_label = array_contains(
        literal_map(labels_by_report, "array<string>")[report], col("label")
    )
    return grid.where(is_report_label).withColumn(
        "label", nullif("label", lit(placeholder_label))
    )
