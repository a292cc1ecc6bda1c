"""The eleven service reports. Each has ``client`` as a grouping key, so one job covers all clients.

Ten of them count tickets by a label column and differ only in that column and in the output layout.
``COUNTED_REPORTS`` defines both, and is shared by the individual reports here and the report pack.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, month, when

from ticketlake.functions.dates import in_periods, month_label, period_months
from ticketlake.functions.numeric import percentage
from ticketlake.functions.tickets import (
    is_breach,
    is_incident,
    responsibility,
    sla_status,
)
from ticketlake.operators.ordering import top_per_group
from ticketlake.operators.series import zero_filled_counts
from ticketlake.reports.selection import filter_report_scope, filter_reportable
from ticketlake.rules import DEFAULT_RULES, Rules, Scope
from ticketlake.schema import SLA_DURATION, TICKET_KEY

NO_DESCRIPTION = "Aucune description"


@dataclass(frozen=True)
class CountedReport:
    """A report that counts tickets per client by the ``label`` column of the ``classify_tickets`` output.

    Monthly reports are zero-filled for every combination of year, month and label. Other reports list
    the labels present in the data, or only the ``top`` most frequent.
    """

    label: str | None
    monthly: bool = False
    incidents_only: bool = False
    top: int | None = None

    def includes(self) -> Column:
        """Return the predicate that selects the report's input tickets.

        Incident charts include every client with a ticket in the selected years, even if all counts are zero.
        """
        return (
            lit(True)
            if self.incidents_only
            else col("in_period") & col(self.label).isNotNull()
        )

    def weight(self) -> Column:
        """Return each included ticket's contribution to the count (0 or 1)."""
        return (
            when(col("is_incident"), 1).otherwise(0) if self.incidents_only else lit(1)
        )

    def series(self, rules: Rules) -> tuple[str, ...]:
        """Return a monthly report's labels in display order, or an empty tuple if it has no label column."""
        return {
            None: (),
            "criticite": rules.severities,
            "responsibility": rules.responsibilities,
        }[self.label]

    def compute(
        self, tickets: DataFrame, scope: Scope, rules: Rules = DEFAULT_RULES
    ) -> DataFrame:
        """Compute this report independently of the report pack."""
        included_df = classify_tickets(tickets, scope, rules).where(self.includes())
        if self.monthly:
            axes = month_axes(scope) | (
                {self.label: self.series(rules)} if self.label else {}
            )
            return zero_filled_counts(included_df, ["client"], axes, self.weight())
        counts_df = included_df.groupBy("client", self.label).agg(count("*").alias("n"))
        if self.top is None:
            return counts_df
        ranked_df = top_per_group(
            counts_df, ["client"], [desc("n"), self.label], self.top
        )
        return ranked_df.select("client", self.label, "position", "n")


COUNTED_REPORTS = {
    "monthly_incidents": CountedReport(None, monthly=True, incidents_only=True),
    "monthly_by_severity": CountedReport(
        "criticite", monthly=True, incidents_only=True
    ),
    "severity_distribution": CountedReport("criticite"),
    "monthly_by_responsibility": CountedReport("responsibility", monthly=True),
    "responsibility_distribution": CountedReport("responsibility"),
    "top_services": CountedReport("service", top=5),
    "top_resolution_levels": CountedReport("niveau_resolution", top=5),
    "sla_compliance": CountedReport("sla_status"),
    "top_sites": CountedReport("site_client", top=10),
    "top_problems": CountedReport("famille_probleme", top=10),
}


def month_axes(scope: Scope) -> dict[str, list[int]]:
    """Return the years and months that a monthly report covers."""
    return {"year": scope.sorted_years, "month_no": period_months(scope.periods)}


def classify_tickets(
    tickets: DataFrame, scope: Scope, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the reportable tickets with all derived report columns. Spark prunes any that a report does not use."""
    reportable_df = with_report_columns(filter_reportable(tickets, scope), rules)
    return reportable_df.withColumn(
        "in_period", in_periods("date_cloture", scope.periods)
    )


def with_report_columns(tickets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the scope-independent columns of ``classify_tickets``."""
    return tickets.withColumns(
        {
            "year": col("year_cloture"),
            "month_no": month("date_cloture"),
            "is_incident": is_incident(),
            "responsibility": responsibility(rules=rules),
            "sla_status": sla_status(rules),
        }
    )


def with_share_of_total(
    counts_df: DataFrame, group_column: str = "client"
) -> DataFrame:
    """Add ``pct``, each count as a percentage of its group's total. Charts have few rows, so the window is cheap."""
    return counts_df.withColumn(
        "pct", percentage("n", F.sum("n").over(Window.partitionBy(group_column)))
    )


def monthly_incidents(tickets: DataFrame, scope: Scope) -> DataFrame:
    """Count incidents per client, year and month, zero-filling missing months."""
    counts_df = COUNTED_REPORTS["monthly_incidents"].compute(tickets, scope)
    return counts_df.select(
        "client", "year", "month_no", month_label("month_no").alias("month_name"), "n"
    )


def monthly_by_severity(
    tickets: DataFrame, scope: Scope, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count incidents per client, year, month and standard severity, zero-filling gaps."""
    return COUNTED_REPORTS["monthly_by_severity"].compute(tickets, scope, rules)


def severity_distribution(tickets: DataFrame, scope: Scope) -> DataFrame:
    """Count tickets per client and stored severity value, with percentages."""
    return with_share_of_total(
        COUNTED_REPORTS["severity_distribution"].compute(tickets, scope)
    )


def monthly_by_responsibility(
    tickets: DataFrame, scope: Scope, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count tickets per client, year, month and responsible party, zero-filling gaps."""
    return COUNTED_REPORTS["monthly_by_responsibility"].compute(tickets, scope, rules)


def responsibility_distribution(
    tickets: DataFrame, scope: Scope, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count tickets per client and responsible party, with percentages."""
    return with_share_of_total(
        COUNTED_REPORTS["responsibility_distribution"].compute(tickets, scope, rules)
    )


def top_services(tickets: DataFrame, scope: Scope, k: int | None = None) -> DataFrame:
    """Return each client's top ``k`` (default 5) services by ticket count, with percentages of the top-k total."""
    return with_share_of_total(_compute_top_report("top_services", tickets, scope, k))


def top_resolution_levels(
    tickets: DataFrame, scope: Scope, k: int | None = None
) -> DataFrame:
    """Return each client's top ``k`` (default 5) resolving support levels, with percentages of the top-k total."""
    return with_share_of_total(
        _compute_top_report("top_resolution_levels", tickets, scope, k)
    )


def sla_compliance(
    tickets: DataFrame, scope: Scope, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each client's tickets that met (``OK``) and breached (``NOK``) the time-to-restore SLA."""
    return with_share_of_total(
        COUNTED_REPORTS["sla_compliance"].compute(tickets, scope, rules)
    )


def top_sites(tickets: DataFrame, scope: Scope, k: int | None = None) -> DataFrame:
    """Return each client's top ``k`` (default 10) sites by ticket count."""
    return _compute_top_report("top_sites", tickets, scope, k)


def top_problems(tickets: DataFrame, scope: Scope, k: int | None = None) -> DataFrame:
    """Return each client's top ``k`` (default 10) root-cause families by ticket count."""
    return _compute_top_report("top_problems", tickets, scope, k)


def sla_breaches(
    tickets: DataFrame, scope: Scope, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the tickets that breached the SLA, with an empty ``remarque`` for the account team to fill in."""
    return select_breach_details(
        filter_report_scope(tickets, scope).where(is_breach(rules))
    )


def select_breach_details(breaches: DataFrame, *leading_columns: str) -> DataFrame:
    """Select the columns shown for each SLA breach in a service review."""
    return breaches.select(
        *leading_columns,
        "client",
        TICKET_KEY,
        coalesce("description", lit(NO_DESCRIPTION)).alias("description"),
        "site_client",
        SLA_DURATION,
        lit("").alias("remarque"),
    )


def _compute_top_report(
    name: str, tickets: DataFrame, scope: Scope, k: int | None
) -> DataFrame:
    report = COUNTED_REPORTS[name]
    return (report if k is None else replace(report, top=k)).compute(tickets, scope)
