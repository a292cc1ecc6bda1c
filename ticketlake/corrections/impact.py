"""Simulate the impact of approving all pending edits on each client's SLA metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from ticketlake.corrections.changes import pending
from ticketlake.corrections.patches import apply_edits, with_patch
from ticketlake.functions.tickets import is_breach
from ticketlake.reports.selection import filter_report_scope
from ticketlake.rules import DEFAULT_RULES, Rules, Scope
from ticketlake.schema import SLA_DURATION

SLA_INPUT_COLUMNS = ("criticite", "famille_probleme", SLA_DURATION)


def sla_impact(
    queue: DataFrame, tickets: DataFrame, scope: Scope, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each client's SLA breaches before and after the pending edits, and the breaches cleared and added.

    Only changes to ``SLA_INPUT_COLUMNS`` are considered. Edits whose new duration cannot be cast to an
    integer are skipped. Nothing is written.
    """
    duration = col("patch")[SLA_DURATION]
    valid_edits = with_patch(pending(queue), SLA_INPUT_COLUMNS).where(
        duration.isNull() | duration.try_cast("int").isNotNull()
    )
    scoped_tickets = filter_report_scope(tickets, scope).withColumn(
        "before", is_breach(rules)
    )
    breached_before = col("before")
    breached_after = is_breach(rules)
    return (
        apply_edits(scoped_tickets, valid_edits, "id", SLA_INPUT_COLUMNS)
        .groupBy("client")
        .agg(
            count("*").alias("n_tickets"),
            count_if(breached_before).alias("n_before"),
            count_if(breached_after).alias("n_after"),
            count_if(breached_before & ~breached_after).alias("n_cleared"),
            count_if(breached_after & ~breached_before).alias("n_added"),
        )
    )
