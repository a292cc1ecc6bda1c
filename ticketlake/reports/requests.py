"""Summarize a batch of logged requests.

Tickets are pre-aggregated by client, stored closing year and month. Each request then joins to at most
thirteen aggregate rows per requested year, regardless of how many tickets or other requests its client has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    grouping,
    lit,
    month,
    nullif,
    size,
    when,
)

from ticketlake.functions.columns import first_match
from ticketlake.functions.dates import period_months_column
from ticketlake.functions.tickets import is_breach, is_incident
from ticketlake.operators.joins import join_summary
from ticketlake.rules import DEFAULT_RULES, Rules


def summarize_report_requests(
    requests: DataFrame, tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the tickets, incidents and SLA breaches matching each report request.

    ``status`` is ``bad_request`` if the client or years are missing, ``no_data`` if the client has no tickets in
    the requested years, and ``ok`` otherwise.
    """
    totals = (
        tickets.where("client IS NOT NULL AND year_cloture IS NOT NULL")
        .groupBy("client", "year_cloture", month("date_cloture").alias("month_no"))
        .agg(
            count("*").alias("n_tickets"),
            count_if(is_incident()).alias("n_incidents"),
            count_if(is_breach(rules)).alias("n_breaches"),
        )
    )
    exploded_requests = _explode_years(
        requests.withColumn("months", period_months_column("periodes"))
    )
    status = first_match(
        {
            "bad_request": (count("client") == 0) | (count("year_cloture") == 0),
            "no_data": count("n_tickets") == 0,
        },
        default="ok",
    )
    in_period = array_contains("months", col("month_no"))
    count_exprs = [
        _sum_where(in_period, name)
        for name in ("n_tickets", "n_incidents", "n_breaches")
    ]
    grouped = join_summary(
        exploded_requests, totals, ["client", "year_cloture"]
    ).groupBy("selection_id", "months")
    return grouped.agg(status.alias("status"), *count_exprs).select(
        "selection_id", "status", "months", "n_tickets", "n_incidents", "n_breaches"
    )


def summarize_browse_requests(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the row count and closing date range for each browse or export request.

    Requests without a client or year filter use the subtotal across all clients or all years.
    """
    monthly_totals = tickets.groupBy(
        "client", "year_cloture", month("date_cloture").alias("month_no")
    ).agg(
        count("*").alias("n_rows"),
        F.min("date_cloture").alias("first_closed"),
        F.max("date_cloture").alias("last_closed"),
    )
    grouping_sets = [
        ["month_no", *keys]
        for keys in (["client", "year_cloture"], ["client"], ["year_cloture"], [])
    ]
    totals = monthly_totals.groupingSets(
        grouping_sets, "month_no", "client", "year_cloture"
    ).agg(
        (grouping("client") == 1).alias("any_client"),
        (grouping("year_cloture") == 1).alias("any_year"),
        *_extent_aggregates(lit(True)),
    )
    exploded_requests = _explode_years(
        requests.withColumn("client", nullif("client", lit(""))).withColumns(
            {
                "any_client": col("client").isNull(),
                "any_year": _is_empty("annees"),
                "any_month": _is_empty("periodes"),
                "months": period_months_column("periodes", strict=True),
            }
        )
    )
    in_period = col("any_month") | array_contains("months", col("month_no"))
    joinable_totals = totals.where("any_year OR year_cloture IS NOT NULL")
    joined = join_summary(
        exploded_requests,
        joinable_totals,
        ["any_client", "client", "any_year", "year_cloture"],
    )
    return joined.groupBy("selection_id").agg(*_extent_aggregates(in_period))


def _explode_years(requests: DataFrame) -> DataFrame:
    return requests.withColumn("year_cloture", explode_outer(array_distinct("annees")))


def _is_empty(column: str) -> Column:
    return col(column).isNull() | (size(column) == 0)


def _sum_where(condition: Column, column: str) -> Column:
    return coalesce(F.sum(when(condition, col(column))), lit(0)).alias(column)


def _extent_aggregates(condition: Column) -> list[Column]:
    return [
        _sum_where(condition, "n_rows"),
        F.min(when(condition, col("first_closed"))).alias("first_closed"),
        F.max(when(condition, col("last_closed"))).alias("last_closed"),
    ]
