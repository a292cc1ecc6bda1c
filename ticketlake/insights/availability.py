"""Site downtime and open ticket backlog metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count_if,
    dayofmonth,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    months_between,
    sequence,
    struct,
    to_date,
    when,
)

from ticketlake.functions.dates import day_start, month_start
from ticketlake.operators.runs import merge_periods
from ticketlake.rules import DEFAULT_RULES, Rules
from ticketlake.warehouse.models import UNKNOWN_SERVICE

MINUTES_PER_DAY = 24 * 60


def site_monthly_downtime(
    tickets: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the blocking outage count, downtime minutes and availability per site and month with an outage.

    Outages are split at month boundaries, and overlapping intervals are merged to avoid double counting.
    """
    started_at = col("date_debut_ticket")
    restored_at = col("date_retablissement")
    month = col("month_start")
    is_outage = (col("criticite") == rules.sla_severity) & (started_at < restored_at)
    outages = tickets.where(
        is_outage & col("client").isNotNull() & col("site_client").isNotNull()
    )
    max_month_offset = months_between(
        month_start(restored_at), month_start(started_at)
    ).cast("int")
    per_month = outages.withColumn("nth", explode(sequence(lit(0), max_month_offset)))
    intervals = per_month.withColumn(
        "month_start", add_months(month_start(started_at), "nth")
    ).withColumns(
        {
            "start": greatest(started_at, day_start(month)),
            "end": least(restored_at, day_start(add_months(month, 1))),
        }
    )
    group_keys = ["client", "site_client", "month_start"]
    down_minutes = (
        F.sum(col("end") - col("start")).cast("decimal(18,6)").cast("double") / 60
    )
    return (
        merge_periods(intervals.where("start < end"), group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_outages"),
            down_minutes.alias("down_minutes"),
            (
                1 - down_minutes / (dayofmonth(F.last_day(month)) * MINUTES_PER_DAY)
            ).alias("availability"),
        )
    )


def daily_open_backlog(tickets: DataFrame, start: date, end: date) -> DataFrame:
    """Count opened, closed and still-open tickets per service and day, from ``start`` to ``end`` (exclusive).

    The backlog is a running sum of daily net changes, which avoids joining tickets to a calendar. Events outside
    the date range are clamped to the days just before and after it, which bounds the row count per service.
    """
    day_before, first_day, last_day = (
        lit(day) for day in (start - timedelta(days=1), start, end - timedelta(days=1))
    )
    events = [
        struct(
            least(greatest(to_date(time_col), day_before), lit(end)).alias("day"),
            lit(is_opening).alias("opens"),
        )
        for time_col, is_opening in (("date_creation", True), ("date_cloture", False))
    ]
    valid_tickets = tickets.where("date_cloture >= date_creation").fillna(
        {"service": UNKNOWN_SERVICE}
    )
    daily_counts = (
        valid_tickets.select("service", inline(array(*events)))
        .groupBy("service", "day")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    service_window = Window.partitionBy("service").orderBy("day")
    intervals = daily_counts.withColumns(
        {
            "backlog": F.sum(col("opened") - col("closed")).over(service_window),
            "from_day": when(
                lag("day").over(service_window).isNull(), first_day
            ).otherwise(col("day")),
            "to_day": coalesce(lead("day").over(service_window) - 1, last_day),
        }
    )
    days = intervals.where("from_day <= to_day").withColumn(
        "date_day", explode(sequence("from_day", "to_day"))
    )
    return days.selectExpr(
        "service",
        "date_day",
        "if(date_day = day, opened, 0) AS n_opened",
        "if(date_day = day, closed, 0) AS n_closed",
        "if(date_day >= day, backlog, 0) AS n_open",
    )
