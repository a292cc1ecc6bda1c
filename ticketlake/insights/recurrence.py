"""Detect recurring problems, and group related tickets and client names."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    max_by,
    min_by,
    struct,
    when,
)

from ticketlake.functions.dates import time_bucket
from ticketlake.functions.tickets import is_closed, is_incident
from ticketlake.operators.components import with_component
from ticketlake.operators.execution import checkpoint
from ticketlake.operators.joins import join_summary, semi_join
from ticketlake.operators.merge import latest_per_key
from ticketlake.operators.runs import sessionize_buckets
from ticketlake.rules import DEFAULT_RULES, Rules
from ticketlake.schema import TICKET_KEY
from ticketlake.warehouse.models import UNKNOWN_CLIENT

# Two tickets of the same client are related if they match on one of these columns and were created within its window.
RELATION_WINDOWS = {
    "site_client": timedelta(hours=72),
    "famille_probleme": timedelta(minutes=60),
}


def reopened_tickets(
    tickets: DataFrame, updates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return tickets whose latest version is open but that have an earlier closed version, which ingest retains.

    ``client`` and ``date_cloture`` come from the latest closed version, and ``n_open_versions`` counts
    the versions after it. A ticket's stored row, if any, is ordered before all of its updates.
    """
    open_versions = updates.where(~is_closed(rules)).select(
        TICKET_KEY, "etat", "arrival"
    )
    versions = semi_join(tickets, open_versions, [TICKET_KEY]).unionByName(
        updates, allowMissingColumns=True
    )
    closures = versions.where(is_closed(rules)).selectExpr(
        TICKET_KEY, "client", "date_cloture", "arrival AS closed_at"
    )
    joined = join_summary(
        open_versions,
        latest_per_key(closures, [TICKET_KEY], ["closed_at"]),
        [TICKET_KEY],
        "inner",
    )
    reopened_versions = joined.where("closed_at IS NULL OR arrival > closed_at")
    return reopened_versions.groupBy(TICKET_KEY, "client", "date_cloture").agg(
        max_by("etat", "arrival").alias("latest_etat"),
        F.max("arrival").alias("latest_arrival"),
        count("*").alias("n_open_versions"),
    )


def repeat_incidents(
    tickets: DataFrame, max_gap: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return the sites and root causes where an incident occurred at most ``max_gap`` after the previous one."""
    group_keys = ["client", "site_client", "famille_probleme"]
    incidents = tickets.where(is_incident()).dropna(
        subset=[*group_keys, "date_creation"]
    )
    buckets = sessionize_buckets(incidents, group_keys, "date_creation", max_gap)
    sessions = buckets.groupBy(*group_keys, "run").agg(
        F.sum("n").alias("n"), F.max("last_at").alias("last_at")
    )
    totals = sessions.groupBy(*group_keys).agg(
        F.sum("n").alias("n_incidents"),
        F.sum(col("n") - 1).alias("n_repeats"),
        F.max("n").alias("longest_run"),
        F.max(when(col("n") > 1, col("last_at"))).alias("last_repeat_at"),
    )
    return totals.where("n_repeats > 0")


def related_ticket_groups(
    tickets: DataFrame, max_gaps: Mapping[str, timedelta] = RELATION_WINDOWS
) -> DataFrame:
    """Label each ticket with the minimum ticket number and size of its connected component of related tickets.

    Related pairs are never materialized. Tickets are sessionized once per relation type, and a ticket that belongs
    to sessions of several types links them, so the graph has at most one edge per ticket and relation type.
    """
    df = tickets.select(TICKET_KEY, "client", "date_creation", *max_gaps)
    session_labels = {
        f"{column}_leader": _label_session_buckets(df, column, gap)
        for column, gap in max_gaps.items()
    }
    for (column, gap), (label_col, sessions) in zip(
        max_gaps.items(), session_labels.items()
    ):
        bucketed = df.withColumn("bucket", time_bucket("date_creation", gap))
        df = join_summary(
            bucketed,
            sessions.withColumnRenamed("leader", label_col),
            ["client", column, "bucket"],
        )
    vertex_id = coalesce(*session_labels, TICKET_KEY).alias("anchor")
    ticket_vertices = checkpoint(
        df.select(TICKET_KEY, vertex_id, array(*session_labels).alias("leaders"))
    )
    edges = (
        ticket_vertices.select("anchor", explode("leaders").alias("leader"))
        .where("anchor != leader")
        .distinct()
    )
    members = with_component(ticket_vertices.drop("leaders"), "anchor", edges)
    groups = members.groupBy("component").agg(
        F.min(TICKET_KEY).alias("group_ticket"), count("*").alias("group_size")
    )
    return join_summary(members, groups, ["component"]).select(
        TICKET_KEY, "group_ticket", "group_size"
    )


def client_name_groups(tickets: DataFrame) -> DataFrame:
    """Group client names transitively connected by shared lines, using the name with the most tickets as canonical."""
    known_client_tickets = tickets.where(~col("client").isin("", UNKNOWN_CLIENT))
    ticket_counts = checkpoint(known_client_tickets.groupBy("client", "id").count())
    lines = ticket_counts.where(col("id") != "")
    shared_lines = (
        lines.groupBy("id")
        .agg(F.min("client").alias("first_name"), count("*").alias("n"))
        .where("n > 1")
    )
    edges = (
        join_summary(lines, shared_lines, ["id"], "inner")
        .where("client != first_name")
        .select("client", "first_name")
    )
    names = with_component(
        ticket_counts.groupBy("client").agg(F.sum("count").alias("n_tickets")),
        "client",
        edges.distinct(),
    )
    groups = names.groupBy("component").agg(
        min_by("client", struct(-col("n_tickets"), "client")).alias("main_client"),
        count("*").alias("group_names"),
        F.sum("n_tickets").alias("group_tickets"),
    )
    return join_summary(names, groups, ["component"]).drop("component")


def _label_session_buckets(
    tickets: DataFrame, column: str, gap: timedelta
) -> DataFrame:
    """Return the time buckets of multi-ticket sessions, each labelled with its session's minimum ticket number."""
    group_keys = ["client", column]
    valid_tickets = tickets.where(
        (col("client") != "") & (col(column) != "") & col("date_creation").isNotNull()
    )
    buckets = sessionize_buckets(
        valid_tickets,
        group_keys,
        "date_creation",
        gap,
        [F.min(TICKET_KEY).alias("leader")],
    )
    session_window = Window.partitionBy(*group_keys, "run")
    labelled = buckets.withColumns(
        {
            "leader": F.min("leader").over(session_window),
            "n": F.sum("n").over(session_window),
        }
    )
    return labelled.where("n > 1").select(*group_keys, "bucket", "leader")
