"""Predefined extract queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from ticketlake.functions.numeric import (
    haversine_distance,
    safe_add,
    safe_divide,
    safe_subtract,
)
from ticketlake.functions.urls import url_host, url_parameter, url_path
from ticketlake.operators import reshape
from ticketlake.operators.reshape import PivotColumns
from ticketlake.operators.series import generate_series, histogram
from ticketlake.rules import DEFAULT_RULES
from ticketlake.schema import DURATION_COLUMNS, SLA_DURATION, TICKET_KEY
from ticketlake.sources.tables import read_table

IS_BLOCKING_SQL = f"criticite = '{DEFAULT_RULES.sla_severity}'"


def severity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by severity, long-running tickets, and sites with major or blocking faults per client."""
    return reshape.pivot(
        read_table(spark, data_dir, "tickets"),
        ["client"],
        PivotColumns(
            "criticite",
            [*DEFAULT_RULES.severities, "Sans impact"],
            prefix="n_",
            slug=True,
        ),
        PivotColumns(SLA_DURATION, [240, 480], cmp=">", prefix="over_", suffix="_mn"),
        PivotColumns(
            "criticite",
            ["Majeur", "Bloquant"],
            agg=count_distinct,
            then_value=col("site_client"),
            else_value=None,
            prefix="sites_",
            slug=True,
        ),
    )


def ticket_field_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each ticket's SLA-related fields into name/value rows."""
    id_columns = [TICKET_KEY, "client"]
    value_columns = ["criticite", "engagement", *DURATION_COLUMNS, "gtr_respectee"]
    tickets = read_table(spark, data_dir, "tickets").select(*id_columns, *value_columns)
    return reshape.unpivot(tickets, exclude=id_columns, value_name="field_value")


def union_ticket_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the blocking tickets from the ticket table and the update feed, excluding descriptions."""
    return reshape.union_relations(
        {
            name: read_table(spark, data_dir, name)
            for name in ("tickets", "ticket_updates")
        },
        column_override=dict.fromkeys(DURATION_COLUMNS, "double"),
        exclude=["description"],
        where=IS_BLOCKING_SQL,
    )


def blank_free_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets without free-text or lineage columns, with prefixed column names and blanks set to null."""
    excluded = ["DESCRIPTION", "Source_File", "ingestion_timestamp"]
    return reshape.blank_to_null(
        reshape.select_except(
            read_table(spark, data_dir, "tickets"), excluded, prefix="t_"
        )
    )


def column_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root-cause families of blocking tickets, most frequent first."""
    values = reshape.get_column_values(
        read_table(spark, data_dir, "tickets"),
        "famille_probleme",
        where=IS_BLOCKING_SQL,
    )
    return values.withColumn("position", col("position").cast("int"))


def net_handling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate handling minutes per client and service, with and without pauses, plus the share spent paused."""
    paused_column = "duree_gel_mn"
    total_column = "duree_traitement_mn_global"
    return reshape.group_by_first(
        read_table(spark, data_dir, "tickets").select(
            "client", "service", *DURATION_COLUMNS
        ),
        2,
        count("*").alias("n_tickets"),
        F.sum(safe_add([SLA_DURATION, paused_column])).alias("gross_mn"),
        F.sum(safe_subtract([total_column, paused_column])).alias("net_mn"),
        safe_divide(F.sum(paused_column), F.sum(total_column)).alias("paused_share"),
    )


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of handling time per severity, in hourly buckets from 0 to 24 hours."""
    buckets = histogram(
        read_table(spark, data_dir, "tickets"),
        SLA_DURATION,
        0,
        24 * 60,
        24,
        by=["criticite"],
    )
    return buckets.selectExpr(
        "criticite", "bucket", "int(lower) AS lower_mn", "int(upper) AS upper_mn", "n"
    )


def weekly_closing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed tickets by week of year across all years, filling missing weeks with 0."""
    weeks = generate_series(spark, 53).select(
        col("generated_number").cast("int").alias("week_cloture")
    )
    weekly_counts = (
        read_table(spark, data_dir, "tickets")
        .groupBy("week_cloture")
        .agg(count("*").alias("n"))
    )
    return weeks.join(weekly_counts, "week_cloture", "left").fillna(0, ["n"])


def site_node_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance from each site to its network node."""
    coordinate_columns = "latitude", "longitude", "node_latitude", "node_longitude"
    distances = [
        haversine_distance(*coordinate_columns, unit).alias(f"distance_{unit}")
        for unit in ("mi", "km")
    ]
    return read_table(spark, data_dir, "site_locations").select(
        "client", "site_client", *distances
    )


def url_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path and ``utm_source`` parameter from each page's URL."""
    return read_table(spark, data_dir, "pages").select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_parameter("url", "utm_source").alias("utm_source"),
    )
