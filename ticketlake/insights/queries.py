"""Entry points that run each analysis with default settings on the tickets in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketlake.insights import availability, estimates, recurrence, themes
from ticketlake.sources.tables import read_table


def reopened_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets that reports treat as closed but that the update feed has since reopened."""
    updates = read_table(spark, data_dir, "ticket_updates")
    return recurrence.reopened_tickets(read_table(spark, data_dir, "tickets"), updates)


def repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites where the same root cause recurred within 30 days."""
    return recurrence.repeat_incidents(read_table(spark, data_dir, "tickets"))


def related_ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ticket to a group of related tickets that represents one underlying event."""
    return recurrence.related_ticket_groups(read_table(spark, data_dir, "tickets"))


def client_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client names that share lines and therefore probably refer to the same client."""
    return recurrence.client_name_groups(read_table(spark, data_dir, "tickets"))


def site_monthly_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downtime and availability per site and month."""
    return availability.site_monthly_downtime(read_table(spark, data_dir, "tickets"))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily open ticket count per service from January 2020 through June 2025."""
    return availability.daily_open_backlog(
        read_table(spark, data_dir, "tickets"), date(2020, 1, 1), date(2025, 7, 1)
    )


def handling_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 handling times per client and severity."""
    return estimates.handling_time_percentiles(read_table(spark, data_dir, "tickets"))


def distinct_sites_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients and sites affected per month, per year and overall."""
    return estimates.distinct_sites_affected(read_table(spark, data_dir, "tickets"))


def frequent_client_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (client, root cause) pairs that account for at least 0.5% of tickets."""
    return estimates.frequent_client_problems(read_table(spark, data_dir, "tickets"))


def recurring_description_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 symptoms in each client's ticket descriptions."""
    return themes.client_themes(read_table(spark, data_dir, "tickets"))
