"""Entry points that run the warehouse models and jobs against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators.execution import repartition_if_small
from ticketlake.quality.suite import report_failures
from ticketlake.session import new_work_folder
from ticketlake.sources.tables import read_table
from ticketlake.warehouse import build, dashboards, models


def stg_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view used by downstream models."""
    return models.stg_tickets(read_table(spark, data_dir, "tickets"))


def dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client dimension, with one row per client site."""
    return models.dim_client(stg_tickets(spark, data_dir))


def dim_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service dimension (services, offers and SLAs)."""
    return models.dim_service(stg_tickets(spark, data_dir))


def dim_probleme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the problem dimension (root causes and severities)."""
    return models.dim_probleme(stg_tickets(spark, data_dir))


def dim_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolution dimension (support levels and resolution actions)."""
    return models.dim_resolution(stg_tickets(spark, data_dir))


def fct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket fact table."""
    return models.fct_tickets(stg_tickets(spark, data_dir))


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse, log any failed data quality checks and return all check results."""
    results_df = build.build_warehouse(
        read_table(spark, data_dir, "tickets"), new_work_folder(spark, "warehouse")
    )
    report_failures(results_df)
    return results_df


def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, upsert the ticket updates into it and return the inserted or updated rows."""
    fact_table = build.get_warehouse_table(
        spark, new_work_folder(spark, "warehouse"), build.FACT_TABLE
    )
    fact_table.replace(
        models.fct_tickets(repartition_if_small(stg_tickets(spark, data_dir)))
    )
    return build.refresh_fact(read_table(spark, data_dir, "ticket_updates"), fact_table)


def star_quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket volume and service quality metrics by quarter, client segment and service."""
    staged = stg_tickets(spark, data_dir)
    return dashboards.build_quarterly_summary(
        staged, models.dim_client(staged), models.dim_date(spark)
    )


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily counts of new tickets."""
    return dashboards.build_calendar_activity(
        fct_tickets(spark, data_dir), models.dim_date(spark)
    )


def check_repeated_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate dimension keys that would cause fan-out in dashboard joins."""
    return dashboards.find_duplicate_dimension_keys(stg_tickets(spark, data_dir))
