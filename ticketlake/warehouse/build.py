"""Full warehouse rebuild, data quality checks and incremental fact table refresh."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, substring_index, when

from ticketlake.ingest.batches import latest_versions
from ticketlake.ingest.cleaning import get_closed_versions
from ticketlake.operators.execution import checkpoint, repartition_if_small
from ticketlake.operators.joins import semi_join
from ticketlake.operators.reshape import union_all
from ticketlake.quality.suite import Check, run_checks
from ticketlake.rules import DEFAULT_RULES, Rules
from ticketlake.schema import TICKET_KEY
from ticketlake.session import run_in_parallel
from ticketlake.sources.stored import StoredTable
from ticketlake.warehouse import models

STAGING_VIEW = "stg_tickets"
FACT_TABLE = "fct_tickets"
CHECK_RESULTS_TABLE = "check_results"


def _make_column_check(
    model: str, column: str, check_type: str, **check_args: str
) -> Check:
    return Check(
        f"{column}.{check_type}", model, check_type, {"column": column, **check_args}
    )


WAREHOUSE_CHECKS = (
    _make_column_check("dim_client", "dim_client_id", "unique"),
    _make_column_check("dim_client", "dim_client_id", "not_null"),
    _make_column_check("dim_client", "client", "not_null"),
    _make_column_check("dim_date", "dim_date_id", "unique"),
    _make_column_check("dim_date", "dim_date_id", "not_null"),
    _make_column_check("dim_date", "date_complete", "unique"),
    _make_column_check("dim_date", "date_complete", "not_null"),
    _make_column_check(FACT_TABLE, "ticket_id", "unique"),
    _make_column_check(FACT_TABLE, "ticket_id", "not_null"),
    _make_column_check(
        FACT_TABLE,
        "dim_client_id",
        "relationships",
        to="dim_client",
        field="dim_client_id",
    ),
    _make_column_check(
        FACT_TABLE,
        "dim_date_creation_id",
        "relationships",
        to="dim_date",
        field="dim_date_id",
    ),
)


def get_warehouse_table(
    spark: SparkSession, warehouse_dir: str, table_name: str
) -> StoredTable:
    """Return the named table in the warehouse directory."""
    return StoredTable(
        spark,
        f"{warehouse_dir}/{table_name}",
        [TICKET_KEY] if table_name == FACT_TABLE else [],
    )


def build_warehouse(
    tickets: DataFrame, warehouse_dir: str, unique_keys: bool = False
) -> DataFrame:
    """Rebuild the five dimensions and the fact table in parallel, then run the checks and return their results.

    Each table is replaced only once its new data is fully written, and a failed check does not roll it back.
    ``unique_keys`` deduplicates every dimension by key, for dashboards that join on all of them.
    """
    spark = tickets.sparkSession
    staged = models.stg_tickets(tickets)
    staged.createOrReplaceTempView(STAGING_VIEW)
    builders = {
        FACT_TABLE: lambda: models.fct_tickets(repartition_if_small(staged)),
        "dim_client": partial(models.dim_client, staged),
        "dim_service": partial(models.dim_service, staged, unique_keys),
        "dim_probleme": partial(models.dim_probleme, staged, unique_keys),
        "dim_resolution": partial(models.dim_resolution, staged, unique_keys),
        "dim_date": partial(models.dim_date, spark),
    }

    def write_table(name: str) -> DataFrame:
        table = get_warehouse_table(spark, warehouse_dir, name)
        table.replace(builders[name]())
        return table.read()

    tables = dict(
        zip(
            builders,
            run_in_parallel(spark, [partial(write_table, name) for name in builders]),
        )
    )
    results_table = get_warehouse_table(spark, warehouse_dir, CHECK_RESULTS_TABLE)
    results_table.replace(run_warehouse_checks(tables))
    return results_table.read()


def run_warehouse_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``WAREHOUSE_CHECKS`` and return one row per check with ``n_rows``, ``failures`` and a pass/fail status."""
    row_counts_df = union_all(
        tables[model].agg(lit(model).alias("table_name"), count("*").alias("n_rows"))
        for model in dict.fromkeys(check.table for check in WAREHOUSE_CHECKS)
    )
    return (
        run_checks(tables, WAREHOUSE_CHECKS)
        .join(row_counts_df, "table_name")
        .select(
            col("table_name").alias("model"),
            substring_index("check_name", ".", 1).alias("column_name"),
            substring_index("check_name", ".", -1).alias("check_name"),
            "n_rows",
            "failures",
            when(col("status") == "pass", "pass").otherwise("fail").alias("status"),
        )
    )


def refresh_fact(
    updates: DataFrame, fact_table: StoredTable, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert a batch of ticket versions into the fact table, writing only new or changed rows.

    Returns the upserted rows with a ``change`` column set to ``insert`` or ``update``.
    """
    incoming_df = models.fct_tickets(
        models.stg_tickets(latest_versions(get_closed_versions(updates, rules)))
    )
    existing_df = semi_join(fact_table.read(), updates, [TICKET_KEY]).select(
        TICKET_KEY, struct(*incoming_df.columns).alias("stored")
    )
    diff_df = incoming_df.join(existing_df, TICKET_KEY, "left").where(
        ~struct(*incoming_df.columns).eqNullSafe(col("stored"))
    )
    change_type = when(col("stored").isNull(), "insert").otherwise("update")
    changes_df = checkpoint(
        diff_df.select(*incoming_df.columns, change_type.alias("change"))
    )
    fact_table.upsert(changes_df.drop("change"))
    return changes_df
