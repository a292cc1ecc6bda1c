"""Dashboard queries over the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, to_date

from ticketlake.functions.numeric import safe_divide
from ticketlake.operators.reshape import union_all
from ticketlake.quality.groups import check_unique_combination
from ticketlake.warehouse import models


def build_quarterly_summary(
    staged: DataFrame, dim_client: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Aggregate ticket counts, SLAs met and mean restore time by creation quarter, client segment and service.

    Tickets are pre-aggregated per site so that high-volume sites do not skew the client dimension join.
    To avoid double counting, the join uses the natural key (two sites can share a surrogate key) and the
    service is read from the ticket (the service dimension has duplicate keys).
    """
    # Broadcast the date dimension: it has one row per day regardless of ticket volume.
    with_dates_df = staged.join(
        broadcast(dim_date), to_date("date_creation") == col("dim_date_id")
    )
    measures = {
        "n_tickets": count("*"),
        "n_working_day": count_if("est_jour_ouvre"),
        "n_gtr_met": count_if(col("gtr_respectee") == 1),
        "n_restored": count("duree_retablissement_mn"),
        "restore_mn": F.sum("duree_retablissement_mn"),
    }
    site_totals_df = with_dates_df.groupBy(
        *models.DIM_CLIENT.hashed, "annee", "trimestre", "service"
    ).agg(*[measure.alias(name) for name, measure in measures.items()])
    return (
        site_totals_df.join(dim_client, list(models.DIM_CLIENT.hashed))
        .groupBy("annee", "trimestre", "categ", "service")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_tickets", "n_working_day", "n_gtr_met")
            ],
            safe_divide(F.sum("restore_mn"), F.sum("n_restored")).alias(
                "avg_restore_mn"
            ),
        )
    )


def build_calendar_activity(fact_df: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return every day in the date dimension with the number of tickets created and how many of them met the SLA."""
    daily_counts_df = fact_df.groupBy(
        col("dim_date_creation_id").alias("dim_date_id")
    ).agg(
        count("*").alias("n_tickets"),
        count_if(col("gtr_respectee") == 1).alias("n_gtr_met"),
    )
    return dim_date.join(daily_counts_df, "dim_date_id", "left").fillna(
        0, ["n_tickets", "n_gtr_met"]
    )


def find_duplicate_dimension_keys(staged: DataFrame) -> DataFrame:
    """Return duplicate dimension keys and the ``extra_rows`` each would add when joined to the fact table.

    The fan-out is computed from ticket and dimension row counts per key, without running the join.
    """

    def find_duplicates(dimension: models.Dimension) -> DataFrame:
        counts_df = (
            staged.groupBy(*dimension.columns)
            .count()
            .withColumn("dim_id", dimension.key())
        )
        return check_unique_combination(
            counts_df, ["dim_id"], [F.sum("count").alias("n_tickets")]
        ).select(
            lit(dimension.name).alias("model"),
            "dim_id",
            col("n").alias("n_rows"),
            "n_tickets",
            (col("n_tickets") * (col("n") - 1)).alias("extra_rows"),
        )

    return union_all(
        map(
            find_duplicates,
            (models.DIM_SERVICE, models.DIM_PROBLEM, models.DIM_RESOLUTION),
        )
    )
