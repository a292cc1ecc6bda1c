"""Aggregates built on mergeable sketches and counts, which support partial aggregation before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    percentile_approx,
    xxhash64,
    year,
)

from ticketlake.schema import SLA_DURATION

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 HyperLogLog registers give a standard error under 1%, and near-exact counts at low cardinality.
HLL_REGISTER_BITS = 14


def handling_time_percentiles(
    tickets: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate handling time percentiles per client and severity, using observed values without interpolation."""
    estimates = percentile_approx(
        SLA_DURATION, list(PERCENTILES.values()), int(1 / rank_error)
    )
    return (
        tickets.where(col(SLA_DURATION).isNotNull())
        .groupBy("client", "criticite")
        .agg(
            count("*").alias("n"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)]
        )
    )


def distinct_sites_affected(tickets: DataFrame) -> DataFrame:
    """Estimate the number of distinct clients and sites with a closed ticket per month, per year and overall.

    HyperLogLog sketches are built once per month, then unioned for the yearly and grand totals, so a site
    that appears in several months is counted once.
    """
    distinct_keys = {
        "approx_clients": ["client"],
        "approx_sites": ["client", "site_client"],
    }
    sketches = [
        hll_sketch_agg(xxhash64(*key), HLL_REGISTER_BITS).alias(name)
        for name, key in distinct_keys.items()
    ]
    monthly_sketches = (
        tickets.dropna(subset=["client", "site_client", "date_cloture"])
        .groupBy(
            year("date_cloture").alias("year"), month("date_cloture").alias("month_no")
        )
        .agg(count("*").alias("n_tickets"), *sketches)
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct_keys
    ]
    return monthly_sketches.rollup("year", "month_no").agg(
        F.sum("n_tickets").alias("n_tickets"), *estimates
    )


def frequent_client_problems(tickets: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the (client, root cause) pairs that account for at least ``min_share`` of the ``n_total`` tickets.

    Partial aggregation makes frequent pairs cheap to count, so ``approx_n`` is an exact count.
    """
    pairs = tickets.select("client", "famille_probleme").dropna()
    counts = pairs.groupBy("client", "famille_probleme").agg(
        count("*").alias("approx_n")
    )
    counts_with_total = counts.withColumn(
        "n_total", counts.agg(F.sum("approx_n")).scalar()
    )
    return counts_with_total.where(col("approx_n") / col("n_total") >= min_share)
