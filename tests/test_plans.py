"""Tests for the physical plan properties that determine whether a job scales."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count

from tests.support import get_physical_plan
from ticketlake.operators.joins import (
    MAX_PUSHDOWN_KEYS,
    join_summary,
    semi_join_with_pushdown,
    semi_join,
)
from ticketlake.plans.named import get_named_queries
from ticketlake.quality.tables import check_relationships
from ticketlake.reports.pack import report_pack
from ticketlake.reports.service import COUNTED_REPORTS
from ticketlake.rules import STANDARD_SCOPE
from ticketlake.session import get_shared_folder
from ticketlake.sources.tables import read_table

QUERIES = get_named_queries()


@pytest.fixture
def plan(spark, data_dir, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )
    return lambda name: get_physical_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "stg_tickets",
        "fct_tickets",
        "sla_breaches",
        "check_row_rules",
        "ticket_field_unpivot",
    ],
)
def test_row_level_queries_scan_once_without_shuffle(plan, name):
    assert plan(name).count("FileScan") == 1 and "Exchange" not in plan(name)


def test_reports_use_predicate_pushdown_and_column_pruning(plan):
    pushed_filters = plan("sla_breaches").split("PushedFilters")[1]
    for predicate in (
        "In(year_cloture, [2023,2024])",
        "criticite,Bloquant",
        "GreaterThan(duree_traitement_mn_oceane,240)",
    ):
        assert predicate in pushed_filters
    read_schema = plan("top_sites").split("ReadSchema: struct<")[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "date_cloture",
        "client",
        "site_client",
        "year_cloture",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "monthly_by_severity",
        "daily_open_backlog",
        "repeat_incidents",
        "site_monthly_downtime",
    ],
)
def test_zero_fill_and_sessionization_queries_scan_once_without_join(plan, name):
    assert plan(name).count("FileScan") == 1 and "Join" not in plan(name)


@pytest.mark.parametrize("name", ["top_sites", "dim_client"])
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


@pytest.mark.parametrize(
    "join",
    [
        lambda df, counts_df: join_summary(df, counts_df, ["key"]),
        lambda df, counts_df: semi_join(df, counts_df, ["key"]),
        lambda df, counts_df: check_relationships(df, "key", counts_df, "key"),
    ],
)
def test_hot_key_triggers_skew_join_optimization(spark, settings, join):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "md5(string(id)) AS load"
    )
    joined_df = join(skewed_df, skewed_df.groupBy("key").agg(count("*").alias("n")))
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("size", "is_pushed"), [(20, True), (MAX_PUSHDOWN_KEYS + 1, False)]
)
def test_join_keys_are_pushed_down_only_for_small_batches(
    spark, tmp_path, size, is_pushed
):
    spark.range(5_000).write.parquet(str(tmp_path / "table"))
    result_df = semi_join_with_pushdown(
        spark.read.parquet(str(tmp_path / "table")), spark.range(size), ["id"]
    )
    assert len(result_df.collect()) == size
    assert ("PushedFilters: [In(id" in get_physical_plan(result_df)) == is_pushed


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_counted_reports_in_pack_share_one_scan(spark, data_dir):
    pack_df = report_pack(
        read_table(spark, data_dir, "tickets"), STANDARD_SCOPE, list(COUNTED_REPORTS)
    )
    pack_df.collect()
    assert (
        get_physical_plan(pack_df).split("== Initial Plan ==")[0].count("FileScan") == 1
    )
