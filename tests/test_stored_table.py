"""Tests for StoredTable: merge-on-read, idempotent replays, failed writes and compaction."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, raise_error, upper

from tests.support import get_physical_plan, collect_sorted_rows
from ticketlake.operators.execution import measure_size_bytes, repartition_if_small
from ticketlake.operators.joins import semi_join_with_pushdown
from ticketlake.sources.folders import HadoopPath
from ticketlake.sources.stored import StoredTable
from ticketlake.streaming.batches import run_micro_batches

SCHEMA = "v string, k int"


@pytest.fixture
def frame(spark):
    return lambda **values: spark.createDataFrame(list(values.items()), SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table", ["k"], SCHEMA)


def test_read_returns_latest_upsert_and_excludes_deleted_keys(spark, table, frame):
    assert table.read().isEmpty() and not table.exists()
    table.replace(frame(a=1, b=2, c=3))
    table.upsert(frame(d=2, e=4))
    table.upsert(frame(f=2, gone=3), deleted=col("v") == "gone")
    reopened_table = StoredTable(spark, table.path)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(reopened_table.read())
        == [("a", 1), ("e", 4), ("f", 2)]
    )
    with pytest.raises(ValueError, match="is keyed on"):
        StoredTable(spark, table.path, ["v"])


def test_upsert_with_replayed_label_is_noop(table, frame):
    table.upsert(frame(a=1), "batch.0")
    table.upsert(frame(b=1), "batch.1")
    table.upsert(frame(a=1), "batch.0")
    assert collect_sorted_rows(table.read()) == [("b", 1)]
    assert table.labels() == ["batch.0", "batch.1"]


def test_failed_write_is_not_committed_and_can_be_retried(table, frame):
    table.replace(frame(a=1))
    with pytest.raises(PySparkException):
        table.replace(
            frame(b=2).withColumn("v", raise_error("disk full").cast("string")),
            "second",
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(frame(b=2), "second")
    assert collect_sorted_rows(table.read()) == [("b", 2)]


def test_reads_are_snapshot_isolated(table, frame):
    table.replace(frame(a=1))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("v", upper("v")))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("A", 1)],
    )


def test_start_from_does_not_modify_source_files(spark, table, frame, tmp_path):
    source_path = str(tmp_path / "source")
    frame(a=1, b=2).write.parquet(source_path)
    table.start_from(source_path).upsert(frame(c=2))
    assert collect_sorted_rows(StoredTable(spark, table.path, ["k"]).read()) == [
        ("a", 1),
        ("c", 2),
    ]
    assert collect_sorted_rows(spark.read.parquet(source_path)) == [("a", 1), ("b", 2)]
    with pytest.raises(FileExistsError):
        table.start_from(source_path)


def test_compaction_preserves_rows_and_superseded_versions(table, frame):
    table.upsert(frame(a=1, b=2))
    table.upsert(frame(c=2))
    table.compact(cluster_by=["v"])
    table.upsert(frame(d=1))
    assert collect_sorted_rows(table.read()) == [("c", 2), ("d", 1)]
    assert [Path(path).is_dir() for path in table.superseded()] == [True, True]


def test_auto_compaction_preserves_labels(spark, frame, tmp_path):
    table = StoredTable(spark, tmp_path, compact_after=2)
    for label in ("a", "b", "c", "b"):
        table.append(frame(**{label: 1}), label)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1), ("c", 1)]
    assert len(table.superseded()) == 2


def test_append_only_table_keeps_duplicate_rows(spark, frame, tmp_path):
    log_table = StoredTable(spark, tmp_path / "log")
    with pytest.raises(FileNotFoundError):
        log_table.read()
    log_table.append(frame(a=1), "first")
    log_table.append(frame(a=1, b=1), "second")
    assert collect_sorted_rows(log_table.read()) == [("a", 1), ("a", 1), ("b", 1)]
    assert collect_sorted_rows(log_table.read_batch("first")) == [("a", 1)]
    with pytest.raises(ValueError, match="no keys"):
        log_table.upsert(frame(a=1))
    with pytest.raises(ValueError, match="label"):
        log_table.append(frame(a=1), "../elsewhere")


def make_numbers_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "sha2(string(id), 256) AS v", "int(id) AS k"
    )


def test_merge_on_read_does_not_shuffle_compacted_rows(
    spark, settings, frame, tmp_path
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    table = StoredTable(spark, tmp_path / "an odd 'name' 100%", ["k"], SCHEMA)
    table.upsert(make_numbers_df(spark, 1_000))
    table.compact()
    table.upsert(frame(new=7, added=-1))
    merged_df = StoredTable(spark, table.path).read()
    assert get_physical_plan(merged_df).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_physical_plan(merged_df)
    assert merged_df.count() == 1_001 and collect_sorted_rows(
        merged_df.where("k = 7")
    ) == [("new", 7)]
    assert spark.catalog.listTables(pattern="ticketlake_buckets*") == []


def test_compaction_sizes_buckets_by_uncompressed_bytes(spark, table):
    table.upsert(
        spark.range(2_000).selectExpr("repeat('x', 1000) AS v", "int(id) AS k")
    )
    with patch("ticketlake.sources.stored.BUCKET_BYTES", 100_000):
        table.compact()
    bytes_per_file = [
        size
        for _, size in table.read()
        .groupBy("_metadata.file_name")
        .agg(F.sum(length("v")))
        .collect()
    ]
    assert sum(bytes_per_file) == 2_000_000 and max(bytes_per_file) < 150_000


def test_measure_size_bytes_handles_nulls_and_nested_types(spark):
    schema = "`a.b` string, content binary, words array<string>, n int"
    df = spark.createDataFrame(
        [("é", b"\xff\x00\xfe", ["abc"], 1), (None, None, None, None)], schema
    )
    assert measure_size_bytes(df) == 2 * 4 * 8 + 2 + 3 + len("[abc]")
    assert measure_size_bytes(df.where("n IS NULL")) == 4 * 8
    assert measure_size_bytes(df.limit(0)) == 0


def test_compaction_handles_glob_characters_in_path(spark, frame, tmp_path):
    table = StoredTable(spark, tmp_path / "table [1]", ["k"], SCHEMA)
    table.upsert(frame(a=1, b=2))
    table.compact()
    table.upsert(frame(c=2))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("c", 2)]


def test_repartitioning_merged_table_triggers_no_spark_job(spark, table, frame):
    table.replace(frame(a=1))
    table.upsert(frame(b=2))
    merged_df = table.read()
    tracker = spark.sparkContext.statusTracker()
    jobs_before = tracker.getJobIdsForGroup()
    repartition_if_small(merged_df)
    assert set(tracker.getJobIdsForGroup()) <= set(jobs_before)


def test_small_changes_are_compacted_without_full_rewrite(spark, frame, tmp_path):
    base_df = make_numbers_df(spark, 20_000)
    table = StoredTable(spark, tmp_path, ["k"], SCHEMA, compact_after=2).seed(
        base_df, base_df
    )
    for changes_df in (frame(a=1, b=2), frame(c=1, gone=3), frame(d=2)):
        table.upsert(changes_df, deleted=col("v") == "gone")
    assert collect_sorted_rows(table.read().where("k BETWEEN 1 AND 3")) == [
        ("c", 1),
        ("d", 2),
    ]
    assert (
        len(list(tmp_path.glob("*-full-*"))),
        len(list(tmp_path.glob("*-folded-*"))),
    ) == (1, 2)
    table.upsert(base_df.where("k > 9000"))
    assert not table.has_changes() and table.read().count() == 19_999


def test_small_batch_lookup_skips_pages_of_large_table(spark, table, frame):
    base_df = spark.range(2_000_000).selectExpr("'' AS v", "int(id) AS k")
    matched_df = semi_join_with_pushdown(
        table.seed(base_df, base_df).read_unmerged(), frame(wanted=1_234_567), ["k"]
    )
    assert len(matched_df.collect()) == 1
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = status_store.executionsList().last().stages().mkString(",").split(",")
    get_last_attempt = spark.sparkContext._jsc.sc().statusStore().lastStageAttempt
    assert (
        sum(get_last_attempt(int(stage_id)).inputRecords() for stage_id in stage_ids)
        < 200_000
    )


def test_stream_reads_only_committed_appends_and_respects_batch_limit(
    spark, frame, tmp_path
):
    log_table = StoredTable(spark, tmp_path / "log", schema=SCHEMA)
    batch_sizes = []
    for key in range(3):
        log_table.append(frame(a=key).coalesce(1))
    with patch.object(
        HadoopPath, "rename", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        log_table.append(frame(unfinished=9))
    run_micro_batches(
        log_table.stream(files_per_batch=2),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        str(tmp_path / "progress"),
    )
    assert batch_sizes == [2, 1]


def test_expiring_table_removes_only_its_own_superseded_versions(spark, tmp_path):
    StoredTable(spark, tmp_path, ["k"], SCHEMA).upsert(
        spark.sql("SELECT 'earlier run' AS v, -1 AS k"), "earlier"
    )
    table = StoredTable(spark, tmp_path, ["k"], SCHEMA, compact_after=2, expiring=True)
    version_counts = []
    for batch_id in range(8):
        snapshot_df = table.read()
        table.upsert(spark.sql(f"SELECT '{batch_id}' AS v, 0 AS k"), f"batch{batch_id}")
        version_counts.append(len(list(tmp_path.glob("0*"))))
    assert max(version_counts[4:]) <= max(version_counts[:4]) and collect_sorted_rows(
        snapshot_df
    ) == [("6", 0), ("earlier run", -1)]

    reopened_table = StoredTable(spark, tmp_path, ["k"], SCHEMA)
    reopened_table.upsert(spark.sql("SELECT 'replayed' AS v, 0 AS k"), "batch7")
    assert collect_sorted_rows(reopened_table.read()) == [("7", 0), ("earlier run", -1)]
    assert (
        "earlier" in reopened_table.labels() and "batch0" not in reopened_table.labels()
    )
