"""Helpers for running micro-batches and filtering out stale, late-arriving versions.

The jobs use neither watermarks nor streaming ``dropDuplicates``: a watermark would discard late corrections,
and ``dropDuplicates`` would keep a ticket's earliest version. State is persisted in stored tables instead.
"""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ticketlake.functions.columns import all_of
from ticketlake.operators.merge import latest_per_key
from ticketlake.sources.stored import WRITES_PER_FOLD, StoredTable


def open_state_table(
    spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None
) -> StoredTable:
    """Open a state table that a stream reads and writes in every micro-batch."""
    return StoredTable(spark, path, keys, schema, compact_after=WRITES_PER_FOLD)


def open_private_state_table(
    spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None
) -> StoredTable:
    """Open a state table that only its own stream reads, so superseded versions are deleted automatically."""
    return StoredTable(
        spark, path, keys, schema, compact_after=WRITES_PER_FOLD, expiring=True
    )


def run_micro_batches(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Call ``handler(batch_df, label)`` on the available data and return, or run continuously at ``trigger_interval``.

    A batch replayed after a restart keeps its label, which lets stored tables skip writes that were
    already committed. Labels are unique across streams.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_session = batch_df.sparkSession
        # Streaming queries may disable adaptive query execution, but these are regular batch jobs that rely on it.
        batch_session.conf.set(
            "spark.sql.adaptive.enabled",
            stream_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
        )
        query_id = batch_session.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch_df, f"{query_id}.{batch_id}")

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", f"{checkpoint}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_polling_loop(
    spark: SparkSession, poll: Callable[[], None], poll_interval: str | None
) -> None:
    """Call ``poll`` repeatedly, sleeping for ``poll_interval`` between calls, or just once if it is None."""
    poll()
    while poll_interval is not None:
        time.sleep(
            spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
                poll_interval
            ).intervalMs()
            / 1000
        )
        poll()


class LatestVersionTracker:
    """Track each key's high-water mark in the stream, so that a late, older version cannot overwrite a newer one."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str],
    ):
        self.table = open_private_state_table(spark, path, keys)
        self.keys = list(keys)
        self.order = list(order_by)

    def unseen(self, versions_df: DataFrame) -> DataFrame:
        """Return the versions that are newer than the recorded version of their key.

        Only state rows at or after the batch's minimum ordering value are relevant. That filter is pushed down
        to the Parquet scan, so no state rows are read as long as batches arrive in order.
        """
        if not self.table.exists():
            return versions_df
        order_field = versions_df.schema[self.order[0]]
        (lower_bound,) = versions_df.agg(F.min(order_field.name).cast("string")).first()
        recent_df = self.table.read_unmerged().where(
            col(order_field.name) >= lit(lower_bound).cast(order_field.dataType)
        )
        seen_df = latest_per_key(recent_df, self.keys, self.order).alias("seen")
        keys_match = all_of(
            [col(f"seen.{key}").eqNullSafe(col(f"new.{key}")) for key in self.keys]
        )
        seen_order, new_order = (
            struct(*[f"{side}.{name}" for name in self.order])
            for side in ("seen", "new")
        )
        return versions_df.alias("new").join(
            seen_df, keys_match & (seen_order >= new_order), "left_anti"
        )

    def winners(self, versions_df: DataFrame) -> DataFrame:
        """Return the latest version of each key, if it is newer than the recorded version."""
        return latest_per_key(self.unseen(versions_df), self.keys, self.order)

    def record(self, latest_df: DataFrame, label: str) -> None:
        """Mark the versions in ``latest_df`` as processed. Call this last, after their output is committed."""
        self.table.upsert(latest_df.select(*self.order, *self.keys), label)
