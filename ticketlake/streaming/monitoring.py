"""Metrics and alerts maintained incrementally from the update and message streams.

Each job commits its output before updating its state. If it stops between the two writes, the replayed
batch sees the same state as before and completes the work. The ticket snapshot is read once into a narrow
state table, bucketed by key, so that each batch looks up only its own keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    month,
    posexplode,
    sha2,
    unhex,
    when,
)

from ticketlake.functions.dates import hour_start
from ticketlake.functions.maps import json_object
from ticketlake.functions.tickets import is_breach
from ticketlake.ingest.cleaning import get_closed_versions
from ticketlake.operators.execution import (
    cached,
    repartition_if_small,
    with_columns_once,
)
from ticketlake.operators.joins import join_summary, semi_join_with_pushdown
from ticketlake.operators.merge import latest_per_key
from ticketlake.operators.ordering import with_previous
from ticketlake.operators.reshape import union_all
from ticketlake.rules import DEFAULT_RULES, Rules
from ticketlake.schema import SLA_DURATION, TICKET_KEY
from ticketlake.sources.stored import StoredTable
from ticketlake.streaming.batches import (
    open_private_state_table,
    run_micro_batches,
    open_state_table,
)

SLA_GROUP_COLUMNS = ("client", "year_cloture", "month_no")
_SLA_GROUP_SCHEMA = "client string, year_cloture int, month_no int"

# Sentinel arrival value that sorts snapshot rows before any update.
_SNAPSHOT_ARRIVAL = -(2**63)


def sla_count_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of ticket and breach counts per client, stored year and closing month."""
    return open_state_table(
        spark,
        path,
        SLA_GROUP_COLUMNS,
        f"{_SLA_GROUP_SCHEMA}, n_tickets bigint, n_breaches bigint",
    )


def alert_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of raised and cleared breach alerts, keyed by the triggering update's ``arrival``."""
    schema = f"arrival bigint, {TICKET_KEY} string, client string, alert string, {SLA_DURATION} int"
    return open_state_table(spark, path, ["arrival"], schema)


def feed_health_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of hourly metrics for the message topic."""
    schema = "hour_start timestamp_ntz, n_messages bigint, n_malformed bigint, n_resent bigint, n_files bigint"
    return open_state_table(spark, path, ["hour_start"], schema)


def maintain_sla_counts(
    updates_df: DataFrame,
    tickets_df: DataFrame,
    counts_table: StoredTable,
    checkpoint: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Incrementally maintain monthly ticket and breach counts, starting from the fixed snapshot ``tickets_df``.

    A newer closed version retracts its ticket from the old group and adds it to the new one, so a batch
    rewrites only the affected groups. Versions older than the current one are ignored.
    """
    state_cols = (TICKET_KEY, "arrival", *SLA_GROUP_COLUMNS, "breached")
    state_table = open_private_state_table(
        counts_table.spark, f"{checkpoint}/states", [TICKET_KEY]
    )
    state_table.seed(
        _snapshot_to_sla_states(tickets_df, rules).select(*state_cols), tickets_df
    )
    if not counts_table.exists():
        counts_table.seed(
            _sum_counts(_to_count_deltas(state_table.read(), 1)), state_table.read()
        )

    def update_counts(batch_df: DataFrame, label: str) -> None:
        stored_states_df = semi_join_with_pushdown(
            state_table.read_unmerged(), batch_df, [TICKET_KEY]
        )
        with cached(
            latest_per_key(stored_states_df, [TICKET_KEY], ["arrival"])
        ) as old_states_df:
            versions_df = old_states_df.unionByName(batch_df)
            new_states_df = latest_per_key(versions_df, [TICKET_KEY], ["arrival"])
            stored_counts_df = semi_join_with_pushdown(
                counts_table.read(), versions_df, SLA_GROUP_COLUMNS
            )
            totals_df = _sum_counts(
                union_all(
                    [
                        stored_counts_df,
                        _to_count_deltas(new_states_df, 1),
                        _to_count_deltas(old_states_df, -1),
                    ]
                )
            )
            counts_table.upsert(totals_df, label, deleted=col("n_tickets") == 0)
            state_table.upsert(new_states_df, label)

    run_micro_batches(
        _to_sla_states(get_closed_versions(updates_df, rules), rules).select(
            *state_cols
        ),
        update_counts,
        checkpoint,
        every,
    )


def emit_breach_alerts(
    updates_df: DataFrame,
    tickets_df: DataFrame,
    alerts_table: StoredTable,
    checkpoint: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Emit an alert whenever a closed version changes a ticket's SLA breach status.

    Initial state comes from the snapshot ``tickets_df``. In-order updates only ever add alerts. An out-of-order
    update is inserted into its ticket's version history, which may add or retract the next version's alert,
    so the result does not depend on micro-batch boundaries.
    """
    state_cols = (TICKET_KEY, "arrival", "client", SLA_DURATION, "breached")
    state_table = open_private_state_table(
        alerts_table.spark, f"{checkpoint}/states", [TICKET_KEY, "arrival"]
    )
    state_table.seed(
        _snapshot_to_sla_states(tickets_df, rules).select(*state_cols), tickets_df
    )

    def update_alerts(batch_df: DataFrame, label: str) -> None:
        min_arrival_df = batch_df.groupBy(TICKET_KEY).agg(
            F.min("arrival").alias("earliest")
        )
        history_df = join_summary(
            semi_join_with_pushdown(
                state_table.read_unmerged(), batch_df, [TICKET_KEY]
            ),
            min_arrival_df,
            [TICKET_KEY],
        )
        versions_by_role = {
            "before": latest_per_key(
                history_df.where("arrival < earliest"), [TICKET_KEY], ["arrival"]
            ),
            "known": history_df.where("arrival >= earliest"),
            "new": batch_df,
        }
        versions_df = union_all(
            df.select(*state_cols, lit(role).alias("role"))
            for role, df in versions_by_role.items()
        )
        versions_df = versions_df.groupBy(*state_cols).agg(F.min("role").alias("role"))
        transitions_df = with_previous(
            versions_df, [TICKET_KEY], ["arrival"], was_breached="breached"
        ).where("role != 'before'")
        status_changed = expr("breached != coalesce(was_breached, false)")
        candidates_df = transitions_df.withColumn(
            "alert", when(col("breached"), "raised").otherwise("cleared")
        )
        alerts_table.upsert(
            candidates_df.where(status_changed | (col("role") == "known")),
            label,
            deleted=~status_changed,
        )
        state_table.upsert(
            transitions_df.where("role = 'new'").select(*state_cols), label
        )

    run_micro_batches(
        _to_sla_states(get_closed_versions(updates_df, rules), rules).select(
            *state_cols
        ),
        update_alerts,
        checkpoint,
        every,
    )


def monitor_feed_health(
    messages_df: DataFrame,
    health_table: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Count messages, malformed payloads, resends and source files per hour, including late-arriving data.

    Distinct counts are not additive across batches, so digests of each hour's payloads and file names are
    kept as state, and a batch adds only the digests not yet seen for that hour.
    """
    keys = ["hour_start", "is_file", "digest"]
    seen_schema = "hour_start timestamp_ntz, is_file int, digest binary"
    seen_table = open_private_state_table(
        health_table.spark, f"{checkpoint}/seen", keys, seen_schema
    )

    def update_metrics(batch_df: DataFrame, label: str) -> None:
        with cached(_compute_message_digests(batch_df)) as digests_df:
            hour_bounds = digests_df.agg(
                F.min("hour_start").cast("string"), F.max("hour_start").cast("string")
            ).first()
            # Literal bounds are pushed down to the scan, which skips the state of other hours.
            in_range = col("hour_start").between(
                *[lit(bound).cast("timestamp_ntz") for bound in hour_bounds]
            )
            exploded_df = digests_df.select(
                "hour_start",
                posexplode(array("payload", "file")).alias("is_file", "digest"),
            )
            new_digests_df = (
                exploded_df.dropna()
                .distinct()
                .join(seen_table.read_unmerged().where(in_range), keys, "left_anti")
            )
            metrics_df = (
                health_table.read()
                .where(in_range)
                .join(
                    digests_df.select("hour_start").distinct(),
                    "hour_start",
                    "left_semi",
                )
                .union(
                    digests_df.selectExpr(
                        "hour_start",
                        "1",
                        "int(is_malformed)",
                        "int(payload IS NOT NULL)",
                        "0",
                    )
                )
                .union(
                    new_digests_df.selectExpr(
                        "hour_start", "0", "0", "is_file - 1", "is_file"
                    )
                )
            )
            agg_exprs = [F.sum(name).alias(name) for name in metrics_df.columns[1:]]
            health_table.upsert(metrics_df.groupBy("hour_start").agg(*agg_exprs), label)
            seen_table.upsert(new_digests_df, label)

    run_micro_batches(
        messages_df.select("sent_at", "payload"), update_metrics, checkpoint, every
    )


def _to_sla_states(versions_df: DataFrame, rules: Rules) -> DataFrame:
    return versions_df.withColumns(
        {"month_no": month("date_cloture"), "breached": is_breach(rules)}
    )


def _snapshot_to_sla_states(tickets_df: DataFrame, rules: Rules) -> DataFrame:
    return _to_sla_states(tickets_df, rules).withColumn(
        "arrival", lit(_SNAPSHOT_ARRIVAL)
    )


def _to_count_deltas(states_df: DataFrame, sign: int) -> DataFrame:
    breach_delta = when(col("breached"), sign).otherwise(0)
    return states_df.select(
        *SLA_GROUP_COLUMNS,
        lit(sign).alias("n_tickets"),
        breach_delta.alias("n_breaches"),
    ).dropna()


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*SLA_GROUP_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in ("n_tickets", "n_breaches")]
    )


def _compute_message_digests(messages_df: DataFrame) -> DataFrame:
    return with_columns_once(
        repartition_if_small(messages_df), fields=json_object("payload")
    ).select(
        hour_start("sent_at").alias("hour_start"),
        col("fields").isNull().alias("is_malformed"),
        unhex(sha2("payload", 256)).alias("payload"),
        unhex(sha2(col("fields")["source_file"], 256)).alias("file"),
    )
