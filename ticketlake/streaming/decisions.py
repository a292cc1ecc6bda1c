"""Apply a stream of decisions on queued edits to the ticket table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ticketlake.corrections.changes import pending
from ticketlake.corrections.patches import merge_patches, upsert_patches
from ticketlake.corrections.workflow import validate_queue, get_first_decisions
from ticketlake.operators.execution import cached
from ticketlake.operators.joins import semi_join_with_pushdown, semi_join
from ticketlake.schema import TICKET_KEY
from ticketlake.session import run_in_parallel
from ticketlake.sources.stored import StoredTable
from ticketlake.streaming.batches import open_private_state_table, run_micro_batches

VERDICTS_SCHEMA = "edit_id bigint, first_approval bigint, first_rejection bigint"


def follow_decisions(
    decisions_df: DataFrame,
    queue_df: DataFrame,
    originals_df: DataFrame,
    corrected_table: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Incrementally apply approved edits to ``corrected_table``, which must start out equal to ``originals_df``.

    A pending edit applies if its first approval precedes any rejection. A late-arriving rejection can
    therefore revert an edit, so each ticket affected by a batch is rebuilt from its original row.
    The required parts of ``queue_df`` and ``originals_df`` are copied into the checkpoint once, bucketed by key
    for per-batch lookups. Only each edit's first approval and first rejection are kept as decision state.
    """
    spark = corrected_table.spark
    targets_table = StoredTable(spark, f"{checkpoint}/targets", ["edit_id"])
    edits_table = StoredTable(spark, f"{checkpoint}/edits", [TICKET_KEY, "edit_id"])
    originals_table = StoredTable(spark, f"{checkpoint}/originals", [TICKET_KEY])
    if not all(
        table.exists() for table in (targets_table, edits_table, originals_table)
    ):
        valid_edits_df = (
            pending(validate_queue(queue_df, originals_df))
            .where("refusal IS NULL")
            .select("edit_id", TICKET_KEY, "patch")
        )
        seed_tasks = [
            lambda: targets_table.seed(valid_edits_df.drop("patch"), queue_df),
            lambda: edits_table.seed(valid_edits_df, queue_df),
            lambda: originals_table.seed(
                semi_join(originals_df, valid_edits_df, [TICKET_KEY]), queue_df
            ),
        ]
        run_in_parallel(spark, seed_tasks)
    verdicts_table = open_private_state_table(
        spark, f"{checkpoint}/verdicts", ["edit_id"], VERDICTS_SCHEMA
    )

    def rebuild_affected_tickets(batch_df: DataFrame, label: str) -> None:
        with cached(get_first_decisions(batch_df)) as new_verdicts_df:
            stored_verdicts_df = semi_join_with_pushdown(
                verdicts_table.read_unmerged(), new_verdicts_df, ["edit_id"]
            )
            verdicts_table.upsert(
                _get_earliest_verdicts(stored_verdicts_df.unionByName(new_verdicts_df)),
                label,
            )
            with (
                cached(
                    semi_join_with_pushdown(
                        targets_table.read(), new_verdicts_df, ["edit_id"]
                    )
                    .select(TICKET_KEY)
                    .distinct()
                ) as affected_keys_df,
                cached(
                    semi_join_with_pushdown(
                        edits_table.read(), affected_keys_df, [TICKET_KEY]
                    )
                ) as related_edits_df,
            ):
                verdicts_df = _get_earliest_verdicts(
                    semi_join_with_pushdown(
                        verdicts_table.read_unmerged(), related_edits_df, ["edit_id"]
                    )
                )
                approved_df = verdicts_df.where(
                    "first_approval <= coalesce(first_rejection, first_approval)"
                )
                active_patches_df = merge_patches(
                    related_edits_df.join(approved_df, "edit_id", "left_semi"),
                    "edit_id",
                )
                patches_df = affected_keys_df.join(
                    active_patches_df, TICKET_KEY, "left"
                )
                stale_keys_df = _get_patched_ticket_keys(related_edits_df).subtract(
                    _get_patched_ticket_keys(active_patches_df)
                )
                upsert_patches(
                    corrected_table,
                    semi_join_with_pushdown(
                        originals_table.read(), affected_keys_df, [TICKET_KEY]
                    ),
                    patches_df,
                    label,
                    stale_keys_df,
                )

    run_micro_batches(
        decisions_df.select("decision_id", "edit_id", "verdict"),
        rebuild_affected_tickets,
        checkpoint,
        every,
    )


def _get_earliest_verdicts(verdicts_df: DataFrame) -> DataFrame:
    return verdicts_df.groupBy("edit_id").agg(
        *[F.min(name).alias(name) for name in ("first_approval", "first_rejection")]
    )


def _get_patched_ticket_keys(edits_df: DataFrame) -> DataFrame:
    return edits_df.select(col("patch")[TICKET_KEY].alias(TICKET_KEY)).dropna()
