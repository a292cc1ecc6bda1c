"""Submit ticket edits and apply review decisions.

Both operations update the ticket table and the queue, and no transaction spans the two. Each job therefore
records its outcomes in a write-ahead journal, then applies that entry to each table. If a run is interrupted,
the next run replays its entry. Requests and decisions already in the journal are never reprocessed.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    size,
    struct,
    when,
)

from ticketlake.corrections.changes import (
    APPROVED,
    PENDING,
    REJECTED,
    UI_FIELD_PREFIX,
    edit_digest,
)
from ticketlake.corrections.patches import validate_edits, merge_patches, upsert_patches
from ticketlake.corrections.renumbering import TicketNumberMapping
from ticketlake.functions.columns import first_match
from ticketlake.functions.maps import drop_json_fields
from ticketlake.operators.joins import join_summary, semi_join
from ticketlake.operators.merge import get_upserted_rows
from ticketlake.operators.ordering import with_row_number
from ticketlake.schema import TICKET_KEY
from ticketlake.session import run_in_parallel
from ticketlake.sources.folders import HadoopPath
from ticketlake.sources.stored import StoredTable

ADMIN_ROLE = "admin"


def route_requests(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Assign an ``outcome`` to each submitted request.

    Requests with no changes are marked ``no_change``, and non-admin requests are ``queued``. An admin
    request is either rejected in full as ``no_column``, ``bad_value`` or ``no_ticket``, or marked
    ``applied``.
    """
    validated = validate_edits(
        requests.select("request_id", "user_role", "old_row", "new_row"),
        tickets,
        "request_id",
    )
    existing_keys = semi_join(tickets, validated, [TICKET_KEY]).select(
        TICKET_KEY, lit(True).alias("has_ticket")
    )
    outcome = first_match(
        {
            "no_change": col("n_changes") == 0,
            "queued": ~col("user_role").eqNullSafe(ADMIN_ROLE),
            "no_column": size("patch") == 0,
            "bad_value": col("bad_column").isNotNull(),
            "no_ticket": col("has_ticket").isNull(),
        },
        default="applied",
    )
    return (
        join_summary(validated, existing_keys, [TICKET_KEY])
        .withColumn("outcome", outcome)
        .drop("has_ticket")
    )


def get_first_decisions(decisions: DataFrame) -> DataFrame:
    """Return each edit's ``first_approval`` and ``first_rejection``, the only decisions that affect its status."""
    verdict = col("verdict")
    decision_id = col("decision_id")
    return decisions.groupBy("edit_id").agg(
        F.min(when(verdict == "approve", decision_id)).alias("first_approval"),
        F.min(when(verdict == "reject", decision_id)).alias("first_rejection"),
    )


def validate_queue(queue: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return each queued edit by ``edit_id``, with its patch and any validation error in ``refusal``."""
    edits = queue.select(col("id").alias("edit_id"), "status", "old_row", "new_row")
    validation_error = first_match(
        {
            "no_change": col("n_changes") == 0,
            "missing_ticket": coalesce(TICKET_KEY, lit("")) == "",
            "no_column": size("patch") == 0,
            "bad_value": col("bad_column").isNotNull(),
        }
    )
    return validate_edits(edits, tickets, "edit_id").withColumn(
        "refusal", validation_error
    )


def decide_edits(
    decisions: DataFrame, queue: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute each decision's ``outcome``, as if processed sequentially, and its edit's ``final_status``.

    A rejection always succeeds. An approval requires the edit to still be pending (otherwise the outcome is
    ``not_found``) and to pass validation. Successful approvals include their patch.
    """
    distinct_decisions = decisions.select(
        "decision_id", "edit_id", "verdict"
    ).distinct()
    edits = get_first_decisions(decisions).join(
        validate_queue(queue, tickets), "edit_id", "left"
    )

    def is_before(left_column: str, right_column: str) -> Column:
        return (col(left_column) < col(right_column)).eqNullSafe(True)

    was_pending = col("status").eqNullSafe(PENDING)
    is_valid = col("refusal").isNull()
    is_decided = is_before("first_rejection", "decision_id") | (
        is_valid & is_before("first_approval", "decision_id")
    )
    outcome = (
        when(col("verdict") == "reject", REJECTED)
        .when(
            (col("verdict") == "approve") & was_pending & ~is_decided,
            coalesce("refusal", lit(APPROVED)),
        )
        .otherwise("not_found")
    )
    final_status = (
        when(col("patch").isNotNull() & col("first_rejection").isNotNull(), REJECTED)
        .when(was_pending & is_valid & col("first_approval").isNotNull(), APPROVED)
        .otherwise(col("status"))
    )
    return join_summary(distinct_decisions, edits, ["edit_id"]).select(
        "decision_id",
        "edit_id",
        outcome.alias("outcome"),
        final_status.alias("final_status"),
        TICKET_KEY,
        when(outcome == APPROVED, col("patch")).alias("patch"),
    )


def apply_admin_edits(requests: DataFrame, tickets: StoredTable) -> DataFrame:
    """Apply admin requests to the ticket table and ignore all other requests.

    Returns the table's ``admin_edits`` journal, which records the reason for every rejected request.
    """

    def build_entry(new_requests: DataFrame) -> DataFrame:
        return route_requests(new_requests, tickets.read()).where(
            col("user_role") == ADMIN_ROLE
        )

    journal = tickets.companion("admin_edits")
    return _process_with_journal(
        journal, requests, "request_id", build_entry, partial(_apply_requests, tickets)
    )


def submit_edits(
    requests: DataFrame, tickets: StoredTable, queue: StoredTable
) -> DataFrame:
    """Apply admin requests, queue the others, and return the outcome of every request so far.

    Queued edits are assigned ids above the current maximum, in submission order. A notification about them
    is appended to the queue's ``notices`` table.
    """
    notices = queue.companion("notices")

    def build_entry(new_requests: DataFrame) -> DataFrame:
        is_queued = col("outcome") == "queued"
        payloads = new_requests.select(
            "request_id", struct("utilisateur", "old_row", "new_row").alias("edit")
        )
        routed = route_requests(new_requests, tickets.read()).join(
            payloads, "request_id"
        )
        pruned = routed.withColumn("edit", when(is_queued, col("edit")))
        numbered = with_row_number(pruned, [is_queued.desc(), "request_id"])
        max_id = queue.read().agg(coalesce(F.max("id"), lit(0))).scalar()
        return numbered.withColumn(
            "edit", col("edit").withField("id", max_id + col("position"))
        ).drop("position")

    def apply_entry(entry: DataFrame, label: str) -> None:
        queued = entry.where("outcome = 'queued'").select(
            "edit.*", TICKET_KEY, lit(PENDING).alias("status")
        )
        queued = queued.withColumn(
            "new_row", drop_json_fields("new_row", UI_FIELD_PREFIX)
        )
        writes = [
            lambda: _apply_requests(tickets, entry, label),
            lambda: queue.upsert(queued, label),
            lambda: notices.append(edit_digest(queued), label),
        ]
        run_in_parallel(queue.spark, writes)

    journal = _process_with_journal(
        queue.companion("submissions"), requests, "request_id", build_entry, apply_entry
    )
    return journal.select("request_id", TICKET_KEY, "n_changes", "outcome")


def review_edits(
    decisions: DataFrame, tickets: StoredTable, queue: StoredTable
) -> DataFrame:
    """Apply approvals and rejections, and return the outcome of every decision so far.

    For each cell, the approved edit with the highest id takes precedence across all runs. Rejecting an approved
    edit changes its status but does not roll it back. An edit still applies to its ticket if an earlier run
    or an admin has renumbered the ticket.
    """
    journal = queue.companion("decisions")
    number_mapping = TicketNumberMapping(tickets)

    def build_entry(new_decisions: DataFrame) -> DataFrame:
        return number_mapping.followed(
            decide_edits(new_decisions, queue.read(), tickets.read())
        )

    def apply_corrections(entry: DataFrame, label: str) -> None:
        cell_patches = _get_effective_cell_patches(
            entry, number_mapping.followed(journal.read())
        )
        _write_corrections(tickets, cell_patches, "edit_id", label)
        number_mapping.record(entry, label)

    def apply_entry(entry: DataFrame, label: str) -> None:
        effective = entry.where(
            col("outcome").isin(APPROVED, REJECTED) & col("final_status").isNotNull()
        )
        status_updates = effective.selectExpr(
            "edit_id AS id", "final_status AS status"
        ).distinct()
        writes = [
            lambda: apply_corrections(entry, label),
            lambda: queue.upsert(
                get_upserted_rows(queue.read(), status_updates, ["id"]), label
            ),
        ]
        run_in_parallel(queue.spark, writes)

    outcomes = _process_with_journal(
        journal, decisions, "decision_id", build_entry, apply_entry
    )
    current_statuses = queue.read().selectExpr(
        "id AS edit_id", "status AS final_status"
    )
    return join_summary(
        outcomes.select("decision_id", "edit_id", "outcome"),
        current_statuses,
        ["edit_id"],
    )


def _get_effective_cell_patches(entry: DataFrame, journal: DataFrame) -> DataFrame:
    """Return one patch per approved cell change in the entry, unless a higher-id approved edit supersedes it."""

    def explode_patches(df: DataFrame) -> DataFrame:
        return df.select(
            TICKET_KEY, "edit_id", explode("patch").alias("field", "value")
        )

    journal_cells = explode_patches(semi_join(journal, entry, [TICKET_KEY]))
    max_edit_ids = journal_cells.groupBy(TICKET_KEY, "field").agg(
        F.max("edit_id").alias("edit_id")
    )
    effective_cells = explode_patches(entry).join(
        max_edit_ids, ["edit_id", "field"], "left_semi"
    )
    return effective_cells.withColumn("patch", create_map("field", "value"))


def _apply_requests(tickets: StoredTable, entry: DataFrame, label: str) -> None:
    applied = entry.where("outcome = 'applied'")
    _write_corrections(tickets, applied, "request_id", label)
    TicketNumberMapping(tickets).record(applied, label)


def _write_corrections(
    tickets: StoredTable, edits: DataFrame, id_column: str, label: str
) -> None:
    upsert_patches(tickets, tickets.read(), merge_patches(edits, id_column), label)


def _process_with_journal(
    journal: StoredTable,
    records: DataFrame,
    id_column: str,
    build_entry: Callable[[DataFrame], DataFrame],
    apply_entry: Callable[[DataFrame, str], None],
) -> DataFrame:
    """Replay the last journal entry if it is incomplete, then journal and apply any unprocessed records."""
    journal_dir = HadoopPath(journal.spark, journal.path)

    def ensure_applied(label: str) -> None:
        if not journal_dir.holds(f"_completed-{label}"):
            apply_entry(journal.read_batch(label), label)
            journal_dir.write_note(f"_completed-{label}", "")

    if journal.exists():
        for last_label in journal.labels()[-1:]:
            ensure_applied(last_label)
        records = join_summary(
            records, journal.read().select(id_column), [id_column], "left_anti"
        )
    new_label = uuid.uuid4().hex
    journal.append(build_entry(records), new_label)
    ensure_applied(new_label)
    return journal.read()
