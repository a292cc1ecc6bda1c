"""Tests for submitting, listing and reviewing edits, using handwritten rows."""

import json
from datetime import datetime

import pytest

from tests.support import (
    failing_write,
    collect_sorted_rows,
    make_input_df,
    make_tickets_df,
)
from ticketlake.corrections import changes, workflow
from ticketlake.sources.stored import open_queue_table, ticket_table


def edit(ticket_number, **new_values):
    """Return the before and after row images of an edit that changes the given fields from a stale value."""
    old_row = dict.fromkeys(new_values, "stale") | {"numero_ticket": ticket_number}
    return {"old_row": json.dumps(old_row), "new_row": json.dumps(old_row | new_values)}


def make_requests_df(spark, *edits):
    defaults = {"utilisateur": "author", "user_role": "admin"}
    return make_input_df(
        spark,
        "edit_requests",
        *[{"request_id": n, **defaults, **row} for n, row in enumerate(edits, 1)]
    )


def make_queue_df(spark, *edits):
    return make_input_df(
        spark,
        "edit_queue",
        *[{"id": n, "status": "PENDING", **row} for n, row in enumerate(edits, 1)]
    )


def make_decisions_df(spark, *decisions):
    rows = [
        {"decision_id": n, "edit_id": edit_id, "verdict": verdict}
        for n, (edit_id, verdict) in enumerate(decisions)
    ]
    return make_input_df(spark, "edit_decisions", *rows, rows[0])


@pytest.fixture
def tickets(spark, tmp_path):
    table = ticket_table(spark, tmp_path / "tickets")
    table.upsert(make_tickets_df(spark, {}, {}, {}, client="a", service="s"))
    return table


@pytest.fixture
def queue(spark, tmp_path):
    return open_queue_table(spark, tmp_path / "queue")


def test_change_listings_differ_only_on_keys_missing_from_one_row_image(spark):
    row_images = {
        "old_row": '{"same": 5, "nulled": "", "dropped": "x", "__flag": false}',
        "new_row": '{"same": "5", "nulled": null, "added": 1.50, "blank": "", "__flag": true}',
    }
    edits_df = make_queue_df(
        spark,
        row_images,
        {"old_row": "[]", "new_row": None},
        {**row_images, "status": "pending"},
    )
    columns = "id", "numero_ticket", "field", "old_value", "new_value"
    assert collect_sorted_rows(changes.edit_changes(edits_df), *columns) == [
        (n, None, "nulled", "", None) for n in (1, 3)
    ]
    pending_rows = collect_sorted_rows(changes.pending_changes(edits_df), *columns)
    assert pending_rows == [
        (1, "N/A", "added", "", "1.50"),
        (1, "N/A", "nulled", "", None),
    ]
    digest_changes = [
        ("__flag", "false", "true"),
        ("dropped", "x", None),
        ("nulled", "", None),
    ]
    assert collect_sorted_rows(
        changes.edit_digest(edits_df), "id", "changes", "n_pending"
    ) == [(1, digest_changes, 2), (2, [], 2)]


def test_validates_and_applies_admin_edits(spark, tickets):
    cases = [
        (edit("T1", client="overruled", service=None), "applied", None),
        (
            edit(
                "T1",
                client="b",
                dms="2024-01-02 03:04:05",
                duree_gel_mn="12",
                Month_clos="Mai",
            ),
            "applied",
            None,
        ),
        (
            edit("T1", client="refused", duree_gel_mn="12.5"),
            "bad_value",
            "duree_gel_mn",
        ),
        (edit("T1", dms="hier"), "bad_value", "dms"),
        (edit("T1", criticite="x" * 51), "bad_value", "criticite"),
        (edit("T1"), "no_change", None),
        (edit("T1", Month_clos="Mai"), "no_column", None),
        (edit("T2", numero_ticket="T8"), "applied", None),
        (edit("T8", client="too early"), "no_ticket", None),
        (edit("T3", numero_ticket="T2"), "bad_value", "numero_ticket"),
        (edit("T3", numero_ticket=None), "bad_value", "numero_ticket"),
        (edit("T3", numero_ticket="T9"), "bad_value", "numero_ticket"),
    ]
    conflicting_edit = {**edit("T1", numero_ticket="T9"), "user_role": "Admin"}
    journal_df = workflow.apply_admin_edits(
        make_requests_df(spark, *[case[0] for case in cases], conflicting_edit), tickets
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            journal_df, "request_id", "outcome", "bad_column"
        )
    ] == [case[1:] for case in cases]
    assert collect_sorted_rows(
        tickets.read(), "numero_ticket", "client", "service", "dms", "duree_gel_mn"
    ) == [
        ("T1", "b", None, datetime(2024, 1, 2, 3, 4, 5), 12),
        ("T3", "a", "s", None, None),
        ("T8", "a", "s", None, None),
    ]


@pytest.mark.parametrize("broken_table", ["submissions", "tickets", "queue"])
def test_retry_completes_failed_submission_exactly_once(
    spark, tickets, queue, broken_table
):
    queue.replace(make_queue_df(spark, {"id": 40, "status": "rejected"}))
    non_admin_edit = {
        **edit("T3", duree_gel_mn=5, __isModified=True),
        "user_role": None,
    }
    edits = [edit("T1", numero_ticket="T7"), non_admin_edit, non_admin_edit]
    with failing_write(broken_table), pytest.raises(OSError, match="on purpose"):
        workflow.submit_edits(make_requests_df(spark, *edits[:2]), tickets, queue)
    outcomes_df = workflow.submit_edits(make_requests_df(spark, *edits), tickets, queue)

    assert collect_sorted_rows(outcomes_df) == [
        (1, "T1", 1, "applied"),
        (2, "T3", 1, "queued"),
        (3, "T3", 1, "queued"),
    ]
    assert collect_sorted_rows(tickets.read(), "numero_ticket") == [
        ("T2",),
        ("T3",),
        ("T7",),
    ]
    queued_values = "PENDING", '{"duree_gel_mn": 5, "numero_ticket": "T3"}'
    assert collect_sorted_rows(queue.read(), "id", "status", "new_row") == [
        (40, "rejected", None),
        (41, *queued_values),
        (42, *queued_values),
    ]
    assert collect_sorted_rows(
        queue.companion("notices").read(), "id", "numero_ticket"
    ) == [(41, "T3"), (42, "T3")]


def test_applies_decisions_in_order_and_recovers_from_write_failure(
    spark, tickets, queue
):
    queue.replace(
        make_queue_df(
            spark,
            edit("T1", client="lower id", service="kept"),
            edit("T1", client="higher id"),
            edit("T2", client="rejected first"),
            edit("T2", duree_gel_mn="abc"),
            edit("", client="x"),
            edit("T404", client="x"),
            {**edit("T3", client="x"), "status": None},
            edit("T3", numero_ticket="T7"),
            edit("T7", numero_ticket="T8"),
        )
    )
    cases = [
        (2, "approve", "approved", "rejected"),
        (1, "approve", "approved", "approved"),
        (1, "approve", "not_found", "approved"),
        (2, "reject", "rejected", "rejected"),
        (3, "reject", "rejected", "rejected"),
        (3, "approve", "not_found", "rejected"),
        (4, "approve", "bad_value", "PENDING"),
        (4, "approve", "bad_value", "PENDING"),
        (5, "approve", "missing_ticket", "PENDING"),
        (6, "maybe", "not_found", "approved"),
        (6, "approve", "approved", "approved"),
        (7, "approve", "not_found", "rejected"),
        (7, "reject", "rejected", "rejected"),
        (8, "approve", "approved", "approved"),
        (9, "approve", "approved", "approved"),
        (99, "reject", "rejected", None),
    ]
    decisions_df = make_decisions_df(spark, *[case[:2] for case in cases])
    with failing_write("queue"), pytest.raises(OSError, match="on purpose"):
        workflow.review_edits(decisions_df, tickets, queue)
    outcomes_df = workflow.review_edits(decisions_df, tickets, queue)

    assert [row[2:] for row in collect_sorted_rows(outcomes_df)] == [
        case[2:] for case in cases
    ]
    ticket_rows = collect_sorted_rows(
        tickets.read(), "numero_ticket", "client", "service"
    )
    assert ticket_rows == [
        ("T1", "higher id", "kept"),
        ("T2", "a", "s"),
        ("T7", "a", "s"),
    ]
    assert dict(collect_sorted_rows(queue.read(), "id", "status")) == {
        case[0]: case[3] for case in cases[:-1]
    }


@pytest.mark.parametrize("cut", [0, 1, 2])
def test_review_result_is_independent_of_batch_boundaries(spark, tmp_path, cut):
    tickets = ticket_table(spark, tmp_path / "tickets")
    queue = open_queue_table(spark, tmp_path / "queue")
    tickets.replace(make_tickets_df(spark, {"client": "a", "rsp": "a"}))
    defaults = {
        "status": "PENDING",
        "old_row": '{"numero_ticket": "T1", "client": "a", "rsp": "a"}',
    }
    edits = [
        {"id": 1, "new_row": '{"client": "one", "rsp": "one"}'},
        {"id": 2, "new_row": '{"client": "two"}'},
    ]
    queue.replace(
        make_input_df(spark, "edit_queue", *(defaults | row for row in edits))
    )
    decisions = [
        (1, 2, "approve", None),
        (2, 1, "approve", None),
        (3, 2, "reject", None),
    ]
    for batch in filter(None, (decisions[:cut], decisions[cut:])):
        outcomes_df = workflow.review_edits(
            make_input_df(spark, "edit_decisions", *batch), tickets, queue
        )
    assert collect_sorted_rows(tickets.read(), "client", "rsp") == [("two", "one")]
    expected = [
        (1, 2, "approved", "rejected"),
        (2, 1, "approved", "approved"),
        (3, 2, "rejected", "rejected"),
    ]
    assert collect_sorted_rows(outcomes_df) == expected


@pytest.mark.parametrize("cuts", [(4,), (1, 2, 3, 4)])
def test_queued_edits_apply_to_ticket_renumbered_by_earlier_run(
    spark, tickets, queue, cuts
):
    edits = [
        edit("T1", client="lower id", service="kept", numero_ticket="T6"),
        edit("T1", client="higher id", numero_ticket="T7"),
        edit("T1", numero_ticket="T8"),
        edit("T1", rsp="last"),
    ]
    queue.replace(make_queue_df(spark, *edits))
    decisions = [(edit_id, "approve") for edit_id in (2, 1, 3, 4)]
    with failing_write("former_numbers"), pytest.raises(OSError, match="on purpose"):
        workflow.review_edits(
            make_decisions_df(spark, *decisions[: cuts[0]]), tickets, queue
        )
    for batch_end in cuts:
        workflow.review_edits(
            make_decisions_df(spark, *decisions[:batch_end]), tickets, queue
        )
    ticket_rows = collect_sorted_rows(
        tickets.read(), "numero_ticket", "client", "service", "rsp"
    )
    assert ticket_rows == [
        ("T2", "a", "s", None),
        ("T3", "a", "s", None),
        ("T8", "higher id", "kept", "last"),
    ]


def test_reused_ticket_number_resolves_to_new_ticket(spark, tickets, queue):
    queue.replace(
        make_queue_df(
            spark, edit("T1", numero_ticket="T7"), edit("T1", client="edited")
        )
    )
    workflow.review_edits(make_decisions_df(spark, (1, "approve")), tickets, queue)
    tickets.upsert(make_tickets_df(spark, {"client": "sent again"}))
    workflow.review_edits(
        make_decisions_df(spark, (1, "approve"), (2, "approve")), tickets, queue
    )
    assert dict(collect_sorted_rows(tickets.read(), "numero_ticket", "client")) == {
        "T1": "edited",
        "T2": "a",
        "T3": "a",
        "T7": "a",
    }


def test_queued_edits_apply_to_ticket_renumbered_by_admin(spark, tickets, queue):
    requests_df = make_requests_df(
        spark,
        edit("T1", client="edited") | {"user_role": "membre"},
        edit("T1", numero_ticket="T7"),
    )
    with failing_write("former_numbers"), pytest.raises(OSError, match="on purpose"):
        workflow.submit_edits(requests_df, tickets, queue)
    workflow.submit_edits(requests_df, tickets, queue)
    workflow.apply_admin_edits(
        make_requests_df(spark, edit("T7", numero_ticket="T8")), tickets
    )
    workflow.review_edits(
        make_decisions_df(spark, (queue.read().first().id, "approve")), tickets, queue
    )
    assert dict(collect_sorted_rows(tickets.read(), "numero_ticket", "client")) == {
        "T2": "a",
        "T3": "a",
        "T8": "edited",
    }
