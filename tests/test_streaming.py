"""Tests that streaming jobs produce the same results regardless of batching and restarts."""

import hashlib
import json
import os
from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import assert_same_table, failing_write, collect_sorted_rows
from ticketlake.rules import STANDARD_RUN_TIME
from ticketlake.sources.tables import read_table
from ticketlake.streaming import queries
from ticketlake.streaming.decisions import follow_decisions


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    """Lower the compaction interval so streaming state is compacted within the few batches a test runs."""
    monkeypatch.setattr("ticketlake.streaming.batches.WRITES_PER_FOLD", 2)


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def run_with_failure_and_restart(job, table_name):
    """Inject a failure into the job's second write to a table, assert that the job fails, then restart it."""
    with failing_write(table_name, after=1), pytest.raises(
        StreamingQueryException, match="write failed"
    ):
        job()
    job()


def collect_published_messages(df):
    rows = sorted(df.collect())
    return [row.asDict() | {"payload": json.loads(row.payload)} for row in rows]


def get_latest_files(data_dir):
    files = list(
        brute_force.load_attachments(data_dir, lambda name: name.endswith(".xlsx"))
    )
    version_counts = Counter(file["source_file"] for file in files)
    latest_by_name = {file["source_file"]: file for file in files}
    index = [
        (
            name,
            file["mail_id"],
            len(file["content"]),
            hashlib.sha256(file["content"]).hexdigest(),
            version_counts[name],
        )
        for name, file in sorted(latest_by_name.items())
    ]
    return index, {name: file["content"] for name, file in latest_by_name.items()}


def test_mail_to_folder_indexes_latest_attachments(spark, each_data_dir):
    assert (
        collect_sorted_rows(queries.mail_to_folder(spark, each_data_dir))
        == get_latest_files(each_data_dir)[0]
    )


@contextmanager
def rounds_with(*pauses):
    """Replace each sleep of a running job with the next callback, and interrupt the job when none remain."""
    pending_callbacks = list(pauses)

    def fake_sleep(_):
        if not pending_callbacks:
            raise InterruptedError
        pending_callbacks.pop(0)()

    with patch("ticketlake.streaming.batches.time", sleep=fake_sleep), pytest.raises(
        InterruptedError
    ):
        yield


def test_auto_import_loads_mailed_workbooks_into_tickets_table(spark, each_data_dir):
    expected = brute_force.expected_tickets_from_mailed_workbooks(
        each_data_dir, STANDARD_RUN_TIME
    )
    assert_same_table(
        queries.mailed_workbook_auto_import(spark, each_data_dir), expected
    )
