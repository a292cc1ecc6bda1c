"""Tests that each named query with an SQL definition returns exactly the same result as that SQL."""

from functools import partial
from pathlib import Path

import pytest

import ticketlake
from tests.hostile import write_fuzzed_copy
from tests.support import assert_same_table, run_sql
from ticketlake.definitions import load_sql_definition
from ticketlake.plans.named import get_named_queries
from ticketlake.session import run_in_parallel

QUERIES = get_named_queries()
SQL_QUERY_NAMES = [
    name
    for name in QUERIES
    if any(Path(ticketlake.__file__).parent.glob(f"*/sql/{name}.sql"))
]


@pytest.fixture(scope="module")
def data_sets(spark, data_root, data_dir, tmp_path_factory):
    """Return (session, directory) pairs for the samples and a fuzzed copy with hot keys and edge-case values.

    The fuzzed copy's session disables partition coalescing so the data stays spread over many partitions.
    """
    fuzzed_dir = tmp_path_factory.mktemp("hostile")
    write_fuzzed_copy(data_dir, fuzzed_dir)
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    sample_dirs = [data_dir, *map(str, data_root.glob("odd"))]
    return [
        *[(spark, sample_dir) for sample_dir in sample_dirs],
        (no_coalesce_session, str(fuzzed_dir)),
    ]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_definition(spark, data_dir, data_sets, name):
    def assert_matches_sql(session, input_dir):
        expected = run_sql(load_sql_definition(name), input_dir)
        assert expected.num_rows > 0 or input_dir != data_dir
        try:
            assert_same_table(QUERIES[name](session, input_dir), expected)
        except AssertionError as error:
            error.add_note(f"The data set was {input_dir}")
            raise

    run_in_parallel(
        spark, [partial(assert_matches_sql, *data_set) for data_set in data_sets]
    )
