"""Tests for each data quality check type, with passing and failing rows."""

from datetime import date, datetime

import pytest

from tests.support import get_physical_plan, collect_sorted_rows
from ticketlake.quality import groups, rows, sequences, tables
from ticketlake.quality.rows import Range
from ticketlake.quality.suite import (
    ROW_CHECKS,
    TABLE_CHECKS,
    Check,
    report_failures,
    run_checks,
)

NOON = datetime(2025, 1, 10, 12)


@pytest.fixture(scope="module")
def sample(spark):
    values = [
        (1, "a", 1, "x", datetime(2025, 1, 9, 8)),
        (2, "a", 2, " ", None),
        (3, "b", 2, "", datetime(2025, 1, 10)),
        (4, "b", 5, None, None),
        (5, None, None, None, None),
        (6, None, None, None, None),
    ]
    return spark.createDataFrame(
        values, "id int, team string, n int, note string, at timestamp_ntz"
    )


def test_suite_counts_failures_for_every_check_type(sample):
    cases = [
        ("not_null", {"column": "n"}, 2),
        ("not_empty_string", {"column": "note"}, 2),
        ("not_empty_string", {"column": "note", "trim_whitespace": False}, 1),
        ("accepted_range", {"column": "n", "min_value": 1, "max_value": 5}, 0),
        (
            "accepted_range",
            {"column": "n", "min_value": 1, "max_value": 5, "inclusive": False},
            2,
        ),
        ("expression", {"expression": "n = id"}, 2),
        ("unique", {"column": "id"}, 0),
        ("unique", {"column": "n"}, 1),
        ("unique_combination", {"columns": ["team", "n"]}, 1),
        ("accepted_values", {"column": "n", "values": [1]}, 2),
        ("not_accepted_values", {"column": "n", "values": [2, 9]}, 1),
        ("at_least_one", {"column": "n"}, 0),
        ("at_least_one", {"column": "n", "by": ["team"]}, 1),
        ("not_constant", {"column": "note", "by": ["team"]}, 1),
        ("not_null_proportion", {"column": "note", "at_least": 0.5}, 0),
        (
            "not_null_proportion",
            {"column": "note", "at_least": 0.5, "at_most": 0.9, "by": ["team"]},
            2,
        ),
        (
            "recency",
            {
                "column": "at",
                "count": 1,
                "datepart": "day",
                "as_of": NOON,
                "by": ["team"],
            },
            1,
        ),
        (
            "recency",
            {
                "column": "at",
                "count": 1,
                "datepart": "day",
                "as_of": NOON,
                "by": ["team"],
                "ignore_time": True,
            },
            0,
        ),
        ("sequential_values", {"column": "id"}, 0),
        ("sequential_values", {"column": "n"}, 2),
        ("sequential_values", {"column": "n", "interval": 3, "by": ["team"]}, 1),
        (
            "exclusive_ranges",
            {"lower": "id", "upper": "n", "zero_length_range_allowed": True},
            3,
        ),
        ("relationships", {"column": "n", "to": "part", "field": "id"}, 1),
        (
            "relationships",
            {
                "column": "n",
                "to": "part",
                "field": "id",
                "from_condition": "n < 5",
                "to_condition": "id != 2",
            },
            2,
        ),
        ("equal_rowcount", {"to": "part"}, 3),
        ("equal_rowcount", {"to": "part", "by": ["team"]}, 1),
        ("equal_rowcount", {"to": "part", "by": ["team"], "missing_as_zero": True}, 3),
        ("fewer_rows_than", {"to": "part", "by": ["team"]}, 2),
        ("cardinality_equality", {"column": "n", "to": "part", "field": "id"}, 5),
        ("equality", {"to": "sample"}, 0),
        ("equality", {"to": "part"}, 6),
        ("columns", {"expected": ["ID", "team", "n", "note", "extra"]}, 2),
    ]
    assert {check_type for check_type, _, _ in cases} == {*ROW_CHECKS, *TABLE_CHECKS}
    checks = [
        Check(f"{index:02d} {check_type}", "sample", check_type, arguments)
        for index, (check_type, arguments, _) in enumerate(cases)
    ]
    results_df = run_checks({"sample": sample, "part": sample.where("id <= 3")}, checks)
    assert collect_sorted_rows(results_df, "check_name", "failures") == [
        (check.name, case[2]) for check, case in zip(checks, cases)
    ]


def test_thresholds_and_filters_determine_check_status(sample, caplog):
    def run_not_null_check(**options):
        return run_checks(
            {"t": sample},
            [Check("notes", "t", "not_null", {"column": "note"}, **options)],
        )

    results = [
        run_not_null_check(where="id < 4"),
        run_not_null_check(warn_above=3, error_above=3),
        run_not_null_check(error_above=3),
        run_not_null_check(error_above=2),
    ]
    assert [result_df.first().status for result_df in results] == [
        "pass",
        "pass",
        "warn",
        "error",
    ]
    assert [report_failures(result_df) for result_df in results] == [
        True,
        True,
        True,
        False,
    ]
    assert [
        record.levelname for record in caplog.records if "notes" in record.message
    ] == ["WARNING", "ERROR"]
    with pytest.raises(ValueError, match="Unknown kinds"):
        run_checks({"t": sample}, [Check("x", "t", "tidy")])


def test_empty_table_fails_at_least_one_but_passes_recency(sample):
    empty_df = sample.where("id < 0")
    assert groups.check_at_least_one(empty_df, "id").count() == 1
    assert groups.check_recency(
        empty_df, {"fresh": groups.FreshnessRule("at", 1, "day")}
    ).isEmpty()
    assert collect_sorted_rows(tables.check_equal_rowcount(empty_df, sample)) == [
        (0, 6, 6)
    ]


def test_row_checks_return_failure_details(sample):
    assert collect_sorted_rows(
        rows.check_not_null(sample.where("id = 5"), ["id", "n", "note"]), "column_name"
    ) == [("n",), ("note",)]
    assert collect_sorted_rows(rows.check_not_empty_string(sample, ["note"]), "id") == [
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        rows.check_accepted_range(sample, {"n": Range(2, 4)}), "bad_value", "side"
    ) == [(1, "low"), (5, "high")]


def test_hourly_sequence_check_ignores_dst_transition(spark):
    timestamps_df = spark.createDataFrame(
        [(datetime(2024, 3, 31, hour),) for hour in (1, 2, 3, 5)], "at timestamp_ntz"
    )
    failures_df = sequences.check_sequential_values(
        timestamps_df, "at", datepart="hour"
    )
    assert collect_sorted_rows(failures_df) == [
        (datetime(2024, 3, 31, 5), datetime(2024, 3, 31, 3), 1)
    ]


def test_sequence_check_counts_every_duplicate_of_skewed_value(spark, many_partitions):
    skewed_df = spark.range(600, numPartitions=4).selectExpr("greatest(id, 300) AS n")
    assert collect_sorted_rows(sequences.check_sequential_values(skewed_df, "n")) == [
        (300, 300, 300)
    ]


def test_integer_sequence_check_spans_bucket_boundaries(spark, many_partitions):
    bucket_size = 1 << sequences.BUCKET_BITS
    values_by_group = {
        "a": [
            -1,
            0,
            1,
            bucket_size - 1,
            bucket_size,
            bucket_size,
            9 * bucket_size,
            None,
        ],
        None: [bucket_size - 2, bucket_size],
        "b": [5 * bucket_size],
    }
    values_df = spark.createDataFrame(
        [(name, n) for name, values in values_by_group.items() for n in values],
        "name string, n long",
    )
    assert collect_sorted_rows(
        sequences.check_sequential_values(values_df, "n", by=["name"])
    ) == [
        (None, bucket_size, bucket_size - 2, 1),
        ("a", bucket_size - 1, 1, 1),
        ("a", bucket_size, bucket_size, 1),
        ("a", 9 * bucket_size, bucket_size, 1),
    ]
    assert sequences.check_sequential_values(values_df.where("false"), "n").isEmpty()


def test_monthly_date_sequence_check_avoids_sorted_copy(spark):
    months_df = spark.createDataFrame(
        [("a", date(2024, month, 1)) for month in (1, 2, 5)], "name string, day date"
    )
    failures_df = sequences.check_sequential_values(
        months_df, "day", datepart="month", by=["name"]
    )
    assert collect_sorted_rows(failures_df) == [
        ("a", date(2024, 5, 1), date(2024, 2, 1), 1)
    ] and "_slice" not in get_physical_plan(failures_df)


@pytest.mark.parametrize(
    ("gaps", "failing"),
    [("allowed", [5]), ("not_allowed", [2, 5]), ("required", [1, 5])],
)
def test_exclusive_ranges_applies_gap_rules(spark, gaps, failing):
    date_ranges = [
        (date(2024, 1, start_day), date(2024, 1, end_day))
        for start_day, end_day in ((1, 2), (2, 3), (5, 8), (7, 9))
    ]
    failures_df = sequences.check_exclusive_ranges(
        spark.createDataFrame(date_ranges, "a date, b date"), "a", "b", gaps=gaps
    )
    assert [start.day for (start,) in collect_sorted_rows(failures_df, "a")] == failing


def test_equality_compares_distinct_rows_at_given_precision(spark):
    left_df = spark.createDataFrame(
        [(1, 0.15), (1, 0.15), (None, float("nan"))], "id int, x double"
    )
    right_df = spark.createDataFrame(
        [(0.2, 1), (float("nan"), None)], "X double, id int"
    )
    assert tables.check_equality(left_df, right_df, precision=1).isEmpty()
    assert tables.check_equality(left_df, right_df, exclude_columns=["x"]).isEmpty()
    assert collect_sorted_rows(tables.check_equality(left_df, right_df)) == [
        ("a_minus_b", 1, 0.15),
        ("b_minus_a", 1, 0.2),
    ]
    with pytest.raises(ValueError, match="Only one of the tables"):
        tables.check_equality(left_df, right_df.drop("id"))
    with pytest.raises(ValueError, match="not both"):
        tables.check_equality(left_df, right_df, ["id"], ["x"])
