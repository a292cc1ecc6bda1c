"""Tests for the generic operators, using window functions and plain Python as reference implementations."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lag,
    lead,
    lit,
    row_number,
)

from tests.support import assert_same_table, collect_sorted_rows
from ticketlake.operators import merge, ordering, reshape, runs, series
from ticketlake.operators.components import connected_components
from ticketlake.operators.reshape import PivotColumns


@pytest.fixture
def skewed(spark, many_partitions):
    """Return a DataFrame with about half its rows on one hot key, plus some null keys and null values."""
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice(["hot"] * 6 + [None, "a", "b", "c", "x", "y"]),
            rng.choice([None, *range(9)]),
        )
        for row_id in range(400)
    ]
    return spark.createDataFrame(rows, "id int, team string, value int")


def test_row_number_matches_window_across_partitions(skewed):
    order_by = [desc_nulls_last("value"), col("id")]
    expected_df = skewed.withColumn(
        "position", row_number().over(Window.orderBy(*order_by)).cast("long")
    )
    assert_same_table(ordering.with_row_number(skewed, order_by), expected_df)


@pytest.mark.parametrize("by", [["team"], []])
@pytest.mark.parametrize(
    ("operator", "window_function"),
    [(ordering.with_previous, lag), (ordering.with_next, lead)],
)
def test_previous_and_next_match_lag_and_lead_across_partitions(
    skewed, by, operator, window_function
):
    window = Window.partitionBy(*by).orderBy(asc_nulls_last("value"), "id")
    expected_df = skewed.withColumn("neighbour", window_function("id").over(window))
    assert_same_table(
        operator(skewed, by, ["value", "id"], neighbour="id"), expected_df
    )


def test_ordering_handles_empty_input(skewed):
    empty_df = skewed.where("id < 0")
    assert ordering.with_row_number(empty_df, ["id"]).isEmpty()
    assert ordering.with_next(empty_df, [], ["id"], neighbour="id").isEmpty()


def test_paginate_with_small_and_large_offsets(spark, many_partitions):
    df = spark.range(10_150, numPartitions=5)
    for offset, ids in {
        0: range(100),
        9_900: range(9_900, 10_000),
        10_100: range(10_100, 10_150),
        20_000: [],
    }.items():
        assert collect_sorted_rows(ordering.paginate(df, ["id"], offset)) == [
            (row_id, row_id + 1) for row_id in ids
        ]
    with pytest.raises(ValueError, match="needs an order"):
        ordering.paginate(df, [])


def test_paginate_with_known_row_count_below_page_size(spark, many_partitions):
    df = spark.range(50, numPartitions=5)
    assert collect_sorted_rows(ordering.paginate(df, [desc("id")])) == [
        (row_id, 50 - row_id) for row_id in range(50)
    ]


def test_deduplicate_keeps_null_keys_and_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, 2, None), (None, 5, "c"), (None, 4, "d")],
        "k int, v int, t string",
    )
    assert collect_sorted_rows(merge.deduplicate(df, ["k"], ["v"])) == [
        (None, 4, "d"),
        (1, 2, None),
    ]
    assert collect_sorted_rows(merge.latest_per_key(df, ["k"], ["v"])) == [(1, 2, None)]
    assert collect_sorted_rows(
        merge.latest_per_key(df, ["k"], ["v"], count_as="n")
    ) == [(1, 2, None, 2)]


CELL = st.none() | st.integers(0, 3)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(0, 5), st.tuples(CELL, CELL)),
    st.dictionaries(st.integers(0, 5), CELL),
)
def test_upsert_and_replace_by_key_are_correct_and_idempotent(spark, existing, batch):
    target_df = spark.createDataFrame(
        [(a, key, b) for key, (a, b) in existing.items()], "a int, k int, b int"
    )
    updates_df = spark.createDataFrame(list(batch.items()), "k int, a int")
    upserted = existing | {
        key: (a, existing.get(key, (None, 9))[1]) for key, a in batch.items()
    }
    replaced = existing | {key: (a, 9) for key, a in batch.items()}
    for operator, expected in (
        (merge.upsert, upserted),
        (merge.replace_by_key, replaced),
    ):
        first_merge_df = operator(target_df, updates_df, ["k"], {"b": lit(9)})
        for merged_df in (
            first_merge_df,
            operator(first_merge_df, updates_df, ["k"], {"b": lit(9)}),
        ):
            assert merged_df.columns == target_df.columns
            assert collect_sorted_rows(merged_df, "k", "a", "b") == [
                (key, *expected[key]) for key in sorted(expected)
            ]


def test_connected_components_with_long_chains_hub_and_random_edges(
    spark, settings, many_partitions
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(1_500) if n != 700] + [
        (5_000, n) for n in range(5_000, 5_600)
    ]
    edges += [
        (rng.randrange(9_000, 9_900), rng.randrange(9_000, 9_900)) for _ in range(400)
    ]
    rng.shuffle(edges)
    expected_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected_by_node[a] | expected_by_node[b]
        expected_by_node.update(dict.fromkeys(merged, merged))

    nodes_by_component = defaultdict(list)
    labels_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), chunk_edges=200
    )
    for node, component in labels_df.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, set(expected_by_node.values()))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_connected_components_handles_empty_input(spark):
    assert connected_components(
        spark.createDataFrame([], "a string, b string")
    ).isEmpty()


def test_session_splits_when_gap_is_exceeded_by_one_microsecond(spark):
    start = datetime(1969, 12, 31, 22, 59, 59)
    hour = timedelta(hours=1)
    timestamps = [
        start,
        start,
        start + hour,
        start + 2 * hour + timedelta(microseconds=1),
        start + 9 * hour,
    ]
    events_df = spark.createDataFrame(
        [("a", timestamp) for timestamp in timestamps], "k string, at timestamp_ntz"
    )
    session_sizes_df = (
        runs.sessionize_buckets(events_df, ["k"], "at", hour).groupBy("run").sum("n")
    )
    assert [size for _, size in collect_sorted_rows(session_sizes_df)] == [3, 1, 1]


def test_periods_merge_within_and_across_days(spark):
    def make_periods(*hour_ranges):
        return [
            tuple(datetime(2024, 1, 1) + timedelta(hours=hour) for hour in hour_range)
            for hour_range in hour_ranges
        ]

    periods = make_periods((1, 50), (1, 2), (3, 4), (30, 31), (50, 51), (60, 61))
    df = spark.createDataFrame(
        [("a", *period) for period in periods],
        "k string, start timestamp_ntz, end timestamp_ntz",
    )
    long_period, short_period = make_periods((1, 51), (60, 61))
    assert collect_sorted_rows(runs.merge_periods(df, ["k"])) == [
        ("a", *long_period, 5),
        ("a", *short_period, 1),
    ]


def test_generate_series_and_date_spine_bounds(spark):
    assert collect_sorted_rows(series.generate_series(spark, 3)) == [(1,), (2,), (3,)]
    assert (
        series.date_spine(spark, "day", date(2018, 1, 1), date(2018, 1, 10)).count()
        == 9
    )
    months_df = series.date_spine(spark, "month", date(2024, 1, 31), date(2024, 4, 1))
    assert collect_sorted_rows(months_df, "date_month") == [
        (date(2024, 1, 31),),
        (date(2024, 2, 29),),
        (date(2024, 3, 31),),
    ]
    hours_df = series.date_spine(
        spark, "hour", datetime(2024, 3, 31, 1), datetime(2024, 3, 31, 4)
    )
    assert [timestamp.hour for (timestamp,) in collect_sorted_rows(hours_df)] == [
        1,
        2,
        3,
    ]
    assert series.date_spine(
        spark, "year", date(2024, 1, 1), date(2020, 1, 1)
    ).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        series.generate_series(spark, 0)
    with pytest.raises(ValueError, match="Unknown date part"):
        series.date_spine(spark, "fortnight", date(2020, 1, 1), date(2021, 1, 1))


def test_zero_filled_counts_ignores_unlisted_values_but_keeps_their_groups(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "x"), ("a", 3, "x"), (None, 2, None)],
        "k string, m int, c string",
    )
    filled_df = series.zero_filled_counts(df, ["k"], {"m": [1, 2], "c": ["x"]})
    assert collect_sorted_rows(filled_df) == [
        (None, 1, "x", 0),
        (None, 2, "x", 0),
        ("a", 1, "x", 2),
        ("a", 2, "x", 0),
    ]


def test_pivot(spark):
    df = spark.createDataFrame(
        [("S", "d'or", 1), ("S", "a.b", 5), ("M", None, 7)],
        "size string, colour string, n int",
    )
    pivoted_df = reshape.pivot(
        df,
        ["size"],
        PivotColumns("colour", ["d'or", "a.b"]),
        PivotColumns(
            "n",
            [2],
            agg=F.max,
            cmp=">",
            prefix="Above ",
            then_value=col("n"),
            slug=True,
        ),
    )
    assert pivoted_df.columns == ["size", "d'or", "a.b", "above_2"]
    assert collect_sorted_rows(pivoted_df) == [("M", 0, 0, 7), ("S", 1, 1, 5)]


def test_unpivot_keeps_nulls_and_casts_booleans_to_strings(spark):
    df = spark.createDataFrame(
        [(1, "x", None, True)], "id int, note string, `a.b` int, flag boolean"
    )
    unpivoted_df = reshape.unpivot(df, exclude=["ID"], remove=["Note"])
    assert collect_sorted_rows(unpivoted_df) == [(1, "a.b", None), (1, "flag", "true")]


def test_union_uses_first_column_type_unless_overridden(spark):
    tables = {
        "first": spark.createDataFrame([(1, "pi")], "id int, number string"),
        "second": spark.createDataFrame(
            [(7, 2, "red"), (8, 3, "blue")], "NUMBER int, id int, colour string"
        ),
    }
    union_df = reshape.union_relations(
        tables, column_override={"ID": "double"}, where="id < 3"
    )
    assert collect_sorted_rows(union_df) == [
        ("first", 1.0, "pi", None),
        ("second", 2.0, "7", "red"),
    ]
    assert reshape.union_relations(
        tables, include=["ID"], source_column_name=None
    ).columns == ["id"]
    with pytest.raises(ValueError, match="not both"):
        reshape.union_relations(tables, include=["id"], exclude=["colour"])


def test_select_except_and_blank_to_null(spark):
    df = spark.createDataFrame(
        [("", " ", "", 0)], "a string, b string, `c.d` string, n int"
    )
    assert reshape.select_except(df, ["B"], "x_", "_y").columns == [
        "x_a_y",
        "x_c.d_y",
        "x_n_y",
    ]
    assert collect_sorted_rows(reshape.blank_to_null(df)) == [(None, " ", None, 0)]
    assert collect_sorted_rows(reshape.blank_to_null(df, ["A", "n"])) == [
        (None, " ", "", 0)
    ]


def test_get_column_values(spark):
    df = spark.createDataFrame(
        [("g", 1), ("g", 2), (None, 3), ("a", 4), ("b", 9)], "field string, seen int"
    )
    ranked_df = reshape.get_column_values(df, "field", where="seen < 9")
    assert collect_sorted_rows(ranked_df, "position", "field", "n") == [
        (1, "g", 2),
        (2, "a", 1),
        (3, None, 1),
    ]
    latest_df = reshape.get_column_values(
        df,
        "field",
        [desc("last")],
        max_records=2,
        measures=[F.max("seen").alias("last")],
    )
    assert collect_sorted_rows(latest_df, "position", "field") == [(1, "b"), (2, "a")]
