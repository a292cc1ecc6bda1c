"""Edge-case tests for the column functions."""

import json
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tests.support import evaluate_column_function, make_tickets_df
from ticketlake.functions import dates, numeric, parsing, urls
from ticketlake.functions.keys import surrogate_key
from ticketlake.functions.maps import json_object, drop_json_fields
from ticketlake.functions.text import fold_accents, slugify, strip
from ticketlake.functions.tickets import (
    is_closed,
    is_incident,
    responsibility,
    sla_status,
)
from ticketlake.rules import Rules
from ticketlake.schema import SLA_DURATION

# 02:30 falls in the daylight saving gap on this date in the test time zone.
DST_GAP_TIME = datetime(2024, 3, 31, 2, 30, 15, 250_000)


def assert_function_outputs(spark, function, expected, data_type="string"):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, list(expected), data_type),
            )
        )
        == expected
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    assert_function_outputs(
        spark, strip, {"\t a  b \n": "a  b", " ": "", "a": "a", None: None}
    )


def test_fold_accents_handles_combining_marks_and_ligatures(spark):
    assert_function_outputs(
        spark,
        fold_accents,
        {"Créé": "Cree", "été": "ete", "ﬁn №": "fin No", None: None},
    )


def test_slugify():
    assert [slugify(name) for name in ("Sans impact", "a - b!", "1st", "")] == [
        "sans_impact",
        "a_b",
        "_1st",
        "",
    ]


def test_json_object_accepts_only_a_single_valid_object(spark):
    # Synthetic payloads that are deliberately invalid.
    invalid_payloads = [
        "",
        "null",
        "3",
        '[{"a": 1}]',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, {}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid_payloads += ['{"a": 01.50}', '{"a": 1, "b":', None]
    assert_function_outputs(
        spark,
        json_object,
        dict.fromkeys(invalid_payloads) | {" {} ": {}, '{"a": 1, "a": 2}': {"a": "2"}},
    )


def test_json_object_preserves_number_formatting(spark):
    text = r'{"a": 240.50, "b":1e3, "c": 12345678.0, "d": -0, "e": ": 1.50, x", "f": "q\": 2.50}", "g": 0.0001 }'
    expected = {
        "a": "240.50",
        "b": "1e3",
        "c": "12345678.0",
        "d": "-0",
        "e": ": 1.50, x",
        "f": 'q": 2.50}',
        "g": "0.0001",
    }
    assert evaluate_column_function(spark, json_object, [text]) == [expected]


JSON_TEXT = st.text('a"\\: ,}1.50é\n', max_size=8)
JSON_VALUE = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | JSON_TEXT
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(JSON_TEXT, JSON_VALUE, max_size=5), min_size=30, max_size=30
    )
)
def test_json_object_round_trips_flat_objects(spark, objects):
    def serialize_value(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    expected = [
        {key: serialize_value(value) for key, value in fields.items()}
        for fields in objects
    ]
    assert (
        evaluate_column_function(
            spark, json_object, [json.dumps(fields) for fields in objects]
        )
        == expected
    )


def test_drop_json_fields_preserves_remaining_values(spark):
    retained_fields = (
        '"n": 240.50, "text": "[5] \\"é\\"", "none": null, "flag": false, "list": [1,2]'
    )
    expected = {
        '{"__seen": true, ' + retained_fields + "}": "{" + retained_fields + "}",
        '{"__seen": 1}': "{}",
        None: None,
    }
    assert_function_outputs(spark, lambda text: drop_json_fields(text, "__"), expected)


def test_parse_timestamp_requires_iso_format_by_default(spark):
    valid_cases = {
        "2024-03-31T02:30:15.25": DST_GAP_TIME,
        "2024-01-02 03:04:05": datetime(2024, 1, 2, 3, 4, 5),
        "2024-01-02": datetime(2024, 1, 2),
    }
    invalid_inputs = [
        "45356",
        "2024",
        "2024-02-30",
        "02/01/2024 03:04",
        "2024-01-02T03:04:05Z",
        "hier",
        "",
        None,
    ]
    assert_function_outputs(
        spark, parsing.parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_timestamp_accepts_additional_formats(spark):
    expected = {
        "31/03/2024 02:30": datetime(2024, 3, 31, 2, 30),
        "2024-01-02": datetime(2024, 1, 2),
        "31/02/2024 00:00": None,
    }
    assert_function_outputs(
        spark,
        lambda text: parsing.parse_timestamp(text, ["dd/MM/yyyy HH:mm"]),
        expected,
    )


def test_parse_integer_truncates_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "2024.0": 2024,
        " 12 ": 12,
        "-7.9": -7,
        "1e3": 1000,
        "2147483647": 2**31 - 1,
    }
    invalid_inputs = [
        "12,5",
        "NaN",
        "Infinity",
        "12d",
        "0x10",
        "2147483648",
        "1e999",
        "-",
        "",
        None,
    ]
    assert_function_outputs(
        spark, parsing.parse_integer, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_whole_minutes_rounds_half_to_even(spark):
    minutes = [240.5, 241.5, 240.6, -0.5, float("nan"), float("inf"), 3e9, None]
    assert evaluate_column_function(
        spark, parsing.whole_minutes, minutes, "double"
    ) == [240, 242, 241, 0, None, None, None, None]


def test_yes_no_flag(spark):
    assert_function_outputs(
        spark,
        parsing.yes_no_flag,
        {"Oui": 1, "Non": 0, "1.0": 1, "oui": None, None: None},
    )
    assert_function_outputs(
        spark,
        lambda text: parsing.yes_no_flag(text, default=0),
        {None: 0, "peut-être": None},
    )


@pytest.mark.parametrize(
    ("periods", "lenient", "strict"),
    [
        ([], range(1, 13), range(1, 13)),
        (["T1", "S1"], range(1, 7), range(1, 7)),
        (["t2", " Ś2 "], range(4, 13), []),
        (["T1", "Année"], range(1, 4), range(1, 13)),
        (["T9", None], range(1, 13), []),
    ],
)
def test_period_months_python_and_column_versions_agree(
    spark, periods, lenient, strict
):
    for is_strict, months in ((False, list(lenient)), (True, list(strict))):
        assert dates.period_months(periods, is_strict) == months
        actual = evaluate_column_function(
            spark,
            lambda value: dates.period_months_column(value, is_strict),
            [periods],
            "array<string>",
        )
        assert actual == [months]


def test_month_keys(spark):
    expected = {
        "2024-03-15": 202403,
        " 2024/3 ": 202403,
        "3/2024": 202403,
        "Févr. 24": 202402,
        "suivi_août_2023_v2": 202308,
        "2024-13 report May": 202405,
        "Août": 210008,
        "dec 00": 210012,
    }
    assert_function_outputs(
        spark,
        dates.month_key,
        expected | dict.fromkeys(["2024-13", "3/2024 bis", "marseille 2024", None]),
    )


def test_month_names(spark):
    assert_function_outputs(
        spark,
        dates.month_name,
        {date(2024, 8, 1): "Août", date(2024, 12, 31): "Décembre", None: None},
        "date",
    )


def test_time_functions_ignore_daylight_saving(spark):
    def evaluate_in_dst_gap(function):
        return evaluate_column_function(
            spark, function, [DST_GAP_TIME], "timestamp_ntz"
        )[0]

    hour = timedelta(hours=1)
    assert evaluate_in_dst_gap(dates.hour_start) == datetime(2024, 3, 31, 2)
    assert evaluate_in_dst_gap(dates.compact_stamp) == "20240331_023015"
    assert (
        evaluate_in_dst_gap(lambda timestamp: dates.time_bucket(timestamp, hour))
        == (DST_GAP_TIME - datetime.min) // hour
    )


def test_sla_status(spark):
    cases = {
        ("Bloquant", 241, "Réseau"): "NOK",
        ("Bloquant", 240, "Réseau"): "OK",
        ("Bloquant", 241, None): "NOK",
        ("Bloquant", 241, "CLIENTS"): "OK",
        ("Bloquant", 241, "AUTRE"): "OK",
        ("Bloquant", 241, "clients"): "NOK",
        ("Bloquant", None, "Réseau"): "OK",
        ("bloquant", 999, "Réseau"): "OK",
        (None, 999, "Réseau"): "OK",
    }
    tickets_df = spark.createDataFrame(
        list(cases), f"criticite string, {SLA_DURATION} int, famille_probleme string"
    )
    assert {
        tuple(row[:3]): row[3]
        for row in tickets_df.withColumn("status", sla_status()).collect()
    } == cases


def test_responsibility_uses_custom_rules(spark):
    rules = Rules(provider_label="Nous", client_families=("Eux",))
    expected = {"Eux": "Client", "AUTRE": "Autres", "CLIENTS": "Nous", None: "Nous"}
    assert_function_outputs(
        spark, lambda family: responsibility(family, rules), expected
    )


def test_is_closed_trims_only_spaces_and_is_incident_ignores_padding_and_case(spark):
    rows = [
        (" Clos ", "\tINCIDENT "),
        ("Clos\t", "Incident proactif"),
        ("clos", "incident\n"),
        (None, None),
    ]
    tickets_df = make_tickets_df(
        spark,
        *[{"etat": state, "type_ticket": ticket_type} for state, ticket_type in rows],
    )
    actual = [
        tuple(row) for row in tickets_df.select(is_closed(), is_incident()).collect()
    ]
    assert actual == [(True, True), (False, False), (False, True), (False, None)]


def test_surrogate_keys(spark):
    df = spark.createDataFrame(
        [("a", "b", "c"), ("a", None, "c"), ("a", "", "c")],
        "x string, y string, z string",
    )
    keys = df.select(
        surrogate_key(["x", "y", "z"]),
        surrogate_key(["x", "y", "z"], nulls_as_empty=True),
    ).collect()
    assert [row[0] for row in keys[:2]] == [
        "7b193b3d33184464106f41ddf733783b",
        "4f32a73dc87b7bbb7a654d8898d58c7e",
    ]
    assert keys[1][1] == keys[2][0] != keys[1][0]


def test_safe_arithmetic(spark):
    max_int = 2**31 - 1
    df = spark.createDataFrame(
        [(1, None), (None, 2), (None, None), (max_int, max_int), (5, 0), (1, 2)],
        "a int, b int",
    )
    result_df = df.select(
        numeric.safe_add(["a", "b"]),
        numeric.safe_subtract(["a", "b"]),
        numeric.safe_divide("a", "b"),
    )
    expected = [
        (1, 1, None),
        (2, -2, None),
        (0, 0, None),
        (2 * max_int, 0, 1.0),
        (5, 5, None),
        (3, -1, 0.5),
    ]
    assert [tuple(row) for row in result_df.collect()] == expected


def test_width_bucket_lower_bound_is_inclusive(spark):
    minutes = [-1, *range(0, 1441, 60), 59, 99_999]
    expected = [0, *range(1, 26), 1, 25]
    assert (
        evaluate_column_function(
            spark,
            lambda value: numeric.width_bucket(value, 0, 1440, 24),
            minutes,
            "int",
        )
        == expected
    )


def test_percentage_rounds_half_up_to_one_decimal(spark):
    counts_df = spark.createDataFrame(
        [(1, 16), (23, 80), (1, 3), (0, 0)], "n long, total long"
    )
    assert [
        row[0] for row in counts_df.select(numeric.percentage("n", "total")).collect()
    ] == [6.3, 28.8, 33.3, 0.0]


def test_haversine_distance(spark):
    points = [
        (48.864716, 2.349014, 52.379189, 4.899431),
        (10.0, 20.0, 10.0, 20.0),
        (10.0, 0.0, -10.0, 180.0),
        (None, 0.0, 1.0, 1.0),
        (float("nan"), 0.0, 1.0, 1.0),
        (0.0, float("inf"), 1.0, 1.0),
    ]
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    distances_df = df.select(
        *[F.round(numeric.haversine_distance(*"abcd", unit)) for unit in ("mi", "km")]
    )
    assert [tuple(row) for row in distances_df.collect()] == [
        (267, 430),
        (0, 0),
        (12444, 20026),
        *[(None, None)] * 3,
    ]
    with pytest.raises(ValueError, match="Unknown unit"):
        numeric.haversine_distance(*"abcd", "furlong")


def test_url_parts(spark):
    expected = {
        "https://a.example:8080/x/y/?id=1&b=2": ("a.example:8080", "x/y/", "1"),
        "a.example/x#top": ("a.example", "x#top", None),
        "a.example?user_id=7": ("a.example", "", "7"),
        "http://a.example": ("a.example", "a.example", None),
        "android-app://app.example/?id=": ("app.example", "/app.example/", None),
        None: (None, None, None),
    }
    assert_function_outputs(
        spark,
        lambda url: struct(
            urls.url_host(url), urls.url_path(url), urls.url_parameter(url, "id")
        ),
        expected,
    )
