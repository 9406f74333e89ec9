"""Tests for the exact arithmetic, label formatting, date and JSON column functions."""

import random
from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from lendspark.functions.arithmetic import percent, rounded_percent, rounded_ratio
from lendspark.functions.dates import truncate_to_hour, offset_month_start
from lendspark.functions.json_text import extract_json_field
from lendspark.functions.labels import short_dollars, whole_dollars
from tests.support import column, create_df


def evaluate_expression(spark, expression, schema, rows):
    return column(
        create_df(spark, schema, rows).select(expression.alias("result")), "result"
    )


@pytest.mark.parametrize(
    "half_even, mode", [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounded_ratio_matches_exact_arithmetic(spark, places, half_even, mode):
    rng = random.Random(places)
    amounts = (Decimal(rng.randint(-9_999, 9_999)) / 20 for _ in range(400))
    pairs = [(amount, rng.choice([-8, 2, 3, 10])) for amount in amounts]
    # Add quotients so close to a rounding tie that dividing to six decimal places would make them ties.
    tie_numerator = Decimal(25 * 10 ** (11 - places))
    pairs += [
        (tie_numerator + offset, 10**12)
        for offset in (Decimal("-0.01"), 0, Decimal("0.01"))
    ]

    ratio = rounded_ratio(F.col("a"), F.col("b"), places, half_even=half_even)

    rounding_unit = Decimal(1).scaleb(-places)
    expected = [
        Context(60).divide(a, b).quantize(rounding_unit, mode) for a, b in pairs
    ]
    assert (
        evaluate_expression(spark, ratio, "a decimal(38,2), b bigint", pairs)
        == expected
    )


def test_rounded_percent_rounds_half_up_without_floating_point_error(spark):
    percentage = rounded_percent(F.col("a"), F.col("b"))

    assert evaluate_expression(spark, percentage, "a bigint, b bigint", [(23, 80)]) == [
        28.8
    ]


@pytest.mark.parametrize("share", [percent, rounded_percent])
def test_percent_is_null_for_zero_or_null_denominator(spark, share):
    rows = [(1, 0), (0, 0), (1, None)]

    assert (
        evaluate_expression(
            spark, share(F.col("a"), F.col("b")), "a bigint, b bigint", rows
        )
        == [None] * 3
    )


@pytest.mark.parametrize(
    "label, expected",
    [
        (
            short_dollars,
            {
                "0.50": "$0",
                "999.50": "$1000",
                "1000": "$1.0K",
                "1250": "$1.2K",
                "1250.01": "$1.3K",
                "999999": "$1000.0K",
                "1350000": "$1.4M",
                "1250000000.01": "$1.3B",
                None: None,
            },
        ),
        (
            whole_dollars,
            {"2.50": "$2", "3.50": "$4", "1234567.49": "$1,234,567", None: None},
        ),
    ],
)
def test_dollar_labels_round_half_to_even(spark, label, expected):
    amounts = [(amount,) for amount in expected]

    assert evaluate_expression(
        spark, label(F.col("a")), "a decimal(38,2)", amounts
    ) == list(expected.values())


def test_truncate_to_hour_ignores_session_time_zone(spark):
    # Daylight saving time skips from 2:00 to 3:00 on this date in the session time zone.
    rows = [(datetime(2023, 10, 1, 2, 45),)]

    hours = evaluate_expression(
        spark, truncate_to_hour(F.col("t")), "t timestamp_ntz", rows
    )

    assert hours == [datetime(2023, 10, 1, 2)]


def test_offset_month_start_crosses_year_boundary_in_both_directions(spark):
    rows = [(datetime(2023, 11, 1), 3), (datetime(2023, 11, 1), -11)]

    shifted = evaluate_expression(
        spark,
        offset_month_start(F.col("t"), F.col("n")),
        "t timestamp_ntz, n int",
        rows,
    )

    assert shifted == [datetime(2024, 2, 1), datetime(2022, 12, 1)]


def test_extract_json_field_reads_only_well_formed_objects(spark):
    # The malformed payloads are synthetic test data.
    expected = {
        ' {"d": "a \\"b\\"\\n"} ': 'a "b"\n',
        '{"d": {"z": [1, 2], "a": true}}': '{"z":[1,2],"a":true}',
        '{"d": null}': None,
        '{"D": "x"}': None,
        '{"e": {"d": "x"}}': None,
        '{"d": "x", "e": ': None,
        '{"d": "x"} {"d": "y"}': None,
        '{"d": "x"}, "e": 1': None,
        "{'d': 'x'}": None,
        '[{"d": "x"}]': None,
        None: None,
    }

    actual = evaluate_expression(
        spark, extract_json_field(F.col("t"), "d"), "t string", [(t,) for t in expected]
    )

    assert dict(zip(expected, actual)) == expected
