"""Compare column expressions with Python's numeric and datetime results."""

import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import rows
from trendlens.functions import numbers, repos, text, times


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on column ``x`` for each input value."""

    def evaluate_expression(data_type, inputs, expression):
        input_df = create_df(spark, f"x {data_type}", [(value,) for value in inputs])
        return [value for (value,) in rows(input_df.select(expression(F.col("x"))))]

    return evaluate_expression


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (numbers.round_scaled, lambda x: np.round(x, 2)),
        (numbers.round_exact, lambda x: round(x, 2)),
        (
            numbers.round_half_up,
            lambda x: Decimal(str(x)).quantize(Decimal(".01"), ROUND_HALF_UP),
        ),
    ],
)
def test_rounding_matches_reference_near_ties(evaluate, rule, expected):
    values = [n / 1000 for n in range(-3005, 3005, 5)] + [
        1_234_567.125,
        1367.445,
        1e15 / 7,
    ]
    assert evaluate("DOUBLE", values, lambda x: rule(x, 2)) == [
        float(expected(x)) for x in values
    ]


def test_round_exact_normalizes_negative_zero(evaluate):
    [zero] = evaluate("DOUBLE", [-0.001], lambda x: numbers.round_exact(x, 2))
    assert str(zero) == "0.0"


def test_percent_is_null_for_zero_or_null_denominator(evaluate):
    percentages = evaluate("INT", [0, None, 8], lambda x: numbers.percent(F.lit(1), x))
    assert percentages == [None, None, 12.5]


def test_non_finite_values_become_null(evaluate):
    values = [math.nan, math.inf, -math.inf, None, -1e308]
    assert evaluate("DOUBLE", values, numbers.finite_or_null) == [
        None,
        None,
        None,
        None,
        -1e308,
    ]


def test_extracts_owner_from_repo_name(evaluate):
    names = ["a/b/c", "solo", "/x", None]
    assert evaluate("STRING", names, repos.owner_of) == ["a", "solo", "", None]


def test_topic_sets_are_sorted_by_bytes_and_have_no_blanks(evaluate):
    topics = [["𝔸", "b", None, "Ａ", "", "b", "B"], [None, ""], None]
    assert evaluate("ARRAY<STRING>", topics, repos.topic_set) == [
        ["B", "b", "Ａ", "𝔸"],
        [],
        [],
    ]
    assert evaluate("ARRAY<STRING>", topics, repos.has_topics) == [True, False, False]


def test_words_returns_distinct_lowercase_tokens(evaluate):
    tokens = evaluate(
        "STRING", ["C, C++ and c#:\nÜber 🚀 and 日本語", None], text.words
    )
    assert tokens == [["c", "c++", "and", "c#", "über", "日本語"], []]


def test_format_count_adds_thousands_separators(evaluate):
    assert evaluate("BIGINT", [0, 999, 5_063_901], text.format_count) == [
        "0",
        "999",
        "5,063,901",
    ]


def test_timestamp_truncation_uses_utc(evaluate):
    timestamps = [
        datetime(2026, 5, 31, 23, 59, tzinfo=UTC),
        datetime.fromtimestamp(-84_600, UTC),
    ]
    expected = {
        times.utc_hour: [timestamp.replace(minute=0) for timestamp in timestamps],
        times.utc_day: [date(2026, 5, 31), date(1969, 12, 31)],
        times.utc_week: [date(2026, 5, 25), date(1969, 12, 29)],
        times.utc_month: [date(2026, 5, 1), date(1969, 12, 1)],
    }
    assert {
        trunc: evaluate("TIMESTAMP", timestamps, trunc) for trunc in expected
    } == expected


def test_parse_instant_accepts_only_complete_valid_timestamps(evaluate):
    expected = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)
    valid = ["2025-03-04T05:06:07Z", "2025-03-04T07:06:07+02:00", "2025-03-04T05:06:07"]
    invalid = [
        "2025",
        "12:00",
        "2025-02-30T00:00:00Z",
        "2025-03-04T05:06:07Z\n",
        "now",
        "",
        None,
    ]
    assert (
        evaluate("STRING", valid + invalid, times.parse_instant)
        == [expected] * 3 + [None] * 7
    )


def test_year_prefix_requires_four_ascii_digits(evaluate):
    values = [
        "2024-12-31T23:59:59-05:00",
        "2023-99",
        "202",
        " 2024",
        "-123",
        "２０２４",
        "",
    ]
    assert evaluate("STRING", values, times.year_prefix) == [2024, 2023] + [None] * 5
