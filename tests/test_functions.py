"""Test column expressions against Python's exact arithmetic and JSON parser."""

import json
import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from quotemill.functions import exact, json_text, labels, numbers, times
from quotemill.models.responses import with_verdicts
from quotemill.schemas import CHANGE, MONEY, PRICE

property_test_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, expression, **columns):
    """Evaluate the expression over the given Arrow columns and return the results as a list."""
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


def make_decimal_array(values, decimal_type):
    return pa.array(values, pa.decimal128(decimal_type.precision, decimal_type.scale))


def decimal_strategy(precision, scale):
    return st.integers(1 - 10**precision, 10**precision - 1).map(
        lambda unscaled: Decimal(f"{unscaled}e-{scale}")
    )


def round_half_away_from_zero(value, scale):
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(f"{-unscaled if value < 0 else unscaled}e-{scale}")


# Synthetic edge-case and malformed strings, mapped to their expected prices (None if invalid).
PRICE_PARSING_CASES = {
    " +1.5 ": "1.5",
    "4.": "4",
    ".5": "0.5",
    "25E-3": "0.025",
    "0.000000004": "0",
    "0.000000005": "0.00000001",
    "-0.000000005": "-0.00000001",
    "12345678901234567.12345678": "12345678901234567.12345678",
    "0" * 50 + "7": "7",
    "0e50": "0",
    "1e-2147483647": "0",
    **dict.fromkeys(
        [
            "",
            "n/a",
            "NaN",
            "Infinity",
            "1,5",
            "5%",
            "\t1",
            "1\n",
            "١٢",
            "1d",
            "1e",
            ".",
            "1 2",
            None,
        ]
    ),
    **dict.fromkeys(["1e20", "9" * 20 + ".999999995", "1e2147483647", "1e99999999999"]),
}


def test_parse_decimal_returns_decimal_or_null(spark):
    parsed = evaluate_expression(
        spark, numbers.parse_decimal(col("text"), PRICE), text=list(PRICE_PARSING_CASES)
    )
    assert dict(zip(PRICE_PARSING_CASES, parsed, strict=True)) == {
        k: v and Decimal(v) for k, v in PRICE_PARSING_CASES.items()
    }


def test_parse_int_rejects_decimal_points_and_exponents(spark):
    texts = [" 7 ", "+3", "-1", "2147483647", "2147483648", "1.0", "1e1", "\t1", ""]
    assert (
        evaluate_expression(spark, numbers.parse_int(col("text")), text=texts)
        == [7, 3, -1, 2147483647] + [None] * 5
    )


ROUNDING_BOUNDARY_VALUES = (12344999, 12345000, -12344999, -12345000)


@property_test_settings
@given(
    pairs=st.lists(
        st.tuples(decimal_strategy(38, 2), decimal_strategy(38, 2)),
        min_size=40,
        max_size=60,
    )
)
@example(
    pairs=[
        (Decimal(part), Decimal("1e12"))
        for part in ("49999999.99", "50000000", "-50000000", "0")
    ]
)
@example(
    pairs=[
        (Decimal(f"{part}e{exponent}"), Decimal(f"1e{exponent + 8}"))
        for part in ROUNDING_BOUNDARY_VALUES
        for exponent in (-2, 24, 27)
    ]
)
def test_percent_of_avoids_double_rounding(spark, pairs):
    parts, totals = zip(*(sorted(pair, key=abs) for pair in pairs), strict=True)
    percent = exact.percent_of(col("part"), col("whole"))
    assert evaluate_expression(
        spark,
        percent,
        part=make_decimal_array(parts, MONEY),
        whole=make_decimal_array(totals, MONEY),
    ) == [
        (
            round_half_away_from_zero(100 * Fraction(part) / Fraction(total), 2)
            if total
            else None
        )
        for part, total in zip(parts, totals, strict=True)
    ]


def test_percent_of_handles_max_precision_market_caps(spark):
    parts = make_decimal_array([Decimal("2e35")], MONEY)
    totals = make_decimal_array([Decimal("3e35")], MONEY)
    assert evaluate_expression(
        spark, exact.percent_of(col("a"), col("b")), a=parts, b=totals
    ) == [Decimal("66.67")]


@property_test_settings
@given(
    pairs=st.lists(
        st.tuples(decimal_strategy(28, 8), decimal_strategy(18, 8)),
        min_size=40,
        max_size=60,
    )
)
@example(
    pairs=[
        (Decimal("0.99999999"), Decimal("0.5")),
        (Decimal("100000001"), Decimal("-0.5")),
    ]
)
def test_dollar_change_avoids_double_rounding(spark, pairs):
    prices, changes = zip(*pairs, strict=True)
    change = exact.dollar_change(col("price"), col("change"))
    assert evaluate_expression(
        spark,
        change,
        price=make_decimal_array(prices, PRICE),
        change=make_decimal_array(changes, CHANGE),
    ) == [
        round_half_away_from_zero(Fraction(price) * Fraction(change) / 100, 2)
        for price, change in pairs
    ]


@property_test_settings
@given(
    steps=st.lists(
        st.tuples(
            decimal_strategy(28, 8), decimal_strategy(28, 8), decimal_strategy(18, 8)
        ),
        min_size=40,
        max_size=60,
    )
)
def test_compare_change_is_exact_at_any_price(spark, steps):
    thresholds = [
        (Fraction(base) * (1 + Fraction(pct) / 100), base, pct)
        for _, base, pct in steps
    ]
    thresholds += [
        (Fraction(107 * 10**exponent), Decimal(100 * 10**exponent), Decimal(7))
        for exponent in range(18)
    ]
    boundary_cases = [
        (round_half_away_from_zero(price + Fraction(offset, 10**8), 8), *rest)
        for price, *rest in thresholds
        for offset in (-1, 0, 1)
    ]
    steps = [step for step in steps + boundary_cases if abs(step[0]) < 10**20]
    prices, bases, changes = zip(*steps, strict=True)
    comparison = exact.compare_change(col("price"), col("base"), col("pct"))
    columns = {
        "price": make_decimal_array(prices, PRICE),
        "base": make_decimal_array(bases, PRICE),
        "pct": make_decimal_array(changes, CHANGE),
    }
    differences = [
        100 * (Fraction(new) / Fraction(old) - 1) - Fraction(pct) if old else None
        for new, old, pct in steps
    ]
    assert evaluate_expression(spark, comparison, **columns) == [
        diff and math.copysign(1, diff) for diff in differences
    ]


@property_test_settings
@given(values=st.lists(decimal_strategy(28, 8), min_size=1, max_size=30))
@example(values=[Decimal("-0.00000001"), Decimal(0)])
def test_exact_mean_avoids_double_rounding(spark, values):
    expected_mean = round_half_away_from_zero(
        sum(map(Fraction, values)) / len(values), 8
    )
    assert evaluate_expression(
        spark,
        exact.exact_mean(col("value"), PRICE),
        value=make_decimal_array(values, PRICE),
    ) == [expected_mean]


@property_test_settings
@given(values=st.lists(decimal_strategy(36, 2), min_size=1, max_size=30))
@example(values=[Decimal("-0.01"), Decimal(0)])
@example(values=[Decimal("9" * 36 + ".99"), Decimal(0)])
def test_exact_mean_of_market_caps_avoids_double_rounding_up_to_max_precision(
    spark, values
):
    expected_mean = round_half_away_from_zero(
        sum(map(Fraction, values)) / len(values), 2
    )
    assert evaluate_expression(
        spark,
        exact.exact_mean(col("value"), MONEY),
        value=make_decimal_array(values, MONEY),
    ) == [expected_mean]


def test_exact_mean_rounds_down_just_below_half_a_cent(spark):
    market_caps_df = spark.range(100_001).select(
        when(col("id") == 0, 500).otherwise(0).cast(MONEY).alias("cap")
    )
    assert market_caps_df.agg(exact.exact_mean(col("cap"), MONEY)).first()[0] == 0


def test_rank_category_upper_bounds_are_inclusive(spark):
    assert evaluate_expression(
        spark,
        labels.rank_category(col("rank")),
        rank=[0, 10, 11, 50, 51, 100, 101, None],
    ) == [label for label in ("Top_10", "Top_50", "Top_100", "Other") for _ in range(2)]


def test_movement_category_lower_bounds_are_exclusive(spark):
    changes = [50, 10.01, 10, 0.01, 0, -9.99, -10, None]
    assert evaluate_expression(
        spark, labels.movement_category(col("change")), change=changes
    ) == [
        label
        for label in ("Strong_Growth", "Growth", "Decline", "Strong_Decline")
        for _ in range(2)
    ]


@pytest.mark.parametrize(
    ("changes", "mood"),
    [
        (["5", "5", "5.00000001"], "Very Bullish"),
        (["5", None], "Bullish"),
        (["-1", "1"], "Bearish"),
        (["-5"], "Very Bearish"),
        ([None], "Very Bearish"),
    ],
)
def test_sentiment_uses_unrounded_mean(spark, changes, mood):
    change_array = make_decimal_array(
        [change and Decimal(change) for change in changes], CHANGE
    )
    assert evaluate_expression(
        spark, labels.sentiment(col("change")), change=change_array
    ) == [mood]


def test_is_json_object_accepts_only_a_single_standard_json_object(spark):
    # Synthetic malformed response bodies.
    invalid_bodies = [
        None,
        "",
        "null",
        "[{}]",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"seal":"1"}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    invalid_bodies += [
        '{"a":1,}',
        '{"a":[1,]}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"a":{"b":tru}}',
        "{} // note",
    ]
    valid_bodies = [
        "{}",
        ' \n{"a": [1, {"b": null}]}\n',
        '{"a":1,"a":2}',
        '{"seal":{"x":1}}',
    ]
    results = evaluate_expression(
        spark, json_text.is_json_object(col("text")), text=invalid_bodies + valid_bodies
    )
    assert results == [False] * len(invalid_bodies) + [True] * len(valid_bodies)


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('1-e"\\: é'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('a1"\\', max_size=3), children, max_size=3),
    max_leaves=8,
)


@property_test_settings
@given(documents=st.lists(json_values, min_size=20, max_size=30))
@example(documents=[['\\"' * 50_000, *["text"] * 50_000, 1.5e300]])
def test_json_values_round_trip_through_mark_and_unmark(spark, documents):
    texts = [json.dumps([[document]], indent=1) for document in documents]
    value = json_text.read_json(json_text.mark_values(col("text")), "array<string>")[0]
    assert evaluate_expression(spark, json_text.unmark_value(value), text=texts) == [
        json.dumps([document], separators=(",", ":"), ensure_ascii=False)
        for document in documents
    ]


response_parts = st.recursive(
    st.sampled_from([None, True, 7, -(2**63), 2**63, 1.5, "", "7", "[{}]"]),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["data", "timestamp", "id"]), children),
    max_leaves=6,
)
response_documents = st.fixed_dictionaries(
    {
        "data": st.lists(st.just({"id": 1}) | response_parts, max_size=3)
        | response_parts
    },
    optional={"timestamp": st.just(7) | response_parts},
)


def expected_verdict(document):
    assets = document["data"]
    timestamp = document.get("timestamp")
    if not isinstance(assets, list) or not all(
        isinstance(asset, dict) for asset in assets
    ):
        return "no_data"
    if type(timestamp) is not int or timestamp >= 2**63:
        return "no_timestamp"
    return "accepted" if assets else "empty_data"


@property_test_settings
@given(documents=st.lists(response_documents, min_size=60, max_size=80))
@example(
    documents=[
        {"data": [1, {"data": [{}]}], "timestamp": 7},
        {"data": [{}], "timestamp": [{"timestamp": 7}]},
    ]
)
def test_verdicts_ignore_nested_data_and_timestamp_keys(spark, documents):
    responses_df = spark.createDataFrame(
        pa.table({"body": list(map(json.dumps, documents))})
    )
    assert [row.verdict for row in with_verdicts(responses_df).collect()] == list(
        map(expected_verdict, documents)
    )


def test_quote_times_are_utc_in_dst_gap_and_before_epoch(spark):
    timestamps_ms = [1_710_037_800_250, -1]
    timestamp_col = col("ms")
    assert evaluate_expression(
        spark, times.utc_date(timestamp_col), ms=timestamps_ms
    ) == [date(2024, 3, 10), date(1969, 12, 31)]
    assert evaluate_expression(spark, times.utc_time(timestamp_col), ms=timestamps_ms)[
        0
    ] == datetime(2024, 3, 10, 2, 30, 0, 250_000)
    assert evaluate_expression(
        spark, times.format_timestamp(times.utc_time(timestamp_col)), ms=timestamps_ms
    ) == [
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
    ]


def test_time_bucket_handles_full_int64_range(spark):
    timestamps_ms = [-(2**63), -1001, -1000, -1, 0, 999, 2**63 - 1]
    assert evaluate_expression(
        spark, times.time_bucket(col("ms"), 1000), ms=timestamps_ms
    ) == [ms // 1000 for ms in timestamps_ms]
