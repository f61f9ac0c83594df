"""Tests for money, date/time and JSON column expressions."""

from datetime import datetime, timedelta
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gavel.functions import money, strict_json, times
from gavel.rules import SaleRules
from gavel.schemas import DOUBLE, INT, LONG, STRING, TIME, make_schema
from tests.builders import collect_column, make_df, collect_tuples

LONGS = st.integers(-(2**63), 2**63 - 1)


def make_copper_df(spark, amounts):
    return make_df(
        spark, make_schema(copper=LONG), ({"copper": amount} for amount in amounts)
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(LONGS, min_size=50, max_size=200))
@example([0, 99, 100, 2_900, 9_999, 10_000, 11_300, -1, -10_000, -(2**63), 2**63 - 1])
def test_split_money_uses_exact_floor_division(spark, amounts):
    split_df = make_copper_df(spark, amounts).select(
        "copper", *money.split_money("copper", "bid")
    )
    assert collect_tuples(split_df) == sorted(
        (c, c // 10_000, c % 10_000 // 100) for c in amounts
    )


def test_split_money_round_trip_drops_only_copper_remainder(spark):
    split_df = spark.range(0, 30_000, 7).select("id", *money.split_money("id", "bid"))
    prices = collect_tuples(
        split_df, "id", money.to_gold("bid"), money.copper_to_gold("id")
    )
    assert prices == [(c, c // 100 / 100, c // 100 / 100) for c in range(0, 30_000, 7)]


def test_floating_point_split_can_be_one_silver_too_low(spark):
    amounts_df = make_copper_df(spark, [2_900, 5_000, 11_300])
    legacy_silver = collect_tuples(
        amounts_df, "copper", money.floating_point_silver_part("copper")
    )
    assert legacy_silver == [(2_900, 28), (5_000, 50), (11_300, 12)]


def test_floor_divide_handles_all_signs_and_zero(spark):
    pairs = [{"a": a, "b": b} for a in (-7, -6, 0, 6, 7) for b in (-3, 0, 3)]
    quotient = money.floor_divide(col("a"), col("b"))
    actual = collect_tuples(
        make_df(spark, make_schema(a=LONG, b=INT), pairs), "a", "b", quotient
    )
    assert actual == [
        (p["a"], p["b"], p["a"] // p["b"] if p["b"] else None) for p in pairs
    ]


def make_stacks_df(spark, *pairs):
    rows = (
        {"buyout_price": silver / 100, "quantity": quantity}
        for silver, quantity in pairs
    )
    return make_df(spark, make_schema(buyout_price=DOUBLE, quantity=INT), rows)


def test_unit_price_is_identical_for_equal_ratios_and_null_for_empty_stacks(spark):
    stacks_df = make_stacks_df(spark, (10, 1), (30, 3), (70, 7), (30, 0), (30, None))
    assert collect_column(stacks_df, money.unit_price()) == [None, None, 0.1, 0.1, 0.1]


def test_exact_unit_price_orders_stacks_that_tie_as_doubles(spark):
    max_int = 2**31 - 1
    cheaper = (max_int + 1, max_int)
    pricier = (max_int, max_int - 1)
    assert Fraction(*cheaper) < Fraction(*pricier)
    stacks_df = make_stacks_df(spark, cheaper, pricier)
    actual = collect_tuples(
        stacks_df, money.exact_unit_price(), money.unit_price(), "quantity"
    )
    (low_exact, low_double, quantity), (high_exact, high_double, _) = actual
    assert low_exact < high_exact and quantity == max_int and low_double == high_double


def test_hour_boundaries_are_independent_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    # DST starts on this date in New York, so local time jumps from 02:00 to 03:00.
    start = datetime(2024, 3, 10, 2, 30, 0, 1)
    end = datetime(2024, 3, 12, 2, 10)
    df = make_df(
        session, make_schema(start=TIME, end=TIME), [{"start": start, "end": end}]
    )
    actual = collect_tuples(
        df,
        times.hour_start("start"),
        times.count_hour_boundaries("start", "end"),
        col("start") == times.lit_ntz(start),
        *times.date_parts("start"),
    )
    assert actual == [(datetime(2024, 3, 10, 2), 48, True, 2024, 3, 10, 2)]


def test_maturity_cutoff_is_aligned_to_hour_boundaries():
    as_of = datetime(2024, 1, 10, 12, 10)
    assert SaleRules(as_of).matured_before == datetime(2024, 1, 8, 13)
    assert SaleRules(as_of + timedelta(minutes=49)).matured_before == datetime(
        2024, 1, 8, 13
    )
    assert SaleRules(as_of, maturity_hours=1).matured_before == datetime(
        2024, 1, 10, 12
    )


def test_json_validation_accepts_only_a_single_well_formed_object(spark):
    valid = ["{}", ' \n{"a": [1, {"b": "]"}]}\r\n', '{"a": 1, "a": 2}']
    # These inputs are intentionally invalid.
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[{}]",
        "{",
        '{"a": 1',
        "{}{}",
        "{},{}",
        "{}]",
    ]
    invalid += [
        "{} x",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\\q"}',
        "<html>",
    ]
    texts_df = make_df(
        spark, make_schema(text=STRING), ({"text": text} for text in valid + invalid)
    )
    is_valid_by_text = dict(
        collect_tuples(texts_df, "text", strict_json.is_valid_json_object("text"))
    )
    assert is_valid_by_text == dict.fromkeys(valid, True) | dict.fromkeys(
        invalid, False
    )
