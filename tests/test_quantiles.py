"""Tests comparing distributed ranks, quantiles and running medians with brute-force results."""

import random
from statistics import median

import numpy as np
import pytest

from gavel.operators import quantiles
from gavel.operators.running_median import compute_running_medians
from gavel.operators.selection import take_lowest_with_sketch
from gavel.schemas import DOUBLE, INT, STRING, make_schema
from tests.builders import collect_column, make_df, collect_tuples

ROW_SCHEMA = make_schema(name=STRING, day=INT, price=DOUBLE, copies=INT)


def make_price_groups():
    rng = random.Random(3)
    return {
        "single": [4.0],
        "even": [1.0, 2.0, 3.0, 10.0],
        "all equal": [0.1] * 500,
        "one band": [5 + rng.random() * 1e-6 for _ in range(301)],
        "both signs": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-12, 18) for _ in range(400)
        ],
        "few prices": [rng.randrange(1, 9) / 3 for _ in range(1000)],
    }


def make_prices_df(spark, price_groups):
    rows = (
        {"name": name, "day": index % 7 * 2, "price": price}
        for name, prices in price_groups.items()
        for index, price in enumerate(prices)
    )
    return make_df(spark, ROW_SCHEMA, rows)


def test_quantiles_match_numpy(spark):
    probabilities = [0, 0.25, 0.5, 0.75, 0.999, 1]
    price_groups = make_price_groups()
    ranked_df = quantiles.compute_distribution(
        make_prices_df(spark, price_groups), ["name"], "price"
    )
    actual = collect_tuples(
        ranked_df.groupBy("name").agg(*map(quantiles.quantile, probabilities))
    )
    assert [name for name, *_ in actual] == sorted(price_groups)
    for name, *quantile_values in actual:
        assert quantile_values == pytest.approx(
            np.quantile(price_groups[name], probabilities), rel=1e-12, abs=0
        )
        assert quantile_values[2] == median(price_groups[name])


def test_ranks_count_strictly_smaller_values(spark):
    price_groups = make_price_groups()
    ranked_df = quantiles.compute_distribution(
        make_prices_df(spark, price_groups), ["name"], "price"
    )
    assert collect_tuples(ranked_df) == sorted(
        (
            name,
            price,
            prices.count(price),
            sum(other < price for other in prices),
            len(prices),
        )
        for name, prices in price_groups.items()
        for price in set(prices)
    )


def test_null_values_are_not_ranked_and_null_keys_are_dropped(spark):
    price_groups = {
        "mixed": [None, -3.0, None, 0.0, 8.0],
        "unpriced": [None],
        None: [1.0],
    }
    ranked_df = quantiles.compute_distribution(
        make_prices_df(spark, price_groups), ["name"], "price"
    )
    medians_df = ranked_df.groupBy("name").agg(quantiles.median())
    assert collect_tuples(medians_df) == [("mixed", 0), ("unpriced", None)]


def test_zero_weight_values_are_ranked_but_do_not_affect_median(spark):
    weighted_prices = [(1.0, 2), (2.0, 0), (5.0, 2), (9.0, 0)]
    df = make_df(
        spark,
        ROW_SCHEMA,
        ({"name": "a", "price": p, "copies": n} for p, n in weighted_prices),
    )
    ranked_df = quantiles.compute_distribution(df, ["name"], "price", weight="copies")
    assert collect_tuples(ranked_df, "value", "below") == [
        (1, 0),
        (2, 2),
        (5, 2),
        (9, 4),
    ]
    assert collect_tuples(ranked_df.agg(quantiles.median())) == [(3,)]


def test_running_medians_match_expanding_window_median(spark):
    price_groups = make_price_groups()
    df = make_prices_df(spark, price_groups | {"unpriced": [None]})
    expected = []
    for name, prices in price_groups.items():
        for day in {index % 7 * 2 for index in range(len(prices))}:
            prices_to_date = [
                price for index, price in enumerate(prices) if index % 7 * 2 <= day
            ]
            expected.append((name, day, len(prices_to_date), median(prices_to_date)))
    assert collect_tuples(
        compute_running_medians(df, "name", "day", "price")
    ) == sorted(expected)


@pytest.mark.parametrize("count", [1, 4_999, 29_999, 40_000])
def test_take_lowest_with_sketch_returns_exact_result(spark, count):
    # The sketch stores values as doubles, which cannot represent IDs this large exactly.
    ids = range(2**62, 2**62 + 30_000)
    df = spark.range(ids.start, ids.stop).repartition(6)
    assert collect_column(take_lowest_with_sketch(df, "id", count), "id") == list(
        ids[:count]
    )
