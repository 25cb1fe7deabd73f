"""Basket pairs and frequent sets against brute-force counting in Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from cartograph.operators.baskets import basket_pairs, frequent_product_sets

FACT = "user_key string, date_key date, state_key string, product_key string, quantity int"


# Buyers, days and products below are made up for the tests.


def _fact_rows(seed=7):
    rng = random.Random(seed)
    products = [f"P{i:02d}" for i in range(12)]
    rows = []
    for user in range(8):
        for day in range(12):
            size = rng.randint(1, 5)
            for p in rng.sample(products, size):
                rows.append((f"U{user}", dt.date(2023, 1, 1) + dt.timedelta(days=day), "01", p, 1))
    # One huge basket (a shared account on one day), and repeated lines.
    for p in products:
        rows.append(("U_house", dt.date(2023, 2, 1), "01", p, 1))
        rows.append(("U_house", dt.date(2023, 2, 1), "01", p, 2))
    rows.append(("U0", dt.date(2023, 1, 1), "01", "UNKNOWN", 1))
    return rows


def _brute(rows, max_size):
    baskets = {}
    for user, day, _, product, _ in rows:
        baskets.setdefault((user, day), set()).add(product)
    counts = Counter()
    for items in baskets.values():
        for k in range(1, max_size + 1):
            for combo in itertools.combinations(sorted(items), k):
                counts[combo] += 1
    return baskets, counts


@pytest.mark.parametrize("block_size", [2, 3, 256])
def test_pairs_match_brute_force(spark, block_size):
    rows = _fact_rows()
    baskets, counts = _brute(rows, 2)
    fact = spark.createDataFrame(rows, FACT)
    got = {(r.product_a, r.product_b): r for r in
           basket_pairs(fact, min_support=4, block_size=block_size).collect()}
    expected = {k: v for k, v in counts.items() if len(k) == 2 and v >= 4}
    assert set(got) == set(expected)
    for (a, b), r in got.items():
        assert r.basket_count == expected[(a, b)]
        assert (r.baskets_a, r.baskets_b) == (counts[(a,)], counts[(b,)])
        assert r.total_baskets == len(baskets)


@pytest.mark.parametrize("block_size", [3, 256])
def test_frequent_sets_match_brute_force(spark, block_size):
    rows = _fact_rows(seed=11)
    _, counts = _brute(rows, 3)
    fact = spark.createDataFrame(rows, FACT)
    got = {tuple(r["items"]): (r["size"], r.basket_count) for r in
           frequent_product_sets(fact, min_support=3, block_size=block_size).collect()}
    expected = {k: (len(k), v) for k, v in counts.items() if v >= 3}
    assert got == expected
    for items, (_, n) in got.items():
        for k in range(1, len(items)):
            for subset in itertools.combinations(items, k):
                assert got[subset][1] >= n


def test_pairs_of_a_basket_are_not_rows(spark):
    """The pairs of a shared account's basket grow with its square, so only frequent ones leave a task."""
    day = dt.date(2023, 1, 1)
    rows = [("U_house", day + dt.timedelta(days=d), "01", f"P{p:03d}", 1)
            for d in range(2) for p in range(d, 300, d + 1)]
    sets = frequent_product_sets(spark.createDataFrame(rows, FACT), min_support=2, max_size=2)
    assert sets.filter("size = 2").count() == 150 * 149 // 2
    joined = [line for line in sets._jdf.queryExecution().optimizedPlan().toString().splitlines()
              if "Join" in line and "user_key" in line]
    assert not joined
