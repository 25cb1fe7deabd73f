"""Buyer models: lifetime value, RFM scores against exact quantiles."""

from __future__ import annotations

import datetime as dt
import math
import random

from cartograph.operators.customers import buyer_rfm_segments, customer_lifetime_value

FACT = "user_key string, date_key date, product_key string, quantity int, order_value decimal(38,2)"


# Random purchase lines, made up for the tests.


def _fact(spark, seed=3):
    rng = random.Random(seed)
    rows = []
    for u in range(60):
        for _ in range(rng.randint(1, 12)):
            day = dt.date(2024, 6, 30) - dt.timedelta(days=rng.randint(0, 500))
            rows.append((f"U{u:02d}", day, f"P{rng.randint(0, 9)}", 1,
                         f"{rng.randint(1, 20000) / 100:.2f}"))
    from decimal import Decimal
    return spark.createDataFrame([r[:4] + (Decimal(r[4]),) for r in rows], FACT), rows


def _cut(values, q):
    ordered = sorted(values)
    return ordered[max(0, math.ceil(q * len(ordered)) - 1)]


def test_rfm_scores_follow_exact_cut_points(spark):
    fact, rows = _fact(spark)
    as_of = dt.date(2024, 6, 30)
    got = {r.user_key: r for r in buyer_rfm_segments(fact, as_of).collect()}
    recent = [r for r in rows if (as_of - r[1]).days < 365]
    users = {r[0] for r in recent}
    assert set(got) == users
    recency = {u: -min((as_of - r[1]).days for r in recent if r[0] == u) for u in users}
    frequency = {u: sum(1 for r in recent if r[0] == u) for u in users}
    monetary = {u: sum(float(r[4]) for r in recent if r[0] == u) for u in users}
    for name, measure in (("r_score", recency), ("f_score", frequency), ("m_score", monetary)):
        cuts = [_cut(measure.values(), q) for q in (0.2, 0.4, 0.6, 0.8)]
        for u in users:
            expected = 1 + sum(1 for c in cuts if measure[u] > c + 1e-9)
            assert got[u][name] == expected, (name, u, measure[u], cuts)


def test_lifetime_value_counts_lines_as_they_stand(spark):
    fact, rows = _fact(spark)
    got = {r.user_key: r for r in customer_lifetime_value(fact.withColumn(
        "quantity", fact.quantity)).collect()}
    u = "U00"
    mine = [r for r in rows if r[0] == u]
    assert got[u].orders_count == len(mine)
    assert got[u].first_order_date == min(r[1] for r in mine)
    assert got[u].tenure_days == (max(r[1] for r in mine) - min(r[1] for r in mine)).days
    assert got[u].active_months == len({(r[1].year, r[1].month) for r in mine})
