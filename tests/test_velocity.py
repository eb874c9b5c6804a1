"""Merchant activity against a plain look back over all earlier transactions."""

from __future__ import annotations

import random

from rareclass.operators.velocity import merchant_velocity


def test_busy_merchant_equals_plain_look_back(spark):
    draw = random.Random(8)
    rows = []
    for i in range(900):  # made-up transactions; merchant 1 holds a third of them
        merchant = 1 if i % 3 == 0 else draw.choice([*range(2, 40), None])
        at = draw.choice([None, float("nan"), 0.0, 3600.0, *[float(draw.randint(0, 30_000)) for _ in range(60)]])
        rows.append((i, merchant, at, draw.choice([None, float("nan"), 0.1, 0.2, 19.99])))
    table = spark.createDataFrame(rows + rows[:50], "txn_id long, merchant_id long, Time double, Amount double").repartition(7)
    got = {r["txn_id"]: tuple(r)[1:] for r in merchant_velocity(table).collect()}
    placed = [r for r in rows if r[1] is not None and r[2] is not None and r[2] == r[2]]
    assert len(got) == len(rows)
    for key, merchant, at, _ in rows:
        if merchant is None or at is None or at != at:
            assert got[key] == (None, None, None)
            continue
        before = [r for r in placed if r[1] == merchant and r[2] < at]
        hour = [r for r in before if r[2] >= at - 3600]
        amount = sum(round(r[3] * 100) for r in hour if r[3] is not None and r[3] == r[3]) / 100
        assert got[key] == (len(hour), amount, at - max(r[2] for r in before) if before else None)
