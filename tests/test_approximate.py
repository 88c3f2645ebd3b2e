"""Approximate summaries against brute force on the same clean rows."""

from __future__ import annotations

import bisect
import math

from txnflow import queries as q
from txnflow.operators.clean import clean_transactions


def test_quantile_ranks_within_one_percent(spark, sf001):
    clean = clean_transactions(spark.read.parquet(f"{sf001}/txn_raw.parquet"))
    by_day: dict[str, list[float]] = {}
    for r in clean.select("dt", "amount").collect():
        by_day.setdefault(r.dt, []).append(r.amount)
    got = {r.dt: r for r in q.approx_amount_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        for qq, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = getattr(got[day], name)
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, f"{day} {name}: {v} is not an amount of the day"
            target = math.ceil(qq * n)
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n, (day, name, v, target, lo, hi)


def test_distinct_customers_within_five_percent(spark, sf001):
    clean = clean_transactions(spark.read.parquet(f"{sf001}/txn_raw.parquet"))
    from pyspark.sql import functions as F

    counts = clean.groupBy("dt").agg(F.count_distinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n"))
    exact = {r.dt: (r.c, r.n) for r in counts.collect()}
    got = {r.dt: r.approx_customers for r in q.approx_daily_customers(spark, sf001).collect()}
    assert set(got) == set(exact)
    within = sum(1 for d, (c, n) in exact.items() if abs(got[d] - c) <= 0.05 * c and 0 <= got[d] <= n)
    assert within >= 0.95 * len(exact)
