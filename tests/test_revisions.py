"""Revisions of daily metrics, and the distance between requests and training rows, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from txnflow.operators.drift import request_drift
from txnflow.operators.revisions import metrics_revisions


def copy(landed, transaction, hour, country, amount):
    at = dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc)
    return transaction, at.isoformat(), "c", amount, "USD", 2, "card", country, at, "2026-03-01", landed


def test_a_better_copy_moves_a_transaction_to_other_keys(spark):
    rows = [
        copy("2026-03-01", "a", 9, "DE", 10.005), copy("2026-03-01", "b", 9, "FR", 0.1), copy("2026-03-01", "c", 9, "FR", 0.2),
        copy("2026-03-02", "a", 8, "FR", 5.0),  # earlier, so it displaces the copy under DE
        copy("2026-03-03", "a", 10, "DE", 7.0),  # later: changes nothing
        copy("2026-03-04", "d", 9, "DE", 3.0),
    ]
    columns = "transaction_id string, event_time string, customer_id string, amount double, currency string, item_count int, payment_method string, country string, event_ts timestamp, dt string, landing_dt string"
    found = metrics_revisions(spark.createDataFrame(rows, columns))
    assert sorted((r.landing_dt[-1], r.country, r.txn_count, r.total_amount, r.avg_amount, r.total_items) for r in found.collect()) == [
        ("1", "DE", 1, 10.01, 10.01, 2), ("1", "FR", 2, 0.3, 0.15, 4),
        ("2", "DE", 0, None, None, 0), ("2", "FR", 3, 5.3, 1.77, 6),
        ("4", "DE", 1, 3.0, 3.0, 2),
    ]


def test_distance_is_0_for_equal_and_1_for_disjoint_values(spark, tmp_path):
    columns = "day string, amount double, item_count int, payment_method string, country string"
    known = [("", 1.0, 1, "card", "DE"), ("", 2.0, 1, "card", "FR")]
    asked = [("same", *r[1:]) for r in known * 3] + [("other", 9.0, 1, "cash", "DE"), ("other", 0.5, 3, "Card", "DE")]
    requests, baseline = spark.createDataFrame(asked, columns), spark.createDataFrame(known, columns)
    found = {(r.day, r.column_name): (r.requests, r.distance) for r in request_drift(requests, baseline, f"{tmp_path}/some").collect()}
    features = ("amount", "item_count", "payment_method", "country")
    assert found == {("same", c): (6, 0.0) for c in features} | dict(zip([("other", c) for c in features], [(2, 0.5), (2, 0.5), (2, 1.0), (2, 0.5)]))
    empty = request_drift(requests, baseline.limit(0), f"{tmp_path}/none").collect()
    assert len(empty) == 8 and all(r.distance is None for r in empty)
