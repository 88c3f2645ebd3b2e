"""Customers' earlier payments as features, against a plain loop, and the model trained on them."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from txnflow import queries as q
from txnflow.operators.history import customer_history
from txnflow.operators.model import TrainingDataError
from txnflow.plans.model import read_model_registry, train_on_customer_history

WEEK = dt.timedelta(days=7)


def expected_history(rows):
    """transaction_id -> (past_payments, past_amount, past_high_value) of (id, customer, time, amount) rows."""
    by_customer, out = defaultdict(list), {}
    for r in rows:
        by_customer[r[1]].append(r)
    for i, customer, at, _ in rows:
        past = [r for r in by_customer[customer] if r[2] < at]
        recent = [Decimal(repr(r[3])) for r in past if r[2] >= at - WEEK]
        total = sum(recent, Decimal(0)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        out[i] = (len(recent), float(total), sum(r[3] >= 200 for r in past))
    return out


def test_history_matches_a_plain_loop(spark):
    random.seed(5)
    start = dt.datetime(2026, 2, 27, 12, tzinfo=dt.timezone.utc)
    # Made-up payments at few different times, so that many are equal or exactly a week apart.
    rows = [(f"t{i}", random.choice(["c1", "c1", "c1", "C1", "", "c2 "]), start + dt.timedelta(hours=6 * random.randrange(80)), random.choice([0.005, 0.1, 199.99, 200.0, 47.9, 999999.0])) for i in range(400)]
    rows.append(("alone", "c9", start - dt.timedelta(days=30000), 1.0))
    given = spark.createDataFrame(rows, "transaction_id string, customer_id string, event_ts timestamp, amount double")
    found = customer_history(given)
    assert found.columns == [*given.columns, "past_payments", "past_amount", "past_high_value"]
    assert {r.transaction_id: (r.past_payments, r.past_amount, r.past_high_value) for r in found.collect()} == expected_history(rows)
    assert customer_history(given.limit(0)).isEmpty()


def test_model_on_history(spark, sf001, tmp_path):
    rows = q.train_on_customer_history(spark, sf001, work_dir=str(tmp_path)).collect()
    payments = q.clean.dedupe_by_key(q._processed(spark, sf001)).select("transaction_id", "customer_id", "event_ts", "amount", "dt").collect()
    past = expected_history([tuple(r)[:4] for r in payments])
    assert {r.transaction_id: (r.past_payments, r.past_amount, r.past_high_value) for r in rows} == past and len(rows) == len(past)
    latest = dt.date.fromisoformat(max(r.dt for r in rows))
    assert all(r.fitted == (latest - dt.date.fromisoformat(r.dt) >= WEEK) for r in rows)
    # With an unpenalised intercept, the scores of the rows trained on add up to their labels.
    fitted = [r for r in rows if r.fitted]
    assert sum(r.high_value_score for r in fitted) == pytest.approx(sum(r.is_high_value for r in fitted), rel=1e-5)
    meta = read_model_registry(spark, f"{tmp_path}/models").first()
    assert meta.numeric_columns == ["item_count", "past_payments", "past_amount", "past_high_value"] and meta.threshold_amount == 200.0


def test_nothing_is_saved_without_training_rows(spark, sf001, tmp_path):
    with pytest.raises(TrainingDataError):
        train_on_customer_history(spark, q._processed(spark, sf001), f"{tmp_path}/models", f"{tmp_path}/rows", test_days=10_000)
    assert not (tmp_path / "models").exists()
