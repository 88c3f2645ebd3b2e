"""The classifier: labels, features, the fit against an exact solution, and scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnflow.operators import model as M

TRAIN = "transaction_id string, amount double, item_count int, payment_method string, country string"


def newton(X, y, iters=100):
    """The optimum of sum(log loss) + ||w||^2/2 with a free intercept, by Newton's method."""
    n, p = X.shape
    Xb = np.hstack([np.ones((n, 1)), X])
    w = np.zeros(p + 1)
    R = np.eye(p + 1)
    R[0, 0] = 0
    for _ in range(iters):
        mu = 1 / (1 + np.exp(-(Xb @ w)))
        g = Xb.T @ (mu - y) + R @ w
        H = (Xb * (mu * (1 - mu))[:, None]).T @ Xb + R
        step = np.linalg.solve(H, g)
        w -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


def test_two_row_model(spark):
    df = M.threshold_label(spark.createDataFrame([("a", 250.0, 2, "card", "US"), ("b", 40.0, 1, "wallet", "IN")], TRAIN))
    spec = M.learn_features(df, label="is_high_value")
    model = M.fit_logistic(df, spec)
    scores = dict(M.score(df, model).select("transaction_id", "high_value_score").collect())
    assert scores["a"] == pytest.approx(0.784577, abs=1e-4)
    assert scores["b"] == pytest.approx(0.215423, abs=1e-4)


def test_label_boundary_and_unseen_category(spark):
    df = spark.createDataFrame([("a", 200.0, 1, "card", "US"), ("b", 199.99, 1, "card", "US")], TRAIN)
    labels = dict(M.threshold_label(df).select("transaction_id", "is_high_value").collect())
    assert labels == {"a": 1, "b": 0}
    model = M.LinearModel(0.0, [{"column_name": "country", "category": "US", "scale": None, "weight": 3.0}])
    out = M.score(spark.createDataFrame([("x", 1.0, 1, "card", "JP"), ("y", 1.0, 1, "card", "US")], TRAIN), model)
    got = dict(out.select("transaction_id", "pred_is_high_value").collect())
    assert got == {"x": 1, "y": 1}


def test_single_class_is_an_error(spark):
    df = M.threshold_label(spark.createDataFrame([("a", 5.0, 1, "card", "US"), ("b", 6.0, 1, "upi", "US")], TRAIN))
    with pytest.raises(M.TrainingDataError):
        M.fit_logistic(df, M.learn_features(df, label="is_high_value"))


def test_fit_matches_exact_optimum(spark, sf001):
    from txnflow.operators.publication import published_rows
    from txnflow.plans.model import day_training_set

    raw = spark.read.parquet(f"{sf001}/txn_raw.parquet")
    train = M.threshold_label(day_training_set(published_rows(raw), "2026-03-14")).cache()
    spec = M.learn_features(train, label="is_high_value")
    model = M.fit_logistic(train, spec)
    pdf = M.assemble_features(train, spec).join(train.select("transaction_id", "is_high_value"), "transaction_id").toPandas()
    w = newton(np.array(pdf["features"].tolist()), pdf["is_high_value"].to_numpy(dtype=float))
    got = np.array([model.intercept] + [t["weight"] for t in model.terms])
    assert np.max(np.abs(got - w)) < 1e-4
    slots = M.category_slots(train).orderBy("column_name", "slot").collect()
    assert [r.category for r in slots if r.column_name == "country"] == sorted(spec.categories["country"])


def test_scores_match_formula(spark, sf001):
    meta = spark.read.parquet(f"{sf001}/model_meta.parquet")
    model = M.load_latest_model(meta)
    assert model.model_dt == meta.orderBy(F.col("trained_at").desc()).first().model_dt
    req = spark.read.parquet(f"{sf001}/score_requests.parquet")
    scored = M.score_requests(req.select("*"), model, keep=("request_id", "amount", "item_count", "payment_method", "country"))
    for r in scored.where("reject_reason is null").limit(50).collect():
        z = model.intercept
        for t in model.terms:
            if t["category"] is None:
                z += t["weight"] * getattr(r, t["column_name"]) / t["scale"]
            elif getattr(r, t["column_name"]) == t["category"]:
                z += t["weight"]
        assert r.high_value_score == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-12)
    reasons = {r.reject_reason for r in scored.select("reject_reason").distinct().collect()}
    assert reasons <= {None, "missing_feature", "amount_out_of_range", "item_count_out_of_range"}


def test_drift_report_covers_every_training_row(spark, sf001):
    from txnflow import queries as q
    from txnflow.operators.publication import published_rows
    from txnflow.plans.model import day_training_set

    report = q.model_drift_by_day(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/txn_raw.parquet")
    assert report.agg(F.sum("rows")).first()[0] == day_training_set(published_rows(raw), None).count()
    for r in report.collect():
        assert 0 <= r.decision_rate <= 1 and 0 <= r.label_rate <= 1 and 0 < r.mean_score < 1
