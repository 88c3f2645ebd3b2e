"""What others read and send: exports, changing source fields, late arrivals and models with other features."""

from __future__ import annotations

import csv
import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_model import newton
from txnflow import queries as q
from txnflow.operators import model as M, open_sets
from txnflow.operators.clean import row_clean
from txnflow.operators.open_sets import fit_open_sets, score_open_sets
from txnflow.operators.publication import published_rows
from txnflow.plans import model as P
from txnflow.schema import RECORD_FIELDS
from txnflow.sinks.lake import export_partitioned, read_export
from txnflow.streaming.decode import topic_records


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_export_keeps_every_value(spark, scratch_dir):
    rows = [("", 1.5, "007"), (None, float("nan"), "2026-03-01"), (" a/b=c% ", None, ""), ("é" * 300, -0.0, None), ("Card", 2.0, "1e3"), ("card", 2.0, "1e3")]
    df = spark.createDataFrame(rows, "method string, amount double, dt string")
    for i, by in enumerate([["dt", "method"], ["method", "dt"], ["amount"], [], ["amount", "dt", "method"]]):
        target = f"{scratch_dir}/{i}"
        export_partitioned(df, target, by)
        assert _rows(read_export(spark, target, df.schema)) == _rows(df)
        # Readers that guess types see the same columns.
        assert _rows(spark.read.option("inferSchema", True).parquet(target).select(df.columns)) == _rows(df)
        export_partitioned(df, target, by)
        assert _rows(read_export(spark, target, df.schema)) == _rows(df.union(df))
        for _ in range(2):
            export_partitioned(df.where("amount = 2"), target, by, "overwrite")
            assert _rows(read_export(spark, target, df.schema)) == _rows(df.where("amount = 2"))
    for by, mode in ((["other"], "append"), (["dt"], "ignore")):
        with pytest.raises(ValueError):
            export_partitioned(df, f"{scratch_dir}/none", by, mode)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_exported_history_is_the_clean_one(spark, request, which):
    tables = request.getfixturevalue(which)
    found, expected = q.export_partitioned_history(spark, tables), q.clean_transactions(spark, tables)
    assert found.schema == expected.schema and _rows(found) == _rows(expected)


def _members(text: str) -> dict | None:
    """A JSON object's members; None for anything else."""
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _type(value) -> str:
    kinds = [(type(None), "null"), (bool, "boolean"), (str, "string"), (dict, "object"), (list, "array")]
    return next((name for kind, name in kinds if isinstance(value, kind)), "number")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_schema_drift_equals_a_plain_count(spark, request, which):
    tables = request.getfixturevalue(which)
    found, files = Counter(), defaultdict(list)

    def add(source, day, types):
        for field, kind in [*types.items(), *((f, "missing") for f in RECORD_FIELDS if f not in types)]:
            found[source, day, field, kind, field in RECORD_FIELDS] += 1

    for r in spark.read.parquet(f"{tables}/rest_pulls.parquet").where("http_status = 200").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        data = body.get("data") if isinstance(body, dict) else body
        for element in data if isinstance(data, list) else []:
            if isinstance(element, dict):
                add("api", r.landing_dt, {k: _type(v) for k, v in element.items()})
    for r in spark.read.parquet(f"{tables}/file_lines.parquet").collect():
        files[r.file_name, r.file_format].append(r)
    for (_, kind), lines in files.items():
        header = {name: "string" for r in lines if r.line_no == 1 for name in next(csv.reader([r.line]), [""])}
        for r in lines:
            if r.line.strip() and kind == "csv" and r.line_no > 1:
                add("files", r.landing_dt, header)
            elif kind == "jsonl" and (members := _members(r.line)) is not None:
                add("files", r.landing_dt, {k: _type(v) for k, v in members.items()})
    for r in spark.read.parquet(f"{tables}/stream_messages.parquet").select("value", F.unix_micros("kafka_ts").alias("us")).collect():
        if r.value is not None and (members := _members(bytes(r.value).decode())) is not None:
            day = dt.datetime.fromtimestamp(r.us // 1_000_000, dt.timezone.utc).strftime("%Y-%m-%d")
            add("kafka", day, {k: _type(v) for k, v in members.items()})
    rows = q.source_schema_drift(spark, tables).collect()
    assert {(r.source, r.day, r.field, r.value_type, r.known): r.records for r in rows} == dict(found)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_late_restatement_equals_replayed_days(spark, request, which):
    tables = request.getfixturevalue(which)
    copies = row_clean(topic_records(spark.read.parquet(f"{tables}/stream_messages.parquet")))
    arrived = F.date_format("kafka_ts", "yyyy-MM-dd").alias("arrived")
    fields = ["event_ts", *RECORD_FIELDS[1:]]
    by_day = defaultdict(lambda: defaultdict(list))
    for r in copies.select("dt", arrived, "transaction_id", *fields).collect():
        by_day[r.dt][r.arrived].append((r.transaction_id, tuple(r)[3:]))
    expected = {}
    for day, arrivals in by_day.items():
        best: dict = {}
        for arrival in sorted(arrivals):
            before = dict(best)
            for txn, copy in arrivals[arrival]:
                best[txn] = min(best.get(txn, copy), copy)
            changed = sum(before.get(txn) != copy for txn, copy in best.items())
            if arrival > day and changed:
                expected[day, arrival] = changed
    assert {(r.landing_dt, r.arrival_dt): r.changed_transactions for r in q.stream_late_restatement(spark, tables).collect()} == expected


def test_auc_counts_ties_by_half(spark, scratch_dir):
    rng = np.random.default_rng(3)
    rows = [("2026-03-02", float(a), int(i)) for a, i in zip(rng.integers(150, 250, 400), rng.integers(1, 4, 400))]
    df = spark.createDataFrame(rows, "dt string, amount double, item_count int")
    term = lambda weight: [{"column_name": "item_count", "category": None, "scale": 1.0, "weight": weight}]
    models = [(1, M.LinearModel(0.5, term(1.0), "2026-03-01"), 200.0), (2, M.LinearModel(-900.0, term(300.0), "2026-03-01"), 200.0),
              (3, M.LinearModel(0.0, term(1.0), "2026-03-02"), 200.0), (4, M.LinearModel(0.0, term(1.0), "2026-03-01"), 1.0)]
    found = {r.model_id: r for r in M.compare_models(df, models, scratch_dir).collect()}
    pos, neg = [i for _, a, i in rows if a >= 200], [i for _, a, i in rows if a < 200]
    auc = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg)
    assert found[1].auc == pytest.approx(auc, abs=1e-12) and found[2].auc == pytest.approx(auc, abs=1e-12)
    assert found[2].log_loss == pytest.approx(np.mean([np.logaddexp(0, (900 - 300 * i) if a >= 200 else (300 * i - 900)) for _, a, i in rows]))
    assert (found[3].test_rows, found[3].positives, found[3].log_loss, found[3].auc) == (0, 0, None, None)
    assert found[4].auc is None and found[4].positives == found[4].test_rows == 400


def test_a_model_without_the_amount_scores_from_its_own_metadata(spark, sf0001, scratch_dir):
    rows = q.train_without_amount(spark, sf0001, work_dir=scratch_dir)
    assert rows.columns == ["transaction_id", "dt", "is_high_value", "high_value_score"]
    train = P.day_training_set(published_rows(spark.read.parquet(f"{sf0001}/txn_raw.parquet")), None).toPandas()
    x = [train["item_count"] / train["item_count"].std(ddof=0)]
    x += [train[c] == v for c in ("payment_method", "country", "currency") for v in sorted(train[c].unique())]
    x, y = np.column_stack(x).astype(float), (train["amount"] >= 200).to_numpy(float)
    w = newton(x, y)
    expected = dict(zip(zip(train["transaction_id"], train["dt"]), 1 / (1 + np.exp(-(w[0] + x @ w[1:])))))
    found = rows.collect()
    assert len(found) == len(expected) and all(abs(r.high_value_score - expected[r.transaction_id, r.dt]) < 1e-5 for r in found)
    assert sum(r.high_value_score for r in found) == pytest.approx(y.sum(), abs=1e-3)


def test_other_labels_and_wrong_settings(spark, scratch_dir):
    rows = [(f"t{i}", "2026-03-01T00:00:00Z", "c", float(i), "USD", 1 + i % 3, "card", "US", dt.datetime(2026, 3, 1), "2026-03-01") for i in range(20)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'double' if c == 'amount' else 'int' if c == 'item_count' else 'string'}" for c in RECORD_FIELDS) + ", event_ts timestamp, dt string")
    for wrong in (M.TrainingSettings(numeric=("no_such",)), M.TrainingSettings(threshold=1e9)):
        with pytest.raises(M.TrainingDataError):
            P.train_high_value_model(spark, df, f"{scratch_dir}/models", None, wrong)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        P.read_model_registry(spark, f"{scratch_dir}/models").collect()
    settings = M.TrainingSettings(numeric=("item_count",), categorical=("country",), label="is_large", threshold=10.0)
    P.train_high_value_model(spark, df, f"{scratch_dir}/models", None, settings)
    scored = P.score_labelled(df, P.read_model_registry(spark, f"{scratch_dir}/models").first())
    assert scored.columns[2] == "is_large" and scored.agg(F.sum("is_large")).first()[0] == 10


def test_every_customer_has_a_weight(spark, sf0001, scratch_dir):
    found = {r.customer_id: r for r in q.train_with_customers(spark, sf0001, work_dir=scratch_dir).collect()}
    train = P.day_training_set(published_rows(spark.read.parquet(f"{sf0001}/txn_raw.parquet")), None).toPandas()
    columns = {c: sorted(train[c].unique()) for c in ("payment_method", "country", "customer_id")}
    x = np.column_stack([train["item_count"] / train["item_count"].std(ddof=0), *[train[c] == v for c, values in columns.items() for v in values]]).astype(float)
    y = (train["amount"] >= 200).to_numpy(float)
    w = newton(x, y)
    assert sorted(found) == columns["customer_id"] and sum(r.payments for r in found.values()) == len(train)
    for customer, weight in zip(columns["customer_id"], w[-len(found) :]):
        r = found[customer]
        assert np.log(r.odds_ratio) == pytest.approx(weight, abs=1e-4)
        assert r.high_value - r.expected_high_value == pytest.approx(weight, abs=1e-4)


def test_unseen_and_missing_categories_add_nothing(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1, 1), ("b", 2, 0), (None, 1, 0), ("a", 3, 1), (None, 2, 1)], "who string, item_count int, y int")
    settings = M.TrainingSettings(numeric=("item_count",), categorical=("who",), label="y")
    terms = fit_open_sets(rows, settings, f"{scratch_dir}/fit").cache()
    x = np.array([[1, 1, 0], [2, 0, 1], [1, 0, 0], [3, 1, 0], [2, 0, 0]], float) / [np.std([1, 2, 1, 3, 2]), 1, 1]
    w = newton(x, np.array([1.0, 0, 0, 1, 1]))
    new = spark.createDataFrame([("new", 1), (None, 1), ("a", 1)], "who string, item_count int")
    scores = {r.who: r.high_value_score for r in score_open_sets(new, terms, settings).collect()}
    base = w[0] + w[1] * x[0, 0]
    assert scores == pytest.approx({"new": 1 / (1 + np.exp(-base)), None: 1 / (1 + np.exp(-base)), "a": 1 / (1 + np.exp(-base - w[2]))}, abs=1e-5)


def test_weights_found_by_category_are_those_of_one_fit(spark, scratch_dir, monkeypatch):
    rows = [(f"c{i % 9}" if i % 10 else None, f"p{i % 3}", i % 5, int(i * i % 7 < 3)) for i in range(120)]
    df = spark.createDataFrame(rows, "who string, method string, item_count int, y int")
    settings = M.TrainingSettings(numeric=("item_count",), categorical=("method", "who"), label="y")
    fits = []
    for small in (open_sets.SMALL, 0):
        monkeypatch.setattr(open_sets, "SMALL", small)
        fits.append({(r.column_name, r.category): r.weight for r in fit_open_sets(df, settings, f"{scratch_dir}/fit{small}").collect()})
    assert len(fits[0]) == 14 and fits[0] == pytest.approx(fits[1], abs=1e-4)


def test_raw_rows_are_cleaned_once_for_training_and_scoring(spark, sf0001, scratch_dir):
    scores = q.train_without_amount(spark, sf0001, work_dir=scratch_dir)
    assert not any("txn_raw" in file for file in scores.inputFiles())
