"""Named queries whose results follow from other tables or a plain loop."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from txnflow import queries as q
from txnflow.schema import RECORD_FIELDS
from txnflow.sources.tables import read_processed, read_raw_zone, read_table


def test_ingest_stamp_is_one_time_for_all_rows(spark, sf0001):
    raw, at = read_table(spark, sf0001, "txn_raw"), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    before = dt.datetime.now().astimezone()
    stamped = q.ingest_stamp(spark, sf0001)
    assert stamped.columns == [*raw.columns, "ingest_ts"] and stamped.drop("ingest_ts").exceptAll(raw).isEmpty()
    (found,) = stamped.groupBy(F.unix_micros("ingest_ts").alias("at")).count().collect()
    assert found["count"] == raw.count() and before.timestamp() <= found["at"] / 1e6 <= dt.datetime.now().timestamp()
    assert q.ingest_stamp(spark, sf0001, at).select(F.unix_micros("ingest_ts")).distinct().collect() == [(int(at.timestamp() * 1e6),)]


def reject_reason(value):
    if value is None:
        return "null_value"
    try:
        parsed = json.loads(bytes(value).decode("utf-8") if not isinstance(value, str) else value)
    except ValueError:
        return "not_json"
    return None if isinstance(parsed, dict) else "not_object"


def test_output_formats(spark, sf0001, tmp_path):
    parquet, delta, orc = q.output_format_choice(spark, sf0001, work_dir=str(tmp_path)).collect()
    assert tuple(parquet) == ("parquet", True, None)
    assert (delta.format, delta.written, delta.error.split(":")[0]) == ("delta", False, "RuntimeError")
    assert (orc.format, orc.written, orc.error.split(":")[0]) == ("orc", False, "OutputFormatError")


def test_model_of_all_days_is_at_its_optimum(spark, sf0001):
    terms = q.train_on_all_days(spark, sf0001).collect()
    rows = q.M.threshold_label(q.day_training_set(q._processed(spark, sf0001), None)).cache()
    scales = {r.column_name: r.scale for r in q.numeric_scales(rows).collect()}
    model = q.M.LinearModel(terms[0].weight, [{"column_name": t.column_name, "category": t.category, "scale": scales.get(t.column_name), "weight": t.weight} for t in terms[1:]])
    error = F.col("high_value_score") - F.col("is_high_value")
    feature = lambda t: F.col(t["column_name"]) / t["scale"] if t["category"] is None else (F.col(t["column_name"]) == t["category"]).cast("double")
    # The gradient of the penalised loss is zero for every weight, and for the intercept, which has no penalty.
    sums = q.M.score(rows, model).agg(F.sum(error), *[F.sum(error * feature(t)) for t in model.terms]).first()
    assert list(sums) == pytest.approx([0.0, *(-t["weight"] for t in model.terms)], abs=1e-2)


def test_the_whole_daily_run(spark, sf0001, tmp_path):
    scored = q.daily_end_to_end(spark, sf0001, work_dir=str(tmp_path)).collect()
    (day,) = {r.dt for r in scored}
    processed = read_processed(spark, f"{tmp_path}/processed").where(F.col("dt") == day)
    assert sorted(r.transaction_id for r in scored) == sorted(r[0] for r in processed.select("transaction_id").distinct().collect())
    assert all(0 <= r.high_value_score <= 1 and r.pred_is_high_value == (r.high_value_score >= 0.5) for r in scored)
    # Everything landed comes from the three sources.
    landed = {r.source: r.n for r in read_raw_zone(spark, f"{tmp_path}/raw").groupBy("source").agg(F.count("*").alias("n")).collect()}
    stream = read_table(spark, sf0001, "txn_raw").where("source = 'kafka'")
    assert landed == {"api": q.rest_source(spark, sf0001).count(), "files": q.jsonl_source(spark, sf0001).count() + q.csv_source(spark, sf0001).count(), "kafka": stream.count()}
    assert set(RECORD_FIELDS) <= set(processed.columns)
