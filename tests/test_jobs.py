"""Daily job, backfill, landing and streaming jobs: repeatable outputs and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from txnflow.operators.contracts import ContractError
from txnflow.operators.publication import publication_status, published_rows
from txnflow.plans import daily, ingest
from txnflow.sinks.lake import LakePaths, read_run_log
from txnflow.sources.tables import EmptyInputError, read_processed


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return spark.read.parquet(f"{sf001}/txn_raw.parquet")


def test_day_rerun_changes_nothing(spark, raw, scratch_dir):
    lake = LakePaths.under(scratch_dir)
    status = publication_status(raw)
    day = status.where("published").agg(F.min("landing_dt")).first()[0]
    first = daily.process_landing_day(spark, raw, day, lake)
    snap1, proc1 = first.collect(), read_processed(spark, lake.processed).drop("ingest_ts").collect()
    metrics1 = spark.read.parquet(lake.metrics).collect()
    daily.process_landing_day(spark, raw, day, lake)
    assert sorted(snap1) == sorted(daily.snapshot_metrics(spark, lake, day).collect())
    assert sorted(proc1) == sorted(read_processed(spark, lake.processed).drop("ingest_ts").collect())
    assert sorted(metrics1) == sorted(spark.read.parquet(lake.metrics).collect())
    assert [r.last_processed_dt for r in read_run_log(spark, lake.run_log).collect()] == [day, day]


def test_failed_day_writes_nothing(spark, raw, scratch_dir):
    lake = LakePaths.under(scratch_dir)
    bad = publication_status(raw).where("not published").agg(F.min("landing_dt")).first()[0]
    if bad is None:
        pytest.skip("every landing day passes")
    with pytest.raises(ContractError):
        daily.process_landing_day(spark, raw, bad, lake)
    assert not os.path.exists(lake.processed.replace("file:", "")) and not os.path.exists(lake.run_log)
    with pytest.raises(EmptyInputError):
        daily.process_landing_day(spark, raw, "1999-01-01", lake)


def test_backfill_resume_equals_uninterrupted(spark, raw, scratch_dir):
    full = LakePaths.under(os.path.join(scratch_dir, "full"))
    status = daily.process_landing_days(spark, raw, full)
    assert _same(status, publication_status(raw))

    part = LakePaths.under(os.path.join(scratch_dir, "part"))
    days = sorted(r.landing_dt for r in raw.select("landing_dt").distinct().collect())
    daily.process_landing_days(spark, raw, part, days=days[: len(days) // 2])
    resumed = daily.process_landing_days(spark, raw, part)
    assert _same(resumed, status)
    cols = ["transaction_id", "event_time", "amount", "landing_dt", "dt"]
    assert _same(read_processed(spark, full.processed).select(*cols), read_processed(spark, part.processed).select(*cols))
    assert _same(spark.read.parquet(full.metrics), spark.read.parquet(part.metrics))
    processed = published_rows(raw)
    assert _same(read_processed(spark, full.processed).select(*cols), processed.select(*cols))
    assert _same(spark.read.parquet(full.metrics).select(*daily.refresh_daily_metrics(processed).columns),
                 daily.refresh_daily_metrics(processed))


def test_landing_twice_gives_same_rows(spark, sf001, scratch_dir):
    lake = LakePaths.under(scratch_dir)
    lines = spark.read.parquet(f"{sf001}/file_lines.parquet")
    ingest.land_batch_files(spark, lines, lake)
    once = ingest.landed(spark, lake, "files").collect()
    ingest.land_batch_files(spark, lines, lake)
    again = ingest.landed(spark, lake, "files").collect()
    assert sorted(map(repr, once)) == sorted(map(repr, again))
    from txnflow.sources.files import file_records

    assert len(once) == file_records(lines).count()


def test_predictions_rerun_replaces_the_day(spark, raw, sf001, scratch_dir):
    from txnflow.plans.model import score_days

    processed = published_rows(raw)
    meta = spark.read.parquet(f"{sf001}/model_meta.parquet")
    first = score_days(processed, meta, f"{scratch_dir}/pred", "2026-03-15").collect()
    again = score_days(processed, meta, f"{scratch_dir}/pred", "2026-03-15").collect()
    assert sorted(first) == sorted(again)
    assert spark.read.parquet(f"{scratch_dir}/pred").count() == len(first)
    with pytest.raises(EmptyInputError):
        score_days(processed, meta, f"{scratch_dir}/pred", "1999-01-01")


def test_rest_landing_twice_gives_same_rows(spark, sf001, scratch_dir):
    from txnflow.sources.rest import rest_source

    lake = LakePaths.under(scratch_dir)
    pulls = spark.read.parquet(f"{sf001}/rest_pulls.parquet")
    ingest.land_rest_pulls(spark, pulls, lake)
    once = sorted(map(repr, ingest.landed(spark, lake, "api").collect()))
    ingest.land_rest_pulls(spark, pulls, lake)
    assert once == sorted(map(repr, ingest.landed(spark, lake, "api").collect()))
    assert len(once) == rest_source(pulls).count()
    reasons = {r.reason for r in spark.read.parquet(lake.rejects).where("source = 'api'").collect()}
    assert reasons <= {"http_error", "bad_envelope", "missing_keys", "bad_type"}


def test_training_saves_current_day_copy_and_registry(spark, raw, scratch_dir):
    from txnflow.plans import model as P

    processed = published_rows(raw)
    meta = P.train_high_value_model(spark, processed, f"{scratch_dir}/models", "2026-03-14").first()
    assert meta.model_dt == "2026-03-14" and meta.label_column == "is_high_value"
    assert [t.column_name for t in meta.terms[:2]] == ["amount", "item_count"] and meta.terms[0].scale > 0
    for where in ("current", "dt=2026-03-14"):
        assert spark.read.json(f"{scratch_dir}/models/{where}/meta").first().model_dt == "2026-03-14"
    assert P.read_model_registry(spark, f"{scratch_dir}/models").count() == 1


def _record(txn, when, amount=5.0, country="US"):
    """A made-up raw record."""
    return (txn, when, "c", amount, "USD", 1, "card", country)


def _raw(spark, rows):
    schema = ("transaction_id string, event_time string, customer_id string, amount double, currency string, "
              "item_count int, payment_method string, country string, landing_dt string")
    return spark.createDataFrame([(*r, day) for day, r in rows], schema)


def test_rerun_with_corrected_input_leaves_no_old_rows(spark, scratch_dir):
    lake = LakePaths.under(scratch_dir)
    one, other = _record("a", "2026-03-01T10:00:00Z"), _record("b", "2026-03-02T10:00:00Z", country=" IN")
    daily.process_landing_day(spark, _raw(spark, [("2026-03-02", one), ("2026-03-02", other)]), "2026-03-02", lake)
    snapshot = daily.process_landing_day(spark, _raw(spark, [("2026-03-02", other)]), "2026-03-02", lake)
    assert [r.country for r in snapshot.collect()] == [" IN"]
    assert [r.transaction_id for r in read_processed(spark, lake.processed).collect()] == ["b"]
    assert [str(r.dt) for r in spark.read.parquet(lake.metrics).collect()] == ["2026-03-02"]


def test_stopped_backfill_resumes_after_its_last_group(spark, scratch_dir, monkeypatch):
    raw = _raw(spark, [(f"2026-03-0{d}", _record(f"t{d}", f"2026-03-0{d}T10:00:00Z")) for d in range(1, 5)])
    lake, whole = LakePaths.under(f"{scratch_dir}/a"), LakePaths.under(f"{scratch_dir}/b")
    write = daily.write_snapshots

    def fail_on_third(metrics, root):
        if metrics.where("run_dt = '2026-03-03'").count():
            raise OSError("made-up storage fault")
        write(metrics, root)

    monkeypatch.setattr(daily, "write_snapshots", fail_on_third)
    with pytest.raises(OSError):
        daily.process_landing_days(spark, raw, lake, group_days=2)
    assert sorted(r.last_processed_dt for r in read_run_log(spark, lake.run_log).collect()) == ["2026-03-01", "2026-03-02"]
    monkeypatch.undo()
    assert _same(daily.process_landing_days(spark, raw, lake, group_days=2), daily.process_landing_days(spark, raw, whole))
    log = sorted(r.last_processed_dt for r in read_run_log(spark, lake.run_log).collect())
    assert log == [f"2026-03-0{d}" for d in range(1, 5)]
    assert _same(spark.read.parquet(lake.metrics), spark.read.parquet(whole.metrics))


def test_landing_keeps_earlier_rejects_and_names_empty_days(spark, scratch_dir):
    lake = LakePaths.under(scratch_dir)
    good = ('{"transaction_id":"t","event_time":"2026-03-01T10:00:00Z","customer_id":"c","amount":1,"currency":"USD",'
            '"item_count":1,"payment_method":"card","country":"US"}')
    # Made-up file lines: the third day holds no record.
    rows = [(i, f"f{day}.jsonl", n, day, text) for i, (day, n, text) in enumerate([
        ("2026-03-01", 1, good), ("2026-03-01", 2, good + " x"), ("2026-03-02", 1, good), ("2026-03-02", 2, "{'a':1}"),
        ("2026-03-03", 1, "no record")])]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, landing_dt string, line string")
    lines = lines.withColumn("file_format", F.lit("jsonl"))
    for day in ("2026-03-01", "2026-03-02"):
        ingest.land_batch_files(spark, lines, lake, days=[day])
    assert sorted(str(r.landing_dt) for r in spark.read.parquet(lake.rejects).collect()) == ["2026-03-01", "2026-03-02"]
    with pytest.raises(EmptyInputError, match="2026-03-03"):
        ingest.land_batch_files(spark, lines, lake)
    assert ingest.landed(spark, lake, "files").count() == 2


def _topic(spark, texts, path):
    import datetime as dt

    rows = [(0, i, dt.datetime(2026, 3, 1, 12), bytearray(t.encode())) for i, t in enumerate(texts)]
    schema = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value binary"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return spark.readStream.schema(schema).parquet(path)


def _message(txn, when, amount):
    return ('{"transaction_id":"%s",\n"event_time":"%s","customer_id":"c","amount":%s,"currency":"USD",'
            '"item_count":1,"payment_method":"card","country":"US"}' % (txn, when, amount))
