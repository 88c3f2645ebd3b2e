"""Setting contract breakers aside: saved landing days, the rebuilt lake, and clean re-runs."""

from __future__ import annotations

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import SqlResult, assert_same_rows, duckdb_result
from txnflow import queries as q
from txnflow import sql
from txnflow.functions.json import parse_lenient
from txnflow.operators.contracts import contract_report, transaction_contract
from txnflow.plans import daily, ingest, salvage
from txnflow.schema import RECORD_FIELDS
from txnflow.sinks.lake import LakePaths
from txnflow.sources import rest
from txnflow.sources.records import typed_records
from txnflow.sources.tables import read_raw_zone

RAW = ("transaction_id string, event_time string, customer_id string, amount double, currency string, item_count int, "
       "payment_method string, country string, landing_dt string")


def _record(txn, amount=5.0, currency="USD", when="2026-03-01T10:00:00Z", day="2026-03-02"):
    """A made-up raw record."""
    return (txn, when, "c", amount, currency, 1, "card", "US", day)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_salvaged_days_match_sql(spark, request, which, scratch_dir):
    tables = request.getfixturevalue(which)
    found = q.salvage_failed_days(spark, tables, work_dir=scratch_dir)
    assert_same_rows(found, duckdb_result(sql.load("salvage_failed_days"), tables))
    report = contract_report(found.where(F.size("failed_checks") == 0), transaction_contract(), ["landing_dt"])
    assert report.where(~F.col("passed")).isEmpty()


def test_a_bad_copy_never_displaces_a_good_one(spark, scratch_dir):
    lake = LakePaths.under(scratch_dir)
    early_bad = _record("a", currency="usd", when="2026-03-01T09:00:00Z")
    rows = [early_bad, early_bad, _record("a"), _record("b", 0.0, "XYZ"), _record("c", day="2026-03-03")]
    found = salvage.salvage_failed_days(spark, spark.createDataFrame(rows, RAW), lake).collect()
    checks = sorted((r.transaction_id, r.currency, tuple(r.failed_checks)) for r in found)
    assert checks == [("a", "USD", ()), ("a", "usd", ("in_set",)), ("a", "usd", ("in_set",)), ("b", "XYZ", ("in_set", "between"))]
    again = salvage.salvage_failed_days(spark, spark.createDataFrame(rows, RAW), lake).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    # A corrected day passes whole and leaves both tables.
    assert salvage.salvage_failed_days(spark, spark.createDataFrame([_record("a")], RAW), lake).collect() == []
    assert spark.read.parquet(lake.salvaged).count() == spark.read.parquet(lake.quarantine).count() == 0


def _expected_metrics(records, path) -> SqlResult:
    """The published metrics of accepted records, by SQL over their cleaned rows."""
    records.select(*RECORD_FIELDS).write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW txn_raw AS SELECT * FROM read_parquet('{path}/*.parquet') WHERE currency IN ('USD', 'EUR', 'GBP', 'JPY') AND (amount < 0 OR amount BETWEEN 0.01 AND 999999)")
    done = con.execute(sql.load("daily_metrics"))
    return SqlResult([d[0] for d in done.description], done.fetchall())


def _lines(spark, texts):
    rows = [(i, "f.jsonl", "jsonl", i + 1, "2026-03-02", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, file_format string, line_no int, landing_dt string, line string")


def _json(txn, amount=5.0):
    return json.dumps(dict(zip(RECORD_FIELDS, _record(txn, amount))))


def test_corrected_landing_clears_its_old_rejects(spark, scratch_dir):
    lake = LakePaths.under(scratch_dir)
    ingest.land_batch_files(spark, _lines(spark, [_json("a"), "cut short {"]), lake)
    assert spark.read.parquet(lake.rejects).count() == 1
    ingest.land_batch_files(spark, _lines(spark, [_json("a"), "other cut {"]), lake, batch="second")
    ingest.land_batch_files(spark, _lines(spark, [_json("a"), _json("b")]), lake)
    assert [r.batch for r in spark.read.parquet(lake.rejects).collect()] == ["second"]
    assert read_raw_zone(spark, lake.raw).count() == 3


def test_a_batch_without_records_is_named_or_allowed(spark, scratch_dir):
    from txnflow.sources.tables import EmptyInputError

    lake = LakePaths.under(scratch_dir)
    with pytest.raises(EmptyInputError, match="2026-03-02"):
        ingest.land_batch_files(spark, _lines(spark, ["no record"]), lake)
    ingest.land_batch_files(spark, _lines(spark, ["no record"]), lake, allow_empty=True)
    assert spark.read.parquet(lake.rejects).count() == 1


def test_resumed_backfill_reports_only_wanted_days(spark, scratch_dir):
    lake = LakePaths.under(scratch_dir)
    raw = spark.createDataFrame([_record(f"t{d}", day=f"2026-03-0{d}") for d in range(1, 5)], RAW)
    daily.process_landing_days(spark, raw, lake, days=["2026-03-01", "2026-03-02"])
    assert [r.landing_dt for r in daily.process_landing_days(spark, raw, lake, days=["2026-03-04"]).collect()] == ["2026-03-04"]


def test_each_received_text_is_parsed_once(spark):
    texts = spark.range(3).select(F.concat(F.lit('{"amount": '), "id", F.lit("}")).alias("value"))
    parsed = texts.select(parse_lenient("value").alias("_v"))
    good = salvage.checked_rows(typed_records(parsed)).where(F.size("failed_checks") == 0)
    parses = [rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") for rows in (parsed, good)]
    assert parses[0] == parses[1] > 0
