"""Edge cases of format choice, run-day choice, model loading and day scans."""

from __future__ import annotations

import datetime as dt

import pytest

from txnflow.operators import model as M
from txnflow.plans.model import choose_run_day, load_latest_model_report
from txnflow.sinks.lake import OutputFormatError, check_format
from txnflow.sources import files
from txnflow.sources.tables import EmptyInputError

MARKERS = "last_processed_dt string, updated_at string"


def test_format_names(spark):
    assert check_format(spark, "parquet") == "parquet"
    assert check_format(spark, "PARQUET") == "parquet"
    with pytest.raises(OutputFormatError):
        check_format(spark, "orc")
    with pytest.raises(RuntimeError):
        check_format(spark, "delta")


def test_run_day_choice(spark):
    markers = spark.createDataFrame(
        [("2026-03-09", "2026-03-14T05:10:54+00:00"), ("2026-03-13", "2026-03-14T02:10:54+00:00"),
         ("2026-03-08", "2026-03-14T10:10:54+05:00")],
        MARKERS,
    )
    # 10:10:54+05:00 is 05:10:54 UTC: a tie with the first row, broken by the greater day.
    assert choose_run_day(markers).first().asDict() == {"run_dt": "2026-03-09", "from_marker": True}
    assert choose_run_day(markers, "2026-01-01").first().asDict() == {"run_dt": "2026-01-01", "from_marker": False}
    empty = choose_run_day(spark.createDataFrame([], MARKERS)).first()
    assert not empty.from_marker
    assert empty.run_dt in {
        dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d"),
        (dt.datetime.now(dt.timezone.utc) - dt.timedelta(minutes=1)).strftime("%Y-%m-%d"),
    }


def test_no_model_loaded(spark, sf001):
    meta = spark.read.parquet(f"{sf001}/model_meta.parquet").limit(0)
    row = load_latest_model_report(meta).first()
    assert row.loaded is False and row.model_id is None and row.model_dt is None and row.trained_at is None
    assert M.load_latest_model(meta) is None


def test_latest_model_is_latest_trained_not_latest_day(spark, sf001):
    meta = spark.read.parquet(f"{sf001}/model_meta.parquet")
    row = load_latest_model_report(meta).first()
    latest = max(meta.collect(), key=lambda r: dt.datetime.fromisoformat(r.trained_at))
    assert (row.model_id, row.model_dt) == (latest.model_id, latest.model_dt)


def test_file_union_fails_on_a_day_without_records(spark):
    lines = spark.createDataFrame(
        [(1, "a.jsonl", "jsonl", "2026-03-01", 1, "[1]")],
        "line_id long, file_name string, file_format string, landing_dt string, line_no int, line string",
    )
    with pytest.raises(EmptyInputError):
        files.file_union(lines, "2026-03-01")
