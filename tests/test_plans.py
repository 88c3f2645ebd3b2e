"""Physical plans: filters reach the scan, columns are pruned, nothing runs in Python."""

from __future__ import annotations

import re

from txnflow import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:,|$|\s)", plan)


def test_raw_day_scan_pushes_the_landing_day(spark, sf001):
    plan = _plan(q.raw_day_scan(spark, sf001, "2026-03-15"))
    assert "EqualTo(landing_dt,2026-03-15)" in plan
    assert "Exchange" not in plan


def test_daily_metrics_reads_only_record_fields(spark, sf001):
    df = q.daily_metrics(spark, sf001)
    plan = _plan(df)
    for name in ("landing_dt", "source", "batch_id"):
        assert f"{name}:" not in "".join(_read_schemas(plan))
    assert "IsNotNull(transaction_id)" in plan
    assert plan.count("Exchange") == 2


def test_core_queries_stay_in_the_jvm(spark, sf001):
    for fn in (q.clean_transactions, q.daily_metrics, q.contract_by_landing_day, q.duplicate_conflicts,
               q.source_reconciliation, q.jsonl_source, q.csv_source, q.rest_source, q.stream_redeliveries,
               q.score_request_table):
        plan = _plan(fn(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, fn.__name__


def test_published_rows_broadcast_only_the_day_list(spark, sf001):
    plan = _plan(q.processed_day_scan(spark, sf001, "2026-03-15"))
    assert "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
