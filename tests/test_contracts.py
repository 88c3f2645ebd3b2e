"""Contract expectations, the one-aggregate report and the gate."""

from __future__ import annotations

import pytest

from txnflow.operators import contracts

SCHEMA = "amount double, customer_id string, currency string"


def test_boundaries(spark):
    df = spark.createDataFrame(
        [(0.01, "c", "USD"), (999999.0, "c", "EUR"), (None, "c", None), (0.0, "c", "usd"),
         (999999.01, "c", " USD"), (float("inf"), "c", ""), (float("nan"), None, "XYZ")],
        SCHEMA,
    )
    report = {r.check_no: r for r in contracts.contract_report(df, contracts.transaction_contract()).collect()}
    assert report[1].observed == 7 and report[1].passed
    assert report[2].observed == 1 and not report[2].passed
    assert report[3].observed == 1
    assert report[4].observed == 4
    assert report[5].observed == 4


def test_gate_lists_failures_in_order(spark):
    df = spark.createDataFrame([(0.0, "c", "XYZ")], SCHEMA)
    with pytest.raises(contracts.ContractError) as e:
        contracts.enforce(contracts.contract_report(df, contracts.transaction_contract()))
    assert [f.split("(")[0] for f in e.value.failures] == ["in_set", "between"]


def test_empty_batch_fails_row_count(spark):
    df = spark.createDataFrame([], SCHEMA)
    report = contracts.contract_report(df, contracts.transaction_contract()).collect()
    assert [r.passed for r in report] == [False, True, True, True, True]


def test_contract_is_one_scan(spark, sf001):
    from txnflow.operators.publication import contract_by_batch

    raw = spark.read.parquet(f"{sf001}/txn_raw.parquet")
    plan = contract_by_batch(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 2
