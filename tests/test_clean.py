"""Cleaning rules and their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnflow.operators import clean
from txnflow.schema import RECORD_FIELDS

RAW = ("transaction_id string, event_time string, customer_id string, amount double, currency string, "
       "item_count int, payment_method string, country string")


def rows(spark, data):
    return spark.createDataFrame(data, RAW)


def test_invalid_copy_never_displaces_valid_one(spark):
    df = rows(spark, [
        ("t1", "2026-03-01T10:00:00Z", "c", -5.0, "USD", 1, "card", "US"),
        ("t1", "2026-03-01T11:00:00Z", "c", 5.0, "USD", 1, "card", "US"),
        ("t2", "2026-03-01T09:00:00Z", "c", 5.0, "USD", 0, "card", "US"),
        ("t2", "2026-03-01T12:00:00Z", "c", 6.0, "USD", 2, "card", "US"),
    ])
    out = {r.transaction_id: r for r in clean.clean_transactions(df).collect()}
    assert out["t1"].amount == 5.0 and out["t2"].amount == 6.0


def test_earliest_copy_wins_then_smallest_fields(spark):
    df = rows(spark, [
        ("t1", "2026-03-01T10:00:00Z", "c", 9.0, "USD", 1, "card", "US"),
        ("t1", "2026-03-01T05:00:00-05:00", "c", 7.0, "USD", 1, "card", "US"),
        ("t1", "2026-03-01T10:00:00+00:00", "c", 8.0, "USD", 1, "card", "US"),
    ])
    [r] = clean.clean_transactions(df).collect()
    assert r.event_time == "2026-03-01T05:00:00-05:00" and r.amount == 7.0


def test_drop_rules(spark):
    df = rows(spark, [
        ("a", "2026-03-01T10:00:00Z", "c", float("nan"), "USD", 1, "card", "US"),
        ("b", "2026-03-01T10:00:00Z", "c", float("inf"), "", 1, " ", "US"),
        ("c", "2026-03-01T10:00:00Z", "c", 0.0, "USD", 1, "card", None),
        ("d", "not-a-time", "c", 1.0, "USD", 1, "card", "US"),
        ("e", "2026-03-01T10:00:00Z", "c", -0.01, "USD", 1, "card", "US"),
        ("f", "2026-03-01T10:00:00Z", "c", 0.0, "USD", 1, "card", "US"),
    ])
    kept = sorted(r.transaction_id for r in clean.clean_transactions(df).collect())
    assert kept == ["b", "f"]


def test_clean_is_idempotent_and_partition_independent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/txn_raw.parquet")
    once = clean.clean_transactions(raw)
    twice = clean.clean_transactions(once.select(*RECORD_FIELDS))
    shuffled = clean.clean_transactions(raw.repartition(13, F.rand(7)))
    cols = RECORD_FIELDS + ["event_ts", "dt"]
    a = once.select(*cols)
    assert a.exceptAll(twice.select(*cols)).isEmpty() and twice.select(*cols).exceptAll(a).isEmpty()
    assert a.exceptAll(shuffled.select(*cols)).isEmpty() and shuffled.select(*cols).exceptAll(a).isEmpty()
    assert a.count() == a.select("transaction_id").distinct().count()


def test_metric_counts_sum_to_clean_rows(spark, sf001):
    from txnflow.operators.metrics import daily_metrics

    raw = spark.read.parquet(f"{sf001}/txn_raw.parquet")
    c = clean.clean_transactions(raw)
    assert daily_metrics(c).agg(F.sum("txn_count")).first()[0] == c.count()


def test_dedupe_is_map_side_combined(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/txn_raw.parquet")
    plan = clean.clean_transactions(raw)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan or "Partial" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_hot_key_with_a_third_of_the_rows(spark):
    from pyspark.sql import functions as F

    n = 30000
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("tx_hot")).otherwise(F.concat(F.lit("tx_"), F.col("id").cast("string"))).alias("transaction_id"),
        F.format_string("2026-03-01T%02d:%02d:%02dZ", (F.col("id") / 3600 % 24).cast("int"), (F.col("id") / 60 % 60).cast("int"), (F.col("id") % 60).cast("int")).alias("event_time"),
        F.lit("c").alias("customer_id"),
        (F.col("id") % 500 + 1).cast("double").alias("amount"),
        F.lit("USD").alias("currency"),
        F.lit(1).alias("item_count"),
        F.lit("card").alias("payment_method"),
        F.lit("US").alias("country"),
    ).repartition(16)
    out = clean.clean_transactions(base)
    hot = out.where("transaction_id = 'tx_hot'").collect()
    assert len(hot) == 1 and hot[0].event_time == "2026-03-01T00:00:00Z"
    assert out.count() == 1 + (n - n // 3)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
