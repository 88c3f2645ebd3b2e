"""Column functions: event-time parsing, lenient JSON coercion, exact money rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnflow.functions.json import coerce_record, is_object, missing_keys, parse_lenient
from txnflow.functions.money import exact_sum, rounded_mean, rounded_total
from txnflow.functions.time import parse_event_time, utc_day

TIMES = [
    ("2024-03-01T23:30:00-05:00", dt.datetime(2024, 3, 2, 4, 30), "2024-03-02"),
    ("2026-03-18T17:58:45Z", dt.datetime(2026, 3, 18, 17, 58, 45), "2026-03-18"),
    ("2026-03-18 17:58:45", dt.datetime(2026, 3, 18, 17, 58, 45), "2026-03-18"),
    ("2026-03-18T17:58:45.123456+00:00", dt.datetime(2026, 3, 18, 17, 58, 45, 123456), "2026-03-18"),
    ("2026-03-01T02:00:00+05:30", dt.datetime(2026, 2, 28, 20, 30), "2026-02-28"),
    ("2026-03-18T17:58:45.1234567Z", None, None),
    ("10:00:00", None, None),
    ("2026/03/18 17:58:45", None, None),
    ("not-a-time", None, None),
    ("", None, None),
    (None, None, None),
    (" 2026-03-18T17:58:45Z", None, None),
    ("2026-02-30T10:00:00Z", None, None),
]


def test_event_time_rule(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TIMES], "s string")
    out = df.select("s", parse_event_time("s").alias("ts")).select("s", "ts", utc_day("ts").alias("d")).collect()
    got = {r.s: (r.ts, r.d) for r in out}
    for text, ts, day in TIMES:
        assert got[text] == (ts, day), text


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(utc_day(parse_event_time(F.lit("2024-03-01T23:30:00-05:00"))).alias("d")).first()
        assert row.d == "2024-03-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# JSON lines made up for the test: valid, lenient and broken records.
RECORDS = {
    "ok": '{"transaction_id":"tx_1","event_time":"2026-03-01T00:00:00Z","customer_id":"c","amount":1.5,'
    '"currency":"USD","item_count":2,"payment_method":"card","country":"US"}',
    "frac": '{"transaction_id":"tx_1","event_time":"t","customer_id":"c","amount":"12.5","currency":"USD",'
    '"item_count":2.7,"payment_method":"card","country":"US"}',
    "text_count": '{"transaction_id":"tx_1","event_time":"t","customer_id":"c","amount":1,"currency":"USD",'
    '"item_count":"2.7","payment_method":"card","country":"US"}',
    "nan": '{"transaction_id":"tx_1","event_time":"t","customer_id":"c","amount":NaN,"currency":"USD",'
    '"item_count":"-3","payment_method":"card","country":null}',
    "dup": '{"transaction_id":"a","transaction_id":"b","event_time":"t","customer_id":"c","amount":Infinity,'
    '"currency":"USD","item_count":1,"payment_method":7,"country":"US"}',
    "missing": '{"transaction_id":"tx_1","amount":1}',
    "bad_amount": '{"transaction_id":"tx_1","event_time":"t","customer_id":"c","amount":"abc","currency":"USD",'
    '"item_count":1,"payment_method":"card","country":"US"}',
    "array": "[1]",
    "number": "7",
    "cut": '{"transaction_id":"tx_1",',
}


def test_coercion_rules(spark):
    df = spark.createDataFrame(list(RECORDS.items()), "name string, line string")
    v = parse_lenient("line")
    staged = df.select("name", v.alias("v"))
    cols, ok = coerce_record(F.col("v"))
    out = {
        r.name: r
        for r in staged.select(
            "name", F.col("v").isNull().alias("not_json"), is_object(F.col("v")).alias("obj"),
            missing_keys(F.col("v")).alias("missing"), ok.alias("ok"), *cols
        ).collect()
    }
    assert out["ok"].ok and out["ok"].amount == 1.5 and out["ok"].item_count == 2
    assert out["frac"].ok and out["frac"].amount == 12.5 and out["frac"].item_count == 2
    assert not out["text_count"].ok
    assert out["nan"].ok and out["nan"].amount != out["nan"].amount and out["nan"].item_count == -3
    assert out["nan"].country is None and out["nan"].missing == []
    assert out["dup"].transaction_id == "b" and out["dup"].amount == float("inf") and out["dup"].payment_method == "7"
    assert out["missing"].missing == ["country", "currency", "customer_id", "event_time", "item_count", "payment_method"]
    assert not out["bad_amount"].ok
    assert not out["array"].obj and not out["number"].obj and out["cut"].not_json


@pytest.mark.parametrize(
    "amounts, total, mean",
    [
        ([61.16, 61.17], 122.33, 61.17),
        ([0.01, 0.02, 0.02], 0.05, 0.02),
        ([1.005], 1.01, 1.01),
        ([2.675, 2.675], 5.35, 2.68),
        ([10.0, float("inf")], float("inf"), float("inf")),
    ],
)
def test_exact_rounding(spark, amounts, total, mean):
    df = spark.createDataFrame([(a,) for a in amounts], "amount double")
    a = F.col("amount")
    agg = df.agg(
        exact_sum(a).alias("s"), F.count(F.lit(1)).alias("n"),
        F.count_if(a == float("inf")).alias("p"), F.count_if(a == -float("inf")).alias("m"),
    )
    row = agg.select(
        rounded_total(F.col("s"), F.col("p"), F.col("m")).alias("t"),
        rounded_mean(F.col("s"), F.col("n"), F.col("p"), F.col("m")).alias("avg"),
    ).first()
    assert (row.t, row.avg) == (total, mean)


def test_mean_rounding_is_exact_near_half_cents(spark):
    # 1,000,001 cents spread so that the true mean sits just below a half cent.
    n = 200001
    rows = [(0.01,)] * (n - 1) + [(round(0.005 * n - 0.01 * (n - 1) + 0.005 - 0.01, 2),)]
    df = spark.createDataFrame(rows, "amount double")
    a = F.col("amount")
    agg = df.agg(exact_sum(a).alias("s"), F.count(F.lit(1)).alias("n"))
    got = agg.select(rounded_mean(F.col("s"), F.col("n"), F.lit(0), F.lit(0)).alias("m"), "s", "n").first()
    from decimal import ROUND_HALF_UP, Decimal

    expected = float(((got.s.whole + got.s.rest) / Decimal(got.n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert got.m == expected


def test_reading_the_raw_zone_leaves_the_record_schema_alone(spark, scratch_dir):
    from txnflow.schema import RECORD_FIELDS, RECORD_SCHEMA
    from txnflow.sources.tables import read_raw_zone

    read_raw_zone(spark, scratch_dir)
    assert RECORD_SCHEMA.fieldNames() == RECORD_FIELDS


def test_amounts_beyond_the_exact_decimal_still_count(spark):
    from txnflow.operators.metrics import daily_metrics

    df = spark.createDataFrame([("d", "US", "card", 1e25, 1), ("d", "US", "card", 1.0, 1)],
                               "dt string, country string, payment_method string, amount double, item_count int")
    row = daily_metrics(df).first()
    assert row.txn_count == 2 and row.total_amount == pytest.approx(1e25) and row.avg_amount == pytest.approx(5e24)


@pytest.mark.parametrize("amounts", [
    [1e25, 1e-10, 0.5],
    [0.00499999999],
    [1e20, 1e20, 0.01],
    [0.125, 3e-10, 7.0],
    [9007199254740993.0, 0.1, 0.2],
    [-2.675, -2.675, 0.1],
    [-0.4, 0.1, 0.25],
    [1.5, -3.0],
])
def test_sums_and_means_match_decimal_arithmetic(spark, amounts):
    from decimal import ROUND_HALF_UP, Decimal, localcontext

    agg = spark.createDataFrame([(a,) for a in amounts], "amount double").agg(exact_sum(F.col("amount")).alias("s"))
    none = F.lit(0)
    got = agg.select(rounded_total(F.col("s"), none, none), rounded_mean(F.col("s"), F.lit(len(amounts)), none, none)).first()
    with localcontext() as ctx:
        ctx.prec = 80
        total = sum(Decimal(repr(a)) for a in amounts)
        cent = Decimal("0.01")
        assert tuple(got) == tuple(float(v.quantize(cent, rounding=ROUND_HALF_UP)) for v in (total, total / len(amounts)))
