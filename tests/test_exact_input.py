"""Input that only an exact reader gets right.  All values here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnflow.functions.json import is_object, parse_lenient
from txnflow.functions.time import parse_event_time, utc_day
from txnflow.sinks.lake import SNAPSHOT_OPTIONS
from txnflow.sources.files import csv_source

HEADER = "transaction_id,event_time,customer_id,amount,currency,item_count,payment_method,country"


def test_only_one_json_value_counts(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}{"b":2}', "{'a':1}", '{"a":1},2', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = {r.i: r.ok for r in rows.select("i", is_object(parse_lenient("t")).alias("ok")).collect()}
    assert [found[i] for i in range(len(texts))] == [True, True] + [False] * 6


def test_event_times_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("2300-01-01T23:59:59.999999Z",), ("2026-03-01T00:00:00Z\n",), ("1969-12-31T23:59:59Z",)], "t string")
    days = [r.d for r in rows.select(utc_day(parse_event_time(F.col("t"))).alias("d")).collect()]
    assert days == ["2300-01-01", None, "1969-12-31"]


def test_csv_reads_wide_files_long_fields_and_stray_quotes(spark):
    extra = ",".join(f"extra{i}" for i in range(62))
    cells = "," * 61
    lines = [
        (f"{extra},{HEADER}", [f"{cells},t1,x,c,5.0,USD,1,card,US"]),
        (HEADER, [f't2,x,"{"a, " * 7000}",5.0,USD,1,card,US', 't3,x,a"b,5.0,U"SD,1,card,US']),
    ]
    rows = [(f * 10 + n, f"f{f}", "csv", "2026-03-01", n + 1, t) for f, (h, body) in enumerate(lines) for n, t in enumerate([h, *body])]
    table = spark.createDataFrame(rows, "line_id long, file_name string, file_format string, landing_dt string, line_no int, line string")
    found = {r.transaction_id: r for r in csv_source(table).collect()}
    assert sorted(found) == ["t1", "t2", "t3"]
    assert len(found["t2"].customer_id) == 21000
    assert (found["t3"].customer_id, found["t3"].currency, found["t3"].country) == ('a"b', 'U"SD', "US")


def test_snapshots_keep_text_exactly(spark, scratch_dir):
    given = [(" IN",), ("",), (None,), ('a"b ',)]
    spark.createDataFrame(given, "country string").withColumn("n", F.lit(1)).write.options(**SNAPSHOT_OPTIONS).csv(f"{scratch_dir}/s")
    back = spark.read.schema("country string, n int").options(**SNAPSHOT_OPTIONS, nullValue="\u0000").csv(f"{scratch_dir}/s")
    assert sorted((r.country,) for r in back.where("country is not null").collect()) == sorted(g for g in given if g[0] is not None)
