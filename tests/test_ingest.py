"""Batch-file and REST readers, with the rejection reasons."""

from __future__ import annotations

from txnflow.sources import files, rest

LINES = "line_id long, file_name string, file_format string, landing_dt string, line_no int, line string"
HEADER = "transaction_id,event_time,customer_id,amount,currency,item_count,payment_method,country"


def lines(spark, data):
    return spark.createDataFrame(data, LINES)


def test_csv_by_header_name(spark):
    # Made-up batch files for the test.
    df = lines(spark, [
        (1, "a.csv", "csv", "2026-03-01", 1, "customer_id,transaction_id,event_time,amount,currency,payment_method,item_count,country,channel"),
        (2, "a.csv", "csv", "2026-03-01", 2, 'c1,t1,2026-03-01T00:00:00Z,12.50,USD,"card, gold",3,US,web'),
        (3, "a.csv", "csv", "2026-03-01", 3, "c2,t2,2026-03-01T00:00:00Z,NaN,,upi,2.7,IN,web"),
        (4, "a.csv", "csv", "2026-03-01", 4, "c3,t3,2026-03-01T00:00:00Z,-inf,EUR,upi,-2,IN,web"),
        (5, "a.csv", "csv", "2026-03-01", 5, "   "),
        (6, "b.csv", "csv", "2026-03-01", 1, "transaction_id,event_time,customer_id,amount,currency,item_count,payment_method"),
        (7, "b.csv", "csv", "2026-03-01", 2, "t4,2026-03-01T00:00:00Z,c4,1.0,USD,1,card"),
        (8, "c.csv", "csv", "2026-03-01", 1, HEADER),
        (9, "c.csv", "csv", "2026-03-01", 2, 't5,2026-03-01T00:00:00Z,"c ""q""",,USD,1,card,US'),
    ])
    checked = {(r.file_name, r.line_no): r for r in files.csv_checked(df).collect()}
    ok = checked[("a.csv", 2)]
    assert ok.reason is None and ok.transaction_id == "t1" and ok.payment_method == "card, gold" and ok.amount == 12.5 and ok.item_count == 3
    assert checked[("a.csv", 3)].reason == "bad_type"
    r4 = checked[("a.csv", 4)]
    assert r4.reason is None and r4.amount == float("-inf") and r4.item_count == -2 and r4.currency == "EUR"
    assert ("a.csv", 5) not in checked
    assert checked[("b.csv", 2)].reason == "missing_keys" and checked[("b.csv", 2)].missing_keys == ["country"]
    assert checked[("c.csv", 2)].reason == "bad_type"


def test_csv_empty_text_is_empty_string(spark):
    df = lines(spark, [
        (1, "a.csv", "csv", "2026-03-01", 1, HEADER),
        (2, "a.csv", "csv", "2026-03-01", 2, "t1,2026-03-01T00:00:00Z,,1.0,,1,card,US"),
    ])
    [r] = files.csv_source(df).collect()
    assert r.customer_id == "" and r.currency == ""


def test_jsonl_reasons(spark):
    df = lines(spark, [
        (1, "a.jsonl", "jsonl", "2026-03-01", 1, '{"transaction_id":"t","event_time":"e","customer_id":"c","amount":1,"currency":"USD","item_count":1,"payment_method":"card","country":"US","x":{"y":1}}'),
        (2, "a.jsonl", "jsonl", "2026-03-01", 2, "[1]"),
        (3, "a.jsonl", "jsonl", "2026-03-01", 3, '{"transaction_id":'),
        (4, "a.jsonl", "jsonl", "2026-03-01", 4, '{"transaction_id":"t"}'),
        (5, "a.jsonl", "jsonl", "2026-03-01", 5, '{"transaction_id":"t","event_time":"e","customer_id":"c","amount":1,"currency":"USD","item_count":"2.7","payment_method":"card","country":"US"}'),
        (6, "a.jsonl", "jsonl", "2026-03-01", 6, "\t"),
        (7, "a.jsonl", "jsonl", "2026-03-01", 7, "null"),
    ])
    reasons = {r.line_no: r.reason for r in files.jsonl_checked(df).collect()}
    assert reasons == {1: None, 2: "not_object", 3: "not_json", 4: "missing_keys", 5: "bad_type", 7: "not_object"}


PULLS = "pull_id long, url string, landing_dt string, fetched_at timestamp, http_status int, body string"
REC = '{"transaction_id":"t%d","event_time":"e","customer_id":"c","amount":1,"currency":"USD","item_count":1,"payment_method":"card","country":"US"}'


def test_rest_envelopes(spark):
    import datetime as dt

    now = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([
        (1, "u", "2026-03-01", now, 200, '{"data": [%s, 7, %s], "count": 3}' % (REC % 1, REC % 2)),
        (2, "u", "2026-03-01", now, 200, "[%s]" % (REC % 3)),
        (3, "u", "2026-03-01", now, 200, '{"other": 1}'),
        (4, "u", "2026-03-01", now, 200, '{"data": null}'),
        (5, "u", "2026-03-01", now, 503, "<html>busy</html>"),
        (6, "u", "2026-03-01", now, 200, '[{"transaction_id": "t9"}]'),
    ], PULLS)
    accepted = sorted((r.pull_id, r.element_no) for r in rest.rest_source(df).collect())
    assert accepted == [(1, 1), (1, 3), (2, 1)]
    rejects = sorted((r.ref, r.position, r.reason) for r in rest.rest_rejects(df).collect())
    assert rejects == [("3", None, "bad_envelope"), ("4", None, "bad_envelope"), ("5", None, "http_error"), ("6", 1, "missing_keys")]
    unwrapped = sorted((r.pull_id, r.element_no, r.transaction_id) for r in rest.envelope_unwrap(df).collect())
    assert unwrapped == [(1, 1, "t1"), (1, 3, "t2"), (2, 1, "t3"), (6, 1, "t9")]


def test_fetch_reads_each_url_once(spark, scratch_dir):
    import os

    paths = []
    for i in range(3):
        p = os.path.join(scratch_dir, f"body{i}.json")
        with open(p, "w") as fh:
            fh.write("[%d]" % i)
        paths.append(("file://" + p,))
    urls = spark.createDataFrame(paths, "url string")
    got = sorted((r.url[-10:], r.body, r.error) for r in rest.fetch_urls(urls).collect())
    assert [g[1] for g in got] == ["[0]", "[1]", "[2]"] and all(g[2] is None for g in got)


def test_accepted_plus_rejected_cover_every_line(spark, sf001):
    from pyspark.sql import functions as F

    fl = spark.read.parquet(f"{sf001}/file_lines.parquet")
    blank = fl.where(F.col("line").rlike(r"^(?U)\s*$")).count()
    headers = fl.where((F.col("file_format") == "csv") & (F.col("line_no") == 1)).count()
    total = files.csv_checked(fl).count() + files.jsonl_checked(fl).count()
    assert total + blank + headers == fl.count()
