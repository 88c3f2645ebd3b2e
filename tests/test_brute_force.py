"""Queries without reference SQL, checked against plain Python on the same rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter

import pytest

from txnflow import queries as q
from txnflow.schema import RECORD_FIELDS

TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")


def _instant(text):
    if not isinstance(text, str) or not TIME_RE.fullmatch(text):
        return None
    t = text.replace(" ", "T")
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    elif not re.search(r"[+-]\d{2}:\d{2}$", t):
        t += "+00:00"
    try:
        return dt.datetime.fromisoformat(t).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def _records(spark, tables_dir):
    out = []
    for r in spark.read.parquet(f"{tables_dir}/stream_messages.parquet").collect():
        if r.value is None:
            continue
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(obj, dict):
            out.append((r, obj))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_stream_event_lag(spark, request, which):
    sf001 = request.getfixturevalue(which)
    expected: dict[str, list] = {}
    for r, obj in _records(spark, sf001):
        ts = _instant(obj.get("event_time"))
        if ts is None:
            continue
        kts = r.kafka_ts.replace(tzinfo=dt.timezone.utc) if r.kafka_ts.tzinfo is None else r.kafka_ts
        lag_us = (kts - ts) // dt.timedelta(microseconds=1)
        day = ts.strftime("%Y-%m-%d")
        e = expected.setdefault(day, [0, 0, None])
        e[0] += 1
        e[1] += lag_us > 3600 * 1_000_000
        e[2] = lag_us if e[2] is None else max(e[2], lag_us)
    got = {r.dt: (r.messages, r.late_messages, r.max_lag_seconds) for r in q.stream_event_lag(spark, sf001).collect()}
    assert got == {d: (n, late, math.floor(m / 1_000_000)) for d, (n, late, m) in expected.items()}


def test_published_messages_round_trip(spark, sf001):
    rows = q.processed_day_scan(spark, sf001, "2026-03-15").select(*RECORD_FIELDS).collect()
    values = [r.value for r in q.publish_transactions(spark, sf001, "2026-03-15").collect()]
    parsed = [json.loads(v) for v in values]
    assert all(set(p) == set(RECORD_FIELDS) for p in parsed)
    assert Counter(tuple(p[f] for f in RECORD_FIELDS) for p in parsed) == Counter(tuple(r) for r in rows)
