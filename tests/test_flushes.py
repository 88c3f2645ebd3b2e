"""Flushes by size or time: the replay and the live landing job against a plain loop."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from txnflow import queries as q
from txnflow.streaming import flushes
from txnflow.streaming.decode import record_messages


def plain_flushes(rows: list[tuple], max_records: int, max_seconds: float) -> list[tuple]:
    """(partition, first offset, last offset, records, cause) from rows of (partition, microseconds, offset)."""
    of_partition, out = defaultdict(list), []
    for partition, ts, offset in sorted(rows):
        of_partition[partition].append((ts, offset))
    for partition, records in of_partition.items():
        held, since = [], records[0][0]
        for ts, offset in records:
            held.append(offset)
            cause = "size" if len(held) >= max_records else "time" if ts - since >= max_seconds * 1_000_000 else None
            if cause:
                out.append((partition, held[0], held[-1], len(held), cause))
                held, since = [], ts
        if held:
            out.append((partition, held[0], held[-1], len(held), "end"))
    return sorted(out)


@pytest.mark.parametrize("piece, max_records, max_seconds", [(1 << 17, 500, 5), (64, 20, 3000), (7, 3, 0)])
def test_replay_equals_a_plain_loop(spark, odd_dir, monkeypatch, piece, max_records, max_seconds):
    monkeypatch.setattr(flushes, "PIECE", piece)
    records = record_messages(spark.read.parquet(f"{odd_dir}/stream_messages.parquet"))
    rows = [tuple(r) for r in records.select("kafka_partition", F.unix_micros("kafka_ts"), "kafka_offset").collect()]
    found = q.stream_flush_replay(spark, odd_dir, max_records, max_seconds).collect()
    assert sorted(map(tuple, found)) == plain_flushes(rows, max_records, max_seconds)


def test_replay_of_no_messages(spark):
    none = spark.createDataFrame([], "kafka_partition int, kafka_offset long, kafka_ts timestamp")
    assert flushes.replay_flushes(none).collect() == []
