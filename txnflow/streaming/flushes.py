"""Flushing streamed records by size or time: a replay over stored messages, and the live form.

Each topic partition has a buffer.  It is flushed when it holds ``max_records`` records,
or when a record comes ``max_seconds`` or more after the one that caused the flush
before (at first, after the partition's first record).

Each flush decides where the next one begins, so the replay can't cut a topic partition at
will.  But a flush holds at most ``max_records`` records, so one that crosses a cut leaves
only so many places where the next piece can begin.  All messages are put in one order
and cut into pieces; each piece finds, for every such place, where the piece after it
would begin; following these answers from piece to piece gives each its true start.
No task holds more than a piece.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.session import shared_work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

MAX_RECORDS, MAX_SECONDS = 500, 5.0
#: Messages in a piece of the replay.
PIECE = 1 << 17

FLUSH_SCHEMA = "kafka_partition int, first_offset long, last_offset long, records long, flushed_by string"


def next_starts(partition: np.ndarray, ts: np.ndarray, max_records: int, max_us: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place where a flush may begin: where the next one begins, and what ends it (0 size, 1 time, 2 end).

    Messages are in order; the first one is only looked at for its time.
    """
    n = len(ts)
    first = np.append(True, partition[1:] != partition[:-1])
    place = np.arange(n)
    begin = np.flatnonzero(first)
    last = np.append(begin[1:], n)[np.cumsum(first) - 1] - 1
    since = np.where(first, ts, np.append(ts[:1], ts[:-1]))
    due = np.empty(n, np.int64)
    for a, b in zip(begin, np.append(begin[1:], n)):
        due[a:b] = np.maximum(a + np.searchsorted(ts[a:b], since[a:b] + max_us), place[a:b])
    full = place + max_records - 1
    end = np.minimum(np.minimum(full, due), last)
    return end + 1, np.where(end == full, 0, np.where(end == due, 1, 2))


def in_order(messages: DataFrame, folder: str) -> DataFrame:
    """Number all messages by partition, time and offset: kafka_partition, ts (microseconds), kafka_offset, place."""
    spark = messages.sparkSession
    keys = ["kafka_partition", "ts", "kafka_offset"]
    rows = messages.select("kafka_partition", F.unix_micros("kafka_ts").alias("ts"), "kafka_offset")
    # Within a range of the order, this id counts up by one; its upper bits number the range.
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/in_order")
    rows = spark.read.parquet(f"{folder}/in_order").withColumn("part", F.shiftright("id", 33))
    sizes = rows.groupBy("part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    starts = sizes.select("part", before.alias("before"))  # one row per range
    inside = F.col("id").bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(starts), "part").select(*keys, (F.col("before") + inside).alias("place"))


def replay_flushes(messages: DataFrame, max_records: int = MAX_RECORDS, max_seconds: float = MAX_SECONDS) -> DataFrame:
    """What each flush of these messages would land: its partition, first and last offset, records and cause.

    ``flushed_by`` is 'size', 'time', or 'end' for what is left in a buffer at the end.
    """
    spark, folder = messages.sparkSession, shared_work_dir(messages.sparkSession)
    size, max_us = max(PIECE, max_records), round(max_seconds * 1_000_000)
    placed = in_order(messages, folder)
    own, inside = F.floor(F.col("place") / size), F.col("place") % size
    # A piece also sees the message before it, and so many after it as its last flush may hold.
    pieces = F.array_compact(F.array(own, F.when((inside < max_records) & (own > 0), own - 1), F.when(inside == size - 1, own + 1)))
    dealt = placed.withColumn("piece", F.explode(pieces))

    def ordered(table: pa.Table) -> tuple[np.ndarray, ...]:
        """A piece's columns in order, the next starts and causes, and the index of its first own message."""
        place, partition, ts, offset = (table.column(c).to_numpy() for c in ("place", "kafka_partition", "ts", "kafka_offset"))
        order = np.argsort(place)
        place, partition, ts, offset = place[order], partition[order], ts[order], offset[order]
        return partition, offset, *next_starts(partition, ts, max_records, max_us), int(np.searchsorted(place, table.column("piece")[0].as_py() * size))

    def leave(table: pa.Table) -> pa.Table:
        """For each place where this piece's first flush may begin, how far into the next piece its last one reaches."""
        _, _, following, _, first = ordered(table)
        stop, leaves = first + size, following.copy()
        while (inner := leaves < min(stop, len(leaves))).any():
            leaves[inner] = leaves[leaves[inner]]
        ways = leaves[first : first + max_records] - stop
        return pa.table({"piece": table.column("piece")[:1], "ways": pa.array([ways.astype(np.int64).tobytes()], pa.binary())})

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            starts = []
            for ways in batch.column("ways"):
                starts.append(start)
                ways = np.frombuffer(ways.as_py(), np.int64)
                start = int(ways[start]) if start < len(ways) else 0  # only the last piece can be empty from there on
            yield pa.record_batch([batch.column("piece"), pa.array(starts, pa.int64())], ["piece", "start"])

    def flush(table: pa.Table) -> pa.Table:
        partition, offset, following, cause, first = ordered(table)
        at, begins = first + table.column("start")[0].as_py(), []
        while at < min(first + size, len(following)):
            begins.append(at)
            at = following[at]
        begins = np.array(begins, np.int64)
        ends = following[begins]
        return pa.table({
            "kafka_partition": pa.array(partition[begins], pa.int32()), "first_offset": offset[begins], "last_offset": offset[ends - 1],
            "records": ends - begins, "flushed_by": pa.array(np.array(["size", "time", "end"])[cause[begins]], pa.string()),
        })

    # One small row per piece, taken one after the other.
    ways = dealt.groupBy("piece").applyInArrow(leave, "piece long, ways binary").repartition(1).sortWithinPartitions("piece")
    ways.mapInArrow(follow, "piece long, start long").write.parquet(f"{folder}/starts")
    starts = spark.read.parquet(f"{folder}/starts")
    return dealt.join(starts, "piece").groupBy("piece").applyInArrow(flush, FLUSH_SCHEMA)


#: A topic partition's buffer: the flush it fills, the records it holds, and the time that its wait counts from.
BUFFER = ["flush", "held", "since"]
BUFFERS = "kafka_partition int, flush long, held long, since long"


def in_flushes(records: DataFrame, buffers: DataFrame, max_records: int = MAX_RECORDS, max_seconds: float = MAX_SECONDS) -> DataFrame:
    """Add to each record its flush (``in_flush``) and its topic partition's buffer after it (``flush``, ``held``, ``since``).

    ``records`` has kafka_partition, kafka_offset, ts (microseconds) and any other columns;
    ``buffers`` has what earlier records left.  A record's flush is known when it comes,
    however the flush ends.  A topic partition is read in order, by one task, which
    holds one Arrow batch at a time.
    """
    max_us = round(max_seconds * 1_000_000)
    left = F.broadcast(buffers.withColumnRenamed("kafka_partition", "of"))
    given = records.join(left, F.col("kafka_partition").eqNullSafe(F.col("of")), "left").drop("of")
    ordered = given.repartition("kafka_partition").sortWithinPartitions("kafka_partition", "ts", "kafka_offset")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = flush = held = since = ()
        for batch in batches:
            after = []
            for i, (partition, ts) in enumerate(zip(batch["kafka_partition"].to_pylist(), batch["ts"].to_pylist())):
                if partition != current:
                    current = partition
                    flush, held, since = (batch[c][i].as_py() for c in BUFFER)
                    if flush is None:
                        flush, held, since = 0, 0, ts
                own, held = flush, held + 1
                if held >= max_records or ts - since >= max_us:
                    flush, held, since = flush + 1, 0, ts
                after.append((own, flush, held, since))
            added = np.array(after, np.int64).reshape(-1, 4).T
            kept = [c for c in batch.schema.names if c not in BUFFER]
            yield pa.record_batch([*(batch[c] for c in kept), *map(pa.array, added)], [*kept, "in_flush", *BUFFER])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in records.dtypes)
    return ordered.mapInArrow(fill, f"{schema}, in_flush long, flush long, held long, since long")


def buffers_after(filled: DataFrame, buffers: DataFrame) -> DataFrame:
    """The buffers that :func:`in_flushes` leaves; those of topic partitions without new records stay."""
    columns = ["kafka_partition", *BUFFER]
    last = F.max(F.struct(*BUFFER)).alias("last")  # a buffer's numbers only go up
    return filled.select(columns).unionByName(buffers.select(columns)).groupBy("kafka_partition").agg(last).select("kafka_partition", "last.*")
