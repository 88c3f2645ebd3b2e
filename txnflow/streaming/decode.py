"""Decoding topic messages: records, rejects, landing-day routing and audits.

A message is a record when its value is valid UTF-8 holding one JSON object
(bare NaN and infinities count as numbers).  Everything else is set aside with a
reason instead of stopping the consumer.  These functions are plain DataFrame
transformations, valid on a stream and on a table alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.json import is_object, parse_lenient, string_member
from txnflow.functions.time import parse_event_time, utc_day, utc_today
from txnflow.operators.clean import DEDUPE_ORDER, row_clean
from txnflow.sources.records import typed_records

MESSAGE_KEYS = ["kafka_partition", "kafka_offset", "kafka_ts"]

def decoded(messages: DataFrame) -> DataFrame:
    """Messages with their text, parsed value and reason (null for a record message)."""
    valid = F.is_valid_utf8(F.col("value"))
    text = F.when(valid, F.col("value").cast("string"))
    staged = messages.select(*MESSAGE_KEYS, "value", text.alias("text"))
    staged = staged.withColumn("_v", parse_lenient("text"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_v").isNull(), F.lit("not_json"))
        .when(~is_object(F.col("_v")), F.lit("not_object"))
    )
    return staged.withColumn("reason", reason)


def record_messages(messages: DataFrame) -> DataFrame:
    return decoded(messages).where(F.col("reason").isNull())


def topic_records(messages: DataFrame) -> DataFrame:
    """Record messages with their eight fields, read as the raw zone reads them."""
    return typed_records(record_messages(messages))


def stream_decode(messages: DataFrame) -> DataFrame:
    """Record messages: partition, offset and the object's string ``transaction_id``."""
    return record_messages(messages).select(
        "kafka_partition", "kafka_offset", string_member(F.col("_v"), "transaction_id").alias("transaction_id")
    )


def stream_rejects(messages: DataFrame) -> DataFrame:
    """Messages that are not records, with the reason: null_value, not_json or not_object."""
    return decoded(messages).where(F.col("reason").isNotNull()).select(*MESSAGE_KEYS, "reason")


def event_day(v) -> F.Column:
    """The UTC day of the object's ``event_time`` when it is a string that parses, else null."""
    return utc_day(parse_event_time(string_member(v, "event_time")))


def landing_day_route(messages: DataFrame) -> DataFrame:
    """Each record's landing day: its own UTC event day, or today's UTC date when it does not parse."""
    rec = record_messages(messages).withColumn("event_dt", event_day(F.col("_v")))
    return rec.select(
        "kafka_partition", "kafka_offset", "event_dt", F.coalesce("event_dt", utc_today()).alias("landing_dt")
    )


def stream_redeliveries(messages: DataFrame) -> DataFrame:
    """Redeliveries: messages whose value repeats an earlier message's value byte for byte.

    The original of a value is its first message by (kafka_ts, partition,
    offset), found with a grouped ``min`` that Spark pre-aggregates map-side; a
    value repeated by a large share of all messages is then joined back through
    adaptive skew-join splitting rather than sorted into one window task.
    """
    msgs = messages.where(F.col("value").isNotNull()).select(*MESSAGE_KEYS, "value")
    first = msgs.groupBy("value").agg(
        F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset")).alias("_first"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 1)
    joined = msgs.join(first, "value")
    is_later = F.struct("kafka_ts", "kafka_partition", "kafka_offset") != F.col("_first")
    delay = F.unix_micros("kafka_ts") - F.unix_micros(F.col("_first.kafka_ts"))
    return joined.where(is_later).select(
        "kafka_partition",
        "kafka_offset",
        F.col("_first.kafka_partition").alias("first_partition"),
        F.col("_first.kafka_offset").alias("first_offset"),
        delay.alias("delay_us"),
    )


def stream_event_lag(messages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC event day: messages, late messages (lag over the limit) and the largest lag in seconds."""
    rec = record_messages(messages)
    ts = parse_event_time(string_member(F.col("_v"), "event_time"))
    timed = rec.select("kafka_ts", ts.alias("event_ts")).where(F.col("event_ts").isNotNull())
    lag_us = F.unix_micros("kafka_ts") - F.unix_micros("event_ts")
    agg = timed.groupBy(utc_day("event_ts").alias("dt")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(lag_us > F.lit(late_after_seconds * 1_000_000)).alias("late_messages"),
        F.max(lag_us).alias("_max_us"),
    )
    return agg.select("dt", "messages", "late_messages", F.floor(F.col("_max_us") / 1_000_000).cast("bigint").alias("max_lag_seconds"))


def stream_late_restatement(messages: DataFrame) -> DataFrame:
    """Which event days' results change because records arrive after the day: landing_dt, arrival_dt, changed_transactions.

    A day's result holds the best copy of each transaction that has arrived so far.  Copies
    that arrive on one day are combined first; then each arrival day's best is compared
    with the best of all days before it.
    """
    copies = row_clean(topic_records(messages)).withColumn("arrival_dt", utc_day("kafka_ts"))
    best = copies.groupBy("dt", "transaction_id", "arrival_dt").agg(F.min(F.struct(*DEDUPE_ORDER)).alias("best"))
    earlier = Window.partitionBy("dt", "transaction_id").orderBy("arrival_dt").rowsBetween(Window.unboundedPreceding, -1)
    compared = best.withColumn("before", F.min("best").over(earlier))
    changed = compared.where((F.col("arrival_dt") > F.col("dt")) & (F.col("before").isNull() | (F.col("best") < F.col("before"))))
    return changed.groupBy(F.col("dt").alias("landing_dt"), "arrival_dt").agg(F.count(F.lit(1)).alias("changed_transactions"))
