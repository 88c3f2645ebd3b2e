"""Publishing records to the transaction topic: one unkeyed JSON message per record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.schema import RECORD_FIELDS

# Producer settings: every replica acknowledges, failed sends are retried, and
# sends wait briefly to batch messages.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "50",
}


def encode_records(df: DataFrame) -> DataFrame:
    """``value``: the eight record fields as a JSON object, nulls written as null."""
    value = F.to_json(F.struct(*[F.col(c) for c in RECORD_FIELDS]), {"ignoreNullFields": "false"})
    return df.select(value.alias("value"))


def publish(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write each record as an unkeyed message to ``topic`` (needs the Kafka connector)."""
    (
        encode_records(df)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .options(**PRODUCER_OPTIONS)
        .save()
    )


def publish_stream(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Publish a streaming DataFrame of records continuously (needs the Kafka connector)."""
    return (
        encode_records(df)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .options(**PRODUCER_OPTIONS)
        .start()
    )
