"""Streaming sources: the transaction topic and tables read as streams.

Every streaming operator in this package takes a DataFrame with the topic's
columns -- ``kafka_partition``, ``kafka_offset``, ``kafka_ts`` and ``value``
(binary) -- so the same code runs on the live topic and on a stored copy of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting: str = "earliest",
    max_records_per_batch: int | None = None,
) -> DataFrame:
    """The topic as a stream from the earliest offset (needs the Kafka connector).

    Offsets are tracked by the query's checkpoint, not by consumer-group commits,
    so a restart resumes exactly where the last completed micro-batch ended.
    ``max_records_per_batch`` caps the records one micro-batch takes; by default it takes all there are.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_records_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", max_records_per_batch)
    df = reader.load()
    return df.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        "value",
    )


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored table ``{tables_dir}/{name}.parquet`` read as a file stream."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path):
        return spark.readStream.schema(schema).parquet(path)
    return reader.parquet(tables_dir)
