"""Reading the pipeline's tables: one Parquet dataset per table, and the lake's zones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.functions.json import parse_lenient
from txnflow.schema import RECORD_FIELDS, RECORD_SCHEMA
from txnflow.sources.records import typed_records


class EmptyInputError(ValueError):
    """Raised when a scan that must find rows finds none."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` has no rows (one cheap ``isEmpty`` probe), else return it."""
    if df.isEmpty():
        raise EmptyInputError(f"no rows: {what}")
    return df


def raw_day(raw: DataFrame, landing_dt: str) -> DataFrame:
    """The raw rows of one landing day.  On a partitioned raw zone the filter prunes partitions."""
    return raw.where(F.col("landing_dt") == F.lit(landing_dt))


def raw_day_scan(raw: DataFrame, landing_dt: str) -> DataFrame:
    """The raw rows of one landing day across all sources; an empty day is an error."""
    return require_rows(raw_day(raw, landing_dt), f"landing day {landing_dt}")


def read_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """The landed raw zone: JSON lines below ``landing_dt=/source=/batch=`` folders.

    Read with the fixed record schema (never inferred): a missing key or JSON null
    gives null, and a value of the wrong JSON type gives null for that field only.
    Partition values stay text.

    Records that Spark wrote are in ``.json`` files, where a quoted "Infinity" is the number.
    Message texts landed as received are in ``.txt`` files, where it is a text and no amount,
    or in ``.parquet`` files of many flushes, where each row names the flush that is its batch.
    """
    places = ["landing_dt", "source", "batch"]
    schema = T.StructType(list(RECORD_SCHEMA.fields) + [T.StructField(c, T.StringType()) for c in places])
    written = spark.read.schema(schema).option("mode", "PERMISSIVE").option("pathGlobFilter", "*.json*").json(root)
    texts = spark.read.option("pathGlobFilter", "*.txt*").text(root)
    flushes = spark.read.schema("value string, flush string").option("pathGlobFilter", "*.parquet").parquet(root)
    for received, batch in ((texts, "batch"), (flushes, "flush")):
        if set(places) <= set(received.columns):  # else there are no such files
            named = received.select(parse_lenient("value").alias("_v"), "landing_dt", "source", F.col(batch).alias("batch"))
            written = written.unionByName(typed_records(named).select(*RECORD_FIELDS, *places))
    return written


def read_processed(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The processed table, partitioned by ``landing_dt`` then ``dt``."""
    schema = T.StructType(
        list(RECORD_SCHEMA.fields)
        + [
            T.StructField("event_ts", T.TimestampType()),
            T.StructField("ingest_ts", T.TimestampType()),
            T.StructField("landing_dt", T.StringType()),
            T.StructField("dt", T.StringType()),
        ]
    )
    return spark.read.schema(schema).format(fmt).load(root)


def processed_day_scan(processed: DataFrame, dt: str) -> DataFrame:
    """The processed rows of one UTC event day; an empty day is an error."""
    return require_rows(processed.where(F.col("dt") == F.lit(dt)), f"event day {dt}")
