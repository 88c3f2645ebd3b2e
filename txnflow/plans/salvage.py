"""Jobs that set rows breaking the contract aside and publish the rest.

A bad row leaves before transactions are deduplicated, so it never displaces a good
copy of the same transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators.clean import dedupe_by_key, row_clean
from txnflow.operators.contracts import failed_checks, transaction_contract
from txnflow.operators.metrics import daily_metrics
from txnflow.operators.publication import publication_status
from txnflow.plans import ingest
from txnflow.schema import RECORD_FIELDS
from txnflow.session import configure_session
from txnflow.sinks.lake import LakePaths, replace_partitions
from txnflow.sources.tables import read_raw_zone
from txnflow.streaming.jobs import land_stream_messages, run_to_end

CHECKED = [*RECORD_FIELDS, "event_ts", "dt", "landing_dt", "failed_checks"]


def checked_rows(raw: DataFrame) -> DataFrame:
    """Complete raw rows with the names of the contract's checks that they break."""
    return row_clean(raw).withColumn("failed_checks", failed_checks(transaction_contract()))


def salvage_failed_days(spark: SparkSession, raw: DataFrame, lake: LakePaths) -> DataFrame:
    """Publish the good rows of landing days that failed the contract, and quarantine the others.

    Good rows, one per transaction id and landing day, go to ``lake.salvaged``, apart from
    days that passed whole; every bad row goes to ``lake.quarantine``.  Both are written by
    landing day, and a day that passes by now leaves them.  Returns both together;
    ``failed_checks`` is empty for published rows.
    """
    configure_session(spark)
    status = publication_status(raw).select("landing_dt", "published").collect()
    failed = [r.landing_dt for r in status if not r.published]
    known = {r.landing_dt for r in status}
    rows = checked_rows(raw.where(F.col("landing_dt").isin(failed)))
    good = dedupe_by_key(rows.where(F.size("failed_checks") == 0), batch_cols=["landing_dt"])
    bad = rows.where(F.size("failed_checks") > 0)

    in_raw = lambda values: values["landing_dt"] in known
    replace_partitions(good.select(*CHECKED[:-1]), lake.salvaged, ["landing_dt", "dt"], in_raw)
    replace_partitions(bad.select(*CHECKED), lake.quarantine, ["landing_dt"], in_raw)
    schema = bad.select(*CHECKED).schema
    published = spark.read.schema(schema[:-1]).parquet(lake.salvaged).withColumn("failed_checks", F.array().cast("array<string>"))
    return published.unionByName(spark.read.schema(schema).parquet(lake.quarantine)).where(F.col("landing_dt").isin(failed)).select(*CHECKED)


def rebuild_from_sources(
    spark: SparkSession, rest_pulls: DataFrame, file_lines: DataFrame, messages: DataFrame, lake: LakePaths, checkpoint: str
) -> DataFrame:
    """Land all REST, file and topic records, clean them as one batch and publish the daily metrics.

    ``messages`` is a stream with the topic's columns; ``checkpoint`` remembers what of it
    has landed.  What a source's own rules reject is set aside and stops nothing.
    Transactions, one row each whatever sources deliver them, are written by event day, as
    are the metrics, which are returned.  A second run changes nothing.
    """
    configure_session(spark)
    ingest.land_rest_pulls(spark, rest_pulls, lake, allow_empty=True)
    ingest.land_batch_files(spark, file_lines, lake, allow_empty=True)
    run_to_end(land_stream_messages(messages, lake.raw, f"{lake.rejects}_topic", checkpoint))

    rows = checked_rows(read_raw_zone(spark, lake.raw))
    replace_partitions(rows.where(F.size("failed_checks") > 0).select(*CHECKED, "source", "batch"), lake.quarantine, ["landing_dt"])
    good = dedupe_by_key(rows.where(F.size("failed_checks") == 0))
    replace_partitions(good, lake.transactions, ["dt"])
    metrics = daily_metrics(spark.read.schema(good.schema).parquet(lake.transactions))
    replace_partitions(metrics, lake.metrics, ["dt"])
    return spark.read.schema(metrics.schema).parquet(lake.metrics).select(*metrics.columns)
