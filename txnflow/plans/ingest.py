"""Batch ingestion jobs: land REST responses and batch files in the raw zone.

Accepted records land as JSON lines under ``landing_dt=/source=/batch=``; the
batch identity defaults to the source and landing day (``files-20260330``), so
landing the same input again replaces that batch instead of adding to it.
Rejected pulls, lines and elements are written aside with their reasons, in the
same partitions; a re-run that no longer rejects anything clears its earlier rejects.
A landing day whose input yields no record at all lands nothing; the other days
land, and then one error names the empty ones, unless ``allow_empty`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.schema import RECORD_FIELDS
from txnflow.session import configure_session
from txnflow.sinks.lake import LakePaths, data_files, partition_of, replace_partitions
from txnflow.sources.files import file_records, file_rejects
from txnflow.sources.rest import rest_rejects, rest_source
from txnflow.sources.tables import EmptyInputError, read_raw_zone


def default_batch(source: str) -> Column:
    """Batch identity from the source and the landing day, e.g. ``api-20260330``."""
    return F.concat(F.lit(source + "-"), F.regexp_replace("landing_dt", "-", ""))


def _land(records: DataFrame, rejects: DataFrame, input_days: DataFrame, lake: LakePaths, source: str,
          batch: str | None, days: Sequence[str] | None, allow_empty: bool) -> None:
    if days is not None:
        records, rejects, input_days = (d.where(F.col("landing_dt").isin(list(days))) for d in (records, rejects, input_days))
    place = {"source": F.lit(source), "batch": default_batch(source) if batch is None else F.lit(batch)}
    cols = ["landing_dt", "source", "batch"]
    expected = {r.landing_dt for r in input_days.where("landing_dt is not null").distinct().collect()} | set(days or ())
    before = data_files(records.sparkSession, lake.raw, "json")
    (
        records.select(*RECORD_FIELDS, "landing_dt").withColumns(place)
        .hint("rebalance", "landing_dt", "batch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy(*cols)
        .json(lake.raw)
    )
    landed = {partition_of(f)["landing_dt"] for f in data_files(records.sparkSession, lake.raw, "json") - before}

    def of_this_batch(values: dict[str, str]) -> bool:
        day = values["landing_dt"]
        return day in expected and values["source"] == source and values["batch"] == (batch or f"{source}-{day.replace('-', '')}")

    replace_partitions(rejects.withColumns(place), lake.rejects, cols, of_this_batch)
    if expected - landed and not allow_empty:
        raise EmptyInputError(f"no accepted {source} records on landing day(s) {sorted(map(str, expected - landed))}")


def land_batch_files(
    spark: SparkSession, file_lines: DataFrame, lake: LakePaths, batch: str | None = None, days: Sequence[str] | None = None,
    allow_empty: bool = False,
) -> None:
    """Land every accepted CSV and JSON-lines record under source ``files``."""
    configure_session(spark)
    rejects = file_rejects(file_lines, keep=["landing_dt"])
    _land(file_records(file_lines), rejects, file_lines.select("landing_dt"), lake, "files", batch, days, allow_empty)


def land_rest_pulls(
    spark: SparkSession, rest_pulls: DataFrame, lake: LakePaths, batch: str | None = None, days: Sequence[str] | None = None,
    allow_empty: bool = False,
) -> None:
    """Land every accepted REST record under source ``api``.

    A few pulls hold very many records, so they are spread over all tasks before they are parsed.
    """
    configure_session(spark)
    rest_pulls = rest_pulls.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "pull_id")
    rejects = rest_rejects(rest_pulls, keep=["landing_dt"])
    _land(rest_source(rest_pulls), rejects, rest_pulls.select("landing_dt"), lake, "api", batch, days, allow_empty)


def landed(spark: SparkSession, lake: LakePaths, source: str) -> DataFrame:
    """The landed records of one source read back with the record schema."""
    raw = read_raw_zone(spark, lake.raw)
    return raw.where(F.col("source") == F.lit(source)).select(*RECORD_FIELDS, "landing_dt", "source")
