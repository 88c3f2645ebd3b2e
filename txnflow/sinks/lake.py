"""Writers for the lake's zones.  Every writer is repeatable.

Partitioned writes use dynamic partition overwrite: a write replaces exactly the
partitions it produces and leaves every other partition alone, so re-running a
day (or a landing batch) restates it instead of duplicating it.  A partition that
a re-run leaves without rows is overwritten with an empty one.  A ``rebalance``
hint on the partition columns lets adaptive execution split a large partition
over several tasks and files instead of one straggler.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnflow.schema import RECORD_FIELDS

# Snapshots keep text exactly: spaces at its ends, quotes, and empty text apart from null.
SNAPSHOT_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

SUPPORTED_FORMATS = ("parquet", "delta")


class OutputFormatError(ValueError):
    """An unknown table format name."""


@dataclass(frozen=True)
class LakePaths:
    """Where each zone lives; any Hadoop URI (``file:``, ``hdfs:``, ``s3a:``) works."""

    raw: str
    processed: str
    metrics: str
    snapshots: str
    run_log: str
    predictions: str
    models: str
    rejects: str
    #: Rows that break the contract, rows saved from days that failed it, and transactions kept once over all days.
    quarantine: str
    salvaged: str
    transactions: str

    @classmethod
    def under(cls, root: str) -> "LakePaths":
        def p(name: str) -> str:
            return root.rstrip("/") + "/" + name

        return cls(p("raw"), p("processed"), p("metrics"), p("snapshots"), p("run_log"), p("predictions"), p("models"), p("rejects"),
                   p("quarantine"), p("salvaged"), p("transactions"))


def _dynamic(df: DataFrame, cols: list[str]):
    return df.hint("rebalance", *cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols)


def land_raw(records: DataFrame, root: str, source: str, batch: str) -> None:
    """Land records as JSON lines under ``landing_dt=/source=/batch=``.

    ``records`` carries ``landing_dt`` and the eight record fields.  Nulls are
    written as JSON null and NaN / infinities as bare tokens the raw reader
    accepts.  Landing the same batch again replaces its files only.
    """
    out = records.select(*RECORD_FIELDS, "landing_dt").withColumns({"source": F.lit(source), "batch": F.lit(batch)})
    _dynamic(out, ["landing_dt", "source", "batch"]).option("ignoreNullFields", "false").json(root)


def land_raw_text(messages: DataFrame, root: str, text_col: str = "value") -> None:
    """Land message texts as received (one JSON object per line) under ``landing_dt=/source=/batch=``."""
    out = messages.select(F.col(text_col).alias("value"), "landing_dt", "source", "batch")
    _dynamic(out, ["landing_dt", "source", "batch"]).text(root)


def check_format(spark: SparkSession, fmt: str) -> str:
    """Validate a processed-table format name: ``parquet``, or ``delta`` when its connector is present."""
    name = (fmt or "").lower()
    if name not in SUPPORTED_FORMATS:
        raise OutputFormatError(f"unknown table format {fmt!r}; expected one of {SUPPORTED_FORMATS}")
    if name == "delta":
        try:
            spark._jvm.java.lang.Class.forName("io.delta.sql.DeltaSparkSessionExtension")
        except Exception as e:
            raise RuntimeError("the delta format is not configured on this cluster") from e
    return name


def write_processed(df: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Write processed rows partitioned by ``landing_dt`` then ``dt``, replacing those partitions."""
    name = check_format(df.sparkSession, fmt)
    writer = _dynamic(df, ["landing_dt", "dt"])
    if name == "parquet":
        writer.option("compression", "snappy").parquet(root)
    else:
        writer.format(name).save(root)


def partitions(spark: SparkSession, root: str, cols: list[str], fmt: str = "parquet") -> set[tuple]:
    """The partition values of a table that hold rows; none when the table does not exist."""
    try:
        return {tuple(r) for r in spark.read.format(fmt).load(root).select(*cols).distinct().collect()}
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return set()


def empty_partitions(like: DataFrame, root: str, cols: list[str], values: set[tuple], fmt: str = "parquet") -> None:
    """Overwrite the named day partitions with no rows, keeping the columns of ``like``."""
    if fmt != "parquet":
        for value in sorted(values):
            where = " AND ".join(f"{c} = '{v}'" for c, v in zip(cols, value))
            like.limit(0).write.format(fmt).mode("overwrite").option("replaceWhere", where).save(root)
        return
    nothing = like.sparkSession.createDataFrame([], like.drop(*cols).schema)
    for value in sorted(values):
        folder = "/".join(f"{c}={v}" for c, v in zip(cols, value))
        nothing.write.mode("overwrite").parquet(f"{root}/{folder}")


def data_files(spark: SparkSession, root: str, fmt: str = "parquet") -> set[str]:
    """The files of a table, none when it does not exist."""
    try:
        return set(spark.read.schema("value string").format(fmt).load(root).inputFiles())
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def partition_of(file: str) -> dict[str, str]:
    """The partition values in a data file's path."""
    folders = [part.split("=", 1) for part in unquote(file).split("/")[:-1] if "=" in part]
    return {name: unquote(value) for name, value in folders}


def replace_partitions(df: DataFrame, root: str, cols: list[str], within: Callable[[dict[str, str]], bool] = lambda values: True) -> None:
    """Write a Parquet table; partitions that ``df`` no longer fills lose their rows if ``within`` holds for their values.

    A partition is known to be old when its files outlive the write, so nothing is computed twice.
    """
    spark = df.sparkSession
    before = data_files(spark, root)
    _dynamic(df, cols).option("compression", "snappy").parquet(root)
    old = before & data_files(spark, root) if before else set()
    nothing = spark.createDataFrame([], df.drop(*cols).schema)
    for folder in sorted({unquote(f.rsplit("/", 1)[0]) for f in old if within(partition_of(f))}):
        nothing.write.mode("overwrite").parquet(folder)


#: Folder columns of an export: this, then the name of the column they come from.
FOLDER = "by_"


def export_partitioned(df: DataFrame, target: str, partition_by: Sequence[str], mode: str = "append") -> None:
    """Write a table as Parquet for others to read, in folders by any of its columns, in any order.

    ``mode`` is ``append`` (add to what the target holds) or ``overwrite`` (replace it all).
    The files hold every column as it is.  Folder names can't: there, empty text and null
    are one, and other readers take "007" for a number.  So folders only sort the rows, by
    columns named ``by_<column>``, which a filter can use to skip files.
    """
    unknown = [c for c in partition_by if c not in df.columns]
    if unknown or mode not in ("append", "overwrite"):
        raise ValueError(f"unknown partition columns {unknown}" if unknown else f"unknown write mode {mode!r}")
    # File systems limit the length of a folder's name.
    folders = {FOLDER + c: F.substring(F.col(c).cast("string"), 1, 60) for c in partition_by}
    out = df.withColumns(folders) if folders else df
    writer = (out.hint("rebalance", *folders) if folders else out).write.mode(mode).option("partitionOverwriteMode", "static")
    (writer.partitionBy(*folders) if folders else writer).option("compression", "snappy").parquet(target)


def read_export(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """An exported table with just the columns that were given to it."""
    return spark.read.schema(schema).parquet(target).select(schema.names)


def write_by_day(df: DataFrame, root: str, day_col: str = "dt") -> None:
    """Write a table partitioned by day, replacing the days present in ``df`` (metrics, predictions)."""
    _dynamic(df, [day_col]).option("compression", "snappy").parquet(root)


def replace_days(df: DataFrame, root: str, days: list[str] | None = None, day_col: str = "dt") -> None:
    """Write a small table partitioned by day; of ``days`` (default all), those without rows lose theirs."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        had = partitions(df.sparkSession, root, [day_col])
        write_by_day(df, root, day_col)
        gone = had - {tuple(r) for r in df.select(day_col).distinct().collect()}
        empty_partitions(df, root, [day_col], gone if days is None else gone & {(d,) for d in days})
    finally:
        df.unpersist()


def write_snapshots(metrics: DataFrame, root: str, run_col: str = "run_dt") -> None:
    """One CSV file with a header per run day, replaced on a re-run of that day.

    Each run day's metrics are a small aggregate, so the rows of a day are
    gathered into one task to produce its single file.
    """
    (
        metrics.repartition(run_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**SNAPSHOT_OPTIONS)
        .partitionBy(run_col)
        .csv(root)
    )


def append_run_log(entries: DataFrame, root: str) -> None:
    """Append (last_processed_dt, updated_at) rows to the run log."""
    entries.select("last_processed_dt", "updated_at").coalesce(1).write.mode("append").parquet(root)


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    schema = "last_processed_dt string, updated_at string"
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
