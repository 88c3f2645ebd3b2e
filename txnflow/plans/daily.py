"""The daily batch job: process landing days into the processed table and metrics.

One implementation serves a single day and a backfill.  A backfill takes the
landing days in order, a group at a time.  For each group it cleans every day's
batch on its own, evaluates the contract for all of them in one aggregate, and
then -- only for the days that pass -- replaces those landing days in the
processed table, recomputes the metrics of every event day they touch or used to
touch, rewrites each day's CSV snapshot, and finally appends the days to the run
log.  The run log is written last, so a day is recorded only when all of its
outputs exist.  Every write is an overwrite of whole partitions, so a retry or a
re-run restates exactly what it wrote before, and a stopped backfill resumes
after its last finished group by skipping the days the run log records.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators.contracts import ContractError, contract_report, transaction_contract
from txnflow.operators.metrics import daily_metrics
from txnflow.operators.publication import batch_days, clean_batches, training_rows
from txnflow.schema import RECORD_FIELDS
from txnflow.session import configure_session
from txnflow.sinks.lake import (
    SNAPSHOT_OPTIONS,
    LakePaths,
    append_run_log,
    check_format,
    empty_partitions,
    partitions,
    read_run_log,
    replace_days,
    write_processed,
    write_snapshots,
)
from txnflow.sources.tables import EmptyInputError, read_processed

STATUS_SCHEMA = "landing_dt string, published boolean, clean_rows bigint, failed_checks array<string>"


def _iso(ts: _dt.datetime) -> str:
    return ts.astimezone(_dt.timezone.utc).replace(microsecond=0).isoformat()


def refresh_daily_metrics(processed: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """Metrics of the given event days (default all) from the processed table.

    Within an event day a transaction landed by several batches counts once,
    chosen by the dedupe rule, so the result does not depend on the order in
    which landing days were processed.
    """
    rows = processed if days is None else processed.where(F.col("dt").isin(list(days)))
    return daily_metrics(training_rows(rows.select(*RECORD_FIELDS, "event_ts", "dt")))


def write_daily_metrics(processed: DataFrame, root: str, days: list[str] | None = None) -> None:
    """Replace the metrics of the given event days (default all); a day without rows loses its metrics."""
    replace_days(refresh_daily_metrics(processed, days), root, days)


def _publish(clean: DataFrame, days: list[str], lake: LakePaths, fmt: str, now: _dt.datetime | None) -> None:
    """Write every output of the landing days, which passed the contract, then record them."""
    spark = clean.sparkSession
    stamp = F.lit(now or _dt.datetime.now(_dt.timezone.utc)).cast("timestamp")
    rows = clean.where(F.col("landing_dt").isin(days)).withColumn("ingest_ts", stamp)
    rows = rows.select(*RECORD_FIELDS, "event_ts", "ingest_ts", "landing_dt", "dt")

    keys = ["landing_dt", "dt"]
    had = {k for k in partitions(spark, lake.processed, keys, fmt) if k[0] in days}
    has = {tuple(r) for r in rows.select(*keys).distinct().collect()}
    write_processed(rows, lake.processed, fmt)
    # Partitions that the new input no longer fills are emptied only after the metrics
    # leave them out: a run that stops in between finds them again.
    gone = had - has
    processed = read_processed(spark, lake.processed, fmt)
    if gone:
        processed = processed.where(~F.concat_ws("/", *keys).isin(["/".join(k) for k in gone]))
    write_daily_metrics(processed, lake.metrics, sorted({dt for _, dt in had | has}))
    empty_partitions(rows, lake.processed, keys, gone, fmt)

    snapshot = daily_metrics(rows, keys=["landing_dt", "dt", "country", "payment_method"])
    write_snapshots(snapshot.withColumnRenamed("landing_dt", "run_dt"), lake.snapshots)

    finished = _iso(now or _dt.datetime.now(_dt.timezone.utc))
    log = spark.createDataFrame([(d, finished) for d in days], "last_processed_dt string, updated_at string")
    append_run_log(log, lake.run_log)


def _process_group(
    raw: DataFrame, lake: LakePaths, fmt: str, strict: bool, now: _dt.datetime | None
) -> list[tuple[str, bool, int, list[str]]]:
    """Process the landing days of ``raw`` together; one status per day."""
    clean = clean_batches(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = contract_report(clean, transaction_contract(), ["landing_dt"], groups=batch_days(raw)).collect()
        rows: dict[str, int] = {}
        failed: dict[str, list[str]] = {}
        for r in sorted(report, key=lambda r: (r.landing_dt, r.check_no)):
            checks = failed.setdefault(r.landing_dt, [])
            if r.check_no == 1:
                rows[r.landing_dt] = int(r.observed)
            if not r.passed:
                checks.append(r.expectation)
        if strict and any(failed.values()):
            raise ContractError([f"{d}: {', '.join(v)}" for d, v in sorted(failed.items()) if v])
        published = sorted(d for d, v in failed.items() if not v)
        if published:
            _publish(clean, published, lake, fmt, now)
        return [(d, not v, rows[d], v) for d, v in sorted(failed.items())]
    finally:
        clean.unpersist()


def process_landing_days(
    spark: SparkSession,
    raw: DataFrame,
    lake: LakePaths,
    days: Sequence[str] | None = None,
    fmt: str = "parquet",
    resume: bool = True,
    strict: bool = False,
    now: _dt.datetime | None = None,
    group_days: int = 10,
) -> DataFrame:
    """Process landing days (default: every day present) and report each one.

    ``group_days`` landing days are committed together: more mean fewer jobs, fewer
    mean less to repeat after a stop.  ``resume`` skips days the run log already records.  ``strict`` turns a
    failed contract into a :class:`ContractError` raised before anything is
    written.  Returns one row per processed landing day: landing_dt, published,
    clean_rows, failed_checks.
    """
    configure_session(spark)
    fmt = check_format(spark, fmt)
    present = {r.landing_dt for r in batch_days(raw).where("landing_dt is not null").collect()}
    wanted = present if days is None else present & set(days)
    if days is not None and not resume and set(days) - present:
        raise EmptyInputError(f"no raw rows for landing day(s) {sorted(set(days) - present)}")
    done_days: list[str] = []
    if resume:
        done_days = sorted(wanted & {r.last_processed_dt for r in read_run_log(spark, lake.run_log).collect()})
    pending = sorted(wanted - set(done_days))

    out = []
    for i in range(0, len(pending), group_days):
        group = raw.where(F.col("landing_dt").isin(pending[i : i + group_days]))
        out += _process_group(group, lake, fmt, strict, now)
    if done_days:
        # Days recorded by an earlier run were published then; their clean rows
        # are the processed rows they wrote (a count over their partitions).
        counts = (
            read_processed(spark, lake.processed, fmt)
            .where(F.col("landing_dt").isin(done_days))
            .groupBy("landing_dt")
            .count()
            .collect()
        )
        out += [(r["landing_dt"], True, int(r["count"]), []) for r in counts]
    return spark.createDataFrame(sorted(out), STATUS_SCHEMA)


def snapshot_metrics(spark: SparkSession, lake: LakePaths, landing_dt: str) -> DataFrame:
    """The CSV snapshot of one run day, read back with the metrics schema."""
    schema = (
        "dt string, country string, payment_method string, txn_count bigint, "
        "total_amount double, avg_amount double, total_items bigint, run_dt string"
    )
    df = spark.read.schema(schema).options(**SNAPSHOT_OPTIONS, nullValue="\u0000").csv(lake.snapshots)
    return df.where(F.col("run_dt") == F.lit(landing_dt)).drop("run_dt")


def process_landing_day(
    spark: SparkSession,
    raw: DataFrame,
    landing_dt: str,
    lake: LakePaths,
    fmt: str = "parquet",
    now: _dt.datetime | None = None,
) -> DataFrame:
    """Process one landing day; fail without writing when it has no rows or breaks the contract.

    Returns the day's snapshot metrics (daily metrics of this batch alone).
    """
    process_landing_days(spark, raw, lake, days=[landing_dt], fmt=fmt, resume=False, strict=True, now=now)
    return snapshot_metrics(spark, lake, landing_dt)
