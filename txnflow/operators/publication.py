"""Which landing batches publish, and the processed rows they contribute.

A landing day's batch is the raw rows landed that day.  It is cleaned on its own
(one row per transaction id within the day) and published only when it meets
the transaction contract.  These functions derive, declaratively and for every
landing day at once, exactly what the daily job writes one day at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.operators.clean import clean_transactions, dedupe_by_key
from txnflow.operators.contracts import contract_report, transaction_contract
from txnflow.functions.time import parse_event_time, utc_day

BATCH_COL = "landing_dt"


def clean_batches(raw: DataFrame, batch_col: str = BATCH_COL) -> DataFrame:
    """Clean rows of every landing batch, deduplicated within their batch."""
    return clean_transactions(raw, batch_cols=[batch_col])


def batch_days(raw: DataFrame, batch_col: str = BATCH_COL) -> DataFrame:
    """Every landing batch present in the raw rows (one row each)."""
    return raw.select(batch_col).distinct()


def contract_by_batch(raw: DataFrame, batch_col: str = BATCH_COL, clean: DataFrame | None = None) -> DataFrame:
    """The transaction contract's report for every landing batch, empty batches included.

    ``clean`` passes already-derived clean batches so that one plan can share them.
    """
    clean = clean_batches(raw, batch_col) if clean is None else clean
    return contract_report(clean, transaction_contract(), [batch_col], groups=batch_days(raw, batch_col))


def publication_status(raw: DataFrame, batch_col: str = BATCH_COL, clean: DataFrame | None = None) -> DataFrame:
    """Per landing batch: published, clean_rows and the names of failed expectations in order."""
    report = contract_by_batch(raw, batch_col, clean)
    failed = F.when(~F.col("passed"), F.struct("check_no", "expectation"))
    agg = report.groupBy(batch_col).agg(
        F.bool_and("passed").alias("published"),
        F.max(F.when(F.col("check_no") == 1, F.col("observed"))).alias("clean_rows"),
        F.array_sort(F.collect_list(failed)).alias("_failed"),
    )
    return agg.select(
        batch_col,
        "published",
        "clean_rows",
        F.transform("_failed", lambda s: s["expectation"]).alias("failed_checks"),
    )


def latest_published(raw: DataFrame) -> str | None:
    """The latest landing day whose batch passes the contract.

    Looks at the latest day first, then at 2, 4, 8 ... earlier ones at a time.
    """
    days = sorted((r[0] for r in batch_days(raw).collect()), reverse=True)
    start, size = 0, 1
    while start < len(days):
        status = publication_status(raw.where(F.col(BATCH_COL).isin(days[start : start + size])))
        found = status.where("published").agg(F.max(BATCH_COL)).first()[0]
        if found is not None:
            return found
        start, size = start + size, size * 2
    return None


def published_rows(raw: DataFrame, batch_col: str = BATCH_COL) -> DataFrame:
    """Processed rows: the clean rows of every batch that passes the contract, tagged with it.

    The set of passing landing days is bounded by the calendar (one row per day),
    so it is broadcast to a semi join.  The status and the rows come from the
    same clean-batch plan, so Spark computes that shuffle once and reuses it.
    """
    clean = clean_batches(raw, batch_col)
    passing = publication_status(raw, batch_col, clean).where("published").select(batch_col)
    rows = clean.join(F.broadcast(passing), batch_col, "left_semi")
    cols = [c for c in rows.columns if c != batch_col] + [batch_col]
    return rows.select(*cols)


def _event_days(raw: DataFrame) -> DataFrame:
    """Which landing days hold raw rows of which event day; reads two columns."""
    return raw.select(utc_day(parse_event_time("event_time")).alias("dt"), BATCH_COL).where("dt is not null").distinct()


def published_on(raw: DataFrame, days: Sequence[str]) -> DataFrame:
    """The processed rows of some event days, cleaning only the landing days that hold rows of them."""
    landed = [r[0] for r in _event_days(raw).where(F.col("dt").isin(list(days))).select(BATCH_COL).distinct().collect()]
    return published_rows(raw.where(F.col(BATCH_COL).isin(landed))).where(F.col("dt").isin(list(days)))


def latest_day(raw: DataFrame, usable: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> str | None:
    """The latest event day with processed rows for which ``usable`` returns rows (with ``dt``).

    Looks at the latest event day first, then at 2, 4, 8 ... earlier ones at a time.
    """
    days = sorted((r.dt for r in _event_days(raw).select("dt").distinct().collect()), reverse=True)
    start, size = 0, 1
    while start < len(days):
        found = usable(published_on(raw, days[start : start + size])).agg(F.max("dt")).first()[0]
        if found is not None:
            return found
        start, size = start + size, size * 2
    return None


def training_rows(processed: DataFrame) -> DataFrame:
    """One row per (event day, transaction id) from processed rows, by the dedupe rule.

    A transaction landed in several batches appears once per event day it falls in.
    """
    rows = dedupe_by_key(processed, batch_cols=["dt"])
    return rows.select(*[c for c in rows.columns if c != "dt"], "dt")
