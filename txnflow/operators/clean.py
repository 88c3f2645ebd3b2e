"""Cleaning and enrichment of raw transaction records.

The steps run in a fixed order -- parse event times, null invalid values, drop
incomplete rows, keep one row per transaction id -- so an invalid copy of a
record can never displace a valid one.  All steps are built-in column
expressions; only deduplication shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.time import parse_event_time, utc_day
from txnflow.schema import EVENT_COLUMNS, RECORD_FIELDS

# Invalid values that become null before completeness is checked: negative
# amounts (zero, +infinity and NaN are kept here) and item counts below one.
DEFAULT_INVALID_RULES: Mapping[str, Callable[[Column], Column]] = {
    "amount": lambda c: c < 0,
    "item_count": lambda c: c <= 0,
}

# The survivor of a set of copies: earliest event instant first, then the
# smallest remaining record fields, compared field by field.
DEDUPE_ORDER = ["event_ts"] + [c for c in RECORD_FIELDS if c != "transaction_id"]


def event_time_enrich(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``event_ts`` (the parsed instant) and ``dt`` (its UTC day) to every row."""
    ts = parse_event_time(time_col)
    return df.withColumns({"event_ts": ts, "dt": utc_day(ts)})


def ingest_stamp(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add ``ingest_ts``: the query's start time, or a fixed time for repeatable runs."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("ingest_ts", stamp)


def null_invalid_values(
    df: DataFrame, rules: Mapping[str, Callable[[Column], Column]] = DEFAULT_INVALID_RULES
) -> DataFrame:
    """Replace a column's value by null where its invalidity rule holds."""
    return df.withColumns(
        {name: F.when(invalid(F.col(name)), F.lit(None)).otherwise(F.col(name)) for name, invalid in rules.items()}
    )


def complete_condition(
    required: Sequence[str] = tuple(RECORD_FIELDS) + tuple(EVENT_COLUMNS),
    nan_checked: Sequence[str] = ("amount",),
) -> Column:
    """True when every required column is non-null and no checked number is NaN."""
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    for name in nan_checked:
        cond = cond & ~F.isnan(F.col(name))
    return cond


def drop_incomplete(
    df: DataFrame,
    required: Sequence[str] = tuple(RECORD_FIELDS) + tuple(EVENT_COLUMNS),
    nan_checked: Sequence[str] = ("amount",),
) -> DataFrame:
    """Keep rows whose required columns are all present and whose amounts are not NaN.

    Infinity, empty strings and white space survive; nothing is trimmed.
    """
    return df.where(complete_condition(required, nan_checked))


def dedupe_by_key(
    df: DataFrame,
    key: str = "transaction_id",
    order: Sequence[str] = DEDUPE_ORDER,
    batch_cols: Sequence[str] = (),
    carry: Sequence[str] = ("dt",),
) -> DataFrame:
    """One row per ``key`` (within each batch): the copy that sorts first by ``order``.

    Implemented as a grouped ``min`` over a struct whose leading fields are the
    ordering columns, so Spark combines copies map-side before the shuffle: a key
    repeated millions of times costs one row per input partition, not a skewed
    task.  Copies that tie on every ordering column are equal in them, so which
    one survives cannot be observed.  ``carry`` columns ride along with the
    survivor; output columns are ``batch_cols``, ``key``, then the record fields
    in declared order and the carried columns.
    """
    fields = list(order) + [c for c in carry if c not in order and c not in batch_cols]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    grouped = df.groupBy(*batch_cols, key).agg(best)
    out = [F.col(c) for c in batch_cols] + [F.col(key)]
    record = [c for c in RECORD_FIELDS if c != key]
    out += [F.col(f"_best.{c}").alias(c) for c in record if c in fields]
    out += [F.col(f"_best.{c}").alias(c) for c in fields if c not in record]
    return grouped.select(*out)


def row_clean(df: DataFrame) -> DataFrame:
    """The per-row cleaning steps: enrich, null invalid values, drop incomplete rows."""
    return drop_incomplete(null_invalid_values(event_time_enrich(df)))


def clean_transactions(df: DataFrame, batch_cols: Sequence[str] = ()) -> DataFrame:
    """Clean and enrich raw records, keeping one per transaction id within each batch.

    Output: ``batch_cols``, the eight record fields, ``event_ts`` and ``dt``.
    """
    return dedupe_by_key(row_clean(df), batch_cols=batch_cols)
