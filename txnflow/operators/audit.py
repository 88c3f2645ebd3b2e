"""Audits of the raw zone: reconciliation, late data, duplicates and null counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.operators.clean import complete_condition, event_time_enrich, null_invalid_values
from txnflow.schema import RECORD_FIELDS


def source_reconciliation(raw: DataFrame) -> DataFrame:
    """Per (landing_dt, source): rows landed, rows surviving the cleaning rules, distinct surviving ids."""
    flagged = null_invalid_values(event_time_enrich(raw)).withColumn("_complete", complete_condition())
    agg = flagged.groupBy("landing_dt", "source").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("_complete").alias("complete_rows"),
        F.count_distinct(F.when(F.col("_complete"), F.col("transaction_id"))).alias("distinct_ids"),
    )
    return agg.select(
        "landing_dt",
        "source",
        "raw_rows",
        "complete_rows",
        "distinct_ids",
        (F.col("raw_rows") - F.col("complete_rows")).alias("rejected_rows"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows per (event day, landing day) with the lag in days; only parseable event times."""
    enriched = event_time_enrich(raw).where(F.col("event_ts").isNotNull())
    agg = enriched.groupBy("dt", "landing_dt").agg(F.count(F.lit(1)).alias("row_count"))
    lag = F.datediff(F.col("landing_dt").try_cast("date"), F.col("dt").cast("date")).cast("int")
    return agg.select("dt", "landing_dt", lag.alias("lag_days"), "row_count")


def duplicate_conflicts(raw: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Ids landed more than once: copies, distinct versions, landing days and sources.

    Versions compare the eight record fields with null equal to null and NaN equal
    to NaN (Spark's grouping equality).  ``sources`` collects the distinct source
    names, a set bounded by the handful of sources that exist.
    """
    version = F.struct(*[F.col(c) for c in RECORD_FIELDS])
    agg = (
        raw.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.count_distinct("landing_dt").alias("landing_days"),
            F.array_sort(F.collect_set("source")).alias("sources"),
        )
    )
    return agg.where(F.col("copies") > 1)


def null_counts(raw: DataFrame, columns: Sequence[str] = RECORD_FIELDS, group_col: str = "landing_dt") -> DataFrame:
    """Nulls per (group, column) in one aggregate; passed when a column has none.

    NaN and empty strings are values, not nulls.
    """
    agg = raw.groupBy(group_col).agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("null_count"))
        for i, c in enumerate(columns)
    ]
    return agg.select(group_col, F.inline(F.array(*entries))).withColumn("passed", F.col("null_count") == 0)
