"""How daily metrics changed from one landing day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.functions.money import exact_sum, rounded_mean, rounded_total
from txnflow.operators.clean import DEDUPE_ORDER
from txnflow.schema import METRIC_KEYS

MEASURES = ["txn_count", "total_amount", "avg_amount", "total_items"]


def metrics_revisions(published: DataFrame) -> DataFrame:
    """The daily metrics that each landing day added or restated, with their values after it.

    ``published`` holds one row per landing day and transaction, with finite amounts.  A
    day's metrics count the best copy of each transaction landed so far.  A copy that beats
    all earlier ones enters under its own keys and takes the copy it displaces out, so only
    these changes are added up, never the whole history again.  Keys that lose their last
    transaction get a count of 0 and no amounts.
    """
    copies = published.select("landing_dt", "dt", "transaction_id", F.struct(*DEDUPE_ORDER).alias("best"))
    earlier = Window.partitionBy("dt", "transaction_id").orderBy("landing_dt").rowsBetween(Window.unboundedPreceding, -1)
    compared = copies.withColumn("before", F.min("best").over(earlier))
    better = compared.where(F.col("before").isNull() | (F.col("best") < F.col("before")))
    moves = F.array(F.struct(F.lit(1).alias("sign"), F.col("best").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")))
    moved = better.select("landing_dt", "dt", F.inline(moves)).where("row is not null").select("landing_dt", "dt", "sign", "row.*")
    changes = moved.groupBy("landing_dt", *METRIC_KEYS).agg(
        F.sum("sign").alias("n"), exact_sum(F.col("amount") * F.col("sign")).alias("amount"), F.sum(F.col("item_count") * F.col("sign")).alias("items")
    )

    by_day = Window.partitionBy(*METRIC_KEYS).orderBy("landing_dt")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    amount = F.struct(*[F.sum(F.col("amount")[part]).over(so_far).alias(part) for part in ("whole", "rest", "approximate")])
    totals = changes.select("landing_dt", *METRIC_KEYS, F.sum("n").over(so_far).alias("txn_count"), amount.alias("amount"), F.sum("items").over(so_far).alias("total_items"))
    some, none = F.nullif("txn_count", F.lit(0)), F.lit(0)
    after = totals.select(
        "landing_dt", *METRIC_KEYS, "txn_count",
        F.when(some.isNotNull(), rounded_total(F.col("amount"), none, none)).alias("total_amount"),
        rounded_mean(F.col("amount"), some, none, none).alias("avg_amount"), "total_items",
    )
    previous = F.lag(F.struct(*MEASURES)).over(by_day)
    return after.withColumn("_same", F.struct(*MEASURES).eqNullSafe(previous)).where("not _same").drop("_same")
