"""Daily transaction metrics and approximate distribution summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.functions.money import exact_sum, rounded_mean, rounded_total
from txnflow.schema import METRIC_KEYS

_INF = float("inf")


def daily_metrics(
    clean: DataFrame,
    keys: Sequence[str] = METRIC_KEYS,
    amount: str = "amount",
    items: str = "item_count",
) -> DataFrame:
    """Per key group: ``txn_count``, ``total_amount``, ``avg_amount``, ``total_items``.

    Amounts of all currencies are summed together as exact decimals; the total and
    the mean are rounded half away from zero to 2 places.  A group holding
    +infinity reports +infinity.  One hash aggregate with map-side partial sums.
    """
    a = F.col(amount)
    agg = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"),
        exact_sum(a).alias("_sum"),
        F.count_if(a == F.lit(_INF)).alias("_pinf"),
        F.count_if(a == F.lit(-_INF)).alias("_ninf"),
        F.sum(F.col(items)).cast("bigint").alias("total_items"),
    )
    return agg.select(
        *keys,
        "txn_count",
        rounded_total(F.col("_sum"), F.col("_pinf"), F.col("_ninf")).alias("total_amount"),
        rounded_mean(F.col("_sum"), F.col("txn_count"), F.col("_pinf"), F.col("_ninf")).alias("avg_amount"),
        "total_items",
    )


def approx_amount_quantiles(
    clean: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.95, 0.99),
    names: Sequence[str] = ("p50", "p95", "p99"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate per-day amount percentiles (rank error about ``n / accuracy``).

    ``percentile_approx`` keeps a mergeable quantile sketch per day and combines
    partial sketches map-side, so a day of any size is one bounded-memory state.
    """
    pct = F.percentile_approx("amount", list(quantiles), accuracy).alias("_q")
    agg = clean.groupBy("dt").agg(pct)
    return agg.select("dt", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_daily_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per day with HyperLogLog++ (relative error ``rsd``).

    The estimate is capped at the day's row count, which it can never truly exceed.
    """
    agg = clean.groupBy("dt").agg(
        F.approx_count_distinct("customer_id", rsd).alias("_est"), F.count(F.lit(1)).alias("_rows")
    )
    return agg.select("dt", F.least("_est", "_rows").cast("bigint").alias("approx_customers"))
