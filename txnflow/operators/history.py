"""What a customer did before each payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.schema import HIGH_VALUE_THRESHOLD

RECENT_SECONDS = 7 * 24 * 3600
DAY_MICROS = 24 * 3600 * 1_000_000


def customer_history(rows: DataFrame, recent_seconds: int = RECENT_SECONDS, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Add past_payments, past_amount and past_high_value to each payment.

    They cover the customer's strictly earlier payments: number and exact amount of those at
    most ``recent_seconds`` earlier, and how many ever reached ``threshold``.  Amounts are
    finite and below 1e10.

    Each payment is an event that adds to its customer's totals, and a later one that takes
    it out of the recent ones, so a running sum gives every figure.  Sums run within a
    customer's day and start from the totals of the days before: a customer with a large
    part of all payments is spread over as many tasks as days.
    """
    at, amount = F.unix_micros("event_ts"), F.col("amount").cast("decimal(28,18)")
    high = (F.col("amount") >= threshold).cast("long")
    nothing = F.lit(0).cast("long")
    arrival = F.struct(at.alias("at"), F.lit(1).cast("long").alias("payments"), amount.alias("paid"), high.alias("high"), F.struct(*rows.columns).alias("row"))
    expiry = F.struct((at + recent_seconds * 1_000_000).alias("at"), F.lit(-1).cast("long").alias("payments"), (-amount).alias("paid"), nothing.alias("high"), F.lit(None).alias("row"))
    events = rows.select(F.col("customer_id").alias("customer"), F.inline(F.array(arrival, expiry))).withColumn("day", F.floor(F.col("at") / DAY_MICROS))

    sums = ["payments", "paid", "high"]
    before = Window.partitionBy("customer").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("customer", "day").agg(*[F.sum(c).alias(c) for c in sums])
    days = days.select("customer", "day", *[F.sum(c).over(before).alias(f"{c}_before") for c in sums])
    earlier = Window.partitionBy("customer", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    inside = events.select("customer", "day", "row", *[F.sum(c).over(earlier).alias(c) for c in sums]).where("row is not null")
    payments, paid, high = (F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"{c}_before"), F.lit(0)) for c in sums)
    return inside.join(days, ["customer", "day"]).select(
        "row.*", payments.alias("past_payments"), F.round(paid, 2).cast("double").alias("past_amount"), high.alias("past_high_value")
    )
