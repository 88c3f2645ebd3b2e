"""How far scoring requests are from the rows that a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def value_counts(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """How often each feature has each value: ``keys``, column_name, number or text, n."""
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    cells = [(c, F.col(c).cast("double"), no_text) for c in numeric] + [(c, no_number, F.col(c)) for c in categorical]
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), number.alias("number"), text.alias("text")) for c, number, text in cells])
    return rows.select(*keys, F.inline(each)).groupBy(*keys, "column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def up_to(counts: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    """Add ``upto``: the sum of ``n`` over the key's rows whose number is not greater.

    Numbers are unique per key.  Rows are sorted into ranges, stored in ``folder``; each
    range adds what lies before it, so no task holds all numbers of a key.
    """
    counts.repartitionByRange(*keys, "number").withColumn("range", F.spark_partition_id()).write.parquet(folder)
    stored = counts.sparkSession.read.parquet(folder)
    so_far = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = stored.groupBy(*keys, "range").agg(F.sum("n").alias("_n"))
    ranges = ranges.select(*keys, "range", (F.sum("_n").over(so_far.partitionBy(*keys).orderBy("range")) - F.col("_n")).alias("_before"))
    inside = stored.withColumn("_inside", F.sum("n").over(so_far.partitionBy(*keys, "range").orderBy("number")))
    return inside.join(ranges, [*keys, "range"]).withColumn("upto", F.col("_before") + F.col("_inside")).drop("range", "_before", "_inside")


def request_drift(
    requests: DataFrame, baseline: DataFrame, folder: str, numeric: Sequence[str] = NUMERIC_FEATURES, categorical: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Per ``day`` of requests and feature: column_name, requests, and the distance from the baseline, 0 to 1.

    For numbers it is the greatest difference between the shares of rows up to any value
    (Kolmogorov-Smirnov), for texts half the sum of the differences between the shares of
    each value (total variation).  Both follow from the values that requests have: between
    two of these the requests' share stands still, and texts without a request are what the
    others leave.  So the baseline is never copied per day.  An empty baseline has no distance.
    ``folder`` takes the counts.
    """
    spark = requests.sparkSession
    value_counts(requests, numeric, categorical, ["day"]).write.parquet(f"{folder}/requests")
    value_counts(baseline, numeric, categorical).write.parquet(f"{folder}/baseline")
    asked, known = (spark.read.parquet(f"{folder}/{name}") for name in ("requests", "baseline"))
    rows = known.groupBy("column_name").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 0

    def whole(count: Column) -> Column:
        return count.cast("decimal(18,0)")

    base, per_day = whole(F.lit(rows)), asked.groupBy("day", "column_name").agg(F.sum("n").alias("requests"))

    numbers = asked.where("number is not null")
    places = known.where("number is not null").select("column_name", "number", "n").union(numbers.select("column_name", "number", F.lit(0).cast("long")))
    places = up_to(places.groupBy("column_name", "number").agg(F.sum("n").alias("n")), ["column_name"], f"{folder}/places").withColumnsRenamed({"n": "known", "upto": "known_upto"})
    met = up_to(numbers.select("day", "column_name", "number", "n"), ["day", "column_name"], f"{folder}/numbers").join(places, ["column_name", "number"]).join(per_day, ["day", "column_name"])
    at = F.abs(whole(F.col("upto")) * base - whole(F.col("known_upto")) * whole(F.col("requests")))
    below = F.abs(whole(F.col("upto") - F.col("n")) * base - whole(F.col("known_upto") - F.col("known")) * whole(F.col("requests")))
    widest = met.groupBy("day", "column_name", "requests").agg(F.max(F.greatest(at, below)).cast("double").alias("apart"))

    texts = asked.where("text is not null").join(known.select("column_name", "text", F.col("n").alias("known")), ["column_name", "text"], "left").join(per_day, ["day", "column_name"])
    shared = F.sum(F.least(whole(F.col("n")) * base, whole(F.coalesce("known", F.lit(0))) * whole(F.col("requests"))))
    apart = texts.groupBy("day", "column_name", "requests").agg((whole(F.col("requests")) * base - shared).cast("double").alias("apart"))

    every = F.col("requests").cast("double") * F.lit(float(rows))
    return widest.union(apart).select("day", "column_name", "requests", F.try_divide("apart", every).alias("distance"))
