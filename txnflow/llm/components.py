"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame, folder: str) -> DataFrame:
    """Rows of (node, root) for each node in links (a, b): the smallest node it reaches, itself included.

    Each turn points every node's larger neighbours, then its smaller ones, at the
    smallest node around it, until only stars are left.  Every turn is written
    below ``folder``, so a lost executor costs one turn at most.  Both sides of each
    join grow with the links, so neither is sent through the driver.
    """
    spark = links.sparkSession
    links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().write.parquet(f"{folder}/0")
    turn = 0
    while True:
        before = spark.read.parquet(f"{folder}/{turn}")
        both = before.union(before.select("root", "node")).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        large = both.where("near > node").join(smallest.hint("merge"), "node").select(F.col("near").alias("node"), F.col("least").alias("root")).distinct()
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        joined = large.join(smallest.hint("merge"), "node")
        after = joined.select(F.col("root").alias("node"), F.col("least").alias("root")).where("node <> root").union(smallest.select("node", "least")).distinct()
        turn += 1
        after.write.parquet(f"{folder}/{turn}")
        after = spark.read.parquet(f"{folder}/{turn}")
        sign = lambda t: t.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if sign(after) == sign(before):
            return after
