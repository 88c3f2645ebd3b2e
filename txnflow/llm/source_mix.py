"""Mix sources to target weights.

The mix is as large as a given share of all words.  Its words come in equal blocks,
which the sources win one by one, each time the source with the highest quotient of
its target and 1, 3, 5, ... (Sainte-Laguë); a source's blocks go to its shards in the
same way.  So every shard knows the whole number of blocks to take before it looks at
a document.  It lines up its documents in a seeded order, cuts the line into
blocks, takes each block as often as the quota allows and the rest evenly spaced from
a seeded start.  What a document gives follows from its place in the line alone.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnflow.session import shared_work_dir

#: Words in a block.  No block is ever a row, so small ones cost nothing and keep each source near its target.
BLOCK_WORDS = 16
#: Documents in a shard, about.
SHARD_DOCS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def targets_of(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; what a source gets over ``most`` times its size goes to the others, by weight again."""
    out, left, free = [0.0] * len(sizes), float(total), set(range(len(sizes)))
    while free:
        sharing = sum(weights[i] for i in free)
        full = [i for i in free if left * weights[i] / sharing > most * sizes[i]] if sharing > 0 else []
        if not full:
            for i in free if sharing > 0 else ():
                out[i] = left * weights[i] / sharing
            break
        for i in full:
            out[i] = float(most * sizes[i])
        left -= sum(out[i] for i in full)
        free -= set(full)
    return out


def apportion(votes: Sequence[float], seats: int, limits: Sequence[int]) -> list[int]:
    """Give out seats by the highest quotients votes / (2 * seats held + 1), none past its limit; ties to the first."""
    votes, total = np.asarray(votes, float), float(sum(votes))
    if total <= 0 or seats <= 0:
        return [0] * len(votes)
    # All quotients above half this divisor win, so their seats are given at once and at most one each is left.
    divisor = total / max(seats - len(votes) / 2, 1e-9)
    held = [min(int(x), m) for x, m in zip(np.ceil(votes / divisor - 0.5).clip(0), limits)]
    queue = [(-v / (2 * h + 1), i) for i, (v, h) in enumerate(zip(votes, held)) if v > 0 and h < limits[i]]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        held[i] += 1
        if held[i] < limits[i]:
            heapq.heappush(queue, (-votes[i] / (2 * held[i] + 1), i))
    return held


def taken_before(place: Column) -> Column:
    """How many words of the evenly spaced blocks lie before a place in a shard's line."""
    block = F.call_function("div", place, F.lit(BLOCK_WORDS))
    chosen = lambda n: F.call_function("div", n * F.col("extra") + F.col("start"), F.col("blocks"))
    return chosen(block) * BLOCK_WORDS + (chosen(block + 1) - chosen(block)) * (place % BLOCK_WORDS)


def mix_sources(
    docs: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], share: float = 1.0, most: float = 3, seed: int = 0,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """How many words the mix takes from each document: doc_id, source, size, source_size, target, taken.

    ``weigh`` gives the weights of the sources, which it gets in code point order with null
    last; ``share`` is the size of the mix next to all words; no document is taken more than
    ``most`` times (a whole number).  ``target`` is what the document's source should
    give; its documents give that but for about a block.  A null text has no words.  The
    same rows and seed give the same mix, however the rows are stored.  One row per source
    and shard goes to the driver.
    """
    spark, folder = docs.sparkSession, shared_work_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(f"`{text}`").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").cast("string").alias("source"), size.alias("size"))
    sized.withColumn("place", F.xxhash64(F.lit(seed), "doc_id")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")

    sources = sorted(sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("words")).collect(), key=lambda r: (r.source is None, r.source or ""))
    weights, sizes = list(weigh([r.source for r in sources])), [r.words for r in sources]
    targets = targets_of(sizes, weights, share * sum(sizes), most)
    known = spark.createDataFrame(pa.table({
        "name": pa.array([r.source for r in sources], pa.string()), "source_no": pa.array(range(len(sources)), pa.int64()),
        "shards": pa.array([math.ceil(r.docs / SHARD_DOCS) for r in sources], pa.int64()),
        "source_size": pa.array(sizes, pa.int64()), "target": pa.array(targets, pa.float64()),
    }))
    placed = sized.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("shard", F.pmod("place", "shards"))

    shards = sorted(placed.groupBy("source_no", "shard").agg(F.sum("size").alias("words")).collect())
    blocks = [max(1, math.ceil(r.words / BLOCK_WORDS)) for r in shards]
    of_source: dict[int, list[int]] = {}
    for i, r in enumerate(shards):
        of_source.setdefault(r.source_no, []).append(i)
    limits = [int(most) * sum(blocks[i] for i in of_source[n]) for n in range(len(sources))]
    quotas = [0] * len(shards)
    for n, won in enumerate(apportion(targets, round(sum(targets) / BLOCK_WORDS), limits)):
        parts = of_source[n]
        for i, quota in zip(parts, apportion([shards[i].words for i in parts], won, [int(most) * blocks[i] for i in parts])):
            quotas[i] = quota
    plan = spark.createDataFrame(pa.table({
        "source_no": pa.array([r.source_no for r in shards], pa.int64()), "shard": pa.array([r.shard for r in shards], pa.int64()),
        "blocks": pa.array(blocks, pa.int64()), "times": pa.array([q // b for q, b in zip(quotas, blocks)], pa.int64()),
        "extra": pa.array([q % b for q, b in zip(quotas, blocks)], pa.int64()),
        "start": pa.array([random.Random(f"{seed}/{sources[r.source_no].source}/{r.shard}").randrange(b) for r, b in zip(shards, blocks)], pa.int64()),
    }))
    line = Window.partitionBy("source_no", "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = placed.withColumn("end", F.sum("size").over(line)).join(plan, ["source_no", "shard"])
    taken = F.col("times") * F.col("size") + taken_before(F.col("end")) - taken_before(F.col("end") - F.col("size"))
    return ranked.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))
