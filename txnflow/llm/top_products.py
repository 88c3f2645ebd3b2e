"""Exact top-k search by inner product, with norm buckets.

Vectors are scaled to integers, so scores are exact.  Each task sorts its vectors
by length and cuts them into buckets.  For a query whose k-th best score so far is
t, a bucket can only matter if some cosine in it reaches t / (query length *
longest vector).  Above 1 the whole bucket is passed over by length.  A high
threshold prunes by coordinates: the largest coordinates of the query bound every
product.  What is left is multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 1024
#: Queries handled at once, in every task; more are searched in further rounds.
QUERY_BLOCK = 4096
#: Cosine threshold from which coordinates are checked before whole products.
STEEP = 0.6
#: Share of a vector's coordinates in that check.
LEADING = 0.25
# Score and id of an unused place.
LOWEST, NONE = -(1 << 62), np.iinfo(np.int64).max


def integers(vectors: pa.Array, scale: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Row numbers and scaled integer vectors of the rows without nulls, NaN or infinity."""
    rows, out = [], []
    for i, vector in enumerate(vectors):
        if vector.is_valid and vector.values.null_count == 0:
            x = np.floor(scale * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
            if np.isfinite(x).all():
                rows.append(i)
                out.append(x)
    return np.array(rows, int), out


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; floats are exact below 2**53."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's k best of these vectors, other than itself; unused places have id NONE."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    query_lengths = np.linalg.norm(queries, axis=1)
    scores, found = np.full((len(queries), k), LOWEST), np.full((len(queries), k), NONE)
    weight = (queries**2).sum(axis=0)
    lead = np.argsort(-weight, kind="stable")[: max(1, int(LEADING * queries.shape[1]))]
    rest = np.setdiff1d(np.arange(queries.shape[1]), lead)
    query_rest = np.linalg.norm(queries[:, rest], axis=1)
    for at in range(0, len(vectors), BUCKET):
        bucket, bucket_ids = vectors[at : at + BUCKET], ids[at : at + BUCKET]
        worst = scores[:, -1].astype(np.float64)
        reach = query_lengths * lengths[at] * (1 + 1e-9) + 1e-6
        open_ = np.flatnonzero((worst <= reach) | (found[:, -1] == NONE))
        if not len(open_):
            continue
        threshold = np.divide(worst[open_], reach[open_])
        steep = open_[(threshold >= STEEP) & (found[open_, -1] != NONE)]
        if len(steep):  # by coordinates: the leading ones exactly, the rest by length
            bound = queries[np.ix_(steep, lead)] @ bucket[:, lead].T + np.outer(query_rest[steep], np.linalg.norm(bucket[:, rest], axis=1))
            possible = bound * (1 + np.sign(bound) * 1e-9) + 1e-6 >= worst[steep, None]
            bucket_rows = possible.any(axis=0)
            merge(queries, query_ids, steep[possible.any(axis=1)], bucket[bucket_rows], bucket_ids[bucket_rows], scores, found, k)
        merge(queries, query_ids, np.setdiff1d(open_, steep), bucket, bucket_ids, scores, found, k)
    return scores, found


def merge(queries, query_ids, rows, vectors, ids, scores, found, k) -> None:
    """Multiply out some queries with some vectors and keep each query's best."""
    if not len(rows) or not len(vectors):
        return
    new = products(queries[rows], vectors)
    own = query_ids[rows, None] == ids[None, :]
    new[own] = LOWEST
    new_ids = np.where(own, NONE, ids[None, :])
    scores[rows], found[rows] = best_of(np.hstack([scores[rows], new]), np.hstack([found[rows], new_ids]), k)


def top_products(table: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 10, scale: int = 1024) -> DataFrame:
    """Rows of (query_id, rank, vec_id, score): each query row's k highest inner products.

    Components become floor(``scale`` * x).  Ties go to the smaller id, and a query
    never finds rows of its own id.  Rows with a null id, a null vector or a null or
    non-finite component take no part; vectors only meet those of the same size.  Of
    rows that repeat an id, each is a candidate, and one of them is the query.
    """
    spark = table.sparkSession
    rows = table.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{vector}`").alias("vector")).where("vec_id is not null and vector is not null")
    queries = table.where(is_query).select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{vector}`").alias("vector")).where("vec_id is not null and vector is not null")
    # Nulls sort first, so rows that take no part must go before one is chosen per id.
    queries = queries.where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < float("inf"))))
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-queries.count() * 2 // QUERY_BLOCK))
    found = None
    for block in range(blocks):  # about half of QUERY_BLOCK each
        taken = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        at, vectors = integers(taken.column("vector").combine_chunks(), scale)
        ids = taken.column("vec_id").to_numpy()[at]
        by_size = {n: (np.array([v for v in vectors if len(v) == n]), ids[[len(v) == n for v in vectors]]) for n in {len(v) for v in vectors} if n}
        sent = spark.sparkContext.broadcast(by_size)

        def local(batches, sent=sent):
            for batch in batches:
                at, vectors = integers(batch.column("vector"), scale)
                ids = batch.column("vec_id").to_numpy()[at]
                sizes = np.array([len(v) for v in vectors])
                for size, (queries, query_ids) in sent.value.items():
                    if not (sizes == size).any():
                        continue
                    scores, best = search(queries, query_ids, np.array([v for v in vectors if len(v) == size]), ids[sizes == size], k)
                    query, place = np.nonzero(best != NONE)
                    yield pa.record_batch([pa.array(query_ids[query]), pa.array(best[query, place]), pa.array(scores[query, place])], ["query_id", "vec_id", "score"])

        part = rows.mapInArrow(local, "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
