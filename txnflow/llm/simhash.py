"""Near-duplicate documents by SimHash fingerprints, compared at anchor points.

A fingerprint holds two halves of 31 bits (and two spare bits).  The words of the
perfect Hamming code of length 31 serve as anchors: every half lies within one bit
of exactly one anchor, its home.  Of two fingerprints that differ in at most t
bits, one half differs in at most t // 2, so placing each half at every anchor
within 1 + t // 2 bits brings one fingerprint to the other's home.  Comparing the
fingerprints at each anchor with those at home there finds every such pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm import text_arrays as X
from txnflow.llm.components import smallest_reachable
from txnflow.session import shared_work_dir

HALF = 31
SEED = 42
#: An anchor with more fingerprints is compared piece by piece, in as many tasks as needed.
ANCHOR_ROWS = 4096


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Rows of (doc_id, fingerprint), one per input row.

    A-Z are lower-cased; words are runs of bytes other than space and \\t \\n \\v \\f
    \\r.  A text of fewer than ``shingle`` words is one shingle; one without words,
    or null, has fingerprint 0.  A bit is set if over half of the shingles' XXH64
    hashes have it.
    """
    is_word = X.separators(X.BLANKS)

    def fingerprint(batches):
        from xxhash import xxh64_intdigest

        for batch in batches:
            for rows in X.slices(batch, "text"):
                texts = X.texts_of(rows.column("text"))
                texts.data = X.ASCII_LOWER[texts.data]
                words = X.words_of(texts, is_word)
                line = b" ".join(X.joined(texts, words, np.ones(len(words), bool)))  # adds spaces for texts without words
                n = words.counts()
                size = words.end - words.start + 1
                empty_before = np.cumsum(n == 0)[words.document()]
                at = np.cumsum(size) - size + empty_before
                first = np.maximum(n - shingle + 1, np.minimum(n, 1))  # shingles per text
                inside = np.arange(len(words)) - np.repeat(words.first[:-1], n) < np.repeat(first, n)
                start = np.flatnonzero(inside)
                last = np.minimum(start + shingle, np.repeat(words.first[1:], n)[start]) - 1
                spans = zip(at[start].tolist(), (at[last] + size[last] - 1).tolist())
                hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in spans), np.uint64, len(start))
                out = np.zeros(len(texts), np.uint64)
                full = first > 0
                if full.any():
                    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    edges = np.cumsum(first[full]) - first[full]
                    votes = np.add.reduceat(bits, edges, axis=0, dtype=np.int32)
                    out[full] = np.packbits(2 * votes > first[full][:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
                yield pa.record_batch([rows.column("doc_id").cast(pa.int64()), pa.array(out.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(fingerprint, "doc_id long, fingerprint long")


def home(half: np.ndarray) -> np.ndarray:
    """The anchor within one bit of each half: the nearest word of the Hamming code."""
    wrong = np.zeros_like(half)
    for k in range(5):
        check = sum(1 << (p - 1) for p in range(1, HALF + 1) if p >> k & 1)
        wrong |= (np.bitwise_count(half & np.uint64(check)).astype(np.uint64) & np.uint64(1)) << np.uint64(k)
    return np.where(wrong > 0, half ^ (np.uint64(1) << (np.maximum(wrong, np.uint64(1)) - np.uint64(1))), half)


def at_anchors(prints: DataFrame, max_bits: int) -> DataFrame:
    """Rows of (anchor, fingerprint, at_home): each fingerprint at every anchor that it must visit."""
    flips = np.array([sum(1 << b for b in bits) for k in range(max_bits // 2 + 1) for bits in combinations(range(HALF), k)], np.uint64)

    def place(batches):
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            for side in (0, 1):
                half = (prints >> np.uint64(side * HALF)) & np.uint64((1 << HALF) - 1)
                anchors = np.sort(home(half[:, None] ^ flips[None, :]), axis=1)
                new = np.ones(anchors.shape, bool)
                new[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
                row, _ = np.nonzero(new)
                anchor = anchors[new]
                yield pa.record_batch(
                    [pa.array((anchor | np.uint64(side << HALF)).view(np.int64)), pa.array(prints[row].view(np.int64)), pa.array(anchor == home(half)[row])],
                    ["anchor", "fingerprint", "at_home"],
                )

    return prints.select("fingerprint").mapInArrow(place, "anchor long, fingerprint long, at_home boolean")


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Not every close pair has its own link: within an anchor, each fingerprint gets
    at most one link, to the smallest that it reaches there.
    """
    placed = at_anchors(prints, max_bits)
    sizes = placed.groupBy("anchor").agg(F.count("*").alias("n"), F.max("at_home").alias("used")).where("n > 1 and used")
    pieces = F.ceil(F.col("n") / ANCHOR_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    every = F.sequence(F.lit(0), F.col("pieces") - 1)
    # A piece of the fingerprints at home meets each piece of all fingerprints there.
    # Both sides hold many rows per fingerprint, which Spark cannot foresee: neither may go through the driver.
    met = placed.join(sizes.hint("merge"), "anchor").withColumn("pieces", pieces).withColumn("own", own)
    roles = F.array(F.lit(False), F.lit(True))
    met = met.withColumn("as_home", F.explode(F.when(F.col("at_home"), roles).otherwise(F.slice(roles, 1, 1)))).withColumn("other", F.explode(every))
    cell = F.when(F.col("as_home"), F.col("own") * F.col("pieces") + F.col("other")).otherwise(F.col("other") * F.col("pieces") + F.col("own"))
    parts = 4 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = met.select("anchor", cell.cast("long").alias("cell"), "fingerprint", "as_home")
    met = met.withColumn("bucket", F.pmod(F.xxhash64("anchor", "cell"), F.lit(parts)).cast("int"))

    def compare(table: pa.Table) -> pa.Table:
        anchor, cell, prints = (table.column(c).to_numpy() for c in ("anchor", "cell", "fingerprint"))
        as_home = table.column("as_home").to_numpy()
        order = np.lexsort((as_home, cell, anchor))
        anchor, cell, prints, as_home = anchor[order], cell[order], prints[order].view(np.uint64), as_home[order]
        cuts = np.flatnonzero((anchor[1:] != anchor[:-1]) | (cell[1:] != cell[:-1])) + 1
        found = []
        for a, b in zip(np.append(0, cuts), np.append(cuts, len(anchor))):
            middle = a + int(np.searchsorted(as_home[a:b], True))
            if a < middle < b:
                found += closest(prints[middle:b], prints[a:middle])
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.uint64)
        return pa.table({"a": pa.array(pairs[:, 0].astype(np.uint64).view(np.int64)), "b": pa.array(np.ascontiguousarray(pairs[:, 1]).view(np.int64))})

    def closest(at_home: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
        """Link each fingerprint to the smallest one that it reaches inside this cell."""
        near = np.bitwise_count(at_home[:, None] ^ others[None, :]) <= max_bits
        low, rest, top = at_home.copy(), others.copy(), np.uint64(0xFFFFFFFFFFFFFFFF)
        while True:
            new = np.minimum(low, np.where(near, rest[None, :], top).min(axis=1))
            new_rest = np.minimum(rest, np.where(near, new[:, None], top).min(axis=0))
            if (new == low).all() and (new_rest == rest).all():
                break
            low, rest = new, new_rest
        pairs = [np.stack([at_home, low], axis=1), np.stack([others, rest], axis=1)]
        return [p[p[:, 0] != p[:, 1]] for p in pairs]

    return met.groupBy("bucket").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Rows of (doc_id, fingerprint, component_id), one per input row.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id that links reach, its own included.  Null
    doc_ids take part, but never name a component; if a component has no other,
    its id is null.  Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    folder = shared_work_dir(spark)
    fingerprints(docs, doc_id, text, shingle).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    reached = smallest_reachable(links(firsts, max_bits), f"{folder}/links")
    # Every side grows with the documents, so all joins are merge joins.
    rooted = firsts.join(reached.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(named.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
