"""Draw the documents that look most like a target text collection.

Words and word runs are features, hashed by CRC-32 into a fixed number of buckets.  A
bucket that is more usual in the target than in the corpus speaks for a document.
Random noise on each document's weight turns the highest scores into a weighted
sample without replacement.

The checksums of a whole column are computed at once.  CRC-32 is linear: each byte
adds a value that depends only on the byte and its distance from the end of its
feature, and the length adds a constant.  So a table holds all these values, and a
feature's checksum is the XOR over its bytes.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from txnflow.llm import text_arrays as X
from txnflow.llm.bpe import with_document
from txnflow.session import shared_work_dir

#: Distances from the end that the table covers; longer features are folded in blocks of so many bytes.
REACH = 64
#: ASCII characters that separate words: all but letters and digits.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def position_table() -> np.ndarray:
    """For each distance from the end (row) and byte (column), what the byte adds to a checksum."""
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    rows = [step]
    for _ in range(REACH):
        rows.append(rows[-1] >> np.uint32(8) ^ step[rows[-1] & np.uint32(0xFF)])  # one more byte follows
    return np.array(rows)


TABLE = position_table()
#: The checksum of so many zero bytes.
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def pushed(sums: np.ndarray) -> np.ndarray:
    """What sums become when REACH more bytes follow: each of their bytes moves away from the end."""
    parts = [TABLE[REACH - 1 - k][sums >> np.uint32(8 * k) & np.uint32(0xFF)] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def short_sums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The XOR of what all bytes of each span add; spans have 1 to REACH bytes."""
    if not len(start):
        return np.zeros(0, np.uint32)
    length = end - start
    first = np.cumsum(length) - length
    at = np.arange(length.sum()) + np.repeat(start - first, length)
    return np.bitwise_xor.reduceat(TABLE[np.repeat(end, length) - 1 - at, data[at]], first)


def crc32_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of each byte span (none empty)."""
    length = end - start
    # A long span's first piece has the odd length, all others REACH bytes.
    piece_end = np.where(length > REACH, start + (length - 1) % REACH + 1, end)
    sums = short_sums(data, start, piece_end)
    constants = LENGTHS[np.minimum(length, REACH)]
    long = np.flatnonzero(length > REACH)
    for n in np.unique(length[long]):
        constants[length == n] = zlib.crc32(bytes(int(n)))
    while len(long):
        at = piece_end[long]
        sums[long] = pushed(sums[long]) ^ short_sums(data, at, at + REACH)
        piece_end[long] += REACH
        long = long[piece_end[long] < end[long]]
    return sums ^ constants


def buckets_of(column: pa.Array, run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature in a column, the row that each is in, and the number of words per row."""
    texts = X.texts_of(column)
    texts = X.Texts(X.ASCII_LOWER[texts.data], texts.offsets)
    words = X.words_of(texts, X.separators(SEPARATORS))
    counts, document = words.counts(), words.document()
    if run == 1:
        return crc32_of(texts.data, words.start, words.end) % np.uint32(buckets), document, counts
    # Runs of words are spans of the texts with one space between words.
    data = np.frombuffer(b" ".join(X.joined(texts, words, np.ones(len(words), bool))), np.uint8)
    joined = X.words_of(X.Texts(data, np.array([0, len(data)])), X.separators(b" "))
    found, rows = [], []
    for n in range(1, run + 1):
        inside = np.flatnonzero(document[: max(0, len(words) - n + 1)] == document[n - 1 :])
        found.append(crc32_of(data, joined.start[inside], joined.end[inside + n - 1]))
        rows.append(document[inside])
    return np.concatenate(found) % np.uint32(buckets), np.concatenate(rows), counts


def bucket_counts(texts: DataFrame, text: str, run: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for rows in X.slices(batch, "text"):
                total += np.bincount(buckets_of(rows.column("text"), run, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    given = texts.select(F.col(f"`{text}`").cast("string").alias("text"))
    out = np.zeros(buckets, np.int64)
    for r in given.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def gains_of(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much more usual it is in the target; each bucket counts one feature more."""
    n = len(corpus)
    ratio = (target + 1.0) * float(corpus.sum() + n) / ((corpus + 1.0) * float(target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text", run: int = 1) -> DataFrame:
    """Each input row as ``document`` with n_words, n_features and weight, the floored mean gain of its features (none: 0)."""

    def weighed(batches):
        for batch in batches:
            for rows in X.slices(batch, "text"):
                bucket, row, words = buckets_of(rows.column("text"), run, len(gains))
                n, total = np.bincount(row, minlength=len(rows)), np.zeros(len(rows), np.int64)
                np.add.at(total, row, gains[bucket])
                yield pa.record_batch([rows.column("document"), pa.array(words, pa.int64()), pa.array(n, pa.int64()), pa.array(total // np.maximum(n, 1))], ["document", "n_words", "n_features", "weight"])

    given = with_document(docs, text)
    return given.mapInArrow(weighed, T.StructType([given.schema["document"]]).add("n_words", "long").add("n_features", "long").add("weight", "long"))


def sample_like(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, run: int = 1, buckets: int = 10_000, seed: int = 2024,
    doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, likelier the more they look like the target.

    Features are all runs of 1 to ``run`` consecutive words (ASCII letters in lower case),
    repeats counted.  Returns one row per document: doc_id, n_features, weight, score and
    rank, which is null for documents not drawn.  Noise depends on seed and doc_id alone; ties
    go to the smaller doc_id, null last.  Null texts have no features.
    """
    gains = gains_of(bucket_counts(docs, text, run, buckets), bucket_counts(target, target_text, run, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    noise = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0))).cast("long")
    given = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    scored = weigh(given, gains, run=run).select("document.doc_id", "n_words", "n_features", "weight").withColumn("score", F.col("weight") + gumbel)
    folder = shared_work_dir(docs.sparkSession)
    scored.write.parquet(f"{folder}/scored")
    scored = docs.sparkSession.read.parquet(f"{folder}/scored")

    # Scores are whole numbers between about -50,000 and 70,000, so few enough to count each.
    eligible = F.col("n_words") >= min_words
    counts = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    drawn = percent * (counts.agg(F.sum("n")).first()[0] or 0) // 100
    higher = counts.select("score", above.alias("above")).where(F.col("above") < drawn)
    within = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    best = scored.where(eligible).join(higher, "score").withColumn("rank", F.col("above") + within)
    rest = scored.join(higher, "score", "left_anti").unionByName(scored.where(~eligible).join(higher, "score", "left_semi"))
    columns = ["doc_id", "n_features", "weight", "score"]
    best = best.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))
    return best.unionByName(rest.select(*columns, F.lit(None).cast("long").alias("rank")))
