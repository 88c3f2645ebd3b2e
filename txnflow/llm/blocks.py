"""Questions about the whole corpus, asked and answered per block of documents.

Counting rare keys (words, word runs) over a corpus normally means shuffling a
row per occurrence, twice.  Here documents are dealt once into blocks of bounded
size.  Each block asks about its distinct keys, packed as one binary value per
bucket of keys; a bucket's task totals the keys of all blocks and sends each
block its answers.  A key that fills a third of the corpus still reaches its
bucket only once per block, and Spark reuses the shuffle that made the blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A block holds at most so many rows, and so many characters unless it is a single row.
BLOCK_ROWS, BLOCK_TEXT = 512, 1 << 25
#: Bytes of text in a full block, where each row counts for some bytes more.
FULL_BLOCK, ROW_BYTES = 1 << 23, 64

ASK_SCHEMA = "block long, bucket int, keys binary, counts binary"
ANSWER_SCHEMA = "block long, bucket int, keys binary, counts binary"


def in_blocks(docs: DataFrame, *text: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of (block, document): every input row, as a struct, in a block of at most ``rows`` rows (a power of two).

    ``text`` leads to the text: a column's name, then those of fields inside it.  Longer
    texts share blocks of fewer rows, so that a block holds BLOCK_TEXT characters or one row.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    size = F.coalesce(F.length(reduce(lambda column, name: column.getField(name), text, F.col("document"))), F.lit(0))
    halvings = F.least(F.ceil(F.log2(F.greatest(size / (BLOCK_TEXT // rows), F.lit(1.0)))).cast("int"), F.lit(rows.bit_length() - 1))
    place = F.call_function("div", F.col("row_id"), F.call_function("shiftright", F.lit(rows), halvings).cast("long"))
    return numbered.select(F.when(halvings == 0, place).otherwise(F.xxhash64(halvings, place)).alias("block"), "document")


def in_full_blocks(docs: DataFrame, *text: str, limit: int = FULL_BLOCK) -> DataFrame:
    """Rows of (block, document), as ``in_blocks``, with each block filled up to ``limit`` bytes of text.

    Neighbouring rows share a block, whatever their lengths; a longer text has one of its own.
    """
    size = F.octet_length(reduce(lambda column, name: column.getField(name), text[1:], F.col(f"`{text[0]}`")).cast("string"))
    given = docs.select((F.coalesce(size, F.lit(0)) + ROW_BYTES).cast("long").alias("size"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))

    def deal(batches):
        block, held = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            blocks = []
            for size in batch.column("size").to_pylist():
                if held and held + size > limit:
                    block, held = block + 1, 0
                held += size
                blocks.append(block)
            yield pa.record_batch([pa.array(blocks, pa.int64()), batch.column("document")], ["block", "document"])

    return given.mapInArrow(deal, T.StructType([T.StructField("block", T.LongType()), given.schema["document"]]))


def with_text(table: pa.Table, *text: str) -> pa.Table:
    """A block's table with the document's text as a column of its own."""
    return table.append_column("text", pc.struct_field(table.column("document"), list(text)).cast(pa.string()))


def bucket_count(docs: DataFrame) -> int:
    """Buckets follow the session's shuffle partitions, which follow the size of the data."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def packed(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """A block's distinct keys with their counts, as one row per bucket.

    Keys must be sorted; buckets are ranges of keys, so each row is a slice.
    """
    cuts = np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)) if buckets > 1 else np.zeros(0, int)
    edges = np.concatenate([[0], cuts, [len(keys)]]).astype(int)
    rows = [b for b in range(buckets) if edges[b] < edges[b + 1]]
    counts = counts.astype(np.int64)
    return pa.table(
        {
            "block": pa.array([block] * len(rows), pa.int64()),
            "bucket": pa.array(rows, pa.int32()),
            "keys": pa.array([keys[edges[b] : edges[b + 1]].tobytes() for b in rows], pa.binary()),
            "counts": pa.array([counts[edges[b] : edges[b + 1]].astype(np.uint32).tobytes() if len(counts) else b"" for b in rows], pa.binary()),
        }
    )


def squeezed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with their bytes of one weight side by side."""
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def expanded(blob: bytes) -> np.ndarray:
    planes = pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def questions(block: int, kind: int, keys: np.ndarray, counts: np.ndarray, bits: int, buckets: int) -> pa.Table:
    """A block's sorted distinct keys of ``bits`` bits, one row per range of keys.

    Only the steps between keys are sent, so a key takes fewer bytes the more of them a
    block has.  Keys of different kinds are counted apart.
    """
    edges = np.searchsorted(keys, np.array([(b << bits) // buckets for b in range(1, buckets)], np.uint64))
    edges = np.concatenate([[0], edges, [len(keys)]]).astype(int)
    rows = [b for b in range(buckets) if edges[b] < edges[b + 1]]
    return pa.table(
        {
            "block": pa.array([block] * len(rows), pa.int64()),
            "bucket": pa.array([kind * buckets + b for b in rows], pa.int32()),
            "keys": pa.array([squeezed(np.diff(keys[edges[b] : edges[b + 1]], prepend=np.uint64(0))) for b in rows], pa.binary()),
            "counts": pa.array([squeezed(counts[edges[b] : edges[b + 1]]) for b in rows], pa.binary()),
        }
    )


def keys_in(question: bytes) -> np.ndarray:
    return np.cumsum(expanded(question), dtype=np.uint64)


def answered(asked: DataFrame) -> DataFrame:
    """For each row of ``questions``, its keys' counts over all blocks, in the order asked."""

    def answer(table: pa.Table) -> pa.Table:
        parts = [keys_in(k) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([expanded(c) for c in table.column("counts").to_pylist()])
        _, inverse = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(inverse, weights=counts).astype(np.int64)[inverse]
        totals = np.split(total, np.cumsum([len(k) for k in parts])[:-1])
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "counts": pa.array([squeezed(t) for t in totals], pa.binary())})

    return asked.groupBy("bucket").applyInArrow(answer, "block long, bucket int, counts binary")


def answers_in_order(answers: pa.Table) -> np.ndarray:
    """The counts a block was sent: one for each key it asked about, kind by kind."""
    order = np.argsort(answers.column("bucket").to_numpy())
    counts = answers.column("counts").to_pylist()
    return np.concatenate([np.zeros(0, np.int64), *(expanded(counts[i]).astype(np.int64) for i in order)])


def unpacked(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys and totals that a block was sent."""
    order = np.argsort(answers.column("bucket").to_numpy())
    keys, counts = (answers.column(c).to_pylist() for c in ("keys", "counts"))
    return (
        np.frombuffer(b"".join(keys[i] for i in order), np.uint64),
        np.frombuffer(b"".join(counts[i] for i in order), np.int64),
    )


def totals(asked: DataFrame, reply: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Sum each key's counts over all blocks and answer each block for the keys that ``reply`` picks.

    ``reply`` takes the totals and returns which of them to send.  A bucket is as
    large as its share of the distinct keys per block, whatever their frequency.
    """

    def answer(table: pa.Table) -> pa.Table:
        blobs = table.column("keys").to_pylist()
        keys = np.frombuffer(b"".join(blobs), np.uint64)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32)
        _, inverse = np.unique(keys, return_inverse=True)
        total = np.bincount(inverse, weights=counts).astype(np.int64)[inverse]
        sent = reply(total)
        edges = np.concatenate([[0], np.cumsum([len(x) // 8 for x in blobs])])
        parts = [(slice(a, b), sent[a:b]) for a, b in zip(edges[:-1], edges[1:])]
        return pa.table(
            {
                "block": table.column("block"),
                "bucket": table.column("bucket"),
                "keys": pa.array([keys[s][m].tobytes() for s, m in parts], pa.binary()),
                "counts": pa.array([total[s][m].tobytes() for s, m in parts], pa.binary()),
            }
        )

    return asked.groupBy("bucket").applyInArrow(answer, ANSWER_SCHEMA)
