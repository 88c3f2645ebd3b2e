"""Pack tokenised documents into training sequences that never mix documents.

A document's tokens are split into pieces whose lengths are powers of two: as many
of the longest length as fit, then one for each bit of what is left.  Pieces of
one length form a bucket and are batched together, so no sequence needs padding
and none holds tokens of two documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.llm import text_arrays as X
from txnflow.llm.bpe import encoder

LONGEST = 2048
END_OF_DOCUMENT = 1


def pieces(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split documents of so many tokens: each piece's document, start in it, and length."""
    bits = 1 << np.arange(int(longest).bit_length() - 2, -1, -1)
    left = tokens % longest
    sizes = np.where(left[:, None] & bits, bits, 0)
    full = tokens // longest
    document = np.concatenate([np.repeat(np.arange(len(tokens)), full), np.nonzero(sizes)[0]])
    length = np.concatenate([np.full(full.sum(), longest), sizes[sizes > 0]])
    order = np.argsort(document, kind="stable")
    document, length = document[order], length[order]
    ends = np.cumsum(length)
    return document, ends - length - (np.cumsum(tokens) - tokens)[document], length


def pack(docs: DataFrame, vocabulary: str, text: str = "text", longest: int = LONGEST, end: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per sequence: the input row without its text as ``document``, start, length, tokens, doc_tokens, sequence_id.

    ``longest`` is a power of two.  ``tokens`` holds the ids as little-endian 32-bit
    numbers; ``start`` counts the document's ids before them; ``length`` names the
    bucket.  Each document ends with the id ``end``, so an empty or null text gives
    one sequence of length 1.
    """
    ready = encoder(docs, vocabulary, text)

    def packed(batches):
        ids_of = ready()
        for batch in batches:
            for rows in X.slices(batch, "text"):
                ids, first = ids_of(X.texts_of(rows.column("text")))
                data = np.insert(ids, first[1:], end).astype("<u4").tobytes()
                counts = np.diff(first) + 1
                document, start, length = pieces(counts, longest)
                edges = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                tokens = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(edges), pa.py_buffer(data)])
                yield pa.record_batch([rows.column("document").take(pa.array(document)), pa.array(start), pa.array(length), tokens, pa.array(counts[document])], ["document", "start", "length", "tokens", "doc_tokens"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c != text]
    given = docs.select(F.struct(*kept).alias("document"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = T.StructType([given.schema["document"]]).add("start", "long").add("length", "long").add("tokens", "binary").add("doc_tokens", "long")
    return given.mapInArrow(packed, schema).withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Store packed sequences as Parquet with one folder per length, ready to be batched."""
    sequences.write.partitionBy("length").parquet(folder)
