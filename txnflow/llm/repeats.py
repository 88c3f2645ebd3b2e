"""Remove passages that occur more than once in a corpus, by recompression.

Tokens are renamed in rounds: first runs of one word, then pairs of neighbours
whose names fall on opposite sides of a coin.  A name depends only on what it
spells, so equal passages get equal names everywhere except near their ends,
where text outside the passage can take part in a merge.  After a few rounds a
name spells about five words.  Names that occur once in the corpus rule out every
window that must contain them; the few windows left are verified by a hash of
their words, counted over the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from txnflow.llm import blocks as B
from txnflow.llm import text_arrays as X

PAIR_ROUNDS = 6


def recompress(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name runs and pairs; return the final names and, per window of words, its range of certain names.

    ``first`` holds each text's first word; merges never cross texts.  Names
    lo[p] up to hi[p] lie in the window starting at word p and would be the same
    wherever the window stood.  The range can be empty.
    """
    names = words
    opens = np.zeros(len(words) + 1, bool)
    opens[first] = True
    n = max(0, len(words) - window + 1)
    lo, hi = np.arange(n), np.arange(n) + window

    # A run at either end of a window may go on outside it, so both are uncertain.
    fresh = opens[:-1].copy()
    fresh[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(fresh)
    length = np.diff(np.append(at, len(names))).astype(np.uint64)
    phrase = np.append(np.cumsum(fresh) - 1, len(at))
    names = np.where(length > 1, X.mix(names[at] + length * np.uint64(X.BASE)), names[at])
    opens = np.append(opens[at], True)
    lo, hi = phrase[lo] + 1, phrase[hi - 1]

    for turn in range(PAIR_ROUNDS):
        left = (names >> np.uint64(turn)) & np.uint64(1) == 1
        pair = np.zeros(len(names) + 1, bool)  # pair[i]: name i is the second of a pair
        pair[1:-1] = left[:-1] & ~left[1:] & ~opens[1:-1]
        at = np.flatnonzero(~pair[:-1])
        phrase = np.append(np.cumsum(~pair[:-1]) - 1, len(at))
        # Only a right-hand name can be taken by its left neighbour, and the other way round.
        left_ends = np.append(left, True)
        last = np.maximum(hi - 1, 0)
        lo, hi = phrase[np.minimum(lo + ~left_ends[np.minimum(lo, len(names))], len(names))], phrase[last] + ~left_ends[last]
        merged = pair[at + 1]
        second = names[np.minimum(at + 1, max(len(names) - 1, 0))]
        names = np.where(merged, X.mix(names[at] * np.uint64(X.BASE) + second), names[at])
        opens = np.append(opens[at], True)
    return names, lo, hi


def remove_repeats(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that starts anywhere else too.

    Words are runs of bytes other than space and \\t \\n \\v \\f \\r.  Runs are judged
    on the input, within one text each, so all copies of a passage go, the first
    included.  Returns each input row as the struct ``document``, with ``n_words``,
    ``n_removed`` and ``kept_text`` (the words left, joined by one space).  A null
    text has no words; a text shorter than ``window`` words stays whole; repeated
    rows are repeats of each other.  Names and windows are 64-bit hashes.
    """
    dealt = B.in_blocks(docs, text)
    buckets = B.bucket_count(docs)
    is_word = X.separators(X.BLANKS)

    def parts(table: pa.Table):
        for rows in X.slices(B.with_text(table, text), "text"):
            texts = X.texts_of(rows.column("text"))
            words = X.words_of(texts, is_word)
            yield rows, texts, words, X.span_hashes(texts.data, words.start, words.end)

    def asked(table: pa.Table, keys: list[np.ndarray]) -> pa.Table:
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return B.packed(table.column("block")[0].as_py(), keys, counts, buckets)

    def ask_names(table: pa.Table) -> pa.Table:
        return asked(table, [recompress(hashes, words.first, window)[0] for _, _, words, hashes in parts(table)])

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return B.packed(0, np.zeros(0, np.uint64), np.zeros(0, int), buckets)
        shared, _ = B.unpacked(answers)
        keys = []
        for _, _, words, hashes in parts(table):
            names, lo, hi = recompress(hashes, words.first, window)
            single = np.concatenate([[0], np.cumsum(~np.isin(names, shared))])
            possible = (hi <= lo) | (single[np.maximum(lo, hi)] == single[lo])
            keys.append(X.run_hashes(hashes, window)[possible & X.runs_inside(words, window)])
        return asked(table, keys)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        repeated, _ = B.unpacked(answers)
        out = []
        for rows, texts, words, hashes in parts(table):
            found = np.isin(X.run_hashes(hashes, window), repeated) & X.runs_inside(words, window)
            gone = X.covered(np.flatnonzero(found), window, len(words))
            total = np.concatenate([[0], np.cumsum(gone)])
            kept = X.joined(texts, words, ~gone)
            out.append(
                pa.table(
                    {
                        "document": rows.column("document"),
                        "n_words": pa.array(words.counts(), pa.int64()),
                        "n_removed": pa.array(np.diff(total[words.first]), pa.int64()),
                        "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                    }
                )
            )
        return pa.concat_tables(out) if out else pa.table({f.name: pa.array([], f.type) for f in empty})

    repeated = lambda totals: totals > 1
    names = B.totals(dealt.groupBy("block").applyInArrow(ask_names, B.ASK_SCHEMA), repeated)
    windows = B.totals(dealt.groupBy("block").cogroup(names.groupBy("block")).applyInArrow(ask_windows, B.ASK_SCHEMA), repeated)
    schema = T.StructType([dealt.schema["document"]]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    empty = _arrow_schema(schema)
    return dealt.groupBy("block").cogroup(windows.groupBy("block")).applyInArrow(remove, schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
