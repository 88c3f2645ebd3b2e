"""Score texts with an n-gram language model, run as a weighted backoff automaton.

Training counts every n-gram of the corpus, however rare, in a table split by key.
No task holds the whole model: each block of documents asks for the counts of its
own n-grams and builds the part of the automaton that its texts pass through.  Its
states are n-grams; a word that a state has no arc for follows the failure arc to
the next shorter n-gram, at a weight, down to the root, which knows single words.
Texts are read from left to right, many at once, each carrying its state along.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.llm import blocks as B
from txnflow.llm import text_arrays as X

ORDER = 3
#: Each n-gram's followers are counted as if it had been followed so many times more, as the next shorter one is.
PRIOR = 8.0
#: Added to each word's count, unseen words included.
ADDED = 0.1
#: A task adds up words until it holds so many, then passes them on.
HELD = 1 << 20
#: A task totals about so many n-grams at once.
GRAMS_AT_ONCE = 1 << 22
#: N-gram keys are so many bits longer than their number needs: about one n-gram in 2**SPARE shares its key with another.
SPARE = 20
#: Texts are read in pieces of so many words, which don't depend on each other.
PIECE = 256

START, END = np.uint64(1), np.uint64(2)


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text between START and END marks, and where each text begins."""
    texts = X.texts_of(column)
    texts.data = X.ASCII_LOWER[texts.data]
    words = X.words_of(texts, X.separators(X.BLANKS))
    first = words.first + 2 * np.arange(len(words.first))
    out = np.empty(first[-1], np.uint64)
    out[np.arange(len(words)) + 2 * words.document() + 1] = X.span_hashes(texts.data, words.start, words.end)
    out[first[:-1]], out[first[1:] - 1] = START, END
    return out, first


def lookup(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The place of each value in a sorted array, or -1."""
    if not len(among):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(inverse, weights=np.concatenate([c for _, c in parts]), minlength=len(keys)).astype(np.int64)


def counted(batches, keys_of):
    """Count what ``keys_of`` finds in each slice of text; yield sums of bounded size."""
    held, size = [], 0
    for batch in batches:
        for rows in X.slices(batch, "text"):
            held.append(np.unique(keys_of(rows.column("text")), return_counts=True))
            size += len(held[-1][0])
            if size > HELD:
                held = [add_up(held)]
                size = len(held[0][0])
                if size > HELD // 2:
                    yield held[0]
                    held, size = [], 0
    if size:
        yield add_up(held)


def count_words(texts: DataFrame) -> tuple[int, int]:
    """The number of tokens and of distinct tokens."""
    buckets = B.bucket_count(texts)

    def ask(batches):
        for keys, counts in counted(batches, lambda text: (t := token_hashes(text)[0])[t != START]):
            yield from B.questions(0, 0, keys, counts, 64, buckets).to_batches()

    def total(table: pa.Table) -> pa.Table:
        keys, counts = add_up([(B.keys_in(k), B.expanded(c)) for k, c in zip(*(table.column(x).to_pylist() for x in ("keys", "counts")))])
        return pa.table({"tokens": [counts.sum()], "words": [len(keys)]})

    found = texts.mapInArrow(ask, B.ASK_SCHEMA).groupBy("bucket").applyInArrow(total, "tokens long, words long")
    return tuple(found.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first())


def gram_hashes(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each n-gram of this length inside one text, and the place of its last word."""
    if length == 1:
        return hashes, np.arange(len(hashes))
    text = np.cumsum(hashes == START)
    last = np.flatnonzero(text[length - 1 :] == text[: max(0, len(text) - length + 1)]) + length - 1
    return X.run_hashes(hashes, length)[last - length + 1], last


class Automaton:
    """States are n-grams, state 0 the root.

    ``words`` are sorted.  ``grams`` has, for each length from 2, sorted keys and their
    counts; a key is (place of the first n - 1 words among the shorter n-grams) *
    len(words) + (place of the last word).  ``followed`` tells how often any word
    follows each n-gram, words first; without it, only the given ones do.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, grams: list[tuple[np.ndarray, np.ndarray]], tokens: int, distinct: int, followed: np.ndarray | None = None):
        size = self.size = len(words)
        firsts = 1 + np.cumsum([0, size, *(len(keys) for keys, _ in grams)])  # first state of each length
        arcs = [keys + first * size for first, (keys, _) in zip(firsts, grams)]
        #: Sorted state * len(words) + word; arc i leads to state len(words) + 1 + i.
        self.arcs = np.concatenate([np.zeros(0, np.int64), *arcs])
        found = np.concatenate([np.zeros(0), *(n for _, n in grams)])
        if followed is None:
            followed = np.bincount(self.arcs // max(1, size), found, firsts[-1])[1:]
        share = np.concatenate([[1.0], PRIOR / (followed + PRIOR)])
        #: log10 weight of each state's failure arc.
        self.fall = np.log10(share)
        chance = (counts + ADDED) / (tokens + ADDED * (distinct + 1))
        fail, chances = np.zeros(size + 1, np.int64), np.zeros(0)
        shorter = fail[:0]
        for keys, (_, n) in zip(arcs, grams):
            state, word = keys // max(1, size), keys % max(1, size)
            if len(fail) > size + 1:
                at = lookup(fail[state] * size + word, self.arcs)
                lower, shorter = chances[at], size + 1 + at
            else:
                lower, shorter = chance[word], 1 + word
            fail, chances = np.concatenate([fail, shorter]), np.concatenate([chances, (n / PRIOR + lower) * share[state]])
        #: Where each state's failure arc leads.
        self.fail = fail
        #: log10 probability of each arc, and where it leads: the longest n-grams have no arcs, so to the next shorter one.
        self.chance = np.log10(chances)
        self.goal = size + 1 + np.arange(len(self.arcs))
        self.goal[len(self.goal) - len(shorter) :] = shorter
        #: A state depends on so many words before it.
        self.memory = len(grams)

    def read(self, state: np.ndarray, words: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word from each state: the new states, and the words' log10 probabilities.

        ``words`` has each word's place among the words, or -1; ``alone`` its log10
        probability at the root.
        """
        state, goal, gain, at_root = state.copy(), words + 1, np.zeros(len(words)), np.ones(len(words), bool)
        left = np.flatnonzero(state)
        while len(left):
            here, word = state[left], words[left]
            arc = np.where(word >= 0, lookup(here * self.size + word, self.arcs), -1)
            found = arc >= 0
            done, arc = left[found], arc[found]
            goal[done], at_root[done] = self.goal[arc], False
            gain[done] += self.chance[arc]
            left, here = left[~found], here[~found]
            gain[left] += self.fall[here]
            state[left] = self.fail[here]
            left = left[state[left] > 0]
        return goal, gain + np.where(at_root, alone, 0)

    def score(self, words: np.ndarray, alone: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log10 probability of each text; ``first`` tells where texts begin, and their end.

        A piece of a long text starts at the root, a few words early, and is in the right
        state when its own words begin.
        """
        pieces = -(-np.diff(first) // PIECE)
        text = np.repeat(np.arange(len(pieces)), pieces)
        begin = first[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        at = np.maximum(begin - self.memory, first[text])
        length = np.minimum(begin + PIECE, first[text + 1]) - at
        order = np.argsort(-length, kind="stable")
        text, begin, at, length = text[order], begin[order], at[order], length[order]
        state, total = np.zeros(len(text), np.int64), np.zeros(len(text))
        for step in range(length[0] if len(length) else 0):
            n = np.searchsorted(-length, -step)  # pieces longer than this, which come first
            place = at[:n] + step
            state[:n], gain = self.read(state[:n], words[place], alone[place])
            total[:n] += np.where(place >= begin[:n], gain, 0)
        return np.bincount(text, total, minlength=len(pieces))


def score_texts(docs: DataFrame, trains: Column, text: str = "text") -> DataFrame:
    """Score every text with a model trained on the rows for which ``trains`` is true.

    A-Z are lower-cased; tokens are the words (runs of bytes other than space and
    \\t \\n \\v \\f \\r), then one end mark.  Returns each input row as the struct
    ``document`` with n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by smoothed word frequency alone) and score (by
    the n-gram model).  A null text is empty: its only token is the end mark.
    Without training rows, every score is that of unseen words.
    """
    tokens, distinct = count_words(docs.where(trains).select(F.col(f"`{text}`").cast("string").alias("text")))
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce(trains, F.lit(False)).alias("trains"))
    dealt = B.in_full_blocks(docs, "row", text)
    buckets = max(B.bucket_count(docs), tokens * ORDER // GRAMS_AT_ONCE)
    bits = min(64, (tokens * ORDER).bit_length() + SPARE)
    scale = tokens + ADDED * (distinct + 1)

    def parts(table: pa.Table):
        for rows in X.slices(B.with_text(table, "row", text), "text"):
            hashes, first = token_hashes(rows.column("text"))
            yield rows, hashes, first

    def short(grams: np.ndarray) -> np.ndarray:
        return grams >> np.uint64(64 - bits)

    def keys_of(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        """The block's distinct words and its distinct longer n-grams, with their counts in training texts."""
        found = [(np.zeros(0, np.uint64), np.zeros(0))], [(np.zeros(0, np.uint64), np.zeros(0))]
        for rows, hashes, first in parts(table):
            trains = np.repeat(pc.struct_field(rows.column("document"), "trains").to_numpy(), np.diff(first))
            for length in range(1, ORDER + 1):
                grams, last = gram_hashes(hashes, length)
                keys, inverse = np.unique(grams if length == 1 else short(grams), return_inverse=True)
                found[length > 1].append((keys, np.bincount(inverse, weights=trains[last], minlength=len(keys))))
        return [add_up(kind) for kind in found]

    def ask(table: pa.Table) -> pa.Table:
        block, (words, grams) = table.column("block")[0].as_py(), keys_of(table)
        return pa.concat_tables([B.questions(block, 0, *words, 64, buckets), B.questions(block, 1, *grams, bits, buckets)])

    def part_for(hashes: np.ndarray, words: np.ndarray, word: np.ndarray, counts: np.ndarray, count_of) -> Automaton:
        """The part of the automaton that these texts pass through."""
        gram, grams = word, []
        for length in range(2, ORDER + 1):
            keys, last = gram_hashes(hashes, length)
            fits = (gram[last - 1] >= 0) & (gram[last] >= 0)  # both shorter n-grams are known
            keys, last = keys[fits], last[fits]
            places, one, inverse = np.unique(gram[last - 1] * len(words) + word[last], return_index=True, return_inverse=True)
            n = count_of(short(keys[one]))
            grams.append((places[n > 0], n[n > 0]))
            gram = np.full(len(word), -1)
            gram[last] = np.where(n > 0, np.cumsum(n > 0) - 1, -1)[inverse]
        return Automaton(words, counts, grams, tokens, distinct, np.concatenate([counts, *(n for _, n in grams)]))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        (words, _), (grams, _) = keys_of(table)
        totals = B.answers_in_order(answers)
        in_words, in_grams = totals[: len(words)], totals[len(words) :]
        out = []
        for rows, hashes, first in parts(table):
            keys, inverse = np.unique(hashes, return_inverse=True)
            count = in_words[lookup(keys, words)]
            automaton = part_for(hashes, keys, inverse, count, lambda keys: in_grams[lookup(keys, grams)])
            real = hashes != START
            alone = np.where(real, np.log10((count + ADDED) / scale)[inverse], 0)
            sums = np.concatenate([[0], np.cumsum(alone)])
            seen = np.concatenate([[0], np.cumsum(real & (count > 0)[inverse])])
            out.append(
                pa.table(
                    {
                        "document": pa.chunked_array([c.field("row") for c in rows.column("document").chunks], rows.schema.field("document").type.field("row").type),
                        "n_tokens": np.diff(first) - 1,
                        "n_known": np.diff(seen[first]),
                        "train_tokens": np.full(len(rows), tokens),
                        "base_score": np.diff(sums[first]),
                        "score": automaton.score(inverse, alone, first),
                    }
                )
            )
        return pa.concat_tables(out)

    answers = B.answered(dealt.groupBy("block").applyInArrow(ask, B.ASK_SCHEMA))
    schema = T.StructType([T.StructField("document", docs.schema["row"].dataType)])
    for name in ("n_tokens", "n_known", "train_tokens"):
        schema.add(name, "long")
    schema.add("base_score", "double").add("score", "double")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
