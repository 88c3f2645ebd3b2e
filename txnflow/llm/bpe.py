"""Byte-pair encoding and decoding of whole text columns, for byte-level vocabularies.

Frequent words are looked up in a compiled lexicon (see ``lexicon``) that one pass
over the corpus chooses; all other words are merged pair by pair, many words at a
time, in the order that the vocabulary sets.  Both give the same ids.
"""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata
import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.llm import text_arrays as X
from txnflow.llm.lexicon import Lexicon, compile_lexicon

#: The most words in the lexicon, and their most bytes.  Other words are merged, so this changes speed only.
LEXICON_WORDS, LEXICON_BYTES = 1 << 16, 64
SPACE, LETTER, NUMBER, OTHER = range(4)
#: Endings that are words of their own after a letter, number or line break.
ENDINGS = (b"'s", b"'t", b"'m", b"'d", b"'re", b"'ve", b"'ll")
NEVER = np.int64(1 << 40)

_files: list[tempfile.TemporaryDirectory] = []  # served to executors until this process ends


def character_classes() -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    out[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return out


class Vocabulary:
    """Ids, merges and special tokens of a byte-level BPE vocabulary in the tokenizers JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        model = stored["model"]
        # Printable bytes stand for themselves in the file, the others for characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
        ids = model["vocab"]
        self.spelled = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"].encode(): t["id"] for t in stored["added_tokens"]}
        self.spelled |= {i: s for s, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        self.byte_ids[list(letters.values())] = [ids[c] for c in letters]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.rank = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)  # by rank
        every = np.arange(256)
        self.byte_ranks = self.ranks(self.byte_ids[every[:, None]], self.byte_ids[every[None, :]]).ravel()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair of ids merges, or NEVER."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at], NEVER)

    def merge(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode byte spans, all at once; return the ids in order and the number for each span."""
        size = end - start
        first = np.cumsum(size) - size
        letters = data[np.arange(size.sum()) + np.repeat(start - first, size)].astype(np.int64)
        ids = self.byte_ids[letters]
        word = np.repeat(np.arange(len(size)), size)
        counts = np.zeros(len(size), np.int64)
        done_ids, done_words = [], []
        rank = np.full(len(ids), NEVER)
        rank[:-1] = np.where(word[1:] == word[:-1], self.byte_ranks[letters[:-1] << 8 | letters[1:]], NEVER)
        while len(ids):
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(begins, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, begins), length)
            if (over := best == NEVER).any():  # nothing left to merge in these words
                done_ids.append(ids[over])
                done_words.append(word[over])
                ids, word, rank, best = ids[~over], word[~over], rank[~over], best[~over]
                if not len(ids):
                    break
            here = np.flatnonzero(rank == best)
            # In a row of equal pairs (aaaa), each second one overlaps the one before.
            fresh = np.append(True, (here[1:] != here[:-1] + 1) | (rank[here[1:]] != rank[here[:-1]]) | (word[here[1:]] != word[here[:-1]]))
            row = np.arange(len(here)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            here = here[row % 2 == 0]
            ids[here] = self.merged[rank[here]]
            keep = np.ones(len(ids), bool)
            keep[here + 1] = False
            here = here - np.arange(len(here))  # each merge before it took one place
            rank[np.flatnonzero(~keep) - 1] = rank[np.flatnonzero(~keep)]
            ids, word, rank = ids[keep], word[keep], rank[keep]
            for at in (here, here[here > 0] - 1):
                at = at[at + 1 < len(ids)]
                rank[at] = np.where(word[at] == word[at + 1], self.ranks(ids[at], ids[at + 1]), NEVER)
            rank[-1] = NEVER
        word = np.concatenate([np.zeros(0, np.int64), *done_words])
        counts += np.bincount(word, minlength=len(size))
        return np.concatenate([np.zeros(0, np.int64), *done_ids])[np.argsort(word, kind="stable")], counts


def cut_out(texts: X.Texts, special: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Where texts and special tokens in them begin and end, and the special token's id or -1 for each part."""
    data, found = texts.data.tobytes(), []
    for token, number in special.items():
        at = data.find(token)
        while at >= 0:
            if np.searchsorted(texts.offsets, at, "right") == np.searchsorted(texts.offsets, at + len(token) - 1, "right"):
                found.append((at, at + len(token), number))
            at = data.find(token, at + len(token))
    edges = np.unique(np.concatenate([texts.offsets, *([a, b] for a, b, _ in found)]).astype(np.int64))
    kind = np.full(len(edges), -1)
    kind[np.searchsorted(edges, [a for a, _, _ in found]).astype(int)] = [n for _, _, n in found]
    return edges, kind[:-1]


def word_starts(data: np.ndarray, edges: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where words begin: runs of letters, of numbers or of other signs, each with one space before it.

    Of other white space, the last character before a word stands alone.  Words
    fill the text without gaps and end at each of ``edges``.
    """
    n = len(data)
    kind = classes[:256][data]
    for lead, more in ((0xC0, 1), (0xE0, 2), (0xF0, 3)):
        at = np.flatnonzero((data >= lead) & (data < (lead | lead >> 1) + (0x10 if more == 3 else 0)) if more < 3 else data >= lead)
        if len(at):
            code = data[at].astype(np.int64) & (0x3F >> more)
            for k in range(1, more + 1):
                code = code << 6 | data[at + k] & 0x3F
            for k in range(more + 1):
                kind[at + k] = classes[code]
    starts = np.ones(n + 1, bool)
    starts[1:n] = kind[1:] != kind[:-1]
    starts[edges] = True
    inner = np.zeros(n + 1, bool)
    inner[edges] = True
    # Words after white space: its last character leaves the run, and joins the word if it is a space.
    after = np.flatnonzero(starts[1:n] & ~inner[1:n] & (kind[:-1] == SPACE)) + 1
    last = after - 1
    for _ in range(3):
        last = np.where(data[last] & 0xC0 == 0x80, last - 1, last)
    starts[last] = True
    starts[after[data[last] == 0x20]] = False
    marks = np.flatnonzero(starts[:n] & (data == 0x27))
    ends = edges[np.searchsorted(edges, marks, "right")] if len(marks) else marks
    for ending in ENDINGS:
        size = len(ending)
        fits = marks + size <= ends
        at = marks[fits]
        at = at[np.all([data[at + k] == b for k, b in enumerate(ending)], axis=0)] if len(at) else at
        starts[at + 1] = False
        starts[at + size] = True
    return np.flatnonzero(starts[:n])


def frequent_words(texts: DataFrame, classes: np.ndarray, limit: int) -> list[bytes]:
    """The corpus's most frequent words.

    A word as frequent as 1 / ``limit`` overall is so in at least one slice of text,
    so counting just the words that are frequent in a slice misses none of those.
    """

    def count(batches):
        for batch in batches:
            for rows in X.slices(batch, "text"):
                part = X.texts_of(rows.column("text"))
                start = word_starts(part.data, part.offsets, classes)
                end = np.append(start[1:], len(part.data))
                _, at, n = np.unique(X.span_hashes(part.data, start, end), return_index=True, return_counts=True)
                often = (n * limit >= len(start)) & (end[at] - start[at] <= LEXICON_BYTES)
                words = [part.data[a:b].tobytes() for a, b in zip(start[at[often]], end[at[often]])]
                yield pa.record_batch([pa.array(words, pa.binary()), pa.array(n[often], pa.int64())], ["word", "n"])

    counts = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r.word) for r in counts.orderBy(F.desc("n"), "word").limit(limit).collect()]


def share(spark: SparkSession, stored: np.ndarray) -> str:
    """Send an array to every machine once, as a file; return the file's name."""
    _files.append(tempfile.TemporaryDirectory(prefix="lexicon-"))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(os.path.realpath(_files[-1].name), name)
    np.save(path, stored)
    spark.sparkContext.addFile(path)
    return name


def encoder(docs: DataFrame, vocabulary: str, text: str = "text", lexicon_words: int = LEXICON_WORDS) -> Callable[[], Callable[[X.Texts], tuple[np.ndarray, np.ndarray]]]:
    """Prepare to encode these documents; call the result once in a task, then with each slice of texts."""
    spark = docs.sparkSession
    vocab, classes = Vocabulary(vocabulary), character_classes()
    words = frequent_words(docs.select(F.col(f"`{text}`").cast("string").alias("text")), classes, lexicon_words)
    array = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    ids, counts = vocab.merge(array, np.append(0, ends[:-1])[: len(words)], ends)
    name = share(spark, compile_lexicon(dict(zip(words, [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] if words else []))))
    vocab.spelled = {}
    sent = spark.sparkContext.broadcast((vocab, classes))

    def ready():
        vocab, classes = sent.value
        lexicon = Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))
        return lambda texts: encode_texts(texts, vocab, lexicon, classes)

    return ready


def with_document(docs: DataFrame, text: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Each input row as a struct (of the columns in ``keep``, all by default), next to its text."""
    row = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("document")
    return docs.select(row, F.col(f"`{text}`").cast("string").alias("text"))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", keep: Sequence[str] | None = None, and_decode: bool = False) -> DataFrame:
    """Each input row as the struct ``document``, with its whole text's token ids as the array ``ids``.

    ``keep`` names the columns that ``document`` holds, all by default.  ``and_decode`` adds
    ``decoded``, as :func:`decode` does, in the same pass over the texts.

    ``vocabulary`` is the path of a tokenizers JSON file with a byte-level BPE model.
    Special tokens spelled out in a text get their own ids; none are added.  A null
    or empty text has no ids.
    """
    ready = encoder(docs, vocabulary, text)
    speller = spelling(docs.sparkSession, vocabulary) if and_decode else None

    def encoded(batches):
        ids_of = ready()
        for batch in batches:
            for rows in X.slices(batch, "text"):
                ids, first = ids_of(X.texts_of(rows.column("text")))
                columns = {"document": rows.column("document"), "ids": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))}
                yield pa.record_batch(columns | ({"decoded": spelled(ids, first, *speller.value)} if speller else {}))

    packed = with_document(docs, text, keep)
    schema = T.StructType([packed.schema["document"]]).add("ids", T.ArrayType(T.IntegerType()))
    return packed.mapInArrow(encoded, schema.add("decoded", "string") if and_decode else schema)


def encode_texts(texts: X.Texts, vocab: Vocabulary, lexicon: Lexicon, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in order, and where each text's ids begin."""
    edges, kind = cut_out(texts, vocab.special)
    start = word_starts(texts.data, edges, classes) if len(texts.data) else np.zeros(0, np.int64)
    special = np.full(len(start), -1)
    if (kind >= 0).any():
        special = kind[np.searchsorted(edges, start, "right") - 1]
    if (special >= 0).any():  # one word each
        begins = np.isin(start, edges)
        start, special = start[begins | (special < 0)], special[begins | (special < 0)]
    end = np.append(start[1:], len(texts.data))[: len(start)]
    place = lexicon.find(texts.data, start, end)
    place[special >= 0] = -1
    rare = np.flatnonzero((place < 0) & (special < 0))
    merged, counts = vocab.merge(texts.data, start[rare], end[rare])
    # Gather each word's ids from the lexicon's, the merged ones and the special ones, in that order.
    known = place >= 0
    source, size = np.zeros(len(start), np.int64), np.ones(len(start), np.int64)
    source[known] = lexicon.first[place[known]]
    size[known] = lexicon.first[place[known] + 1] - source[known]
    source[rare] = len(lexicon.ids) + np.cumsum(counts) - counts
    size[rare] = counts
    marked = np.flatnonzero(special >= 0)
    source[marked] = len(lexicon.ids) + len(merged) + np.arange(len(marked))
    pool = np.concatenate([lexicon.ids, merged, special[marked]]).astype(np.int32)
    before = np.concatenate([[0], np.cumsum(size)])
    ids = pool[np.arange(before[-1]) + np.repeat(source - before[:-1], size)]
    return ids, before[np.searchsorted(start, texts.offsets)]


def spelling(spark: SparkSession, vocabulary: str) -> Broadcast:
    """The bytes of all tokens in a row, and each token's length and place there."""
    spelled = Vocabulary(vocabulary).spelled
    tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    size = np.array([len(t) for t in tokens])
    return spark.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), size, np.cumsum(size) - size))


def spelled(ids: np.ndarray, begins: np.ndarray, letters: np.ndarray, size: np.ndarray, place: np.ndarray) -> pa.Array:
    """The texts that ids spell; the ids of text i are those from begins[i] to begins[i + 1]."""
    lengths = size[ids]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    data = letters[np.arange(ends[-1]) + np.repeat(place[ids] - ends[:-1], lengths)].tobytes()
    edges = ends[begins]
    return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:])], pa.string())


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that each row's array of token ids spells.

    Bytes that are not UTF-8 become replacement characters; a null array gives an
    empty text.
    """
    sent = spelling(encoded.sparkSession, vocabulary)

    def spell(batches):
        for batch in batches:
            column, out = batch.column(ids), []
            for at in range(0, len(batch), 256):
                part = column.slice(at, 256)
                counts = np.array([len(x) if x is not None else 0 for x in part])
                out.append(spelled(part.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(counts)]), *sent.value))
            yield pa.record_batch([*batch.columns, pa.concat_arrays([pa.array([], pa.string()), *out])], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(spell, T.StructType(list(encoded.schema.fields)).add("decoded", "string"))
