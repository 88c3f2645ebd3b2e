"""Reject poor texts by rules whose cutoffs rarely reject good ones.

Each rule compares one measure of a text with a cutoff.  Cutoffs are tested on
labelled documents, per stratum (such as a language), all rules together: from the
loosest cutoffs of a fixed grid to the strictest, an exact binomial test must show
that the rules reject at most the allowed share of good documents.  The first
failure ends the path, so only the number of strata divides the error level.  A
stratum with too few labels has no cutoffs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.llm import text_arrays as X
from txnflow.llm.bpe import with_document

#: Largest share of good documents that the rules may reject, and the chance of breaking that promise.
FALSE_REJECTIONS, ERROR = 0.02, 0.05
GRID = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 0.8)
SYMBOLS = b"#*$%&|<>"

#: Measures between 0 and 1, each larger for worse texts.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "copied_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
#: The order in which cutoffs are lowered: these rules in turn, down to this one.  Loose cutoffs of all rules come
#: first, then measures that prose keeps low, then those that good texts differ in.
PATH = (
    (("symbols", "repeats", "copied_lines", "capitals"), 0.4),
    (("symbols",), 0.02),
    (("capitals",), 0.05),
    (("repeats", "copied_lines"), 0.02),
    (("capitals",), 0.02),
)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each input row as ``document`` with counts over its whole text.

    n_words (split at space and \\t \\n \\v \\f \\r), word_chars (characters in words),
    n_symbols (of # * $ % & | < >), n_lines and n_dup_lines (lines with a word; those
    equal to an earlier one), n_repeat_words (words in three-word runs that the text
    holds twice or more) and n_capitals (A-Z).  A null text counts as empty.
    """
    blank, breaks = X.separators(X.BLANKS), X.separators(b"\n")
    symbol, capital = ~X.separators(SYMBOLS), ~X.separators(bytes(range(65, 91)))

    def count(batches):
        for batch in batches:
            for rows in X.slices(batch, "text"):
                texts = X.texts_of(rows.column("text"))
                words, lines = X.words_of(texts, blank), X.words_of(texts, breaks)
                per_text = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[texts.offsets])
                full = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
                line_of = lines.document()
                keys = X.mix(X.span_hashes(texts.data, lines.start, lines.end) + line_of.astype(np.uint64) * np.uint64(X.BASE))
                later = np.ones(len(lines), bool)
                later[np.unique(keys, return_index=True)[1]] = False
                runs = X.run_hashes(X.span_hashes(texts.data, words.start, words.end), 3)
                inside = np.flatnonzero(X.runs_inside(words, 3))
                _, inverse, n = np.unique(X.mix(runs[inside] + words.document()[inside].astype(np.uint64) * np.uint64(X.BASE)), return_inverse=True, return_counts=True)
                repeated = X.covered(inside[n[inverse] > 1], 3, len(words))
                sums = [
                    words.counts(),
                    per_text(blank[texts.data] & (texts.data & 0xC0 != 0x80)),
                    per_text(symbol[texts.data]),
                    np.bincount(line_of[full], minlength=len(rows)),
                    np.bincount(line_of[full & later], minlength=len(rows)),
                    np.diff(np.concatenate([[0], np.cumsum(repeated)])[words.first]),
                    per_text(capital[texts.data]),
                ]
                yield pa.record_batch([rows.column("document"), *(pa.array(s, pa.int64()) for s in sums)], ["document", *COUNTS])

    given = with_document(docs, text)
    schema = T.StructType([given.schema["document"]])
    for name in COUNTS:
        schema.add(name, "long")
    return given.mapInArrow(count, schema)


def at_most(rejected: int, n: int, share: float) -> float:
    """The chance of so few rejections among n documents if the true share were ``share``."""
    if rejected >= n:
        return 1.0
    k = np.arange(1, rejected + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log((n - k + 1) / k))]) + np.arange(rejected + 1) * math.log(share / (1 - share))
    return float(np.exp(logs + n * math.log(1 - share)).sum())


def choose_cutoffs(measured: DataFrame, good: Column, stratum: Column, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> dict[str, dict[str, float]]:
    """For each stratum, the strictest cutoffs before the first that fail their test.

    The path is the same for all data (see PATH).  ``measured`` holds labelled rows.  The
    strata, being few, are counted in one aggregate.  A null stratum is one of its own,
    named "".
    """
    path = [dict.fromkeys(RULES, GRID[-1])]
    for rules, lowest in PATH:
        for cutoff in reversed(GRID):
            for name in rules:
                if lowest <= cutoff < path[-1][name]:
                    path.append(path[-1] | {name: cutoff})
    rejected = [F.sum(F.greatest(*[(F.expr(rule) > step[name]).cast("long") for name, rule in RULES.items()])).alias(f"step_{i}") for i, step in enumerate(path)]
    strata = measured.where(good).groupBy(F.coalesce(stratum, F.lit("")).alias("stratum")).agg(F.count("*").alias("n"), *rejected).collect()
    cutoffs: dict[str, dict[str, float]] = {}
    for row in strata:
        for i, step in enumerate(path):
            if row[f"step_{i}"] >= false_rejections * row.n or at_most(row[f"step_{i}"], row.n, false_rejections) > error / len(strata):
                break
            cutoffs[row.stratum] = step
    return cutoffs


def passes(cutoffs: dict[str, dict[str, float]], stratum: Column) -> Column:
    """Whether a measured row stays below every cutoff of its stratum."""
    ok = F.lit(True)
    for name, rule in RULES.items():
        known = [x for s, c in cutoffs.items() if name in c for x in (F.lit(s), F.lit(c[name]))]
        if known:
            ok = ok & F.coalesce(F.expr(rule) <= F.create_map(*known)[F.coalesce(stratum, F.lit(""))], F.lit(True))
    return ok
