"""A small made-up corpus with odd rows, and a vocabulary-free way to run operators on it."""

from __future__ import annotations

import random

#: Extra columns carry names that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, block string, kept_text string, score string"
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def texts() -> list[str | None]:
    rng = random.Random(7)
    words = ["alpha", "Beta", "gamma,", "délta", "ÉPSILON", "the", "of", "x", "#tag", "don't", "  ", "\n", "\r\n", "日本", "a|b"]
    invent = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", str(rng.randint(0, 99))]) for _ in range(n))
    passage, line = invent(60), "A line that many share."
    out: list[str | None] = [None, "", " \t\n", "one", "one two", "\x00\x1c odd\x85 bytes", "same same same " * 50]
    out += [f"{invent(40)} {passage} {invent(30)}" for _ in range(4)]
    out += [f" {line.upper()} \n{invent(20)}" for _ in range(12)]
    whole = invent(300)
    out += [whole, whole, whole + " more", invent(20_000)]
    return out


def table(spark, rows: list[str | None] | None = None):
    rows = texts() if rows is None else rows
    data = [(i, t, "en", "x", "y", "z") for i, t in enumerate(rows)]
    return spark.createDataFrame(data + data[-2:-1] + ([(None, "no id here", None, None, None, None)] if rows else []), SCHEMA)


def words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.translate(LOWER) if lower else data).split()
