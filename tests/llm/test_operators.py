"""Each text operator against a plain computation, on a made-up corpus with odd rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table, words
from txnflow.llm import blocks, bpe, common_lines, language_model, licenses, packing, quality, repeats, simhash, text_arrays, top_products, toxicity


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark).cache()


@pytest.fixture(scope="module")
def given(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_repeated_passages_go(docs, given):
    windows = Counter(tuple(w[i : i + 35]) for w in (words(t) for _, t in given) for i in range(len(w) - 34))
    expected = []
    for i, text in given:
        w = words(text)
        gone = {k for j in range(len(w) - 34) if windows[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        expected.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    rows = repeats.remove_repeats(docs).select("document.doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_common_lines_go(docs, given):
    lower = str.maketrans(common_lines.UPPER, common_lines.LOWER)
    key = lambda line: line.strip(common_lines.BLANKS).translate(lower)
    found = Counter(k for _, t in given for k in {key(line) for line in (t or "").split("\n")} if k)
    expected = []
    for i, text in given:
        lines = (text or "").split("\n")
        kept = [line for line in lines if found[key(line)] < 10]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    rows = common_lines.drop_common_lines(docs).select("document.doc_id", "n_lines", "n_dropped", "kept_text").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert any(r.n_dropped for r in rows)


def test_near_copies_share_a_component(docs, given):
    from xxhash import xxh64_intdigest

    prints = []
    for _, text in given:
        w = words(text, lower=True)
        shingles = [b" ".join(w[j : j + 3]) for j in range(len(w) - 2)] or [b" ".join(w)] * bool(w)
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in group:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 3) for p in prints]
    names = {g: min((i for (i, _), h in zip(given, group) if h == g and i is not None), default=None) for g in group}
    expected = [(i, p - (p >> 63 << 64), names[g]) for (i, _), p, g in zip(given, prints, group)]
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=str) == sorted(expected, key=str)


def test_near_copies_are_not_gathered_on_the_driver(spark, docs):
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    for found in (simhash.links(prints, 3), simhash.near_duplicates(docs)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows_at_once", [16, 4096])
def test_many_close_fingerprints_form_one_component(spark, monkeypatch, rows_at_once):
    """Also where an anchor has more fingerprints than one task compares at once."""
    monkeypatch.setattr(simhash, "ANCHOR_ROWS", rows_at_once)
    prints = [sum(1 << (5 * b) for b in range(9) if i >> b & 1) for i in range(512)]
    pairs = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3).collect()
    root = {p: p for p in prints}
    for _ in range(10):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    assert set(root.values()) == {0}
    if rows_at_once > 512:  # at most one link per fingerprint and anchor
        assert len(pairs) <= 512 * 32


def test_language_model_knows_exact_counts(docs, given):
    trains = F.coalesce(F.col("doc_id") % 4 != 0, F.lit(True))
    tokens = {i: [*words(t, lower=True), None] for i, t in given}
    counts = Counter(w for i, t in given if i is None or i % 4 for w in [*words(t, lower=True), None])
    n, v = sum(counts.values()), len(counts)
    rows = language_model.score_texts(docs, trains).collect()
    assert len(rows) == len(given)
    for r in rows:
        own = tokens[r.document.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own), rel_tol=1e-9)
        assert r.score <= 0


def test_rare_word_runs_count_in_a_large_corpus(spark):
    rng = np.random.default_rng(11)
    rows = [" ".join(f"w{x}" for x in rng.integers(0, 50, 3000)) for _ in range(100)] + ["blue moon rising", "a blue moon", "", "the blue moon rising w1 w2 unseen"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    tokens, held_out = [["<s>", *t.split(), "</s>"] for t in rows], len(rows) - 1
    counts = Counter(tuple(t[i : i + n]) for t in tokens[:held_out] for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total, distinct = sum(len(t) - 1 for t in tokens[:held_out]), len({k for k in counts if len(k) == 1}) - 1

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + language_model.ADDED) / (total + language_model.ADDED * (distinct + 1))
        return (counts[gram] + language_model.PRIOR * chance(gram[1:])) / (counts[gram[:-1]] + language_model.PRIOR)

    for r in language_model.score_texts(docs, F.col("doc_id") != held_out).where(f"document.doc_id >= {held_out - 4}").collect():
        t = tokens[r.document.doc_id]
        assert math.isclose(r.score, sum(math.log10(chance(tuple(t[max(0, i - 2) : i + 1]))) for i in range(1, len(t))), rel_tol=1e-9)


def test_full_blocks_hold_neighbours_up_to_a_limit(spark):
    sizes = [0, 10, 900, 10, 5000, 10, None, 300, 300, 300, 300]
    docs = spark.createDataFrame([(i, None if n is None else "x" * n) for i, n in enumerate(sizes)], "doc_id long, text string").coalesce(1)
    rows = blocks.in_full_blocks(docs, "text", limit=1200).collect()
    dealt = {}
    for r in rows:
        dealt.setdefault(r.block, []).append(r.document.doc_id)
    assert sorted(dealt.values()) == [[0, 1, 2, 3], [4], [5, 6, 7, 8], [9, 10]]


def test_automaton_probabilities_add_up():
    words_, counts = np.array([1, 2, 3, 4], np.uint64), np.array([10, 10, 40, 30])
    pairs = (np.array([0 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2]), np.array([8, 25, 20]))
    model = language_model.Automaton(words_, counts, [pairs], 80, 3)
    single = (counts + 0.1) / (80 + 0.1 * 4)
    single[0] = 1 - single[1:].sum()  # all other words
    for state in range(5):
        _, chances = model.read(np.full(4, state), np.array([-1, 1, 2, 3]), np.log10(single))
        assert math.isclose((10**chances).sum(), 1, rel_tol=1e-6)


def test_ids_match_the_tokenizers_library_and_decode(docs, given):
    from tokenizers import Tokenizer

    path = vocabulary()
    library, odd = Tokenizer.from_file(path), ["don't 's'll", "a  b\n\n c", "x<|endoftext|>y", "aaaaaaa ²½", "😀 　 z"]
    extra = docs.sparkSession.createDataFrame([(-1 - i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    rows = bpe.decode(bpe.encode(docs.select("doc_id", "text").union(extra), path), path).collect()
    assert len(rows) == len(given) + len(odd)
    for r in rows:
        assert r.ids == library.encode(r.document.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.document.text or "")


def test_decoding_in_the_same_pass(docs):
    long = docs.sparkSession.createDataFrame([(-1, "ab" * 500_000), (-2, None)], "doc_id long, text string")
    given = docs.select("doc_id", "text").union(long)
    twice = bpe.decode(bpe.encode(given, vocabulary()), vocabulary()).select("document.doc_id", "ids", "decoded").collect()
    once = bpe.encode(given, vocabulary(), keep=["doc_id"], and_decode=True)
    assert once.columns == ["document", "ids", "decoded"] and once.select("document.*").columns == ["doc_id"]
    assert sorted(map(repr, once.select("document.doc_id", "ids", "decoded").collect())) == sorted(map(repr, twice))


def test_long_texts_of_two_letters_have_different_hashes():
    """Made-up texts that polynomials modulo 2**64 can't tell apart."""
    for size in (1024, 2048):
        one = "".join("ab"[i.bit_count() % 2] for i in range(size))
        texts = text_arrays.texts_of(pa.array([one, one.translate(str.maketrans("ab", "ba")), one]))
        a, b, c = text_arrays.span_hashes(texts.data, texts.offsets[:-1], texts.offsets[1:])
        assert a == c and a != b


def test_packed_pieces_are_whole_and_powers_of_two(docs):
    path = vocabulary()
    ids = {r.document.doc_id: [*r.ids, 1] for r in bpe.encode(docs.dropDuplicates(["doc_id"]), path).collect()}
    rows = packing.pack(docs.dropDuplicates(["doc_id"]), path).collect()
    back: dict = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.length & (r.length - 1) == 0 and r.length <= 2048 and r.start == len(back.setdefault(r.document.doc_id, []))
        back[r.document.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    assert back == ids and len({r.sequence_id for r in rows}) == len(rows)


def test_top_products_are_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [(int(i), (rng.normal(size=8) * 10 ** rng.uniform(-1, 1)).tolist()) for i in range(400)]
    vectors += [(400, vectors[0][1]), (401, vectors[0][1]), (402, None), (None, vectors[1][1]), (403, [1.0, None] * 4), (404, [float("nan")] * 8), (420, [0.0] * 8)]
    table = spark.createDataFrame([(i, v, 0) for i, v in vectors], "vec_id long, embedding array<float>, score int")
    good = [(i, np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in vectors if i is not None and i not in (402, 403, 404)]
    expected = []
    for q, x in good:
        if q % 20 == 0:
            best = sorted((-int(x @ y), i) for i, y in good if i != q)[:10]
            expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_products.top_products(table, F.col("vec_id") % 20 == 0).collect())) == sorted(expected)


def test_a_query_id_with_an_invalid_row_uses_its_valid_one(spark):
    rows = [(0, [None, 1.0]), (0, [1.0, 2.0]), (20, [float("-inf"), 1.0]), (20, [2.0, 1.0]), (1, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_products.top_products(table, F.col("vec_id") % 20 == 0, k=1, scale=1).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 5), (20, 1, 1, 7)]


def test_license_templates(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "licensed under the apache license 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.0.": "",
        "Copyright (c) 2020 Some Body. All rights reserved.": "reserved",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "Released under the\nMIT License": "mit",
        "all rights": "",
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r.document.text: r.labels for r in licenses.find_licenses(rows).collect()} == cases
    assert [r.labels for r in licenses.find_licenses(spark.createDataFrame([(None,)], "text string")).collect()] == [""]


def test_common_notices_are_told_apart(spark):
    notice = "/* You can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation{} either version {} of the License */"
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: {}Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer. {}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
        the following disclaimer in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY"""
    third = "{}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
    isc = "Permission to use, copy, modify, and{} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    cases = {
        notice.format("", ";", "2"): "gpl,gpl-2.0",
        notice.format("", ",", "3"): "gpl,gpl-3.0",
        notice.format("Lesser ", ";", "2.1"): "gpl,lgpl-2.1",
        notice.format("Lesser ", ",", "3"): "gpl,lgpl-3.0",
        bsd.format("1. ", "2. ", ""): "bsd-2-clause",
        bsd.format("* ", "* ", third.format("* ")): "bsd-3-clause",
        bsd.format("1. ", "2. ", third.format("3. ")): "bsd-3-clause",
        bsd.format("1. ", "2. ", "").replace("must retain", "may retain"): "",
        isc.format("/or"): "isc",
        isc.format(""): "isc",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        "subject to the terms of the Mozilla Public License, version 1.1": "",
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r.document.text: r.labels for r in licenses.find_licenses(rows).collect()} == cases


def test_cutoffs_keep_their_promise(spark):
    assert math.isclose(quality.at_most(1, 10, 0.3), 0.7**10 + 10 * 0.3 * 0.7**9)
    rows = spark.range(4000).select(
        F.when(F.col("id") < 3900, "en").otherwise("de").alias("lang"), F.lit(100).alias("n_words"), F.lit(100).alias("word_chars"), (F.col("id") % 10).alias("n_symbols"),
        F.lit(10).alias("n_lines"), F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"), F.lit(0).alias("n_capitals"),
    )
    cutoffs = quality.choose_cutoffs(rows, F.lit(True), F.col("lang"))
    assert cutoffs["en"]["symbols"] == 0.1 and "de" not in cutoffs
    assert rows.where(~quality.passes(cutoffs, F.col("lang"))).count() == 0


def test_a_few_hundred_labels_give_cutoffs(spark):
    rows = spark.range(1200).select(
        F.concat(F.lit("l"), F.col("id") % 4).alias("lang"), F.lit(100).alias("n_words"), F.lit(100).alias("word_chars"), F.lit(0).alias("n_symbols"),
        F.lit(10).alias("n_lines"), (F.col("id") % 3).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"), F.lit(3).alias("n_capitals"),
    )
    cutoffs = quality.choose_cutoffs(rows, F.lit(True), F.col("lang"))
    assert sorted(cutoffs) == ["l0", "l1", "l2", "l3"]
    assert all(c["symbols"] == 0.02 and c["capitals"] == 0.05 and c["copied_lines"] == 0.2 for c in cutoffs.values())


def test_toxic_words_are_learned(spark):
    rng = np.random.default_rng(5)
    fill = lambda: [f"w{x}" for x in rng.integers(0, 300, 40)]
    rows = [(i, " ".join([*fill(), *(["badword", *fill()[:3], "rudeness"] if i % 5 == 0 else []), *fill()])) for i in range(1500)]
    docs = spark.createDataFrame(rows + [(None, None), (2000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 1500, 2)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.col("doc_id") % 3 != 0)
    found = {r.document.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((found[i] >= 0.5) == (i % 5 == 0) for i in range(1500)) and found[2000] < 0.5 and found[None] < 0.5


def test_every_telling_word_votes(spark):
    """Each toxic text has one of 40 made-up words that no clean text has."""
    rng = np.random.default_rng(6)
    fill = lambda: [f"w{x}" for x in rng.integers(0, 300, 20)]
    rows = [(i, " ".join(x for _ in range(3) for x in [*fill(), *([f"{i // 3 % 40:02d}rude"] if i % 3 == 0 else [])])) for i in range(1800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1800)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.col("doc_id") < 1500)
    found = toxicity.score(docs, model).where("document.doc_id >= 1500").collect()
    assert all((r.score >= 0.5) == (r.document.doc_id % 3 == 0) for r in found)


def test_empty_tables(spark):
    empty = table(spark, [])
    assert empty.count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for rows in (
        repeats.remove_repeats(empty), common_lines.drop_common_lines(empty), simhash.near_duplicates(empty), language_model.score_texts(empty, F.lit(True)),
        packing.pack(empty, vocabulary()), bpe.encode(empty, vocabulary()), licenses.find_licenses(empty), quality.measure(empty),
        toxicity.score(empty, toxicity.fit(empty, labels, F.lit(True))),
        top_products.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert rows.collect() == []
