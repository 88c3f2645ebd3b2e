"""The conversation trie, source mixes and target sampling against plain computations on made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import LOWER, table, words
from txnflow.llm import prefix_trie, queries, source_mix, target_sampling


def chats() -> list[tuple]:
    """Made-up chats: copies, branches, a long one, nulls and repeated rows."""
    rng = np.random.default_rng(4)
    rows = [(i, t, "user" if t % 2 == 0 else "bot", f"é{rng.integers(0, 3)}") for i in range(60) for t in range(rng.integers(0, 6))]
    rows += [(100 + i, t, "user", "same") for i in range(40) for t in range(3)] + [(200, t, "user", f"t{t % 7}") for t in range(300)]
    return rows + [(300, None, None, None), (300, 0, "user", "x"), (300, 0, "user", "x"), (301, 1, "", None), (None, 0, "user", "lost")]


def plain_trie(turns_of: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(set), Counter(), Counter()
    for conv in sorted(turns_of):
        path = tuple(turns_of[conv])
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
            children[path[: max(0, d - 1)]] |= {path[:d]} - {()}
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
    ends = {p: ",".join(str(c) for c in own if len(turns_of[c]) == len(p)) for p, own in members.items()}
    return [
        (own[0], len(p), members[p[:-1]][0] if p else None, len(own), len(children[p]), leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
        for p, own in members.items()
    ]


@pytest.mark.parametrize("shard_turns", [16, 1 << 18])
def test_trie_equals_a_plain_one(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    given = spark.createDataFrame([(*r, "x") for r in chats()], "conv_id long, turn long, role string, text string, path string")
    turns_of = defaultdict(list)
    for conv, turn, role, text in sorted((r for r in chats() if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns_of[conv].append((role or "", text or ""))
    found = prefix_trie.prefix_trie(prefix_trie.conversation_paths(given)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_trie(turns_of), key=str)


def test_registered_trie_shares_openings(spark, scratch_dir):
    own = defaultdict(list)
    for conv, turn, role, text in sorted((r for r in chats() if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[conv].append((role or "", text or ""))
    spark.createDataFrame(chats(), "conv_id long, turn long, role string, text string").write.parquet(f"{scratch_dir}/conversations.parquet")
    shared = {c: zlib.crc32(str(c).encode()) % 9 for c in own}
    rebuilt = {c: own.get(c - c % 5, [])[: shared[c]] + turns[shared[c] :] for c, turns in own.items()}
    found = queries.conversation_trie(spark, scratch_dir).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_trie(rebuilt), key=str)


def test_seats_go_to_the_highest_quotients():
    rng = np.random.default_rng(2)
    for _ in range(200):
        votes, seats = rng.integers(0, 50, rng.integers(1, 9)).tolist(), int(rng.integers(0, 60))
        limits = rng.integers(0, 30, len(votes)).tolist()
        held = [0] * len(votes)
        for _ in range(seats):
            free = [i for i, v in enumerate(votes) if v and held[i] < limits[i]]
            if free:
                held[max(free, key=lambda i: (votes[i] / (2 * held[i] + 1), -i))] += 1
        assert source_mix.apportion(votes, seats, limits) == held


def test_targets_stop_at_the_most_a_source_gives():
    assert source_mix.targets_of([10, 100, 100], [5, 2, 1], 210, 3) == [30, 120, 60]
    assert source_mix.targets_of([0, 0], [1, 1], 0, 3) == [0, 0]


@pytest.mark.parametrize("shard_docs", [8, 1 << 16])
def test_sources_come_near_their_targets(spark, monkeypatch, shard_docs):
    monkeypatch.setattr(source_mix, "SHARD_DOCS", shard_docs)
    rng = np.random.default_rng(8)
    rows = [(i, "w " * int(rng.integers(0, 400)), ["a", "b", "B", None, "tiny"][min(4, i % 9)]) for i in range(300)] + [(300, None, "a"), (None, "x y", "a"), (301, "z " * 30_000, "b")]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, source string, shard string, size int")
    weigh = lambda sources: [5, 2, 1, 5, 2][: len(sources)]
    mix = source_mix.mix_sources(docs, weigh).collect()
    sizes = {i: len(words(t)) for i, t, _ in rows}
    assert sorted((r.doc_id, r.size) for r in mix if r.doc_id is not None) == sorted((i, n) for i, n in sizes.items() if i is not None)
    assert all(0 <= r.taken <= 3 * r.size for r in mix) and math.isclose(sum({r.source: r.target for r in mix}.values()), sum(sizes.values()))
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3 * source_mix.BLOCK_WORDS * (1 + len(own) / min(shard_docs, len(own)))
    assert sorted(source_mix.mix_sources(docs.repartition(5), weigh).collect(), key=str) == sorted(mix, key=str)


def test_checksums_of_spans():
    data = np.random.default_rng(1).integers(0, 256, 9000).astype(np.uint8)
    length = np.array([*range(1, 200), 1000, 4096, 8000])
    start = np.arange(len(length)) * 3
    assert target_sampling.crc32_of(data, start, start + length).tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(start, length)]


def features(text: str | None, run: int) -> list[bytes]:
    found = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().translate(LOWER))
    return [b" ".join(found[i : i + n]) for n in range(1, run + 1) for i in range(len(found) - n + 1)]


@pytest.mark.parametrize("run", [1, 2])
def test_sample_equals_a_plain_one(spark, run):
    docs = table(spark)
    target = [None, "", "alpha gamma the", "of the x" * 9, "a" * 300]
    corpus, wanted = Counter(), Counter()
    bucket = lambda f: zlib.crc32(f) % 1000
    given = [(r.doc_id, features(r.text, run), len(features(r.text, 1))) for r in docs.collect()]
    for _, own, _ in given:
        corpus.update(map(bucket, own))
    for text in target:
        wanted.update(map(bucket, features(text, run)))
    s, t, expected = corpus.total(), wanted.total(), []
    for i, own, n in given:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 1000) / ((corpus[b] + 1) * (t + 1000)))) for b in map(bucket, own)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    best = sorted((e for e in expected if e[4] >= 20), key=lambda e: (-e[3], e[0] is None, e[0] or 0))
    drawn = {e[0]: k + 1 for k, e in enumerate(best[: 50 * len(best) // 100])}
    rows = target_sampling.sample_like(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=50, run=run, buckets=1000).collect()
    found = sorted((tuple(r)[:4] for r in rows), key=str)
    assert found == sorted((e[:4] for e in expected), key=str)
    assert sorted(r.rank for r in rows if r.rank) == list(range(1, len(best) * 50 // 100 + 1))
    assert all(drawn[r.doc_id] == r.rank or [e[0] for e in best].count(r.doc_id) > 1 for r in rows if r.rank)


def test_empty_tables_give_nothing(spark):
    docs = table(spark, [])
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.conversation_paths(none)).collect() == []
    assert source_mix.mix_sources(docs.withColumn("source", F.lit("x")), lambda s: [1] * len(s)).collect() == []
    assert target_sampling.sample_like(docs, docs).collect() == []
