"""The trie of all conversation beginnings, with figures for each node.

Conversations that begin with the same turns share the nodes of those turns, so the
trie shows what a cache of common beginnings would save.  Conversations are sorted
by their turns and cut into shards of similar size.  A node whose conversations lie in
more than one shard begins one of the conversations at a cut: these nodes, the
skeleton, are few and known beforehand.  Each shard finishes all other nodes alone
and adds its part to the skeleton's, which one more aggregate puts together.

Turns are compared by 128-bit hashes.  The longest conversation needs about 40 bytes
per turn in one task.  Many equal conversations are spread over shards by their ids.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.session import shared_work_dir

#: Turns in a shard, about, and conversations looked at for each cut between shards.
SHARD_TURNS, SAMPLED = 1 << 18, 32
#: Cuts are made within the first so many turns.
CUT_TURNS = 64
KEY_BYTES = 16

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SHARD_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node long, parent_node long, shard long, last_bytes long, ends string"
)


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """One row per conv_id with its turns in order, as the array ``path`` of (key, bytes).

    ``key`` is a hash of role and text, ``bytes`` the UTF-8 length of the text.  A null
    turn number comes first; null roles and texts count as empty.  Turns with one number
    are ordered by role, the text's first 32 characters and the hash.  Rows without
    a conv_id belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 32).alias("lead"), key.alias("key"), F.octet_length(text).cast("long").alias("bytes"))
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("t"))
    in_order = F.array_sort(F.collect_list("t"), lambda a, b: F.when(a < b, -1).when(a > b, 1).otherwise(0))
    return turns.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t["key"], t["bytes"])).alias("path"))


def packed(paths: DataFrame) -> DataFrame:
    """Each path as one binary value that sorts like its turns, next to the binary array of their lengths."""

    def pack(batches):
        for batch in batches:
            path = batch.column("path")
            turns, first = path.flatten(), np.concatenate([[0], np.cumsum(path.value_lengths().to_numpy(zero_copy_only=False))]).astype(int)
            keys, sizes = b"".join(turns.field("key").to_pylist()), turns.field("bytes").to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
            spans = list(zip(first[:-1], first[1:]))
            yield pa.record_batch({
                "conv_id": batch.column("conv_id"),
                "path": pa.array([keys[a * KEY_BYTES : b * KEY_BYTES] for a, b in spans], pa.binary()),
                "sizes": pa.array([sizes[a * 8 : b * 8] for a, b in spans], pa.binary()),
            })

    return paths.select("conv_id", "path").mapInArrow(pack, "conv_id long, path binary, sizes binary")


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at the beginning."""
    n, most = 0, min(len(a), len(b)) // KEY_BYTES
    while n < most and a[n * KEY_BYTES : (n + 1) * KEY_BYTES] == b[n * KEY_BYTES : (n + 1) * KEY_BYTES]:
        n += 1
    return n


class Skeleton:
    """The trie of the paths at which shards are cut.

    ``cuts`` are (path, conv_id) in order; ``numbers[i]`` numbers the nodes along cut i,
    from the root (0) on; ``parents`` has each node's parent.
    """

    def __init__(self, cuts: list[tuple[bytes, int]]):
        self.cuts, self.numbers, self.parents = cuts, [], [-1]
        before, numbers = b"", [0]
        for path, _ in cuts:
            numbers = numbers[: shared_turns(before, path) + 1]
            while len(numbers) <= len(path) // KEY_BYTES:
                self.parents.append(numbers[-1])
                numbers.append(len(self.parents) - 1)
            self.numbers.append(numbers)
            before = path

    def bounds(self, shard: int) -> list[tuple[bytes, list[int]]]:
        """The cuts on both sides of a shard; at the ends of the table, just the root."""
        return [(self.cuts[i][0], self.numbers[i]) if 0 <= i < len(self.cuts) else (b"", [0]) for i in (shard - 1, shard)]

    def table(self) -> pa.Table:
        """Each node with its parent, depth, number of children here, and the nodes from itself up to the root."""
        up: list[list[int]] = []
        for node, parent in enumerate(self.parents):
            up.append([node, *(up[parent] if parent >= 0 else [])])
        children = np.bincount(np.array(self.parents[1:], int), minlength=len(up))
        return pa.table({
            "node": pa.array(range(len(up)), pa.int64()), "parent_node": pa.array([p if p >= 0 else None for p in self.parents], pa.int64()),
            "depth": pa.array([len(u) - 1 for u in up], pa.int64()), "inner": pa.array(children, pa.int64()), "up": pa.array(up, pa.list_(pa.int64())),
        })


def choose_cuts(paths: DataFrame) -> Skeleton:
    """Cut the packed paths into shards of about SHARD_TURNS turns, from a sample of at most SAMPLED per shard or so."""
    turns = F.octet_length("path") / KEY_BYTES
    total = paths.agg(F.count("*").alias("n"), F.sum(turns).alias("turns")).first()
    shards = max(paths.sparkSession.sparkContext.defaultParallelism, math.ceil((total.turns or 0) / SHARD_TURNS))
    every = max(1, total.n // (shards * SAMPLED))
    picked = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0)
    rows = picked.select(F.substring("path", 1, CUT_TURNS * KEY_BYTES).alias("path"), "conv_id", turns.alias("turns")).collect()
    rows = sorted((bytes(r.path), r.conv_id, r.turns + 1) for r in rows)
    reached = np.cumsum([r[2] for r in rows])
    at = np.searchsorted(reached, reached[-1] * np.arange(1, shards) / shards) if rows else []
    return Skeleton([rows[i][:2] for i in np.unique(at)])


def shard_nodes(shard: int, rows: list[tuple[bytes, int, bytes]], skeleton: Skeleton) -> pa.Table:
    """All nodes of one shard's rows (path, conv_id, sizes): finished ones, and this shard's part of the skeleton's."""
    (low, low_numbers), (high, high_numbers) = skeleton.bounds(shard)
    depth, parent, node, last_bytes, ends = [], [], [], [], []
    conv, convs, children, leaves, saved = [], [], [], [], []
    line: list[int] = []  # the nodes along the current path

    def close(to: int) -> None:
        """Finish the nodes of the current path below the first ``to``, and add each to its parent."""
        while len(line) > to:
            i = line.pop()
            if not line:
                return  # the root is always part of the skeleton
            up = line[-1]
            conv[up] = min(conv[up], conv[i])
            convs[up] += convs[i]
            if node[i] is None:
                leaves[i] = leaves[i] or 1
                saved[i] += (convs[i] - 1) * last_bytes[i]
                children[up] += 1
                leaves[up] += leaves[i]
                saved[up] += saved[i]

    before = b""
    for path, conv_id, sizes in sorted(rows):
        close(shared_turns(before, path) + 1)
        turns = len(path) // KEY_BYTES
        if len(line) <= turns:
            lengths, on_low, on_high = np.frombuffer(sizes, np.int64).tolist(), shared_turns(path, low), shared_turns(path, high)
            for d in range(len(line), turns + 1):
                depth.append(d)
                parent.append(line[-1] if d else None)
                node.append(low_numbers[d] if d <= on_low else high_numbers[d] if d <= on_high else None)
                last_bytes.append(lengths[d - 1] if d else 0)
                ends.append([])
                conv.append(conv_id)
                for column in (convs, children, leaves, saved):
                    column.append(0)
                line.append(len(depth) - 1)
        conv[line[-1]] = min(conv[line[-1]], conv_id)
        convs[line[-1]] += 1
        ends[line[-1]].append(str(conv_id))
        before = path
    close(0)

    joined = [",".join(ids) for ids in ends]
    above = [None if p is None else node[p] for p in parent]
    return pa.table({
        "conv_id": conv, "depth": depth, "parent_conv_id": pa.array([None if p is None or a is not None else conv[p] for p, a in zip(parent, above)], pa.int64()),
        "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": pa.array([hashlib.sha256(ids.encode()).hexdigest() if n is None else None for ids, n in zip(joined, node)], pa.string()),
        "node": pa.array(node, pa.int64()), "parent_node": pa.array(above, pa.int64()), "shard": [shard] * len(node), "last_bytes": last_bytes,
        "ends": pa.array([ids if n is not None else None for ids, n in zip(joined, node)], pa.string()),
    })


def digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from lists of ids (node, shard, ends) in order of shard; a hash takes its lists one after the other."""

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for n, ids in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if n != node:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = n, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.record_batch([pa.array([n for n, _ in done], pa.int64()), pa.array([h for _, h in done], pa.string())], ["node", "ends_sha256"])
        if state:
            yield pa.record_batch([pa.array([node], pa.int64()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "shard").select("node", "ends").mapInArrow(digest, "node long, ends_sha256 string")


def whole_skeleton(parts: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Put the skeleton's nodes together from the shards' parts, one row per node with its number."""
    nodes = parts.sparkSession.createDataFrame(skeleton.table())
    add = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    own = parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("last_bytes").alias("last_bytes"), *add).join(nodes, "node")
    own = own.withColumn("n_children", F.col("n_children") + F.col("inner"))
    # What each node adds to those above it: leaves and savings below it that shards finished, and its own.
    adds = own.select(
        F.explode("up").alias("node"), (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("last_bytes")).alias("saved_tokens"),
    )
    sums = adds.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    parents = own.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    out = own.drop("n_leaves", "saved_tokens").join(sums, "node").join(parents, "parent_node", "left")
    out = out.join(digests(parts.where("ends <> ''").select("node", "shard", "ends")), "node", "left")
    return out.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of a conversation, from rows of (conv_id, path) as ``conversation_paths`` gives.

    A node of depth d stands for the conversations (its members) that begin with the
    same d turns; the root, at depth 0, for all.  Columns: ``conv_id``, the smallest
    member; ``depth``; ``parent_conv_id``, that of the node above (null for the root);
    ``n_convs``, the members; ``n_children``; ``n_leaves``, the childless nodes from
    here down; ``saved_tokens``, the bytes of text that repeat in nodes from here down:
    each node's last text once for every member but one; and ``ends_sha256``, a hash of
    the ascending, comma-joined ids of members with no further turn.  No conversations,
    no nodes.
    """
    spark, folder = paths.sparkSession, shared_work_dir(paths.sparkSession)
    packed(paths).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    skeleton = choose_cuts(paths)
    sent = spark.sparkContext.broadcast(skeleton)

    def deal(batches):
        cuts = sent.value.cuts
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            yield pa.record_batch([pa.array([bisect_right(cuts, key) for key in keys], pa.int64()), *batch.columns], ["shard", *batch.schema.names])

    def finish(table):
        rows = zip(*(table.column(c).to_pylist() for c in ("path", "conv_id", "sizes")))
        return shard_nodes(table.column("shard")[0].as_py(), list(rows), sent.value)

    dealt = paths.mapInArrow(deal, "shard long, conv_id long, path binary, sizes binary")
    dealt.groupBy("shard").applyInArrow(finish, SHARD_SCHEMA).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    inner = whole_skeleton(nodes.where("node is not null"), skeleton)
    inner.select(*COLUMNS, "node").write.parquet(f"{folder}/skeleton")
    inner = spark.read.parquet(f"{folder}/skeleton")
    above = inner.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("above"))
    rest = nodes.where("node is null").join(above, "parent_node", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return rest.select(COLUMNS).unionByName(inner.select(COLUMNS))
