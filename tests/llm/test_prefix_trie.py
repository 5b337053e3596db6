import hashlib
import random

import numpy as np
import pyarrow as pa

from feedsmith.llm import prefix_trie
from feedsmith.llm.prefix_trie import DoubleArray, prefix_nodes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_nodes(conversations):
    """Nodes by trying every prefix of every conversation."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        rows.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), sum(1 for p in members if p and p[:-1] == path), len(leaves),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def as_rows(conversations):
    return [(conv, k, role, text, "clash") for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]


def check(spark, conversations):
    turns = spark.createDataFrame(as_rows(conversations), "conv_id long, turn long, role string, text string, key string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_nodes(turns, ids).select(COLUMNS).collect()]
    assert sorted(got, key=str) == sorted(plain_nodes(conversations), key=str)


def test_same_nodes_as_trying_every_prefix(spark, monkeypatch):
    draw = random.Random(5)
    words = [("user", "a"), ("user", "bé😀"), ("assistant", "a"), ("", ""), ("assistant", "long " * 20)]  # made-up turns
    some = {draw.randrange(10**6): [draw.choice(words) for _ in range(draw.randrange(7))] for _ in range(150)}
    some |= {10**7 + k: [words[0], words[1]] for k in range(90)}  # one conversation many times
    some |= {10**8 + k: [words[0]] * k for k in (0, 1, 40)}
    check(spark, some)


def test_shared_beginnings_over_many_shards(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        check(spark, {k: [("user", "same")] * (k % 4) + [("assistant", str(k % 11))] * (k % 3) for k in range(120)})
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, "user", "lost"), (2, 5, "", "x"), (2, 9, "user", "")]
    got = prefix_nodes(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in got) == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)]
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_children_are_found_in_the_arrays():
    draw = np.random.default_rng(3)
    trie, placed = DoubleArray(), {}
    level = np.zeros(1, np.int64)
    for _ in range(6):
        parents, codes = [], []
        for parent in level:
            mine = draw.choice(500, draw.integers(1, 9), replace=False)
            parents += [parent] * len(mine)
            codes += mine.tolist()
        slots = trie.add_children(np.array(parents), np.array(codes))
        placed |= {(p, c): s for p, c, s in zip(parents, codes, slots)}
        level = draw.choice(slots, min(len(slots), 200), replace=False)
    assert len(set(placed.values())) == len(placed)
    assert all(trie.base[p] + c == s and trie.check[s] == p for (p, c), s in placed.items())


def test_a_long_conversation_and_a_wide_node():
    keys = [[b"a" * 16] * 3_000] + [[k.to_bytes(16, "big")] for k in range(2**100, 2**100 + 20_000)]
    paths = pa.table({"conv_id": pa.array(range(len(keys)), pa.int64()), "keys": pa.array(keys, pa.list_(pa.binary())), "chars": pa.array([[1] * len(k) for k in keys], pa.list_(pa.int32()))})
    report = pa.Table.from_batches(prefix_trie.shard_report(paths, 0)).to_pylist()
    assert sum(r["kind"] != prefix_trie.ENDS and bool(r["n_convs"]) for r in report) == 1 + 3_000 + 20_000
