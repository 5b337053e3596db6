"""Conversations that share their first turns, as the nodes of a prefix trie.

A node stands for a sequence of first turns; its members are the conversations
that begin with it. The counts show how much a training run saves by processing
shared beginnings once.

Conversations are sorted by their turns and cut into shards, each a run of
neighbours in that order. A task packs a shard into a double array
(:class:`DoubleArray`) and reads the counts off it. Only nodes on the first or the
last path of a shard can have members in other shards. Their counts are merged
over all shards afterwards; all other nodes are finished within their shard. So a
beginning, or a whole conversation, that much of the table shares is spread over
many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.session import materialize

#: Turns and conversations at which a shard is closed; a task holds about 150 bytes for each.
SHARD_TURNS = 500_000

#: Conversation ids in one piece of the list that a hash is taken of.
PIECE_IDS = 1_000

NODE, EDGE, ENDS = 0, 1, 2

#: What a shard reports. NODE: a finished node; ``side`` and ``depth - 1`` give the place of its parent if that
#: one is merged later. EDGE: a node on the first (side 0) or last (side 1) path, without what lies deeper on the path.
#: ENDS: ids of conversations that end at such a node.
_REPORT = pa.schema([
    ("kind", pa.int32()), ("shard", pa.int64()), ("side", pa.int32()), ("depth", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("chars", pa.int64()), ("ends", pa.string()),
])
_REPORT_SQL = (
    "kind int, shard long, side int, depth long, key binary, parent_key binary, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, chars long, ends string"
)
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``conversations`` may name further ``conv_id`` values, of conversations without turns.
    Turns are ordered by ``turn``, null first, and equal numbers by a hash of their
    content; a repeated row is a turn of its own. A null role or text is the empty
    one. Rows without ``conv_id`` are left out. No conversations, no nodes.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (of the
    node one turn shorter; null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree, the node included), ``saved_tokens``
    (over the subtree, members beyond the first times characters of the node's last
    text) and ``ends_sha256`` (hash of the ascending, comma-joined ids of the
    conversations that end at the node).

    Turns are told apart by 128-bit hashes. A task holds a conversation as 20 bytes a turn.
    """
    paths = materialize(_paths(turns, conversations), "conversation-paths")
    shards = paths.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    report = materialize(shards.mapInArrow(_shard_reports, _REPORT_SQL), "conversation-nodes")
    merged = materialize(_merged_edges(report.where(F.col("kind") == EDGE)), "conversation-edges")

    places = report.where(F.col("kind") == EDGE).select("shard", "side", (F.col("depth") + 1).alias("depth"), "key")
    places = places.join(merged.select("key", F.col("conv_id").alias("above")), "key").drop("key")
    finished = report.where(F.col("kind") == NODE).withColumnRenamed("ends", "ends_sha256")
    below = finished.where("side is not null").join(places, ["shard", "side", "depth"]).withColumn("parent_conv_id", F.col("above"))
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    shared = (
        merged.join(above, "parent_key", "left").join(_end_hashes(report.where(F.col("kind") == ENDS)), "key", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return finished.where("side is null").select(columns).union(below.select(columns)).union(shared.select(columns))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns in order, as hashes with the lengths of the texts."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), key.alias("key"), F.length(text).alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None)))
    return (
        rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("t.key").alias("keys"), F.col("t.chars").alias("chars"))
    )


def _merged_edges(edges: DataFrame) -> DataFrame:
    """One row for each node that shards report in parts.

    What lies in a node's subtree is summed in two steps: each merged node counts on
    one of the paths that hold it, running sums go up each path, and a node adds up
    the sums of all paths through it.
    """
    nodes = edges.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.min(F.struct("shard", "side")).alias("home"),
    )
    children = nodes.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    nodes = nodes.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).select(
        "key", "parent_key", "depth", "conv_id", "n_convs", "n_children", "home",
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    nodes = materialize(nodes, "conversation-edges")
    up = Window.partitionBy("shard", "side").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    here = F.col("home") == F.struct("shard", "side")
    sums = (
        edges.select("key", "shard", "side", "depth").join(nodes.select("key", "home", "leaves", "saved"), "key")
        .select("key", F.sum(F.when(here, F.col("leaves")).otherwise(0)).over(up).alias("leaves"), F.sum(F.when(here, F.col("saved")).otherwise(0)).over(up).alias("saved"))
        .groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    )
    return nodes.drop("home", "leaves", "saved").join(sums, "key")


def _end_hashes(pieces: DataFrame) -> DataFrame:
    """Hash of each node's whole list of ids, read piece by piece in order."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for piece_key, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
                if piece_key == key:
                    digest.update(b",")
                else:
                    if key is not None:
                        done.append((key, digest.hexdigest()))
                    key, digest = piece_key, hashlib.sha256()
                digest.update(ends.encode())
            yield _two_columns(done)
        if key is not None:
            yield _two_columns([(key, digest.hexdigest())])

    def _two_columns(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["key", "ends_sha256"])

    ordered = pieces.select("key", "conv_id", "ends").repartition("key").sortWithinPartitions("key", "conv_id")
    return ordered.mapInArrow(hashes, "key binary, ends_sha256 string")


class DoubleArray:
    """A trie in two arrays: the child of slot ``s`` by code ``c`` is slot ``base[s] + c``, if ``check`` of that one is ``s``.

    Slot 0 is the root. ``check`` is -1 for a free slot.
    """

    def __init__(self) -> None:
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)
        self.check[0] = 0
        self._low = 1

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _free(self, start: int, count: int) -> np.ndarray:
        """The next ``count`` free slots."""
        width = 2 * count + 64
        while True:
            self._reach(start + width)
            found = np.flatnonzero(self.check[start:start + width] < 0)[:count]
            if len(found) == count:
                return found + start
            width *= 2

    def add_children(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Slots of new children; those of one parent stand together, and a parent comes in one call only."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(first, len(parents)))
        slots = np.empty(len(parents), np.int64)
        for k in np.flatnonzero(counts > 1):
            group = slice(first[k], first[k] + counts[k])
            slots[group] = self._fit(codes[group])
            self.check[slots[group]] = parents[group]
        only = first[counts == 1]
        if len(only):
            slots[only] = self._free(self._low, len(only))
            self._low = int(slots[only[-1]]) + 1
            self.check[slots[only]] = parents[only]
        self.base[parents[first]] = slots[first] - codes[first]
        return slots

    def _fit(self, codes: np.ndarray) -> np.ndarray:
        """The first place where all of a parent's children find free slots."""
        apart = codes - codes.min()
        start = self._low
        while True:
            for slot in self._free(start, 64):
                self._reach(int(slot + apart.max()) + 1)
                if (self.check[slot + apart] < 0).all():
                    return slot + apart
                start = int(slot) + 1


def _shard_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows + len(batch["keys"].flatten())
        if size >= SHARD_TURNS:
            yield from shard_report(pa.Table.from_batches(held), number)
            number, held, size = number + 1, [], 0
    if held:
        yield from shard_report(pa.Table.from_batches(held), number)


def shard_report(paths: pa.Table, shard: int) -> Iterator[pa.RecordBatch]:
    """Nodes of a run of sorted conversations; see ``_REPORT`` for the columns."""
    keys, chars = paths["keys"].combine_chunks(), paths["chars"].combine_chunks().flatten().to_numpy()
    convs, lengths = paths["conv_id"].to_numpy(), keys.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    turns = keys.flatten().dictionary_encode()
    raw = turns.indices.to_numpy()
    codes, known = np.full(len(turns.dictionary), -1, np.int64), 0  # in order of appearance, level by level, so that siblings are neighbours

    trie = DoubleArray()
    alive, state = np.arange(len(convs)), np.zeros(len(convs), np.int64)
    levels = [(np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([len(convs)]), np.zeros(1, np.int64))]
    depth = 0
    while len(alive := alive[lengths[alive] > depth]):
        turn, parent = raw[starts[alive] + depth], state[alive]
        first = np.flatnonzero(np.append(True, (turn[1:] != turn[:-1]) | (parent[1:] != parent[:-1])))
        fresh, place = np.unique(turn[first], return_index=True)
        fresh = fresh[np.argsort(place)]
        fresh = fresh[codes[fresh] < 0]
        codes[fresh] = known + np.arange(len(fresh))
        known += len(fresh)
        slots = trie.add_children(parent[first], codes[turn[first]])
        counts = np.diff(np.append(first, len(alive)))
        state[alive] = np.repeat(slots, counts)
        levels.append((slots, alive[first], counts, chars[starts[alive[first]] + depth].astype(np.int64)))
        depth += 1

    # Members of a node are neighbours: the first of them and their number tell all.
    size = len(trie.check)
    smallest, edge = np.zeros(size, np.int64), np.zeros(size, np.int8)  # edge: 1 on the first path, 2 on the last, 3 on both
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for slots, begin, counts, _ in levels:
        bounds = np.column_stack([begin, begin + counts]).ravel()
        smallest[slots] = np.minimum.reduceat(np.append(convs, convs[-1:]), bounds)[::2]
        edge[slots] = (begin == 0) + 2 * (begin + counts == len(convs))
    for slots, _, counts, length in reversed(levels):
        inner = edge[slots] == 0
        slots, above = slots[inner], trie.check[slots[inner]]
        leaves[slots] += children[slots] == 0
        saved[slots] += (counts[inner] - 1) * length[inner]
        for total, part in ((children, 1), (leaves, leaves[slots]), (saved, saved[slots])):
            np.add.at(total, above, part)

    slots, begin, counts, length = (np.concatenate(part) for part in zip(*levels))
    depths = np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])
    # Conversations that end at a node stand first among its members, by ascending id.
    final = np.flatnonzero(np.append(True, state[1:] != state[:-1]))
    ends = dict(zip(state[final].tolist(), zip(final.tolist(), np.append(final[1:], len(state)).tolist())))

    inner = np.flatnonzero(edge[slots] == 0)
    for part in np.split(inner, range(50_000, len(inner), 50_000)):
        at = slots[part]
        above = trie.check[at]
        merged = edge[above] > 0
        hashed = [hashlib.sha256(_joined(convs, *ends[s])).hexdigest() if s in ends else _NO_ENDS for s in at.tolist()]
        yield _report(
            NODE, shard, len(part), side=pa.array(np.where(edge[above] & 1, 0, 1), mask=~merged), depth=depths[part], conv_id=smallest[at],
            parent_conv_id=pa.array(smallest[above], mask=merged), n_convs=counts[part], n_children=children[at], n_leaves=leaves[at], saved_tokens=saved[at], ends=hashed,
        )
    by_depth = {}
    for k in np.flatnonzero(edge[slots]):
        by_depth.setdefault(int(depths[k]), []).append(k)
    for side in (0, 1):
        rows, key = [], None
        for level in range(len(levels)):
            k = next((k for k in by_depth.get(level, ()) if edge[slots[k]] & (side + 1)), None)
            if k is None:
                break
            above, slot = key, int(slots[k])
            key = b"" if level == 0 else hashlib.md5(above + turns.dictionary[int(raw[starts[begin[k]] + level - 1])].as_py()).digest()
            once = 0 if side and edge[slot] == 3 else 1  # a node on both paths counts on the first one
            rows.append((level, key, above, int(smallest[slot]), once * int(counts[k]), once * int(children[slot]), once * int(leaves[slot]), once * int(saved[slot]), int(length[k])))
            if once and slot in ends:
                start, stop = ends[slot]
                for at in range(start, stop, PIECE_IDS):
                    yield _report(ENDS, shard, 1, key=[key], conv_id=[int(convs[at])], ends=[_joined(convs, at, min(stop, at + PIECE_IDS)).decode()])
        names = ("depth", "key", "parent_key", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "chars")
        yield _report(EDGE, shard, len(rows), side=[side] * len(rows), **dict(zip(names, map(list, zip(*rows)))))


def _joined(convs: np.ndarray, start: int, stop: int) -> bytes:
    return ",".join(map(str, convs[start:stop].tolist())).encode()


def _report(kind: int, shard: int, count: int, **columns) -> pa.RecordBatch:
    columns |= {"kind": [kind] * count, "shard": [shard] * count}
    arrays = []
    for field in _REPORT:
        values = columns.get(field.name)
        if values is None:
            arrays.append(pa.nulls(count, field.type))
        else:
            arrays.append(values.cast(field.type) if isinstance(values, pa.Array) else pa.array(values, field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=_REPORT)
