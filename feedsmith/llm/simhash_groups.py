"""Near-duplicate documents by SimHash, found through Golay-code keys.

A document's 64-bit fingerprint sums up its word shingles. Two documents are
linked when their fingerprints differ in at most four bits, and groups are the
connected components of those links.

**Candidates.** A fingerprint is cut into four segments of 16 bits. Four
differing bits fall on the segments in one of three ways, and each way makes
two fingerprints share a key of one kind:

* two segments are equal: the key is that pair of segments;
* one segment is equal and no other differs in more than two bits: the key is
  that segment and a Golay codeword near the next one;
* every segment differs in one bit: the key is a codeword near the first and
  one near the second segment. Here one side needs its nearest codewords only.

So no link is missed, and each key has 24 to 32 bits of its own.

**Skew.** Equal fingerprints are one node, however many documents share them.
Fingerprints under one key are compared inside the task that holds the key, and
only a spanning forest of their links leaves it. A key with more fingerprints
than a task should hold is dealt out again as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.components import connected_components
from feedsmith.llm.golay import nearby_codewords
from feedsmith.llm.words import Span, spans
from feedsmith.session import materialize
from feedsmith.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints of one key that a task compares at once.
BLOCK = 4096


def _shingles(span: Span, size: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Words joined by single spaces, each shingle's byte range there, and each document's first shingle."""
    lengths = span.ends - span.starts
    at = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int(lengths.sum()) + len(lengths), 0x20, dtype=np.uint8)
    joined[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)] = span.data[span.is_word]
    words = np.diff(span.first_word)
    shingles = np.where(words == 0, 0, np.maximum(words - size + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(bounds[-1]) + np.repeat(span.first_word[:-1] - bounds[:-1], shingles)
    last = np.minimum(first + size, np.repeat(span.first_word[1:], shingles)) - 1
    return joined.tobytes(), at[first], at[last] + lengths[last], bounds


def simhash(texts: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Unsigned 64-bit fingerprint of each text.

    Shingles are ``size`` lower-cased (A-Z) words joined by spaces, repeats
    included; a text with fewer words is one shingle. A bit is set if it is
    set in more than half of the shingles' XXH64 hashes. No words: 0.
    """
    out, digest = [np.zeros(0, np.uint64)], xxhash.xxh64_intdigest
    for span in spans(texts, lower=True):
        joined, begin, end, bounds = _shingles(span, size)
        values = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(begin.tolist(), end.tolist())), np.uint64, len(begin))
        bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        set_bits = np.zeros((span.documents, 64), dtype=bool)
        for k in range(span.documents):
            own = bits[bounds[k]: bounds[k + 1]]
            set_bits[k] = own.sum(axis=0, dtype=np.int64) * 2 > len(own)
        out.append(np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel())
    return np.concatenate(out)


def with_fingerprint(documents: DataFrame, text: str = "text", size: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """``documents`` with the fingerprint of ``text`` as a (signed) long."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(simhash(texts, size).view(np.int64))

    return documents.withColumn(name, fingerprint(F.col(text)))


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, and the index of the fingerprint that each key belongs to.

    The lowest bit of a key is 1 where the key only has to meet keys that end in 0.
    """
    near, filled = nearby_codewords()
    segment = [(fingerprints >> np.uint64(16 * k) & np.uint64(0xFFFF)).astype(np.int64) for k in range(4)]
    rows = np.arange(len(fingerprints))
    keys, owners, kind = [], [], 0

    def add(values: np.ndarray, rows: np.ndarray, probe: np.ndarray | int = 0) -> None:
        keys.append((values | kind << 32) << 1 | probe)
        owners.append(rows)

    for a, b in combinations(range(4), 2):
        add(segment[a] << 16 | segment[b], rows)
        kind += 1
    for a in range(4):
        b = segment[(a + 1) % 4]
        for column in range(6):
            has = filled[b] > column
            add((segment[a] << 12 | near[b, column])[has], rows[has])
        kind += 1
    first, second = segment[0], segment[1]
    for i in range(6):
        for j in range(6):
            has = (filled[first] > i) & (filled[second] > j)
            add((near[first, i].astype(np.int64) << 12 | near[second, j])[has], rows[has], int(i + j > 0))
    return np.concatenate(keys), np.concatenate(owners)


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of ``a`` and ``b`` pairwise; ``root`` maps each place to the first of its tree."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (up := root[root]).tobytes() != root.tobytes():
            root = up


def _forest(groups: np.ndarray, probe: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near values of each group; groups lie together, probes last."""
    root, places, step = np.arange(len(groups)), np.flatnonzero(~probe), 1
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    while len(places):
        places = places[places + step < len(groups)]
        places = places[groups[places + step] == groups[places]]
        near = np.bitwise_count(values[places] ^ values[places + step]) <= max_bits
        near &= root[places] != root[places + step]
        pairs.append((places[near], places[near] + step))
        held += int(near.sum())
        step += 1
        if held > 500_000 or not len(places):
            root, held = _merge(root, *map(np.concatenate, zip(*pairs))), 0
            pairs = []
    joined = np.flatnonzero(root != np.arange(len(root)))
    return values[joined], values[root[joined]]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int, block: int | None) -> Iterator[pa.RecordBatch]:
    """Links under each key, from rows sorted by key. A key with over ``block`` values is handed back as ``later``."""

    def out(a: np.ndarray, b: np.ndarray, later: np.ndarray | None) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(a.view(np.int64)), none if b is None else pa.array(b.view(np.int64)), none if later is None else pa.array(later)],
            names=["a", "b", "later"],
        )

    def work(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        groups = keys >> 1
        starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        sizes = np.diff(np.append(starts, len(groups)))
        large = np.repeat(sizes > block, sizes) if block else np.zeros(len(groups), bool)
        if large.any():
            yield out(values[large], None, keys[large])
        several = np.repeat(sizes > 1, sizes) & ~large
        yield out(*_forest(groups[several], (keys[several] & 1).astype(bool), values[several], max_bits), None)

    kept = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    passing = None  # a large key whose rows still arrive
    for batch in batches:
        keys = np.concatenate([kept[0], batch.column(0).to_numpy()])
        values = np.concatenate([kept[1], batch.column(1).to_numpy().view(np.uint64)])
        if passing is not None:
            cut = int(np.searchsorted(keys >> 1, passing, side="right"))
            if cut:
                yield out(values[:cut], None, keys[:cut])
            keys, values = keys[cut:], values[cut:]
            if not len(keys):
                kept = (keys, values)
                continue
            passing = None
        cut = int(np.searchsorted(keys >> 1, keys[-1] >> 1)) if len(keys) else 0
        if cut:
            yield from work(keys[:cut], values[:cut])
        kept = (keys[cut:], values[cut:])
        if block and len(kept[0]) > block:
            passing = int(kept[0][0] >> 1)
            yield out(kept[1], None, kept[0])
            kept = (kept[0][:0], kept[1][:0])
    if len(kept[0]):
        yield from work(*kept)


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` (4 at most) of each other.

    ``fingerprints`` has one long column of distinct values. Not every near pair
    is listed, but every near pair is connected through listed ones.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 20_000):
                values = batch.column(0).slice(begin, 20_000).to_numpy()
                keys, owners = golay_keys(values.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[owners])], names=["key", "value"])

    def compare(limit: int | None):
        return lambda batches: _links(batches, max_bits, limit)

    keys = fingerprints.mapInArrow(keyed, "key long, value long")
    found = materialize(
        keys.repartition(F.shiftright("key", 1)).sortWithinPartitions("key").mapInArrow(compare(block), "a long, b long, later long"),
        "near-links",
    )
    links = found.where("later is null").select("a", "b")
    later = found.where("later is not null").select(F.col("later").alias("key"), F.col("a").alias("value"))
    if later.isEmpty():
        return links
    # Large keys: every pair of blocks is a group of its own.
    group = F.shiftright("key", 1).alias("group")
    blocks = later.groupBy(group).agg(F.ceil(F.count("*") * 2 / block).alias("blocks"))
    own = F.pmod(F.xxhash64("value"), "blocks")
    pairs = (
        later.select("key", "value", group).join(blocks, "group")
        .select("key", "value", "blocks", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(F.xxhash64(F.shiftright("key", 1), F.least("own", "other"), F.greatest("own", "other")).alias("pair"), "key", "value")
    )
    key = F.shiftleft(F.shiftright("pair", 1), 1).bitwiseOR(F.col("key").bitwiseAND(1))
    more = (
        pairs.select(key.alias("key"), "value").repartition(F.shiftright("key", 1)).sortWithinPartitions("key")
        .mapInArrow(compare(None), "a long, b long, later long").select("a", "b")
    )
    return links.union(more)


def grouped(fingerprinted: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint, first``: the first fingerprint of its group, for all members but the first itself."""
    distinct = fingerprinted.select("fingerprint").distinct()
    found = connected_components(near_links(distinct, max_bits))
    return found.select(F.col("node").alias("fingerprint"), F.col("component").alias("first"))


def near_duplicate_groups(documents: DataFrame, max_bits: int = MAX_BITS, size: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. The
    fingerprint is 16 hexadecimal digits, ``component_id`` the smallest
    ``doc_id`` of the group. Null and empty texts have fingerprint 0 and form one
    group with their like. Repeated rows each give a row. A row without
    ``doc_id`` takes part and gets the smallest id of its group, or null if
    no row of the group has one.
    """
    found = materialize(with_fingerprint(documents.select("doc_id", "text"), size=size).drop("text"), "fingerprints")
    groups = grouped(found, max_bits)
    group = F.coalesce("first", "fingerprint").alias("group")
    members = found.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).join(groups, "fingerprint", "left").select("fingerprint", "smallest", group)
    named = members.join(members.groupBy("group").agg(F.min("smallest").alias("component_id")), "group").drop("group", "smallest")
    return found.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(documents: DataFrame, max_bits: int = MAX_BITS, size: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that with the smallest ``doc_id``.

    Rows without ``doc_id`` come last; of equal ids one row stays. Any other
    columns stay as they are, whatever their names.
    """
    row = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("text").alias("text"))
    marked = with_fingerprint(row, size=size).drop("text").withColumn("place", F.monotonically_increasing_id())
    held = materialize(marked, "fingerprinted")  # fixes the places
    groups = grouped(held, max_bits)
    first = F.min(F.struct(F.col("id").isNull(), "id", "place"))
    best = held.groupBy("fingerprint").agg(first.alias("best")).join(groups, "fingerprint", "left")
    stays = best.groupBy(F.coalesce("first", "fingerprint")).agg(F.min("best").alias("best")).select(F.col("best.place").alias("place"))
    return held.join(stays, "place", "left_semi").select("row.*")


def near_duplicate_groups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
