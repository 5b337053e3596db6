"""Benchmark passages in documents, found by SimHash of item-sized windows.

Every benchmark item has a 64-bit SimHash of its five-word shingles. In a
document, every window of an item's length is looked at if it holds so many
shingles of such items that it can be similar enough, in whatever order they
stand. A window's fingerprint is compared with the
items of its length through four 16-bit blocks: fingerprints within
:data:`RADIUS` bits of each other agree up to a quarter of that in some block, so
no item in the radius is missed. What remains is decided by the exact weighted
similarity of the shingles, each counted as often as it occurs.

The benchmark is sent to the tasks in slices of bounded size. Documents are
neither shuffled nor written.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.llm.words import Span, spans
from feedsmith.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Differing bits at which two fingerprints are still compared in full. Texts of
#: similarity 0.8 differ in about 10 bits, and hardly ever in more than this.
RADIUS = 23
#: Fingerprints are compared in parts of so many pairs, to bound a task's memory.
PAIRS_AT_ONCE = 4_000_000
#: Characters of benchmark text that a task holds at once.
SLICE_CHARACTERS = 16_000_000


def _fingerprints(shingles: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle hashes."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(*shingles.shape, 8), axis=-1, bitorder="little")
    majority = bits.sum(axis=1, dtype=np.int32) * 2 > shingles.shape[1]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def _blocks_near(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints within ``radius`` bits, chosen by their 16-bit blocks first."""
    rows = max(1, PAIRS_AT_ONCE // max(len(b), 1))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(a), rows):
        part = a[start:start + rows]
        maybe = np.zeros((len(part), len(b)), dtype=bool)
        for block in range(4):
            x, y = ((v >> np.uint64(16 * block)).astype(np.uint16) for v in (part, b))
            maybe |= np.bitwise_count(x[:, None] ^ y[None, :]) <= radius // 4
        i, j = np.nonzero(maybe)
        near = np.bitwise_count(part[i] ^ b[j]) <= radius
        found.append((i[near] + start, j[near]))
    i, j = zip(*found)
    return np.concatenate(i), np.concatenate(j)


def _union(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers in any of the ranges, whose ends are included and whose starts ascend."""
    reach = np.maximum.accumulate(high)
    low = np.maximum(low, np.append(low[:1], reach[:-1] + 1))
    size = np.maximum(high - low + 1, 0)
    return np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)


def _similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


class Passages:
    """Benchmark items, ready to be looked for."""

    def __init__(self, texts: list[str | None]) -> None:
        anchors: dict[int, set[tuple[int, int]]] = defaultdict(set)
        by_size: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        item = 0
        for span in spans(pa.array(texts, type=pa.string()), lower=True):
            sizes = np.diff(span.first_word)
            for length in {min(SHINGLE_WORDS, int(n)) for n in sizes} - {0}:
                hashes, begin = span.window_hashes(length), span.windows(length)
                bounds = np.searchsorted(begin, span.first_word)
                for k in np.flatnonzero(np.minimum(sizes, SHINGLE_WORDS) == length):
                    own = hashes[bounds[k]: bounds[k + 1]]
                    by_size[int(sizes[k])].append((item + int(k), own))
                    anchors[length].update((h, int(sizes[k])) for h in own.tolist())
            item += span.documents
        self.items = {
            n: (np.array([k for k, _ in found]), _fingerprints(np.stack([h for _, h in found])), [Counter(h.tolist()) for _, h in found])
            for n, found in by_size.items()
        }
        self.anchors = {}
        for length, found in anchors.items():
            ordered = sorted(found)
            self.anchors[length] = np.array([h for h, _ in ordered], dtype=np.uint64), np.array([n for _, n in ordered])

    def _windows(self, span: Span, min_similarity: float) -> dict[tuple[int, int], np.ndarray]:
        """First words of the windows to look at, by item size and window size (smaller in a document shorter than the item)."""
        found: dict[tuple[int, int], np.ndarray] = {}
        for length, (hashes, sizes) in self.anchors.items():
            begin, values = span.windows(length), span.window_hashes(length)
            low = np.uint64(0xFFFFF)
            hint = np.zeros(1 << 20, dtype=bool)
            hint[hashes & low] = True
            maybe = np.flatnonzero(hint[values & low])
            left, right = (np.searchsorted(hashes, values[maybe], side=side) for side in ("left", "right"))
            count = right - left
            entry = np.arange(count.sum()) + np.repeat(left - np.cumsum(count) + count, count)
            every, its_size = np.repeat(begin[maybe], count), sizes[entry]
            for n in np.unique(its_size).tolist():
                word = every[its_size == n]
                document = span.document_of_word[word]
                first, last = span.first_word[document], span.first_word[document + 1]
                size = np.minimum(n, last - first)
                for m in np.unique(size[size >= length]).tolist():
                    own = word[size == m]
                    starts = _union(np.maximum(own - m + length, first[size == m]), np.minimum(own, last[size == m] - m))
                    shared = np.searchsorted(own, starts + m - length, side="right") - np.searchsorted(own, starts)
                    starts = starts[shared >= min_similarity * (n - length + 1) - 1e-9]
                    if len(starts):
                        found[n, m] = starts
        return found

    def find(self, span: Span, min_similarity: float) -> list[dict[int, tuple[float, int, int]]]:
        """For each document of the span: item → similarity, first word and words of the best window."""
        out: list[dict[int, tuple[float, int, int]]] = [{} for _ in range(span.documents)]
        by_word: dict[int, np.ndarray] = {}
        for (n, m), every in self._windows(span, min_similarity).items():
            length = min(n, SHINGLE_WORDS)
            if length not in by_word:
                by_word[length] = np.zeros(len(span.starts), dtype=np.uint64)
                by_word[length][span.windows(length)] = span.window_hashes(length)
            numbers, prints, weights = self.items[n]
            for at in range(0, len(every), 2000):
                starts = every[at: at + 2000]
                shingles = by_word[length][starts[:, None] + np.arange(m - length + 1)]
                for i, j in zip(*_blocks_near(_fingerprints(shingles), prints, RADIUS)):
                    similarity = _similarity(Counter(shingles[i].tolist()), weights[j])
                    if similarity >= min_similarity:
                        document = int(span.document_of_word[starts[i]])
                        first = int(starts[i] - span.first_word[document])
                        best = out[document].get(int(numbers[j]))
                        if best is None or similarity > best[0]:
                            out[document][int(numbers[j])] = (similarity, first, m)
        return out


def _slices(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Items of the benchmark, in parts that a task can hold."""
    items = benchmark.where("text is not null").select("item_id", "text")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = math.ceil(characters / SLICE_CHARACTERS)
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k).collect()
        yield [r.item_id for r in rows], [r.text for r in rows]


def with_benchmark_matches(documents: DataFrame, benchmark: DataFrame, text: str, name: str, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``documents`` with the benchmark items that ``text`` holds, as an array in column ``name``.

    Each entry has ``item_id``, ``similarity``, and ``first_word`` and ``words`` of
    the most similar window. A null or empty text or item matches nothing.
    """
    integral = isinstance(benchmark.schema["item_id"].dataType, T.IntegralType)
    parts = {"item_id": T.LongType() if integral else T.StringType(), "similarity": T.DoubleType(), "first_word": T.LongType(), "words": T.LongType()}
    entry = T.StructType([T.StructField(n, t) for n, t in parts.items()])
    kind = pa.struct([("item_id", pa.int64() if integral else pa.string()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("words", pa.int64())])

    def finder(sent: Broadcast) -> Callable[[Column], Column]:
        @F.arrow_udf(T.ArrayType(entry))
        def matches(column: pa.Array) -> pa.Array:
            ids, passages = sent.value
            rows = []
            for span in spans(column, lower=True):
                for own in passages.find(span, min_similarity):
                    rows.append([dict(zip(parts, (ids[k], *best))) for k, best in sorted(own.items())])
            return pa.array(rows, type=pa.list_(kind))

        return matches.asNondeterministic()  # else a filter on the result runs it twice

    found = F.array().cast(T.ArrayType(entry))
    for ids, texts in _slices(benchmark):
        sent = documents.sparkSession.sparkContext.broadcast((ids, Passages(texts)))
        found = F.concat(found, finder(sent)(F.col(text)))
    return documents.withColumn(name, found)


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, similarity, first_word, words``.

    One row per document row and item row. Documents have ``doc_id`` and ``text``,
    the benchmark a long or string ``item_id`` and ``text``; other columns are ignored.
    """
    found = with_benchmark_matches(documents.select("doc_id", "text"), benchmark, "text", "found")
    return found.select("doc_id", F.explode("found").alias("found")).select("doc_id", "found.*")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows that hold a benchmark item; columns stay as they are."""
    rows = documents.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return with_benchmark_matches(rows, benchmark, "text", "found").where(F.size("found") == 0).select("row.*")


def contaminated_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
