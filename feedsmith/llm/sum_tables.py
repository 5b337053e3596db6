"""Sums by 64-bit key over a whole corpus, in sorted files that tasks map into memory.

Tasks add up their own part first and hand on arrays, not rows. The keys are
spread evenly over all 64-bit values, so each file holds an equal range of them, and a
key that is frequent everywhere costs no more than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedsmith.llm.storage import new_file, open_file
from feedsmith.session import fresh_dir, materialize

#: Schema of the partial sums that :class:`PartialSums` makes.
PARTIAL = "bucket int, keys binary, sums binary"
#: Keys that a task gathers before it adds them up.
GATHERED = 3_000_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class PartialSums:
    """Adds up values by key within a task, and cuts the result into buckets of equal key ranges."""

    def __init__(self, buckets: int) -> None:
        self.edges = (np.arange(1, buckets, dtype=object) * (1 << 64) // buckets).astype(np.uint64)
        self._keys: list[np.ndarray] = []
        self._values: list[np.ndarray] = []
        self._held = 0

    def add(self, keys: np.ndarray, values: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        """``values`` has a column per sum; without it, keys are counted."""
        self._keys.append(keys)
        self._values.append(values if values is not None else np.ones((len(keys), 1)))
        self._held += len(keys)
        if self._held >= GATHERED:
            yield from self.finish()

    def finish(self) -> Iterator[pa.RecordBatch]:
        if self._held:
            keys, sums = _added(np.concatenate(self._keys), np.concatenate(self._values))
            bounds = np.concatenate([[0], np.searchsorted(keys, self.edges), [len(keys)]])
            for bucket, (a, b) in enumerate(zip(bounds, bounds[1:])):
                if a < b:
                    row = [[bucket], [_packed_keys(keys[a:b])], [_packed_sums(sums[a:b])]]
                    yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), *[pa.array(x, pa.binary()) for x in row[1:]]], names=["bucket", "keys", "sums"])
        self._keys, self._values, self._held = [], [], 0


def _packed_keys(keys: np.ndarray) -> bytes:
    """Differences of sorted keys, all first bytes before all second ones; these have long runs of zeros for the shuffle to compress."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked_keys(packed: pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _narrow(sums: np.ndarray) -> np.ndarray:
    """The sums in the smallest type that holds them exactly."""
    with np.errstate(invalid="ignore", over="ignore"):
        kind = next(t for t in "BHfd" if t == "d" or (sums.astype(t) == sums).all())
    return np.ascontiguousarray(sums, dtype=kind)


def _packed_sums(sums: np.ndarray) -> bytes:
    """Sums in their smallest type, after a letter for it."""
    narrow = _narrow(sums)
    return narrow.dtype.char.encode() + narrow.tobytes()


def _unpacked_sums(packed: pa.Buffer) -> np.ndarray:
    return np.frombuffer(packed, chr(packed[0]), offset=1).astype(np.float64)


def _added(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if values.shape[1] == 1 and (values == 1).all():
        unique, counts = np.unique(keys, return_counts=True)
        return unique, counts[:, None].astype(np.float64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(values[order], starts, axis=0)


@contextmanager
def _brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Lets Spark drop the shuffle files of each query when it ends; they are as large as the sums themselves."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def write_sums(
    partial: DataFrame, name: str, tally: int = 0, gathered: bool = False, combine: Callable[[np.ndarray], np.ndarray] | None = None
) -> DataFrame:
    """Add up partial sums and write a sorted file per bucket; returns the table of files.

    Each file stores its sums in the smallest type that holds them exactly; for most counts it has one or two bytes. The table
    has ``bucket``, ``path``, ``rows``, ``total`` of the first sum over all keys, and
    ``tally``: how many keys have a first sum of 1, 2, ... up to ``tally``. With ``gathered``,
    the tasks of ``partial`` already have all sums of a bucket together, and nothing is shuffled.
    ``combine`` makes the stored columns from those of the sums.
    """
    folder = fresh_dir(partial.sparkSession, name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, keys, sums = None, [], []

        def finish() -> pa.RecordBatch:
            own = np.concatenate(keys)
            unique, added = _added(own, np.concatenate(sums).reshape(len(own), -1))
            seen = np.bincount(np.minimum(added[:, 0], tally + 1).astype(np.int64), minlength=tally + 2)[1: tally + 1]
            stored = added if combine is None else combine(added)
            path, stream = new_file(folder, ".arrow")
            table = pa.table({"key": unique, **{f"sum{k}": _narrow(stored[:, k]) for k in range(stored.shape[1])}})
            with stream, pa.ipc.new_file(stream, table.schema) as sink:
                sink.write_table(table)
            return pa.RecordBatch.from_pylist([{"bucket": bucket, "path": path, "rows": len(unique), "total": float(added[:, 0].sum()), "tally": seen.tolist()}])

        for batch in batches:
            for b, k, s in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if b != bucket and keys:
                    yield finish()
                    keys, sums = [], []
                bucket = b
                keys.append(_unpacked_keys(k.as_buffer()))
                sums.append(_unpacked_sums(s.as_buffer()))
        if keys:
            yield finish()

    ordered = partial if gathered else partial.repartition("bucket").sortWithinPartitions("bucket")
    with _brief_shuffles(partial.sparkSession):
        return materialize(ordered.mapInArrow(write, "bucket long, path string, rows long, total double, tally array<long>"), f"{name}-files")


@lru_cache(maxsize=4096)
def mapped_columns(path: str) -> tuple[np.ndarray, ...]:
    """Keys and sums of a file; read from disk as they are used."""
    table = pa.ipc.open_file(open_file(path)).read_all().combine_chunks()
    return tuple(c.chunk(0).to_numpy() if c.num_chunks else np.zeros(0, np.uint64 if k == 0 else np.float64) for k, c in enumerate(table.columns))


class SumTable:
    """Looks keys up in the files of :func:`write_sums`. Small itself: one entry per file."""

    def __init__(self, files: DataFrame, buckets: int) -> None:
        rows = files.orderBy("bucket").select("bucket", "path", "rows", "total", "tally").collect()
        self.buckets = buckets
        self.paths = {r.bucket: r.path for r in rows}
        self.rows, self.total = sum(r.rows for r in rows), sum(r.total for r in rows)
        self.tally = [sum(x) for x in zip(*(r.tally for r in rows))]
        self.first = dict(zip(self.paths, np.cumsum([0, *(r.rows for r in rows)])[:-1].tolist()))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Place of each key among all keys (-1 if it isn't there), and its sums (0 if it isn't)."""
        order = np.argsort(keys)
        ordered = keys[order]
        bounds = np.concatenate([[0], np.searchsorted(ordered, PartialSums(self.buckets).edges), [len(keys)]])
        places, sums = np.full(len(keys), -1, dtype=np.int64), [np.zeros(len(keys)), np.zeros(len(keys))]
        for bucket, path in self.paths.items():
            a, b = bounds[bucket], bounds[bucket + 1]
            if a == b:
                continue
            own, *columns = mapped_columns(path)
            at = np.searchsorted(own, ordered[a:b])
            known = np.flatnonzero(at < len(own))
            known = known[own[at[known]] == ordered[a:b][known]]
            where, at = order[a:b][known], at[known]
            places[where] = self.first[bucket] + at
            for out, column in zip(sums, columns):
                out[where] = column[at]
        return places, sums

    def at(self, places: np.ndarray, column: int) -> np.ndarray:
        """Keys (``column`` 0) or sums (from 1) at places that :meth:`find` gave; 0 for negative ones."""
        order = np.argsort(places)
        ordered = places[order]
        out = np.zeros(len(places), dtype=np.float64 if column else np.uint64)
        for bucket, path in self.paths.items():
            values = mapped_columns(path)[column]
            a, b = np.searchsorted(ordered, [self.first[bucket], self.first[bucket] + len(values)])
            out[order[a:b]] = values[ordered[a:b] - self.first[bucket]]
        return out
