"""Packing of examples into training sequences, as vector bin packing.

A sequence has three limits: tokens, segments (pieces of examples, each with its
own attention mask) and loss-bearing tokens. Each example is a vector of what it
takes of these. The next one placed is the one that fits and whose vector has the
largest dot product with what the sequence has left, so examples go where they
use up the limits evenly. Where examples may be cut, the rest of a sequence is
filled with the head of another example.

Each task packs its own part of the table, a few million tokens at a time, and
carries over what is not placed yet. No row is shuffled or gathered, and a lost
task packs its part again in the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.llm.tokens import encoder, tokenizer_json
from feedsmith.tables import read_table


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most; by default as many segments as tokens.

    ``shortest`` is the least length of a piece cut off to fill a sequence.
    """

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048
    shortest: int = 8


#: Tokens that a task gathers before it packs them.
POOL_TOKENS = 1_000_000
END_OF_DOCUMENT = 1


class Packer:
    """Places examples, given by their token counts, into sequences.

    ``add`` takes examples; ``full`` yields finished sequences, as lists of
    ``(example, start, length)``; ``rest`` yields those of what is left. With
    ``cut`` each sequence is filled, and the rest goes into sequences whose
    lengths are powers of two, so that they need no padding.
    """

    def __init__(self, limits: Limits = Limits(), cut: bool = True) -> None:
        self.limits, self.cut = limits, cut
        self.tokens = 0
        # Examples that need the same stand together, so a choice looks at each need once.
        self._needs = np.zeros((0, 3), np.int64)  # tokens, segments, loss-bearing tokens
        self._open = np.zeros(0, bool)  # needs that an example has
        self._waiting: list[list[tuple[int, int]]] = []  # example and where its rest begins
        self._group: dict[tuple[int, int], int] = {}

    def add(self, examples: np.ndarray, tokens: np.ndarray, loss_tokens: np.ndarray) -> None:
        if not self.cut and self.too_long(tokens, loss_tokens).any():
            raise ValueError("an example exceeds the limits of a sequence and may not be cut")
        if self.cut and (loss_tokens != tokens).any():
            raise ValueError("only examples whose tokens all bear loss can be cut")
        for example, need in zip(examples.tolist(), zip(tokens.tolist(), loss_tokens.tolist())):
            if need[0]:
                self._put(need, example, 0)

    def too_long(self, tokens: np.ndarray, loss_tokens: np.ndarray) -> np.ndarray:
        """Which examples no sequence can hold whole."""
        return (tokens > self.limits.tokens) | (loss_tokens > self.limits.loss_tokens)

    def _put(self, need: tuple[int, int], example: int, start: int) -> None:
        group = self._group.setdefault(need, len(self._waiting))
        if group == len(self._waiting):
            self._waiting.append([])
            if group == len(self._needs):
                self._needs = np.concatenate([self._needs, np.zeros((group + 64, 3), np.int64)])
                self._open = np.concatenate([self._open, np.zeros(group + 64, bool)])
            self._needs[group] = need[0], 1, need[1]
        self._waiting[group].append((example, start))
        self._open[group] = True
        self.tokens += need[0]

    def _sequence(self, capacity: int, shortest: int) -> list[tuple[int, int, int]]:
        size = np.array([capacity, self.limits.segments, min(capacity, self.limits.loss_tokens)])
        left, placed = size.copy(), []
        needs = self._needs[:len(self._waiting)]
        weights = needs / size**2
        open_ = self._open[:len(self._waiting)]
        while left.min() > 0 and open_.any():
            fits = open_ & (needs <= left).all(axis=1)
            if fits.any():
                k = int(np.argmax(np.where(fits, weights @ left, -1.0)))
                take = int(needs[k, 0])
            elif self.cut and min(left[0], left[2]) >= shortest:
                k = int(np.argmax(np.where(open_, needs[:, 0], -1)))
                take = int(min(left[0], left[2]))
            else:
                break
            whole, waiting = int(needs[k, 0]), self._waiting[k]
            # Of small equal examples, a quarter of what fits is placed at once.
            several = max(1, min(len(waiting), int((left[needs[k] > 0] // needs[k][needs[k] > 0]).min()) // 4))
            placed += [(example, start, take) for example, start in waiting[-several:]]
            example, start = waiting[-1]
            del waiting[-several:]
            open_[k] = bool(waiting)
            left -= several * np.array([take, 1, take if self.cut else needs[k, 2]])
            self.tokens -= several * whole
            if take < whole:
                self._put((whole - take, whole - take), example, start + take)
                break  # the sequence is full
        return placed

    def _tidy(self) -> None:
        if 2 * np.count_nonzero(self._open) < len(self._waiting):
            kept = np.flatnonzero(self._open)
            self._needs, self._open, self._waiting = self._needs[kept], self._open[kept], [self._waiting[k] for k in kept]
            self._group = {(int(t), int(loss)): k for k, (t, _, loss) in enumerate(self._needs)}

    def full(self) -> Iterator[list[tuple[int, int, int]]]:
        """Sequences from the pool, as long as it holds enough for a good choice."""
        while self.tokens >= 8 * self.limits.tokens:
            yield self._sequence(self.limits.tokens, self.limits.shortest)
            self._tidy()

    def rest(self) -> Iterator[list[tuple[int, int, int]]]:
        while self.tokens:
            if self.cut and self.tokens < self.limits.tokens:
                yield self._sequence(1 << (self.tokens.bit_length() - 1), 1)
            else:
                yield self._sequence(self.limits.tokens, self.limits.shortest)
            self._tidy()

    def held(self) -> set[int]:
        """Examples that are not placed in full."""
        return {example for waiting in self._waiting for example, _ in waiting}


def packed_documents(
    documents: DataFrame, limits: Limits = Limits(), tokenizer: str | None = None, with_ids: bool = True,
    loss_tokens: str | None = None, cut: bool = True,
) -> DataFrame:
    """All tokens of ``documents``, dealt into training sequences.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A document's
    tokens are those of its text and an end mark; null and empty texts have the end
    mark only. Every token is in exactly one piece. Returns a row per piece: ``doc_id``,
    ``start`` and ``length`` in the document, ``ids_crc32`` (of the ids as little-endian
    32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and,
    with ``with_ids``, the ids themselves as such bytes. ``tokenizer`` is a file's path.

    Without ``cut``, each document is one piece. One that exceeds the limits is in no
    sequence; its piece has a null ``sequence_id`` and ``offset``.
    ``loss_tokens`` then may name a column that says how many of a document's tokens, with
    the end mark, bear loss, such as those of the answer to a prompt. Null stands for all.
    """
    if loss_tokens is not None and cut:
        raise ValueError("documents with a column of loss-bearing tokens can't be cut")
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    longs = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([documents.schema["doc_id"], *[T.StructField(n, T.LongType()) for n in longs]])
    if with_ids:
        schema = schema.add("ids", T.BinaryType())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(definition.value).encode, Packer(limits, cut)
        held: dict[int, tuple[object, np.ndarray]] = {}
        sequence = TaskContext.get().partitionId() << 40
        seen, id_type = 0, None

        def rows(sequences: Iterator[list[tuple[int, int, int]]], placed: bool = True) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            docs, numbers, values = [], [], []
            for pieces in sequences:
                offset = 0
                for example, start, length in pieces:
                    doc, ids = held[example]
                    own = ids[start: start + length].tobytes()
                    docs.append(doc)
                    numbers.append((start, length, zlib.crc32(own), len(ids), *((sequence, offset) if placed else (None, None))))
                    values.append(own if with_ids else None)
                    offset += length
                sequence += 1
            if docs:
                columns = [pa.array(docs, type=id_type), *[pa.array(c, type=pa.int64()) for c in zip(*numbers)]]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(values, type=pa.binary())] * with_ids, names=schema.names)

        for batch in batches:
            id_type, encoded = batch.column(0).type, encode(batch.column(1))
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200)
                ids = [np.append(i, np.uint32(END_OF_DOCUMENT)).astype("<u4") for i in islice(encoded, part.num_rows)]
                tokens = np.array([len(i) for i in ids], dtype=np.int64)
                held.update(zip(range(seen, seen + len(ids)), zip(part.column(0).to_pylist(), ids)))
                bearing = tokens
                if loss_tokens is not None:
                    bearing = np.array([n if own is None else own for n, own in zip(tokens, part.column(2).to_pylist())], dtype=np.int64)
                    if ((bearing < 0) | (bearing > tokens)).any():
                        raise ValueError("a document has fewer tokens than are said to bear loss, or a negative number of them")
                numbers = np.arange(seen, seen + len(ids))
                if not cut:
                    alone = packer.too_long(tokens, bearing)
                    yield from rows(([(k, 0, len(held[k][1]))] for k in numbers[alone].tolist()), placed=False)
                    numbers, tokens, bearing = numbers[~alone], tokens[~alone], bearing[~alone]
                packer.add(numbers, tokens, bearing)
                seen += len(ids)
                if packer.tokens >= POOL_TOKENS:
                    yield from rows(packer.full())
                    held = {k: held[k] for k in packer.held()}
        yield from rows(packer.rest())
        encoder(definition.value).trim()

    given = [] if loss_tokens is None else [F.col(loss_tokens).cast("long")]
    return documents.select("doc_id", "text", *given).mapInArrow(pack, schema)


def packed_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of the packed ``documents`` table, without their ids."""
    return packed_documents(read_table(spark, tables_dir, "documents"), with_ids=False)
