"""Documents as compressed token ids in binary files, in the order of their ids.

A file holds blocks of ids (see :mod:`feedsmith.llm.id_coder`) back to back. A
document may span blocks. The files are listed in a table: per file its place in the
order, and the ids and lengths of its documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedsmith.llm.id_coder import BLOCK_IDS, HEADER_BYTES, block_size, decode_block, encode_block
from feedsmith.llm.storage import new_file, open_file
from feedsmith.llm.tokens import encoder, tokenizer_json
from feedsmith.session import fresh_dir, materialize
from feedsmith.tables import read_table

END_OF_DOCUMENT = 2
#: Ids in one file; a longer document has a file of its own.
FILE_IDS = 16 * BLOCK_IDS


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all ``documents`` (``doc_id, text``) to files in ``folder``; returns the table of files.

    Each document's ids are those of its text and an end mark; a null text counts as
    empty. Documents are in ascending order of ``doc_id``, rows without one first.
    The table has ``task`` and ``part``, which order the files, ``path``, ``ids``,
    ``doc_ids`` and ``lengths``. ``tokenizer`` is a file's path.
    """
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, part = encoder(definition.value).encode, TaskContext.get().partitionId(), 0
        path = stream = None
        waiting: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        held = 0

        def flush(least: int) -> None:
            nonlocal waiting, held
            ids = np.concatenate(waiting) if waiting else np.zeros(0, np.uint32)
            while len(ids) >= max(least, 1):
                stream.write(encode_block(ids[:BLOCK_IDS]))
                ids = ids[BLOCK_IDS:]
            waiting, held = [ids] if len(ids) else [], len(ids)

        def finish() -> pa.RecordBatch:
            nonlocal path, stream, part, doc_ids, lengths
            flush(1)
            stream.close()
            row = {"task": task, "part": part, "path": path, "ids": sum(lengths), "doc_ids": doc_ids, "lengths": lengths}
            path, stream, part, doc_ids, lengths = None, None, part + 1, [], []
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                if stream is None:
                    path, stream = new_file(folder, ".ids")
                waiting.append(np.append(ids, np.uint32(END_OF_DOCUMENT)))
                doc_ids.append(doc_id)
                lengths.append(len(ids) + 1)
                held += len(ids) + 1
                if held >= BLOCK_IDS:
                    flush(BLOCK_IDS)
                    if sum(lengths) >= FILE_IDS:
                        yield finish()
        if stream is not None:
            yield finish()
        encoder(definition.value).trim()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("task", pa.int64()), ("part", pa.int64()), ("path", pa.string()), ("ids", pa.int64()), ("doc_ids", longs), ("lengths", longs)])
    tie = F.xxhash64("text")
    ordered = documents.select("doc_id", "text", tie.alias("tie")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    return materialize(ordered.mapInArrow(write, "task long, part long, path string, ids long, doc_ids array<long>, lengths array<long>"), "token-files")


def stored_ids(path: str) -> Iterator[np.ndarray]:
    """The ids of a file, block by block; raises ``ValueError`` at a damaged block."""
    with open_file(path) as file:
        while head := file.read(HEADER_BYTES):
            yield decode_block(head + file.read(block_size(head) - HEADER_BYTES))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read the files of :func:`write_token_files` back: one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                blocks, left, sums = stored_ids(row["path"]), np.zeros(0, "<u4"), []
                for length in row["lengths"]:
                    crc = 0
                    while length:
                        if not len(left):
                            left = next(blocks).astype("<u4")
                        crc = zlib.crc32(left[:length].tobytes(), crc)
                        length, left = length - min(length, len(left)), left[length:]
                    sums.append(crc)
                lengths = np.array(row["lengths"], dtype=np.int64)
                starts = row["before"] + np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # One row per file of some 16 million ids.
    before = F.coalesce(F.sum("ids").over(W.orderBy("task", "part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    places = files.select("path", before.alias("before"))
    # The table is small but its files aren't: a number of tasks is set, so that none gets them all.
    placed = files.select("path", "doc_ids", "lengths").join(places, "path").repartition(max(files.count(), 1))
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files, and read them back."""
    documents = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(documents, fresh_dir(spark, "token-files")))
