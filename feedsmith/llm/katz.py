"""Language model over words, pairs and triples of words, with Katz backoff.

A sequence of words that the training texts hold has a probability of its own: its
count, discounted by Good-Turing, over that of the words before the last. The mass that
the discounts free goes to all other continuations of those words, in proportion to
their probabilities after one word less, with a weight that makes the whole sum up to
exactly 1. So triples back off to pairs, and pairs to single words. Single words are
counted with one added to each, and one more word stands for all unseen ones.

Counts cover every training text, and all of them are stored, in sorted files by key
range, which scoring tasks map into memory, as is usual for n-gram models.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.sum_tables import PARTIAL, PartialSums, SumTable, mapped_columns, write_sums
from feedsmith.llm.words import Span, mix, spans
from feedsmith.tables import read_table

#: Words in the longest sequences that are counted.
LONGEST = 3
#: Counts above this are reliable and not discounted.
MAX_DISCOUNTED = 5
#: Stands for the end of a text among word hashes.
END = np.uint64(0x5DEECE66D1234567)
#: Numbers of the begin mark and of unseen words; other words count from 2.
BEGIN, UNSEEN = 0, 1
#: Tokens that are looked up at a time, in order of their keys: the more there are, the closer together they lie in the files.
LOOKED_UP = 250_000


def _unmix(x: np.ndarray) -> np.ndarray:
    """Undoes :func:`feedsmith.llm.words.mix`."""
    for factor in (0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(pow(factor, -1, 1 << 64))
    return x ^ (x >> np.uint64(33))


def _tokens(span: Span) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end mark after each text, and each text's first token."""
    bounds = span.first_word + np.arange(span.documents + 1)
    out = np.full(bounds[-1], END, dtype=np.uint64)
    out[np.arange(len(span.starts)) + span.document_of_word] = span.word_hashes
    return out, bounds


def _token_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`_tokens` of all ``texts``, those of several spans together."""
    hashes, bounds, held = [], [np.zeros(1, np.int64)], 0
    for span in spans(texts, lower=True):
        own, edges = _tokens(span)
        hashes.append(own)
        bounds.append(edges[1:] + held)
        held += len(own)
        if held >= LOOKED_UP:
            yield np.concatenate(hashes), np.concatenate(bounds)
            hashes, bounds, held = [], [np.zeros(1, np.int64)], 0
    if held:
        yield np.concatenate(hashes), np.concatenate(bounds)


def discounts(tally: list[int]) -> np.ndarray:
    """Good-Turing factor for each count up to ``len(tally) - 1``, from how many sequences occur 1, 2, ... times.

    Where the tallies are too few or uneven for a factor between 0 and 1, counts are
    lowered by a constant half instead.
    """
    largest = len(tally) - 1
    out = np.ones(largest + 1)
    n = np.array([0, *tally], dtype=np.float64)
    r = np.arange(1, largest + 1)
    if n[1:].min(initial=1) > 0:
        common = (largest + 1) * n[largest + 1] / n[1]
        factor = ((r + 1) * n[2:] / (r * n[1:-1]) - common) / (1 - common) if common < 1 else np.zeros(largest)
        if ((factor > 0) & (factor < 1)).all():
            out[1:] = factor
            return out
    out[1:] = 1 - 0.5 / r
    return out


@dataclass
class Sequences:
    """Counts of all word sequences of one length.

    A sequence's key is made of the place of its context (the sequence without its last
    word) among those one word shorter, and the number of its last word. Contexts take
    equal ranges of the keys, whose size is a power of two.
    """

    contexts: int
    #: Scrambled keys spread the many continuations of a frequent word over all files; others keep a context's together.
    scrambled: bool
    table: SumTable | None = None
    factor: np.ndarray | None = None
    #: By context, the weight of its other continuations, see :func:`_weights`.
    weights: SumTable | None = None

    @property
    def stride(self) -> np.uint64:
        return np.uint64(1 << (64 - self.contexts.bit_length()))

    def keys(self, context: np.ndarray, last: np.ndarray) -> np.ndarray:
        keys = context.astype(np.uint64) * self.stride + last.astype(np.uint64)
        return mix(keys) if self.scrambled else keys

    def parts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Undoes :meth:`keys`."""
        return np.divmod(_unmix(keys) if self.scrambled else keys, self.stride)

    def find(self, context: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and count of each sequence; -1 and 0 if it isn't known. So are those with a context of -1."""
        places, counts = np.full(len(last), -1, dtype=np.int64), np.zeros(len(last))
        inside = np.flatnonzero(context >= 0)
        places[inside], (counts[inside], _) = self.table.find(self.keys(context[inside], last[inside]))
        return places, counts

    def weight(self, context: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Weight of each context where ``wanted``, else 1; ``counts`` are those of the sequences.

        A discounted count leaves something to other words, so the weight is positive, and
        the probability of the sequence doesn't depend on it. Then it is 1 here, too.
        """
        out = np.ones(len(context))
        asked = np.flatnonzero(wanted & (context >= 0) & ((counts == 0) | (counts > MAX_DISCOUNTED)))
        unique, inverse = np.unique(context[asked], return_inverse=True)
        _, (weight, _) = self.weights.find(self.keys(unique, np.zeros(len(unique))))
        out[asked] = np.where(weight == 0, 1.0, weight)[inverse]
        return out

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factor[np.where(counts < len(self.factor), counts, 0).astype(np.int64)]


@dataclass
class KatzModel:
    """Where the counts are, and the few numbers that go with them. Small enough to send to every task."""

    words: SumTable
    begins: float = 0.0
    #: Pairs first, then longer ones.
    sequences: list[Sequences] = field(default_factory=list)

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words that occur ``counts`` times."""
        return (counts + 1) / (self.words.total + self.words.rows + 1)

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and training count of each word."""
        unique, inverse = np.unique(hashes, return_inverse=True)
        places, (counts, _) = self.words.find(unique)
        return np.where(places < 0, UNSEEN, places + 2)[inverse], counts[inverse]

    def contexts(self, numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Place of the longest counted sequence that ends before each token; -1 if the text begins too late for it."""
        places, begin = numbers, BEGIN
        for own in self.sequences:
            places, begin = own.find(_before(places, bounds, begin), numbers)[0], -1
        return _before(places, bounds, begin)

    def probabilities(self, numbers: np.ndarray, counts: np.ndarray, bounds: np.ndarray, begin: int = BEGIN) -> np.ndarray:
        """Probability of each token after those before it. With a ``begin`` of -1, texts are taken from their middle."""
        out, places, begins, found = self.single(counts), numbers, self.begins, []
        for own in self.sequences:
            context, total = _before(places, bounds, begin), _before(counts, bounds, begins)
            places, counts = own.find(context, numbers)
            found.append((own, context, total, counts))
            begin, begins = -1, 0.0
        # A sequence that is known itself doesn't back off, so shorter ones need no weight.
        unknown, weights = np.ones(len(numbers), dtype=bool), []
        for own, context, _, counts in reversed(found):
            weights.insert(0, own.weight(context, counts, unknown))
            unknown &= counts == 0
        for (own, _, total, counts), weight in zip(found, weights):
            out = np.where(counts > 0, own.discounted(counts) / np.maximum(total + (weight < 0), 1), np.abs(weight) * out)
        return out

    def log_probabilities(self, numbers: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 probability of each token after those before it."""
        return np.log10(self.probabilities(numbers, counts, bounds))

    def shortened(self, context: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Probability of each last word after its context without the first word; contexts are the longest counted sequences."""
        words = [last]
        for own in reversed(self.sequences):
            context, word = own.parts(own.table.at(context.astype(np.int64), 0))
            words.insert(0, word)
        numbers = np.column_stack(words).astype(np.int64).ravel()
        bounds = np.arange(len(last) + 1) * len(words)
        return self.probabilities(numbers, self.words.at(numbers - 2, 1), bounds, begin=-1)[bounds[1:] - 1]


def _before(values: np.ndarray, bounds: np.ndarray, begin: float) -> np.ndarray:
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[bounds[:-1]] = begin
    return out


def _weights(sums: np.ndarray) -> np.ndarray:
    """Weight of the words that don't follow a context in the training texts.

    Columns are sums over those that do: discounted counts, probabilities after one word
    less, and counts. Where all counts are too high for a discount, one more occurrence is
    left to other words; such weights are negative.
    """
    taken, lower, total = sums.T
    full = taken >= total
    return (np.where(full, -1, 1) * (1 - taken / (total + full)) / (1 - lower))[:, None]


def train(texts: DataFrame, longest: int = LONGEST) -> KatzModel:
    """Count the words of ``texts``, a table with one column of texts, and their sequences of up to ``longest`` words."""
    # A power of two, and no more than there is room for contexts, so that no context lies in two buckets.
    buckets = 1 << (max(16, 4 * texts.rdd.getNumPartitions()) - 1).bit_length()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = PartialSums(buckets)
        for batch in batches:
            for span in spans(batch.column(0), lower=True):
                yield from sums.add(_tokens(span)[0])
        yield from sums.finish()

    model = KatzModel(SumTable(write_sums(texts.mapInArrow(count_words, PARTIAL), "word-counts"), buckets))
    _, (ends, _) = model.words.find(np.array([END]))
    model.begins = float(ends[0])
    for length in range(2, longest + 1):
        shorter = model.sequences[-1].table.rows if model.sequences else model.words.rows + 2
        own = Sequences(max(shorter, buckets), scrambled=length == 2)
        if model.words.rows + 2 > own.stride:
            raise ValueError(f"{shorter} contexts and {model.words.rows} words are too many for 64-bit keys")
        _count_sequences(texts, model, own, buckets)
        model.sequences.append(own)
    return model


def _count_sequences(texts: DataFrame, model: KatzModel, own: Sequences, buckets: int) -> None:
    """Fill ``own`` with the sequences one word longer than the longest of ``model``."""
    context = texts.sparkSession.sparkContext
    sent = context.broadcast((model, own))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, (shorter, longer) = PartialSums(buckets), sent.value
        for batch in batches:
            for hashes, bounds in _token_runs(batch.column(0)):
                numbers, _ = shorter.number(hashes)
                before = shorter.contexts(numbers, bounds)
                yield from sums.add(longer.keys(before[before >= 0], numbers[before >= 0]))
        yield from sums.finish()

    files = write_sums(texts.mapInArrow(count, PARTIAL), "sequence-counts", MAX_DISCOUNTED + 1)
    own.table = SumTable(files, buckets)
    own.factor = discounts(own.table.tally or [0] * (MAX_DISCOUNTED + 1))
    counted = context.broadcast((model, own))

    def continuations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, (shorter, longer) = PartialSums(buckets), counted.value
        for batch in batches:
            for path in batch.column(0).to_pylist():
                keys, counts = mapped_columns(path)
                for at in range(0, len(keys), 250_000):
                    own_counts = counts[at: at + 250_000]
                    before, last = longer.parts(keys[at: at + 250_000])
                    values = np.column_stack([longer.discounted(own_counts), shorter.shortened(before, last), own_counts])
                    yield from sums.add(longer.keys(before, np.zeros(len(before))), values)
                    if not longer.scrambled:
                        yield from sums.finish()
        yield from sums.finish()

    taken = files.select("path").repartition(buckets, "path").mapInArrow(continuations, PARTIAL)
    own.weights = SumTable(write_sums(taken, "backoff-weights", gathered=not own.scrambled, combine=_weights), buckets)


def text_scores(documents: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Train on the documents that aren't held out, and score all of them.

    ``documents`` has ``doc_id``, ``text`` and the boolean ``held_out`` (null counts as
    false). Words are compared in small letters (A-Z); null and empty texts consist of their end mark.
    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens that the training texts
    hold), ``train_tokens``, ``base_score`` (log10 probability by single words) and
    ``score`` (by the whole model). Every row gives one row, repeated ones too.
    """
    out = F.coalesce(F.col(held_out), F.lit(False))
    model = documents.sparkSession.sparkContext.broadcast(train(documents.where(~out).select("text")))
    longs, doubles = ["n_tokens", "n_known", "train_tokens"], ["base_score", "score"]

    def score(texts: pa.Array) -> pa.Array:
        own = model.value
        found: list[list[np.ndarray]] = [[np.zeros(0)] for _ in range(4)]
        for hashes, bounds in _token_runs(texts):
            numbers, counts = own.number(hashes)
            values = (np.ones(len(counts)), counts > 0, np.log10(own.single(counts)), own.log_probabilities(numbers, counts, bounds))
            for into, value in zip(found, values):
                into.append(np.add.reduceat(value.astype(np.float64), bounds[:-1]))
        tokens, known, base, full = map(np.concatenate, found)
        columns = [tokens.astype(np.int64), known.astype(np.int64), np.full(len(tokens), int(own.words.total)), base, full]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=longs + doubles)

    kind = "struct<" + ", ".join([*(f"{n}: long" for n in longs), *(f"{n}: double" for n in doubles)]) + ">"
    scored = F.arrow_udf(score, kind).asNondeterministic()
    return documents.select("doc_id", out.alias("held_out"), scored(F.col("text")).alias("s")).select("doc_id", "held_out", "s.*")


def text_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores for the ``documents`` table, with one document in seven held out."""
    seventh = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return text_scores(read_table(spark, tables_dir, "documents").select("doc_id", "text", seventh.alias("held_out")))
