"""Quality rules whose limits follow the corpus instead of being fixed.

Each document gets a few counts, and from them rates such as symbols per word.
Per language and source, a mergeable quantile sketch (KLL) of each rate gives
its quartiles. A document fails where a rate lies far above the upper quartile
of its own language and source, measured in spreads between the quartiles. So a
source of source code may hold more symbols than one of novels.

Sources with few documents use the sketches of their language, merged from those
of its sources, and small languages those of the whole corpus. The limits are a
small table, one row per language and source, joined back to the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.llm.words import Span, spans
from feedsmith.session import materialize
from feedsmith.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: A language or source needs as many documents for limits of its own.
MIN_DOCUMENTS = 200
#: Spreads above the upper quartile at which a rate is out of bounds.
FENCE = 4.0
SKETCH_SIZE = 1024

#: Rates, and the least spread that counts for each: below it, differences are noise.
RATES = {
    "symbols_per_word": 0.02,
    "marks_per_word": 0.06,
    "capitals_per_letter": 0.05,
    "repeated_lines_per_line": 0.15,
    "repeated_words_per_word": 0.05,
    "letters_per_word": 1.5,
}

SYMBOLS = b"#*$%&|<>"
#: Punctuation that prose uses sparingly.
MARKS = b"!?#*$%&|<>=+~^_\\/{}[]@`"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals")


def _one_of(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_IS_SYMBOL, _IS_MARK, _IS_CAPITAL = _one_of(SYMBOLS), _one_of(MARKS), _one_of(bytes(range(ord("A"), ord("Z") + 1)))


def _seen_before(values: np.ndarray) -> np.ndarray:
    """True for each value that also stands earlier in the array."""
    order = np.argsort(values, kind="stable")
    again = np.zeros(len(values), dtype=bool)
    again[order[1:]] = values[order[1:]] == values[order[:-1]]
    return again


def _found_twice(values: np.ndarray) -> np.ndarray:
    """True for each value that stands in the array more than once."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    out = np.zeros(len(values), dtype=bool)
    if len(twice):
        low = np.uint64(0xFFFF)
        hint = np.zeros(1 << 16, dtype=bool)
        hint[twice & low] = True
        maybe = np.flatnonzero(hint[values & low])
        out[maybe] = np.isin(values[maybe], twice)
    return out


def _salt(documents: np.ndarray) -> np.ndarray:
    return documents.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)


def _lines(span: Span) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those equal to an earlier line, per document."""
    breaks = np.flatnonzero(span.data == 0x0A)
    begin = np.unique(np.concatenate([span.offsets[:-1], breaks + 1]))
    begin = begin[begin < len(span.data)]
    document = np.searchsorted(span.offsets, begin, side="right") - 1
    end = np.minimum(np.append(begin[1:], len(span.data)), span.offsets[document + 1])
    end = np.where((end > begin) & (span.data[end - 1] == 0x0A), end - 1, end)
    words = np.searchsorted(span.starts, end) > np.searchsorted(span.starts, begin)
    begin, end, document = begin[words], end[words], document[words]
    again = _seen_before(span.hashes(begin, end) ^ _salt(document))
    count = lambda d: np.bincount(d, minlength=span.documents)
    return count(document), count(document[again])


def _repeated_words(span: Span, size: int) -> np.ndarray:
    """Words in windows of ``size`` words that the document holds twice or more."""
    begin = span.windows(size)
    twice = begin[_found_twice(span.window_hashes(size) ^ _salt(span.document_of_word[begin]))]
    covered = np.zeros(len(span.starts), dtype=bool)
    for k in range(size):
        covered[twice + k] = True
    return span.per_document(covered, span.first_word)


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in :data:`COUNTS` for each text; null counts as empty."""
    found: dict[str, list[np.ndarray]] = {name: [np.zeros(0, np.int64)] for name in COUNTS}
    for span in spans(texts):
        lines, repeated_lines = _lines(span)
        own = {
            "n_words": np.diff(span.first_word),
            "word_chars": span.per_document(span.is_word & ((span.data & 0xC0) != 0x80), span.offsets),
            "n_symbols": span.per_document(_IS_SYMBOL[span.data], span.offsets),
            "n_dup_lines": repeated_lines,
            "n_repeat_words": _repeated_words(span, REPEAT_WINDOW),
            "n_lines": lines,
            "n_marks": span.per_document(_IS_MARK[span.data], span.offsets),
            "n_capitals": span.per_document(_IS_CAPITAL[span.data], span.offsets),
        }
        for name in COUNTS:
            found[name].append(own[name].astype(np.int64))
    return {name: np.concatenate(parts) for name, parts in found.items()}


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def count_text(texts: pa.Array) -> pa.Array:
    counts = text_counts(texts)
    return pa.StructArray.from_arrays([pa.array(counts[name]) for name in COUNTS], names=list(COUNTS))


def _rates(counts: str) -> dict[str, Column]:
    per = lambda part, whole: F.col(f"{counts}.{part}") / F.greatest(F.col(f"{counts}.{whole}"), F.lit(1))
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "marks_per_word": per("n_marks", "n_words"),
        "capitals_per_letter": per("n_capitals", "word_chars"),
        "repeated_lines_per_line": per("n_dup_lines", "n_lines"),
        "repeated_words_per_word": per("n_repeat_words", "n_words"),
        "letters_per_word": per("word_chars", "n_words"),
    }


def base_failed(counts: str) -> Column:
    """Too short, or too much of it said twice."""
    return (F.col(f"{counts}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{counts}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{counts}.n_words")
    )


def adaptive_limits(counted: DataFrame, min_documents: int = MIN_DOCUMENTS, fence: float = FENCE) -> DataFrame:
    """Upper limit of each rate per language and source: ``lang, source, limits``.

    ``counted`` has ``lang``, ``source`` and ``counts``. Documents that fail the
    base rules don't shape the limits. A null language or source is one of its
    own.
    """
    rates = counted.where(~base_failed("counts")).select("lang", "source", *[c.alias(n) for n, c in _rates("counts").items()])
    size = F.lit(SKETCH_SIZE)
    own = rates.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(n, size).alias(n) for n in RATES])
    own = materialize(own, "rate-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(n, size).alias(n) for n in RATES]]
    of_language, of_all = own.groupBy("lang").agg(*merged), own.agg(*merged)
    groups = counted.select("lang", "source").distinct()

    def limit(name: str) -> Column:
        sketch = F.when(F.col("own.n") >= min_documents, F.col(f"own.{name}")).when(
            F.col("wide.n") >= min_documents, F.col(f"wide.{name}")
        ).otherwise(F.col(f"every.{name}"))
        upper, lower = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.75, 0.25))
        return (upper + fence * F.greatest(upper - lower, F.lit(RATES[name]))).alias(name)

    joined = (
        groups.alias("g")
        .join(own.alias("own"), F.col("g.lang").eqNullSafe(F.col("own.lang")) & F.col("g.source").eqNullSafe(F.col("own.source")), "left")
        .join(of_language.alias("wide"), F.col("g.lang").eqNullSafe(F.col("wide.lang")), "left")
        .join(F.broadcast(of_all).alias("every"), how="left")  # one row
    )
    return materialize(joined.select("g.lang", "g.source", F.struct(*[limit(n) for n in RATES]).alias("limits")), "rate-limits")


def judged(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """``counted`` with ``base_failed`` and ``kept``: passes the base rules and every limit of its language and source."""
    over = F.lit(False)
    for name, rate in _rates("counts").items():
        over = over | F.coalesce(rate > F.col(f"limits.{name}"), F.lit(False))
    known = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits")
    joined = counted.join(known, counted["lang"].eqNullSafe(known["of_lang"]) & counted["source"].eqNullSafe(known["of_source"]), "left")
    return joined.withColumns({"base_failed": base_failed("counts"), "kept": ~base_failed("counts") & ~over}).drop("of_lang", "of_source", "limits")


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Counts and verdict for each document, with columns named as in the docstring of :func:`keep_good_documents`.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``. ``documents`` has ``doc_id, text, lang,
    source``; other columns are ignored. Null and empty texts fail for want of
    words. Every input row gives one row, repeated ones too.
    """
    counted = materialize(documents.select("doc_id", "lang", "source", count_text("text").alias("counts")), "text-counts")
    columns = [F.col(f"counts.{name}").alias(name) for name in COUNTS[:5]]
    return judged(counted, adaptive_limits(counted)).select("doc_id", *columns, "base_failed", "kept")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass the quality rules, with their columns unchanged.

    Texts are counted twice, once for the limits and once for the verdict, so
    that no text has to be written or shuffled in between.
    """
    counted = documents.select("lang", "source", count_text("text").alias("counts"))
    limits = adaptive_limits(materialize(counted, "text-counts"))
    rows = documents.select(F.struct("*").alias("row"), "lang", "source", count_text("text").alias("counts"))
    return judged(rows, limits).where("kept").select("row.*")


def quality_verdicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts for the ``documents`` table."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))
