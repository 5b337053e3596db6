"""The article record grammar: parsing accepted lines and setting aside the rest.

A record line is a row index of ASCII digits followed by nine comma-led
fields: id, title, publication, author, date, year, month, url, content.
Each field is either *quoted* (a double quote, then characters other than
``"`` and ``\\`` or a backslash plus any character, then a closing quote) or
*bare* (any text without a comma; a bare publication must not be empty).
Quoted is tried first and the choice may backtrack, so when several splits
fit, the one quoted at the first differing field wins. Fields are kept
verbatim: quotes, backslashes and spaces stay.

The whole grammar is one Java regular expression evaluated once per line by
``regexp_replace``, which joins the nine captured fields with newlines (a
physical line never holds one); ``split`` then yields nine values for an
accepted line and one for a rejected line. The quoted alternative uses
possessive loops, so lines of any length are matched without deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.functions.text import truncate_text
from feedsmith.functions.time import MAX_LAG_SECONDS, DEFAULT_SEED, format_timestamp, shifted_time
from feedsmith.functions.json import message_json

# The nine record fields, in line order.
ARTICLE_FIELDS = ("id", "title", "publication", "author", "date", "year", "month", "url", "content")
# The ten members of a feed message, in order.
MESSAGE_FIELDS = ARTICLE_FIELDS + ("retrieved",)
# The header line of an article file.
ARTICLE_HEADER = ",id,title,publication,author,date,year,month,url,content"

QUOTED_FIELD = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
BARE_FIELD = r"[^,]*+"
BARE_NONEMPTY_FIELD = r"[^,]++"


def record_pattern(fields=ARTICLE_FIELDS, nonempty=("publication",)) -> str:
    """The record grammar as an anchored Java regex with one group per field."""
    body = "".join(
        f",({QUOTED_FIELD}|{BARE_NONEMPTY_FIELD if name in nonempty else BARE_FIELD})"
        for name in fields
    )
    return r"(?s)\A[0-9]+" + body + r"\z"


RECORD_PATTERN = record_pattern()
_JOINED_FIELDS = "\n".join(f"${i}" for i in range(1, len(ARTICLE_FIELDS) + 1))
# Joins the fields of text that may hold line breaks (rejoined records).
_FIELD_SEP = "\u0001\u0002"
_JOINED_FIELDS_SAFE = _FIELD_SEP.join(f"${i}" for i in range(1, len(ARTICLE_FIELDS) + 1))


def with_fields(lines: DataFrame, line_col: str = "line", allow_breaks: bool = False) -> DataFrame:
    """Add ``_fields`` (nine strings, or one for a rejected line) and ``_accepted``.

    Physical lines hold no ``\\n``, so it joins the captured fields. With
    ``allow_breaks`` (text rejoined from several lines) a two-character
    control sequence joins them instead, and text already holding it counts
    as rejected.
    """
    line = F.col(line_col)
    sep, joined = ("\n", _JOINED_FIELDS) if not allow_breaks else (_FIELD_SEP, _JOINED_FIELDS_SAFE)
    split = lines.withColumn(
        "_fields", F.split(F.regexp_replace(line, RECORD_PATTERN, joined), sep, -1)
    )
    accepted = (F.size("_fields") == len(ARTICLE_FIELDS)) & ~line.contains(sep)
    return split.withColumn("_accepted", accepted)


def field_columns() -> list[Column]:
    return [F.col("_fields")[i].alias(name) for i, name in enumerate(ARTICLE_FIELDS)]


def is_record(line: Column) -> Column:
    """True when the whole line fits the record grammar."""
    return line.rlike(RECORD_PATTERN) & ~line.contains("\n")


def accepted_fields(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Accepted lines as ``keep`` columns plus the nine fields.

    The grammar must run once per line. A plain filter on the split result
    would be pushed below the projection and evaluate the pattern twice, so
    an accepted line becomes a one-element array that ``inline`` unpacks and
    a rejected line an empty one: the generator is a boundary the optimizer
    does not inline across.
    """
    keep = tuple(c for c in keep if c in lines.columns)
    record = F.struct(*[F.col(c) for c in keep], *field_columns())
    unpacked = F.when(F.col("_accepted"), F.array(record)).otherwise(
        F.array().cast(F.ArrayType(record_type(lines, keep)))
    )
    return with_fields(lines).select(F.inline(unpacked))


def record_type(lines: DataFrame, keep: tuple[str, ...]):
    from pyspark.sql.types import StringType, StructField, StructType

    kept = [lines.schema[c] for c in keep]
    return StructType(
        [StructField(f.name, f.dataType, f.nullable) for f in kept]
        + [StructField(name, StringType(), True) for name in ARTICLE_FIELDS]
    )


def parse_articles(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Accepted lines as ``keep`` columns plus the nine fields, verbatim."""
    return accepted_fields(lines, keep)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines the grammar rejects, with all their columns unchanged."""
    return with_fields(lines).where(~F.col("_accepted")).select(*lines.columns)


def reject_reason(line: Column) -> Column:
    """Why a line fails the grammar: the first failing check in a fixed order.

    ``blank`` (empty or only spaces), ``header`` (the file header),
    ``bad_index`` (no run of ASCII digits before the first comma),
    ``empty_publication`` (the line would fit if an empty bare publication
    were allowed), ``field_count`` (everything else: too few or too many
    fields, fragments of multi-line records, stray quotes).
    """
    relaxed = record_pattern(nonempty=())
    return (
        F.when(F.trim(line) == "", F.lit("blank"))
        .when(line == ARTICLE_HEADER, F.lit("header"))
        .when(~line.rlike(r"\A[0-9]+,"), F.lit("bad_index"))
        .when(line.rlike(relaxed), F.lit("empty_publication"))
        .otherwise(F.lit("field_count"))
    )


def article_records(
    articles: DataFrame,
    as_of=None,
    max_lag_seconds: int = MAX_LAG_SECONDS,
    seed: int = DEFAULT_SEED,
    key: Column | str = "line",
    keep: tuple[str, ...] = ("source_file", "line_no"),
) -> DataFrame:
    """The ten message fields in order: nine fields, content shortened, retrieval time text.

    ``retrieved`` is ``as_of`` minus a whole number of seconds in
    ``[0, max_lag_seconds]`` derived from ``key`` (by default the raw line),
    so batch and stream runs and task retries stamp a record alike.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    retrieved = format_timestamp(shifted_time(key_col, as_of, max_lag_seconds, seed))
    keep = tuple(c for c in keep if c in articles.columns)
    return articles.select(
        *keep,
        *[F.col(c) for c in ARTICLE_FIELDS[:-1]],
        truncate_text(F.col("content")).alias("content"),
        retrieved.alias("retrieved"),
    )


def parse_records(lines: DataFrame, **record_args) -> DataFrame:
    """Accepted lines straight to message fields, keeping the raw line as the lag key."""
    keep = tuple(c for c in ("source_file", "line_no", "line") if c in lines.columns)
    parsed = accepted_fields(lines, keep)
    records = article_records(parsed, keep=keep, **record_args)
    return records.drop("line")


def to_messages(records: DataFrame, topic: str) -> DataFrame:
    """One ``(topic, value)`` row per record; value is the JSON text of the ten fields."""
    return records.select(F.lit(topic).alias("topic"), message_json(MESSAGE_FIELDS).alias("value"))


# The same grammar for engines without possessive loops (RE2, as in DuckDB):
# the quoted and bare alternatives are deterministic, so dropping the
# possessive marks does not change what matches.
QUOTED_FIELD_RE2 = r'"[^"\\]*(?:\\.[^"\\]*)*"'
RECORD_PATTERN_RE2 = (
    r"(?s)\A[0-9]+"
    + "".join(
        f",({QUOTED_FIELD_RE2}|{'[^,]+' if name == 'publication' else '[^,]*'})"
        for name in ARTICLE_FIELDS
    )
    + r"\z"
)
