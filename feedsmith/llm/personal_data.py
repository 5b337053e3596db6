"""Personal data in texts: fixed formats, and identifiers learnt from their contexts.

**Seeds.** E-mail addresses, IPv4 addresses, card numbers (Luhn digit) and phone
numbers are found by their formats.

**Bootstrapping.** Other numbers and tokens with digits are candidates. Every seed
and candidate supports three lexical patterns: its shape (``9999-99``), the word
before it with a coarser shape, and that word alone. A pattern with a shape is as
trustworthy as the share of its distinct values that are known identifiers of one
kind. For a word alone, seeds are weighed against known counter-examples, such as
dates; so it also finds identifiers of new shapes, however many there are, if they
could be of that kind by their digits. A candidate is as trustworthy as its patterns
together. Scores pass back and forth between patterns and values for a few rounds,
and candidates above the threshold are added.

Everything runs as DataFrame expressions. The texts are read once; what follows
works on the few tokens that look like identifiers. Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedsmith.session import materialize
from feedsmith.tables import read_table

# Loops are possessive and runs are entered at their start only, so that a match
# takes time in proportion to the text, however long its words are.
_FROM_RUN = r"(?:\G|(?<![{0}]))"
EMAIL = _FROM_RUN.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = _FROM_RUN.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Groups of digits with signs between them, or else a token with a digit.
CANDIDATE = (
    r"(?<![A-Za-z0-9@._+(-])(?:\(?[0-9]{1,5}(?:[\x20().-]{1,2}[0-9]{1,5}){1,6}(?![A-Za-z0-9@_+]|[.-][A-Za-z0-9])"
    r"|(?=[A-Za-z@._+-]*+[0-9])[A-Za-z0-9@._+-]{6,64}+(?![A-Za-z0-9@._+-]))"
)
#: Dates at the start of a candidate, year first or last.
DATE = r"^\(?(?:(?:19|20)[0-9]{2}[-./ ][0-9]{1,2}[-./ ][0-9]{1,2}|[0-9]{1,2}[-./ ][0-9]{1,2}[-./ ](?:19|20)[0-9]{2})(?![0-9])"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))


#: Kinds in reporting order: pattern, a character each match holds, and the check of a match.
KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": (EMAIL, "@", lambda v: F.lit(True)),
    "ip": (IP, ".", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    "card": (CARD, "", _is_card),
    "phone": (PHONE, "+", lambda v: F.length(_digits(v)).between(10, 15)),
}
KIND_NAMES = list(KINDS)

ROUNDS = 3
MIN_CONFIDENCE = 0.9
#: Known identifiers that a pattern must have been seen with.
MIN_SEEDS = 5
#: Digits that a token needs to be a candidate.
MIN_DIGITS = 5


def _matches(text: Column, pattern: str, holds: str = "") -> Column:
    """Each match with the length and the end of the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"), F.right(gap, F.lit(60)).alias("before")),
    )
    return F.when(text.contains(holds) if holds else text.rlike("[0-9]"), pieces)


def _identifier_rows(texts: DataFrame) -> DataFrame:
    """One row per seed and candidate: ``place, kind, start, end, value, before``; ``kind`` is null for candidates.

    ``texts`` has ``place``, unique and stable, and an array of matches per kind.
    """
    lists = [F.struct(F.lit(k).alias("kind"), F.col(k).alias("found")) for k in (*KIND_NAMES, "candidate")]
    rows = (
        texts.select("place", F.explode(F.array(*lists)).alias("of"))
        .select("place", "of.kind", F.posexplode("of.found").alias("pos", "match"))
        .select("place", "kind", "pos", "match.*")
    )
    end = F.sum(F.col("gap") + F.length("value")).over(W.partitionBy("place", "kind").orderBy("pos"))
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    valid = F.length(_digits(F.col("value"))) >= MIN_DIGITS
    for name, (_, _, check) in KINDS.items():
        valid = F.when(F.col("kind") == name, check(F.col("value"))).otherwise(valid)
    rows = rows.where(valid).withColumn("kind", F.when(F.col("kind") != "candidate", F.col("kind")))
    # A candidate that touches a seed is a part of it.
    seed = F.col("kind").isNotNull()
    before = F.max(F.when(seed, F.col("end"))).over(W.partitionBy("place").orderBy("start", F.col("kind").isNull()))
    after = F.min(F.when(seed, F.col("start"))).over(W.partitionBy("place").orderBy(F.desc("start"), F.col("kind").isNull()))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return rows.withColumn("free", free).where(seed | F.col("free")).select("place", "kind", "start", "end", "value", "before")


def _patterns() -> Column:
    value, before = F.col("value"), F.rtrim(F.regexp_replace("before", r"\s", " "))
    shape = F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), "[A-Za-z]+", "a")
    word = F.lower(F.regexp_replace(F.substring_index(before, " ", -1), "[0-9]+", "9"))
    with_shape = F.array(F.concat(F.lit("shape "), shape), F.concat(F.lit("after "), word, F.lit(" "), F.regexp_replace(shape, "9+", "9")))
    return F.when(word.rlike(r"\p{L}"), F.concat(with_shape, F.array(F.concat(F.lit(WORD_ALONE), word)))).otherwise(with_shape)


WORD_ALONE = "word "


def _possible_kinds() -> Column:
    """Kinds that a candidate could be of by its digits; none for dates and for tokens with letters."""
    digits = F.length(_digits(F.col("value")))
    number = F.col("value").rlike(r"^[0-9\x20().-]+$") & ~F.col("value").rlike(DATE)
    return F.when(number & digits.between(7, 15), F.array(F.lit("phone"))).when(number & digits.between(16, 19), F.array(F.lit("card"))).otherwise(F.array().cast("array<string>"))


def learnt_identifiers(rows: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Candidate values that trustworthy patterns point to: ``value, kind``."""
    edges = rows.select("value", "kind", F.when(F.col("kind").isNull(), _possible_kinds()).alias("possible"), F.explode(_patterns()).alias("pattern"))
    edges = materialize(edges.distinct(), "pattern-graph")
    seeds = edges.where("kind is not null").select("value", "kind").distinct().withColumn("score", F.lit(1.0))
    alone = F.col("pattern").startswith(WORD_ALONE)
    links = edges.where(~alone).select("pattern", "value").distinct()
    sizes = links.groupBy("pattern").agg(F.count("*").alias("values"))

    words = edges.where(alone)
    judged = words.where("kind is not null or size(possible) = 0").groupBy("pattern").agg(F.count("*").alias("judged"))
    trusted_words = (
        words.where("kind is not null").groupBy("pattern", "kind").agg(F.count("*").alias("known")).join(judged, "pattern")
        .select("pattern", "kind", (F.col("known") / (F.col("judged") + 1)).alias("trust")).where(F.col("trust") >= MIN_CONFIDENCE)
    )
    by_word = materialize(
        words.where("size(possible) > 0").drop("kind").join(trusted_words, "pattern").where(F.array_contains("possible", F.col("kind"))).select("value", "kind", "trust"), "trusted-words"
    )
    scores = seeds
    for _ in range(rounds):
        trust = (
            links.join(scores, "value").groupBy("pattern", "kind")
            .agg(F.sum("score").alias("known")).join(sizes, "pattern")
            .where(F.col("known") >= MIN_SEEDS)
            .select("pattern", "kind", (F.col("known") / (F.col("values") + 1)).alias("trust"))
            .where(F.col("trust") >= MIN_CONFIDENCE)
        )
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        reached = links.join(trust, "pattern").select("value", "kind", "trust").union(by_word).groupBy("value", "kind").agg((1 - doubt).alias("score"))
        scores = materialize(reached.join(seeds, "value", "left_anti").unionByName(seeds), "identifier-scores")
    best = scores.join(seeds, "value", "left_anti").where(F.col("score") >= MIN_CONFIDENCE)
    return best.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def _match_columns(text: str) -> list[Column]:
    return [_matches(F.col(text), p, holds).alias(k) for k, (p, holds, _) in KINDS.items()] + [_matches(F.col(text), CANDIDATE).alias("candidate")]


def personal_data_spans(documents: DataFrame) -> DataFrame:
    """Where each document holds personal data.

    Returns ``doc_id``; ``n_email, n_ip, n_card, n_phone``, the matches of the
    fixed formats; ``base_sha256``, the SHA-256 of their list; and ``spans``, the
    list with the learnt identifiers. A list holds ``kind:start:end`` by start and
    kind, joined by commas. ``documents`` has ``doc_id`` and ``text``; other
    columns are ignored. Null and empty texts have no spans, and every row gives
    one row, repeated ones too.
    """
    held = materialize(documents.select("doc_id", F.monotonically_increasing_id().alias("place"), *_match_columns("text")), "identifiers")
    rows = materialize(_identifier_rows(held), "identifier-rows")
    learnt = rows.where("kind is null").drop("kind").join(learnt_identifiers(rows), "value")
    every = rows.where("kind is not null").withColumn("base", F.lit(True)).unionByName(learnt.withColumn("base", F.lit(False)))
    rank = F.array_position(F.array(*map(F.lit, KIND_NAMES)), F.col("kind"))
    listed = every.groupBy("place").agg(
        *[F.count_if((F.col("kind") == k) & F.col("base")).alias(f"n_{k}") for k in KIND_NAMES],
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind", "base"))).alias("found"),
    )
    text = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = F.coalesce(F.col("found"), F.array().cast(listed.schema["found"].dataType))
    return held.select("doc_id", "place").join(listed, "place", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KIND_NAMES],
        F.sha2(text(F.filter(found, lambda s: s["base"])), 256).alias("base_sha256"),
        text(found).alias("spans"),
    )


def _merged(found: DataFrame) -> DataFrame:
    """``place, start, end, kind`` with overlapping spans made one, of the kind of the longest."""
    reach = F.max("end").over(W.partitionBy("place").orderBy("start", F.desc("end")).rowsBetween(W.unboundedPreceding, -1))
    first = found.withColumn("first", (F.col("start") >= F.coalesce(reach, F.lit(0))).cast("int"))
    group = F.sum("first").over(W.partitionBy("place").orderBy("start", F.desc("end")).rowsBetween(W.unboundedPreceding, 0))
    return first.withColumn("group", group).groupBy("place", "group").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.max_by("kind", F.struct(F.col("end") - F.col("start"), "kind")).alias("kind")
    ).drop("group")


#: Characters in a piece of text; see :func:`_with_marks`.
PIECE = 1000


def _with_marks(text: Column, spans: Column) -> Column:
    """``text`` with each of the ordered, separate ``spans`` replaced by its kind.

    What lies between two spans is taken from the pieces it touches, so that the
    time is in proportion to the text, however many spans it has.
    """
    end_of_text = F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit(None).cast("string").alias("kind"))
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda span: span["end"]))

    def marked(pieces: Column) -> Column:
        def before(begin: Column, span: Column) -> Column:
            first = F.floor(begin / PIECE).cast("int")
            touched = F.array_join(F.slice(pieces, first + 1, F.ceil(span["start"] / PIECE).cast("int") - first), "")
            between = F.when(span["start"] > begin, F.substring(touched, begin - first * PIECE + 1, span["start"] - begin)).otherwise("")
            return F.concat(between, F.coalesce(F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")), F.lit("")))

        return F.array_join(F.zip_with(begins, F.concat(spans, F.array(end_of_text)), before), "")

    # As the only element of an array, the pieces are cut once for all spans.
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.transform(F.array(pieces), marked)[0]


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    What is replaced are the spans of :func:`personal_data_spans`; overlapping ones are
    replaced as one. All rows and columns stay; null and empty texts stay as they are.
    ``n_chars``, if there is one, is set to the new length.
    """
    held = materialize(documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "documents")
    rows = materialize(_identifier_rows(held.select("place", F.col("row.text").alias("text")).select("place", *_match_columns("text"))), "identifier-rows")
    learnt = rows.where("kind is null").drop("kind").join(learnt_identifiers(rows), "value")
    every = rows.where("kind is not null").unionByName(learnt).select("place", F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"), "kind")
    spans = _merged(every).groupBy("place").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"))
    marked = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(_with_marks(F.col("row.text"), F.col("spans")))
    clean = held.join(spans, "place", "left").select("row", marked.alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.coalesce(F.length("clean").cast("long"), F.col("row.n_chars")) if "n_chars" in documents.columns else None}
    return clean.select(*[(new.get(c) if new.get(c) is not None else F.col("row")[c]).alias(c) for c in documents.columns])


def personal_data_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return personal_data_spans(read_table(spark, tables_dir, "documents"))
