import random
import re
from collections import Counter

import pyarrow as pa

from feedsmith.llm import quality_rules as qr

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(*(words[k:] for k in range(5))))
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered), "n_lines": len(lines),
    }


def texts():
    rng = random.Random(3)
    out = [None, "", "\n", "a", "a b c d e", "x\ny\nx\n\n x\nx", "same line\r\nsame line\r\n", " lead", "né e 😀 z\x0b\x0cq", "end\n"]
    out += ["a b c d e a b c d e", "a a a a a a", "#tag *x* $5 100% a&b |<>|", "y" * 3_000_000, "long words " * 300_000]
    for _ in range(150):
        words = [rng.choice(["a", "b", "cé", "d.", "É"]) for _ in range(rng.randrange(60))]
        out.append("".join(w + rng.choice([" ", "\n", "  ", "\t", " \n"]) for w in words))
    return out


def test_counts_match_a_plain_reading():
    got = qr.text_counts(pa.array(texts()))
    for k, text in enumerate(texts()):
        for name, want in plain_counts(text).items():
            assert got[name][k] == want, (name, (text or "")[:80])


def prose(rng, n=80):
    return " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(n)) + "."


def corpus():
    """Made-up prose from one source, and from another source code with many symbols."""
    rng = random.Random(8)
    rows = [(k, prose(rng), "en", "books") for k in range(400)]
    rows += [(1000 + k, " ".join(f"{w} <{w}> | {w}" for w in prose(rng, 20).split()), "en", "code") for k in range(400)]
    rows += [(5000, "".join(f"{w}%%% " for w in prose(rng).split()), "en", "books"), (5001, "too short", "en", "books"), (5002, None, None, None),
             (5003, prose(rng), None, "tiny"), (None, prose(rng), "en", "tiny"), (1, rows[1][1], "en", "books"), (5004, "again and again we say " * 9, "en", "code")]
    return rows


def test_limits_follow_the_source(spark):
    df = spark.createDataFrame([(*r, 1, "x") for r in corpus()], "doc_id long, text string, lang string, source string, counts int, kept string")
    found = qr.quality_verdicts(df).collect()
    assert len(found) == len(corpus())
    assert sorted(r.doc_id for r in found if not r.kept) == [5000, 5001, 5002, 5004]
    assert sorted(r.doc_id for r in found if r.base_failed) == [5001, 5002, 5004]
    kept = qr.keep_good_documents(df)
    assert kept.columns == df.columns
    assert kept.count() == len(corpus()) - 4


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert qr.quality_verdicts(df).count() == 0
    assert qr.keep_good_documents(df).count() == 0
