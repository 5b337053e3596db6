import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa

from feedsmith.llm import katz
from feedsmith.llm.sum_tables import SumTable
from feedsmith.llm.words import mix, spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentences(count, seed):
    """Made-up sentences in which each word has a few usual followers."""
    rng = random.Random(seed)
    followers = {w: [random.Random(w * 9 + k).randrange(80) for k in range(4)] for w in range(80)}
    out = []
    for _ in range(count):
        words = [rng.randrange(80)]
        while len(words) < 30:
            words.append(rng.choice(followers[words[-1]]) if rng.random() < 0.8 else rng.randrange(80))
        out.append(" ".join(f"W{w}" for w in words))
    return out


def test_scores(spark):
    train, held = sentences(400, 1), [*sentences(60, 2), None, "", "unseen words only", "w1 " * 100_000]
    rows = [(k, t, False) for k, t in enumerate(train)] + [(1000 + k, t, True) for k, t in enumerate(held)] + [(None, train[0], None)]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, held_out boolean, score double").repartition(3)
    found = {r.doc_id: r for r in katz.text_scores(df).collect()}
    assert len(found) == len(rows)
    tokens = lambda t: [*(w.lower() for w in WORD.findall(t or "")), None]
    counts = Counter(w for _, t, out in rows if not out for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for doc, text, out in rows:
        own, r = tokens(text), found[doc]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (bool(out), len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), rel_tol=1e-9)
    gain = [found[1000 + k].score - found[1000 + k].base_score for k in range(60)]
    assert min(gain) > 0 and np.mean(gain) > 8  # the pairs help on unseen texts


def test_probabilities_sum_to_one(spark):
    texts = sentences(300, 3)
    model = katz.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = sorted({w for t in texts for w in t.split()})
    assert 0 < model.sequences[0].table.rows < len(words) ** 2
    for first in ("W3", "W17", "never"):
        span = next(spans(pa.array([f"{first} {w}" for w in [*words, "new"]] + [first]), lower=True))
        hashes, bounds = katz._tokens(span)
        logs = model.log_probabilities(*model.number(hashes), bounds)
        assert math.isclose((10 ** logs[bounds[:-1] + 1]).sum(), 1, rel_tol=1e-9)


def test_every_sequence_counts(spark):
    """Scores equal those of a plain recursive model that knows all pairs and triples, also those seen once."""
    train, held = sentences(150, 4), [*sentences(20, 5), "", "W3 never W5"]
    marked = lambda t: ["<begin>", *t.lower().split(), "<end>"]
    grams = Counter(tuple(ws[k: k + n]) for ws in map(marked, train) for n in (1, 2, 3) for k in range(len(ws) - n + 1))
    words = [w for w, in (g for g in grams if len(g) == 1) if w != "<begin>"]
    total = sum(grams[w,] for w in words)
    factor = {n: katz.discounts([sum(len(g) == n and c == r for g, c in grams.items()) for r in range(1, 7)]) for n in (2, 3)}
    after = {}
    for g in grams:
        after.setdefault(g[:-1], []).append(g[-1])

    @cache
    def probability(before, word):
        if not before:
            return (grams[word,] + 1) / (total + len(words) + 1)
        if not grams[before]:
            return probability(before[1:], word)
        own = {w: grams[*before, w] * (factor[len(before) + 1][grams[*before, w]] if grams[*before, w] <= 5 else 1) for w in after[before]}
        count = grams[before] + (sum(own.values()) >= grams[before])
        if word in own:
            return own[word] / count
        return (1 - sum(own.values()) / count) / (1 - sum(probability(before[1:], w) for w in own)) * probability(before[1:], word)

    rows = [(k, t, k >= len(train)) for k, t in enumerate(train + held)]
    found = katz.text_scores(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)).collect()
    for r in found:
        ws = marked(rows[r.doc_id][1])
        assert math.isclose(r.score, sum(math.log10(probability(tuple(ws[max(0, k - 2): k]), ws[k])) for k in range(1, len(ws))), rel_tol=1e-9)


def test_weights_are_read_for_unknown_sequences_only(spark, monkeypatch):
    texts = sentences(4, 6)
    model = katz.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked, find, weights = [], SumTable.find, [id(own.weights) for own in model.sequences]
    monkeypatch.setattr(SumTable, "find", lambda self, keys: (asked.append(len(keys) if id(self) in weights else 0), find(self, keys))[1])

    def lookups(texts):
        asked.clear()
        for hashes, bounds in katz._token_runs(pa.array(texts)):
            model.log_probabilities(*model.number(hashes), bounds)
        return sum(asked)

    assert lookups(texts) == 0
    assert lookups(["W1 never W2"]) > 0


def test_texts_are_looked_up_together(monkeypatch):
    texts = pa.array(["a B", None, "", "c", "a b c d"] * 3)
    whole = [katz._tokens(span) for span in spans(texts, lower=True)]
    monkeypatch.setattr(katz, "spans", lambda texts, lower: spans(texts, lower, span_bytes=3))
    (hashes, bounds), = katz._token_runs(texts)
    assert len(whole) == 1 and (hashes == whole[0][0]).all() and (bounds == whole[0][1]).all()
    monkeypatch.setattr(katz, "LOOKED_UP", 4)
    runs = list(katz._token_runs(texts))
    assert len(runs) > 3 and (np.concatenate([h for h, _ in runs]) == hashes).all()
    assert sum(len(b) - 1 for _, b in runs) == len(texts) and all(b[0] == 0 and b[-1] == len(h) for h, b in runs)


def test_mixing_can_be_undone():
    x = np.random.default_rng(1).integers(0, 1 << 63, 1000, dtype=np.uint64)
    assert (katz._unmix(mix(x)) == x).all()


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string, held_out boolean")
    assert katz.text_scores(df).count() == 0
    one = spark.createDataFrame([(1, "all held out", True)], df.schema)
    assert katz.text_scores(one).first().n_known == 0
