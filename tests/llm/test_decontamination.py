import random
import re
import tracemalloc
from collections import Counter

import numpy as np

from feedsmith.llm import decontamination as dc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(words):
    k = min(5, len(words))
    return Counter(zip(*(words[i:] for i in range(k)))) if words else Counter()


def best_similarity(text, item):
    """Over all windows of the item's length."""
    words, own = WORD.findall((text or "").lower()), WORD.findall((item or "").lower())
    n = min(len(own), len(words))
    if not own or not words:
        return 0.0
    target = shingles(own)
    windows = (shingles(words[i: i + n]) for i in range(len(words) - n + 1))
    return max((w & target).total() / (w | target).total() if w else 0 for w in windows)


def test_matches_all_windows(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(3000)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    items = [some(rng.randint(12, 60)) for _ in range(40)] + [["tiny", "item"], some(5), ["a"] * 20]
    documents = []
    for k in range(150):
        own = list(items[k % len(items)])
        for _ in range(k % 4):
            at = rng.randrange(len(own))
            own[at: at + rng.randrange(2)] = some(1)
        if k % 5 == 0:  # halves swapped
            own = own[len(own) // 2:] + own[:len(own) // 2]
        elif k % 5 == 1:  # a part moved to the end
            own = own[:3] + own[6:] + own[3:6]
        documents.append("\n".join(" ".join(p).upper() for p in (some(rng.randrange(90)), own, some(rng.randrange(90))) if p))
    documents += [None, "", " ", "w1", " ".join(items[3][:-2]), documents[0], "long " * 200_000 + " ".join(items[5])]
    benchmark = [(k, " ".join(i)) for k, i in enumerate(items)] + [(900, None), (901, ""), (902, " ".join(items[0]))]
    got = dc.contaminated_documents(
        spark.createDataFrame([(k, t, 1) for k, t in enumerate(documents)], "doc_id long, text string, found int"),
        spark.createDataFrame(benchmark, "item_id long, text string"),
    ).collect()
    found = {(r.doc_id, r.item_id): r.similarity for r in got}
    assert len(found) == len(got)
    for d, text in enumerate(documents[:-1]):
        for i, item in benchmark:
            want = best_similarity(text, item)
            assert ((d, i) in found) == (want >= 0.8), (d, i, want)
    assert (len(documents) - 1, 5) in found


def test_many_items_of_one_length_take_bounded_memory():
    rng = np.random.default_rng(4)
    windows, items = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (300, 100_000))
    windows[7] = items[500] ^ np.uint64(0b10110001)
    tracemalloc.start()
    i, j = dc._blocks_near(windows, items, 5)
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()
    assert (7, 500) in set(zip(i.tolist(), j.tolist()))


def test_clean_documents_stay(spark):
    item = " ".join(f"word{k}" for k in range(20))
    rows = [(1, f"before {item} after", "x"), (2, "clean text", "y"), (2, "clean text", "y"), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, found string")
    for benchmark, left in (([("q", item)], 3), ([("q", None)], 4), ([], 4)):
        kept = dc.drop_contaminated(df, spark.createDataFrame(benchmark, "item_id string, text string"))
        assert kept.columns == df.columns and kept.count() == left
