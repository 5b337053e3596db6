import random
import re

import numpy as np
import pytest
import xxhash

from feedsmith.llm import simhash_groups as sg
from feedsmith.llm.components import connected_components
from feedsmith.llm.golay import nearby_codewords

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    shingles = [words[i: i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(rows):
    """Smallest reachable id by comparing all pairs."""
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    out = []
    for k, (doc, _) in enumerate(rows):
        ids = [d for (d, _), g in zip(rows, group) if g == group[k] and d is not None]
        out.append((doc, f"{prints[k]:016x}", min(ids, default=None)))
    return sorted(out, key=str)


def some_rows():
    rng = random.Random(5)
    vocabulary = ["Harbor", "tide", "bread", "mist", "été", "lamp", "stone", "quiet", "river", "Ärger"]
    rows = []
    for k in range(60):
        words = [rng.choice(vocabulary) + str(rng.randrange(30)) for _ in range(rng.choice([3, 40, 300]))]
        rows.append((1000 - k, " ".join(words)))
        for c in range(k % 4):
            words[rng.randrange(len(words))] = f"changed{c}"
            rows.append((2000 + 10 * k + c, "\n ".join(words)))
    return rows + [(7, None), (8, ""), (9, " \t\n"), (None, None), (None, "lonely words without an id"),
                   (11, "one"), (11, "one"), (12, "ONE"), (13, "one two three four"), (14, "x" * 300_000)]


def test_matches_all_pairs(spark):
    rows = some_rows()
    df = spark.createDataFrame([(d, t, "own", 3.5) for d, t in rows], "doc_id long, text string, fingerprint string, component_id double")
    got = sorted(map(tuple, sg.near_duplicate_groups(df).collect()), key=str)
    assert got == plain_groups(rows)


def test_one_row_of_each_group_stays(spark):
    rows = some_rows()
    df = spark.createDataFrame([(d, t, "own", k) for k, (d, t) in enumerate(rows)], "doc_id long, text string, row string, place long")
    kept = sg.keep_one_of_each_group(df)
    assert kept.columns == df.columns
    got = sorted(r.doc_id if r.doc_id is not None else -1 for r in kept.collect())
    want = {c for _, _, c in plain_groups(rows) if c is not None}
    assert got == sorted([-1, *want])  # and the group without an id


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert sg.near_duplicate_groups(df).count() == 0
    assert sg.keep_one_of_each_group(df).count() == 0


@pytest.mark.parametrize("bits", range(5))
def test_near_fingerprints_always_share_a_key(bits):
    rng = np.random.default_rng(bits)
    one = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    other = one.copy()
    for k in range(len(one)):
        for bit in rng.permutation(64)[:bits]:
            other[k] ^= np.uint64(1 << int(bit))
    a, b = ({} for _ in range(2))
    for values, into in ((one, a), (other, b)):
        for key, owner in zip(*sg.golay_keys(values)):
            into.setdefault(int(owner), set()).add(int(key))
    for k in range(len(one)):
        met = {(x >> 1) for x in a[k]} & {(x >> 1) for x in b[k]}
        assert any(not (2 * x + 1 in a[k] and 2 * x + 1 in b[k]) for x in met)


def test_codewords_are_within_four_bits():
    near, filled = nearby_codewords()
    assert set(filled.tolist()) == {1, 6}
    assert len(np.unique(near)) <= 4096


def test_large_keys_are_split_without_losing_links(spark):
    rng = random.Random(1)
    centre, values = rng.getrandbits(63), set()
    while len(values) < 700:
        values.add(centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    whole = connected_components(sg.near_links(df))
    split = connected_components(sg.near_links(df, block=50))
    assert sorted(whole.collect()) == sorted(split.collect())
    assert whole.count() == 699


def test_components_of_a_path_and_a_cycle(spark):
    links = [(k, k + 1) for k in range(40)] + [(101, 100), (102, 101), (100, 102), (5, 5), (None, 3), (7, 6)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{k: 0 for k in range(1, 41)}, 101: 100, 102: 100}
