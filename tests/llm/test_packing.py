import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedsmith.llm.packing import Limits, Packer, packed_documents
from feedsmith.llm.tokens import TOKENIZER_FILE


def texts():
    return [(1, "A short text."), (2, None), (3, ""), (4, "word " * 9000), (5, " two  spaces\n\n\nand lines \n"), (5, " two  spaces\n\n\nand lines \n"),
            (None, "no id"), (7, "<|endoftext|> is text here")] + [(100 + k, f"document {k} " * (k % 90)) for k in range(300)]


def test_every_token_is_placed_once(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    df = spark.createDataFrame([(d, t, 0) for d, t in texts()], "doc_id long, text string, length int").repartition(3)
    rows = packed_documents(df).collect()
    sequences, documents = {}, {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
        assert at > 2030 or at.bit_count() == 1  # hardly any padding
    for doc, text in texts():
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(documents[doc])
        if doc == 5:  # the repeated row
            want, pieces = sorted(want * 2), [(0, sorted(t for _, ids in pieces for t in ids))]
        assert [t for _, ids in pieces for t in ids] == want


def test_limits_of_uncut_examples_hold():
    rng = np.random.default_rng(3)
    tokens = rng.integers(1, 900, 2000)
    loss = (tokens * rng.random(2000)).astype(np.int64)
    limits = Limits(tokens=1000, segments=6, loss_tokens=500)
    loss = np.minimum(loss, 500)
    packer = Packer(limits, cut=False)
    packer.add(np.arange(2000), tokens, loss)
    sequences = [*packer.full(), *packer.rest()]
    assert sorted(k for s in sequences for k, _, _ in s) == list(range(2000))
    for s in sequences:
        own = [k for k, _, _ in s]
        assert tokens[own].sum() <= 1000 and loss[own].sum() <= 500 and len(own) <= 6
    least = max(tokens.sum() / 1000, loss.sum() / 500, 2000 / 6)
    assert len(sequences) < 1.12 * least
    with pytest.raises(ValueError):
        packer.add(np.array([1]), np.array([1001]), np.array([1]))


def test_documents_with_prompts_stay_whole(spark):
    rng = np.random.default_rng(5)
    rows = [(k, "word " * int(rng.integers(20, 200)), int(rng.integers(0, 20)) if k % 9 else None) for k in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, answer int").repartition(2)
    limits = Limits(tokens=1000, segments=50, loss_tokens=300)
    pieces = packed_documents(df, limits, loss_tokens="answer", cut=False).collect()
    assert sorted(p.doc_id for p in pieces) == list(range(600)) and all(p.length == p.doc_tokens for p in pieces)
    sequences = {}
    for p in pieces:
        answer = rows[p.doc_id][2]
        sequences.setdefault(p.sequence_id, []).append((p.length, p.length if answer is None else answer))
    tokens, loss = np.array([np.sum(s, axis=0) for s in sequences.values()]).T
    assert tokens.max() <= 1000 and loss.max() <= 300
    assert np.median(tokens) > 800  # prompts don't count as loss-bearing
    with pytest.raises(ValueError):
        packed_documents(df, limits, loss_tokens="answer")


def test_empty_table(spark):
    assert packed_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_many_short_examples_leave_little_padding():
    rng = np.random.default_rng(9)
    for tokens in (np.ones(1_000_000, np.int64), rng.integers(3, 16, 200_000), np.full(50_000, 5)):
        packer = Packer()
        packer.add(np.arange(len(tokens)), tokens, tokens)
        sequences = [*packer.full(), *packer.rest()]
        assert sum(n for s in sequences for *_, n in s) == tokens.sum()
        assert len(sequences) * 2048 < 1.02 * tokens.sum() + 12 * 2048


def test_uncut_documents_beyond_the_limits_are_set_aside(spark):
    df = spark.createDataFrame([(1, "word " * 500), (2, "short"), (3, None)], "doc_id long, text string").coalesce(1)
    pieces = {p.doc_id: p for p in packed_documents(df, Limits(tokens=100), cut=False).collect()}
    assert pieces[1].sequence_id is None and pieces[1].offset is None and pieces[1].length == pieces[1].doc_tokens > 500
    assert pieces[2].sequence_id == pieces[3].sequence_id is not None
