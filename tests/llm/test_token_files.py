import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedsmith.llm.id_coder import MAX_IDS, decode_block, encode_block
from feedsmith.llm.token_files import read_token_files, write_token_files
from feedsmith.llm.tokens import TOKENIZER_FILE, Encoder, tokenizer_json


@pytest.mark.parametrize("count", [0, 1, 2, 127, 128, 5000, 70_000])
def test_blocks_round_trip(count):
    rng = np.random.default_rng(count)
    for ids in (rng.integers(0, 50_257, count), rng.zipf(1.4, count) % 900, np.zeros(count), np.arange(count) % 7):
        ids = ids.astype(np.uint32)
        block = encode_block(ids)
        assert (decode_block(block) == ids).all()
    assert count < 5000 or len(block) < count / 2  # a pattern is learnt


def test_ids_beyond_the_limit_are_refused():
    largest = np.array([MAX_IDS - 1, 0, 5], dtype=np.uint32)
    assert (decode_block(encode_block(largest)) == largest).all()
    with pytest.raises(ValueError):
        encode_block(largest + np.uint32(1))


def test_damage_is_noticed():
    block = bytearray(encode_block(np.arange(5000, dtype=np.uint32) % 300))
    block[-900] ^= 4
    with pytest.raises(ValueError):
        decode_block(bytes(block))


def test_ids_are_those_of_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    pieces = ["a", "Zé", "ß", " ", "  ", "\n", "\t", ".", ",", "'s", "'", "$$$", "!?", "12", "[x]", "\\", "\u00a0", "中文", "\0", "<|endoftext|>", "\r\n", "\u0301", "\x1c"]
    rng = random.Random(5)
    texts = ["end\n\n indented", *("".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(20_000))]
    for text, ids in zip(texts, Encoder(tokenizer_json()).encode(texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_different_words_are_looked_up_once(monkeypatch):
    seen = []
    ids_of = Encoder._ids_of
    monkeypatch.setattr(Encoder, "_ids_of", lambda self, parts: seen.append(parts) or ids_of(self, parts))
    ids = list(Encoder(tokenizer_json()).encode(["red, red (red) 7red", None, "", "red red, blue"] * 500))
    assert sorted(*seen) == sorted(["red", " red", ",", " (", ")", " 7", " blue"])
    assert len(ids) == 2000 and (ids[0] == ids[1996]).all() and not len(ids[1])


def test_other_tokenizers_encode_whole_texts():
    definition = json.loads(tokenizer_json())
    definition["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "Digits", "individual_digits": True}, definition["pre_tokenizer"]]}
    text, definition = "in 1984, 2001x", json.dumps(definition)
    assert next(Encoder(definition).encode([text])).tolist() == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids


def test_documents_come_back_in_order(spark, scratch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    rows = [(9, "nine words"), (2, None), (3, ""), (1, "one # two #"), (1, "one # two #"), (None, "no id"), (70, "é " * 4000)]
    rows += [(100 + k, f"text {k * k} " * (k % 50)) for k in range(200)]
    df = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, part int").repartition(4)
    got = read_token_files(write_token_files(df, scratch)).collect()
    start, want = 0, []
    for doc, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_no_documents(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(df, scratch)).count() == 0
