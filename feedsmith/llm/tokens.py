"""Token ids of texts, with a tokenizer of the ``tokenizers`` library.

A byte-level BPE tokenizer first cuts a text before most spaces, around line breaks,
and between letters, digits and other marks, and then works on each part alone. So the
ids of a part can be kept and used again, which saves most of the work on natural text.
Texts where such a cut would not be safe are encoded whole, and so are all texts if a
tokenizer cuts them in other ways.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Parts whose ids a task keeps: so many of the last ones used, and as many of those before them.
KEPT_PARTS = 600_000
#: Parts kept for the next task, the first ones met; these are mostly frequent.
WAITING_PARTS = 100_000
#: Bytes of text whose parts are looked up together, each different one once; a longer text is looked up alone.
SPAN_BYTES = 1 << 20
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Parts that the tokenizer never cuts further: Latin letters, digits or ASCII marks, with the space before them.
_UNCUT = re.compile(" ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+|[!-/:-@\\[-`{-~]+)")
#: Parts that are encoded at a time.
_TOGETHER = 500


def _byte_letters() -> str:
    """Byte-level BPE writes visible Latin-1 characters as themselves, other bytes as letters from U+0100 on."""
    hidden = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b)]
    return "".join(chr(0x100 + hidden.index(b) if b in hidden else b) for b in range(256))


_BYTE_LETTERS = _byte_letters()


def _kinds() -> np.ndarray:
    """By byte: 1 for ASCII letters, 2 for digits, 3 for visible marks, 0 for others."""
    return np.array([0 if not 0x21 <= b <= 0x7E else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], dtype=np.uint8)


_KINDS = _kinds()


def _cuts_at_kinds(definition: dict) -> bool:
    """Whether a tokenizer cuts texts as described above, and never joins a zero byte to others."""
    cutter, zero = definition.get("pre_tokenizer") or {}, _BYTE_LETTERS[0]
    usual = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True) and not cutter.get("add_prefix_space") and not definition.get("normalizer")
    return bool(usual) and [t for t in definition["model"]["vocab"] if zero in t] == [zero]


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, to be sent to the tasks; by default from ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts without special tokens; their strings in a text are ordinary text."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        #: Ids of parts; None for unusual white space, which can't be encoded alone.
        self._parts: dict[str, bytes | None] = {}
        self._older: dict[str, bytes | None] = {}
        self._cuts = _cuts_at_kinds(json.loads(definition))

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, parts: list[str]) -> None:
        uncut = []
        for part in parts:
            if _UNCUT.fullmatch(part):
                uncut.append(part)
            else:
                inner = part[1:] if part.startswith(" ") else part
                alone = part == "\n" or inner and not inner[0].isspace() and not inner[-1].isspace()
                self._parts[part] = self._encode(part) if alone else None
        for k in range(0, len(uncut), _TOGETHER):
            own = uncut[k: k + _TOGETHER]
            # The model's own alphabet has a letter for each byte. That of a zero byte keeps the parts apart.
            letters, _ = codecs.charmap_decode("\0".join(["", *own]).encode(), "strict", _BYTE_LETTERS)
            ids = np.array([t.id for t in self._model.tokenize(letters)], dtype="<u4")
            edges = [*np.flatnonzero(ids == ids[0]).tolist(), len(ids)]
            packed = ids.tobytes()
            self._parts.update((part, packed[4 * a + 4: 4 * b]) for part, a, b in zip(own, edges, edges[1:]))

    def _ids_of(self, parts: list[str]) -> list[bytes | None]:
        """Ids of each part, all different."""
        if len(self._parts) > KEPT_PARTS:
            self._older, self._parts = self._parts, {}
        if missing := [p for p in parts if p not in self._parts]:
            self._parts.update((p, self._older[p]) for p in missing if p in self._older)
            self._learn([p for p in missing if p not in self._older])
        return list(map(self._parts.__getitem__, parts))

    def _encode_span(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; every different part is looked up once."""
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
        bounds = offsets - offsets[0]
        line_end = data == ord("\n")
        cut = line_end | (data == ord(" "))
        # Line breaks are one token where more white space or the end follows them.
        twice = np.flatnonzero(line_end[:-1] & line_end[1:])
        risky = twice[np.append(cut, True)[twice + 2] | np.isin(twice + 2, bounds)]
        whole = np.zeros(len(texts) + 1, dtype=bool)
        whole[np.searchsorted(bounds, np.concatenate([risky, np.flatnonzero(data == 0)]), side="right") - 1] = True

        kinds = _KINDS[data]
        before, after = kinds[:-1], kinds[1:]
        # An apostrophe may belong to the letters after it.
        cut[1:] |= line_end[:-1] | (before != after) & (before > 0) & (after > 0) & ((data[:-1] != ord("'")) | (after != 1))
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.append(np.flatnonzero(cut), len(data))
        parts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        own, which = self._ids_of(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), parts.indices.to_numpy()
        first = np.searchsorted(starts, bounds)
        if None in own:
            unusual = np.array([ids is None for ids in own], dtype=bool)
            whole[np.searchsorted(first, np.flatnonzero(unusual[which]), side="right") - 1] = True
            own = [ids or b"" for ids in own]
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        begins = np.cumsum(sizes) - sizes
        upto = np.zeros(len(which) + 1, dtype=np.int64)
        np.cumsum(sizes[which], out=upto[1:])
        places = np.repeat(begins[which] - upto[:-1], sizes[which]) + np.arange(upto[-1])
        ids = np.frombuffer(b"".join(own), dtype="<u4")[places]
        edges = upto[first].tolist()
        for k, alone in enumerate(whole[:-1].tolist()):
            yield np.frombuffer(self._encode(texts[k].as_py()), dtype="<u4") if alone else ids[edges[k]: edges[k + 1]]

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; none for null and empty texts."""
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        texts = texts.fill_null("")
        if not self._cuts:
            yield from (np.frombuffer(self._encode(text), dtype="<u4") for text in texts.to_pylist())
            return
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        begin = 0
        while begin < len(texts):
            before = ends[begin - 1] if begin else 0
            end = max(int(np.searchsorted(ends, before + SPAN_BYTES, side="right")), begin + 1)
            yield from self._encode_span(texts.slice(begin, end - begin))
            begin = end

    def trim(self) -> None:
        """Forget most parts at the end of a task, so that a waiting worker holds little memory."""
        self._older = {}
        if len(self._parts) > WAITING_PARTS:
            self._parts = dict(islice(self._parts.items(), WAITING_PARTS))


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The task's encoder for a definition; its parts serve the next task too."""
    return Encoder(definition)
