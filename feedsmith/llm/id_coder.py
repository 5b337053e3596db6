"""Adaptive range coder for token ids.

A block of ids is cut into lanes that are coded side by side with one model. For each
id the model mixes three predictions: the id that last followed the two ids before it
(order 2), the one that last followed the id before it (order 1), and the ids'
frequencies so far (order 0). How much each weighs depends on how often the first
two were right of late, and is learnt as coding goes on. An id's probability is the sum
of what all three give it, and that is its part of the coder's range.

Coder and decoder learn from the same ids in the same order, starting anew with each
block, so each block can be decoded alone. A block starts with checksums of its bytes
and of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1 << 20
#: Ids must be smaller than this.
MAX_IDS = 1 << 22
LANES = 4096
#: Most steps between updates of the frequencies and weights.
REFRESH = 32

_HEADER = struct.Struct("<4sIIIIII")  # mark, ids, lanes, ids' upper bound, 16-bit words, checksums of ids and of the rest
_MARK = b"ids3"
#: The coder's range has 48 bits, and is moved on by a word of 16 when it falls below 32.
_WORD, _LOW_BITS, _LEAST = 16, (1 << 32) - 1, 1 << 32
_CONTEXT_BITS = 18
#: Ids' frequencies are kept as about so many shares, each id having one at least.
_SHARES = 1 << 20
#: Each share is worth up to so many parts of the range; the guesses get what is left of them.
_WORTH = 1 << 8


class _Model:
    """What has been learnt from the ids of a block so far.

    A follower is stored as four times its id, plus how sure it is (0 to 3).
    """

    def __init__(self, bound: int, lanes: int) -> None:
        self.counts = np.ones(bound, dtype=np.int64)
        self.first = np.zeros(bound, dtype=np.int64)
        self.second = np.zeros(1 << _CONTEXT_BITS, dtype=np.int64)
        #: How often the order 2 guess, only the order 1 guess, and neither was right, by how sure they were.
        self.outcomes = np.ones((32, 3), dtype=np.int64)
        self.last = self.last_but_one = np.zeros(lanes, dtype=np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.steps = 0
        self._refresh()

    def _refresh(self) -> None:
        if self.waiting:
            ids, outcomes = map(np.concatenate, zip(*self.waiting))
            self.counts += 24 * np.bincount(ids, minlength=len(self.counts))
            self.outcomes += np.bincount(outcomes, minlength=self.outcomes.size).reshape(self.outcomes.shape)
            self.waiting = []
        bound = len(self.counts)
        self.shares = 1 + self.counts * (max(_SHARES, 4 * bound) - bound) // self.counts.sum()
        self.upto = np.cumsum(self.shares) - self.shares
        shares = int(self.shares.sum())
        self.total = shares * _WORTH
        right_2, right_1, neither = self.outcomes.T
        self.worths = np.clip(_WORTH * neither // self.outcomes.sum(axis=1), 1, _WORTH - 1)
        left = (_WORTH - self.worths) * shares
        self.extras_2 = left * right_2 // (right_2 + right_1)
        self.extras_1 = left - self.extras_2

    def predict(self) -> None:
        """Guesses for the next ids, with the parts each adds to its id (``extra``), and what a share is worth."""
        self.context = (self.last * 0x9E3779B1 + self.last_but_one * 0x85EBCA6B >> 7) & ((1 << _CONTEXT_BITS) - 1)
        self.follower_2, self.follower_1 = self.second[self.context], self.first[self.last]
        self.guess_2, self.guess_1 = self.follower_2 >> 2, self.follower_1 >> 2
        sure = (self.follower_2 & 3) << 2 | self.follower_1 & 3
        self.state = sure << 1 | (self.guess_1 == self.guess_2)
        self.worth, self.extra_2, self.extra_1 = self.worths[self.state], self.extras_2[self.state], self.extras_1[self.state]

    def parts(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' parts of the range begin, and how many they are."""
        begin = self.worth * self.upto[ids] + self.extra_2 * (ids > self.guess_2) + self.extra_1 * (ids > self.guess_1)
        return begin, self.worth * self.shares[ids] + self.extra_2 * (ids == self.guess_2) + self.extra_1 * (ids == self.guess_1)

    def share_at(self, part: np.ndarray) -> np.ndarray:
        """The share that a part of the range belongs to; what a guess adds counts to its id's last share."""
        swap = self.guess_2 > self.guess_1
        lower, upper = np.where(swap, self.guess_1, self.guess_2), np.where(swap, self.guess_2, self.guess_1)
        extra = np.where(swap, self.extra_1, self.extra_2)
        for guess, own in ((lower, extra), (upper, self.extra_1 + self.extra_2 - extra)):
            end = self.worth * (self.upto[guess] + self.shares[guess])
            part = np.where(part < end, part, np.maximum(end - 1, part - own))
        return (part / self.worth).astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        fresh = ids << 2
        right_2, right_1 = self.guess_2 == ids, self.guess_1 == ids
        for table, at, right, old in ((self.second, self.context, right_2, self.follower_2), (self.first, self.last, right_1, self.follower_1)):
            table[at] = np.where(right, np.minimum(old + 1, old | 3), np.where(old & 2, old - 1, fresh))
        self.last_but_one, self.last = self.last, ids
        self.waiting.append((ids, 3 * self.state + np.where(right_2, 0, 2 - right_1)))
        self.steps += 1
        if len(self.waiting) >= min(REFRESH, 1 + self.steps // 4):
            self._refresh()


def _shape(count: int) -> tuple[int, int]:
    """Lanes, and ids in each lane but the last ones."""
    lanes = max(1, min(LANES, count // 128))
    return lanes, -(-count // lanes)


def _carried(words: np.ndarray) -> np.ndarray:
    """Words of 16 bits, with what exceeds them added to the word before."""
    while (over := words >> _WORD).any():
        words &= (1 << _WORD) - 1
        words[:, :-1] += over[:, 1:]
    return words.astype("<u2")


def encode_block(ids: np.ndarray) -> bytes:
    """One independent block for up to :data:`BLOCK_IDS` ids; raises ``ValueError`` if one isn't below :data:`MAX_IDS`."""
    count, bound = len(ids), int(ids.max(initial=0)) + 1
    if bound > MAX_IDS:
        raise ValueError(f"token ids must be below {MAX_IDS}")
    lanes, steps = _shape(count)
    table = np.zeros(lanes * steps, dtype=np.int64)
    table[:count] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Model(bound, lanes)
    low, width = np.zeros(lanes, dtype=np.int64), np.full(lanes, (1 << 48) - 1, dtype=np.int64)
    room = 2 * steps + 3
    out, place = np.zeros(lanes * room, dtype=np.uint32), np.arange(lanes)

    def put(at: np.ndarray) -> None:
        own, to = low[at], place[at]
        out[to] = own >> 32
        place[at] = to + lanes
        low[at] = (own & _LOW_BITS) << _WORD
        width[at] <<= _WORD

    for own in table:
        model.predict()
        begin, parts = model.parts(own)
        unit = width // model.total
        low += unit * begin
        np.multiply(unit, parts, out=width)
        while len(narrow := np.flatnonzero(width < _LEAST)):
            put(narrow)
        model.learn(own)
    for _ in range(3):
        put(np.arange(lanes))
    filled = place // lanes
    longest = int(filled.max())
    words = _carried(out.reshape(room, lanes)[:longest].T.copy())[np.arange(longest) < filled[:, None]]
    body = filled.astype("<u4").tobytes() + words.tobytes()
    fields = (_MARK, count, lanes, bound, len(words), zlib.crc32(ids.astype("<u4").tobytes()))
    return _HEADER.pack(*fields, zlib.crc32(body, zlib.crc32(_HEADER.pack(*fields, 0)))) + body


def block_size(head: bytes) -> int:
    """Bytes of a block, from its first :data:`HEADER_BYTES`."""
    mark, _, lanes, _, words, _, _ = _HEADER.unpack(head)
    if mark != _MARK:
        raise ValueError("not a block of token ids")
    return _HEADER.size + 4 * lanes + 2 * words


HEADER_BYTES = _HEADER.size


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if it doesn't match its checksums."""
    *fields, checksum = _HEADER.unpack_from(block)
    if zlib.crc32(block[_HEADER.size:], zlib.crc32(_HEADER.pack(*fields, 0))) != checksum:
        raise ValueError("a block of token ids is damaged")
    _, count, lanes, bound, _, ids_checksum = fields
    steps = -(-count // lanes)
    filled = np.frombuffer(block, dtype="<u4", count=lanes, offset=_HEADER.size).astype(np.int64)
    words = np.frombuffer(block, dtype="<u2", offset=_HEADER.size + 4 * lanes).astype(np.int64)
    place = np.cumsum(filled) - filled
    model = _Model(bound, lanes)
    # The code counts from the start of the range.
    code, width = np.zeros(lanes, dtype=np.int64), np.full(lanes, (1 << 48) - 1, dtype=np.int64)
    for _ in range(3):
        code = code << _WORD | words[place]
        place += 1

    def take(at: np.ndarray) -> None:
        to = place[at]
        code[at] = code[at] << _WORD | words[to]
        place[at] = to + 1
        width[at] <<= _WORD

    table = np.zeros((steps, lanes), dtype=np.int64)
    shares = None
    for k in range(steps):
        if shares is not model.shares:
            shares = model.shares
            owner = np.repeat(np.arange(bound, dtype=np.int32), shares)  # the id that has each share
        model.predict()
        unit = width // model.total
        part = np.minimum(code / unit, model.total - 1).astype(np.int64)  # exact, as both have less than 53 bits
        own = owner[model.share_at(part)].astype(np.int64)
        begin, parts = model.parts(own)
        code -= unit * begin
        np.multiply(unit, parts, out=width)
        while len(narrow := np.flatnonzero(width < _LEAST)):
            take(narrow)
        model.learn(own)
        table[k] = own
    ids = table.T.ravel()[:count].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != ids_checksum:
        raise ValueError("a block of token ids is damaged")
    return ids
