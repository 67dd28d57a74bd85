"""A lossless code for token ids: adaptive predictions of three orders drive a range coder.

Ids are coded in blocks that share nothing, so any block can be read alone, and many blocks are
coded side by side: step ``t`` handles id ``t`` of each of them in one numpy operation.

For every id the model mixes three predictions into one distribution of ``TOTAL`` parts. The ids
that last followed the two previous ids (order 2) and the previous id (order 1) get parts by how
often such guesses were right in this block. The rest goes to the magnitude classes of ids by
their frequencies in the block (order 0); bits within a class are stored as they are.

A coded block: its number of ids and their CRC-32, both little-endian and 32 bits wide, then
16-bit words of the range coder.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
CLASSES = 18
TOTAL_BITS, SLOT_BITS, CLASS_BITS = 16, 10, 12
TOTAL = 1 << TOTAL_BITS
TOP = np.uint64(1 << 48)
LOW = np.uint64(1 << 32)
U16, U32 = np.uint64(16), np.uint64(32)
REFRESH = 64


class Model:
    """The state of all blocks; the first ``k`` of them are still being coded."""

    def __init__(self, blocks: int):
        self.base = np.arange(blocks, dtype=np.int64) << SLOT_BITS
        self.after = np.zeros((2, blocks << SLOT_BITS), np.int32)
        self.right = np.full((2, blocks), TOTAL // 4, np.int64)
        self.counts = np.ones((blocks, CLASSES), np.int64)
        self.last = np.zeros((2, blocks), np.int64)
        self.classes = np.zeros((blocks, CLASSES + 1), np.int64)
        self.rows = np.arange(blocks)
        self.step = 0

    def predict(self, k: int) -> tuple[np.ndarray, ...]:
        """Parts for the order-2 and order-1 guesses, what is left, and the guessed ids plus 1."""
        if self.step % REFRESH == 0:
            counts = self.counts[:k]
            parts = counts * ((1 << CLASS_BITS) - CLASSES) // counts.sum(1, keepdims=True) + 1
            np.cumsum(parts[:, :-1], axis=1, out=self.classes[:k, 1:-1])
            self.classes[:k, -1] = 1 << CLASS_BITS
        one, two = self.last[0, :k], self.last[1, :k]
        mask = (1 << SLOT_BITS) - 1
        self.slot = (self.base[:k] + ((one * 40503 + two * 60493 >> 4) & mask), self.base[:k] + ((one * 40503 >> 3) & mask))
        second, first = self.after[0][self.slot[0]], self.after[1][self.slot[1]]
        parts2 = np.where(second > 0, self.right[0, :k], 0)
        parts1 = (TOTAL - parts2) * self.right[1, :k] >> TOTAL_BITS
        same = first == second
        parts2 = np.minimum(parts2 + np.where(same & (second > 0), parts1, 0), TOTAL - (2 << CLASS_BITS))
        parts1 = np.where(same | (first == 0), 0, np.minimum(parts1, TOTAL - (1 << CLASS_BITS) - parts2))
        return parts2, parts1, TOTAL - parts2 - parts1, second, first

    def learn(self, k: int, ids: np.ndarray, size: np.ndarray, second: np.ndarray, first: np.ndarray) -> None:
        for order, guess in enumerate((second, first)):
            right = self.right[order, :k]
            right += np.where(guess > 0, ((guess == ids + 1) * (TOTAL - 64) - right) >> 5, 0)
            np.maximum(right, 64, out=right)
            self.after[order][self.slot[order]] = ids + 1
        self.counts[self.rows[:k], size] += 24
        self.last[1, :k] = self.last[0, :k]
        self.last[0, :k] = ids
        self.step += 1


def _classes(ids: np.ndarray) -> np.ndarray:
    """Bits of each id: 0 for 0, 1 for 1, 2 for 2 and 3, and so on."""
    return np.frexp(ids.astype(np.float64))[1].astype(np.int64)


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of ids. They must be below 2**17; others raise ``ValueError``."""
    if any(len(block) and int(block.max()) >> CLASSES - 1 for block in blocks):
        raise ValueError("token ids of 2**17 or more can't be coded")
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    lengths = np.array([len(blocks[i]) for i in order], np.int64)
    if not len(lengths):
        return []
    ids = np.zeros((max(int(lengths[0]), 1), len(blocks)), np.int64)
    for lane, i in enumerate(order):
        ids[:lengths[lane], lane] = blocks[i]
    sizes, model = _classes(ids), Model(len(blocks))
    low, span = np.zeros(len(blocks), np.uint64), np.full(len(blocks), TOP)
    words = np.zeros((len(blocks), 2 * len(ids) + 4), np.uint32)
    at = np.zeros(len(blocks), np.int64)

    def put(k: int, start: np.ndarray, unit: np.ndarray, width: np.ndarray) -> None:
        low[:k] += unit * start
        span[:k] = unit * width
        if len(over := np.flatnonzero(low[:k] >= TOP)):
            low[over] -= TOP
            words[over, at[over] - 1] += 1
        if len(small := np.flatnonzero(span[:k] < LOW)):
            words[small, at[small]] = low[small] >> U32
            low[small] = (low[small] & (LOW - np.uint64(1))) << U16
            span[small] <<= U16
            at[small] += 1

    for t in range(int(lengths[0])):
        k = int(np.searchsorted(-lengths, -t))
        now, size = ids[t, :k], sizes[t, :k]
        parts2, parts1, rest, second, first = model.predict(k)
        hit2 = second == now + 1
        hit1 = ~hit2 & (first == now + 1)
        guessed = parts2 + parts1
        lower = rest * model.classes[model.rows[:k], size] >> CLASS_BITS
        upper = rest * model.classes[model.rows[:k], size + 1] >> CLASS_BITS
        start = np.where(hit2, 0, np.where(hit1, parts2, guessed + lower))
        width = np.where(hit2, parts2, np.where(hit1, parts1, upper - lower))
        put(k, start.astype(np.uint64), span[:k] >> U16, width.astype(np.uint64))
        bits = np.where(hit2 | hit1, 0, np.maximum(size - 1, 0))
        put(k, (now & ((1 << bits) - 1)).astype(np.uint64), span[:k] >> bits.astype(np.uint64), np.uint64(1))
        model.learn(k, now, size, second, first)
    for shift in (32, 16, 0):
        words[model.rows, at] = (low >> np.uint64(shift)) & np.uint64(0xFFFF)
        at += 1
    while len(over := np.argwhere(words > 0xFFFF)):  # carries that came after a word was written
        words[over[:, 0], over[:, 1]] -= 1 << 16
        np.add.at(words, (over[:, 0], over[:, 1] - 1), 1)
    coded: list[bytes] = [b""] * len(blocks)
    for lane, i in enumerate(order):
        head = np.array([lengths[lane], zlib.crc32(blocks[i].astype("<u4").tobytes())], "<u4")
        coded[i] = head.tobytes() + words[lane, :at[lane]].astype("<u2").tobytes()
    return coded


def decode(coded: list[bytes]) -> list[np.ndarray]:
    """The ids of each block; a damaged block raises ``ValueError``."""
    heads = [np.frombuffer(block, "<u4", 2) for block in coded]
    order = sorted(range(len(coded)), key=lambda i: -int(heads[i][0]))
    lengths = np.array([heads[i][0] for i in order], np.int64)
    if not len(lengths):
        return []
    words = np.zeros((len(coded), max(len(block) for block in coded) // 2 + 4), np.uint64)
    for lane, i in enumerate(order):
        own = np.frombuffer(coded[i], "<u2", offset=8)
        words[lane, :len(own)] = own
    model, span, at = Model(len(coded)), np.full(len(coded), TOP), np.full(len(coded), 3)
    code = words[:, 0] << U32 | words[:, 1] << U16 | words[:, 2]
    ids = np.zeros((max(int(lengths[0]), 1), len(coded)), np.int64)
    last = words.shape[1] - 1

    def take(k: int, start: np.ndarray, unit: np.ndarray, width: np.ndarray) -> None:
        code[:k] -= unit * start
        span[:k] = unit * width
        if len(small := np.flatnonzero(span[:k] < LOW)):
            code[small] = code[small] << U16 | words[small, np.minimum(at[small], last)]
            span[small] <<= U16
            at[small] += 1

    for t in range(int(lengths[0])):
        k = int(np.searchsorted(-lengths, -t))
        parts2, parts1, rest, second, first = model.predict(k)
        guessed, unit = parts2 + parts1, span[:k] >> U16
        spot = np.minimum(code[:k] // unit, np.uint64(TOTAL - 1)).astype(np.int64)
        hit2, hit1 = spot < parts2, (spot >= parts2) & (spot < guessed)
        size = np.zeros(k, np.int64)
        if len(new := np.flatnonzero(spot >= guessed)):
            bounds = rest[new, None] * model.classes[new, 1:] >> CLASS_BITS
            size[new] = np.minimum((bounds <= (spot - guessed)[new, None]).sum(1), CLASSES - 1)
        lower = rest * model.classes[model.rows[:k], size] >> CLASS_BITS
        upper = rest * model.classes[model.rows[:k], size + 1] >> CLASS_BITS
        start = np.where(hit2, 0, np.where(hit1, parts2, guessed + lower))
        width = np.where(hit2, parts2, np.where(hit1, parts1, upper - lower))
        take(k, start.astype(np.uint64), unit, width.astype(np.uint64))
        bits = np.maximum(size - 1, 0)
        unit = span[:k] >> bits.astype(np.uint64)
        inner = np.minimum((code[:k] // unit).astype(np.int64), (1 << bits) - 1)
        take(k, inner.astype(np.uint64), unit, np.uint64(1))
        now = np.where(hit2, second - 1, np.where(hit1, first - 1, np.where(size > 0, (1 << bits) + inner, 0))).astype(np.int64)
        now = np.clip(now, 0, (1 << 17) - 1)  # only a damaged block has others
        ids[t, :k] = now
        model.learn(k, now, np.where(hit2 | hit1, _classes(now), size), second, first)
    found: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(coded)
    for lane, i in enumerate(order):
        found[i] = ids[:lengths[lane], lane].astype("<u4")
        if zlib.crc32(found[i].tobytes()) != heads[i][1]:
            raise ValueError("a block of token ids is damaged")
    return found
