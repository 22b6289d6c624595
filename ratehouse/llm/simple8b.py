"""Simple-8b word-aligned coding of unsigned integers in numpy.

A 64-bit word holds a 4-bit selector and up to 240 values of equal width. Values
that need more than 60 bits escape: a word with selector 15 says that the next
word is one raw 64-bit value. Values are coded in blocks of ``BLOCK`` ids that
start at a word of their own, so blocks are encoded side by side and any block is
decoded without the ones before it.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values in a word and bits of each, by selector 0 to 14; selector 15 escapes.
COUNTS = np.array([240, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)
SINGLE, ESCAPE = 14, 15


def _selectors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the selector of a word that begins there and how many values it takes.

    Values that fit a narrow selector fit all wider ones too, so each step looks
    only at the positions that the step before has kept: all side by side while
    many are left, then one by one.
    """
    n, room = len(values), int(COUNTS[0])
    blocks = -(-n // BLOCK)
    bits = np.zeros(blocks * BLOCK, np.uint8)
    bits[:n] = np.frexp(values.astype(np.float64))[1]
    padded = np.zeros((blocks, BLOCK + room), np.uint8)
    padded[:, :BLOCK] = bits.reshape(blocks, BLOCK)
    selector = np.full((blocks, BLOCK), ESCAPE, np.uint8)
    widest, seen, s = padded[:, :BLOCK].copy(), 1, SINGLE
    while s >= 0:
        for j in range(seen, COUNTS[s]):
            np.maximum(widest, padded[:, j : j + BLOCK], out=widest)
        seen = COUNTS[s]
        fits = widest <= WIDTHS[s]
        selector[fits] = s
        s -= 1
        if np.count_nonzero(fits) < fits.size // 16:
            break
    selector, position = selector.ravel(), np.flatnonzero(fits)
    widest, place = widest.ravel()[position], position + position // BLOCK * room
    padded = padded.ravel()
    while s >= 0 and len(position):
        for j in range(seen, COUNTS[s]):
            widest = np.maximum(widest, padded[place + j])
        seen = COUNTS[s]
        fits = widest <= WIDTHS[s]
        position, place, widest = position[fits], place[fits], widest[fits]
        selector[position] = s
        s -= 1
    selector = selector[:n]
    taken = np.append(COUNTS, 1)[selector]
    left = np.minimum(BLOCK - np.arange(n) % BLOCK, n - np.arange(n))
    return selector, np.minimum(taken, left)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` as 64-bit words, and the index of the first word of each block."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    selector, taken = _selectors(values)
    at = np.arange(0, n, BLOCK)
    end = np.minimum(at + BLOCK, n)
    starts = []
    while len(at):
        starts.append(at)
        at = at + taken[at]
        at, end = at[at < end], end[at < end]
    start = np.sort(np.concatenate(starts))
    kind, count = selector[start].astype(np.int64), taken[start]
    place = np.concatenate([[0], np.cumsum(1 + (kind == ESCAPE))])
    words = np.zeros(place[-1], np.uint64)
    packed = kind.astype(np.uint64) << np.uint64(60)
    for s in range(1, SINGLE + 1):
        rows = np.flatnonzero(kind == s)
        for j in range(COUNTS[s] if len(rows) else 0):
            rows = rows[count[rows] > j]
            packed[rows] |= values[start[rows] + j] << np.uint64(j * WIDTHS[s])
    words[place[:-1]] = packed
    raw = np.flatnonzero(kind == ESCAPE)
    words[place[raw] + 1] = values[start[raw]]
    blocks = place[np.searchsorted(start, np.arange(0, n, BLOCK))]
    return words, blocks.astype(np.int32)


def decode(words: np.ndarray, blocks: np.ndarray, n: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """Values ``first`` to ``last`` of ``n`` coded ones; only the blocks that hold them are read."""
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint64)
    b0, b1 = first // BLOCK, -(-last // BLOCK)
    base, stop = b0 * BLOCK, min(b1 * BLOCK, n)
    words = words[blocks[b0] : blocks[b1] if b1 < len(blocks) else len(words)]
    kind = (words >> np.uint64(60)).astype(np.int64)
    raw = _raw_words(kind)
    heads = np.flatnonzero(~raw)
    kind = kind[heads]
    count = np.append(COUNTS, 1)[kind]
    ends = _ends(count, blocks[b0:b1] - blocks[b0], heads, stop - base)
    begin = np.concatenate([[0], ends[:-1]])
    count = ends - begin
    out = np.zeros(stop - base, np.uint64)
    for s in range(1, SINGLE + 1):
        rows = np.flatnonzero(kind == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for j in range(COUNTS[s] if len(rows) else 0):
            rows = rows[count[rows] > j]
            out[begin[rows] + j] = (words[heads[rows]] >> np.uint64(j * WIDTHS[s])) & mask
    escaped = np.flatnonzero(kind == ESCAPE)
    out[begin[escaped]] = words[heads[escaped] + 1]
    return out[first - base : last - base]


def _raw_words(kind: np.ndarray) -> np.ndarray:
    """Which words are raw values: those after an escape that is not itself raw."""
    raw = np.zeros(len(kind), bool)
    marks = np.flatnonzero(kind == ESCAPE)
    if len(marks):
        run = np.concatenate([[0], np.cumsum(np.diff(marks) != 1)])
        first = np.searchsorted(run, run)
        heads = marks[(np.arange(len(marks)) - first) % 2 == 0]
        raw[heads + 1] = True
    return raw


def _ends(count: np.ndarray, blocks: np.ndarray, heads: np.ndarray, n: int) -> np.ndarray:
    """Where each word's values end: words fill up, except that the last of a block stops at its border."""
    firsts = np.searchsorted(heads, blocks)
    before = np.concatenate([[0], np.cumsum(count)])
    block = np.searchsorted(firsts, np.arange(len(count)), "right") - 1
    ends = before[1:] - before[firsts][block] + block * BLOCK
    return np.minimum(ends, np.minimum((block + 1) * BLOCK, n))
