"""Byte-level BPE as a tree reduction: halves are encoded alone and joined at their border.

A token sequence is the encoding of its bytes exactly if each two neighbouring
tokens are the encoding of their own bytes. So joining two encodings changes only
tokens near the border: a window of tokens on both sides is encoded anew and grows
until it begins and ends with the tokens it began and ended with before. Tokens
outside then keep the neighbours they had, which proves them final.

Each step of the reduction runs for all unseen words of many texts at once: first the
leaves of all trees, then all joins of a level.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm.word_tokens import WORD, WORD_END, WordCache, groups_of

#: The split pattern of the rank files: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts that are no longer than this are encoded and decoded in one step.
LEAF_BYTES, LEAF_TOKENS = 32, 512
#: Bytes of parts of one length that are merged at once.
MERGED_BYTES = 500_000
NO_TOKEN = np.iinfo(np.int32).max


class MergeTree:
    """Encoder and decoder over a table of token bytes and ranks; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.split = regex.compile(SPLIT)
        self.packed = {b: i.to_bytes(4, "little") for b, i in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.size = 1 + max(ranks.values())
        pairs = [
            (ranks[t[:i]] * self.size + ranks[t[i:]], rank)
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        ]
        # Two neighbours as one number, in order, and the token that they make.
        self.pairs, self.merged = (np.array(column, np.int64) for column in zip(*sorted([*pairs, (self.size**2, NO_TOKEN)])))
        self.cache = WordCache()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text; the unseen words of all of them are encoded together."""
        split = [WORD.findall(t) for t in texts]
        new = self._encode_words(list(self.cache.unseen(set().union(*split))))
        self.cache.add(new)
        encoded = [b"".join(map(self.cache.newer.__getitem__, words)) for words in split]
        self.cache.drop_long(new)
        return encoded

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        spaces = [w for w in words if w.isspace()]
        others = [w for w in words if not w.isspace()]
        parts = self.split.findall("\n".join(others))
        if parts.count("\n") != max(0, len(others) - 1):
            # Some word holds signs that the pattern takes for white space, so each is split alone.
            parts = [p for w in others for p in ("\n", *self.split.findall(w))][1:]
        of_spaces = [self.split.findall(w) for w in spaces]
        known = self._encode_parts(set(parts).union(*of_spaces))
        found = {w: b"".join(map(known.__getitem__, of_word)) for w, of_word in zip(spaces, of_spaces)}
        known["\n"] = WORD_END
        found.update(zip(others, b"".join(map(known.__getitem__, parts)).split(WORD_END)))
        return found

    def _encode_parts(self, parts: set[str]) -> dict[str, bytes]:
        """Binary ids of matches of the split pattern."""
        data = {part: part.encode("utf-8", "replace") for part in parts}
        new = [x for x in data.values() if x not in self.packed]
        short, long = [x for x in new if len(x) <= LEAF_BYTES], [x for x in new if len(x) > LEAF_BYTES]
        found = dict(zip(short, self._merge_bytes(short))) | dict(zip(long, self._reduce(long)))
        return {part: self.packed.get(x) or found[x] for part, x in data.items()}

    def _reduce(self, parts: list[bytes]) -> list[bytes]:
        """Binary ids of long parts: the leaves of all trees are merged, then joined level by level."""
        cut = [self._leaves(part) for part in parts]
        merged = iter(self._merge_bytes([leaf for leaves in cut for leaf in leaves]))
        rows = [[next(merged) for _ in leaves] for leaves in cut]
        while any(len(row) > 1 for row in rows):
            joined = iter(self._join([pair for row in rows for pair in zip(row[::2], row[1::2])]))
            rows = [[next(joined) for _ in row[1::2]] + row[len(row) // 2 * 2 :] for row in rows]
        return [row[0] for row in rows]

    @staticmethod
    def _leaves(part: bytes) -> list[bytes]:
        """``part`` in pieces of nearly equal length."""
        n = -(-len(part) // LEAF_BYTES)
        ends = [len(part) * i // n for i in range(n + 1)]
        return [part[a:b] for a, b in zip(ends, ends[1:])]

    def _join(self, pairs: list[tuple[bytes, bytes]]) -> list[bytes]:
        """The encodings of the bytes of two encodings each."""
        out, left_over, size = [b""] * len(pairs), list(range(len(pairs))), 4
        while left_over:
            windows = self._merge_bytes([self.decode(np.frombuffer(pairs[i][0][-size:] + pairs[i][1][:size], "<u4").tolist()) for i in left_over])
            growing = []
            for i, window in zip(left_over, windows):
                left, right = pairs[i]
                first_kept = size >= len(left) or window[:4] == left[-size:][:4]
                last_kept = size >= len(right) or window[-4:] == right[:size][-4:]
                if first_kept and last_kept:
                    out[i] = left[:-size] + window + right[size:]
                else:
                    growing.append(i)
            left_over, size = growing, size * 2
        return out

    def _merge_bytes(self, parts: list[bytes]) -> list[bytes]:
        """Binary ids of short parts: in each, the first pair of lowest rank is merged until no pair is a token."""
        out, by_length = [b""] * len(parts), {}
        for i, part in enumerate(parts):
            by_length.setdefault(len(part), []).append(i)
        for length, places in by_length.items():
            step = max(1, MERGED_BYTES // length)
            for start in range(0, len(places), step):
                rows = places[start : start + step]
                data = np.frombuffer(b"".join([parts[i] for i in rows]), np.uint8).reshape(len(rows), length)
                self._merge_rows(np.array(rows), self.byte_ids[data], out)
        return out

    def _merge_rows(self, rows: np.ndarray, ids: np.ndarray, out: list[bytes]) -> None:
        """Merge token sequences of one length, a pair in each at a time, and put their binary ids in ``out`` at ``rows``."""
        made = self._made(ids[:, :-1], ids[:, 1:])
        while len(rows):
            width = ids.shape[1]
            at = made.argmin(1) if width > 1 else np.zeros(len(rows), np.int64)
            every = np.arange(len(rows))
            token = made[every, at] if width > 1 else np.full(len(rows), NO_TOKEN)
            done = token == NO_TOKEN
            if done.any():
                raw, size = ids[done].astype("<u4").tobytes(), 4 * width
                for n, i in enumerate(rows[done].tolist()):
                    out[i] = raw[n * size : n * size + size]
                rows, ids, made, at, token = (x[~done] for x in (rows, ids, made, at, token))
                every = every[: len(rows)]
            if not len(rows):
                return
            ids[every, at] = token
            columns = np.arange(width)
            ids = ids[columns != at[:, None] + 1].reshape(len(rows), width - 1)
            made = made[columns[:-1] != at[:, None]].reshape(len(rows), width - 2)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
            made[before, at[before] - 1] = self._made(ids[before, at[before] - 1], token[before])
            made[after, at[after]] = self._made(token[after], ids[after, at[after] + 1])

    def _made(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two neighbours make, if any."""
        pair = left.astype(np.int64) * self.size + right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.merged[place], NO_TOKEN).astype(np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of a token sequence, joined up the tree."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(path: str) -> bytes:
    """The lines of a rank file (base64 token, rank), read by the driver and shipped to the workers."""
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def merge_tree(rank_lines: bytes) -> MergeTree:
    """The worker's coder for these ranks, with the words it has seen so far."""
    rows = (line.split() for line in rank_lines.splitlines() if line.strip())
    return MergeTree({base64.b64decode(token): int(rank) for token, rank in rows})


def coder(spark: SparkSession, rank_lines: bytes):
    """A column function from text to its binary ids and the bytes decoded from them; null counts as an empty text."""
    shipped = spark.sparkContext.broadcast(rank_lines)

    @F.pandas_udf("ids binary, decoded binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tree = merge_tree(shipped.value)
        for batch in batches:
            texts, ids = [t or "" for t in batch], []
            for start, end in groups_of(texts):
                ids += tree.encode_all(texts[start:end])
            yield pd.DataFrame({"ids": ids, "decoded": [tree.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]})

    return code


def id_count(ids: Column | str) -> Column:
    """Number of ids in a binary column."""
    return (F.octet_length(ids) / 4).cast("bigint")
