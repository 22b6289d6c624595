"""Token ids of whole texts through the ``tokenizers`` library, each distinct word encoded once per worker.

Both supported kinds of tokenizer (byte-level BPE, and BPE with word ends) never
merge across the gap between two words, so a text's ids are the joined ids of its
words. Words are cached between batches in two generations of bounded bytes: when the
newer one is full the older one goes, and words still in use are carried over. Long
words, such as whole passages of a script without spaces, are not kept.

Unseen Latin words are split and mapped to byte characters here, many at once, so that
the library's model only has to merge each new part; other words go through all of its steps.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import regex

#: Unicode White_Space, as the tokenizers' own split patterns see it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Bytes of a generation of cached words, with about so many for each word besides its characters and ids.
CACHE_BYTES, ENTRY_BYTES = 40_000_000, 200
#: Longer words hardly come again.
LONGEST_KEPT, CACHED_PARTS = 64, 100_000
#: Stands between the ids of two words; no id is that large.
WORD_END = b"\xff" * 4
#: Texts that are one token wherever they stand between words; the first that a tokenizer keeps as a token is used.
MARKS = ("\n", "\n½\n", "\n¼\n")
#: Words whose letters, case and composition are the same in every Unicode version.
LATIN = re.compile("[ -~\xa1-\u024f]*")
#: The split pattern of byte-level tokenizers that name none: contractions, letters, numbers, other signs, white space.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[int, int]:
    """The character that byte-level vocabularies use for each byte: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class WordCache:
    """Encoded words in two generations, each of bounded bytes."""

    def __init__(self):
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def unseen(self, words: set[str]) -> set[str]:
        """The words to encode; known ones of the older generation are carried over."""
        if self.size > CACHE_BYTES:
            self.newer, self.older, self.size = {}, self.newer, 0
        new = words.difference(self.newer)
        carried = new.intersection(self.older)
        self.add({w: self.older[w] for w in carried})
        return new - carried

    def add(self, encoded: dict[str, bytes]) -> None:
        self.newer.update(encoded)
        self.size += ENTRY_BYTES * len(encoded) + sum(map(len, encoded)) + sum(map(len, encoded.values()))

    def drop_long(self, encoded: dict[str, bytes]) -> None:
        """Forget those of the words just added that are too long to keep."""
        for word in [w for w in encoded if len(w) > LONGEST_KEPT]:
            self.size -= ENTRY_BYTES + len(word) + len(self.newer.pop(word))


class LatinMerger:
    """Encodes Latin words with the merges of a tokenizer's definition; words often share parts, which are kept."""

    def __init__(self, definition: str, model):
        parts = json.loads(definition)
        steps = (parts["normalizer"] or {}).get("normalizers", [])
        self.lower = any(step["type"] == "Lowercase" for step in steps)
        splits = [p for p in parts["pre_tokenizer"].get("pretokenizers", []) if p["type"] == "Split"]
        self.split = regex.compile(splits[0]["pattern"]["Regex"] + r"|\n" if splits else BYTE_LEVEL_SPLIT)
        # Line feeds, which no Latin word holds, part words and what the pattern has split.
        self.characters = _byte_characters() | {ord("\n"): ord("\n")}
        self.model = model
        self.packed = [i.to_bytes(4, "little") for i in range(1 + max(parts["model"]["vocab"].values()))]
        self.known = {"\n": WORD_END}

    def encode(self, words: list[str]) -> list[bytes]:
        text = "\n".join(words)
        pieces = self.split.findall(text.lower() if self.lower else text)
        if len(self.known) > CACHED_PARTS:
            self.known = {"\n": WORD_END}
        new = list(set(pieces).difference(self.known))
        mapped = "\n".join(new).encode().decode("latin-1").translate(self.characters).split("\n")
        tokenize, packed = self.model.tokenize, self.packed
        self.known.update((piece, b"".join([packed[t.id] for t in tokenize(m)])) for piece, m in zip(new, mapped))
        return b"".join(map(self.known.__getitem__, pieces)).split(WORD_END)


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.mark, self.mark_id = next((m, ids[0]) for m in MARKS if len(ids := self._ids(m)) == 1)
        self.latin = LatinMerger(definition, self.tokenizer.model)
        self.cache = WordCache()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text; the unseen words of all of them are encoded together."""
        split = [WORD.findall(t) for t in texts]
        new = self._encoded(self.cache.unseen(set().union(*split)))
        self.cache.add(new)
        encoded = [b"".join(map(self.cache.newer.__getitem__, words)) for words in split]
        self.cache.drop_long(new)
        return encoded

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encoded(self, words: set[str]) -> dict[str, bytes]:
        """Encode words in long calls, with a mark between them that tells them apart."""
        sign, found = self.mark.strip() or "\n", {}
        latin, others = [], []
        for w in words:
            if w.isspace() or sign in w:
                found[w] = np.array(self._ids(w), "<u4").tobytes()
            else:
                (latin if len(w) <= LONGEST_KEPT and LATIN.fullmatch(w) else others).append(w)
        for i in range(0, len(latin), 4096):
            found.update(zip(latin[i : i + 4096], self.latin.encode(latin[i : i + 4096])))
        for i in range(0, len(others), 4096):
            ids = np.array(self._ids(self.mark.join(others[i : i + 4096])), "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids)) * 4
            begins = np.append(0, ends[:-1] + 4)
            raw = ids.tobytes()
            found.update((w, raw[a:b]) for w, a, b in zip(others[i:], begins.tolist(), ends.tolist()))
        return found


@functools.lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer of this definition, with the words it has seen so far."""
    return WordTokenizer(definition)


def read_definition(path: str) -> str:
    """A tokenizer's JSON definition, read by the driver and shipped to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def groups_of(texts: list[str | None], characters: int = 2_000_000):
    """Index ranges over ``texts`` of about so many characters each, to bound what is held at once."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= characters:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
