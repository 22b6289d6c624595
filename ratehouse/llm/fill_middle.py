"""Fill-in-the-middle texts: a middle part moves to the end, so that a model learns to write it from both sides.

A text is cut into units (runs of ASCII letters, and single other characters) and two
drawn places part it into prefix, middle and suffix. Tasks emit each part in pieces of
whole units, keyed by row and place in the new text. A secondary sort brings the pieces of
a text together in order, so a text of any length streams through without being joined.
For a check, the new texts are taken apart by their signs and sorted back into the old
order; rows stay in their partition for that, so nothing is shuffled again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Place of the part that each sign begins in the original text.
PLACE = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
UNITS_IN_PIECE = 8192
#: Text that a task sorts at once.
TASK_BYTES = 32_000_000


class Rules(NamedTuple):
    """``seed`` begins the text that is hashed for the draws; of 100 texts, ``changed`` are cut, ``suffix_first`` of 100 of those in the order suffix, prefix, middle."""

    seed: str = "1"
    changed: int = 90
    suffix_first: int = 20


class Header(NamedTuple):
    """What is known of a text besides its pieces; lengths count characters and are null in plain texts."""

    doc_id: int | None
    n_units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None


HEADER_SCHEMA = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long"


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def unit_starts(text: np.ndarray) -> np.ndarray:
    """Byte offsets of the units of a UTF-8 text."""
    letter = ((text | 32) - np.uint8(97)) < 26
    starts = (text & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def cut(doc_id: int | None, data: bytes, rules: Rules) -> Iterator[Header | bytes]:
    """Header and pieces of the new text, in order. A null id is drawn for like an empty one."""
    text = np.frombuffer(data, np.uint8)
    starts = unit_starts(text)
    n = len(starts)
    digest = hashlib.sha256(f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, change, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not data or change % 100 >= rules.changed or any(sign in data for sign in PLACE):
        yield Header(doc_id, n, "plain", None, None)
        yield from _pieces(data, starts, 0, n)
        return
    a, b = sorted((first % (n + 1), second % (n + 1)))
    ends = np.append(starts, len(data))
    parts = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, n)}
    form, signs = ("spm", (SUFFIX, PREFIX, MIDDLE)) if order % 100 < rules.suffix_first else ("psm", (PREFIX, SUFFIX, MIDDLE))
    yield Header(doc_id, n, form, _characters(text[: ends[a]]), _characters(text[ends[a] : ends[b]]))
    for sign in signs:
        yield sign
        yield from _pieces(data, starts, *parts[sign])


def _pieces(data: bytes, starts: np.ndarray, first: int, last: int) -> Iterator[bytes]:
    for i in range(first, last, UNITS_IN_PIECE):
        end = min(i + UNITS_IN_PIECE, last)
        yield data[starts[i] : starts[end] if end < len(starts) else len(data)]


def _row(key: tuple) -> int:
    return key[0]


def new_text_pieces(docs: DataFrame, rules: Rules = Rules()) -> RDD:
    """The new texts of ``docs`` (doc_id, text) as ((row, place), header or piece), those of a row together and in order.

    ``docs`` must be a stored table, whose rows come in the same order if a task is
    repeated: rows are told apart by their place, so ids may be null or occur twice.
    Null texts count as empty. Partitions are as many as keep each small enough to be sorted in memory.
    """

    def emit(rows: Iterator) -> Iterator[tuple]:
        task = TaskContext.get().partitionId() << 33
        for i, (doc_id, text) in enumerate(rows):
            for place, piece in enumerate(cut(doc_id, bytes(text), rules)):
                yield (task + i, place), piece

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    read = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary")).rdd
    return read.mapPartitions(emit).repartitionAndSortWithinPartitions(size // TASK_BYTES + 1, _row)


def new_texts(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Each row of ``docs`` with its new text: doc_id, n_units, form, prefix_chars, middle_chars, text."""

    def join(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for _, of_row in groupby(pieces, lambda piece: piece[0][0]):
            header, *parts = (value for _, value in of_row)
            yield (*header, b"".join(parts).decode())

    texts = new_text_pieces(docs, rules).mapPartitions(join)
    return docs.sparkSession.createDataFrame(texts, f"{HEADER_SCHEMA}, text string", verifySchema=False)


def check_sums(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Each row of ``docs`` with the SHA-256 of its new text and of the old one as restored from it.

    Columns: doc_id, n_units, form, prefix_chars, middle_chars, new_sha256, restored_sha256.
    """

    def take_apart(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for row, of_row in groupby(pieces, lambda piece: piece[0][0]):
            header, digest, part = next(of_row)[1], hashlib.sha256(), 0
            for (_, place), piece in of_row:
                digest.update(piece)
                if header.form != "plain" and piece in PLACE:
                    part = PLACE[piece]
                else:
                    yield (row, part, place), piece
            yield (row, -1, 0), (*header, digest.hexdigest())

    def restore(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for _, of_row in groupby(pieces, lambda piece: piece[0][0]):
            known, digest = next(of_row)[1], hashlib.sha256()
            for _, piece in of_row:
                digest.update(piece)
            yield (*known, digest.hexdigest())

    new = new_text_pieces(docs, rules)
    # The same partitioner as before: this sorts each partition again without a shuffle.
    old = new.mapPartitions(take_apart, preservesPartitioning=True).repartitionAndSortWithinPartitions(new.getNumPartitions(), _row)
    schema = f"{HEADER_SCHEMA}, new_sha256 string, restored_sha256 string"
    return docs.sparkSession.createDataFrame(old.mapPartitions(restore), schema, verifySchema=False)
