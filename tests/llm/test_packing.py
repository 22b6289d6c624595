"""Packing keeps every token once, without gaps, in nearly the fewest sequences."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from ratehouse.llm import packing, word_tokens
from ratehouse.llm.storage import written


@pytest.mark.parametrize("sizes", [[1], [2048] * 3, [700, 1400, 600, 48] * 50, [Random(1).randint(1, 2048) for _ in range(3000)]])
def test_plans_use_each_piece_once(sizes):
    counts = dict(Counter(sizes))
    first = packing.best_fit([], counts, 2048)
    found = packing.evolve([first], counts, 2048, seed=3)
    used = Counter()
    for filling, n in found:
        assert sum(a * k for a, k in filling) <= 2048
        used.update({a: k * n for a, k in filling})
    assert used == counts
    assert -(-sum(sizes) // 2048) <= packing.cost(found, 2048)[0] <= packing.cost(first, 2048)[0]


def test_crossover_keeps_all_pieces():
    rng, counts = Random(5), dict(Counter(Random(2).randint(300, 1100) for _ in range(500)))
    one, other = (packing.best_fit([], counts, 2048, rng) for _ in range(2))
    child = packing.crossover(one, other, counts, 2048, rng)
    used = Counter()
    for filling, n in child:
        used.update({a: k * n for a, k in filling})
    assert used == counts


def test_pieces_fill_sequences_without_gaps(spark, documents, tokenizer_dir):
    texts = ["word " * n for n in (1, 5, 400, 2047, 2048, 5000, 700, 700, 700, 30)] + ["", None]
    definition = word_tokens.read_definition(f"{tokenizer_dir}/word_bpe_49k.json")
    pieces = written(packing.cut_pieces(documents(texts).repartition(4), definition, 0, 2048), "pieces")
    rows = packing.place_pieces(pieces, 2048).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        by_doc[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {d: sum(n for *_, n in p) for d, p in by_doc.items()} == {i: len((t or "").split()) + 1 for i, t in enumerate(texts)}
    for places in [*by_sequence.values(), *([(s, n) for _, s, n in p] for p in by_doc.values())]:
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
    assert max(sum(n for _, n in p) for p in by_sequence.values()) <= 2048
    assert len(by_sequence) == -(-sum(r["length"] for r in rows) // 2048)


def test_no_documents_give_no_pieces(spark, documents, tokenizer_dir):
    definition = word_tokens.read_definition(f"{tokenizer_dir}/word_bpe_49k.json")
    pieces = written(packing.cut_pieces(documents([]), definition, 0, 2048), "pieces")
    assert packing.place_pieces(pieces, 2048).count() == 0
