"""Tokenizers word by word, the binary store, and the merge tree, each against its library or a round trip."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratehouse.llm import merge_tree, simple8b, token_store, word_tokens
from ratehouse.llm.storage import written

ODD_TEXTS = [
    "", "  ", "a\n\nb", "a  b ", " a", "x\x85y　z", "é é Σας ΟΔΟΣ", "<|endoftext|> x", "x" * 700, "it's we'll 's",
    "\x1ca\x1c b", "a\r\nb\t c", "🙂🙂 a🙂", "a\u0000b", "a ́b", "İ i̇x", "ab" * 900, " " * 400 + "x",
]  # made-up texts with unusual white space and signs


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    expected = [whole.encode(t, add_special_tokens=False).ids for t in ODD_TEXTS]
    got = word_tokens.WordTokenizer(word_tokens.read_definition(path)).encode(ODD_TEXTS)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == expected


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 2), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=3000), st.data())
def test_simple8b_round_trip(values, data):
    array = np.array(values, np.uint64)
    words, blocks = simple8b.encode(array)
    assert (simple8b.decode(words, blocks, len(array)) == array).all()
    first = data.draw(st.integers(0, len(values)))
    last = data.draw(st.integers(first, len(values)))
    assert (simple8b.decode(words, blocks, len(array), first, last) == array[first:last]).all()


def test_simple8b_packs_small_values():
    words, _ = simple8b.encode(np.ones(6000, np.uint64))
    assert len(words) <= 6 * (1024 // 60 + 1)


def test_store_returns_every_document_in_order(spark, documents, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    docs = documents([*ODD_TEXTS, None]).repartition(3)
    store = written(token_store.token_segments(docs, word_tokens.read_definition(path), 2), "store")
    rows = {r["doc_id"]: r for r in token_store.stored_documents(store).collect()}
    whole, start = Tokenizer.from_file(path), 0
    whole.encode_special_tokens = True
    for i, text in enumerate([*ODD_TEXTS, ""]):
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (rows[i]["start"], rows[i]["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(rows[i]["ids"]) == zlib.crc32(ids.tobytes())
        start += len(ids)
    empty = written(token_store.token_segments(docs.limit(0), word_tokens.read_definition(path), 2), "store")
    assert token_store.stored_documents(empty).count() == 0


@pytest.fixture(scope="module")
def tree(tokenizer_dir):
    return merge_tree.MergeTree(merge_tree.merge_tree(merge_tree.read_ranks(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")).ranks)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "aa", "the", "é", "ing", " x", "日本", "ción", "1", "!", "\n", " "]), max_size=60))
def test_merge_tree_equals_plain_merging(tree, parts):
    text = "".join(parts)
    library = tiktoken.Encoding("own", pat_str=merge_tree.SPLIT, mergeable_ranks=tree.ranks, special_tokens={})
    ids = np.frombuffer(tree.encode(text), "<u4").tolist()
    assert ids == library.encode_ordinary(text)
    assert tree.decode(ids) == text.encode()


def test_merge_tree_encodes_new_words_together(tree, monkeypatch):
    """Made-up words that hardly repeat, and passages without spaces, take a few merging steps for all texts together."""
    texts = [" ".join(f"zu{i}qo{'xyzé'[j % 4]}w{chr(97 + j % 26)}ki" for j in range(100)) for i in range(40)]
    texts += ["".join(chr(0x4E00 + (i * 37 + j * 11) % 5000) for j in range(400)) + "\x1c b" for i in range(40)]
    steps, merge = [], tree._merge_bytes
    monkeypatch.setattr(tree, "_merge_bytes", lambda *a: steps.append(1) or merge(*a))
    library = tiktoken.Encoding("own", pat_str=merge_tree.SPLIT, mergeable_ranks=tree.ranks, special_tokens={})
    assert [np.frombuffer(x, "<u4").tolist() for x in tree.encode_all(texts)] == [library.encode_ordinary(t) for t in texts]
    assert len(steps) < 100


def test_merge_tree_columns(spark, documents, tokenizer_dir):
    ranks = merge_tree.read_ranks(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")
    rows = documents([*ODD_TEXTS, None]).select("text", merge_tree.coder(spark, ranks)("text").alias("coded")).collect()
    assert all(bytes(r["coded"]["decoded"]).decode() == (r["text"] or "") for r in rows)
    assert documents([]).select(merge_tree.coder(spark, ranks)("text")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_stay_below_their_bound(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(word_tokens, "CACHE_BYTES", 100_000)
    tokenizer = word_tokens.WordTokenizer(word_tokens.read_definition(f"{tokenizer_dir}/{name}"))
    for i in range(40):
        # Passages without spaces are one long word each; the others are many short new words.
        texts = ["".join(chr(0x4E00 + (i * 37 + j * k) % 5000) for j in range(1500)) for k in range(1, 9)]
        tokenizer.encode([*texts, " ".join(f"w{i}x{j}" for j in range(200))])
        cache = tokenizer.cache
        assert max(map(len, [*cache.newer, *cache.older, ""])) <= word_tokens.LONGEST_KEPT
        held = sum(word_tokens.ENTRY_BYTES + len(w) + len(x) for part in (cache.newer, cache.older) for w, x in part.items())
        assert held <= 2 * (100_000 + 300 * word_tokens.ENTRY_BYTES)
