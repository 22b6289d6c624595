"""Source divergence, k-d shards and fill-in-the-middle texts, each against a plain version; all texts are made up."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from ratehouse.llm import divergence, fill_middle, queries, shards
from ratehouse.llm.storage import new_folder, written

ODD_TEXTS = [None, "", " ", "a", "1é日", "a<P>b", "x" * 30_000, "Ab1 cd\r\n" * 9_000, "🙂a🙂", "\x00 z", "no middle"]
ROWS = "doc_id long, text string, lang string, source string"


def _plain_divergence(docs) -> Counter:
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    con.execute("CREATE TABLE d AS SELECT doc_id, text::VARCHAR AS text, lang::VARCHAR AS lang, source::VARCHAR AS source FROM documents")
    con.unregister("documents")
    con.execute("ALTER TABLE d RENAME TO documents")
    return Counter(con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


def test_divergence_equals_sql_on_small_and_odd_rows(spark):
    words = "the cat sat on a mat Über 日本 x1y".split()
    rows = [(i, " ".join(words[: 1 + i % 9] * (1 + i % 3)), "en", f"s{i % 4}") for i in range(60)]
    rows += [(1, rows[1][1], "en", "s1")] * 5 + [(None, None, None, None), (7, "", "en", "silent"), (8, "one two", "fr", "s1")]
    rows += [(i, "tie tiE", "de", f"s{i % 2}") for i in range(12)] + [(9, "solo", "fr", None)]
    docs = spark.createDataFrame(rows, ROWS)
    assert Counter(map(tuple, divergence.source_divergence(docs.repartition(5)).collect())) == _plain_divergence(docs)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_divergence_hands_on_terms_in_parts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"word{i} same", "en", "a") for i in range(50)], ROWS)
    whole = set(map(tuple, divergence.term_counts(docs).collect()))
    monkeypatch.setattr(divergence, "HELD_TERMS", 3)
    assert set(map(tuple, divergence.term_counts(docs).collect())) == whole
    assert ("en", "a", "same", 50, 50) in whole


def test_divergence_query_equals_sql(spark, data_dir):
    found = queries.document_source_divergence(spark, f"{data_dir}/sf0.001")
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, found.collect())) == _plain_divergence(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))


def _sharded(spark, docs, n):
    dimensions = [shards.leading_letters(F.col("lang")), F.octet_length("text")]
    folder = new_folder(spark, "shards")
    shards.write_shards(docs, shards.plan_shards(docs, dimensions, n), dimensions, folder)
    return shards.read_shards(spark, folder, docs.schema)


@pytest.mark.parametrize("n", [1, 5, 16])
def test_shards_have_nearly_equal_bytes(spark, n):
    # One text has a third of all rows; another third shares one length and language.
    rows = [(i, "copy " * 20, "en", "a") if i % 3 == 0 else (i, f"{i:0100d}" if i % 3 == 1 else "w" * (i % 150), "de", "b") for i in range(1500)]
    docs = spark.createDataFrame(rows, ROWS)
    size, slots = defaultdict(int), defaultdict(list)
    for r in _sharded(spark, docs, n).collect():
        size[r["shard"]] += len(r["text"]) + 1
        slots[r["shard"]].append(r["slot"])
    assert sorted(size) == list(range(n))
    assert max(size.values()) - min(size.values()) <= 2 * 151
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_keep_odd_rows_and_columns(spark):
    rows = [(i if i % 4 else None, t, None if i % 2 else "en", "a", i, "own", "k") for i, t in enumerate(ODD_TEXTS * 2)]
    docs = spark.createDataFrame(rows, f"{ROWS}, shard int, node string, keys string")
    found = _sharded(spark, docs, 4)
    assert found.columns == ["doc_id", "text", "lang", "source", "node", "keys", "shard", "slot"]
    assert Counter(tuple(r)[:6] for r in found.collect()) == Counter((*r[:4], *r[5:]) for r in rows)
    assert _sharded(spark, docs.limit(0), 4).count() == 0


def test_shard_query_lists_every_document(spark, data_dir):
    found = queries.sharded_documents(spark, f"{data_dir}/sf0.001")
    assert found.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    data = {r["doc_id"]: (r["text"] or "").encode() for r in docs}
    assert {(r[0], r[1], r[2]) for r in found.collect()} == {(i, len(b) + 1, zlib.crc32(b)) for i, b in data.items()}


def _plain_fill_middle(doc_id, text) -> tuple:
    """The new text by joined lists of units."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_new_texts_equal_joined_units_and_can_be_restored(spark):
    rows = [(i % 90 or None, t) for i, t in enumerate(ODD_TEXTS * 12)]
    docs = written(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), "texts")
    expected = [_plain_fill_middle(*row) for row in rows]
    assert {e[2] for e in expected} == {"plain", "psm", "spm"}
    assert Counter(map(tuple, fill_middle.new_texts(docs).collect())) == Counter(expected)
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    checked = Counter((*e[:5], sha(e[5]), sha(text)) for e, (_, text) in zip(expected, rows))
    assert Counter(map(tuple, fill_middle.check_sums(docs).collect())) == checked
    assert fill_middle.check_sums(docs.limit(0)).count() == 0


def test_fill_middle_query(spark, data_dir):
    found = queries.document_fill_middle(spark, f"{data_dir}/sf0.001")
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    texts = {r["doc_id"]: _plain_fill_middle(*r) for r in docs}
    for r in found.collect():
        new = hashlib.sha256(texts[r["doc_id"]][5].encode()).hexdigest()
        assert tuple(r)[:6] == (*texts[r["doc_id"]][:5], new)
