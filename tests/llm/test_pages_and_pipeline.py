"""Main texts of made-up pages, and the whole corpus pipeline."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from ratehouse.llm import licences
from ratehouse.llm.main_text import extract_main_text, main_text


def test_article_without_its_surroundings():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Top</header>
      <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>A &amp; B</h1><p><b>First   line<br>goes on &eacute;.<p>Short.</p><aside>See also</aside>
      <form><p>Sign up</p></form><section class="comments"><p>Nice!</p></section></article>
      <div id="sidebar"><p>Other news of the day</p></div><footer>&copy; 2024</footer>"""
    assert main_text(page) == "A & B\nFirst line goes on é.\nShort."


def test_page_without_marked_article():
    page = (
        '<body class="has-sidebar"><div id="menu"><a>x</a><a>y</a></div><div class="text"><p>'
        + "Running text of some length. " * 5
        + "</p><p>End.</p></div><div><a>1</a><a>2</a></div></body>"
    )
    assert main_text(page).endswith("\nEnd.") and "x" not in main_text(page).split("\n")[0][:1]


def test_nothing_beside_the_longest_part_is_dropped():
    """One part holds nearly all of the text, and the title, introduction and end beside it stay."""
    text = "Running text of some length. " * 40
    parts = {
        "blockquote": f"<p>{text}</p><p>{text}</p>", "pre": text, "ul": f"<li>{text}</li><li>{text}</li>", "section": f"<p>{text}</p>",
        "table": f"<tr><td>{text}</td></tr><tr><td>{text}</td></tr>", "div": f"<p>{text}</p><p>{text}</p>",
    }
    for tag, part in parts.items():
        page = f"<body><div id='menu'><a>x</a></div><div><h1>Title</h1><p>An introduction.</p><{tag}>{part}</{tag}><p>The end of it.</p></div>"
        lines = main_text(page).split("\n")
        assert (lines[:2], lines[-1]) == (["Title", "An introduction."], "The end of it."), tag


def test_odd_pages(spark):
    pages = [None, "", "plain", "<p>a<p>b<script>x", "<<>>", "<div>" * 3000 + "deep"]
    rows = spark.createDataFrame([(p,) for p in pages], "html string").select(extract_main_text(F.col("html"))).collect()
    assert [r[0] for r in rows][:4] == ["", "", "plain", "a\nb"] and rows[5][0] == "deep"


def test_near_duplicates_go_by_row(spark):
    """Repeated rows, and an id with two texts of which one copies another document."""
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abcd")
    rows = [(9, a), (1, a), (5, a), (5, b), (7, c), (7, c), (8, d), (None, d)]
    kept = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == [(1, a), (5, b), (7, c), (8, d)]


def test_pipeline_packs_what_its_stages_keep(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    kept = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0.5 * kept < docs.count() <= kept
        kept = docs.count()
    pieces = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert pieces.select("doc_id").distinct().count() == kept


EXTRA = ["kept", "n_words", "_lang", "_words", "row", "found", "base_failed", "others"]


def test_pipeline_keeps_columns_that_share_a_name_with_its_own(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    docs = docs.select("*", *(F.concat(F.lit(f"{c} of "), F.col("doc_id").cast("string")).alias(c) for c in EXTRA))
    plain = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, plain = (stage(spark, d, f"{data_dir}/sf0.001") for d in (docs, plain))
    rows = docs.collect()
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in plain.select("doc_id").collect()}
    assert rows and all(r[c] == f"{c} of {r['doc_id']}" for r in rows for c in EXTRA)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= len(rows)


def test_pipeline_stages_accept_an_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/sf0.001").count() == 0


PARAGRAPH = "This sentence is running text that a reader came for, and it goes on for a good while. " * 3


def test_vague_marks_do_not_remove_articles():
    widgets = "".join(f'<div class="elementor-widget"><p>{i} {PARAGRAPH}</p></div>' for i in range(5))
    menu = '<ul class="menu"><li><a>Home</a></li></ul>'
    assert main_text(f"<body>{menu}{widgets}</body>").count("running text") == 15
    form = f'<body><form action="/page"><input type="hidden">{menu}<h1>Title</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></form></body>'
    assert main_text(form) == "\n".join(["Title", PARAGRAPH.strip(), PARAGRAPH.strip()])
    page = (
        f'<article><div class="article-header"><h1>Title</h1></div><p>{PARAGRAPH}</p><section id="related-work"><p>Others.</p></section>'
        f'<p>{PARAGRAPH}</p><form><label>Your address</label></form><div class="related-posts"><a>More</a></div></article>'
    )
    assert main_text(page) == "\n".join(["Title", PARAGRAPH.strip(), "Others.", PARAGRAPH.strip()])


def test_deeply_nested_pages_take_seconds():
    assert main_text("<div>text in it " * 100_000).count("text in it") == 100_000


def test_many_licence_notices_take_seconds():
    found = licences.LicenceScan(licences.TEMPLATES).find("All rights reserved. " * 100_000)
    assert all(a[3] <= b[2] for a, b in zip(found, found[1:]))
