"""How far the word use of each source of a language is from that of the others and of the whole language.

Texts are cut into terms by one byte table: it lowers A-Z and turns every other ASCII
byte into a blank, so that splitting leaves runs of letters and non-ASCII characters. A
counter for each document gives how often it uses a term; tasks add these up for each
source before anything is shuffled.

Shares of terms are integers (parts of a billion, with two added uses of every term), and
the distance of two shares p and q is ``floor((p - q)^2 / (p + q))``, so results are exact.
Summing it over all terms of a language for each pair of sources would mostly add up
pairs of unused terms. Instead those count by their number, terms that one source alone
uses by how many it uses equally often, and only terms that both use are looked at one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm.storage import written

#: ASCII letters in lower case, other ASCII bytes as blanks, the bytes of all other characters as they are.
TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
LEAST_DOCUMENTS, TOP_TERMS = 10, 10
#: Terms that a task holds before it hands them on; 64 bytes of text count like one more term.
HELD_TERMS = 500_000
COUNT_SCHEMA = "lang string, source string, term binary, n long, n_docs long"


def term_counts(docs: DataFrame) -> DataFrame:
    """Uses ``n`` and documents ``n_docs`` of each term in each group (lang, source) of ``docs``.

    Each group also has a row with a null term, whose n_docs is its number of documents,
    so that groups without terms are there too. Null text, lang and source count as empty.
    Rows that occur twice count twice.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                found = Counter(text.translate(TERM_BYTES).split())
                uses[lang, source].update(found)
                documents[lang, source].update(found.keys())
                documents[lang, source][None] += 1
                held += len(found) + len(text) // 64
                if held > HELD_TERMS:
                    yield from _count_rows(uses, documents)
                    uses, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from _count_rows(uses, documents)

    read = docs.select(
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    counted = read.mapInArrow(count, COUNT_SCHEMA).groupBy("lang", "source", "term")
    return counted.agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")).withColumn("term", F.col("term").cast("string"))


def _count_rows(uses: dict, documents: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), counted in documents.items():
        terms = list(counted)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(terms), pa.string()),
                pa.array([source] * len(terms), pa.string()),
                pa.array(terms, pa.binary()),
                pa.array([uses[lang, source][t] for t in terms], pa.int64()),
                pa.array(list(counted.values()), pa.int64()),
            ],
            names=["lang", "source", "term", "n", "n_docs"],
        )


def _share(n: str, total: str) -> str:
    """Parts of a billion that ``n`` uses are, with two more uses of each of the language's terms; exact for any count."""
    return f"1 + (cast({n} + 2 as decimal(20, 0)) * 1000000000) div ({total} + 2 * n_terms)"


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})"


def source_divergence(docs: DataFrame) -> DataFrame:
    """Distances of every group (lang, source) of ``docs``: lang, source, part, item, value, rank.

    Part ``pair`` has the other sources of the language by their summed distance over all
    kept terms, farthest first; part ``term`` has the ten terms that the source uses more
    than its language does, by their distance. A language keeps terms in at least ten of
    its documents; without any, all pairs have the distance 0. Ties go by item.
    """
    counts = written(term_counts(docs), "term-counts")
    of_term = Window.partitionBy("lang", "term")
    kept = written(
        counts.where("term is not null")
        .withColumn("in_docs", F.sum("n_docs").over(of_term))
        .withColumn("n_lang", F.sum("n").over(of_term))
        .withColumn("first", F.row_number().over(of_term.orderBy("source")) == 1)
        .where(F.col("in_docs") >= LEAST_DOCUMENTS)
        .select("lang", "source", "term", "n", "n_lang", "first"),
        "kept-terms",
    )
    used = kept.groupBy("lang", "source").agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("n_used"), F.count_if("first").alias("n_first")
    )
    groups = counts.where("term is null").select("lang", "source").join(used, ["lang", "source"], "left")
    in_lang = Window.partitionBy("lang")
    groups = groups.select(
        "lang",
        "source",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "n_used")),
        F.coalesce(F.sum("n_first").over(in_lang), F.lit(0)).alias("n_terms"),
        F.coalesce(F.sum("total").over(in_lang), F.lit(0)).alias("total_lang"),
    )
    # The share of a term that the source never uses; without kept terms there is none.
    groups = written(groups.withColumn("unused", F.expr(f"if(n_terms = 0, 1, {_share('0', 'total')})")), "source-groups")
    shares = written(
        kept.join(groups, ["lang", "source"]).select(
            "lang",
            "source",
            "term",
            "unused",
            F.expr(_share("n", "total")).alias("p"),
            F.expr(_share("n_lang", "total_lang")).alias("q"),
        ),
        "term-shares",
    )
    rows = _pair_distances(groups, shares).unionByName(_own_terms(shares))
    return rows.select("lang", "source", "part", "item", F.col("value").cast("bigint"), F.col("rank").cast("int"))


def _ranked():
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))


def _own_terms(shares: DataFrame) -> DataFrame:
    more = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"))
    return more.withColumn("rank", _ranked()).where(F.col("rank") <= TOP_TERMS).withColumn("part", F.lit("term"))


def _pair_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Each ordered pair of sources of a language with the sum of distances over all its kept terms."""
    other = groups.select("lang", *(F.col(c).alias(f"{c}_2") for c in ("source", "n_used", "unused")))
    # Terms of one source against a source that does not use them: equally frequent terms have equal distances.
    equal = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("times"))
    alone = (
        equal.join(other, "lang")
        .where("source != source_2")
        .groupBy("lang", "source", "source_2")
        .agg(F.sum(F.expr(f"times * ({_distance('p', 'unused_2')})")).alias("alone"))
    )
    second = shares.select("lang", "term", *(F.col(c).alias(f"{c}_2") for c in ("source", "p", "unused")))
    change = (
        f"{_distance('p', 'p_2')} - {_distance('p', 'unused_2')} - {_distance('unused', 'p_2')}"
        f" + {_distance('unused', 'unused_2')}"
    )
    both = (
        shares.join(second, ["lang", "term"])
        .where("source < source_2")
        .groupBy("lang", "source", "source_2")
        .agg(F.sum(F.expr(change)).alias("both"))
    )
    pair = ["lang", "source", "source_2"]
    turned = [F.col("lang"), F.col("source_2").alias("source"), F.col("source").alias("source_2")]
    halves = (
        groups.join(other, "lang")
        .where("source < source_2")
        .join(alone, pair, "left")
        .join(alone.select(*turned, F.col("alone").alias("alone_2")), pair, "left")
        .join(both, pair, "left")
    )
    neither = f"(n_terms - n_used - n_used_2) * ({_distance('unused', 'unused_2')})"
    total = f"{neither} + coalesce(alone, 0) + coalesce(alone_2, 0) + coalesce(both, 0)"
    halves = written(halves.select(*pair, F.expr(total).alias("value")), "source-pairs")
    pairs = halves.unionByName(halves.select(*turned, "value")).withColumnRenamed("source_2", "item")
    return pairs.withColumn("rank", _ranked()).withColumn("part", F.lit("pair"))


# DuckDB SQL over the table documents that states the same result.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
),
words AS (
  SELECT d, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 10),
v AS (SELECT lang, count(*)::HUGEINT AS v, sum(n)::HUGEINT AS total FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
uses AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
every AS (
  SELECT g.lang, g.source, k.term, coalesce(u.n, 0)::HUGEINT AS n, k.n::HUGEINT AS n_lang,
    sum(coalesce(u.n, 0)) OVER (PARTITION BY g.lang, g.source)::HUGEINT AS total
  FROM groups g JOIN kept k USING (lang) LEFT JOIN uses u USING (lang, source, term)
),
shares AS (
  SELECT e.lang, source, term, n, 1 + 1000000000 * (n + 2) // (e.total + 2 * v) AS p,
    1 + 1000000000 * (n_lang + 2) // (v.total + 2 * v) AS q
  FROM every e JOIN v USING (lang)
),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(any_value(s.value), 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN (
    SELECT x.lang, x.source, y.source AS other, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
    FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND x.source != y.source GROUP BY ALL
  ) s ON s.lang = a.lang AND s.source = a.source AND s.other = b.source
  GROUP BY ALL
),
terms AS (
  SELECT lang, source, 'term' AS part, term AS item, ((p - q) * (p - q) // (p + q))::BIGINT AS value
  FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value,
  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM (FROM pairs UNION ALL FROM terms) QUALIFY part = 'pair' OR rank <= 10
"""
