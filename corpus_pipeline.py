"""From raw documents to training sequences: language, quality, near duplicates, personal data, packing.

Each stage is written as Parquet and read again by the next one, so a run can be
inspected between stages and a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm import language, near_texts, quality, queries, surrogates
from ratehouse.llm.storage import written

#: A text is rejected if no language reaches this probability.
LEAST_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language the model knows; those without letters, and unclear ones, go."""
    model = language.train_language_model(docs)
    # Here and below, the documents' columns lie in a struct, so that none clashes with a new one.
    found = docs.select(F.struct("*").alias("doc")).withColumn("found", language.language_of(F.col("doc.text"), model))
    clear = (F.col("found.lang") != language.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(clear).select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs from the labelled ones among them."""
    judged = ["doc_id", "text", "lang"]
    others = [c for c in docs.columns if c not in judged]
    own = docs.select(*judged, F.struct(*(others or judged[:1])).alias("others"))
    counted = written(quality.with_counts(own), "counted-documents")
    cutoffs = quality.allowed_cutoffs(counted.drop("text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    kept = quality.with_verdict(counted, cutoffs).where("kept")
    return kept.select(*(F.col(f"others.`{c}`") if c in others else F.col(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id.

    Each row counts by itself, so of a row that occurs twice one stays, and of two texts
    that share an id each stays unless it repeats another row's text.
    """
    numbered = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    found = near_texts.near_duplicate_classes(numbered.select(F.col("row").alias("doc_id"), "doc.text"))
    groups = found.select(F.col("doc_id").alias("row"), "component_id").join(numbered.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = written(groups.groupBy("component_id").agg(first).select("first.row"), "near-duplicates-kept")
    if kept.count() <= near_texts.BROADCAST_DOCS:
        kept = F.broadcast(kept)
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    new = surrogates.replace_personal_data(F.col("text"), queries.surrogate_key(spark))
    changed = docs.withColumn("text", new["text"])
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences."""
    return queries.pack(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
