"""The corpus operators applied to whole tables, each a function of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm import divergence, fill_middle, language, licences, main_text, merge_tree, near_texts, near_vectors
from ratehouse.llm import packing, quality, shards, surrogates, token_store, word_tokens
from ratehouse.llm.storage import new_folder, written

BYTE_TOKENIZER, WORD_TOKENIZER, BYTE_RANKS = "byte_bpe_50k.json", "word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken"
TEXT_END, PIECE_END, SEQUENCE = 2, 0, 2048
SHARDS = 16
#: Key of the surrogates where the session sets none; production runs set their own secret.
SURROGATE_KEY_CONF, DEFAULT_KEY = "ratehouse.surrogate.key", "ratehouse"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id) -> F.Column:
    """Documents kept from training: a quarter by the check sum of their id. Rows without id are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, by a model trained on labelled documents that are not held out."""
    docs = _table(spark, tables, "documents")
    model = language.train_language_model(docs.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    found = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), language.language_of(F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_token_store(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' token ids to a binary store and list, as read back, each document's place and check sum."""
    definition = word_tokens.read_definition(_tokenizer_file(BYTE_TOKENIZER))
    store = written(token_store.token_segments(_table(spark, tables, "documents"), definition, TEXT_END), "token-store")
    return token_store.stored_documents(store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of every document: doc_id and an array of (licence, similarity, start, end), empty if none."""
    return _table(spark, tables, "documents").select("doc_id", licences.licences_in(F.col("text")).alias("licences"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and quality verdict of every document, with cutoffs that are safe on the labelled documents."""
    docs = _table(spark, tables, "documents").select("doc_id", "lang", "text")
    counted = written(quality.with_counts(docs).drop("text"), "document-counts")
    cutoffs = quality.allowed_cutoffs(counted, _table(spark, tables, "labels"))
    return quality.with_verdict(counted, cutoffs).select("doc_id", *quality.COUNTS, "base_failed", "kept")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack(_table(spark, tables, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) in sequences of at most 2048 tokens, with the check sum of their ids."""
    definition = word_tokens.read_definition(_tokenizer_file(WORD_TOKENIZER))
    pieces = written(packing.cut_pieces(docs, definition, PIECE_END, SEQUENCE), "document-pieces")
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE)


def document_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document by byte-level BPE; check sums of the ids and of the decoded bytes."""
    code = merge_tree.coder(spark, merge_tree.read_ranks(_tokenizer_file(BYTE_RANKS)))
    return _table(spark, tables, "documents").select("doc_id", code("text").alias("coded")).select("doc_id", "coded.*").select(
        "doc_id",
        merge_tree.id_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def surrogate_key(spark: SparkSession) -> bytes:
    """The session's key for surrogates."""
    return spark.conf.get(SURROGATE_KEY_CONF, DEFAULT_KEY).encode()


def private_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with surrogates for personal data and secrets, and where they are."""
    docs = _table(spark, tables, "documents")
    new = docs.select("doc_id", surrogates.replace_personal_data(F.col("text"), surrogate_key(spark)).alias("new"))
    return new.select("doc_id", "new.text", F.size("new.entities").alias("n_entities"), "new.entities")


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and component of every vector among those of its label with a cosine of at least 0.98."""
    found = near_vectors.near_vector_links(_table(spark, tables, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Component of every document among near duplicates; the first of each component is kept."""
    found = near_texts.near_duplicate_classes(_table(spark, tables, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = _table(spark, tables, "pages").select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the word use of each source is from the other sources of its language, and its own typical terms."""
    return divergence.source_divergence(_table(spark, tables, "documents"))


def document_fill_middle(spark: SparkSession, tables: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with check sums of the new text and of the restored one."""
    found = fill_middle.check_sums(_table(spark, tables, "documents"))
    return found.withColumnsRenamed({"n_units": "n", "new_sha256": "output_sha256"})


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to 16 shards of nearly equal bytes and list, as read back, each document's place."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    dimensions = [shards.leading_letters(F.col("lang")), F.octet_length("text")]
    folder = new_folder(spark, "document-shards")
    shards.write_shards(docs, shards.plan_shards(docs, dimensions, SHARDS), dimensions, folder)
    return shards.read_shards(spark, folder, docs.schema).select(
        "doc_id",
        shards.text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
