"""Corpus jobs over the tables of a folder: each reads ``documents`` and returns one row a document
with the main results of one operator, in columns that are easy to compare between runs."""

from __future__ import annotations

import os
import string
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.llm import filter_audit, fingerprints, language, licenses, merkle, mixing, near_duplicates, personal_data, quality, simhash, token_files, tokens
from cropspark.session import new_work_dir
from cropspark.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every text, and again with its second half replaced by the start of the next
    document, to see how fingerprints follow an edit."""
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("print", fingerprints.fingerprint(F.col("text")))
    docs = fingerprints.with_next(docs, ["text", "print"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.left("text", n - half), F.left("next.text", half)))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "print", fingerprints.fingerprint(F.col("edited")).alias("edited_print"), F.col("next.print").alias("next_print"))
    return docs.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprints.as_text(F.col("print")).alias("fingerprint"), fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices in every text."""
    labels = lambda column: F.array_sort(F.array_distinct(column))
    docs = documents(spark, tables_dir).select("doc_id", licenses.license_scan("text").alias("s")).select("doc_id", "s.*")
    return docs.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.word").cast("long").alias("first_word"), F.array_max("names.word").cast("long").alias("last_word"),
        F.array_join(labels(F.col("names.label")), ",").alias("base_labels"),
        F.array_join(labels(F.concat("names.label", "notices.label")), ",").alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"),
        "notices",
    )


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(documents(spark, tables_dir))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every text: counts by kind and all spans."""
    docs = documents(spark, tables_dir).select("doc_id", personal_data.personal_spans("text").alias("s")).select("doc_id", "s.spans")
    kinds = personal_data.KINDS[:4]
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s.kind.isin(*kinds))
    return docs.select("doc_id", *map(count, kinds), F.sha2(_span_list(fixed), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text, store the ids in token files and describe each document from them."""
    docs = documents(spark, tables_dir)
    files = token_files.write_tokens(docs, new_work_dir(spark, "tokens"), tokenizer_path(), end=2)
    return token_files.read_tokens(files, lambda ids: zlib.crc32(ids.tobytes())).withColumnRenamed("digest", "ids_crc32")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text and decode it again."""
    docs = documents(spark, tables_dir)
    return docs.select("doc_id", tokens.token_digests("text", tokenizer_path()).alias("t")).select("doc_id", "t.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with rotating source weights takes of every document."""
    return mixing.mix(documents(spark, tables_dir)).drop("copies")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every text, and whether to keep it."""
    docs = documents(spark, tables_dir)
    model = quality.train(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    judged = docs.select("doc_id", quality.judge("text", model).alias("q")).select("doc_id", "q.*")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", F.col("failed").alias("base_failed"), "kept", "content_share")


def held_out(doc_id: Column | str) -> Column:
    """Documents that language models never learn from, a quarter of all by a checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, by a model learned from three quarters of the documents."""
    docs = documents(spark, tables_dir)
    model = language.train(docs.where(~held_out("doc_id")))
    named = docs.select("doc_id", held_out("doc_id").alias("held_out"), language.identify("text", model).alias("l"))
    return named.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.rejected")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every text, and the documents that it reaches over similar fingerprints."""
    return simhash.simhash_groups(documents(spark, tables_dir))


def dataset_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle tree over all documents, and whether each still leads to its root after the text of one in
    five, by a checksum, was turned to lower case."""
    docs = documents(spark, tables_dir)
    leaf = lambda text: merkle.leaf_hash("doc_id", "source", "lang", "n_chars", text)
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "source", leaf("text").alias("leaf"), F.when(changed, leaf(lower)).alias("found"))
    proofs = merkle.merkle_proofs(leaves).withColumn("folded_root", merkle.fold(F.coalesce("found", "leaf"), F.col("steps")))
    return proofs.select("doc_id", "leaf", "subroot", "root", merkle.proof_hash(F.col("steps")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from every source, in all orders of application."""
    return filter_audit.filter_audit(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels")))
