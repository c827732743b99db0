"""From raw documents to token ids: language, near-duplicates, personal data, mix, encoding.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run`` writes the result of
each stage and hands it to the next.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.llm import language, mixing, near_duplicates, personal_data, queries, tokens
from cropspark.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a known language; those without letters or far from all languages go."""
    model = language.train(docs)
    return docs.withColumn("_found", language.identify("text", model)).where("NOT _found.rejected").drop("_found")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates, which share 80 % of their word runs or more: the
    one with the smallest ``doc_id``.  Rows count each by itself, as ids may be missing or repeated."""
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), percent=80)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    groups = materialize(groups, "row-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")).alias("first"))
    others = groups.select("_row").join(first.select("first._row"), "_row", "left_anti")
    return rows.join(others, "_row", "left_anti").drop("_row")


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = docs.withColumn("_masked", personal_data.mask_personal_data("text"))
    text = F.when(F.col("text").isNotNull(), F.col("_masked.text"))
    return masked.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).drop("_masked")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources come near their target weights."""
    copies = mixing.mix(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    repeated = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_id", "_copies", "_copy")


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    ids = tokens.encode_texts("text", queries.tokenizer_path())
    return docs.select("doc_id", "source", ids.alias("t")).select("doc_id", "source", "t.ids", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language ID", known_languages),
    ("near-duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = queries.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
