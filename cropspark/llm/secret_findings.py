"""Labelled findings for the secret scan, by general evidence.

A random-looking value of any alphabet and length that is assigned to a credential word is a secret.
Numbers (cards, dates, plain ids), paths and prose are false alarms.  Everything else is unclear,
gets no label and is left to the forest.  As a corpus may hold few forms of secrets, or only one,
the forest also learns from made-up examples of many forms.
"""

from __future__ import annotations

import random
import string

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.llm import secret_scan
from cropspark.llm.queries import documents
from cropspark.session import materialize


def is_secret(value: Column, before: Column) -> Column:
    """True, false or, where the evidence is unclear, null."""
    assigned = before.rlike(rf"{secret_scan.ASSIGNMENT}[\"']?$")
    password = before.rlike(r"(?i)(passw|pwd|secret)[^\s:=>]*\s*[:=>]")
    wordy = (secret_scan.common_pairs(value) >= 0.25) & value.rlike("[A-Za-z]{3}")
    number = value.rlike("^[0-9 ./:_+-]+$")
    date = value.rlike(r"^(19|20)[0-9]{2}([-/.]?)(0[1-9]|1[0-2])\2([0-2][0-9]|3[01])([^0-9]|$)")
    uuid = value.rlike("(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$")
    path = value.rlike(r"^[\w.~:-]*(/+[\w.~-]+)+/?$") & wordy
    prose = value.rlike("^[A-Za-z]+([ -][A-Za-z]+)*[:!?]?$") & wordy & ~password
    varied = F.size(F.array_distinct(F.split(value, ""))) >= F.least(F.char_length(value) / 2, F.lit(8))
    return (
        F.when(path | date | prose, False)
        .when(~assigned & (number | uuid | wordy), False)
        .when(assigned & varied & ~number & ~wordy & ~value.contains(" "), True)
    )


def examples(spark: SparkSession, each: int = 60) -> DataFrame:
    """Labelled candidates in made-up texts; none of the credentials is real."""
    rnd = random.Random(1)
    some = lambda letters, low, high: "".join(rnd.choices(letters, k=rnd.randint(low, high)))
    digits, letters = string.digits, string.ascii_letters
    word = lambda: rnd.choice(("understanding", "preparation", "patience with others", "consistent training", "something else"))
    forms = (
        lambda: f'api_key = "{some("0123456789abcdef", 24, 48)}"',
        lambda: f"password: {some(letters + digits + '+/', 20, 60)}==",
        lambda: f"client_secret: '{some(letters, 10, 32)}'",
        lambda: f"passwd={some(letters + digits, 8, 14)}",
        lambda: f"Authorization: Bearer {some(letters + digits + '-_', 24, 80)}",
        lambda: f"see /data/{some('abc', 1, 3)}/page/item{some(digits, 4, 14)}",
        lambda: f"on 20{rnd.randint(10, 29)}-0{rnd.randint(1, 9)}-{rnd.randint(10, 28)}-{some(digits, 6, 12)}",
        lambda: f"paid {some(digits, 16, 16)}",
        lambda: f"order-number-{some(digits, 6, 12)}",
        lambda: f"The key: {word()}",
        lambda: f'key_file = "/home/user/settings/server{some(digits, 1, 4)}.pem"',
    )
    texts = [(i, f"Before it {form()} and after.") for i, form in enumerate(forms * each)]
    return secret_scan.candidates(spark.createDataFrame(texts, "doc_id long, text string")).withColumn("is_secret", is_secret(F.col("value"), F.col("before")))


def forest(spark: SparkSession, found: DataFrame) -> PipelineModel:
    """Learn from the clear ones among all candidates and from the examples."""
    return secret_scan.train(found.withColumn("is_secret", is_secret(F.col("value"), F.col("before"))), examples(spark))


def scanned_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all candidates of ``documents`` with a forest trained from labelled ones."""
    found = materialize(secret_scan.candidates(documents(spark, tables_dir)), "candidates")
    return secret_scan.judge(found, forest(spark, found))
