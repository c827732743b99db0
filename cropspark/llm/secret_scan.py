"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Any long run of key characters with a digit is a candidate, and so is any value of eight or more
characters that is assigned to a credential word.  Most are no secrets (numbers, ids, paths, prose),
so a random forest judges each by its length, its changes between kinds of characters, how much of
it is made of dictionary words or common letter pairs, whether it stands in a path, and the words
beside it.  It is trained from labelled findings.  All steps are DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropspark.session import materialize

CREDENTIAL_WORDS = ("token", "secret", "passw", "pwd", "key", "auth", "credential", "bearer")

#: What stands between the start of a credential word and the value (or its quote): the rest of
#: the name, a sign of assignment and perhaps the scheme of an authorization header.
ASSIGNMENT = rf"(?i:{'|'.join(CREDENTIAL_WORDS)})[\w.-]{{0,20}}[\"'\]]{{0,2}}\s{{0,3}}[:=>]{{1,2}}\s{{0,3}}(?:(?i:bearer|basic|token)\s{{1,3}})?"
_AFTER_SIGN = r"(?<=[:=>]\s{0,3}[\"']?|(?i:bearer|basic|token)\s{1,3}[\"']?)"  # quick to check, so it comes first
_BARE = r"[^\s\"'`<>,;&(){}\[\]]"
#: A quoted value may have blanks; without a closing quote on its line it ends like one without quotes.
ASSIGNED = (
    rf"{_AFTER_SIGN}(?:(?<={ASSIGNMENT}\")[^\"\r\n]{{8,}}+(?=\")|(?<={ASSIGNMENT}')[^'\r\n]{{8,}}+(?=')"
    rf"|(?<={ASSIGNMENT}[\"']?)(?![:=>]){_BARE}{{8,}}(?<!\.))"
)
_KEY = "[A-Za-z0-9+/_-]"
LONG_RUN = rf"(?<!{_KEY})(?=[A-Za-z+/_-]*+[0-9]){_KEY}{{16,}}+(?:={{1,2}}(?![^\s,;)<]))?"
CANDIDATE = f"{ASSIGNED}|{LONG_RUN}"
BESIDE = 40  # characters looked at on either side
RUN = 256  # candidates whose places are summed up together

#: Common parts of names and words; what they cover is unlikely to be random.
DICTIONARY = ("the", "and", "ing", "tion", "test", "user", "name", "file", "path", "data", "page", "item", "index", "image", "version", "example", "http", "www", "com", "html")
#: The most common letter pairs of several languages; random letters rarely form them.
COMMON_PAIRS = "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de ra ro ic ne ea ch ll ma si om ur la un em ri li ss".split()

FEATURES = ("size", "changes", "kinds", "digits", "distinct", "dictionary", "common_pairs", "in_path", "credential_word", "assigned", "quoted")


def candidates(docs: DataFrame) -> DataFrame:
    """Candidates in ``doc_id, text``: ``doc_id, start`` (code points), ``value``, the text
    ``before`` and ``after`` it, and ``FEATURES``.  Null texts have none."""
    found = docs.select("doc_id", "text").where(F.col("text").rlike(CANDIDATE))
    found = found.select("doc_id", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split("text", CANDIDATE, -1).alias("gaps"))
    # Places and surroundings are taken inside the arrays, so that no row carries those of its whole text.
    part = lambda parts, i: F.coalesce(F.get(parts, i), F.lit(""))
    sizes = F.transform("values", lambda value, i: F.char_length(F.get("gaps", i)) + F.char_length(value))
    each = _let(
        _running_sums(sizes),
        lambda sums: F.transform(
            "values",
            lambda value, i: F.struct(
                (_nth_sum(sums, i) - F.char_length(value)).alias("start"),
                value.alias("value"),
                F.right(F.concat(part("gaps", i - 1), part("values", i - 1), part("gaps", i)), F.lit(BESIDE)).alias("before"),
                F.left(F.concat(part("gaps", i + 1), part("values", i + 1), part("gaps", i + 2)), F.lit(BESIDE)).alias("after"),
            ),
        ),
    )
    return found.select("doc_id", F.inline(each)).select("*", *_features())


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_sums(numbers: Column) -> Column:
    """Sums of an array up to each element: ``within`` runs of ``RUN`` elements, and ``before`` each run.
    Growing one array for all elements would copy it for each."""
    grow = lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n)
    start = F.array(F.lit(0))
    runs = lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_), F.lit(RUN)), lambda first: F.aggregate(F.slice(all_, first, F.lit(RUN)), start, grow))
    before = lambda within: F.aggregate(within, start, lambda sums, run: grow(sums, F.element_at(run, -1)))
    return _let(_let(numbers, runs), lambda within: F.struct(within.alias("within"), before(within).alias("before")))


def _nth_sum(sums: Column, i: Column) -> Column:
    run = F.floor(i / RUN).cast("int")
    return F.get(sums.before, run) + F.get(F.get(sums.within, run), i % RUN + 1)


def common_pairs(value: Column) -> Column:
    """Share of the letters of a value that start a common letter pair."""
    pairs = F.regexp_count(F.lower(value), F.lit(f"(?={'|'.join(COMMON_PAIRS)})"))
    return pairs / F.greatest(F.regexp_count(value, F.lit("[A-Za-z]")), F.lit(1))


def _features() -> list[Column]:
    value, before = F.col("value"), F.lower("before")
    size = F.char_length(value)
    runs = [F.regexp_count(value, F.lit(kind)) for kind in ("[0-9]+", "[a-z]+", "[A-Z]+", "[^0-9A-Za-z]+")]
    left = F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")
    features = (
        size,
        sum(runs[1:], runs[0]) / size,
        sum((F.when(r > 0, 1).otherwise(0) for r in runs), F.lit(0)),
        F.char_length(F.regexp_replace(value, "[^0-9]", "")) / size,
        F.size(F.array_distinct(F.split(value, ""))),
        1 - F.char_length(left) / size,
        common_pairs(value),
        value.contains("/") | before.rlike(r"[/.\\]$"),
        before.rlike("|".join(CREDENTIAL_WORDS)),
        F.col("before").rlike(rf"{ASSIGNMENT}[\"']?$"),
        before.rlike("[\"']$") & F.col("after").rlike("^[\"']"),
    )
    return [f.cast("double").alias(name) for f, name in zip(features, FEATURES)]


def train(*labelled: DataFrame, per_label: int = 2000, seed: int = 1) -> PipelineModel | None:
    """A random forest from labelled findings: ``candidates`` with a boolean ``is_secret``.

    At most ``per_label`` findings of each label are used from each table, chosen by a hash of their
    values, so that a large table does not crowd out a small one.
    None without findings of both labels.
    """
    columns = (*FEATURES, F.col("is_secret").cast("double").alias("label"), F.xxhash64("value", "before").alias("place"))
    known = [table.select(*columns).where("label IS NOT NULL") for table in labelled]
    parts = [table.where(F.col("label") == label).orderBy("place", *FEATURES).limit(per_label) for table in known for label in (0, 1)]
    sample = materialize(reduce(DataFrame.unionAll, parts), "findings")  # training reads it many times
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(sample)


def judge(found: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """All candidates as ``doc_id, start, length, value_sha256, probability, is_secret``.  Without a
    model nothing can be ruled out, and every candidate has the probability 1."""
    if model is None:
        scored = found.withColumn("probability", F.lit(1.0))
    else:
        scored = model.transform(found).withColumn("probability", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select(
        "doc_id",
        F.col("start").cast("long").alias("start"),
        F.char_length("value").cast("long").alias("length"),
        F.sha2("value", 256).alias("value_sha256"),
        "probability",
        (F.col("probability") >= threshold).alias("is_secret"),
    )
