"""Label vocabularies and the lookups that translate report labels.

The vocabularies are DataFrames (``crop_names(label, crop)`` and
``state_names(label, state_code, is_canonical)``) so a deployment can extend them; the
defaults below are the labels the weekly bulletins use.  Lookups are equi-joins against the
vocabulary, broadcast only after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.functions.text import FLAGS, WS, collapse_ws, fold_key, strip_ws

# Portuguese crop label -> English crop key.
DEFAULT_CROPS = {
    "Algodão": "cotton",
    "Arroz": "rice",
    "Feijão 1ª": "dry_beans_1",
    "Feijão 2ª": "dry_beans_2",
    "Feijão 3ª": "dry_beans_3",
    "Milho 1ª": "corn_1",
    "Milho 2ª": "corn_2",
    "Soja": "soybeans",
    "Trigo": "wheat",
}

# Activity label -> English activity.
ACTIVITIES = {"semeadura": "planting", "colheita": "harvest"}

# Canonical state name -> two-letter code.
DEFAULT_STATES = {
    "Acre": "AC",
    "Alagoas": "AL",
    "Amapá": "AP",
    "Amazonas": "AM",
    "Bahia": "BA",
    "Ceará": "CE",
    "Distrito Federal": "DF",
    "Espírito Santo": "ES",
    "Goiás": "GO",
    "Maranhão": "MA",
    "Mato Grosso": "MT",
    "Mato Grosso do Sul": "MS",
    "Minas Gerais": "MG",
    "Pará": "PA",
    "Paraíba": "PB",
    "Paraná": "PR",
    "Pernambuco": "PE",
    "Piauí": "PI",
    "Rio de Janeiro": "RJ",
    "Rio Grande do Norte": "RN",
    "Rio Grande do Sul": "RS",
    "Rondônia": "RO",
    "Roraima": "RR",
    "Santa Catarina": "SC",
    "São Paulo": "SP",
    "Sergipe": "SE",
    "Tocantins": "TO",
}

# Abbreviated spellings seen in the bulletins -> code (one has a doubled space).
DEFAULT_STATE_ALIASES = {
    "Mato G. do Sul": "MS",
    "Mato G. Sul": "MS",
    "Rio G. do Sul": "RS",
    "Rio G. Sul": "RS",
    "Rio G. do Norte": "RN",
    "Espírito  Santo": "ES",
}

CROP_KEYS = sorted(set(DEFAULT_CROPS.values()))
STATE_CODES = list(DEFAULT_STATES.values())

# Vocabularies are small fixed tables; above this many rows a lookup falls back to a
# shuffle join instead of broadcasting.
MAX_BROADCAST_ROWS = 100_000


def default_crop_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(DEFAULT_CROPS.items()), "label string, crop string")


def default_state_names(spark: SparkSession) -> DataFrame:
    rows = [(k, v, True) for k, v in DEFAULT_STATES.items()]
    rows += [(k, v, False) for k, v in DEFAULT_STATE_ALIASES.items()]
    return spark.createDataFrame(rows, "label string, state_code string, is_canonical boolean")


def is_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def _hint(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


class Lookups:
    """Join-ready lookup tables derived from the two vocabularies.

    Each vocabulary's size is checked once; every table derived from it is no larger, so all
    of them are broadcast when the vocabulary is small and shuffle-joined otherwise.
    """

    def __init__(self, crop_names: DataFrame, state_names: DataFrame):
        crops_small = is_bounded(crop_names)
        states_small = is_bounded(state_names)
        self.crop_exact = _hint(
            crop_names.select(F.col("label").alias("_ck_exact"), F.col("crop").alias("_crop_exact")),
            crops_small,
        )
        # Folded keys that several labels share keep the smallest crop key, so a lookup never
        # multiplies rows.
        self.crop_folded = _hint(
            crop_names.select(fold_key("label").alias("_ck_fold"), F.col("crop"))
            .groupBy("_ck_fold")
            .agg(F.min("crop").alias("_crop_fold")),
            crops_small,
        )
        self.state_exact = _hint(
            state_names.select(F.col("label").alias("_sl_label"), F.col("state_code").alias("_sc_exact")),
            states_small,
        )
        self.state_collapsed = _hint(
            state_names.select(F.col("label").alias("_sl_label2"), F.col("state_code").alias("_sc_coll")),
            states_small,
        )
        self.state_folded = _hint(
            state_names.select(fold_key("label").alias("_sl_fold"), "state_code", "is_canonical")
            .groupBy("_sl_fold")
            .agg(
                F.min_by("state_code", F.struct(~F.col("is_canonical"), F.col("state_code"))).alias(
                    "_sc_fold"
                )
            ),
            states_small,
        )
        self.canonical = _hint(
            state_names.filter("is_canonical")
            .groupBy("state_code")
            .agg(F.min("label").alias("_canon_name"))
            .withColumnRenamed("state_code", "_canon_code"),
            states_small,
        )


def with_crop(df: DataFrame, label_col: str, lookups: Lookups, out: str = "crop") -> DataFrame:
    """Add ``out``: the English crop key of ``label_col``, NULL when unknown.

    A label matches exactly after white-space collapsing; failing that, its accent-free lower
    case must equal a vocabulary label's.
    """
    key = collapse_ws(F.col(label_col))
    folded_key = F.when(F.col("_crop_exact").isNull(), fold_key(F.col("_ck_key")))
    return (
        df.withColumn("_ck_key", key)
        .join(lookups.crop_exact, F.col("_ck_key") == F.col("_ck_exact"), "left")
        .join(lookups.crop_folded, folded_key == F.col("_ck_fold"), "left")
        .withColumn(out, F.coalesce("_crop_exact", "_crop_fold"))
        .drop("_ck_key", "_ck_exact", "_crop_exact", "_ck_fold", "_crop_fold")
    )


def activity_of(label: Column) -> Column:
    """'Semeadura' -> planting, 'Colheita' -> harvest, ignoring case and a trailing run of
    white space and asterisks; anything else NULL."""
    cleaned = F.lower(F.regexp_replace(strip_ws(label), FLAGS + r"(?:" + WS + r"|\*)+$", ""))
    mapping = F.create_map(*[F.lit(x) for kv in ACTIVITIES.items() for x in kv])
    return F.try_element_at(mapping, cleaned)


def with_state_code(df: DataFrame, label_col: str, lookups: Lookups, out: str = "state_code") -> DataFrame:
    """Add ``out``: the two-letter code of a stripped state label, NULL when unknown.

    Tries an exact label match, then the label with white-space runs collapsed, then the
    accent-free lower-case form against the vocabulary's; collapsing and folding are never
    combined, so ``'MATO  GROSSO'`` stays unresolved.
    """
    label = F.col(label_col)
    # Each looser key is only computed for labels the stricter lookups missed, so the regex
    # and folding work is limited to the few unusual spellings.
    collapsed_key = F.when(F.col("_sc_exact").isNull(), collapse_ws(label))
    folded_key = F.when(F.col("_sc_exact").isNull() & F.col("_sc_coll").isNull(), fold_key(label))
    return (
        df.join(lookups.state_exact, label == F.col("_sl_label"), "left")
        .join(lookups.state_collapsed, collapsed_key == F.col("_sl_label2"), "left")
        .join(lookups.state_folded, folded_key == F.col("_sl_fold"), "left")
        .withColumn(out, F.coalesce("_sc_exact", "_sc_coll", "_sc_fold"))
        .drop("_sl_label", "_sc_exact", "_sl_label2", "_sc_coll", "_sl_fold", "_sc_fold")
    )


def with_state_name(df: DataFrame, code_col: str, lookups: Lookups, out: str = "name") -> DataFrame:
    """Add ``out``: the canonical name of a code given in any case; unknown codes pass through."""
    return (
        df.join(lookups.canonical, F.upper(F.col(code_col)) == F.col("_canon_code"), "left")
        .withColumn(out, F.coalesce(F.col("_canon_name"), F.col(code_col)))
        .drop("_canon_code", "_canon_name")
    )
