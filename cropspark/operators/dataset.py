"""De-duplication, ordering, summaries and checks of the published record dataset.

Records carry lineage (``source_path``/``path`` and ``row_idx``).  "Input order" is the order
a sequential parser would read them in: the path compared segment by segment (so ``a/z``
sorts before ``a-b/c``), then the row number.  The first record of each report key in input
order wins, however the rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropspark.operators.blocks import MEASURES, RECORD_COLUMNS
from cropspark.operators.vocab import CROP_KEYS, Lookups
from cropspark.operators.components import connected_components

KEY = ["report_date", "crop", "crop_season", "activity", "state"]
SERIES = ["crop", "crop_season", "activity", "state"]
SORT_KEY = ["report_date", "crop", "activity", "state"]
ACTIVITY_KEYS = ["planting", "harvest"]


def input_order(path_col: str = "source_path", row_col: str = "row_idx", rank_col: str | None = None) -> Column:
    """Sortable input position: optional folder rank, path segments, then row number."""
    fields = []
    if rank_col:
        fields.append(F.col(rank_col).alias("rank"))
    fields += [F.split(F.col(path_col), "/").alias("segments"), F.col(row_col).alias("row")]
    return F.struct(*fields)


def dedup_first(records: DataFrame, order: Column | None = None, key: list[str] = KEY, count: str | None = None) -> DataFrame:
    """Keep the record first in input order per report key, with all its columns, and with the number of
    its records in a column ``count`` if one is named.

    ``min_by`` is an aggregate, so each task keeps only its best row per key before the
    shuffle; a key repeated in a large share of rows never gathers them in one task.
    """
    order = input_order() if order is None else order
    cols = [c for c in records.columns if c not in key]
    counts = [F.count(F.lit(1)).alias(count)] if count else []
    best = (
        records.groupBy(*key)
        .agg(F.min_by(F.struct(*cols), order).alias("_w"), *counts)
        .select(*key, *[F.col(f"_w.{c}").alias(c) for c in cols], *filter(None, [count]))
    )
    return best.select(*records.columns, *filter(None, [count]))


def sort_dataset(records: DataFrame, order: Column | None = None) -> DataFrame:
    """Order by report date, crop, activity and state (code point order), then input order."""
    order = input_order() if order is None else order
    return records.orderBy(*SORT_KEY, order)


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Records added, removed or changed between two datasets that hold each report key once.

    Both are stacked and grouped by key, so keys and values compare null-safely and each dataset is
    shuffled once, without a join.  Only the record columns count, not where a record was read."""
    values = [c for c in RECORD_COLUMNS if c not in KEY]
    both = old.select(*KEY, F.struct(*values).alias("old"), F.lit(None).alias("new")).unionByName(
        new.select(*KEY, F.lit(None).alias("old"), F.struct(*values).alias("new"))
    )
    held = both.groupBy(*KEY).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return held.where("NOT old <=> new").select(
        *KEY,
        change.alias("change"),
        F.col("old.progress_pct").alias("old_progress"),
        F.col("new.progress_pct").alias("new_progress"),
        F.col("old.source_file").alias("old_source_file"),
        F.col("new.source_file").alias("new_source_file"),
    )


def first_and_placed(records: DataFrame, order: Column) -> DataFrame:
    """Per report key the ``published`` record, first in input order, and the first one that is not
    ``misplaced`` (``placed``, NULL if there is none), out of one aggregate."""
    record = F.struct(*[c for c in RECORD_COLUMNS if c not in KEY], "misplaced", order.alias("order"))
    placed = F.when(~F.col("misplaced"), order)
    return records.groupBy(*KEY).agg(F.min_by(record, order).alias("published"), F.min_by(record, placed).alias("placed"))


def misplaced_changes(held: DataFrame) -> DataFrame:
    """What leaving out misplaced records changes in the published dataset, from ``first_and_placed``."""
    return held.where("published.misplaced").select(
        *KEY,
        F.when(F.col("placed").isNull(), "removed").otherwise("replaced").alias("change"),
        "published.progress_pct",
        "published.source_file",
        F.col("placed.progress_pct").alias("new_progress"),
        F.col("placed.source_file").alias("new_source_file"),
    )


def replace_folders(old: DataFrame, fresh: DataFrame, folders: list[str]) -> DataFrame:
    """``old`` records with those of refreshed folders replaced by the ``fresh`` ones.

    A folder is the first part of ``source_path``.  It is refreshed if it is one of ``folders`` (any, if
    the list is empty) and has a fresh record."""
    folder = F.when(F.col("source_path").contains("/"), F.substring_index("source_path", "/", 1)).otherwise("")
    fresh = fresh.withColumn("_folder", folder)
    if folders:
        fresh = fresh.where(F.col("_folder").isin(folders))
    kept = old.withColumn("_folder", folder).join(fresh.select("_folder").distinct(), "_folder", "left_anti")
    return kept.unionByName(fresh.select(*kept.columns)).drop("_folder")


def duplicate_count(records: DataFrame) -> DataFrame:
    return repeats(records.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")))


def repeats(per_key: DataFrame) -> DataFrame:
    """How many records repeat a report key, from the number ``n`` of records of each key."""
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.count_if(F.col("n") >= 2).alias("n_keys_repeated"),
    ).select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("dropped"),
        "n_keys_repeated",
    )


def dataset_summary(records: DataFrame) -> DataFrame:
    """One row: size, date range, sorted crop and activity lists, state and file counts.

    Crops and activities are vocabulary keys, so their sets stay small whatever the size of
    the dataset.
    """
    return records.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.sort_array(F.collect_set("crop")).alias("crops"),
        F.sort_array(F.collect_set("activity")).alias("activities"),
        F.count_distinct("state").alias("n_states"),
        F.count_distinct("source_file").alias("n_files"),
    )


def crop_activity_summary(records: DataFrame) -> DataFrame:
    return records.groupBy("crop", "activity").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("report_date").alias("min_date"),
        F.max("report_date").alias("max_date"),
    )


def _outside_unit(c: Column) -> Column:
    return c.isNotNull() & ((c < 0) | (c > 1))


def validate_records(records: DataFrame, crops: list[str] = CROP_KEYS) -> DataFrame:
    """Data-quality counts over the 14 record columns and an overall pass flag."""
    data = records.select(*RECORD_COLUMNS)
    n_columns = len(data.columns)
    out = data.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.coalesce(F.col("crop").isin(crops), F.lit(False))).alias("bad_crop"),
        F.count_if(~F.coalesce(F.col("activity").isin(ACTIVITY_KEYS), F.lit(False))).alias("bad_activity"),
        F.count_if(_outside_unit(F.col("progress_pct"))).alias("bad_progress"),
        F.count_if(_outside_unit(F.col("prev_week_pct"))).alias("bad_prev_week"),
        F.count_if(_outside_unit(F.col("prev_year_pct"))).alias("bad_prev_year"),
        F.count_if(
            ~F.col("is_total") & ~F.coalesce(F.col("state_code").rlike("^[A-Z]{2}$"), F.lit(False))
        ).alias("bad_state_code"),
    )
    bad = ["bad_crop", "bad_activity", "bad_progress", "bad_prev_week", "bad_prev_year", "bad_state_code"]
    passed = (F.col("n_rows") > 0) & F.lit(n_columns == 14)
    for b in bad:
        passed = passed & (F.col(b) == 0)
    return out.select("n_rows", F.lit(n_columns).alias("n_columns"), *bad, passed.alias("passed"))


def range_violation_rows(records: DataFrame) -> DataFrame:
    """One row per measure value outside [0, 1]."""
    stacked = records.select(
        *KEY,
        "source_file",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])
        ).alias("_m"),
    )
    return stacked.select(*KEY, "_m.measure", "_m.value", "source_file").filter(
        _outside_unit(F.col("value"))
    )


def state_code_check(records: DataFrame, lookups: Lookups) -> DataFrame:
    """(state, state_code, is_total) combinations that break the vocabulary or total rules."""
    combos = records.groupBy("state", "state_code", "is_total").agg(F.count(F.lit(1)).alias("n_rows"))
    joined = combos.join(lookups.canonical, F.col("state_code") == F.col("_canon_code"), "left")
    wrong = F.when(
        F.col("is_total"), (F.col("state") != "Total") | (F.col("state_code") != "")
    ).otherwise(~F.coalesce(F.col("state") == F.col("_canon_name"), F.lit(False)))
    return joined.filter(F.coalesce(wrong, F.lit(True))).select("state", "state_code", "is_total", "n_rows")


def republished_keys(records: DataFrame) -> DataFrame:
    """Report keys held by two or more workbooks: which copy wins and whether values differ."""
    measures = F.struct(*MEASURES)
    return (
        records.groupBy(*KEY)
        .agg(
            F.count_distinct("source_path").alias("n_files"),
            F.min_by("source_path", input_order()).alias("kept_path"),
            (F.min(measures) != F.max(measures)).alias("values_differ"),
        )
        .filter(F.col("n_files") >= 2)
    )


def republished_file_groups(records: DataFrame) -> DataFrame:
    """Connected groups of workbooks linked through shared report keys, directly or in chains.

    Every workbook of a key is linked to the key's first one, so a key with many workbooks adds no
    pairs beyond their number.
    """
    pairs = records.select(*KEY, "source_path").distinct()
    first = pairs.groupBy(*KEY).agg(F.min("source_path").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n >= 2")
    labels = connected_components(pairs.join(first, KEY).select("source_path", "_first")).toDF("source_path", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_files"))
    return labels.join(sizes, "label").select(
        "source_path", F.col("label").alias("group_path"), "n_files"
    )
