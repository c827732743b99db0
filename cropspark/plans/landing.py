"""Jobs over the landing zone (``landing_files``): what a parse reads, archives, bad files,
and the whole batch backfill from raw files to the published dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.operators import dataset as ds
from cropspark.operators.blocks import RECORD_COLUMNS, parse_reports
from cropspark.operators.vocab import Lookups
from cropspark.plans.jobs import publish, write_dataset
from cropspark.session import materialize, new_work_dir
from cropspark.sources import landing as ld
from cropspark.sources.tables import read_table, read_vocab
from cropspark.sources.xlsx import decode_workbooks, workbook_rows

DEFAULT_SELECT_YEARS = [2025, 2023]


def files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def scan_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.scan_report_files(files(spark, tables_dir))


def select_years(spark: SparkSession, tables_dir: str, years: list[int] | None = None) -> DataFrame:
    return ld.select_years(files(spark, tables_dir), DEFAULT_SELECT_YEARS if years is None else years)


def expand_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.expand_archives(files(spark, tables_dir))


def archive_member_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.archive_member_clashes(files(spark, tables_dir))


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.landing_inventory(files(spark, tables_dir))


LANDING_INVENTORY_SQL = """
WITH f AS (
  SELECT *, CASE WHEN strpos(path, '/') > 0 THEN split_part(path, '/', 1) ELSE '' END AS folder,
    regexp_extract(path, '[^/]*$') AS name FROM landing_files),
c AS (SELECT *, lower(name) LIKE '%.xlsx' AND NOT starts_with(name, '~') AND NOT starts_with(name, '.') AS book,
        lower(name) LIKE '%.zip' AS zip FROM f)
SELECT folder, count(*) FILTER (WHERE book) AS n_workbooks, count(*) FILTER (WHERE zip AND NOT book) AS n_archives,
  count(*) FILTER (WHERE NOT book AND NOT zip) AS n_other, CAST(sum(length) AS BIGINT) AS bytes
FROM c GROUP BY folder
"""


def duplicate_landing_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.duplicate_landing_content(files(spark, tables_dir))


DUPLICATE_LANDING_CONTENT_SQL = """
WITH g AS (SELECT content, count(*) AS n_in_group, min(path) AS group_path FROM landing_files
           GROUP BY content HAVING count(*) >= 2)
SELECT f.path, g.group_path, g.n_in_group, f.length FROM landing_files f JOIN g ON f.content = g.content
"""


def read_workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    books = files(spark, tables_dir).filter(ld.is_workbook(F.col("path")))
    return workbook_rows(decode_workbooks(books))


def corrupt_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine list, as Parquet in a new folder of the work folder, and return it."""
    return materialize(ld.corrupt_workbooks(files(spark, tables_dir)), "quarantine")


def file_parse_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing workbook: whether it opened, and how many records it gave."""
    lookups = Lookups(*read_vocab(spark, tables_dir))
    return parse_status(files(spark, tables_dir).filter(ld.is_workbook(F.col("path"))), lookups)


def parse_status(books: DataFrame, lookups: Lookups) -> DataFrame:
    """``(path, status, n_records)`` of every workbook file, also of those without any cell.

    The decoded rows feed two branches (errors and records), so they are written once
    instead of decoding every file twice.
    """
    decoded = materialize(decode_workbooks(books), "decoded_rows")
    errors = decoded.filter(F.col("error").isNotNull()).select("path").distinct()
    counts = parse_reports(workbook_rows(decoded), lookups).groupBy("path").agg(F.count(F.lit(1)).alias("n_records"))
    found = books.select("path").join(errors.withColumn("_bad", F.lit(True)), "path", "left").join(counts, "path", "left")
    n_records = F.when(F.col("_bad"), 0).otherwise(F.coalesce("n_records", F.lit(0))).cast("long")
    return found.select("path", F.when(F.col("_bad"), "error").otherwise("ok").alias("status"), n_records.alias("n_records"))


def backfill_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All records of the yearly archives, with their archive and member, and which of them are published.

    Nothing crosses workbooks, even where two archives hold the same file.  Per report key the record of the
    first archive counts, in it that of the first workbook.  The published ones are written as Parquet and
    CSV under ``out_dir``."""
    decoded = materialize(decode_workbooks(ld.archive_workbooks(files(spark, tables_dir))), "decoded_rows")
    records = parse_reports(workbook_rows(decoded), Lookups(*read_vocab(spark, tables_dir)))
    path = F.col("path")
    records = materialize(records.withColumn("archive_path", ld.archive_of(path)).withColumn("member_path", ld.member_of(path)), "archive_records")
    order = F.struct(ld.path_order(F.col("archive_path")).alias("archive"), "source_file", "row_idx")
    # The winners are found again by their place, so a key that many workbooks repeat is no hot key.
    first = records.groupBy(*ds.KEY).agg(F.min_by(F.struct("path", "row_idx"), order).alias("first"))
    flagged = records.join(first.select("first.*", F.lit(True).alias("_first")), ["path", "row_idx"], "left")
    flagged = flagged.withColumn("is_published", F.coalesce("_first", F.lit(False)))
    published = flagged.where("is_published").orderBy(*ds.SORT_KEY, order).select(*RECORD_COLUMNS)
    write_dataset(published, out_dir or new_work_dir(spark, "backfill_archives"))
    return flagged.select(*RECORD_COLUMNS, "archive_path", "member_path", "row_idx", "is_published")


def backfill_dataset(spark: SparkSession, tables_dir: str, years: list[int] | None = None) -> DataFrame:
    """Landing workbooks and yearly archives to the published dataset (Parquet and CSV).

    With ``years``, only those year folders are read and records are taken in the order the
    years were requested (then path, then row), so for a key present in several requested
    years the earliest-requested year wins.  Without, every workbook is read in path order.
    Archives that hold workbooks of the same name give the records of each.
    """
    lookups = Lookups(*read_vocab(spark, tables_dir))
    books = ld.landing_workbooks(files(spark, tables_dir))
    order = ds.input_order("path", "row_idx")
    if years:
        requested = F.array(*[F.lit(f"{int(y):04d}") for y in dict.fromkeys(years)])
        rank = F.array_position(requested, F.split(F.col("path"), "/")[0])
        # Filtered before decoding: other years' files are never opened.
        books = books.filter((rank > 0) & (F.instr("path", "/") > 0))
        order = F.struct(rank.alias("rank"), order.alias("pos"))
    decoded = materialize(decode_workbooks(books), "decoded_rows")
    records = parse_reports(workbook_rows(decoded), lookups)
    return publish(records, new_work_dir(spark, "backfill_dataset"), order=order).dataset


_WORKBOOKS_SQL = """
WITH b AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM landing_files)
"""
_IS_WORKBOOK_SQL = "lower(file_name) LIKE '%.xlsx' AND NOT starts_with(file_name, '~') AND NOT starts_with(file_name, '.')"

SCAN_REPORT_FILES_SQL = (
    _WORKBOOKS_SQL
    + f"""
SELECT path, file_name,
  CASE WHEN strpos(path, '/') > 0 AND regexp_full_match(split_part(path, '/', 1), '[0-9]{{4}}')
       THEN CAST(split_part(path, '/', 1) AS INTEGER) END AS year_folder,
  CAST(row_number() OVER (ORDER BY string_split(path, '/')) AS INTEGER) AS path_rank
FROM b WHERE {_IS_WORKBOOK_SQL}
"""
)

SELECT_YEARS_SQL = (
    _WORKBOOKS_SQL
    + f"""
SELECT path, CAST(split_part(path, '/', 1) AS INTEGER) AS year,
  CASE split_part(path, '/', 1) WHEN '2025' THEN 1 WHEN '2023' THEN 2 END AS year_rank
FROM b WHERE {_IS_WORKBOOK_SQL} AND strpos(path, '/') > 0 AND split_part(path, '/', 1) IN ('2025', '2023')
"""
)
