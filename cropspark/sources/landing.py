"""The landing zone: downloaded files as a table ``files(path, modified_at, length, content)``.

Paths are relative to the landing root, ``<year>/<name>.xlsx`` for workbooks and
``<year>.zip`` for yearly archives.  A file can be read from storage with
``binary_files``; every other function takes the table as a DataFrame.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropspark.operators.blocks import ORIGIN
from cropspark.operators.ordering import with_global_rank
from cropspark.sources.xlsx import ZIP_ERRORS, decode_workbooks

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType(), False),
        T.StructField("member_index", T.IntegerType(), True),
        T.StructField("member_path", T.StringType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def binary_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as ``(path, modified_at, length, content)``, with ``path``
    relative to ``root``.  (Spark's file source skips names starting with '_' or '.'.)"""
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    prefix = root.rstrip("/") + "/"
    return raw.select(
        F.regexp_replace(F.col("path"), r"^(file:)?" + prefix.replace(".", r"\."), "").alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def base_name(path: F.Column) -> F.Column:
    return F.substring_index(path, "/", -1)


def is_workbook(path: F.Column) -> F.Column:
    """A workbook a parse reads: base name ends '.xlsx' (any case), not a lock or hidden file."""
    name = base_name(path)
    return F.lower(name).endswith(".xlsx") & ~name.startswith("~") & ~name.startswith(".")


def is_archive(path: F.Column) -> F.Column:
    return F.lower(base_name(path)).endswith(".zip")


def path_order(path: F.Column) -> F.Column:
    """Paths compared segment by segment, so 'a/z' sorts before 'a-b/c'."""
    return F.split(path, "/")


def year_folder(path: F.Column) -> F.Column:
    first = F.split(path, "/")[0]
    return F.when(F.instr(path, "/") > 0, F.when(first.rlike("^[0-9]{4}$"), first.cast("int")))


def scan_report_files(files: DataFrame) -> DataFrame:
    """Workbooks a parse would read, with their year folder and 1-based path order."""
    books = files.filter(is_workbook(F.col("path"))).select(
        "path",
        base_name(F.col("path")).alias("file_name"),
        year_folder(F.col("path")).alias("year_folder"),
    )
    return with_global_rank(books, path_order(F.col("path")), "path_rank")


def select_years(files: DataFrame, years: list[int]) -> DataFrame:
    """Workbooks in the requested year folders; ``year_rank`` is the year's position in the
    request.  An empty request keeps every workbook with a NULL rank."""
    books = files.filter(is_workbook(F.col("path"))).select(
        "path", F.split("path", "/")[0].alias("_folder"), year_folder(F.col("path")).alias("year")
    )
    if not years:
        return books.select("path", "year", F.lit(None).cast("int").alias("year_rank"))
    first_rank: dict[int, int] = {}
    for i, y in enumerate(years, start=1):
        first_rank.setdefault(int(y), i)
    spark = files.sparkSession
    wanted = spark.createDataFrame(
        [(f"{y:04d}", y, r) for y, r in first_rank.items()], "_folder string, _y int, year_rank int"
    )
    # The request is a parameter list, so its size is known up front.
    return (
        books.join(F.broadcast(wanted), "_folder")
        .filter(F.instr("path", "/") > 0)
        .select("path", F.col("_y").alias("year"), "year_rank")
    )


# Contents after which a batch of archive members is passed on.
BATCH_BYTES = 64 << 20

_MEMBER_ARROW = pa.schema(
    [
        ("archive_path", pa.string()),
        ("member_index", pa.int32()),
        ("member_path", pa.string()),
        ("length", pa.int64()),
        ("content", pa.binary()),
        ("error", pa.string()),
    ]
)


def _is_workbook_member(name: str) -> bool:
    return name.lower().endswith(".xlsx") and "__MACOSX" not in name


def _members_of(path: str, data: bytes, winners_only: bool) -> Iterator[tuple]:
    """Members of one archive in member order, or only the workbook members that win their
    base name (the latest one), with contents, one at a time.

    An unreadable archive gives one row with an error; so does each unreadable member."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            infos = [(k, info) for k, info in enumerate(zf.infolist()) if not info.is_dir()]
            if not winners_only:
                yield from ((path, k, i.filename, i.file_size, None, None) for k, i in infos)
                return
            last: dict[str, tuple[int, zipfile.ZipInfo]] = {}
            for k, info in infos:
                if _is_workbook_member(info.filename):
                    last[info.filename.rsplit("/", 1)[-1]] = (k, info)
            for k, info in sorted(last.values(), key=lambda t: t[0]):
                try:
                    content, error = zf.read(info), None
                except ZIP_ERRORS as exc:
                    content, error = None, f"{type(exc).__name__}: {exc}"
                yield path, k, info.filename, info.file_size, content, error
    except ZIP_ERRORS as exc:
        yield path, None, None, None, None, f"{type(exc).__name__}: {exc}"


def _members_batches(batches: Iterator[pa.RecordBatch], winners_only: bool) -> Iterator[pa.RecordBatch]:
    def to_batch(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), f.type) for c, f in zip(zip(*rows), _MEMBER_ARROW)], schema=_MEMBER_ARROW
        )

    rows, held = [], 0
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            for row in _members_of(path, content.as_py() or b"", winners_only):
                rows.append(row)
                held += len(row[4] or b"")
                if len(rows) >= 256 or held >= BATCH_BYTES:
                    yield to_batch(rows)
                    rows, held = [], 0
    if rows:
        yield to_batch(rows)


def archive_members(files: DataFrame, winners_only: bool = False) -> DataFrame:
    """Members of every ``.zip`` file in the archive's member order (without contents), or
    with ``winners_only`` the winning workbook member of each base name with its contents.
    An archive is handled whole by one task, so name clashes are settled there and member
    contents never cross the network; an unreadable archive gives one row with ``error``."""
    archives = files.filter(is_archive(F.col("path"))).select("path", "content")
    return archives.mapInArrow(lambda it: _members_batches(it, winners_only), MEMBER_SCHEMA)


def _workbook_members(members: DataFrame) -> DataFrame:
    m = members.filter(F.col("error").isNull())
    return m.filter(
        F.lower(F.col("member_path")).endswith(".xlsx") & ~F.col("member_path").contains("__MACOSX")
    ).withColumn("file_name", base_name(F.col("member_path")))


def expand_archives(files: DataFrame) -> DataFrame:
    """Workbook members of the yearly archives, flattened to base names; when several members
    share a base name the one latest in member order wins.  Unreadable archives give no rows."""
    m = _workbook_members(archive_members(files, winners_only=True))
    return m.select(
        "archive_path",
        F.substring(base_name(F.col("archive_path")), 1, 4).try_cast("int").alias("year"),
        "file_name",
        "member_path",
        "length",
        "content",
    )


def archive_member_clashes(files: DataFrame) -> DataFrame:
    m = _workbook_members(archive_members(files))
    return (
        m.groupBy("archive_path", "file_name")
        .agg(
            F.count(F.lit(1)).alias("n_members"),
            F.max_by("member_path", "member_index").alias("winner"),
        )
        .filter(F.col("n_members") >= 2)
    )


def landing_inventory(files: DataFrame) -> DataFrame:
    p = F.col("path")
    folder = F.when(F.instr(p, "/") > 0, F.substring_index(p, "/", 1)).otherwise(F.lit(""))
    book = is_workbook(p)
    archive = ~book & is_archive(p)
    return files.groupBy(folder.alias("folder")).agg(
        F.count_if(book).alias("n_workbooks"),
        F.count_if(archive).alias("n_archives"),
        F.count_if(~book & ~archive).alias("n_other"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"),
    )


def duplicate_landing_content(files: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's.

    Contents are compared through their length and SHA-256 digest, computed where the file is
    read, so file contents never cross the network.
    """
    sig = files.select("path", "length", F.sha2(F.col("content"), 256).alias("_h"))
    groups = sig.groupBy("length", "_h").agg(
        F.count(F.lit(1)).alias("n_in_group"), F.min("path").alias("group_path")
    ).filter(F.col("n_in_group") >= 2)
    return sig.join(groups, ["length", "_h"]).select("path", "group_path", "n_in_group", "length")


def corrupt_workbooks(files: DataFrame) -> DataFrame:
    """Workbooks that cannot be opened, with a short reason; decoding errors never fail the job."""
    books = files.filter(is_workbook(F.col("path")))
    errors = decode_workbooks(books).filter(F.col("error").isNotNull()).select(
        "path", F.col("error").alias("reason")
    )
    return books.select("path", "length").join(errors, "path")


def archive_workbooks(files: DataFrame) -> DataFrame:
    """``path, content`` of the workbooks in the yearly archives.

    The path is where the workbook would land, ``<year>/<file_name>``, followed by the archive and the
    member that it came from, so workbooks of equal name stay apart."""
    members = expand_archives(files).where(is_workbook(F.col("file_name")))
    place = F.concat_ws("/", F.col("year").cast("string"), "file_name")
    return members.select(F.concat_ws(ORIGIN, place, "archive_path", "member_path").alias("path"), "content")


def landed_place(path: F.Column) -> F.Column:
    """The path in the landing zone, of an archive member the one where it would land."""
    return F.substring_index(path, ORIGIN, 1)


def archive_of(path: F.Column) -> F.Column:
    """The archive that a workbook came from, NULL for one that lies in the landing zone itself."""
    return F.when(path.contains(ORIGIN), F.substring_index(F.substring_index(path, ORIGIN, 2), ORIGIN, -1))


def member_of(path: F.Column) -> F.Column:
    return F.when(path.contains(ORIGIN), F.substring_index(path, ORIGIN, -1))


def landing_workbooks(files: DataFrame) -> DataFrame:
    """Workbook files to parse: those of the landing zone, and archive members whose place in it is free."""
    books = files.filter(is_workbook(F.col("path"))).select("path", "content")
    members = archive_workbooks(files).withColumn("_place", landed_place(F.col("path")))
    fresh = members.join(books.select(F.col("path").alias("_place")), "_place", "left_anti")
    return books.unionByName(fresh.drop("_place"))
