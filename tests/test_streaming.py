"""Streaming jobs: rows arrive in shuffled files over several micro-batches and two runs (a
stop and a restart from the checkpoint); the final result equals the batch job."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cropspark.operators import dataset as ds
from cropspark.plans import downloads, landing, links, sheets
from cropspark.streaming import jobs as streams
from tests.compare import normalized_rows

VOCAB = ("crop_names", "state_names", "archive_catalog")


def _staged(src_dir: str, name: str, parts: int, first: int) -> tuple[str, list[str]]:
    """A tables folder where ``name`` is a folder of ``parts`` shuffled files, of which only
    the first ``first`` are present; returns it and the paths of the held-back files."""
    root = tempfile.mkdtemp(prefix="stream-tables-")
    for v in VOCAB:
        shutil.copy(os.path.join(src_dir, f"{v}.parquet"), os.path.join(root, f"{v}.parquet"))
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % (n or 1))
    shuffled = table.take(order)
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder)
    later_dir = tempfile.mkdtemp(prefix="stream-later-")
    held = []
    step = (n + parts - 1) // parts
    for k in range(parts):
        chunk = shuffled.slice(k * step, step)
        target = folder if k < first else later_dir
        path = os.path.join(target, f"part-{k:03d}.parquet")
        pq.write_table(chunk, path)
        if k >= first:
            held.append(path)
    return root, held


def _release(root: str, name: str, held: list[str]) -> None:
    for path in held:
        shutil.copy(path, os.path.join(root, f"{name}.parquet", os.path.basename(path)))


def _run_twice(spark, job, src_dir, name, parts=4, first=2):
    root, held = _staged(src_dir, name, parts, first)
    work = tempfile.mkdtemp(prefix="stream-work-")
    job(spark, root, work_dir=work, max_files_per_trigger=1).count()
    _release(root, name, held)
    return job(spark, root, work_dir=work, max_files_per_trigger=1), root


def _same(a, b, columns):
    assert normalized_rows([r.asDict() for r in a.collect()], columns) == normalized_rows(
        [r.asDict() for r in b.collect()], columns
    )


def test_history_dedup_stream_equals_batch(spark, small_dir):
    out, root = _run_twice(spark, streams.history_dedup_stream, small_dir, "progress_history")
    want = ds.dedup_first(spark.read.parquet(os.path.join(small_dir, "progress_history.parquet")))
    _same(out.select(*want.columns), want, want.columns)


def test_weekly_counts_stream_equals_batch(spark, small_dir):
    out, root = _run_twice(spark, streams.weekly_counts_stream, small_dir, "progress_history")
    h = spark.read.parquet(os.path.join(small_dir, "progress_history.parquet"))
    want = h.groupBy("crop", "activity", "report_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_path").alias("n_files")
    )
    _same(out, want, want.columns)


def test_parse_rows_stream_equals_batch(spark, small_dir):
    out, root = _run_twice(spark, streams.parse_rows_stream, small_dir, "sheet_rows")
    want = sheets.parse_reports(spark, small_dir)
    _same(out.select(*want.columns), want, want.columns)


def test_manifest_stream_equals_batch(spark, small_dir):
    out, root = _run_twice(spark, streams.manifest_upsert_stream, small_dir, "download_log")
    want = downloads.update_download_manifest(spark, small_dir)
    _same(out.select(*want.columns), want, want.columns)


def test_link_discovery_stream_equals_batch(spark, small_dir):
    out, root = _run_twice(spark, streams.link_discovery_stream, small_dir, "listing_pages")
    want = links.discover_report_links(spark, small_dir)
    _same(out.select(*want.columns), want, want.columns)


@pytest.mark.parametrize("job,batch", [(streams.landing_status_stream, landing.file_parse_status)])
def test_landing_status_stream_equals_batch(spark, small_dir, job, batch):
    out, root = _run_twice(spark, job, small_dir, "landing_files")
    want = batch(spark, small_dir)
    _same(out.select(*want.columns), want, want.columns)


def test_incremental_update_equals_backfill(spark, small_dir):
    out, root = _run_twice(spark, streams.incremental_update_stream, small_dir, "landing_files")
    want = landing.backfill_dataset(spark, small_dir)
    assert [tuple(r) for r in out.collect()] == [tuple(r) for r in want.collect()]


@pytest.mark.parametrize("archive_first", [True, False])
def test_incremental_update_prefers_landing_files_to_archive_members(spark, small_dir, tmp_path, archive_first):
    from tests.sheets import GOLDEN
    from tests.xlsx_writer import workbook_bytes, zip_bytes

    for v in VOCAB:
        shutil.copy(os.path.join(small_dir, f"{v}.parquet"), tmp_path / f"{v}.parquet")
    table = tmp_path / "landing_files.parquet"
    report, other = workbook_bytes([GOLDEN]), workbook_bytes([[["nothing here"]]])
    archive = ("2025.zip", zip_bytes({"a.xlsx": report}))
    arrivals = [archive, ("2025/a.xlsx", other)]

    def published() -> int:
        return streams.incremental_update_stream(spark, str(tmp_path), work_dir=str(tmp_path / "work")).count()

    counts = []
    for path, content in arrivals if archive_first else arrivals[::-1]:
        spark.createDataFrame([(path, len(content), content)], "path string, length long, content binary").write.mode("append").parquet(str(table))
        counts.append(published())
    assert counts[0] > 0 if archive_first else counts[0] == 0
    assert counts[1] == landing.backfill_dataset(spark, str(tmp_path)).count() == 0


def test_old_files_behind_a_uri_are_read(spark, small_dir):
    root, held = _staged(small_dir, "progress_history", 2, 1)
    work = tempfile.mkdtemp(prefix="stream-work-")
    streams.weekly_counts_stream(spark, f"file://{root}", work_dir=work).count()
    _release(root, "progress_history", held)
    for path in held:
        os.utime(os.path.join(root, "progress_history.parquet", os.path.basename(path)), (1e9, 1e9))
    total = streams.weekly_counts_stream(spark, f"file://{root}", work_dir=work).agg(F.sum("n_rows")).first()[0]
    assert total == spark.read.parquet(os.path.join(small_dir, "progress_history.parquet")).count()


@pytest.mark.parametrize("job,name", [
    (streams.history_dedup_stream, "progress_history"), (streams.parse_rows_stream, "sheet_rows"),
    (streams.incremental_update_stream, "landing_files"), (streams.link_discovery_stream, "listing_pages"),
    (streams.manifest_upsert_stream, "download_log"),
])
def test_a_batch_that_is_handled_again_changes_nothing(spark, small_dir, job, name):
    """A job stopped after writing its last batch, but before noting that it is done, repeats the batch."""
    root, held = _staged(small_dir, name, 3, 3)
    work = tempfile.mkdtemp(prefix="stream-work-")
    before = sorted(map(str, job(spark, root, work_dir=work, max_files_per_trigger=1).collect()))
    commits = os.path.join(work, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for left in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, left)):
            os.remove(os.path.join(commits, left))
    assert sorted(map(str, job(spark, root, work_dir=work, max_files_per_trigger=1).collect())) == before
    assert os.path.exists(os.path.join(commits, str(last)))
