"""Landing zone, listing crawl, manifest and publishing round trips on small built inputs.
File names, URLs and page markup are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
from pyspark.sql import functions as F

from cropspark.operators import dataset as ds
from cropspark.operators import downloads as dl
from cropspark.operators import links as lk
from cropspark.sources import html
from cropspark.sources import landing as ld
from cropspark.sources.html import extract_links
from cropspark.sources.manifest import read_manifest, write_manifest
from cropspark.sources.sinks import RECORD_SCHEMA, read_csv, write_csv
from tests.xlsx_writer import workbook_bytes, zip_bytes

TS = dt.datetime(2025, 1, 1, 12, 0, 0)


def _files(spark, items):
    rows = [(p, TS, len(c), bytearray(c)) for p, c in items]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


def test_scan_order_select_years_and_inventory(spark):
    book = workbook_bytes([[["x"]]])
    files = _files(
        spark,
        [
            ("a/z.xlsx", book), ("a-b/c.xlsx", book), ("2025/s.XLSX", book), ("2025/~$lock.xlsx", b"x"),
            ("2024/.hidden.xlsx", book), ("2023/n.txt", b"note"), ("2023.zip", b"zip"), ("top.xlsx", book),
        ],
    )
    scan = {r.path: (r.path_rank, r.year_folder) for r in ld.scan_report_files(files).collect()}
    assert set(scan) == {"a/z.xlsx", "a-b/c.xlsx", "2025/s.XLSX", "top.xlsx"}
    order = sorted(scan, key=lambda p: scan[p][0])
    assert order == ["2025/s.XLSX", "a/z.xlsx", "a-b/c.xlsx", "top.xlsx"]
    assert scan["2025/s.XLSX"][1] == 2025 and scan["top.xlsx"][1] is None
    sel = {r.path: (r.year, r.year_rank) for r in ld.select_years(files, [2025, 2023, 2025]).collect()}
    assert sel == {"2025/s.XLSX": (2025, 1)}
    inv = {r.folder: tuple(r)[1:] for r in ld.landing_inventory(files).collect()}
    assert inv["2025"][:3] == (1, 0, 1)
    assert inv[""][:3] == (1, 1, 0)


def test_archives_last_member_wins_and_clashes(spark):
    first, second = workbook_bytes([[["first"]]]), workbook_bytes([[["second"]]])
    archive = zip_bytes(
        {"x/w.xlsx": first, "y/w.xlsx": second, "__MACOSX/._w.xlsx": b"fork", "r.pdf": b"pdf", "z/W2.XLSX": first}
    )
    files = _files(spark, [("2021.zip", archive), ("2022-07.zip", b"not a zip")])
    out = {r.file_name: r for r in ld.expand_archives(files).collect()}
    assert set(out) == {"w.xlsx", "W2.XLSX"}
    assert out["w.xlsx"].member_path == "y/w.xlsx" and bytes(out["w.xlsx"].content) == second
    assert out["w.xlsx"].year == 2021
    clashes = ld.archive_member_clashes(files).collect()
    assert [(r.file_name, r.n_members, r.winner) for r in clashes] == [("w.xlsx", 2, "y/w.xlsx")]


def test_listing_cutoff_and_discovery(spark):
    pages = spark.createDataFrame(
        [
            (1, 0, '<a href="/s/2025/plantio-e-colheita-1/">Semana 01/01</a><a href="/s/fenologia">F</a>'
                   '<a href="http://h/a/Plantio-e-Colheita-2026/@@download/file"></a>'),
            (1, 1, '<a href="http://h/a/plantio-e-colheita/@@download">x</a>'),
            (1, 2, '<a href="/s/2025/plantio-e-colheita-1">Again</a>'),
            (1, 3, '<a href="/s/2025/plantio-e-colheita-9">Late</a>'),
            (2, 0, None),
            (3, 1, '<a href="/p/plantio-e-colheita-3">page 0 not stored</a>'),
        ],
        "listing_id long, page_no int, html string",
    )
    anchors = extract_links(pages)
    links = lk.with_download_urls(lk.filter_report_links(anchors))
    cut = {(r.listing_id, r.page_no): r.new_links for r in lk.listing_cutoff(pages, links).collect()}
    assert cut == {(1, 0): 2, (1, 1): 1, (3, 1): 1}
    found = lk.discover_report_links(pages, anchors).collect()
    assert sorted((r.page_no, r.link_pos, r.url, r.title, r.year) for r in found) == [
        (0, 0, "https://www.gov.br/s/2025/plantio-e-colheita-1/@@download/file", "Semana 01/01", 2025),
        (0, 2, "http://h/a/Plantio-e-Colheita-2026/@@download/file", "file", 2026),
        (1, 0, "http://h/a/plantio-e-colheita/@@download", "x", 2030),
        (1, 0, "https://www.gov.br/p/plantio-e-colheita-3/@@download/file", "page 0 not stored", 2030),
    ]
    landed = spark.createDataFrame([("2025/Semana 0101.xlsx",)], "path string")
    pend = {r.url: (r.path, r.pending) for r in lk.pending_downloads(spark.createDataFrame(found), landed).collect()}
    assert pend["https://www.gov.br/s/2025/plantio-e-colheita-1/@@download/file"] == ("2025/Semana 0101.xlsx", False)


def test_manifest_round_trip_and_latest_wins(spark):
    log = spark.createDataFrame(
        [
            ("u1", "2025/a.xlsx", dt.datetime(2025, 1, 1, 0, 0, 0, 123456)),
            ("u1", "2025/b.xlsx", dt.datetime(2025, 1, 2)),
            ("u1", "2025/c.xlsx", dt.datetime(2025, 1, 2)),
            ('u"2', "2025/é, x.xlsx", dt.datetime(2024, 12, 31, 23, 59, 59)),
        ],
        "url string, path string, downloaded_at timestamp",
    )
    manifest = dl.latest_per_url(log)
    target = os.path.join(tempfile.mkdtemp(prefix="manifest-"), "manifest.json")
    assert read_manifest(spark, target).count() == 0
    write_manifest(manifest, target)
    back = {r.url: (r.path, r.downloaded_at) for r in read_manifest(spark, target).collect()}
    assert back == {
        "u1": ("2025/c.xlsx", dt.datetime(2025, 1, 2)),
        'u"2': ("2025/é, x.xlsx", dt.datetime(2024, 12, 31, 23, 59, 59)),
    }
    again = dl.update_manifest(read_manifest(spark, target), log)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, manifest.collect()))


def test_manifest_is_read_in_parts_wherever_its_lines_end(spark, tmp_path):
    entries = {f"http://h/{i}{{x}}": (None if i == 7 else f"2025/{i} \\}}.xlsx", dt.datetime(2025, 1, 1, 0, 0, i % 60)) for i in range(3000)}
    manifest = spark.createDataFrame([(u, *e) for u, e in entries.items()], "url string, path string, downloaded_at timestamp")
    write_manifest(manifest, str(tmp_path / "own"))
    text = "\n".join(r.value for r in spark.read.text(str(tmp_path / "own")).collect())
    assert set(json.loads(text)) == set(entries)
    # The same document from another writer: on one line, indented, and with braces in its texts.
    plain = {u.replace("{x}", ""): {"path": p and p.replace("}", ""), "timestamp": t.isoformat(timespec="microseconds") + "Z"} for u, (p, t) in entries.items()}
    for name, document in {"line": json.dumps(plain), "indented": json.dumps(plain, indent=4), "braces": text.replace("\\u007d", "}")}.items():
        (tmp_path / name).write_text(document)
    with_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert {r.url: (r.path, r.downloaded_at) for r in read_manifest(spark, str(tmp_path / "own")).collect()} == entries
        assert {r.url: (r.path, r.downloaded_at) for r in read_manifest(spark, str(tmp_path / "braces")).collect()} == entries
        for name in ("line", "indented"):
            read = read_manifest(spark, str(tmp_path / name))
            assert read.rdd.getNumPartitions() > 5
            assert {r.url: r.path for r in read.collect()} == {u: e["path"] for u, e in plain.items()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", with_size)


def test_workbooks_of_equal_name_in_two_archives_stay_apart(spark, small_dir, tmp_path):
    from cropspark.plans import landing
    from tests.sheets import GOLDEN

    day = dt.date(2022, 3, 5)

    def book(state: str, progress: float) -> bytes:
        head = [["Soja - Safra 2021/22"], [None, "Colheita"], [None, "Estado"], [None, None, None, None, day]]
        return workbook_bytes([[*head, [None, "Bahia", 0.1, 0.2, progress], [None, state, 0.1, 0.2, 0.5]]])

    archives = {
        "2022-b.zip": zip_bytes({"x/a.xlsx": book("Goiás", 0.3), "a.xlsx.txt": b"", "~$a.xlsx": b"lock"}),
        "2022-a.zip": zip_bytes({"a.xlsx": book("Paraná", 0.4), "b.xlsx": b"damaged"}),
        "old.zip": zip_bytes({"a.xlsx": workbook_bytes([GOLDEN])}),
        "2021.zip": b"damaged",
    }
    for name in ("crop_names", "state_names"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    _files(spark, archives.items()).write.parquet(str(tmp_path / "landing_files.parquet"))

    found = landing.backfill_archives(spark, str(tmp_path), str(tmp_path / "out")).where("report_date = '2022-03-05'").collect()
    assert {(r.archive_path, r.member_path, r.source_file, r.row_idx, r.state, r.progress_pct, r.is_published) for r in found} == {
        ("2022-a.zip", "a.xlsx", "a.xlsx", 5, "Bahia", 0.4, True),
        ("2022-a.zip", "a.xlsx", "a.xlsx", 6, "Paraná", 0.5, True),
        ("2022-b.zip", "x/a.xlsx", "a.xlsx", 5, "Bahia", 0.3, False),
        ("2022-b.zip", "x/a.xlsx", "a.xlsx", 6, "Goiás", 0.5, True),
    }
    published = [(r.report_date, r.state, r.progress_pct) for r in spark.read.parquet(str(tmp_path / "out" / "records.parquet")).orderBy("report_date", "crop", "activity", "state").collect()]
    assert published[:3] == [(day, "Bahia", 0.4), (day, "Goiás", 0.5), (day, "Paraná", 0.5)] and len(published) == 11  # two of the nine records of the third workbook share a key

    whole = landing.backfill_dataset(spark, str(tmp_path))
    assert [(r.report_date, r.state, r.progress_pct) for r in whole.collect()] == published
    assert {r.source_file for r in whole.collect()} == {"a.xlsx"}
    # A landing file takes the place of the members that would land there.
    _files(spark, [("2022/a.xlsx", book("Piauí", 0.9))]).write.mode("append").parquet(str(tmp_path / "landing_files.parquet"))
    states = {(r.state, r.progress_pct) for r in landing.backfill_dataset(spark, str(tmp_path)).where("report_date = '2022-03-05'").collect()}
    assert states == {("Bahia", 0.9), ("Piauí", 0.5)}
    from cropspark.streaming.jobs import incremental_update_stream

    stream = incremental_update_stream(spark, str(tmp_path), work_dir=str(tmp_path / "work"), max_files_per_trigger=1)
    assert [tuple(r) for r in stream.collect()] == [tuple(r) for r in landing.backfill_dataset(spark, str(tmp_path)).collect()]


def test_first_seen_links_keep_the_first_place(spark):
    rows = [(1, 2, 0, "u", "late"), (1, 0, 5, "u", "first"), (1, 0, 7, "u", "again"), (1, 0, 1, "v", "other"), (2, 9, 9, "u", "own listing")]
    links = spark.createDataFrame(rows, "listing_id long, page_no int, link_pos int, url string, title string")
    assert {tuple(r) for r in lk.first_seen_links(links).collect()} == {(1, "u", 0, 5, "first"), (1, "v", 0, 1, "other"), (2, "u", 9, 9, "own listing")}


def test_csv_round_trip_keeps_empty_and_null(spark):
    rows = [
        (dt.date(2025, 1, 5), dt.date(2024, 12, 30), dt.date(2025, 1, 5), "soybeans", "2024/25", "planting",
         "Total", "", True, 0.9, None, 5e-4, None, 'a, "quoted".xlsx'),
        (dt.date(2025, 1, 5), dt.date(2024, 12, 30), dt.date(2025, 1, 5), "soybeans", "2024/25", "planting",
         "Paraná", "PR", False, None, 0.1, 0.2, 0.3, "b.xlsx"),
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "records.csv")
    assert write_csv(df, out)
    assert sorted(map(tuple, read_csv(spark, out).collect())) == sorted(map(tuple, df.collect()))


def test_dedup_first_ignores_arrival_order_and_is_idempotent(spark, small_dir):
    h = spark.read.parquet(os.path.join(small_dir, "progress_history.parquet"))
    once = ds.dedup_first(h)
    shuffled = ds.dedup_first(h.repartition(7, F.rand(3)).orderBy(F.rand(5)))
    twice = ds.dedup_first(once)
    key = sorted(map(tuple, once.collect()))
    assert key == sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, twice.collect()))


def test_republished_file_groups_match_union_find(spark, small_dir):
    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(small_dir, "progress_history.parquet")).to_pylist()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key: dict[tuple, set] = {}
    for r in rows:
        by_key.setdefault(tuple(r[k] for k in ds.KEY), set()).add(r["source_path"])
    linked = set()
    for paths in by_key.values():
        ps = sorted(paths)
        for p in ps[1:]:
            parent[find(p)] = find(ps[0])
        if len(ps) > 1:
            linked.update(ps)
    groups: dict[str, list] = {}
    for p in linked:
        groups.setdefault(find(p), []).append(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r.source_path: (r.group_path, r.n_files) for r in ds.republished_file_groups(
        spark.read.parquet(os.path.join(small_dir, "progress_history.parquet"))).collect()}
    assert got == want


def test_reexport_formats_and_missing_input(spark, small_dir, tmp_path):
    import pytest

    from cropspark.plans.jobs import reexport

    source = os.path.join(small_dir, "progress_history.parquet")
    out = reexport(spark, source, str(tmp_path / "a"), formats=" Parquet, CSV ,xls")
    src = spark.read.parquet(source).select(*RECORD_SCHEMA.fieldNames())
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, src.collect()))
    assert (tmp_path / "a" / "records.parquet").exists() and (tmp_path / "a" / "records.csv").exists()
    only_parquet = reexport(spark, source, str(tmp_path / "b"), formats="parquet")
    assert only_parquet.count() == src.count() and not (tmp_path / "b" / "records.csv").exists()
    with pytest.raises(FileNotFoundError):
        reexport(spark, str(tmp_path / "missing.parquet"), str(tmp_path / "c"))
    assert not (tmp_path / "c").exists()


def test_corrupt_workbooks_and_parse_status(spark, vocab):
    from cropspark.operators.vocab import Lookups
    from cropspark.plans.landing import parse_status
    from tests.sheets import GOLDEN

    good = workbook_bytes([GOLDEN])
    # made-up broken files: random bytes and a truncated download
    files = _files(
        spark,
        [("2025/a.xlsx", good), ("2025/b.xlsx", b"\x13\x37 random"), ("2025/c.xlsx", good[:300]),
         ("2025/~$a.xlsx", b"lock"), ("2025/other.xlsx", workbook_bytes([[["nothing here"]]])),
         ("2025/empty.xlsx", workbook_bytes([[]], dimension=False))],
    )
    bad = {r.path: r.length for r in ld.corrupt_workbooks(files).collect()}
    assert bad == {"2025/b.xlsx": len(b"\x13\x37 random"), "2025/c.xlsx": 300}
    books = files.filter(ld.is_workbook(F.col("path")))
    status = {r.path: (r.status, r.n_records) for r in parse_status(books, Lookups(*vocab)).collect()}
    assert status == {
        "2025/a.xlsx": ("ok", 9),
        "2025/b.xlsx": ("error", 0),
        "2025/c.xlsx": ("error", 0),
        "2025/other.xlsx": ("ok", 0),
        "2025/empty.xlsx": ("ok", 0),
    }


def _damaged(data: bytes, part: str) -> bytes:
    """``data`` with the compressed bytes of one part overwritten, made up for the test."""
    import io
    import zipfile

    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        info = archive.getinfo(part)
    start = info.header_offset + 30 + len(part.encode())
    return data[:start] + b"\xff" * info.compress_size + data[start + info.compress_size :]


def test_damaged_parts_and_members_are_isolated(spark):
    import io
    import zipfile

    good = workbook_bytes([[["x"]] * 50])
    sheet = next(n for n in zipfile.ZipFile(io.BytesIO(good)).namelist() if "worksheets/" in n and n.endswith(".xml"))
    box = io.BytesIO()
    with zipfile.ZipFile(box, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.xlsx", good)
        archive.writestr("b.xlsx", good * 3)
        archive.writestr("c.xlsx", good)
    encrypted = bytearray(box.getvalue())
    at = encrypted.rfind(b"PK\x01\x02")  # the directory entry of the last member
    encrypted[at + 8] |= 1
    files = _files(spark, [("2025/a.xlsx", good), ("2025/b.xlsx", _damaged(good, sheet)), ("2024.zip", _damaged(bytes(encrypted), "b.xlsx"))])
    assert [r.path for r in ld.corrupt_workbooks(files).collect()] == ["2025/b.xlsx"]
    assert [(r.file_name, bytes(r.content) == good) for r in ld.expand_archives(files).collect()] == [("a.xlsx", True)]


def test_csv_keeps_outer_spaces_and_line_breaks(spark, tmp_path):
    from cropspark.sources.sinks import read_csv, write_csv

    rows = [(" 2024/25 ", 'a "b"\n c'), ("", None), (None, " ")]
    df = spark.createDataFrame(rows, "crop_season string, state string")
    write_csv(df, str(tmp_path / "out"))
    assert {tuple(r) for r in read_csv(spark, str(tmp_path / "out"), df.schema).collect()} == set(rows)


def test_stratified_sample_promises(spark, mid_dir):
    from cropspark.operators.series import stratified_sample_by_crop

    records = ds.dedup_first(spark.read.parquet(os.path.join(mid_dir, "progress_history.parquet")))
    sizes = {r.crop: r["count"] for r in records.groupBy("crop").count().collect()}
    a = stratified_sample_by_crop(records, 0.01, seed=7)
    b = stratified_sample_by_crop(records.repartition(5), 0.01, seed=7)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    assert len(rows_a) == len(set(rows_a))
    per_crop = {}
    for r in rows_a:
        per_crop[r[1]] = per_crop.get(r[1], 0) + 1
    for crop, n in sizes.items():
        got = per_crop.get(crop, 0)
        sd = (n * 0.01 * 0.99) ** 0.5
        assert abs(got - 0.01 * n) <= 4 * sd + 1, (crop, got, n)
        if n >= 500:
            assert got >= 1


def test_anchors_of_many_pages_leave_in_small_batches():
    page = "".join(f"<a href='/r{i}'>t</a>" for i in range(100))
    pages = pa.RecordBatch.from_pydict({"listing_id": [7] * 91, "page_no": [*range(91)], "html": [None, *[page] * 90]})
    found = list(html._extract(iter([pages, pages])))
    assert max(b.num_rows for b in found) <= html.BATCH_ANCHORS
    rows = [row for b in found for row in zip(*(c.to_pylist() for c in b.columns))]
    assert rows == [(7, p, i, f"/r{i}", "t") for p in range(1, 91) for i in range(100)] * 2
