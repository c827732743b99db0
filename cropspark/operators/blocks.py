"""From decoded sheet rows to typed weekly progress records.

A workbook stacks blocks: a crop header (``'<crop> - Safra <season>'``), then per activity a
marker (``Semeadura``/``Colheita``), a table header, usually a year-label row, a date row and
one row per state plus a total.  Each row is first classified on its own (no neighbours), then
its context (crop, activity, layout, report date) is carried down from the latest rows that set
it.  ``carry_forward`` does the carrying in bounded blocks, so the work for one very large
workbook is spread over many tasks.

All functions take and return DataFrames; vocabularies are DataFrames too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropspark.functions import cells as C
from cropspark.functions.text import collapse_ws, fold_key, strip_ws
from cropspark.operators.carry import DEFAULT_BLOCK_ROWS, Carry, carry_forward
from cropspark.operators.vocab import Lookups, activity_of, with_crop, with_state_code, with_state_name
from cropspark.session import materialize

ROW_CLASSES = (
    "crop_header",
    "unknown_header",
    "activity",
    "table_header",
    "year_labels",
    "date_row",
    "total",
    "state",
    "blank",
    "other",
)

# Rows that change the context of the rows below them.
EVENT_CLASSES = ("crop_header", "activity", "table_header", "date_row")

RECORD_COLUMNS = [
    "report_date",
    "week_start",
    "week_end",
    "crop",
    "crop_season",
    "activity",
    "state",
    "state_code",
    "is_total",
    "progress_pct",
    "prev_week_pct",
    "prev_year_pct",
    "five_year_avg_pct",
    "source_file",
]
MEASURES = ["progress_pct", "prev_week_pct", "prev_year_pct", "five_year_avg_pct"]
# A path may go on, after this character, with where the workbook came from (archive and member).  It
# keeps workbooks of equal name apart while their rows are read.
ORIGIN = "\0"
# Column index of each measure: C is the same week last year, D the previous week, E the
# report week and F the five-year average.
MEASURE_COLUMN = {"prev_year_pct": 2, "prev_week_pct": 3, "progress_pct": 4, "five_year_avg_pct": 5}


def with_row_labels(rows: DataFrame) -> DataFrame:
    """Add ``first_text`` (left-most non-blank text) and ``b_text`` (column B text)."""
    return rows.withColumn("first_text", C.first_text(F.col("cells"))).withColumn(
        "b_text", C.b_text(F.col("cells"))
    )


def with_block_header(rows: DataFrame) -> DataFrame:
    """Add ``crop_label`` and ``season`` for rows whose first text is a block header."""
    ft = F.col("first_text")
    # The ASCII hyphen is required, so most rows skip the pattern.
    hit = F.coalesce((F.instr(ft, "-") > 0) & ft.rlike(C.CROP_HEADER_RE), F.lit(False))
    return rows.withColumn(
        "crop_label", F.when(hit, strip_ws(F.regexp_extract(ft, C.CROP_HEADER_RE, 1)))
    ).withColumn("season", F.when(hit, strip_ws(F.regexp_extract(ft, C.CROP_HEADER_RE, 2))))


def classify_rows(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Tag each row by its own shape; adds the label, lookup and date columns the rules use.

    Added columns: ``first_text``, ``b_text``, ``crop_label``, ``season``, ``crop``,
    ``state_code`` (resolved ``b_text``), ``is_total_label``, ``right_date``, ``row_class``
    (the first of ``ROW_CLASSES`` that applies), ``marker_activity``, ``header_five``, the
    raw measure values ``raw_*``.
    """
    df = with_block_header(with_row_labels(rows))
    df = with_crop(df, "crop_label", lookups, out="crop")
    df = with_state_code(df, "b_text", lookups, out="state_code")
    b = F.col("b_text")
    cells = F.col("cells")
    df = df.withColumn("is_total_label", F.coalesce(b.rlike(C.TOTAL_RE), F.lit(False)))
    df = df.withColumn("right_date", C.right_date(cells))
    row_class = (
        F.when(F.col("crop_label").isNotNull() & F.col("crop").isNotNull(), "crop_header")
        .when(F.col("crop_label").isNotNull(), "unknown_header")
        .when(b.rlike(C.ACTIVITY_RE), "activity")
        .when(b.rlike(C.TABLE_HEADER_RE), "table_header")
        .when(C.year_label_count(cells) >= 2, "year_labels")
        .when(F.col("right_date").isNotNull(), "date_row")
        .when(F.col("is_total_label"), "total")
        .when(F.col("state_code").isNotNull(), "state")
        .when(C.is_blank_row(cells), "blank")
        .otherwise("other")
    )
    df = df.withColumn("row_class", row_class)
    cls = F.col("row_class")
    df = df.withColumn(
        "marker_activity", F.when(cls == "activity", activity_of(b))
    ).withColumn("header_five", F.when(cls == "table_header", C.five_year_layout(cells)))
    # Other rows never become records, so their percentages are not parsed.
    may_be_kept = (F.col("is_total_label") | F.col("state_code").isNotNull()) & (F.col("width") >= 5)
    return df.withColumns(
        {f"raw_{m}": F.when(may_be_kept, C.cell_percent(C.cell_at(cells, i))) for m, i in MEASURE_COLUMN.items()}
    )


NARROW_COLUMNS = [
    "path", "row_idx", "width", "b_text", "crop_label", "season", "crop", "state_code",
    "is_total_label", "right_date", "row_class", "marker_activity", "header_five",
    *[f"raw_{m}" for m in MEASURE_COLUMN],
]


def classified_table(rows: DataFrame, lookups: Lookups, rejected_texts: bool = False) -> DataFrame:
    """Classified rows without their cell arrays, written once to the work folder.

    Everything the row rules and measures need is derived from the cells here (and, with
    ``rejected_texts``, the unreadable percentage texts of columns C to G), so the wide cells
    are read and parsed a single time however many branches use the result.
    """
    df = classify_rows(rows, lookups)
    cols = list(NARROW_COLUMNS)
    if rejected_texts:
        df = df.withColumn("bad_texts", C.unreadable_percent_texts(F.col("cells")))
        cols.append("bad_texts")
    return materialize(df.select(*cols), "classified_rows")


def event_context(classified: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The rows that change the context of their workbook, each with a struct ``_ctx``: the latest crop
    header, section start, table header, header or date event, and accepted date row at or above it, and
    whether the row itself is ``armed``.

    The date step depends on which date rows the first step accepts, so the first step's output is
    written once to the work folder instead of being recomputed inside the second step's block summaries.
    """
    cls = F.col("row_class")
    is_hdr, is_th = cls == "crop_header", cls == "table_header"
    event = F.when(is_th | (cls == "date_row"), F.struct("row_idx", is_th.alias("is_h")))
    df = carry_forward(
        classified.where(cls.isin(*EVENT_CLASSES)),
        ["path"],
        "row_idx",
        [
            Carry("_hdr", F.when(is_hdr, F.struct("row_idx", "crop", F.col("season").alias("season")))),
            Carry("_sec", F.when(is_hdr | (cls == "activity"), F.struct("row_idx", F.col("marker_activity").alias("activity")))),
            Carry("_th", F.when(is_th, F.struct("row_idx", F.col("header_five").alias("five")))),
            Carry("_ev", event, kind="last_before"),
        ],
        block_rows,
    )
    in_section = F.col("_hdr").isNotNull() & F.col("_sec.activity").isNotNull()
    df = df.withColumn("_armed", _armed("_ev", "_sec")).withColumn("_ev", F.coalesce(event, "_ev"))
    df = materialize(df.withColumn("_accepted", in_section & (cls == "date_row") & F.col("_armed")), "event_context")
    accepted = F.when(F.col("_accepted"), F.struct("row_idx", F.col("right_date").alias("d")))
    df = carry_forward(df, ["path"], "row_idx", [Carry("_acc", accepted)], block_rows)
    parts = {"hdr": "_hdr", "sec": "_sec", "th": "_th", "ev": "_ev", "acc": "_acc", "armed": "_armed"}
    return df.select(*classified.columns, F.struct(*[F.col(c).alias(name) for name, c in parts.items()]).alias("_ctx"))


def _armed(event: str, section: str) -> Column:
    """Whether the latest header or date event above is a table header of the section."""
    return F.coalesce((F.col(f"{event}.row_idx") > F.col(f"{section}.row_idx")) & F.col(f"{event}.is_h"), F.lit(False))


def with_context(
    classified: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    carries: Sequence[Carry] = (),
) -> DataFrame:
    """Carry each row's context down its workbook.

    Adds ``crop``/``crop_season`` (latest known crop header), ``in_crop``, ``activity`` and
    ``section_id`` (latest marker after that header; every known header or marker starts a
    section), ``in_section``, ``five_year`` (latest table header of the section), ``armed``
    (the latest table-header or date-row event above the row, in its section, is a table
    header), ``accepted`` (an armed date row), ``skipped`` (an armed year-label row) and
    ``report_date`` (right-most date of the latest accepted date row of the section).

    The context is settled among the few rows that change it (``event_context``); all other rows only
    take over that of the latest such row above them, in one pass.

    Further ``carries`` become columns of their own.
    """
    cls = F.col("row_class")
    is_event = cls.isin(*EVENT_CLASSES)
    events = materialize(event_context(classified, block_rows), "events")
    rows = events.unionByName(classified.where(~is_event), allowMissingColumns=True)
    # Markers above the first known crop header start no section.
    starts = cls.isin("crop_header", "activity") & F.col("_ctx.hdr").isNotNull()
    df = carry_forward(
        rows,
        ["path"],
        "row_idx",
        [Carry("_at", F.col("_ctx")), Carry("_sec_n", F.when(starts, F.lit(1)), kind="sum"), *carries],
        block_rows,
    )
    sec_row = F.col("_at.sec.row_idx")
    in_crop = F.col("_at.hdr").isNotNull()
    in_section = in_crop & F.col("_at.sec.activity").isNotNull()
    armed = F.when(is_event, F.col("_ctx.armed")).otherwise(_armed("_at.ev", "_at.sec"))
    return df.withColumns(
        {
            "in_crop": in_crop,
            "in_section": in_section,
            "crop": F.col("_at.hdr.crop"),
            "crop_season": F.col("_at.hdr.season"),
            "activity": F.when(in_section, F.col("_at.sec.activity")),
            "five_year": F.coalesce(F.when(F.col("_at.th.row_idx") > sec_row, F.col("_at.th.five")), F.lit(False)),
            "armed": armed,
            "accepted": in_section & (cls == "date_row") & armed,
            "skipped": in_section & (cls == "year_labels") & armed,
            "section_id": F.col("_sec_n").cast("int"),
            "report_date": F.when(F.col("_at.acc.row_idx") > sec_row, F.col("_at.acc.d")),
        }
    ).drop("_at", "_ctx", "_sec_n")


def bound_rows(ctx: DataFrame) -> DataFrame:
    """Rows of a section below an accepted date row, other than markers, table headers,
    block headers, armed year-label rows and accepted date rows."""
    cls = F.col("row_class")
    return ctx.filter(
        F.col("in_section")
        & ~cls.isin("activity", "table_header", "crop_header", "unknown_header")
        & ~F.col("skipped")
        & ~F.col("accepted")
        & F.col("report_date").isNotNull()
    )


def kept_rows(ctx: DataFrame) -> DataFrame:
    """Bound rows whose column B is a total label or a known state, in sheets at least five
    columns wide (narrower sheets have no report-week column)."""
    return (
        bound_rows(ctx)
        .filter(F.col("b_text").isNotNull())
        .filter(F.col("is_total_label") | F.col("state_code").isNotNull())
        .filter(F.col("width") >= 5)
        .withColumn("is_total", F.col("is_total_label"))
    )


def with_measures(df: DataFrame) -> DataFrame:
    """Columns C to E (and F under the five-year layout, when the sheet is wide enough) as
    fractions; values are neither clamped nor rescaled."""
    for name in MEASURE_COLUMN:
        val = F.col(f"raw_{name}")
        if name == "five_year_avg_pct":
            val = F.when(F.col("five_year") & (F.col("width") >= 6), val)
        df = df.withColumn(name, val)
    return df


def assemble_records(kept: DataFrame, lookups: Lookups, *more: str) -> DataFrame:
    """The 14 record columns plus ``path`` and ``row_idx`` lineage, and ``more`` columns of ``kept``."""
    df = with_state_name(kept, "state_code", lookups, out="_state_name")
    total = F.col("is_total")
    return df.select(
        "report_date",
        F.date_sub("report_date", 6).alias("week_start"),
        F.col("report_date").alias("week_end"),
        "crop",
        "crop_season",
        "activity",
        F.when(total, F.lit("Total")).otherwise(F.col("_state_name")).alias("state"),
        F.when(total, F.lit("")).otherwise(F.col("state_code")).alias("state_code"),
        "is_total",
        *MEASURES,
        F.substring_index(F.substring_index("path", ORIGIN, 1), "/", -1).alias("source_file"),
        "path",
        "row_idx",
        *more,
    )


def parse_reports(
    rows: DataFrame,
    lookups: Lookups,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Decoded rows -> one record per state or total row with crop, activity and date context.

    Nothing crosses workbooks; repeated keys are all kept (de-duplication comes later).
    """
    return parse_classified(classified_table(rows, lookups), lookups, block_rows)


def parse_classified(classified: DataFrame, lookups: Lookups, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``parse_reports`` from classified rows; several steps read them, so they should be stored."""
    return assemble_records(with_measures(kept_rows(with_context(classified, block_rows))), lookups)


def parse_with_misplaced(rows: DataFrame, lookups: Lookups, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``parse_reports`` with a column ``misplaced``: the nearest block header above the record names an
    unknown crop, so the record was credited to the crop of an earlier block."""
    cls = F.col("row_class")
    unknown = F.when(cls.isin("crop_header", "unknown_header"), cls == "unknown_header")
    ctx = with_context(classified_table(rows, lookups), block_rows, carries=[Carry("misplaced", unknown)])
    return assemble_records(with_measures(kept_rows(ctx)), lookups, "misplaced")


# --- single-purpose views over the same steps --------------------------------------------


def row_labels(rows: DataFrame) -> DataFrame:
    return with_row_labels(rows).select("path", "row_idx", "first_text", "b_text")


def split_block_header(rows: DataFrame) -> DataFrame:
    return (
        with_block_header(with_row_labels(rows))
        .filter(F.col("crop_label").isNotNull())
        .select("path", "row_idx", "crop_label", "season")
    )


def cell_dates(rows: DataFrame) -> DataFrame:
    dates = C.data_dates(F.col("cells"))
    return (
        rows.withColumn("_dates", F.transform(dates, lambda c: c["d"]))
        .filter(F.size("_dates") > 0)
        .select(
            "path",
            "row_idx",
            F.element_at("_dates", -1).alias("right_date"),
            F.array_max("_dates").alias("latest_date"),
            F.size("_dates").alias("n_dates"),
        )
    )


def reporting_week(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("report_date", C.right_date(F.col("cells")))
        .filter(F.col("report_date").isNotNull())
        .select(
            "path",
            "row_idx",
            "report_date",
            F.date_sub("report_date", 6).alias("week_start"),
            F.col("report_date").alias("week_end"),
        )
    )


def clean_percent(rows: DataFrame) -> DataFrame:
    """One row per sheet row and column C to F (up to the row's width) with its fraction."""
    return rows.select(
        "path", "row_idx", F.posexplode(F.slice("cells", 3, 4)).alias("_pos", "_cell")
    ).select(
        "path",
        "row_idx",
        (F.col("_pos") + 3).cast("int").alias("col"),
        C.cell_percent(F.col("_cell")).alias("pct"),
    )


def distinct_b_text(rows: DataFrame) -> DataFrame:
    return row_labels(rows).select(F.col("b_text").alias("label")).filter("label is not null").distinct()


def fold_text(rows: DataFrame) -> DataFrame:
    """Match keys of each distinct column B label: collapsed, folded and both."""
    labels = distinct_b_text(rows)
    return labels.select(
        "label",
        collapse_ws(F.col("label")).alias("collapsed"),
        fold_key("label").alias("folded"),
        fold_key(collapse_ws(F.col("label"))).alias("crop_key"),
    )


def translate_crop(rows: DataFrame, lookups: Lookups) -> DataFrame:
    labels = split_block_header(rows).select("crop_label").distinct()
    return with_crop(labels, "crop_label", lookups, out="crop").select("crop_label", "crop")


def translate_activity(rows: DataFrame) -> DataFrame:
    return distinct_b_text(rows).select("label", activity_of(F.col("label")).alias("activity"))


def resolve_state(rows: DataFrame, lookups: Lookups) -> DataFrame:
    df = with_state_code(distinct_b_text(rows), "label", lookups, out="state_code")
    return with_state_name(df, "state_code", lookups, out="name").select(
        "label", "state_code", F.when(F.col("state_code").isNotNull(), F.col("name")).alias("name")
    )


def label_variants_report(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """How each column B spelling resolves and how often it occurs."""
    counts = (
        row_labels(rows)
        .filter(F.col("b_text").isNotNull())
        .groupBy(F.col("b_text").alias("label"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("path").alias("n_paths"))
    )
    df = with_state_code(counts, "label", lookups, out="state_code")
    return df.select(
        "label",
        "state_code",
        F.col("label").rlike(C.TOTAL_RE).alias("is_total_label"),
        "n_rows",
        "n_paths",
    )


def workbook_layout_profile(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Per workbook: size and block structure (header, marker, table header, date-row counts)."""
    cls = classify_rows(rows, lookups)

    def n(kind: str):
        return F.count_if(F.col("row_class") == kind).alias(f"n_{kind}")

    return cls.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("width").alias("width"),
        F.min("row_idx").alias("min_row"),
        F.max("row_idx").alias("max_row"),
        F.count_if(F.col("row_class") == "crop_header").alias("n_crop_headers"),
        F.count_if(F.col("row_class") == "unknown_header").alias("n_unknown_headers"),
        F.count_if(F.col("row_class") == "activity").alias("n_markers"),
        F.count_if(F.col("row_class") == "table_header").alias("n_table_headers"),
        F.count_if(F.col("row_class") == "date_row").alias("n_date_rows"),
    )


def rejected_values(
    rows: DataFrame,
    lookups: Lookups,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """What the parse could not use, with counts: unknown crop headers, unknown row labels in
    data context (notes excepted) and unreadable percentage texts."""
    classified = classified_table(rows, lookups, rejected_texts=True)
    crops = classified.filter(F.col("row_class") == "unknown_header").select(
        F.lit("crop").alias("kind"), F.col("crop_label").alias("value")
    )
    ctx = with_context(classified, block_rows)
    bound = bound_rows(ctx)
    labels = bound.filter(
        F.col("b_text").isNotNull()
        & ~F.col("is_total_label")
        & F.col("state_code").isNull()
        & ~F.lower(F.col("b_text")).isin("fonte:", "nota:", "obs:")
    ).select(F.lit("label").alias("kind"), F.col("b_text").alias("value"))
    pcts = kept_rows(ctx).select(F.lit("percent").alias("kind"), F.explode("bad_texts").alias("value"))
    return crops.unionByName(labels).unionByName(pcts).groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def context(rows: DataFrame, lookups: Lookups, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every row with its classification and carried context."""
    return with_context(classified_table(rows, lookups), block_rows)


def context_views(ctx: DataFrame) -> dict[str, DataFrame]:
    """The per-row outputs of each context step, keyed by step name."""
    return {
        "fill_crop": ctx.filter("in_crop").select("path", "row_idx", "crop", "crop_season"),
        "fill_activity": ctx.filter("in_section").select("path", "row_idx", "activity", "section_id"),
        "fill_layout": ctx.filter("in_section").select("path", "row_idx", "five_year"),
        "bind_dates": bound_rows(ctx).select("path", "row_idx", "report_date"),
    }


def keep_data_rows(ctx: DataFrame) -> DataFrame:
    return kept_rows(ctx).select(
        "path", "row_idx", "is_total", F.when(~F.col("is_total"), F.col("state_code")).alias("state_code")
    )


def map_measures(ctx: DataFrame) -> DataFrame:
    return with_measures(kept_rows(ctx)).select("path", "row_idx", *MEASURES)



def label_drift_report(ctx: DataFrame) -> DataFrame:
    """Per column B spelling met in data context (below an accepted date row): how it
    resolves, the first and last report date it appears under, and how often and in how
    many workbooks, to see when bulletins changed their labels."""
    bound = bound_rows(ctx).filter(F.col("b_text").isNotNull())
    return bound.groupBy(F.col("b_text").alias("label")).agg(
        F.first("state_code", ignorenulls=True).alias("state_code"),
        F.bool_or("is_total_label").alias("is_total_label"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("path").alias("n_paths"),
    )
