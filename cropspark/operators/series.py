"""Analytics over the published, de-duplicated records.

A series is ``(crop, crop_season, activity, state)``; after de-duplication it has at most one
record per report date.  Week-over-week comparisons are windows over a series, which is one
season long and therefore small, so the records are read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropspark.operators.dataset import KEY, SERIES
from cropspark.operators.vocab import STATE_CODES
from cropspark.session import materialize


def with_prior_week(records: DataFrame) -> DataFrame:
    """Add ``prior_progress``: progress of the same series exactly 7 days earlier."""
    week_before = Window.partitionBy(*SERIES).orderBy(F.unix_date("report_date")).rangeBetween(-7, -7)
    return records.withColumn("prior_progress", F.first("progress_pct").over(week_before))


def weekly_gain(records: DataFrame) -> DataFrame:
    return with_prior_week(records).select(
        *KEY,
        "progress_pct",
        "prior_progress",
        (F.col("progress_pct") - F.col("prior_progress")).alias("gain"),
    )


def prev_week_consistency(records: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    df = with_prior_week(records).filter(
        F.col("prev_week_pct").isNotNull() & F.col("prior_progress").isNotNull()
    )
    diff = F.col("prev_week_pct") - F.col("prior_progress")
    return df.filter(F.abs(diff) > tolerance).select(*KEY, "prev_week_pct", "prior_progress", diff.alias("diff"))


def moving_average_gain(records: DataFrame) -> DataFrame:
    """Mean of the non-NULL gains of a record and the two records before it in its series."""
    gains = weekly_gain(records)
    w = Window.partitionBy(*SERIES).orderBy("report_date").rowsBetween(-2, Window.currentRow)
    return gains.select(
        *KEY,
        F.avg("gain").over(w).alias("avg_gain"),
        F.count("gain").over(w).cast("int").alias("n_used"),
    )


def pace_vs_five_year(records: DataFrame) -> DataFrame:
    df = records.filter(
        ~F.col("is_total") & F.col("progress_pct").isNotNull() & F.col("five_year_avg_pct").isNotNull()
    ).withColumn("_gap", F.col("progress_pct") - F.col("five_year_avg_pct"))
    return df.groupBy("crop", "activity", "report_date").agg(
        F.count(F.lit(1)).alias("n_states"),
        F.count_if(F.col("progress_pct") < F.col("five_year_avg_pct")).alias("n_behind"),
        F.avg("_gap").alias("mean_gap"),
        F.min_by("state", F.struct("_gap", "state")).alias("worst_state"),
    )


def pace_vs_prior_year(records: DataFrame) -> DataFrame:
    df = records.filter(
        ~F.col("is_total") & F.col("progress_pct").isNotNull() & F.col("prev_year_pct").isNotNull()
    )
    return df.groupBy("crop", "activity", "report_date").agg(
        F.count(F.lit(1)).alias("n_states"),
        F.count_if(F.col("progress_pct") < F.col("prev_year_pct")).alias("n_behind"),
        F.avg(F.col("progress_pct") - F.col("prev_year_pct")).alias("mean_gap"),
    )


def milestone_weeks(records: DataFrame) -> DataFrame:
    p = F.when(F.col("progress_pct").between(0, 1), F.col("progress_pct"))
    df = records.withColumn("_p", p)

    def first_at(level: float):
        return F.min(F.when(F.col("_p") >= level, F.col("report_date")))

    return df.groupBy(*SERIES).agg(
        first_at(0.5).alias("half_date"),
        first_at(0.9).alias("p90_date"),
        first_at(1.0).alias("done_date"),
        F.max("_p").alias("max_progress"),
    )


def series_gaps(records: DataFrame) -> DataFrame:
    """Weekly-grid dates between a series' first and last report that have no record."""
    # The weekly grid holds the dates on the weekday of the first report.
    series = records.groupBy(*SERIES).agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_records"),
        F.array(*[F.count_if(F.weekday("report_date") == day) for day in range(7)]).alias("_per_weekday"),
    )
    on_grid = F.get("_per_weekday", F.weekday("first_date"))
    grid_size = F.floor(F.datediff("last_date", "first_date") / 7) + 1
    return series.select(*SERIES, "first_date", "last_date", "n_records", (grid_size - on_grid).cast("long").alias("n_missing"))


def impute_missing_progress(records: DataFrame) -> DataFrame:
    """Linear interpolation in time between the nearest reported neighbours of a series."""
    w = Window.partitionBy(*SERIES).orderBy("report_date")
    known = F.when(F.col("progress_pct").isNotNull(), F.struct("report_date", "progress_pct"))
    df = records.select(
        *KEY,
        "progress_pct",
        F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_b"),
        F.first(known, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("_a"),
    ).filter(F.col("progress_pct").isNull())
    t = F.datediff("report_date", "_b.report_date")
    span = F.datediff("_a.report_date", "_b.report_date")
    p0, p1 = F.col("_b.progress_pct"), F.col("_a.progress_pct")
    return df.select(*KEY, (p0 + (p1 - p0) * t / span).alias("imputed"))


def progress_anomalies(records: DataFrame, drop: float = -0.001, jump: float = 0.5) -> DataFrame:
    g = weekly_gain(records)
    p = F.col("progress_pct")
    kinds = F.array(
        F.when(p.isNotNull() & ((p < 0) | (p > 1)), F.lit("out_of_range")),
        F.when(F.col("gain") < drop, F.lit("decrease")),
        F.when(F.col("gain") > jump, F.lit("jump")),
    )
    return (
        g.select(*KEY, "progress_pct", F.explode(F.array_compact(kinds)).alias("kind"))
        .select(*KEY, "kind", "progress_pct")
    )


def season_summary(records: DataFrame) -> DataFrame:
    return (
        records.filter("is_total")
        .groupBy("crop", "crop_season", "activity")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count(F.lit(1)).alias("n_weeks"),
            F.max_by("progress_pct", "report_date").alias("final_progress"),
        )
    )


def state_coverage(records: DataFrame) -> DataFrame:
    return records.groupBy("crop", "crop_season", "activity").agg(
        F.count_distinct(F.when(~F.col("is_total"), F.col("state"))).alias("n_states"),
        F.count_distinct("report_date").alias("n_weeks"),
        F.bool_or("is_total").alias("has_total"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )


def progress_rollup(records: DataFrame) -> DataFrame:
    """Counts for crop > activity > year, with subtotals and a grand total."""
    levels = F.create_map(
        F.lit(0), F.lit("crop,activity,year"),
        F.lit(1), F.lit("crop,activity"),
        F.lit(3), F.lit("crop"),
        F.lit(7), F.lit("all"),
    )
    return (
        records.withColumn("year", F.year("report_date"))
        .rollup("crop", "activity", "year")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("state").alias("n_states"),
            F.grouping_id().alias("_gid"),
        )
        .select("crop", "activity", "year", F.element_at(levels, F.col("_gid").cast("int")).alias("level"), "n_records", "n_states")
    )


def latest_snapshot(records: DataFrame) -> DataFrame:
    latest = F.max_by(
        F.struct("report_date", "crop_season", "progress_pct", "five_year_avg_pct"),
        F.struct("report_date", "crop_season"),
    )
    return (
        records.groupBy("crop", "activity", "state")
        .agg(latest.alias("_l"))
        .select("crop", "activity", "state", "_l.*")
    )


def state_progress_rank(records: DataFrame) -> DataFrame:
    df = records.filter(~F.col("is_total") & F.col("progress_pct").isNotNull())
    group = Window.partitionBy("crop", "crop_season", "activity", "report_date")
    return df.select(
        "report_date",
        "crop",
        "crop_season",
        "activity",
        "state",
        "progress_pct",
        F.rank().over(group.orderBy(F.col("progress_pct").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(group).cast("int").alias("n_ranked"),
    )


def top_lagging_states(records: DataFrame, top: int = 3) -> DataFrame:
    lag = F.col("five_year_avg_pct") - F.col("progress_pct")
    df = records.filter(~F.col("is_total")).withColumn("lag", lag).filter(F.col("lag") > 0)
    w = Window.partitionBy("crop", "activity", "report_date").orderBy(
        F.col("lag").desc(), F.col("state").asc(), F.col("crop_season").asc()
    )
    return (
        df.withColumn("pos", F.row_number().over(w).cast("int"))
        .filter(F.col("pos") <= top)
        .select("crop", "activity", "report_date", "pos", "state", "crop_season", "lag")
    )


def pivot_progress_by_state(records: DataFrame, codes: list[str] = STATE_CODES) -> DataFrame:
    """One row per crop, season, activity and week; one progress column per state code."""
    not_total = ~F.col("is_total")
    cols = [
        F.max(F.when(not_total & (F.col("state_code") == code), F.col("progress_pct"))).alias(code.lower())
        for code in codes
    ]
    total = F.max(F.when(F.col("is_total"), F.col("progress_pct"))).alias("total")
    return records.groupBy("crop", "crop_season", "activity", "report_date").agg(*cols, total)


def approx_distinct_files(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    return records.groupBy("crop", "activity").agg(
        F.approx_count_distinct("source_path", rsd).alias("files_est"),
        F.approx_count_distinct("state", rsd).alias("states_est"),
    )


def approx_progress_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    df = records.filter(F.col("progress_pct").between(0, 1))
    return df.groupBy("crop", "activity").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("progress_pct", 0.5, accuracy).alias("p50"),
        F.percentile_approx("progress_pct", 0.9, accuracy).alias("p90"),
    )


def stratified_sample_by_crop(
    records: DataFrame, fraction: float = 0.01, seed: int = 42, min_group: int = 500
) -> DataFrame:
    """Reproducible Bernoulli sample per crop.

    A record's draw is a hash of the seed and its report key, so the sample does not depend
    on partitioning or row order.  A crop with at least ``min_group`` records and no draw
    under ``fraction`` contributes its record with the smallest draw instead.
    """
    cols = ["report_date", "crop", "crop_season", "activity", "state", "progress_pct", "source_file"]
    u = F.xxhash64(F.lit(seed), *KEY).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    df = records.select(*cols).withColumn("_u", u)
    picked = df.filter(F.col("_u") < fraction)
    per_crop = df.groupBy("crop").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("_u") < fraction).alias("_hits"),
        F.min("_u").alias("_u"),
    )
    fallback = per_crop.filter((F.col("_n") >= min_group) & (F.col("_hits") == 0)).select("crop", "_u")
    extra = df.join(fallback, ["crop", "_u"], "left_semi")
    return picked.unionByName(extra).select(*cols)


# --- progress curves ----------------------------------------------------------------------

_EPOCH = "1970-01-01"


def _week_number(date_col: str = "report_date"):
    return F.datediff(F.col(date_col), F.lit(_EPOCH)) / 7.0


def _date_of_week(week):
    return F.date_add(F.lit(_EPOCH).cast("date"), F.round(week * 7).cast("int"))


def fit_progress_curves(records: DataFrame, min_points: int = 3) -> DataFrame:
    """Logistic progress curve ``p = 1 / (1 + exp(-speed * (week - midpoint)))`` per series.

    Fitted by least squares on ``logit(p)`` against the week number, over the series' weekly
    values strictly between 0 and 1 (state rows and totals alike).  Returns the midpoint date,
    the speed in logit units per week, the weeks from 10% to 90% and the fit's R².  Every series
    has a row; those with fewer than ``min_points`` usable values, or no positive slope, get NULL estimates.
    All sums are Spark aggregates per series.
    """
    p = F.col("progress_pct")
    # The regression aggregates skip rows without a logit; their series still get a result row.
    logits = records.select(
        *SERIES, _week_number().alias("_x"), F.when((p > 0) & (p < 1), F.log(p / (1 - p))).alias("_y")
    )
    fit = logits.groupBy(*SERIES).agg(
        F.count("_y").alias("n_points"),
        F.regr_slope("_y", "_x").alias("_slope"),
        F.regr_intercept("_y", "_x").alias("_icpt"),
        F.regr_r2("_y", "_x").alias("r2"),
    )
    ok = (F.col("n_points") >= min_points) & (F.col("_slope") > 0)
    midpoint = -F.col("_icpt") / F.col("_slope")
    return fit.select(
        *SERIES,
        "n_points",
        F.when(ok, _date_of_week(midpoint)).alias("midpoint_date"),
        F.when(ok, F.col("_slope")).alias("speed_per_week"),
        F.when(ok, 2 * F.log(F.lit(9.0)) / F.col("_slope")).alias("weeks_10_to_90"),
        F.when(ok, F.col("r2")).alias("r2"),
    )


def forecast_completion_week(
    records: DataFrame, early_weeks: int = 6, done_level: float = 0.99, min_points: int = 3
) -> DataFrame:
    """Predict each season's completion date from its first ``early_weeks`` reports.

    For every state series (totals excluded) a logistic curve is fitted to its early reports
    only; the predicted completion is that curve's midpoint plus the typical lag from the 50%
    date to the completion date (first report at or above ``done_level``) learned from the
    *earlier* completed seasons of the same crop, activity and state.  Completed seasons also
    carry their actual completion date and the error in days, so the forecast can be evaluated
    on held-out seasons.
    """
    p = F.col("progress_pct")
    states = records.filter(~F.col("is_total"))
    ordered = Window.partitionBy(*SERIES).orderBy("report_date")
    early = states.withColumn("_k", F.row_number().over(ordered)).filter(F.col("_k") <= early_weeks)
    early_fit = fit_progress_curves(early, min_points).select(
        *SERIES, F.col("midpoint_date").alias("_early_mid"), F.col("n_points").alias("early_points")
    )
    counted = states.withColumn("_p", F.when(p.between(0, 1), p))
    milestones = counted.groupBy(*SERIES).agg(
        F.min(F.when(F.col("_p") >= 0.5, F.col("report_date"))).alias("_half"),
        F.min(F.when(F.col("_p") >= done_level, F.col("report_date"))).alias("actual_done_date"),
    )
    lag = F.datediff("actual_done_date", "_half")
    past = Window.partitionBy("crop", "activity", "state").orderBy("crop_season").rowsBetween(Window.unboundedPreceding, -1)
    learned = milestones.withColumn("_lag", F.when(lag >= 0, lag)).select(
        "*", F.count("_lag").over(past).alias("n_training_seasons"), F.avg("_lag").over(past).alias("_mean_lag")
    )
    out = early_fit.join(learned, SERIES, "left")
    predicted = F.when(
        F.col("_early_mid").isNotNull() & F.col("_mean_lag").isNotNull(),
        F.date_add(F.col("_early_mid"), F.round(F.col("_mean_lag")).cast("int")),
    )
    return out.select(
        *SERIES,
        "early_points",
        "n_training_seasons",
        predicted.alias("predicted_done_date"),
        "actual_done_date",
        F.datediff(predicted, F.col("actual_done_date")).alias("error_days"),
    )


def yearly_progress_comparison(records: DataFrame, tolerance: int = 3) -> DataFrame:
    """Each record beside the same week of every earlier season of its crop, activity and state.

    The same week is the record within ``tolerance`` days of this one's date moved back by the
    years between the seasons; the nearest counts, then the earlier.  A season's year is its first
    four characters; seasons without one are left out.  Dates are also moved to one common year and
    joined on stretches of it, so that a task compares weeks that lie close, not whole histories.
    """
    stretch, reach = 16, tolerance + 2  # leap days can move either date by one day
    year = F.when(F.col("crop_season").rlike("^[0-9]{4}"), F.left("crop_season", F.lit(4)).cast("int"))
    dated = records.select(*KEY, "progress_pct", year.alias("_year")).where("_year IS NOT NULL")
    day = F.datediff(F.add_months("report_date", 12 * (2000 - F.col("_year"))), F.lit(_EPOCH))
    dated = materialize(dated.withColumn("_day", day), "seasons")  # both sides read it

    part = lambda days: F.floor((F.col("_day") + days) / stretch)
    now = dated.withColumn("_part", F.explode(F.array_distinct(F.array(part(-reach), part(reach)))))
    then = dated.select(
        "crop", "activity", "state", part(0).alias("_part"), F.col("_year").alias("_then"),
        F.col("crop_season").alias("earlier_season"), F.col("report_date").alias("earlier_date"), F.col("progress_pct").alias("earlier_progress"),
    )
    moved = F.add_months("report_date", 12 * (F.col("_then") - F.col("_year")))
    met = now.join(then, ["crop", "activity", "state", "_part"]).where("_then < _year")
    met = met.withColumn("_off", F.abs(F.datediff("earlier_date", moved))).where(F.col("_off") <= tolerance)
    nearest = met.groupBy(*KEY, "earlier_season").agg(
        F.first("progress_pct").alias("progress_pct"), F.min(F.struct("_off", "earlier_date", "earlier_progress")).alias("_at")
    )
    return nearest.select(
        "crop", "activity", "state", "crop_season", "report_date", "earlier_season", "_at.earlier_date",
        "progress_pct", "_at.earlier_progress", (F.col("progress_pct") - F.col("_at.earlier_progress")).alias("diff"),
    )


# --- consistency checks added for data maintenance ------------------------------------------

NAME_DATE_RE = r"(\d{4}-\d{2}-\d{2})"


def workbook_dates_check(history: DataFrame) -> DataFrame:
    """Per source workbook: its report dates against the date written in its file name.

    ``name_date`` is the first ``yyyy-mm-dd`` in the file name (NULL when there is none or it
    is not a valid date); ``days_off`` is the latest report date minus ``name_date``;
    ``folder_year`` is the first path segment when it is a four-digit year, and
    ``folder_lag_years`` how far it lies after the year of the latest report (a workbook filed
    in the following year's folder gives 1).
    """
    name = F.substring_index(F.col("source_path"), "/", -1)
    found = F.regexp_extract(name, NAME_DATE_RE, 1)
    per_file = history.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("report_date").alias("first_report_date"),
        F.max("report_date").alias("last_report_date"),
    )
    name_date = F.when(found != "", F.try_to_date(found, "yyyy-MM-dd"))
    first = F.split(F.col("source_path"), "/")[0]
    folder_year = F.when(
        (F.instr(F.col("source_path"), "/") > 0) & first.rlike("^[0-9]{4}$"), first.cast("int")
    )
    return per_file.withColumn("name_date", name_date).select(
        "source_path",
        "n_records",
        "first_report_date",
        "last_report_date",
        "name_date",
        F.datediff("last_report_date", "name_date").alias("days_off"),
        folder_year.alias("folder_year"),
        (folder_year - F.year("last_report_date")).alias("folder_lag_years"),
    )


def year_ago_consistency(records: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Records whose published prior-year figure disagrees with the progress the same crop,
    activity and state published 52 weeks earlier (any season; the latest season label when
    several were published that day)."""
    ago = (
        records.groupBy("crop", "activity", "state", "report_date")
        .agg(F.max_by("progress_pct", "crop_season").alias("year_ago_progress"))
        .withColumn("report_date", F.date_add("report_date", 364))
    )
    df = records.join(ago, ["crop", "activity", "state", "report_date"]).filter(
        F.col("prev_year_pct").isNotNull() & F.col("year_ago_progress").isNotNull()
    )
    diff = F.col("prev_year_pct") - F.col("year_ago_progress")
    return df.filter(F.abs(diff) > tolerance).select(
        "report_date", "crop", "crop_season", "activity", "state", "prev_year_pct", "year_ago_progress",
        diff.alias("diff"),
    )


def stalled_fieldwork(records: DataFrame) -> DataFrame:
    """Spells of at least two weekly reports in which a state's unfinished work did not advance.

    A report continues the spell of the one a week before if both lie strictly between 0 and 1 and it is no
    higher; any other report starts a spell of its own.  The number of spells started so far names the
    spell, and those of a single report are dropped.
    """
    open_progress = F.when((F.col("progress_pct") > 0) & (F.col("progress_pct") < 1), F.col("progress_pct"))
    reports = records.where("NOT is_total").select(*KEY, "five_year_avg_pct", open_progress.alias("progress_pct"))
    # Reports a multiple of seven days apart form a grid of their own.
    grid = Window.partitionBy(*SERIES, F.pmod(F.unix_date("report_date"), F.lit(7))).orderBy("report_date")
    before = F.lag(F.struct("report_date", "progress_pct")).over(grid)
    goes_on = (F.datediff("report_date", before.report_date) == 7) & (F.col("progress_pct") <= before.progress_pct)
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    spells = reports.withColumn("starts", starts).withColumn("spell", F.sum("starts").over(grid)).where("progress_pct IS NOT NULL")
    last = F.max_by(F.struct("progress_pct", "five_year_avg_pct"), "report_date")
    found = spells.groupBy(*SERIES, F.weekday("report_date"), "spell").agg(
        F.min("report_date").alias("start_date"), F.max("report_date").alias("end_date"), (F.count(F.lit(1)) - 1).alias("n_weeks"), last.alias("last")
    )
    gap = F.col("last.progress_pct") - F.col("last.five_year_avg_pct")
    return found.where("n_weeks > 0").select(*SERIES, "start_date", "end_date", "n_weeks", "last.progress_pct", gap.alias("five_year_gap"))


def season_timing_trend(records: DataFrame) -> DataFrame:
    """By how many days a year the date of half progress moves from season to season.

    A season counts once, however many reports it has.  Its day is counted from 1 January of the year that
    its name starts with; seasons without such a year are left out.
    """
    year = F.when(F.col("crop_season").rlike("^[0-9]{4}"), F.left("crop_season", F.lit(4)).cast("int"))
    seasons = milestone_weeks(records).withColumn("year", year).where("half_date IS NOT NULL AND year IS NOT NULL")
    seasons = seasons.withColumn("day", F.datediff("half_date", F.make_date("year", F.lit(1), F.lit(1))))
    return seasons.groupBy("crop", "activity", "state").agg(
        F.count(F.lit(1)).alias("n_seasons"),
        F.avg("day").alias("mean_day"),
        F.when(F.min("year") < F.max("year"), F.regr_slope("day", "year")).alias("days_per_year"),
    )
