"""Jobs over the parsed record history (``progress_history``).

Each job reads the tables under ``tables_dir`` and returns a DataFrame.  Most work on the
published dataset: the history de-duplicated so that each report key keeps its first record
in input order.  Where a result can be stated in SQL, the ``*_SQL`` constant beside the job
states it over the same tables (DuckDB dialect); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropspark.operators import dataset as ds
from cropspark.operators import series as sr
from cropspark.operators.blocks import RECORD_COLUMNS
from cropspark.operators.vocab import Lookups
from cropspark.session import new_work_dir
from cropspark.sources.sinks import RECORD_SCHEMA, read_csv, write_csv
from cropspark.sources.tables import read_table, read_vocab, table_path

# The published dataset in SQL: first record per report key in input order.
PUBLISHED_SQL = """
WITH published AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY report_date, crop, crop_season, activity, state
      ORDER BY string_split(source_path, '/'), row_idx) AS _rn
    FROM progress_history)
  WHERE _rn = 1)
"""


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "progress_history")


def published(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.dedup_first(history(spark, tables_dir))


def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published(spark, tables_dir)


DEDUP_FIRST_SQL = PUBLISHED_SQL + "SELECT * FROM published"


def sort_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.sort_dataset(published(spark, tables_dir))


SORT_DATASET_SQL = (
    PUBLISHED_SQL
    + "SELECT * FROM published ORDER BY report_date, crop, activity, state, string_split(source_path, '/'), row_idx"
)


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.duplicate_count(history(spark, tables_dir))


DUPLICATE_COUNT_SQL = """
WITH k AS (SELECT count(*) AS n FROM progress_history
           GROUP BY report_date, crop, crop_season, activity, state)
SELECT CAST(sum(n) AS BIGINT) AS rows_before, count(*) AS rows_after,
       CAST(sum(n) - count(*) AS BIGINT) AS dropped, count(*) FILTER (WHERE n >= 2) AS n_keys_repeated
FROM k
"""


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.dataset_summary(published(spark, tables_dir))


DATASET_SUMMARY_SQL = (
    PUBLISHED_SQL
    + """
SELECT count(*) AS n_records, min(report_date) AS first_date, max(report_date) AS last_date,
       list_sort(list(DISTINCT crop)) AS crops, list_sort(list(DISTINCT activity)) AS activities,
       count(DISTINCT state) AS n_states, count(DISTINCT source_file) AS n_files
FROM published
"""
)


def crop_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.crop_activity_summary(published(spark, tables_dir))


CROP_ACTIVITY_SUMMARY_SQL = (
    PUBLISHED_SQL
    + """
SELECT crop, activity, count(*) AS records, min(report_date) AS min_date, max(report_date) AS max_date
FROM published GROUP BY crop, activity
"""
)


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.validate_records(published(spark, tables_dir))


VALIDATE_RECORDS_SQL = (
    PUBLISHED_SQL
    + """
, c AS (
SELECT count(*) AS n_rows, 14 AS n_columns,
  count(*) FILTER (WHERE crop IS NULL OR crop NOT IN ('cotton','rice','dry_beans_1','dry_beans_2',
      'dry_beans_3','corn_1','corn_2','soybeans','wheat')) AS bad_crop,
  count(*) FILTER (WHERE activity IS NULL OR activity NOT IN ('planting','harvest')) AS bad_activity,
  count(*) FILTER (WHERE progress_pct < 0 OR progress_pct > 1) AS bad_progress,
  count(*) FILTER (WHERE prev_week_pct < 0 OR prev_week_pct > 1) AS bad_prev_week,
  count(*) FILTER (WHERE prev_year_pct < 0 OR prev_year_pct > 1) AS bad_prev_year,
  count(*) FILTER (WHERE NOT is_total AND NOT coalesce(regexp_full_match(state_code, '[A-Z]{2}'), false))
    AS bad_state_code
FROM published)
SELECT *, n_rows > 0 AND bad_crop = 0 AND bad_activity = 0 AND bad_progress = 0 AND bad_prev_week = 0
  AND bad_prev_year = 0 AND bad_state_code = 0 AS passed FROM c
"""
)


def range_violation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.range_violation_rows(published(spark, tables_dir))


RANGE_VIOLATION_ROWS_SQL = (
    PUBLISHED_SQL
    + """
, m AS (
  SELECT report_date, crop, crop_season, activity, state, 'progress_pct' AS measure, progress_pct AS value, source_file FROM published
  UNION ALL SELECT report_date, crop, crop_season, activity, state, 'prev_week_pct', prev_week_pct, source_file FROM published
  UNION ALL SELECT report_date, crop, crop_season, activity, state, 'prev_year_pct', prev_year_pct, source_file FROM published
  UNION ALL SELECT report_date, crop, crop_season, activity, state, 'five_year_avg_pct', five_year_avg_pct, source_file FROM published)
SELECT * FROM m WHERE value < 0 OR value > 1
"""
)


def state_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    crops, states = read_vocab(spark, tables_dir)
    return ds.state_code_check(history(spark, tables_dir), Lookups(crops, states))


STATE_CODE_CHECK_SQL = """
WITH canon AS (SELECT state_code, min(label) AS name FROM state_names WHERE is_canonical GROUP BY state_code)
SELECT h.state, h.state_code, h.is_total, count(*) AS n_rows
FROM progress_history h LEFT JOIN canon c ON c.state_code = h.state_code
WHERE CASE WHEN h.is_total THEN h.state <> 'Total' OR h.state_code <> ''
           ELSE coalesce(h.state <> c.name, true) END
GROUP BY h.state, h.state_code, h.is_total
"""


def republished_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.republished_keys(history(spark, tables_dir))


REPUBLISHED_KEYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM progress_history)
SELECT report_date, crop, crop_season, activity, state,
       count(DISTINCT source_path) AS n_files,
       first(source_path ORDER BY string_split(source_path, '/'), row_idx) AS kept_path,
       count(DISTINCT {'p': progress_pct, 'w': prev_week_pct, 'y': prev_year_pct, 'f': five_year_avg_pct}) > 1
         AS values_differ
FROM d GROUP BY report_date, crop, crop_season, activity, state
HAVING count(DISTINCT source_path) >= 2
"""


def republished_file_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.republished_file_groups(history(spark, tables_dir))


def weekly_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.weekly_gain(published(spark, tables_dir))


_PRIOR_SQL = (
    PUBLISHED_SQL
    + """
, g AS (
  SELECT p.*, q.progress_pct AS prior_progress, p.progress_pct - q.progress_pct AS gain
  FROM published p LEFT JOIN published q
    ON q.crop = p.crop AND q.crop_season = p.crop_season AND q.activity = p.activity
   AND q.state = p.state AND q.report_date = p.report_date - 7)
"""
)

WEEKLY_GAIN_SQL = (
    _PRIOR_SQL
    + "SELECT report_date, crop, crop_season, activity, state, progress_pct, prior_progress, gain FROM g"
)


def prev_week_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.prev_week_consistency(published(spark, tables_dir))


PREV_WEEK_CONSISTENCY_SQL = (
    _PRIOR_SQL
    + """
SELECT report_date, crop, crop_season, activity, state, prev_week_pct, prior_progress,
       prev_week_pct - prior_progress AS diff
FROM g WHERE abs(prev_week_pct - prior_progress) > 0.0005
"""
)


def moving_average_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.moving_average_gain(published(spark, tables_dir))


MOVING_AVERAGE_GAIN_SQL = (
    _PRIOR_SQL
    + """
SELECT report_date, crop, crop_season, activity, state,
  avg(gain) OVER w AS avg_gain, CAST(count(gain) OVER w AS INTEGER) AS n_used
FROM g WINDOW w AS (PARTITION BY crop, crop_season, activity, state ORDER BY report_date
                    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
)


def pace_vs_five_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.pace_vs_five_year(published(spark, tables_dir))


PACE_VS_FIVE_YEAR_SQL = (
    PUBLISHED_SQL
    + """
SELECT crop, activity, report_date, count(*) AS n_states,
  count(*) FILTER (WHERE progress_pct < five_year_avg_pct) AS n_behind,
  avg(progress_pct - five_year_avg_pct) AS mean_gap,
  first(state ORDER BY progress_pct - five_year_avg_pct, state) AS worst_state
FROM published
WHERE NOT is_total AND progress_pct IS NOT NULL AND five_year_avg_pct IS NOT NULL
GROUP BY crop, activity, report_date
"""
)


def pace_vs_prior_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.pace_vs_prior_year(published(spark, tables_dir))


PACE_VS_PRIOR_YEAR_SQL = (
    PUBLISHED_SQL
    + """
SELECT crop, activity, report_date, count(*) AS n_states,
  count(*) FILTER (WHERE progress_pct < prev_year_pct) AS n_behind,
  avg(progress_pct - prev_year_pct) AS mean_gap
FROM published
WHERE NOT is_total AND progress_pct IS NOT NULL AND prev_year_pct IS NOT NULL
GROUP BY crop, activity, report_date
"""
)


def milestone_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.milestone_weeks(published(spark, tables_dir))


MILESTONE_WEEKS_SQL = (
    PUBLISHED_SQL
    + """
, p AS (SELECT *, CASE WHEN progress_pct BETWEEN 0 AND 1 THEN progress_pct END AS v FROM published)
SELECT crop, crop_season, activity, state,
  min(report_date) FILTER (WHERE v >= 0.5) AS half_date,
  min(report_date) FILTER (WHERE v >= 0.9) AS p90_date,
  min(report_date) FILTER (WHERE v >= 1.0) AS done_date,
  max(v) AS max_progress
FROM p GROUP BY crop, crop_season, activity, state
"""
)


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.series_gaps(published(spark, tables_dir))


SERIES_GAPS_SQL = (
    PUBLISHED_SQL
    + """
, b AS (SELECT crop, crop_season, activity, state, min(report_date) AS first_date,
          max(report_date) AS last_date, count(*) AS n_records
        FROM published GROUP BY crop, crop_season, activity, state),
g AS (SELECT p.crop, p.crop_season, p.activity, p.state, count(*) AS on_grid
      FROM published p JOIN b USING (crop, crop_season, activity, state)
      WHERE p.report_date > b.first_date AND (p.report_date - b.first_date) % 7 = 0
      GROUP BY p.crop, p.crop_season, p.activity, p.state)
SELECT b.*, CAST((b.last_date - b.first_date) // 7 - coalesce(g.on_grid, 0) AS BIGINT) AS n_missing
FROM b LEFT JOIN g USING (crop, crop_season, activity, state)
"""
)


def impute_missing_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.impute_missing_progress(published(spark, tables_dir))


IMPUTE_MISSING_PROGRESS_SQL = (
    PUBLISHED_SQL
    + """
, n AS (
  SELECT *,
    max(CASE WHEN progress_pct IS NOT NULL THEN report_date END) OVER (
      PARTITION BY crop, crop_season, activity, state ORDER BY report_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t0,
    min(CASE WHEN progress_pct IS NOT NULL THEN report_date END) OVER (
      PARTITION BY crop, crop_season, activity, state ORDER BY report_date
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS t1
  FROM published)
SELECT n.report_date, n.crop, n.crop_season, n.activity, n.state,
  a.progress_pct + (b.progress_pct - a.progress_pct) * (n.report_date - n.t0) / (n.t1 - n.t0) AS imputed
FROM n
LEFT JOIN published a ON a.crop = n.crop AND a.crop_season = n.crop_season AND a.activity = n.activity
  AND a.state = n.state AND a.report_date = n.t0
LEFT JOIN published b ON b.crop = n.crop AND b.crop_season = n.crop_season AND b.activity = n.activity
  AND b.state = n.state AND b.report_date = n.t1
WHERE n.progress_pct IS NULL
"""
)


def progress_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.progress_anomalies(published(spark, tables_dir))


PROGRESS_ANOMALIES_SQL = (
    _PRIOR_SQL
    + """
SELECT report_date, crop, crop_season, activity, state, 'out_of_range' AS kind, progress_pct
  FROM g WHERE progress_pct < 0 OR progress_pct > 1
UNION ALL SELECT report_date, crop, crop_season, activity, state, 'decrease', progress_pct FROM g WHERE gain < -0.001
UNION ALL SELECT report_date, crop, crop_season, activity, state, 'jump', progress_pct FROM g WHERE gain > 0.5
"""
)


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.season_summary(published(spark, tables_dir))


SEASON_SUMMARY_SQL = (
    PUBLISHED_SQL
    + """
SELECT crop, crop_season, activity, min(report_date) AS first_date, max(report_date) AS last_date,
  count(*) AS n_weeks, first(progress_pct ORDER BY report_date DESC) AS final_progress
FROM published WHERE is_total GROUP BY crop, crop_season, activity
"""
)


def state_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.state_coverage(published(spark, tables_dir))


STATE_COVERAGE_SQL = (
    PUBLISHED_SQL
    + """
SELECT crop, crop_season, activity, count(DISTINCT state) FILTER (WHERE NOT is_total) AS n_states,
  count(DISTINCT report_date) AS n_weeks, bool_or(is_total) AS has_total,
  min(report_date) AS first_date, max(report_date) AS last_date
FROM published GROUP BY crop, crop_season, activity
"""
)


def progress_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.progress_rollup(published(spark, tables_dir))


PROGRESS_ROLLUP_SQL = (
    PUBLISHED_SQL
    + """
SELECT crop, activity, CAST(year(report_date) AS INTEGER) AS year,
  CASE grouping(crop, activity, year(report_date)) WHEN 0 THEN 'crop,activity,year'
    WHEN 1 THEN 'crop,activity' WHEN 3 THEN 'crop' ELSE 'all' END AS level,
  count(*) AS n_records, count(DISTINCT state) AS n_states
FROM published GROUP BY ROLLUP (crop, activity, year(report_date))
"""
)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.latest_snapshot(published(spark, tables_dir))


LATEST_SNAPSHOT_SQL = (
    PUBLISHED_SQL
    + """
SELECT crop, activity, state, report_date, crop_season, progress_pct, five_year_avg_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY crop, activity, state
                               ORDER BY report_date DESC, crop_season DESC) AS rn FROM published)
WHERE rn = 1
"""
)


def state_progress_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.state_progress_rank(published(spark, tables_dir))


STATE_PROGRESS_RANK_SQL = (
    PUBLISHED_SQL
    + """
SELECT report_date, crop, crop_season, activity, state, progress_pct,
  CAST(rank() OVER (PARTITION BY crop, crop_season, activity, report_date ORDER BY progress_pct DESC) AS INTEGER) AS rank,
  CAST(count(*) OVER (PARTITION BY crop, crop_season, activity, report_date) AS INTEGER) AS n_ranked
FROM published WHERE NOT is_total AND progress_pct IS NOT NULL
"""
)


def top_lagging_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.top_lagging_states(published(spark, tables_dir))


TOP_LAGGING_STATES_SQL = (
    PUBLISHED_SQL
    + """
SELECT crop, activity, report_date, pos, state, crop_season, lag FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY crop, activity, report_date
                                    ORDER BY lag DESC, state, crop_season) AS INTEGER) AS pos
  FROM (SELECT *, five_year_avg_pct - progress_pct AS lag FROM published WHERE NOT is_total)
  WHERE lag > 0)
WHERE pos <= 3
"""
)


def pivot_progress_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.pivot_progress_by_state(published(spark, tables_dir))


PIVOT_PROGRESS_BY_STATE_SQL = (
    PUBLISHED_SQL
    + "SELECT crop, crop_season, activity, report_date, "
    + ", ".join(
        f"max(CASE WHEN NOT is_total AND state_code = '{c}' THEN progress_pct END) AS \"{c.lower()}\""
        for c in [
            "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
            "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
        ]
    )
    + ", max(CASE WHEN is_total THEN progress_pct END) AS total"
    + " FROM published GROUP BY crop, crop_season, activity, report_date"
)


def approx_distinct_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.approx_distinct_files(history(spark, tables_dir))


def approx_progress_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.approx_progress_quantiles(published(spark, tables_dir))


def stratified_sample_by_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.stratified_sample_by_crop(published(spark, tables_dir))


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the published records as CSV to a new folder and read them back typed."""
    records = published(spark, tables_dir).select(*RECORD_COLUMNS)
    out = new_work_dir(spark, "csv_roundtrip")
    if not write_csv(records, out):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return read_csv(spark, out)


def reexport_dataset(spark: SparkSession, tables_dir: str, formats: str = "parquet,csv") -> DataFrame:
    """Re-export the published dataset (the history's 14 record columns) to a new folder in
    each requested format; returns the rows read back."""
    from cropspark.plans.jobs import reexport

    return reexport(spark, table_path(tables_dir, "progress_history"), new_work_dir(spark, "reexport"), formats)


def fit_progress_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.fit_progress_curves(published(spark, tables_dir))


def forecast_completion_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.forecast_completion_week(published(spark, tables_dir))


def yearly_progress_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.yearly_progress_comparison(published(spark, tables_dir))


YEARLY_PROGRESS_COMPARISON_SQL = (
    PUBLISHED_SQL
    + """,
seasons AS (
  SELECT *, CAST(left(crop_season, 4) AS INTEGER) AS year FROM published
  WHERE regexp_matches(crop_season, '^[0-9]{4}')),
met AS (
  SELECT r.crop, r.activity, r.state, r.crop_season, r.report_date, e.crop_season AS earlier_season,
    e.report_date AS earlier_date, r.progress_pct, e.progress_pct AS earlier_progress,
    abs(date_diff('day', CAST(r.report_date - to_years(r.year - e.year) AS DATE), e.report_date)) AS off
  FROM seasons r JOIN seasons e
    ON r.crop = e.crop AND r.activity = e.activity AND r.state = e.state AND e.year < r.year)
SELECT * EXCLUDE (off), progress_pct - earlier_progress AS diff FROM met WHERE off <= 3
QUALIFY row_number() OVER (
  PARTITION BY crop, activity, state, crop_season, report_date, earlier_season ORDER BY off, earlier_date) = 1
"""
)


def workbook_dates_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.workbook_dates_check(history(spark, tables_dir))


WORKBOOK_DATES_CHECK_SQL = """
WITH f AS (SELECT source_path, count(*) AS n_records, min(report_date) AS first_report_date,
                  max(report_date) AS last_report_date,
                  regexp_extract(regexp_extract(source_path, '[^/]*$'), '(\\d{4}-\\d{2}-\\d{2})', 1) AS found
           FROM progress_history GROUP BY source_path)
SELECT source_path, n_records, first_report_date, last_report_date,
       CASE WHEN found <> '' THEN try_strptime(found, '%Y-%m-%d')::DATE END AS name_date,
       datediff('day', CASE WHEN found <> '' THEN try_strptime(found, '%Y-%m-%d')::DATE END, last_report_date) AS days_off,
       CASE WHEN strpos(source_path, '/') > 0 AND regexp_full_match(split_part(source_path, '/', 1), '[0-9]{4}')
            THEN CAST(split_part(source_path, '/', 1) AS INTEGER) END AS folder_year,
       CASE WHEN strpos(source_path, '/') > 0 AND regexp_full_match(split_part(source_path, '/', 1), '[0-9]{4}')
            THEN CAST(split_part(source_path, '/', 1) AS INTEGER) - year(last_report_date) END AS folder_lag_years
FROM f
"""


def year_ago_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.year_ago_consistency(published(spark, tables_dir))


YEAR_AGO_CONSISTENCY_SQL = (
    PUBLISHED_SQL
    + """
, ago AS (SELECT crop, activity, state, report_date + 364 AS report_date,
                 first(progress_pct ORDER BY crop_season DESC) AS year_ago_progress
          FROM published GROUP BY crop, activity, state, report_date)
SELECT p.report_date, p.crop, p.crop_season, p.activity, p.state, p.prev_year_pct, a.year_ago_progress,
       p.prev_year_pct - a.year_ago_progress AS diff
FROM published p JOIN ago a USING (crop, activity, state, report_date)
WHERE p.prev_year_pct IS NOT NULL AND a.year_ago_progress IS NOT NULL
  AND abs(p.prev_year_pct - a.year_ago_progress) > 0.0005
"""
)


def stalled_fieldwork(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.stalled_fieldwork(published(spark, tables_dir))


STALLED_FIELDWORK_SQL = (
    PUBLISHED_SQL
    + """
, r AS (SELECT *, date_diff('day', DATE '1970-01-03', report_date) AS day FROM published
        WHERE NOT is_total AND progress_pct > 0 AND progress_pct < 1),
l AS (SELECT r.*, p.day IS NULL AS first FROM r LEFT JOIN r p ON p.crop = r.crop AND p.crop_season = r.crop_season
        AND p.activity = r.activity AND p.state = r.state AND p.day = r.day - 7 AND p.progress_pct >= r.progress_pct),
s AS (SELECT l.*, (SELECT max(f.day) FROM l f WHERE f.first AND f.crop = l.crop AND f.crop_season = l.crop_season
        AND f.activity = l.activity AND f.state = l.state AND f.day <= l.day AND (l.day - f.day) % 7 = 0) AS start FROM l)
SELECT crop, crop_season, activity, state, min(report_date) AS start_date, max(report_date) AS end_date,
  count(*) - 1 AS n_weeks, arg_max(progress_pct, day) AS progress_pct,
  list(progress_pct - five_year_avg_pct ORDER BY day DESC)[1] AS five_year_gap
FROM s GROUP BY crop, crop_season, activity, state, start HAVING count(*) > 1
"""
)


def season_timing_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.season_timing_trend(published(spark, tables_dir))


SEASON_TIMING_TREND_SQL = (
    PUBLISHED_SQL
    + """
, m AS (SELECT crop, activity, state, crop_season, min(report_date) AS half_date FROM published
        WHERE progress_pct BETWEEN 0.5 AND 1 AND regexp_matches(crop_season, '^[0-9]{4}')
        GROUP BY crop, activity, state, crop_season),
d AS (SELECT *, CAST(left(crop_season, 4) AS INTEGER) AS year,
        date_diff('day', make_date(CAST(left(crop_season, 4) AS INTEGER), 1, 1), half_date) AS day FROM m)
SELECT crop, activity, state, count(*) AS n_seasons, avg(day) AS mean_day,
  CASE WHEN min(year) < max(year) THEN regr_slope(day, year) END AS days_per_year
FROM d GROUP BY crop, activity, state
"""
)
