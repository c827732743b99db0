"""Curve fitting recovers known logistic curves; the forecast is accurate on held-out seasons.
All series are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

from cropspark.operators.series import fit_progress_curves, forecast_completion_week, season_timing_trend, stalled_fieldwork, yearly_progress_comparison

COLS = (
    "report_date date, crop string, crop_season string, activity string, state string, "
    "is_total boolean, progress_pct double"
)


def _logistic(mid: dt.date, speed: float, start: dt.date, weeks: int):
    out = []
    for k in range(weeks):
        day = start + dt.timedelta(days=7 * k)
        x = (day - mid).days / 7.0
        out.append((day, 1.0 / (1.0 + math.exp(-speed * x))))
    return out


def test_fit_recovers_midpoint_and_speed(spark):
    rows = []
    truth = {
        "GO": (dt.date(2024, 11, 2), 0.9),
        "MT": (dt.date(2024, 10, 19), 1.6),
    }
    for state, (mid, speed) in truth.items():
        for day, p in _logistic(mid, speed, dt.date(2024, 9, 7), 16):
            rows.append((day, "soybeans", "2024/25", "planting", state, False, p))
    # a series with too few usable points gets no estimate
    rows.append((dt.date(2024, 9, 7), "soybeans", "2024/25", "planting", "PR", False, 0.5))
    rows.append((dt.date(2024, 9, 14), "soybeans", "2024/25", "planting", "PR", False, 1.0))
    # a series without any usable point has a row too
    rows.append((dt.date(2024, 9, 7), "soybeans", "2024/25", "planting", "BA", False, 1.0))
    fits = {r.state: r for r in fit_progress_curves(spark.createDataFrame(rows, COLS)).collect()}
    for state, (mid, speed) in truth.items():
        r = fits[state]
        assert abs((r.midpoint_date - mid).days) <= 1
        assert abs(r.speed_per_week - speed) < 1e-6
        assert r.r2 > 0.999
    assert fits["PR"].midpoint_date is None
    assert (fits["BA"].n_points, fits["BA"].midpoint_date, fits["BA"].r2) == (0, None, None)


def test_forecast_is_accurate_and_learns_from_earlier_seasons_only(spark):
    rows = []
    for year in range(2018, 2025):
        mid = dt.date(year, 10, 20) + dt.timedelta(days=(year * 3) % 10)
        for day, p in _logistic(mid, 1.2, dt.date(year, 9, 1), 20):
            rows.append((day, "soybeans", f"{year}/{(year + 1) % 100:02d}", "planting", "MT", False, round(p, 3)))
    out = forecast_completion_week(spark.createDataFrame(rows, COLS), early_weeks=7).collect()
    evaluated = [r for r in out if r.error_days is not None]
    assert {r.crop_season[:4]: r.n_training_seasons for r in out} == {str(2018 + i): i for i in range(7)}
    assert len(evaluated) == 6
    assert max(abs(r.error_days) for r in evaluated) <= 7


def test_same_week_of_earlier_seasons(spark):
    day = dt.date
    rows = [
        (day(2024, 2, 29), "2023/24", 0.5),
        (day(2023, 2, 26), "2022/23", 0.2),  # two days before 28 February
        (day(2023, 3, 2), "2022/23", 0.3),  # two days after it: the earlier date wins
        (day(2022, 3, 3), "2021/22", 0.4),  # three days after it
        (day(2021, 3, 4), "2020/21", 0.9),  # four days after it
        (day(2020, 2, 28), "2019/20", None),
        (day(2019, 2, 28), "unknown", 0.1),
    ]
    rows = [(d, "soybeans", season, "harvest", "MT", False, p) for d, season, p in rows]
    out = yearly_progress_comparison(spark.createDataFrame(rows, COLS)).where("crop_season = '2023/24'").collect()
    assert {(r.earlier_season, r.earlier_date, r.earlier_progress, r["diff"] and round(r["diff"], 9)) for r in out} == {
        ("2022/23", day(2023, 2, 26), 0.2, 0.3),
        ("2021/22", day(2022, 3, 3), 0.4, 0.1),
        ("2019/20", day(2020, 2, 28), None, None),
    }


def test_stalls_end_at_a_missing_week_a_null_and_a_rise(spark):
    week = lambda k: dt.date(2024, 9, 7) + dt.timedelta(days=7 * k)
    made = {
        "rise": [0.1, 0.1, 0.05, 0.2, 0.2, 0.3],
        "null": [0.4, 0.4, None, 0.4, 0.4],
        "gap": {0: 0.5, 1: 0.5, 3: 0.5, 4: 0.4, 5: 0.4},
        "ends": [0.0, 0.0, 0.9, 1.0, 1.0, 56.0],
        "off grid": {0: 0.5, 1 / 7: 0.7, 1: 0.5, 8 / 7: 0.7},
    }
    rows = []
    for state, values in made.items():
        pairs = values.items() if isinstance(values, dict) else enumerate(values)
        rows += [(week(k), "soybeans", "2024/25", "planting", state, False, p, 0.3 if k == 5 else None) for k, p in pairs]
    rows += [(week(k), "soybeans", "2024/25", "planting", "Total", True, 0.5, None) for k in range(3)]
    found = stalled_fieldwork(spark.createDataFrame(rows, COLS + ", five_year_avg_pct double")).collect()
    assert {(r.state, r.start_date, r.end_date, r.n_weeks, r.progress_pct, r.five_year_gap and round(r.five_year_gap, 9)) for r in found} == {
        ("rise", week(0), week(2), 2, 0.05, None),
        ("rise", week(3), week(4), 1, 0.2, None),
        ("null", week(0), week(1), 1, 0.4, None),
        ("null", week(3), week(4), 1, 0.4, None),
        ("gap", week(0), week(1), 1, 0.5, None),
        ("gap", week(3), week(5), 2, 0.4, 0.1),
        ("off grid", week(0), week(1), 1, 0.5, None),
        ("off grid", week(1 / 7), week(8 / 7), 1, 0.7, None),
    }


def test_timing_trend_weighs_every_season_the_same(spark):
    halves = {
        "later": {"2020/21": "2020-10-01", "2021/22": "2021-10-03", "2023/24": "2023-10-07"},
        "one year": {"2022/23": "2022-12-31", "2022": "2023-01-02"},
        "unnamed": {"safra": "2022-01-01"},
    }
    rows = []
    for state, seasons in halves.items():
        for season, half in seasons.items():
            day = dt.date.fromisoformat(half)
            rows.append((day - dt.timedelta(days=7), "rice", season, "harvest", state, False, 0.49))
            # Later reports and values typed a hundred times too large do not matter.
            rows += [(day + dt.timedelta(days=7 * k), "rice", season, "harvest", state, False, 0.5) for k in range(1 + 9 * (season == "2020/21"))]
            rows.append((day - dt.timedelta(days=14), "rice", season, "harvest", state, False, 56.0))
    found = {r.state: (r.n_seasons, round(r.mean_day, 6), r.days_per_year and round(r.days_per_year, 6)) for r in season_timing_trend(spark.createDataFrame(rows, COLS)).collect()}
    days = [274, 275, 279]  # counted from 1 January; 2020 is a leap year
    slope = sum((x - 4 / 3) * y for x, y in zip((0, 1, 3), days)) / sum((x - 4 / 3) ** 2 for x in (0, 1, 3))
    assert found == {"later": (3, 276.0, round(slope, 6)), "one year": (2, 365.0, None)}
