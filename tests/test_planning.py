"""Forecasts of regular units and rests between promotions, on made-up sales."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from promolift.operators import planning
from promolift.plans import jobs, report_jobs
from tests.test_backouts_and_backtests import made_up_daily
from tests.test_incremental import DAILY_LOADED_SCHEMA

BEFORE_2018 = 52  # weeks are numbered from the start of 2017
LABELLED = "id string, category string, year int, week int, type_2 string, reg_units bigint"


def weekly(id, category, units, weeks, year=2018, label="R"):
    return [(id, category, year, w, label, units(w) if callable(units) else units) for w in weeks]


def forecast(spark, rows, *origins):
    clean = planning.clean_weeks(spark.createDataFrame(rows, LABELLED))
    made = planning.upcoming_regular_units(clean, list(origins) or [planning.last_week(clean)]).collect()
    return {(r.origin, r.id, r.weeks_ahead): r for r in made}


def test_forecast_follows_season_and_level(spark):
    busy = lambda w: 300 if 10 <= w <= 20 else 100
    rows = weekly("a", "X", busy, range(1, 53)) + weekly("b", "X", lambda w: 3 * busy(w), range(1, 53))
    rows += weekly("a", "X", busy, range(1, 9), 2019) + weekly("b", "X", lambda w: 3 * busy(w), range(1, 9), 2019)
    got = forecast(spark, rows)
    origin = BEFORE_2018 + 52 + 8
    assert len(got) == 2 * planning.HORIZON
    assert [got[origin, "a", i].week for i in range(1, 9)] == list(range(9, 17))
    assert got[origin, "a", 1].recent_units == 100 and got[origin, "b", 1].recent_units == 300
    assert 270 < got[origin, "a", 5].expected_units < 330 and 810 < got[origin, "b", 5].expected_units < 990


def test_forecast_uses_nothing_after_its_origin(spark):
    rows = weekly("a", "X", lambda w: 10 * w, range(1, 31))
    origin = BEFORE_2018 + 20
    early = forecast(spark, [r for r in rows if r[3] <= 20], origin)
    both = forecast(spark, rows, origin, origin + 10)
    assert len(early) == planning.HORIZON and len(both) == 2 * planning.HORIZON
    assert {k: v for k, v in both.items() if k[0] == origin} == early


def test_rows_that_tell_no_demand(spark):
    rows = weekly("a", None, 50, range(1, 41)) + weekly("a", "X", 999, range(30, 41), label="P") + weekly("a", "X", 999, [41], label="D")
    rows += weekly("lapsed", "X", 7, range(1, 15)) + weekly("sold nothing", "Y", 0, range(30, 41)) + weekly("returned", "Z", -5, range(30, 41))
    rows += weekly(None, "X", 9, range(1, 41)) + weekly("undated", "X", 9, [None]) + [("no year", "X", None, 5, "R", 9), ("unknown", "X", 2018, 40, "R", None)]
    got = forecast(spark, rows)
    assert {k[1] for k in got} == {"a", "sold nothing"}
    assert {(r.expected_units, r.season_factor) for k, r in got.items() if k[1] == "a"} == {(50, 1)}
    assert {r.expected_units for k, r in got.items() if k[1] == "sold nothing"} == {0}
    assert forecast(spark, rows[:0] + weekly("p", "X", 5, [1], label="P")) == {}


def test_errors_of_earlier_forecasts(spark):
    rows = weekly("a", "X", 100, range(1, 31)) + weekly("a", "X", 150, range(31, 35)) + weekly("b", "X", 100, range(1, 31))
    clean = planning.clean_weeks(spark.createDataFrame(rows, LABELLED)).cache()
    errors = planning.upcoming_units_errors(clean, planning.upcoming_regular_units(clean, [BEFORE_2018 + 30])).collect()
    got = {r.weeks_ahead: (r.category, r.weeks, r.actual_units, r.recent_wape) for r in errors}
    assert got == {i: ("X", 1, 150, 50 / 150) for i in range(1, 5)}


def test_rest_before_promotions(spark, tmp_path):
    rows = made_up_daily(7, 150, [*range(1, 9), None])
    spark.createDataFrame(rows, DAILY_LOADED_SCHEMA).write.parquet(f"{tmp_path}/daily_sales.parquet")
    final = {(r.id, r.id_row_num): r for r in jobs._final(spark, str(tmp_path)).collect()}
    monday = lambda r: dt.date.fromisocalendar(r.year, r.week, 1)
    efficiency = report_jobs.promo_run_efficiency(spark, str(tmp_path)).collect()
    ends, want = {}, defaultdict(lambda: [0, 0, 0, 0, Decimal(0)])
    for run in sorted(efficiency, key=lambda r: (r.id or "", r.first_pos)):
        first, last = final[run.id, run.first_pos], final[run.id, run.first_pos + run.run_weeks - 1]
        group = None
        if run.id in ends:
            rest = max((monday(first) - ends[run.id]).days // 7 - 1, 0)
            group = max(least for least in planning.RESTS if least <= rest)
        ends[run.id] = monday(last)
        sums = want[first.category, group]
        sums[0] += 1
        sums[2] += run.run_weeks
        if run.baseline_total is not None and run.baseline_total > 0 and run.promo_units_total is not None:
            sums[1] += 1
            sums[3] += run.promo_units_total
            sums[4] += run.baseline_total
    got = {(r.category, r.rest_from): r for r in report_jobs.promo_rest_effect(spark, str(tmp_path)).collect()}
    assert got.keys() == want.keys() and len({group for _, group in got}) > 3
    for key, (runs, measured, weeks, units, baseline) in want.items():
        row = got[key]
        assert (row.runs, row.measured_runs, row.promo_weeks) == (runs, measured, weeks)
        if measured:
            ratio = (units / baseline).quantize(Decimal("0.001"), ROUND_HALF_UP)
            assert (row.promo_units, row.baseline_units, row.lift_ratio) == (units, baseline, ratio)
        else:
            assert (row.promo_units, row.baseline_units, row.lift_ratio) == (None, None, None)
