"""Withdrawn deliveries, cleaned history, placebo promotions and net effects, on made-up rows."""

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from promolift.operators.calendar_baseline import calendar_distance_baseline
from promolift.operators.placebo import placebo_trials
from promolift.plans import jobs, report_jobs
from promolift.plans.promotion import baseline_from_labelled
from tests.series import labelled_series
from tests.test_incremental import DAILY_LOADED_SCHEMA, ts

CENT = Decimal("0.01")


def made_up_daily(seed=1, weeks=60, products=(1, 2, 3, 12345, None), missing=0.1):
    """Daily rows of a few products in five delivery files."""
    rng = random.Random(seed)
    rows = []
    for product in products:
        for week in range(weeks):
            if rng.random() < missing:
                continue
            kind = "P" if rng.random() < 0.15 else "R"
            for _ in range(rng.choice([1, 1, 2])):
                units = rng.choice([None, 0, *range(1, 400, 9)])
                row = (product, rng.choice(["A", "A", "A", "B", None]), "2018-01-01", rng.choice([kind, kind, "X"]),
                       units if kind == "P" else 0, 0 if kind == "P" else units, 2018 + week // 52, week % 52 + 1,
                       ts(2018, 1, 1), f"sales_201906{rng.choice([3, 5, 10, 11, 12]):02}.csv")
                rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def test_placebo_runs_equal_single_trials(spark, tmp_path):
    rows = [r for r in made_up_daily(3, 150, range(1, 13), missing=0.02) if r[3] != "X" and (r[4] or r[5])]
    rows = [(*r[:1], "AB"[r[0] % 2] if r[0] != 5 else None, *r[2:]) for r in rows]
    spark.createDataFrame(rows, DAILY_LOADED_SCHEMA).write.parquet(f"{tmp_path}/daily_sales.parquet")
    labelled = jobs.cannibalization_labels(spark, str(tmp_path)).withColumns({"p_count": F.lit(0), "r_count": F.lit(0)})
    series = defaultdict(list)
    for r in sorted(labelled.collect(), key=lambda r: (r.id, r.year, r.week)):
        series[r.id].append(r)
    want = defaultdict(list)
    for period in range(1, 14):
        trial, runs = [], []
        for product, weeks in series.items():
            changed = {}
            for i in range(1, len(weeks) - 3):
                run = weeks[i : i + 3]
                in_place = [(r.year, r.week) for r in run] == [(run[0].year, 4 * period - 3 + k) for k in range(3)]
                clean = all(r.type_2 == "R" and (r.reg_units or 0) > 0 for r in run)
                if in_place and clean and weeks[i - 1].type_2 != "P" and weeks[i + 3].type_2 != "P":
                    changed |= {i + k: {"type_2": "P", "promo_units": r.reg_units, "reg_units": 0} for k, r in enumerate(run)}
                    runs.append((product, run))
            trial += [tuple((r.asDict() | changed.get(i, {})).values()) for i, r in enumerate(weeks)]
        if runs:
            final = baseline_from_labelled(spark.createDataFrame(trial, labelled.schema)).collect()
            found = {(r.id, r.year, r.week): (r.estimated_reg_units, r.estimated_reg_units_2) for r in final}
            for product, run in runs:
                estimates = [found[product, r.year, r.week] for r in run]
                if all(e is not None for e, _ in estimates):
                    want[run[0].category, period].append((sum(r.reg_units for r in run), *map(sum, zip(*estimates))))
    got = {(r.category, r.period): r for r in report_jobs.placebo_promotion_backtest(spark, str(tmp_path)).collect()}
    assert got.keys() == want.keys() and len(got) > 5
    for key, runs in want.items():
        row, actual = got[key], sum(r[0] for r in runs)
        assert (row.runs, row.actual_units, row.plain_units, row.lifted_units) == (len(runs), actual, sum(r[1] for r in runs), sum(r[2] for r in runs))
        for i, wape in ((1, row.plain_wape), (2, row.lifted_wape)):
            assert abs(wape - float(sum(abs(r[i] - r[0]) for r in runs) / actual)) < 1e-12


def test_placebo_runs_need_one_row_a_week(spark):
    schema = "id string, category string, year int, week int, type string, type_2 string, promo_units bigint, reg_units bigint"
    series = lambda id, weeks: [(id, c, 2019, w, "R", "R", 0, 9) for w, c in weeks]
    rows = series("one", [(w, "A") for w in (4, 5, 6, 7, 8)]) + series(None, [(w, "A") for w in (3, 5, 6, 7, None)])
    rows += series("first twice", [(4, "A"), (5, "A"), (5, "B"), (6, "A"), (7, "A"), (8, "A")])
    rows += series("last twice", [(4, "A"), (5, "A"), (6, "A"), (7, "A"), (7, "B"), (8, "A")])
    rows += series("at the end", [(4, "A"), (5, "A"), (6, "A"), (7, "A")]) + series("gap", [(w, "A") for w in (4, 5, 7, 8, 9)])
    got = placebo_trials(spark.createDataFrame(rows, schema)).where("type_2 = 'P'").collect()
    assert Counter(r.id for r in got) == {"2:one": 3, "2": 3}


def test_net_effect_of_runs(spark, tmp_path):
    spark.createDataFrame(made_up_daily(4, 104, range(1, 9)), DAILY_LOADED_SCHEMA).write.parquet(f"{tmp_path}/daily_sales.parquet")
    final = jobs._final(spark, str(tmp_path)).collect()
    effect = {(r.category, r.year, r.week): r for r in report_jobs.net_category_promo_effect(spark, str(tmp_path)).collect()}
    efficiency = {(r.id, r.first_pos): r.incremental_total for r in report_jobs.promo_run_efficiency(spark, str(tmp_path)).collect()}
    series = defaultdict(dict)
    for r in final:
        series[r.id][r.id_row_num] = r
    want = {}
    for (product, first), gained in efficiency.items():
        rows, at, taken = series[product], first, Decimal(0)
        while at in rows and rows[at].type_2 == "P":
            week = effect.get((rows[at].category, rows[at].year, rows[at].week))
            taken += (week.lost_units / week.p_rows).quantize(CENT, ROUND_HALF_UP) if week else 0
            at += 1
        later = []
        for after in range(at, at + 4):
            if after not in rows or rows[after].type_2 == "P":
                break
            if rows[after].type_2 == "R" and rows[after].reg_units is not None:
                later.append(rows[after].reg_units)
        level = rows[at - 1].pre_wma
        borrowed = Decimal(0) if not later else None if level is None else level * len(later) - sum(later)
        net = None if gained is None or borrowed is None else gained - taken - borrowed
        want[product, first] = (rows[first].year, rows[first].week, at - first, gained, taken, len(later), borrowed, net)
    got = {(r.id, r.first_pos): tuple(r)[2:] for r in report_jobs.promo_run_net_effect(spark, str(tmp_path)).collect()}
    assert got == want
    assert sum(r[4] for r in want.values()) != 0


def test_runs_that_stand_out_from_errors(spark, tmp_path):
    rows = made_up_daily(5, 104, [*range(1, 9), None])
    rows += [(90, "A", None, "P", 50, 0, 2018, w, ts(2018, 1, 1), "f") for w in (3, 4)]  # never sold without promotion
    steady = lambda w: (91, "C", None, "P" if w == 20 else "R", 900 * (w == 20), 100 * (w != 20), 2018, w, ts(2018, 1, 1), "f")
    rows += map(steady, range(1, 41))
    spark.createDataFrame(rows, DAILY_LOADED_SCHEMA).write.parquet(f"{tmp_path}/daily_sales.parquet")
    missed = defaultdict(list)
    for r in jobs._final(spark, str(tmp_path)).collect():
        if r.type_2 == "R" and r.reg_units is not None and r.estimated_reg_units is not None:
            missed[r.id].append(float(r.reg_units - r.estimated_reg_units))
    runs = report_jobs.promo_run_efficiency(spark, str(tmp_path)).collect()
    got = {(r.id, r.first_pos): r for r in report_jobs.promo_run_significance(spark, str(tmp_path)).collect()}
    assert len(got) == len(runs)
    for run in runs:
        row, errors = got[run.id, run.first_pos], missed[run.id]
        usual = (sum(e * e for e in errors) / len(errors)) ** 0.5 if errors else None
        assert (row.gained_units, row.clean_weeks) == (run.incremental_total, len(errors))
        assert row.usual_error is None if usual is None else abs(row.usual_error - usual) < 1e-6
        if run.incremental_total is None or len(errors) < 8:
            assert row.verdict == "unknown"
        else:
            far = abs(float(run.incremental_total)) >= 2 * usual * run.run_weeks**0.5 and run.incremental_total != 0
            assert row.verdict == ("unclear" if not far else "gain" if run.incremental_total > 0 else "loss")
    assert got["0090", 1].verdict == "unknown" and got["0091", 20].verdict == "gain"
    assert {"gain", "unclear", "unknown"} <= {r.verdict for r in got.values()}


def test_calendar_weeks_count_gaps(spark):
    series = labelled_series(spark, "R10 R20 R30 R40 P99 R50 R60 R70 R80")
    later = F.when(F.col("week") > 4, F.col("week") + 3).otherwise(F.col("week"))  # three weeks without sales
    row = calendar_distance_baseline(series.withColumn("week", later)).where("type_2 = 'P'").first()
    assert (row.calendar_distance_up_1, row.calendar_distance_down_1) == (4, -1)
    # Weights 33, 26, 22 and 18 percent for 4 to 7 weeks back, 48, 24, 16 and 12 for 1 to 4 weeks on.
    assert (row.pre_wma, row.post_wma, row.estimated_reg_units) == (Decimal("27.20"), Decimal("59.20"), Decimal("43.20"))
