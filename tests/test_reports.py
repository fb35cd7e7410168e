"""Report jobs on the worked example, with values taken from its series by hand.

Product 0001 has promotion runs in weeks 6-8, 12 and 16 (its last week);
product 0002 sells once, in week 9, on promotion.  All in category A.
"""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from promolift.operators import models, reports
from promolift.plans import jobs, report_jobs
from promolift.plans.promotion import promotion_baseline
from promolift.sinks.store import committed_versions, read_stage, write_stage
from promolift.sources.tables import SALES_COLUMNS
from tests.test_golden import TYPES, UNITS, golden_daily

BASE = {6: "202.32708", 7: "320.35121", 8: "151.74531", 12: "137.10", 16: "108.70"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("example"))
    loaded = golden_daily(spark).select(*SALES_COLUMNS).withColumns(
        {"loaded_at": F.lit(dt.datetime(2019, 1, 20)), "source_file": F.lit("made-up.csv")}
    )
    loaded.write.parquet(f"{path}/daily_sales.parquet")
    return path


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_run_reports(spark, folder):
    runs = by(report_jobs.promo_run_summary(spark, folder), "id", "first_pos")
    assert {k: (r.run_weeks, r.window_size) for k, r in runs.items()} == {
        ("0001", 6): (3, 3), ("0001", 12): (1, 1), ("0001", 16): (1, None), ("0002", 1): (1, None)
    }
    assert runs["0001", 6].promo_units_total == sum(UNITS[5:8])

    efficiency = by(report_jobs.promo_run_efficiency(spark, folder), "id", "first_pos")
    base = sum(Decimal(BASE[w]) for w in (6, 7, 8))
    row = efficiency["0001", 6]
    assert row.baseline_total == pytest.approx(base, abs=Decimal("0.0001"))
    assert row.incremental_total == sum(UNITS[5:8]) - row.baseline_total
    assert row.efficiency == (sum(UNITS[5:8]) / row.baseline_total).quantize(Decimal("0.001"))
    assert efficiency["0002", 1].baseline_total is None and efficiency["0002", 1].efficiency is None

    histogram = by(report_jobs.run_length_histogram(spark, folder), "run_weeks")
    assert {k: tuple(r)[1:] for k, r in histogram.items()} == {3: (1, 0, 1), 1: (3, 2, 0)}
    share = report_jobs.peak_season_run_share(spark, folder).first()
    assert (share.category, share.long_runs, share.lifted_runs, share.lifted_share) == ("A", 1, 1, Decimal("1.000"))


def test_lift_reports(spark, folder):
    factor = report_jobs.seasonal_lift_factors(spark, folder).collect()
    assert [(r.id, r.b0, r.f0, r.window_size, r.up_degree_2, r.lifted) for r in factor] == [("0001", 5, 9, 3, Decimal("1.588"), 1)]
    weights = by(report_jobs.promo_weights(spark, folder), "week")
    assert {w: r.promo_weight for w, r in weights.items()} == {6: Decimal("0.300"), 7: Decimal("0.475"), 8: Decimal("0.225")}
    assert {r.run_promo_units for r in weights.values()} == {sum(UNITS[5:8])}
    total = report_jobs.lifted_run_totals(spark, folder).first()
    assert total.baseline_total == Decimal("143.80") + Decimal("141.00") + Decimal("139.90")
    assert total.lifted_total == total.baseline_total * Decimal("1.588")
    frames = by(report_jobs.frame_week_pairs(spark, folder), "id", "week")
    assert {w for (i, w), r in frames.items() if r.window_frame == 1} == {5, 9, 11, 13, 15}


def test_incremental_units_keep_eight_places(spark):
    schema = "id string, category string, year int, week int, type_2 string, promo_units bigint, estimated_reg_units_2 decimal(38,8)"
    rows = [("1", "A", 1, w, "P", units, Decimal(base)) for w, (units, base) in enumerate(
        [(2000, "5.84783685"), (-3, "2.00000000"), (1, "0.00000000"), (5, "0.00000001"), (None, "1.00000000")]
    )]
    got = by(reports.promo_incremental_units(spark.createDataFrame(rows, schema)), "week")
    assert got[0].incremental_units == Decimal("1994.15216315")
    assert got[0].lift_ratio == (Decimal(2000) / Decimal("5.84783685")).quantize(Decimal("0.001"))
    assert (got[1].incremental_units, got[1].lift_ratio) == (Decimal(-5), Decimal("-1.500"))
    assert got[2].lift_ratio is None and got[3].lift_ratio == 500_000_000 and got[4].lift_ratio is None


def test_season_index_of_a_category_without_units(spark):
    schema = "category string, week int, promo_units bigint, reg_units bigint"
    rows = [("zero", 1, 5, 0), ("zero", 2, 0, -5), ("A", 1, 0, 30), ("A", 2, 10, 0), ("A", 2, 0, 20), (None, 1, 1, 1)]
    got = by(reports.seasonal_index_by_category(spark.createDataFrame(rows, schema)), "category", "week")
    assert got["zero", 1].season_index is None and got["zero", 1].peak == 0
    assert (got["A", 1].season_index, got["A", 1].peak, got["A", 2].avg_units, got["A", 2].peak) == (1.5, 1, 15, 0)
    assert len(got) == 4


def test_category_reports(spark, folder):
    summary = report_jobs.category_cannibalization_summary(spark, folder).first()
    regular = TYPES.count("R") - 1
    assert (summary.p_weeks, summary.d_weeks, summary.r_weeks) == (TYPES.count("P") + 1, 1, regular)
    assert summary.d_reg_units == UNITS[8]
    gap = report_jobs.cannibalized_units_gap(spark, folder).first()
    assert (gap.actual_units, gap.estimated_units, gap.gap_units) == (UNITS[8], Decimal("138.90"), Decimal("138.90") - UNITS[8])
    top = report_jobs.top_promoted_products(spark, folder).orderBy("rank").collect()
    assert [(r.rank, r.id, r.weeks) for r in top] == [(1, "0002", 1), (2, "0001", 16)]
    assert report_jobs.baseline_backtest_error(spark, folder).first().category == "A"


def test_series_reports(spark, folder):
    series = by(report_jobs.product_series_summary(spark, folder), "id")
    one = series["0001"]
    assert (one.rows, one.p_rows, one.d_rows, one.first_week, one.last_week, one.long_runs) == (16, TYPES.count("P"), 1, 1, 16, 1)
    gaps = by(report_jobs.series_gap_report(spark, folder), "id")
    assert gaps["0001"].present_weeks == 16 and gaps["0002"].present_weeks == 1
    markers = by(report_jobs.promo_run_markers_cross_series(spark, folder), "id", "week")
    assert markers["0001", 16].window_start == 1 and markers["0002", 9].window_end == 1


def test_daily_quality_reports(spark, tmp_path):
    at = dt.datetime(2019, 1, 9)
    rows = [
        (1, "A", "2019-01-07", "P", 5, 0, 2019, 2, at, "f"),
        (1, "A", "2019-01-07", "P", 5, 0, 2019, 2, at, "f"),
        (1, "B ", "07/01/2019", "p", -1, 0, 2019, 2, at, "f"),
        (None, None, "2019-01-07", None, None, None, 2019, 3, at, "f"),
        (2, "A" * 11, "2018-12-01", "R", 0, 7, None, None, at, "f"),
    ]
    schema = "id int, category string, date string, type string, promo_units int, reg_units int, year int, week int, loaded_at timestamp, source_file string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/daily_sales.parquet")
    profile = {r["check"]: r["rows"] for r in report_jobs.daily_quality_profile(spark, str(tmp_path)).collect()}
    want = {"null_id": 1, "null_week": 1, "bad_type": 1, "negative_units": 1, "long_category": 1, "untrimmed_category": 1, "duplicate_rows": 1, "late_rows": 1}
    assert {k: profile[k] for k in want} == want
    mismatch = sorted((r.reason, r.date) for r in report_jobs.date_week_mismatch(spark, str(tmp_path)).collect())
    assert mismatch == [("bad_date", "07/01/2019"), ("mismatch", "2019-01-07"), ("missing_week", "2018-12-01")]
    conflicts = report_jobs.product_category_conflicts(spark, str(tmp_path)).collect()
    assert {r["id"] for r in conflicts} == {"0001"}


def test_uplift_counts_whole_runs(spark):
    schema = (
        "id string, category string, year int, week int, type_2 string, promo_units bigint, "
        "estimated_reg_units_2 decimal(38,8), id_row_num int, b0 int"
    )
    rows = [("1", "A", 2019, n, "P", 0 if n == 3 else 10 * n, Decimal(5), n, 1) for n in range(2, 6)]
    rows += [("2", "A", 2019, n, "P", 30 + n, Decimal(9), n, None) for n in range(1, 4)]
    shares = spark.createDataFrame([("A", 2019, 2, Decimal("0.5"))], "category string, year int, week int, cat_week_promo_pct decimal(23,13)")
    got = by(models.promo_uplift_model(spark.createDataFrame(rows, schema), shares), "id", "week")
    assert {k: (r.run_length, r.run_position) for k, r in got.items() if k[0] == "1"} == {
        ("1", 2): (4, 1), ("1", 4): (4, 3), ("1", 5): (4, 4)
    }


def test_forecast_beats_the_product_mean(spark):
    season = lambda w: 1 + 0.6 * math.sin(2 * 3.14159 * w / 52)
    schema = "id string, category string, year int, week int, type_2 string, promo_units bigint, reg_units bigint, estimated_reg_units_2 decimal(38,8)"
    level = {f"{i:04d}": 40 + 25 * i for i in range(12)}
    truth = {(i, w): round(level[i] * season(w)) for i in level for w in range(1, 53)}
    # Every fifth week is held out as a promotion week.
    rows = [(i, "A", 2019, w, "P" if w % 5 == 0 else "R", 1, 0 if w % 5 == 0 else u, None) for (i, w), u in truth.items()]
    got = models.regular_units_forecast(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 12 * 10
    error = sum(abs(r.predicted_reg_units - truth[r.id, r.week]) for r in got)
    mean = {i: sum(u for (j, w), u in truth.items() if j == i and w % 5) / 42 for i in level}
    assert error < 0.5 * sum(abs(mean[r.id] - truth[r.id, r.week]) for r in got)


def test_stage_written_twice_and_failed_write(spark, folder, scratch):
    weekly = jobs.weekly_rollup(spark, folder)
    assert jobs.write_stage_overwrite(spark, folder).exceptAll(weekly).count() == 0
    target = f"{scratch}/stage"
    write_stage(spark.range(3), target)
    with pytest.raises(Exception):
        write_stage(spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("id")), target)
    assert len(committed_versions(spark, target)) == 1 and read_stage(spark, target).count() == 3


def test_preview_in_series_order(spark, folder):
    assert jobs.preview_stage(spark, folder).count() == 0  # the example has no product 0007
    final = promotion_baseline(golden_daily(spark))
    from promolift.sinks.store import preview_stage

    assert [r.week for r in preview_stage(final, ids=["0001"], limit=4).collect()] == [1, 2, 3, 4]


def test_weekly_rollup_is_read_once(spark, folder):
    plan = jobs.lifted_baseline(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "daily_sales" not in plan  # labels and shares both read the stored weekly rollup
