"""The worked end-to-end example: one product over 16 weeks, one competitor."""

from decimal import Decimal

import pytest

from promolift.config import PipelineConfig
from promolift.plans.promotion import baseline_from_weekly, promotion_baseline, stage_columns
from promolift.operators.weekly import weekly_rollup
from tests.series import DAILY_SCHEMA, d

UNITS = [100, 110, 120, 130, 200, 600, 950, 450, 220, 140, 130, 900, 120, 110, 100, 1000]
TYPES = "RRRRRPPPRRRPRRRP"

EXPECTED = [
    # week, type_2, units, gt_900, units_8, pre, post, estimate, size, final
    (1, "R", 0, 460, None, "126.40", "126.40", 0, "126.40"),
    (2, "R", 0, 660, None, "138.80", "138.80", 0, "138.80"),
    (3, "R", 0, 1260, None, "149.10", "149.10", 0, "149.10"),
    (4, "R", 0, 2210, "113.70", "179.40", "146.55", 0, "146.55"),
    (5, "R", 0, 2660, "123.70", "127.60", "125.65", 0, "125.65"),
    (6, "P", 0, 2780, "159.60", "128.00", "143.80", 3, "202.32708"),
    (7, "P", 0, 2810, "153.40", "128.60", "141.00", 3, "320.35121"),
    (8, "P", 1, 2820, "148.80", "131.00", "139.90", 3, "151.74531"),
    (9, "D", 1, 3590, "146.00", "131.80", "138.90", 0, "138.90"),
    (10, "R", 1, 3510, "153.30", "122.00", "137.65", 0, "137.65"),
    (11, "R", 1, 3020, "146.70", None, "146.70", 0, "146.70"),
    (12, "P", 1, 2170, "137.10", None, "137.10", 1, "137.10"),
    (13, "R", 1, 2720, "143.20", None, "143.20", 0, "143.20"),
    (14, "R", 1, 2500, "125.30", None, "125.30", 0, "125.30"),
    (15, "R", 1, 2360, "115.70", None, "115.70", 0, "115.70"),
    (16, "P", 0, 2230, "108.70", None, "108.70", None, "108.70"),
]


def golden_daily(spark, units=UNITS):
    rows = []
    for week, (u, t) in enumerate(zip(units, TYPES), start=1):
        is_p = t == "P"
        rows.append((1, "A", f"2019-01-{week:02d}", t, u if is_p else 0, 0 if is_p else u, 2019, week))
    rows.append((2, "A", "2019-03-01", "P", 50, 0, 2019, 9))
    return spark.createDataFrame(rows, DAILY_SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    return {(r["id"], r["week"]): r for r in promotion_baseline(golden_daily(spark)).collect()}


def test_golden_product_one(golden):
    for week, t2, gt900, u8, pre, post, est, size, final in EXPECTED:
        row = golden[("0001", week)]
        assert row["type_2"] == t2, week
        assert row["gt_900_week_count"] == gt900, week
        assert row["units_8_week_sum"] == u8, week
        assert row["pre_wma"] == d(pre), week
        assert row["post_wma"] == d(post), week
        assert row["estimated_reg_units"] == d(est), week
        assert row["window_size"] == size, week
        assert row["estimated_reg_units_2"] == Decimal(final), week
        assert row["promo_pct"] == Decimal("0.313")


def test_golden_markers(golden):
    def weeks(col):
        return sorted(w for (pid, w), r in golden.items() if pid == "0001" and r[col] == 1)

    assert weeks("window_frame") == [5, 9, 11, 13, 15]
    assert weeks("window_start") == [6, 12, 16]
    assert weeks("window_end") == [8, 12]


def test_golden_lift_details(golden):
    row = golden[("0001", 6)]
    assert row["up_degree"] == Decimal("1.588")
    assert row["up_degree_2"] == Decimal("1.588")
    assert row["promo_weight"] == Decimal("0.300")
    assert row["window_sum_lifted_estimated_units_raw"] == Decimal("674.42360")
    assert [golden[("0001", w)]["promo_weight"] for w in (6, 7, 8)] == [
        Decimal("0.300"), Decimal("0.475"), Decimal("0.225")
    ]
    week6 = golden[("0001", 6)]
    assert [week6[f"weight_up_{i}"] for i in range(1, 5)] == [d(x) for x in ("0.48", "0.24", "0.16", "0.12")]
    assert [week6[f"weight_down_{i}"] for i in range(1, 5)] == [d(x) for x in ("0.35", "0.28", "0.19", "0.18")]


def test_golden_product_two(golden):
    row = golden[("0002", 9)]
    assert row["promo_pct"] == Decimal("1.000")
    assert row["estimated_reg_units"] is None
    assert row["window_size"] is None
    assert row["estimated_reg_units_2"] is None
    assert (row["window_frame"], row["window_start"], row["window_end"]) == (0, 0, 0)


def test_cross_series_markers(spark):
    config = PipelineConfig(cross_series_markers=True)
    out = baseline_from_weekly(weekly_rollup(golden_daily(spark)), config)
    rows = {(r["id"], r["week"]): r for r in out.collect()}
    assert rows[("0002", 9)]["window_end"] == 1
    default = {(r["id"], r["week"]): r for r in promotion_baseline(golden_daily(spark)).collect()}
    for key, r in rows.items():
        assert r["estimated_reg_units_2"] == default[key]["estimated_reg_units_2"]


def test_golden_heavier_promotion_weeks(spark):
    units = list(UNITS)
    units[5], units[6] = 601, 953
    rows = {(r["id"], r["week"]): r for r in promotion_baseline(golden_daily(spark, units)).collect()}
    assert [rows[("0001", w)]["promo_weight"] for w in (6, 7, 8)] == [
        Decimal("0.300"), Decimal("0.476"), Decimal("0.225")
    ]
    assert rows[("0001", 7)]["estimated_reg_units_2"] == Decimal("321.02563360")


def test_ninety_two_columns(spark):
    out = promotion_baseline(golden_daily(spark))
    assert out.columns == stage_columns()["final"]
    assert len(out.columns) == 92
