"""Edge cases of ids, the weekly vote, metrics, cannibalization, baseline and lift."""

from decimal import Decimal

from pyspark.sql import functions as F

from promolift.functions.columns import pad_product_id
from promolift.operators.baseline import estimate_baseline
from promolift.operators.cannibalization import cannibalization_label
from promolift.operators.metrics import product_weekly_metrics
from promolift.operators.weekly import weekly_rollup
from tests.series import DAILY_SCHEMA, collect_by_row, d, labelled_series, lifted


def daily(spark, rows):
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def test_pad_ids(spark):
    df = spark.createDataFrame([(0,), (7,), (1234,), (12345,), (123456,), (-5,), (None,)], "id int")
    got = [r[0] for r in df.select(pad_product_id("id")).collect()]
    assert got == ["0000", "0007", "1234", "12345", "123456", "00-5", None]


def test_vote_by_rows_not_units(spark):
    rows = [(1, "A", "d", "P", 10, 0, 2019, 1), (1, "A", "d", "P", 10, 0, 2019, 1),
            (1, "A", "d", "R", 0, 500, 2019, 1),
            (2, "A", "d", "P", 500, 0, 2019, 1), (2, "A", "d", "R", 0, 10, 2019, 1)]
    out = {r["id"]: r for r in weekly_rollup(daily(spark, rows)).collect()}
    assert (out["0001"]["type"], out["0001"]["promo_units"], out["0001"]["reg_units"]) == ("P", 20, 0)
    assert (out["0002"]["type"], out["0002"]["promo_units"], out["0002"]["reg_units"]) == ("R", 0, 10)


def test_other_type_and_null_units(spark):
    rows = [(1, "A", "d", "X", 0, 5, 2019, 1), (2, "A", "d", "R", 0, None, 2019, 1)]
    out = {r["id"]: r for r in weekly_rollup(daily(spark, rows)).collect()}
    assert (out["0001"]["p_count"], out["0001"]["r_count"], out["0001"]["type"], out["0001"]["reg_units"]) == (0, 0, "R", 5)
    assert out["0002"]["reg_units"] is None and out["0002"]["promo_units"] == 0


def test_null_keys_form_groups(spark):
    rows = [(None, None, "d", "R", 0, 1, None, None), (None, None, "d", "R", 0, 2, None, None)]
    out = weekly_rollup(daily(spark, rows)).collect()
    assert len(out) == 1 and out[0]["reg_units"] == 3 and out[0]["r_count"] == 2


def test_high_volume_count(spark):
    rows = [(1, "A", "d", "R", 0, 901 if w == 1 else 900, 2019, w) for w in range(1, 11)]
    out = product_weekly_metrics(weekly_rollup(daily(spark, rows)))
    got = [r["gt_900_week_count"] for r in out.orderBy("week").collect()]
    assert got == [0] + [1] * 8 + [0]


def test_promo_pct_ignores_null_week(spark):
    rows = [(1, "A", "d", "P", 1, 0, 2019, w) for w in (1, 2, 3)] + [
        (1, "A", "d", "R", 0, 1, 2019, 4), (1, "A", "d", "P", 1, 0, 2019, None)]
    out = product_weekly_metrics(weekly_rollup(daily(spark, rows))).collect()
    assert {r["promo_pct"] for r in out} == {Decimal("0.750")}


def _labels(spark, rows):
    return {r["id"]: r for r in cannibalization_label(weekly_rollup(daily(spark, rows))).collect()}


def test_cannibalization_threshold_inclusive(spark):
    rows = [(i, "A", "d", "P" if i == 1 else "R", 1, 1, 2019, 1) for i in range(1, 6)]
    out = _labels(spark, rows)
    assert [out[f"000{i}"]["type_2"] for i in range(2, 6)] == ["D"] * 4
    assert out["0001"]["type_2"] == "P" and out["0001"]["category_p_count"] is None
    assert out["0002"]["cat_week_promo_pct"] == Decimal("0.2000000000000")


def test_cannibalization_below_threshold(spark):
    rows = [(i, "A", "d", "P" if i == 1 else "R", 1, 1, 2019, 1) for i in range(1, 7)]
    out = _labels(spark, rows)
    assert [out[f"000{i}"]["type_2"] for i in range(2, 7)] == ["R"] * 5


def test_null_category_never_cannibalized(spark):
    rows = [(1, None, "d", "P", 1, 0, 2019, 1), (2, None, "d", "R", 0, 1, 2019, 1)]
    out = _labels(spark, rows)
    assert out["0002"]["type_2"] == "R" and out["0002"]["category_all_count"] is None


def baseline_of(spark, spec):
    return collect_by_row(estimate_baseline(labelled_series(spark, spec)),
                          "id_row_num", "pre_wma", "post_wma", "estimated_reg_units")


def test_b1_rows_before_first_clean_week(spark):
    got = [r[3] for r in baseline_of(spark, "P10x3 R100x5")]
    assert got == [None, None, None, d(100), None, None, d(100), d(100)]


def test_b2_short_up_side(spark):
    row = baseline_of(spark, "R10 R20 R30 P500 R100x4")[3]
    assert row[1] is None and row[3] == Decimal("100.00")


def test_b3_far_neighbours_weigh_zero(spark):
    rows = baseline_of(spark, "R100x4 D1x201 R100x4")
    assert rows[4][2] == Decimal("0.00") and rows[4][3] == Decimal("50.00")
    assert rows[5][3] == Decimal("100.50")


def test_b4_own_week_weight_zero(spark):
    out = estimate_baseline(labelled_series(spark, "R100x4")).where("id_row_num = 4").first()
    assert [out[f"distance_up_{i}"] for i in range(1, 5)] == [0, 1, 2, 3]
    assert [out[f"weight_up_{i}"] for i in range(1, 5)] == [d(x) for x in ("0", "0.55", "0.27", "0.18")]


def test_b5_null_units_take_a_slot(spark):
    assert baseline_of(spark, "R100x4 RNone P10")[5][3] is None


def test_b6_b7_series_order(spark):
    rows = [("0001", "A", 2018, 52), ("0001", "A", 2019, 1), ("0001", "A", 2019, 30),
            ("0001", "A", 2019, None), ("0002", "B", 2019, 5), ("0002", "A", 2019, 5)]
    df = spark.createDataFrame(
        [(i, c, y, w, 0, 1, "R", 0, 1, "R") for i, c, y, w in rows],
        "id string, category string, year int, week int, p_count bigint, r_count bigint, "
        "type string, promo_units bigint, reg_units bigint, type_2 string",
    )
    out = {(r["id"], r["category"], r["year"], r["week"]): r["id_row_num"]
           for r in estimate_baseline(df).collect()}
    assert [out[("0001", "A", y, w)] for y, w in [(2018, 52), (2019, 1), (2019, 30), (2019, None)]] == [1, 2, 3, 4]
    assert out[("0002", "A", 2019, 5)] == 1


def test_b8_no_overflow(spark):
    row = baseline_of(spark, "R200000000x4 P1 R200000000x4")[4]
    assert row[3] == Decimal("200000000.00")


def finals(spark, spec):
    out = lifted(labelled_series(spark, spec))
    return collect_by_row(out, "id_row_num", "window_size", "up_degree", "up_degree_2",
                          "promo_weight", "estimated_reg_units_2")


def test_l1_factor_below_one_applies_one(spark):
    rows = finals(spark, "R100x4 R50 P100 P200 P100 R50 R100x4")
    assert rows[5][2] == Decimal("0.553") and rows[5][3] == Decimal("1.000")
    assert [r[5] for r in rows[5:8]] == [d("60"), d("120"), d("60")]


def test_l2_lift_and_rounded_weights(spark):
    rows = finals(spark, "R100x4 P10x3 R100x4")
    assert rows[4][2] == Decimal("1.008")
    assert [r[4] for r in rows[4:7]] == [Decimal("0.333")] * 3
    assert [r[5] for r in rows[4:7]] == [Decimal("101.034864")] * 3


def test_l3_short_run_not_lifted(spark):
    rows = finals(spark, "R100x3 R200 P10 P30 R200 R100x3")
    assert rows[4][1] == 2 and rows[4][3] is None
    assert [r[5] for r in rows[4:6]] == [Decimal("144.00")] * 2


def test_l4_run_at_series_end(spark):
    rows = finals(spark, "R100x4 P10 P20 P70")
    assert [r[1] for r in rows[4:7]] == [None] * 3
    assert [r[5] for r in rows[4:7]] == [d(100), d(101), d(100)]


def test_l5_zero_frame_gives_no_factor(spark):
    rows = finals(spark, "R100x3 R0 P100 P200 P100 R100x4")
    assert rows[4][2] is None and rows[4][3] == Decimal("1.000")
    assert [r[5] for r in rows[4:7]] == [d(60), d(120), d(60)]


def test_l6_shared_frame_week(spark):
    rows = finals(spark, "R100x4 P10 P20 P10 R300 P10 P20 P10 R100x4")
    assert rows[4][2] == Decimal("1.660") and rows[8][2] == Decimal("1.329")
    assert [r[5] for r in rows[4:7]] == [d("192.7675"), d("385.535"), d("192.7675")]
    assert [r[5] for r in rows[8:11]] == [d("154.330125"), d("308.66025"), d("154.330125")]


def test_l7_zero_promotion_units(spark):
    rows = finals(spark, "R100x4 P0x3 R100x4")
    assert [r[4] for r in rows[4:7]] == [None] * 3
    assert [r[5] for r in rows[4:7]] == [None] * 3


def test_l8_d_week_splits_runs(spark):
    rows = finals(spark, "R100x4 P10x2 D100 P10x2 R100x4")
    assert [r[1] for r in rows[4:9]] == [2, 2, 0, 2, 2]
    assert all(r[3] is None for r in rows)


def test_l9_null_frame_units(spark):
    out = lifted(labelled_series(spark, "R100x4 P10x3 DNone P10 R100x4"))
    rows = collect_by_row(out, "id_row_num", "window_frame_reg_units_2", "up_degree", "up_degree_2")
    assert rows[4][1] is None and rows[4][2] is None and rows[4][3] == Decimal("1.000")


def test_up_degree_floor_and_weights_properties(spark):
    out = lifted(labelled_series(spark, "R50x4 P10 P20 P30 R400 R10x3 P5x4 R10x4"))
    for r in out.collect():
        if r["up_degree_2"] is not None:
            assert r["up_degree_2"] >= 1
        if r["window_size"] is None or r["window_size"] < 3:
            assert r["estimated_reg_units_2"] == r["estimated_reg_units"]
        for side in ("up", "down"):
            total = sum(r[f"weight_{side}_{i}"] for i in range(1, 5))
            assert total == 0 or abs(total - 1) <= Decimal("0.02")
    assert out.where(F.col("up_degree_2") > 1).count() > 0
