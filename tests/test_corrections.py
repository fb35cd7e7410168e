"""Jobs for corrected, repaired and revised data, on made-up rows."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from promolift.operators.reports import net_category_promo_effect, promo_roi_by_category, revised_estimates
from promolift.operators.weekly import weekly_rollup
from promolift.plans import report_jobs
from tests.test_incremental import DAILY_LOADED_SCHEMA, random_daily

LINE_SCHEMA = (
    "line_id bigint, id bigint, category string, date string, type string, promo_units int, reg_units int, "
    "year int, week int, voided boolean, loaded_at timestamp, source_file string"
)


def test_return_on_promotion_weeks(spark):
    runs = [("1", 2, 3, Decimal("10.00000001")), ("1", 9, 1, None), ("2", 1, 2, Decimal("-0.00100000")), (None, 1, 2, None)]
    runs = spark.createDataFrame(runs, "id string, first_pos int, run_weeks int, incremental_total decimal(38,8)")
    final = [("1", 2, "A", 2018), ("1", 9, "A", 2019), ("2", 1, "A", 2018), (None, 1, None, 2018), ("2", 2, "B", 2018)]
    final = spark.createDataFrame(final, "id string, id_row_num int, category string, year int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in promo_roi_by_category(runs, final).collect()}
    assert got == {
        ("A", 2018): (2, 5, 5, Decimal("9.99900001"), Decimal("2.000")),
        ("A", 2019): (1, 1, 0, None, None),
        (None, 2018): (1, 2, 0, None, None),
    }


def test_net_effect_of_a_category_week(spark):
    schema = (
        "id string, category string, year int, week int, type_2 string, promo_units bigint, reg_units bigint, "
        "estimated_reg_units decimal(18,2), estimated_reg_units_2 decimal(38,8)"
    )
    rows = [
        ("1", "A", 2019, 1, "P", 50, 0, Decimal(1), Decimal("20.5")), ("2", "A", 2019, 1, "D", 0, 5, Decimal("9.25"), None),
        ("3", "A", 2019, 1, "P", 50, 0, None, None), ("4", "A", 2019, 2, "D", 0, 5, Decimal(9), None), ("5", None, 2019, 1, "P", 1, 0, None, None),
    ]
    got = [tuple(r) for r in net_category_promo_effect(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("A", 2019, 1, 2, 1, 1, Decimal("29.5"), Decimal("4.25"), Decimal("25.25"))]


def test_revisions_match_on_null_keys(spark):
    schema = "id string, category string, year int, week int, type_2 string, estimated_reg_units_2 decimal(38,8)"
    old = [("1", None, 2019, 1, "R", Decimal(5)), ("1", "A", 2019, 2, "P", None), ("1", "A", 2019, 3, "R", None), ("2", "A", 2019, 1, "R", Decimal(2))]
    new = [("1", None, 2019, 1, "R", Decimal(7)), ("1", "A", 2019, 2, "P", Decimal(1)), ("1", "A", 2019, 3, "R", None), ("2", "A", 2019, 1, "D", Decimal(2)), ("9", "A", 2019, 1, "R", None)]
    late = spark.createDataFrame([("1", None, 2019, 1)], "id string, category string, year int, week int")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in revised_estimates(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), late).collect()}
    assert got == {
        ("1", None, 2019, 1): ("R", "R", 5, 7, 2, 1), ("1", "A", 2019, 2): ("P", "P", None, 1, None, 0), ("2", "A", 2019, 1): ("R", "D", 2, 2, 0, 0)
    }


def test_thresholds_and_revisions_over_made_up_sales(spark, tmp_path):
    spark.createDataFrame(random_daily(n=400), DAILY_LOADED_SCHEMA).write.parquet(f"{tmp_path}/daily_sales.parquet")
    rows = report_jobs.cannibalization_threshold_backtest(spark, str(tmp_path)).orderBy("threshold").collect()
    assert [r.threshold for r in rows] == [Decimal(f"0.{i}") for i in range(1, 6)]
    assert [r.d_rows for r in rows] == sorted((r.d_rows for r in rows), reverse=True) and len({r.weeks for r in rows}) == 1
    labels = Counter(r.type_2 for r in report_jobs._labelled(spark, str(tmp_path)).collect())
    assert rows[1].d_rows == labels["D"]
