"""Work per task and per batch stays bounded when tables grow."""

from decimal import Decimal

from promolift.functions.columns import from_scaled
from promolift.operators.baseline import estimate_baseline
from promolift.operators.models import with_usual_levels
from promolift.sources import tables

from tests.series import LABELLED_SCHEMA


def test_larger_tables_get_more_partitions(spark, scratch, monkeypatch):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.range(1000).coalesce(1).write.parquet(f"{scratch}/daily_sales.parquet")
    try:
        tables.read_daily_sales(spark, scratch)
        assert spark.conf.get(key) == before
        monkeypatch.setattr(tables, "TABLE_BYTES_PER_PARTITION", 50)
        tables.read_daily_sales(spark, scratch)
        assert int(spark.conf.get(key)) > int(before)
    finally:
        spark.conf.set(key, before)


def test_code_of_long_projections_is_split(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(key)
    estimate_baseline(spark.createDataFrame([], LABELLED_SCHEMA))
    assert int(spark.conf.get(key)) == 8000


def test_categories_are_not_gathered_for_their_usual_level(spark):
    rows = [("1", "A", 1.0), ("1", "A", 3.0), ("2", "A", 5.0), ("3", None, 7.0), ("4", None, None), ("5", "B", 9.0)]
    levels = with_usual_levels(spark.createDataFrame(rows, "id string, category string, _label double"))
    assert "windowspecdefinition(category" not in levels._jdf.queryExecution().analyzed().toString()
    got = {(r["id"], r["_label"]): r["product_level"] for r in levels.collect()}
    assert got == {("1", 1.0): 3.0, ("1", 3.0): 1.0, ("2", 5.0): 2.0, ("3", 7.0): None, ("4", None): 7.0, ("5", 9.0): None}


def test_a_task_reads_a_small_piece_of_a_table(spark, scratch):
    key = "spark.sql.files.maxPartitionBytes"
    spark.conf.unset(key)
    spark.range(10).write.parquet(f"{scratch}/daily_sales.parquet")
    tables.read_daily_sales(spark, scratch)
    assert spark.conf.get(key) == "4m"


def test_scaled_numbers_become_decimals_without_division(spark):
    scaled = spark.createDataFrame([(v,) for v in (12345, -5, 0, None, 10**15 + 1)], "v long")
    got = scaled.select(from_scaled("v", 2, 18).alias("cents"), from_scaled("v", 5, 29).alias("small"))
    assert " / " not in got._jdf.queryExecution().analyzed().toString()
    assert [t for _, t in got.dtypes] == ["decimal(18,2)", "decimal(29,5)"]
    assert [tuple(r) for r in got.collect()] == [
        (Decimal("123.45"), Decimal("0.12345")), (Decimal("-0.05"), Decimal("-0.00005")), (Decimal("0.00"), Decimal("0.00000")),
        (None, None), (Decimal("10000000000000.01"), Decimal("10000000000.00001")),
    ]
