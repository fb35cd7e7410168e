"""Per-product metrics over the weekly series.

A series is one product's weekly rows ordered by year, week and category,
nulls last.  Distances count rows, not calendar weeks: a week without sales
is not a row.  All three metrics are windows keyed by ``id``, so they share
one shuffle and one sort with the baseline windows that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.config import DEFAULT_CONFIG, PipelineConfig
from promolift.functions.columns import decimal_ratio, series_window, units
from promolift.operators.weekly import WEEKLY_ROLLUP_SQL


def metric_columns(config: PipelineConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """promo_pct, gt_900_week_count and units_8_week_sum over the series window.

    All three use the same partitioning and order (with different frames), so
    Spark evaluates them in one window operator.
    """
    w = series_window()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    p_weeks = F.count(F.when(F.col("type") == "P", F.col("week"))).over(whole)
    weeks = F.count("week").over(whole)
    lookback = w.rowsBetween(-config.high_volume_lookback, -1)
    hot = F.count_if(units() > config.high_volume_threshold).over(lookback)
    around = w.rowsBetween(-config.moving_sum_before, config.moving_sum_after)
    return {
        "promo_pct": decimal_ratio(p_weeks, weeks, 3),
        "gt_900_week_count": F.coalesce(hot, F.lit(0)).cast("bigint"),
        "units_8_week_sum": F.sum(units()).over(around).cast("bigint"),
    }


def product_weekly_metrics(weekly: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The weekly rows plus promo_pct, gt_900_week_count and units_8_week_sum."""
    return weekly.withColumns(metric_columns(config))


def product_promo_share(weekly: DataFrame) -> DataFrame:
    """One row per product: weeks, promotion weeks and their share."""
    agg = weekly.groupBy("id").agg(
        F.count("week").alias("weeks"),
        F.count(F.when(F.col("type") == "P", F.col("week"))).alias("promo_weeks"),
    )
    return agg.select(
        "id", "weeks", "promo_weeks",
        decimal_ratio(F.col("promo_weeks"), F.col("weeks"), 3).alias("promo_pct"),
    )


# Per-product promotion-week share of the daily rollup, in SQL (DuckDB dialect);
# a reference for ``product_promo_share``.  The share is rounded half up to
# three places with integer arithmetic.
PRODUCT_PROMO_SHARE_SQL = f"""
WITH weekly AS ({WEEKLY_ROLLUP_SQL}),
counts AS (
  SELECT id, COUNT(week) AS weeks, COUNT(CASE WHEN type = 'P' THEN week END) AS promo_weeks
  FROM weekly
  GROUP BY id
)
SELECT id, weeks, promo_weeks,
       CASE WHEN weeks > 0 THEN
         CAST(CAST((CAST(promo_weeks AS HUGEINT) * 2000 + weeks) // (2 * weeks) AS DECIMAL(18,0))
              * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(10,3))
       END AS promo_pct
FROM counts
"""
