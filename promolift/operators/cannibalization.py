"""Category-week promotion shares and the cannibalization label.

A regular week is cannibalized (``D``) when at least a fifth of the products
selling in its category that week are on promotion.  The share is computed
once per category-week with an aggregate (combined map-side) and attached
with a left join, instead of a window over each category-week: the share
table is tiny next to the weekly rows, and a very large category cannot pile
its rows into one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.config import DEFAULT_CONFIG, PipelineConfig
from promolift.functions.columns import decimal_ratio
from promolift.functions.types import CAT_SHARE
from promolift.operators.weekly import WEEKLY_ROLLUP_SQL

CATEGORY_WEEK = ["category", "year", "week"]
SHARE_COLUMNS = ["category_p_count", "category_all_count", "cat_week_promo_pct"]


def category_week_promo_share(weekly: DataFrame) -> DataFrame:
    """One row per non-NULL (category, year, week): P rows, all rows, share."""
    keyed = weekly.where(
        F.col("category").isNotNull() & F.col("year").isNotNull() & F.col("week").isNotNull()
    )
    agg = keyed.groupBy(*CATEGORY_WEEK).agg(
        F.count_if(F.col("type") == "P").alias("category_p_count"),
        F.count(F.lit(1)).alias("category_all_count"),
    )
    return agg.withColumn(
        "cat_week_promo_pct",
        decimal_ratio(F.col("category_p_count"), F.col("category_all_count"), 13, 23),
    )


def at_least_share(p_count, all_count, threshold: Decimal):
    """Exact ``p_count / all_count >= threshold`` without rounding."""
    return p_count.cast("decimal(20,0)") >= F.lit(threshold) * all_count.cast("decimal(20,0)")


def cannibalization_label(
    weekly: DataFrame,
    config: PipelineConfig = DEFAULT_CONFIG,
    shares: DataFrame | None = None,
) -> DataFrame:
    """Attach the category-week counts to R rows and derive ``type_2``.

    ``shares`` may be passed when they were computed already, or when ``weekly``
    holds only some of the products.  Adaptive execution picks the join by the
    measured size of the share table.
    """
    if shares is None:
        shares = category_week_promo_share(weekly)
    joined = weekly.join(shares, on=CATEGORY_WEEK, how="left")
    is_p = F.col("type") == "P"
    share_cols = [
        F.when(~is_p, F.col(c)).alias(c) if c != "cat_week_promo_pct"
        else F.when(~is_p, F.col(c)).cast(CAT_SHARE).alias(c)
        for c in SHARE_COLUMNS
    ]
    d_week = at_least_share(
        F.col("category_p_count"), F.col("category_all_count"), config.cannibalization_threshold
    )
    type_2 = F.when(is_p, F.lit("P")).when(d_week, F.lit("D")).otherwise(F.lit("R"))
    keep = [c for c in weekly.columns]
    return joined.select(*keep, *share_cols, type_2.alias("type_2"))


def _share_sql(weekly_sql: str, flag: bool) -> str:
    """Category-week shares over a weekly rollup query; the share is rounded
    half up to 13 places with integer arithmetic (DuckDB dialect)."""
    flag_column = ",\n       CASE WHEN pct >= 0.2 THEN 1 ELSE 0 END AS cannibalizing" if flag else ""
    return f"""
WITH weekly AS ({weekly_sql}),
counts AS (
  SELECT category, year, week,
         COUNT(CASE WHEN type = 'P' THEN 1 END) AS category_p_count,
         count(*) AS category_all_count
  FROM weekly
  WHERE category IS NOT NULL AND year IS NOT NULL AND week IS NOT NULL
  GROUP BY category, year, week
),
shares AS (
  SELECT *,
         (CAST(category_p_count AS HUGEINT) * 20000000000000 + category_all_count)
           // (2 * category_all_count) AS scaled
  FROM counts
)
SELECT category, year, week, category_p_count, category_all_count, pct AS cat_week_promo_pct{flag_column}
FROM (SELECT *, CAST(scaled * CAST(0.0000000000001 AS DECIMAL(14,13)) AS DECIMAL(23,13)) AS pct FROM shares) AS s
"""


# Category-week promotion shares of the daily rollup, in SQL; a reference for
# ``category_week_promo_share``, and with the threshold flag for the streaming job.
CATEGORY_WEEK_SHARE_SQL = _share_sql(WEEKLY_ROLLUP_SQL, flag=False)
CATEGORY_WEEK_SHARE_FLAG_SQL = _share_sql(WEEKLY_ROLLUP_SQL, flag=True)
