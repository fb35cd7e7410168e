"""Approximate aggregates with bounded error.

Distinct products per category-week use HyperLogLog++ sketches (a few KB per
group, merged map-side); weekly unit quantiles use Spark's streaming
quantile summaries.  Heavy hitters need no sketch on Spark: a per-product
sum is combined map-side, so its shuffle carries one partial row per product
and task however skewed the products are, and the totals are exact (an error
of zero is within any bound).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.config import DEFAULT_CONFIG, PipelineConfig
from promolift.functions.columns import pad_product_id, units

# Relative standard deviation of the distinct-count sketch (2**14 registers).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_products_per_category_week(daily: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = daily.where(
        F.col("id").isNotNull() & F.col("category").isNotNull()
        & F.col("year").isNotNull() & F.col("week").isNotNull()
    )
    return rows.groupBy("category", "year", "week").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("products_est")
    )


def approx_weekly_units_quantiles(weekly: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = weekly.withColumn("units", units()).where(
        F.col("category").isNotNull() & F.col("units").isNotNull()
    )
    q = F.percentile_approx("units", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "category", "rows",
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_products_by_units(
    daily: DataFrame, share: float = 0.01, config: PipelineConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Products whose units are at least ``share`` of all units."""
    rows = daily.where(F.col("id").isNotNull()).select(
        "id",
        (F.coalesce(F.col("promo_units"), F.lit(0)).cast("bigint")
         + F.coalesce(F.col("reg_units"), F.lit(0)).cast("bigint")).alias("units"),
    )
    per_id = rows.groupBy("id").agg(F.sum("units").alias("total"))
    grand_total = rows.agg(F.sum("units")).scalar()
    hot = per_id.where(F.col("total") >= F.lit(share) * grand_total)
    return hot.select(
        pad_product_id("id", config.id_width).alias("id"), F.col("total").cast("double").alias("units_est")
    )
