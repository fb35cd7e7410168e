"""Daily rows to weekly product rows.

The weekly label is a vote of daily rows: a product-week is a promotion week
(``P``) only when it has more ``P`` rows than ``R`` rows; ties, including
0-0, are regular (``R``).  Only the measure matching the label is kept, so
weekly totals need not reconcile with daily totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.config import DEFAULT_CONFIG, PipelineConfig
from promolift.functions.columns import pad_product_id
from promolift.sources.tables import SALES_COLUMNS

WEEK_KEYS = ["id", "category", "year", "week"]
WEEKLY_COLUMNS = [*WEEK_KEYS, "p_count", "r_count", "type", "promo_units", "reg_units"]


def pad_ids(daily: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The eight sales columns with ``id`` restored to a zero-padded code."""
    return daily.select(
        pad_product_id("id", config.id_width).alias("id"), *SALES_COLUMNS[1:]
    )


def weekly_sums(padded: DataFrame) -> DataFrame:
    """Per product-week: P and R row counts and both unit sums over all rows.

    NULL keys form their own groups.  Spark combines map-side before the
    shuffle, so a product holding a large share of the daily rows sends at
    most one partial row per key and map task.
    """
    return padded.groupBy(*WEEK_KEYS).agg(
        F.count_if(F.col("type") == "P").alias("p_count"),
        F.count_if(F.col("type") == "R").alias("r_count"),
        F.sum("promo_units").cast("bigint").alias("daily_promo_units"),
        F.sum("reg_units").cast("bigint").alias("daily_reg_units"),
    )


def majority_type(p_count: Column, r_count: Column) -> Column:
    return F.when(p_count > r_count, F.lit("P")).otherwise(F.lit("R"))


def masked_units(sums: DataFrame) -> DataFrame:
    """Label each week by the row vote and keep only the matching measure."""
    label = majority_type(F.col("p_count"), F.col("r_count"))
    zero = F.lit(0).cast("bigint")
    return sums.select(
        *WEEK_KEYS,
        "p_count",
        "r_count",
        label.alias("type"),
        F.when(label == "P", F.col("daily_promo_units")).otherwise(zero).alias("promo_units"),
        F.when(label == "R", F.col("daily_reg_units")).otherwise(zero).alias("reg_units"),
    )


def weekly_rollup(daily: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (id, category, year, week) with counts, label and kept units."""
    return masked_units(weekly_sums(pad_ids(daily, config)))


def weekly_units_discarded(daily: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per product-week, the daily units that the weekly vote throws away."""
    sums = weekly_sums(pad_ids(daily, config))
    label = majority_type(F.col("p_count"), F.col("r_count"))
    dp = F.coalesce(F.col("daily_promo_units"), F.lit(0).cast("bigint"))
    dr = F.coalesce(F.col("daily_reg_units"), F.lit(0).cast("bigint"))
    kept = F.when(label == "P", dp).otherwise(dr)
    return sums.select(
        *WEEK_KEYS,
        label.alias("type"),
        dp.alias("daily_promo_units"),
        dr.alias("daily_reg_units"),
        kept.alias("kept_units"),
        (dp + dr - kept).alias("discarded_units"),
    )


def mixed_type_weeks(daily: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Product-weeks whose daily rows mix P and R labels or carry other labels."""
    padded = pad_ids(daily, config)
    t = F.col("type")
    sums = padded.groupBy(*WEEK_KEYS).agg(
        F.count_if(t == "P").alias("p_count"),
        F.count_if(t == "R").alias("r_count"),
        F.count_if(t.isNull() | ~t.isin("P", "R")).alias("other_count"),
    )
    return sums.where(
        ((F.col("p_count") > 0) & (F.col("r_count") > 0)) | (F.col("other_count") > 0)
    ).select(
        *WEEK_KEYS,
        "p_count",
        "r_count",
        "other_count",
        majority_type(F.col("p_count"), F.col("r_count")).alias("type"),
        (F.col("p_count") == F.col("r_count")).cast("int").alias("tie"),
    )


# Reference SQL (DuckDB dialect) over a ``daily_sales`` view for the
# operators of this module; the tests compare the Spark results with it.
_PADDED_ID = "lpad(CAST(id AS VARCHAR), CAST(greatest(length(CAST(id AS VARCHAR)), 4) AS INTEGER), '0')"

# The daily rows with product codes restored; a reference for ``pad_ids``.
PADDED_DAILY_SALES_SQL = f"""
SELECT {_PADDED_ID} AS id,
       category, date, type, promo_units, reg_units, year, week
FROM daily_sales
"""

# The weekly rollup of ``daily_sales`` in SQL; a reference for ``weekly_rollup``.
WEEKLY_ROLLUP_SQL = f"""
WITH sums AS (
  SELECT {_PADDED_ID} AS id,
         category, year, week,
         COUNT(CASE WHEN type = 'P' THEN 1 END) AS p_count,
         COUNT(CASE WHEN type = 'R' THEN 1 END) AS r_count,
         CAST(sum(promo_units) AS BIGINT) AS promo_sum,
         CAST(sum(reg_units) AS BIGINT) AS reg_sum
  FROM daily_sales
  GROUP BY 1, 2, 3, 4
)
SELECT id, category, year, week, p_count, r_count,
       CASE WHEN p_count > r_count THEN 'P' ELSE 'R' END AS type,
       CASE WHEN p_count > r_count THEN promo_sum ELSE CAST(0 AS BIGINT) END AS promo_units,
       CASE WHEN p_count > r_count THEN CAST(0 AS BIGINT) ELSE reg_sum END AS reg_units
FROM sums
"""

# Units the weekly vote discards; a reference for ``weekly_units_discarded``.
WEEKLY_UNITS_DISCARDED_SQL = f"""
WITH sums AS (
  SELECT {_PADDED_ID} AS id, category, year, week,
         COUNT(CASE WHEN type = 'P' THEN 1 END) AS p_count,
         COUNT(CASE WHEN type = 'R' THEN 1 END) AS r_count,
         CAST(coalesce(sum(promo_units), 0) AS BIGINT) AS dp,
         CAST(coalesce(sum(reg_units), 0) AS BIGINT) AS dr
  FROM daily_sales
  GROUP BY 1, 2, 3, 4
)
SELECT id, category, year, week,
       CASE WHEN p_count > r_count THEN 'P' ELSE 'R' END AS type,
       dp AS daily_promo_units, dr AS daily_reg_units,
       CASE WHEN p_count > r_count THEN dp ELSE dr END AS kept_units,
       dp + dr - CASE WHEN p_count > r_count THEN dp ELSE dr END AS discarded_units
FROM sums
"""

# Product-weeks mixing P and R rows or carrying other labels; a reference for ``mixed_type_weeks``.
MIXED_TYPE_WEEKS_SQL = f"""
WITH g AS (
  SELECT {_PADDED_ID} AS id, category, year, week,
         COUNT(CASE WHEN type = 'P' THEN 1 END) AS p_count,
         COUNT(CASE WHEN type = 'R' THEN 1 END) AS r_count,
         COUNT(CASE WHEN type IS NULL OR type NOT IN ('P', 'R') THEN 1 END) AS other_count
  FROM daily_sales
  GROUP BY 1, 2, 3, 4
)
SELECT id, category, year, week, p_count, r_count, other_count,
       CASE WHEN p_count > r_count THEN 'P' ELSE 'R' END AS type,
       CASE WHEN p_count = r_count THEN 1 ELSE 0 END AS tie
FROM g
WHERE (p_count > 0 AND r_count > 0) OR other_count > 0
"""
