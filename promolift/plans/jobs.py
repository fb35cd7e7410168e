"""Runnable jobs of the promotion baseline pipeline.

Each job takes a SparkSession and the folder holding the input tables
(``daily_sales``, ``weekly_sales``, ``sales_feed`` as Parquet) and returns a
DataFrame.  Jobs that store results write under the session's shared
checkpoint folder, in a working folder derived from the job name and input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolift.operators.baseline import clean_week_neighbors as neighbors_of
from promolift.operators.baseline import estimate_baseline
from promolift.operators.cannibalization import cannibalization_label
from promolift.operators.cannibalization import category_week_promo_share as category_week_promo_share_of
from promolift.operators.metrics import product_promo_share as promo_share_of
from promolift.operators.metrics import product_weekly_metrics as metrics_of
from promolift.operators.weekly import pad_ids
from promolift.operators.weekly import weekly_rollup as rollup_of
from promolift.plans.promotion import RESULT_COLUMNS, baseline_from_weekly
from promolift.plans.staged import run_promotion_baseline, weekly_once
from promolift.sinks.store import job_dir, preview_stage as preview_of, read_stage, write_stage
from promolift.sources.csv_feed import ingest_sales_csv as ingest_of
from promolift.sources.tables import read_daily_sales, read_sales_feed

KEYS = ["id", "category", "year", "week"]


def _weekly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rollup_of(read_daily_sales(spark, sf_dir))


def _weekly_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    return weekly_once(spark, read_daily_sales(spark, sf_dir), job_dir(spark, "weekly_once", sf_dir))


def _final(spark: SparkSession, sf_dir: str) -> DataFrame:
    return baseline_from_weekly(_weekly_once(spark, sf_dir))


def pad_product_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily rows with product codes restored to four characters."""
    return pad_ids(read_daily_sales(spark, sf_dir))


def weekly_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One labelled row per product, category and ISO week."""
    return _weekly(spark, sf_dir)


def product_weekly_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly rows with promotion share, high-volume count and moving sum."""
    return metrics_of(_weekly(spark, sf_dir))


def cannibalization_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly rows labelled P, D (cannibalized) or R."""
    labelled = cannibalization_label(_weekly_once(spark, sf_dir))
    return labelled.select(
        *KEYS, "type", "promo_units", "reg_units",
        "category_p_count", "category_all_count", "cat_week_promo_pct", "type_2",
    )


def baseline_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inverse-distance weighted baseline of every weekly row."""
    base = estimate_baseline(cannibalization_label(_weekly_once(spark, sf_dir)))
    return base.select(
        *KEYS, "type_2", "reg_units", "id_row_num", "pre_wma", "post_wma", "estimated_reg_units"
    )


def promo_run_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run bounds, sizes and boundary markers of every weekly row."""
    return _final(spark, sf_dir).select(
        *KEYS, "type_2", "id_row_num", "flag", "b0", "f0", "window_size",
        "window_frame", "window_start", "window_end",
    )


def lifted_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seasonally lifted and redistributed baseline of every weekly row."""
    return _final(spark, sf_dir).select(
        *KEYS, "type_2", "window_size", "up_degree", "up_degree_2", "promo_weight",
        "estimated_reg_units", "estimated_reg_units_2",
    )


def promotion_baseline_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole job from daily sales, every stage stored; the final result."""
    workdir = job_dir(spark, "promotion_baseline_run", sf_dir)
    final = run_promotion_baseline(spark, read_daily_sales(spark, sf_dir), workdir)
    return final.select(*RESULT_COLUMNS)


def ingest_sales_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed daily rows from raw export lines; bad lines go to a quarantine."""
    workdir = job_dir(spark, "ingest_sales_csv", sf_dir)
    rows, quarantine = ingest_of(read_sales_feed(spark, sf_dir))
    write_stage(quarantine, f"{workdir}/quarantine")
    write_stage(rows, f"{workdir}/daily")
    return read_stage(spark, f"{workdir}/daily")


def promotion_baseline_from_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole job starting from raw export lines instead of typed rows."""
    workdir = job_dir(spark, "promotion_baseline_from_csv", sf_dir)
    rows, quarantine = ingest_of(read_sales_feed(spark, sf_dir))
    write_stage(quarantine, f"{workdir}/quarantine")
    write_stage(rows, f"{workdir}/daily")
    daily = read_stage(spark, f"{workdir}/daily")
    final = run_promotion_baseline(spark, daily, workdir)
    return final.select(
        *KEYS, "type", "promo_units", "reg_units", "type_2", "estimated_reg_units",
        "window_size", "up_degree_2", "promo_weight", "estimated_reg_units_2",
    )


def write_stage_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The weekly stage written twice to one target and read back."""
    target = f"{job_dir(spark, 'write_stage_overwrite', sf_dir)}/weekly"
    weekly = _weekly(spark, sf_dir)
    write_stage(weekly, target)
    write_stage(weekly, target)
    return read_stage(spark, target)


def preview_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First 1000 final rows of product 0007 in 2018-2019, in series order."""
    return preview_of(
        _final(spark, sf_dir),
        columns=[*KEYS, "type_2", "estimated_reg_units", "estimated_reg_units_2"],
        ids=["0007"],
        years=[2018, 2019],
        limit=1000,
    )


def category_week_promo_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category-week: products on promotion, products selling, and the share."""
    return category_week_promo_share_of(_weekly(spark, sf_dir))


def product_promo_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product: selling weeks, promotion weeks and their share."""
    return promo_share_of(_weekly(spark, sf_dir))


def clean_week_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Positions and units of each row's eight baseline neighbours."""
    df = neighbors_of(cannibalization_label(_weekly_once(spark, sf_dir)))
    r = range(1, 5)
    return df.select(
        *KEYS, "id_row_num", "grp",
        *[f"up_pos_{i}" for i in r], *[f"down_pos_{i}" for i in r],
        *[f"up_units_{i}" for i in r], *[f"down_units_{i}" for i in r],
        "distance_up_1", "distance_up_4", "distance_down_1", "distance_down_4",
    )


def baseline_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rounded inverse-distance components and weights of each row."""
    base = estimate_baseline(cannibalization_label(_weekly_once(spark, sf_dir)))
    r = range(1, 5)
    return base.select(
        *KEYS, "component_up_1", "component_up_4", "component_down_1", "component_down_4",
        *[f"weight_up_{i}" for i in r], *[f"weight_down_{i}" for i in r],
    )

