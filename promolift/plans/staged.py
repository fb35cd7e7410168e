"""The promotion baseline job with every stage stored.

Stages are written in order and each later step reads the stored copy, so a
lost executor only recomputes work since the last stored stage:

1. padded daily rows (one scan, no shuffle);
2. weekly rollup (map-side combined aggregate, one shuffle);
3. every weekly-grain stage as one plan from the stored weekly table: the
   category-week shares are aggregated from four columns of it and joined back;
   then one shuffle on ``id`` feeds all product windows;
4. the metrics, labelled, baseline and run stages, which are column prefixes
   of the final table, are written as projections of the stored final table,
   reading only their columns.

Each write replaces the stage's previous result (see ``sinks.store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolift.config import DEFAULT_CONFIG, PipelineConfig
from promolift.operators.weekly import WEEKLY_COLUMNS, masked_units, pad_ids, weekly_rollup, weekly_sums
from promolift.plans.promotion import baseline_from_weekly, stage_columns
from promolift.sinks.store import store_and_reload, write_stage

STAGES = ["daily_padded", "weekly", "metrics", "labelled", "baseline", "runs", "final"]


def weekly_stages(
    spark: SparkSession,
    weekly: DataFrame,
    workdir: str,
    config: PipelineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Store metrics through final stages from a stored weekly table."""
    final = store_and_reload(spark, baseline_from_weekly(weekly, config), f"{workdir}/final")
    cols = stage_columns(config.neighbors)
    for stage in ("metrics", "labelled", "baseline", "runs"):
        write_stage(final.select(*cols[stage]), f"{workdir}/{stage}")
    return final


def run_promotion_baseline(
    spark: SparkSession,
    daily: DataFrame,
    workdir: str,
    config: PipelineConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the whole job, storing every stage under ``workdir``; returns the final stage."""
    padded = store_and_reload(spark, pad_ids(daily, config), f"{workdir}/daily_padded")
    weekly = store_and_reload(spark, masked_units(weekly_sums(padded)), f"{workdir}/weekly")
    return weekly_stages(spark, weekly.select(*WEEKLY_COLUMNS), workdir, config)


def weekly_once(spark: SparkSession, daily: DataFrame, workdir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The weekly rollup, stored, so that labels and shares both read it and not the daily rows."""
    return store_and_reload(spark, weekly_rollup(daily, config), f"{workdir}/weekly")
