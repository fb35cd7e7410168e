"""The promotion baseline pipeline as one lazy DataFrame plan.

``promotion_baseline`` chains every stage from weekly rows to the final
redistributed baseline.  The category-week share join runs first, so every
product window that follows shares one shuffle on ``id`` and one sort per
series.  Windows run in four passes over narrow rows (positions and metrics;
neighbours and run bounds; frame weeks; run totals), and the wide report
columns of each stage are computed once, in the final projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from promolift.config import DEFAULT_CONFIG, PipelineConfig
from promolift.operators.baseline import (
    baseline_detail_columns,
    clean_struct,
    neighbor_side_columns,
    neighbor_window_columns,
    position_columns,
    with_baseline_values,
)
from promolift.operators.cannibalization import SHARE_COLUMNS, cannibalization_label
from promolift.operators.lift import lift_core, lift_detail_columns
from promolift.operators.metrics import metric_columns
from promolift.operators.runs import (
    flag_columns,
    marker_columns,
    promo_run_markers_cross_series,
    run_bound_columns,
    run_window_columns,
)
from promolift.operators.weekly import WEEKLY_COLUMNS, weekly_rollup
from pyspark.sql import functions as F


def stage_columns(k: int = 4) -> dict[str, list[str]]:
    """Columns of each stored stage; every stage keeps the earlier columns."""
    r = range(1, k + 1)
    weekly = list(WEEKLY_COLUMNS)
    metrics = weekly + ["promo_pct", "gt_900_week_count", "units_8_week_sum"]
    labelled = metrics + SHARE_COLUMNS + ["type_2"]
    baseline = (
        labelled
        + ["id_row_num"]
        + [f"lag_{i}_up_row_num" for i in r]
        + [f"lag_{i}_up_reg_units" for i in r]
        + [f"lag_{i}_down_row_num" for i in r]
        + [f"lag_{i}_down_reg_units" for i in r]
        + ["grp", "grp2"]
        + [f"distance_up_{i}" for i in r]
        + [f"distance_down_{i}" for i in r]
        + [f"reg_units_{i}_up" for i in r]
        + [f"reg_units_{i}_down" for i in r]
        + [f"component_up_{i}" for i in r]
        + [f"component_down_{i}" for i in r]
        + [f"weight_up_{i}" for i in r]
        + [f"weight_down_{i}" for i in r]
        + ["pre_wma", "post_wma", "estimated_reg_units"]
    )
    runs = baseline + ["flag", "b0", "f0", "window_size", "window_frame", "window_start", "window_end"]
    final = runs + [
        "window_frame_reg_units_up",
        "window_frame_reg_units_down",
        "window_frame_estimated_units_up",
        "window_frame_estimated_units_down",
        "grp_2",
        "window_frame_reg_units_1",
        "window_frame_reg_units_2",
        "window_frame_estimated_units_1",
        "window_frame_estimated_units_2",
        "up_degree",
        "up_degree_2",
        "promo_weight",
        "lifted_estimated_reg_units_raw",
        "window_sum_lifted_estimated_units_raw",
        "estimated_reg_units_2",
    ]
    return {
        "weekly": weekly,
        "metrics": metrics,
        "labelled": labelled,
        "baseline": baseline,
        "runs": runs,
        "final": final,
    }


def baseline_from_weekly(
    weekly: DataFrame,
    config: PipelineConfig = DEFAULT_CONFIG,
    shares: DataFrame | None = None,
) -> DataFrame:
    """Every stage after the weekly rollup, as one plan; 92 columns in stage order."""
    return baseline_from_labelled(cannibalization_label(weekly.select(*WEEKLY_COLUMNS), config, shares), config)


def baseline_from_labelled(labelled: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every stage after the cannibalization label, whoever set ``type_2``."""
    k = config.neighbors
    # Pass 1: positions, clean-week counts and the product metrics.
    df = labelled.withColumns({**position_columns(), **metric_columns(config)})
    # Pass 2: neighbours of the latest clean week and the run bounds.
    df = df.withColumns({"_clean_v": clean_struct(), **flag_columns()})
    df = df.withColumns({**neighbor_window_columns(k), **run_window_columns()})
    df = df.withColumns({**neighbor_side_columns(k), **run_bound_columns()})
    df = with_baseline_values(df, k)
    if config.cross_series_markers:
        df = promo_run_markers_cross_series(df)
    else:
        df = df.withColumns(marker_columns(F.col("_prev_flag"), F.col("_next_flag")))
    # Passes 3 and 4: frame weeks, then run totals keyed by (id, f0).
    df = lift_core(df, config)
    df = df.withColumns({**baseline_detail_columns(k), **lift_detail_columns()})
    return df.select(*stage_columns(k)["final"])


def promotion_baseline(daily: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily sales to the final lifted baseline table (all stage columns)."""
    return baseline_from_weekly(weekly_rollup(daily, config), config)


# Columns of the end-to-end result as published to users.
RESULT_COLUMNS = [
    "id", "category", "year", "week", "type", "promo_units", "reg_units",
    "promo_pct", "gt_900_week_count", "units_8_week_sum", "cat_week_promo_pct",
    "type_2", "estimated_reg_units", "window_size", "up_degree_2", "promo_weight",
    "estimated_reg_units_2",
]

# The result without what depends on every product of a category-week.
BASELINE_COLUMNS = [
    "id", "category", "year", "week", "type", "promo_units", "reg_units", "type_2", "estimated_reg_units",
    "window_size", "up_degree_2", "promo_weight", "estimated_reg_units_2",
]


def select_result(final: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return final.select(*(columns or RESULT_COLUMNS))
