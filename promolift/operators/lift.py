"""Seasonal lift of long promotion runs.

Baselines of promotion weeks come from nearby regular weeks, which for a long
promotion often lie in the off season.  For a run of at least ``min_run``
weeks with frame weeks at ``b0`` and ``f0``, the lift factor is the frames'
actual regular units over their estimated units, rounded to 3 places and
floored at 1 (NULL unless all four values are above 0, which also means 1).
The run's lifted baseline total is then redistributed over its weeks by each
week's share of the run's promotion units.

Frame values come from the run's own frame weeks through null-skipping
window offsets; run totals from a window keyed by ``(id, f0)``, which reuses
the ``id`` partitioning (a local sort, no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.config import DEFAULT_CONFIG, PipelineConfig
from promolift.functions.columns import (
    from_scaled,
    ignore_nulls_offset,
    running,
    scaled_round_div,
    series_window,
)
from promolift.functions.types import FINAL, UNITS_2


def _is_p() -> Column:
    return F.col("type_2") == "P"


def _long_run(config: PipelineConfig) -> Column:
    return F.col("window_size") >= config.min_run


def _pair() -> Column:
    return F.struct(
        F.col("reg_units").alias("reg"),
        F.col("estimated_reg_units").alias("est"),
        F.col("_est_h").alias("est_h"),
    )


def frame_input_columns() -> dict[str, Column]:
    """Frame-week pairs (window_frame rows) and flag-row pairs, before the windows."""
    return {
        "_frame_pair": F.when(F.col("window_frame") == 1, _pair()),
        "_flag_pair": F.when(F.col("flag") == 1, _pair()),
    }


def frame_window_columns() -> dict[str, Column]:
    w = series_window()
    return {
        "_next_frame": ignore_nulls_offset("lead", "_frame_pair", 1).over(w),
        "_left": F.last("_flag_pair", ignorenulls=True).over(running(w)),
        "_right": ignore_nulls_offset("lead", "_flag_pair", 1).over(w),
        "grp_2": F.sum(
            F.when((F.col("window_frame") == 1) & F.col("reg_units").isNotNull(), F.lit(1))
        ).over(running(w)).cast("bigint"),
    }


def lift_factor_columns(config: PipelineConfig = DEFAULT_CONFIG) -> tuple[dict, dict]:
    """``up_degree`` (thousandths) from the run's own frames, then the applied factor."""
    ok = (
        f"window_size >= {config.min_run} AND _left.reg > 0 AND _right.reg > 0 "
        "AND _left.est_h > 0 AND _right.est_h > 0"
    )
    # (r1 + r2) / ((e1 + e2) / 100) in thousandths, half away from zero (all positive).
    ratio = "(200000 * (_left.reg + _right.reg) + (_left.est_h + _right.est_h)) div (2 * (_left.est_h + _right.est_h))"
    floor_th = int(config.lift_floor * 1000)
    up = F.expr(f"CASE WHEN {ok} THEN {ratio} END")
    applied = F.expr(
        f"CASE WHEN window_size >= {config.min_run} THEN greatest(coalesce(_up_th, {floor_th}), {floor_th}) END"
    )
    return {"_up_th": up}, {"_up2_th": applied}


def run_total_columns(config: PipelineConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Per run ``(id, f0)``: promotion units and lifted baselines of its P rows."""
    by_run = Window.partitionBy("id", "f0")
    long_run = _long_run(config)
    return {
        "_run_promo_units": F.when(long_run, F.sum(F.when(_is_p(), F.col("promo_units"))).over(by_run)),
        "_run_lifted_5": F.when(long_run, F.sum(F.when(_is_p(), F.col("_lifted_5"))).over(by_run)),
    }


def final_columns(config: PipelineConfig = DEFAULT_CONFIG) -> tuple[dict, dict]:
    long_run = _long_run(config)
    weight_th = scaled_round_div("promo_units", "_run_promo_units", 3)
    first = {
        "_weight_th": F.when(long_run, weight_th),
        "window_sum_lifted_estimated_units_raw": from_scaled("_run_lifted_5", 5, 27),
    }
    weight = from_scaled("_weight_th", 3, 10)
    final = F.when(
        long_run, F.col("window_sum_lifted_estimated_units_raw") * weight
    ).otherwise(F.col("estimated_reg_units").cast(UNITS_2))
    return first, {"promo_weight": weight, "estimated_reg_units_2": final.cast(FINAL)}


def lift_detail_columns() -> dict[str, Column]:
    """Frame report columns, as projections of the frame structs."""
    frame = F.col("window_frame") == 1
    return {
        "window_frame_reg_units_up": F.when(frame, F.col("reg_units")),
        "window_frame_reg_units_down": F.when(frame, F.col("_next_frame").reg),
        "window_frame_estimated_units_up": F.when(frame, F.col("estimated_reg_units")),
        "window_frame_estimated_units_down": F.when(frame, F.col("_next_frame").est),
        "window_frame_reg_units_1": F.col("_left").reg,
        "window_frame_reg_units_2": F.col("_right").reg,
        "window_frame_estimated_units_1": F.col("_left").est,
        "window_frame_estimated_units_2": F.col("_right").est,
    }


def lift_core(runs: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add lift factor, promotion weight and final answer (frame structs kept).

    Factors, weights and lifted amounts are exact scaled integers inside the
    plan (thousandths, and 10**-5 units for lifted baselines); they become the
    published decimal types only in the final projection.
    """
    long_run = _long_run(config)
    if "_est_h" not in runs.columns:
        runs = runs.withColumn("_est_h", (F.col("estimated_reg_units") * 100).cast("bigint"))
    df = runs.withColumns(frame_input_columns()).withColumns(frame_window_columns())
    df = df.withColumns(
        {"_left": F.when(long_run, F.col("_left")), "_right": F.when(long_run, F.col("_right"))}
    )
    up, applied = lift_factor_columns(config)
    df = df.withColumns(up).withColumns(applied)
    df = df.withColumn("_lifted_5", F.expr("_est_h * coalesce(_up2_th, 1000)"))
    df = df.withColumns(run_total_columns(config))
    first, final = final_columns(config)
    df = df.withColumns(first).withColumns(final)
    return df.withColumns(
        {
            "up_degree": from_scaled("_up_th", 3, 10),
            "up_degree_2": from_scaled("_up2_th", 3, 10),
            "lifted_estimated_reg_units_raw": from_scaled("_lifted_5", 5, 29),
        }
    )


def lift_baseline(runs: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Frame pairs, frame values, lift factor, promotion weights and final answer."""
    df = lift_core(runs, config)
    return df.withColumns(lift_detail_columns())
