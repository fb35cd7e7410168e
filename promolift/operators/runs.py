"""Promotion runs: maximal stretches of consecutive P rows in a series.

``flag`` is 1 on non-promotion rows (``R`` or ``D``); a ``D`` row ends a
run.  ``b0``/``f0`` are the nearest flag-1 positions at or before / at or
after a row, so a run's frame weeks sit at ``b0`` and ``f0`` and its size is
``f0 - b0 - 1``.  A run touching a series end has a NULL size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.functions.columns import ignore_nulls_offset, running, series_window


def flag_columns() -> dict[str, Column]:
    """``flag`` (1 on non-promotion rows) and its position, before the run windows."""
    non_p = F.col("type_2") != "P"
    return {
        "flag": F.when(non_p, F.lit(1)).otherwise(F.lit(0)),
        "_flag_pos": F.when(non_p, F.col("id_row_num")),
    }


def run_window_columns() -> dict[str, Column]:
    """Window inputs of bounds and markers; all share the series window."""
    w = series_window()
    return {
        "b0": F.max("_flag_pos").over(running(w)),
        "_next_flag_pos": ignore_nulls_offset("lead", "_flag_pos", 1).over(w),
        "_prev_flag": F.lag("flag", 1).over(w),
        "_next_flag": F.lead("flag", 1).over(w),
    }


def run_bound_columns() -> dict[str, Column]:
    f0 = F.coalesce(F.col("_flag_pos"), F.col("_next_flag_pos"))
    size = F.when(f0 == F.col("b0"), F.lit(0).cast("bigint")).otherwise(f0 - F.col("b0") - 1)
    return {"f0": f0, "window_size": size}


def promo_run_bounds(baseline: DataFrame) -> DataFrame:
    """Add ``flag``, ``b0``, ``f0`` and ``window_size`` (and marker inputs)."""
    df = baseline.withColumns(flag_columns()).withColumns(run_window_columns())
    return df.withColumns(run_bound_columns())


def marker_columns(prev_flag: Column, next_flag: Column) -> dict[str, Column]:
    flag = F.col("flag")
    frame = (flag == 1) & ((prev_flag == 0) | (next_flag == 0))
    start = (flag == 0) & (prev_flag == 1)
    end = (flag == 0) & (next_flag == 1)
    one, zero = F.lit(1), F.lit(0)
    return {
        "window_frame": F.when(frame, one).otherwise(zero),
        "window_start": F.when(start, one).otherwise(zero),
        "window_end": F.when(end, one).otherwise(zero),
    }


def promo_run_markers(runs: DataFrame) -> DataFrame:
    """0/1 markers from each row's previous and next row in the same series."""
    if "_prev_flag" not in runs.columns:
        w = series_window()
        runs = runs.withColumns({"_prev_flag": F.lag("flag", 1).over(w), "_next_flag": F.lead("flag", 1).over(w)})
    return runs.withColumns(marker_columns(F.col("_prev_flag"), F.col("_next_flag")))


def promo_run_markers_cross_series(runs: DataFrame) -> DataFrame:
    """Markers where series ends see the neighbouring product's rows.

    Products are ordered by padded id ascending, NULL last.  A series' first
    row takes the previous product's last row as predecessor, and its last
    row takes the previous product's first row as successor; inside a series
    rows use their own neighbours.

    The previous product is found without a global window over the data: one
    row per product is range-partitioned by id, ``lag`` runs within each
    partition, and a partition's first product takes its predecessor from a
    summary with one row per partition.  The partition number is stored with
    the rows, so it doesn't change between reads.
    """
    w = series_window()
    n = F.col("id_row_num")
    ends = runs.groupBy("id").agg(
        F.min_by("flag", "id_row_num").alias("first_flag"),
        F.max_by("flag", "id_row_num").alias("last_flag"),
    )
    order = F.col("id").asc_nulls_last()
    ends = ends.repartitionByRange(order).withColumn("_part", F.spark_partition_id()).checkpoint()
    in_part = Window.partitionBy("_part").orderBy(order)
    ends = ends.withColumns(
        {
            "_row": F.row_number().over(in_part),
            "_before": F.lag(F.struct("first_flag", "last_flag")).over(in_part),
        }
    )
    last = ends.groupBy("_part").agg(F.max_by(F.struct("first_flag", "last_flag"), "_row").alias("_last"))
    last = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_part_before"))
    ends = ends.join(last, "_part")
    before = F.when(F.col("_row") == 1, F.col("_part_before")).otherwise(F.col("_before"))
    prev_first, prev_last = before["first_flag"], before["last_flag"]
    ends = ends.select(
        F.col("id").alias("_end_id"),
        prev_first.alias("_pred_first"),
        prev_last.alias("_pred_last"),
    )
    last_pos = F.max(n).over(Window.partitionBy("id"))
    with_ends = runs.join(ends, runs["id"].eqNullSafe(ends["_end_id"]), "left").drop("_end_id")
    prev_flag = F.when(n == 1, F.col("_pred_last")).otherwise(F.lag("flag", 1).over(w))
    next_flag = F.when(n == last_pos, F.col("_pred_first")).otherwise(F.lead("flag", 1).over(w))
    return with_ends.withColumns(marker_columns(prev_flag, next_flag)).drop("_pred_first", "_pred_last")


def promo_run_summary(runs: DataFrame) -> DataFrame:
    """One row per run: bounds, length, size, promotion units and frame positions."""
    w = series_window()
    n = F.col("id_row_num")
    is_p = F.col("type_2") == "P"
    last_pos = F.max(n).over(Window.partitionBy("id"))
    tagged = runs.withColumns(
        {"_run_start": F.max(F.when(~is_p, n)).over(running(w)), "_last_pos": last_pos}
    )
    p_rows = tagged.where(is_p).withColumn("_run_key", F.coalesce(F.col("_run_start"), F.lit(0)))
    agg = p_rows.groupBy("id", "_run_key").agg(
        F.min(n).alias("first_pos"),
        F.max(n).alias("last_pos"),
        F.min_by(F.col("year"), n).alias("first_year"),
        F.min_by(F.col("week"), n).alias("first_week"),
        F.max_by(F.col("year"), n).alias("last_year"),
        F.max_by(F.col("week"), n).alias("last_week"),
        F.sum("promo_units").cast("bigint").alias("promo_units_total"),
        F.max("_last_pos").alias("_series_len"),
    )
    run_weeks = F.col("last_pos") - F.col("first_pos") + 1
    both_sides = (F.col("first_pos") > 1) & (F.col("last_pos") < F.col("_series_len"))
    return agg.select(
        "id",
        "first_pos",
        "last_pos",
        "first_year",
        "first_week",
        "last_year",
        "last_week",
        run_weeks.alias("run_weeks"),
        F.when(both_sides, run_weeks).alias("window_size"),
        "promo_units_total",
        F.when(F.col("first_pos") > 1, F.col("first_pos") - 1).alias("left_frame_pos"),
        F.when(F.col("last_pos") < F.col("_series_len"), F.col("last_pos") + 1).alias("right_frame_pos"),
    )
