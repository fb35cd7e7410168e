"""Baseline variant that measures neighbour distance in calendar weeks.

Neighbours are chosen as in the row-based baseline (the latest clean week and
the clean weeks around it), but a neighbour's distance is the number of ISO
weeks between the two rows, so a clean week on the far side of a sales gap
weighs less than an adjacent one.  Components and weights round as in the
row-based estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.config import DEFAULT_CONFIG, PipelineConfig
from promolift.functions.calendar import iso_week_ordinal
from promolift.operators.baseline import neighbor_structs, series_position, with_baseline_values


def calendar_distance_baseline(labelled: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    k = config.neighbors
    positioned = series_position(labelled).withColumn("_ord", iso_week_ordinal("year", "week"))
    df = with_baseline_values(neighbor_structs(positioned, k, "_ord"), k, "_ord")
    return df.select(
        "id", "category", "year", "week", "type_2", "reg_units", "id_row_num",
        (F.col("_ord") - F.col("_up_1.pos")).alias("calendar_distance_up_1"),
        (F.col("_ord") - F.col("_down_1.pos")).alias("calendar_distance_down_1"),
        "pre_wma", "post_wma", "estimated_reg_units",
    )
