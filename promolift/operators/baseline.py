"""Baseline regular units from the nearest clean regular weeks.

Clean weeks are rows labelled ``R`` after cannibalization.  For each row let
``c`` be the latest clean row at or before it.  The "up" side is ``c`` and
the three clean rows before it; the "down" side is the four clean rows after
``c``.  A row takes an inverse-distance weighted average of each side's
regular units (distance in series rows) and the baseline is their mean.

On a clean row ``c`` is the row itself, at distance 0 and weight 0, so its
up side averages three earlier weeks.  Rows before the series' first clean
week have no ``c`` and no baseline.  A side with fewer than four neighbours,
or a neighbour with NULL units, is NULL.

All neighbours come from null-skipping ``lag``/``lead`` over a struct of
(position, units) set only on clean rows: one sort per series, no self-join.
Window passes carry only these compact structs; the many per-neighbour
report columns (distances, components, weights) are plain projections that
``baseline_detail_columns`` computes once, after the last window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.config import DEFAULT_CONFIG, PipelineConfig
from promolift.functions.columns import from_scaled, ignore_nulls_offset, running, series_window
from promolift.functions.types import UNITS_2, WEIGHT_2


def _clean() -> Column:
    return F.col("type_2") == "R"


def _zero_2() -> Column:
    return F.lit(0).cast(WEIGHT_2)


def position_columns() -> dict[str, Column]:
    """``id_row_num`` (1-based series position) and ``grp`` (clean rows so far)."""
    w = series_window()
    return {
        "id_row_num": F.row_number().over(w).cast("bigint"),
        "grp": F.sum(F.when(_clean(), F.lit(1))).over(running(w)).cast("bigint"),
    }


def series_position(labelled: DataFrame) -> DataFrame:
    return labelled.withColumns(position_columns())


def clean_struct(position: str = "id_row_num") -> Column:
    """(pos, units) on clean rows, NULL elsewhere."""
    return F.when(_clean(), F.struct(F.col(position).alias("pos"), F.col("reg_units").alias("units")))


def neighbor_window_columns(k: int = 4) -> dict[str, Column]:
    """The k previous and k next clean structs of every row (needs ``_clean_v``)."""
    w = series_window()
    cols = {f"_lag_{i}": ignore_nulls_offset("lag", "_clean_v", i).over(w) for i in range(1, k + 1)}
    cols.update(
        {f"_lead_{i}": ignore_nulls_offset("lead", "_clean_v", i).over(w) for i in range(1, k + 1)}
    )
    return cols


def neighbor_side_columns(k: int = 4) -> dict[str, Column]:
    """``_up_i`` / ``_down_i``: the neighbours of the row's latest clean week ``c``."""
    has_c = F.col("grp").isNotNull()
    cols = {}
    for i in range(1, k + 1):
        own = F.col("_clean_v") if i == 1 else F.col(f"_lag_{i - 1}")
        cols[f"_up_{i}"] = F.when(has_c, F.when(_clean(), own).otherwise(F.col(f"_lag_{i}")))
        cols[f"_down_{i}"] = F.when(has_c, F.col(f"_lead_{i}"))
    return cols


def neighbor_structs(positioned: DataFrame, k: int = 4, position: str = "id_row_num") -> DataFrame:
    df = positioned.withColumn("_clean_v", clean_struct(position))
    return df.withColumns(neighbor_window_columns(k)).withColumns(neighbor_side_columns(k))


def component(distance: Column) -> Column:
    """``1/|distance|`` rounded half away from zero to 2 places; 0 at 0 or NULL."""
    inv = (F.lit(1).cast(WEIGHT_2) / F.abs(distance).cast(WEIGHT_2)).cast(WEIGHT_2)
    return F.when(distance.isNull() | (distance == 0), _zero_2()).otherwise(inv)


def _distance_sql(side: str, i: int, position: str = "id_row_num") -> str:
    return f"({position} - _{side}_{i}.pos)"


def _component_sql(side: str, i: int, position: str = "id_row_num") -> str:
    """Component in hundredths: round(100 / |d|), 0 when d is 0 or NULL."""
    d = f"abs{_distance_sql(side, i, position)}"
    return f"coalesce((200 + {d}) div nullif(2 * {d}, 0), 0L)"


def scaled_component_columns(k: int = 4, position: str = "id_row_num") -> dict[str, Column]:
    return {f"_c_{s}_{i}": F.expr(_component_sql(s, i, position)) for s in ("up", "down") for i in range(1, k + 1)}


def _weight_sql(component: str, total: str) -> str:
    """Weight in hundredths: round(100 * c / total), 0 when total is 0."""
    return f"coalesce((200 * {component} + {total}) div nullif(2 * ({total}), 0), 0L)"


def scaled_weight_columns(k: int = 4) -> dict[str, Column]:
    cols = {}
    for s in ("up", "down"):
        total = "(" + " + ".join(f"_c_{s}_{i}" for i in range(1, k + 1)) + ")"
        for i in range(1, k + 1):
            cols[f"_w_{s}_{i}"] = F.expr(_weight_sql(f"_c_{s}_{i}", total))
    return cols


def scaled_average_columns(k: int = 4) -> dict[str, Column]:
    """Weighted averages in hundredths of a unit; NULL if any units value is NULL."""
    return {
        f"_{name}_h": F.expr(" + ".join(f"_w_{s}_{i} * _{s}_{i}.units" for i in range(1, k + 1)))
        for s, name in (("up", "pre"), ("down", "post"))
    }


def _estimate_h() -> Column:
    """Mean of both sides rounded half away from zero, else the side present."""
    return F.expr("coalesce((_pre_h + _post_h) div 2 + (_pre_h + _post_h) % 2, _pre_h, _post_h)")


def keep_methods_compiled(df: DataFrame) -> None:
    """Let Spark split the code of long projections.

    The JVM never compiles a method of more than 8000 bytes of bytecode and interprets it for every
    row.  A lower limit that the session has already stays.
    """
    limit, conf = "spark.sql.codegen.hugeMethodLimit", df.sparkSession.conf
    if int(conf.get(limit)) > 8000:
        conf.set(limit, "8000")


def with_baseline_values(df: DataFrame, k: int = 4, position: str = "id_row_num") -> DataFrame:
    """Add ``pre_wma``, ``post_wma``, ``estimated_reg_units`` (and ``_est_h``).

    ``position`` is the column that distances are measured in, as in the neighbours' structs.
    """
    keep_methods_compiled(df)
    df = df.withColumns(scaled_component_columns(k, position)).withColumns(scaled_weight_columns(k))
    df = df.withColumns(scaled_average_columns(k)).withColumn("_est_h", _estimate_h())
    df = df.withColumns(
        {
            "pre_wma": from_scaled("_pre_h", 2, 18),
            "post_wma": from_scaled("_post_h", 2, 18),
            "estimated_reg_units": from_scaled("_est_h", 2, 18),
        }
    )
    return df.drop(*[c for c in df.columns if c.startswith(("_c_", "_w_"))], "_pre_h", "_post_h")


def baseline_detail_columns(k: int = 4) -> dict[str, Column]:
    """The per-neighbour report columns, as projections of the structs."""
    clean = _clean()
    cols: dict[str, Column] = {}
    ups = [F.col("_clean_v")] + [F.col(f"_lag_{i}") for i in range(1, k)]
    for i in range(1, k + 1):
        cols[f"lag_{i}_up_row_num"] = F.when(clean, ups[i - 1].pos)
    for i in range(1, k + 1):
        cols[f"lag_{i}_up_reg_units"] = F.when(clean, ups[i - 1].units)
    for i in range(1, k + 1):
        cols[f"lag_{i}_down_row_num"] = F.when(clean, F.col(f"_lead_{i}").pos)
    for i in range(1, k + 1):
        cols[f"lag_{i}_down_reg_units"] = F.when(clean, F.col(f"_lead_{i}").units)
    cols["grp2"] = F.col("grp")
    for side in ("up", "down"):
        for i in range(1, k + 1):
            cols[f"distance_{side}_{i}"] = F.expr(_distance_sql(side, i))
    for side in ("up", "down"):
        for i in range(1, k + 1):
            cols[f"reg_units_{i}_{side}"] = F.col(f"_{side}_{i}").units
    for side in ("up", "down"):
        for i in range(1, k + 1):
            cols[f"component_{side}_{i}"] = from_scaled(F.expr(_component_sql(side, i)), 2, 10)
    for side in ("up", "down"):
        total = "(" + " + ".join(_component_sql(side, j) for j in range(1, k + 1)) + ")"
        for i in range(1, k + 1):
            w = F.expr(_weight_sql(_component_sql(side, i), total))
            cols[f"weight_{side}_{i}"] = from_scaled(w, 2, 10)
    return cols


def drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def estimate_baseline(labelled: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Labelled weekly rows plus every baseline column."""
    k = config.neighbors
    df = with_baseline_values(neighbor_structs(series_position(labelled), k), k)
    return drop_internal(df.withColumns(baseline_detail_columns(k)))


def clean_week_neighbors(labelled: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Positions, units and distances of each row's baseline neighbours."""
    k = config.neighbors
    df = neighbor_structs(series_position(labelled), k)
    n = F.col("id_row_num")
    cols = [F.col(c) for c in ("id", "category", "year", "week", "id_row_num", "grp")]
    for side in ("up", "down"):
        cols += [F.col(f"_{side}_{i}").pos.alias(f"{side}_pos_{i}") for i in range(1, k + 1)]
    for side in ("up", "down"):
        cols += [F.col(f"_{side}_{i}").units.alias(f"{side}_units_{i}") for i in range(1, k + 1)]
    for side in ("up", "down"):
        cols += [(n - F.col(f"_{side}_{i}").pos).alias(f"distance_{side}_{i}") for i in range(1, k + 1)]
    return df.select(*cols)
