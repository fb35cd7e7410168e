"""Helpers that build small daily and labelled weekly inputs for tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from promolift.operators.baseline import estimate_baseline
from promolift.operators.lift import lift_baseline
from promolift.operators.runs import promo_run_bounds, promo_run_markers

DAILY_SCHEMA = (
    "id int, category string, date string, type string, "
    "promo_units int, reg_units int, year int, week int"
)
LABELLED_SCHEMA = (
    "id string, category string, year int, week int, p_count bigint, r_count bigint, "
    "type string, promo_units bigint, reg_units bigint, type_2 string"
)


def expand(spec: str) -> list[tuple[str, int | None]]:
    """``"R100x4 P10 DNone"`` -> [("R", 100)] * 4 + [("P", 10), ("D", None)]."""
    out = []
    for token in spec.split():
        label, rest = token[0], token[1:]
        count = 1
        if "x" in rest:
            rest, times = rest.split("x")
            count = int(times)
        value = None if rest == "None" else int(rest)
        out += [(label, value)] * count
    return out


def labelled_series(spark: SparkSession, spec: str, pid: str = "0001") -> DataFrame:
    rows = []
    for week, (label, value) in enumerate(expand(spec), start=1):
        is_p = label == "P"
        rows.append(
            (pid, "A", 2019, week, int(is_p), int(not is_p), "P" if is_p else "R",
             value if is_p else 0, 0 if is_p else value, label)
        )
    return spark.createDataFrame(rows, LABELLED_SCHEMA)


def lifted(labelled: DataFrame) -> DataFrame:
    return lift_baseline(promo_run_markers(promo_run_bounds(estimate_baseline(labelled))))


def collect_by_row(df: DataFrame, *cols: str) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in df.orderBy("id_row_num").collect()]


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))
