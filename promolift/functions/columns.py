"""Column-level building blocks: id padding, exact decimal ratios, series order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from promolift.functions.types import dec


def pad_product_id(col: Column | str, width: int = 4) -> Column:
    """Left-pad an integer product code with zeros to ``width`` characters.

    Longer codes pass through whole (``12345`` stays ``12345``), negative
    values pad the same way (``-5`` becomes ``00-5``) and NULL stays NULL.
    """
    s = F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), F.lit("0"))


def units(promo: str = "promo_units", reg: str = "reg_units") -> Column:
    """Weekly units: promotion plus regular units, NULL if either is NULL."""
    return F.col(promo) + F.col(reg)


def decimal_ratio(num: Column, den: Column, scale: int, precision: int = 10) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    Both operands are whole numbers.  They are cast to ``decimal(18,0)`` so
    Spark keeps 19 fractional digits before the final rounding cast, which is
    exact for the ratios this library forms.  A zero or NULL denominator gives
    NULL instead of an error.
    """
    q = num.cast(dec(18, 0)) / den.cast(dec(18, 0))
    return F.when(den != 0, q.cast(dec(precision, scale)))


def series_order(*extra: str) -> list[Column]:
    """Order of a product's weekly series: year, week, category, nulls last."""
    cols = ["year", "week", "category", *extra]
    return [F.col(c).asc_nulls_last() for c in cols]


def series_window(*partition: str) -> WindowSpec:
    """Window over one product's series (``id`` plus optional keys)."""
    return Window.partitionBy("id", *partition).orderBy(*series_order())


def running(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def ignore_nulls_offset(kind: str, col: str, offset: int) -> Column:
    """``lag``/``lead`` that skips NULL values, e.g. the 2nd earlier clean week."""
    return F.expr(f"{kind}({col}, {offset}) IGNORE NULLS")


def scaled_round_div(num: str, den: str, scale: int) -> Column:
    """``num / den`` in units of ``10**-scale``, rounded half away from zero.

    Operands are SQL expressions over whole numbers (BIGINT); the result is a
    BIGINT, exact as long as ``2 * 10**scale * |num|`` fits in 64 bits.  A
    zero or NULL denominator gives NULL.  Integer arithmetic keeps the hot
    per-row expressions out of arbitrary-precision decimal code.
    """
    m = 10**scale
    return F.expr(
        f"CASE WHEN ({den}) <> 0 THEN "
        f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END) * "
        f"((2 * {m} * abs({num}) + abs({den})) div (2 * abs({den}))) END"
    )


def from_scaled(col: Column | str, scale: int, precision: int) -> Column:
    """A BIGINT in units of ``10**-scale`` as an exact ``decimal(precision, scale)``."""
    c = F.col(col) if isinstance(col, str) else col
    # Multiplying is as exact as dividing by a power of ten, and faster.
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale},{scale})")
    return (c.cast(f"decimal({precision - scale + 1},0)") * unit).cast(f"decimal({precision},{scale})")
