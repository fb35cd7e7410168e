"""Column expressions shared by the operators."""

from promolift.functions.columns import (
    decimal_ratio,
    pad_product_id,
    series_order,
    series_window,
    units,
)

__all__ = ["decimal_ratio", "pad_product_id", "series_order", "series_window", "units"]
