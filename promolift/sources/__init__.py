"""Readers for the daily, weekly and raw CSV sales inputs."""

from promolift.sources.tables import (
    DAILY_SALES_COLUMNS,
    SALES_COLUMNS,
    read_daily_sales,
    read_sales_feed,
    read_table,
    read_weekly_sales,
)

__all__ = [
    "DAILY_SALES_COLUMNS",
    "SALES_COLUMNS",
    "read_daily_sales",
    "read_sales_feed",
    "read_table",
    "read_weekly_sales",
]
