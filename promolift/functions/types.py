"""Spark types used for exact decimal outputs."""

from pyspark.sql.types import DecimalType


def dec(precision: int, scale: int) -> DecimalType:
    return DecimalType(precision, scale)


UNITS_2 = DecimalType(18, 2)      # baselines and weighted averages
SHARE_3 = DecimalType(10, 3)      # shares, lift factors, promotion weights
WEIGHT_2 = DecimalType(10, 2)     # inverse-distance components and weights
CAT_SHARE = DecimalType(23, 13)   # category-week promotion share
RUN_TOTAL = DecimalType(27, 5)    # lifted run totals
FINAL = DecimalType(38, 8)        # redistributed baseline
