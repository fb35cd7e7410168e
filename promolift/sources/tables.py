"""Parquet readers for the sales tables.

Readers only name the table; column pruning and filter pushdown are left to
Catalyst, so a query that needs four columns reads four columns.  They also
see to it that a larger table means more tasks, not larger ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from promolift.sinks.store import stored_bytes

# The eight columns of a daily sales export, in export order.
SALES_COLUMNS = ["id", "category", "date", "type", "promo_units", "reg_units", "year", "week"]
# Daily sales as loaded: the export columns plus load metadata.
DAILY_SALES_COLUMNS = [*SALES_COLUMNS, "loaded_at", "source_file"]

SALES_SCHEMA = (
    "id INT, category STRING, date STRING, type STRING, "
    "promo_units INT, reg_units INT, year INT, week INT"
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


# Sales rows take about 10 bytes in Parquet and a hundred times as much while they are sorted for windows.
TABLE_BYTES_PER_PARTITION = 4 << 20
TASK_SIZES = {"spark.sql.files.maxPartitionBytes": "4m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


def size_tasks(spark: SparkSession, path: str) -> None:
    """Fit the session's partitions to a table, so that the memory of a task doesn't grow with it.

    Shuffle partitions are only ever raised, and sizes that the session was given stay.
    """
    partitions = -(-stored_bytes(spark, path) // TABLE_BYTES_PER_PARTITION)
    if partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    for key, size in TASK_SIZES.items():
        # Gives ``size`` back if the session has none.
        spark.conf.set(key, spark.conf.get(key, size))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    path = table_path(base_dir, name)
    table = spark.read.parquet(path)
    size_tasks(spark, path)
    return table


def read_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_sales")


def read_weekly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weekly_sales")


def read_sales_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sales_feed")
