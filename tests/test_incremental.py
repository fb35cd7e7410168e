"""Stored-table upserts, incremental loads and year-partitioned publishing on small inputs."""

import datetime as dt
import random
import uuid
from collections import Counter

from pyspark.sql import functions as F
from promolift.operators.weekly import WEEK_KEYS, weekly_rollup
from promolift.sinks.store import publish_by_year

DAILY_LOADED_SCHEMA = (
    "id int, category string, date string, type string, promo_units int, reg_units int, "
    "year int, week int, loaded_at timestamp, source_file string"
)
FEED_SCHEMA = (
    "id string, category string, year int, week int, p_count bigint, r_count bigint, "
    "type string, promo_units bigint, reg_units bigint, loaded_at timestamp"
)


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def ts(*args):
    return dt.datetime(*args)


def random_daily(seed=7, n=900):
    """Made-up daily rows over three categories and two years, loaded over 2018-2019.

    Includes NULL keys, labels outside P/R, repeated rows and a hot product.
    """
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        pid = 7 if rng.random() < 0.3 else rng.choice([1, 2, 3, 42, 12345, None])
        cat = rng.choice(["A", "B", "C", None]) if rng.random() < 0.05 else rng.choice(["A", "B", "C"])
        year = rng.choice([2018, 2019])
        week = rng.choice([1, 2, 3, 4, 5, 6, None if rng.random() < 0.03 else 7])
        t = rng.choice(["P", "R", "R", "p", None])
        units = rng.choice([0, 5, 10, 950, None, -3])
        loaded = ts(2018, 10, 1) + dt.timedelta(days=rng.randrange(0, 200), seconds=i)
        row = (pid, cat, "2018-01-01", t, units if t == "P" else 0, units if t != "P" else 0,
               year, week, loaded, f"f{loaded.month}")
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    return rows


def test_publish_by_year_replaces_only_published_years(spark, scratch):
    schema = "id string, year int, v int"
    target = f"{scratch}/published"
    publish_by_year(spark.createDataFrame([("a", 2018, 1), ("b", 2019, 1), ("c", None, 1)], schema), target)
    publish_by_year(spark.createDataFrame([("d", 2019, 2)], schema), target)
    publish_by_year(spark.createDataFrame([("d", 2019, 2)], schema), target)
    back = spark.read.schema(schema).parquet(target).select("id", "year", "v")
    assert rows_of(back) == Counter([("a", 2018, 1), ("c", None, 1), ("d", 2019, 2)])


def test_daily_rows_with_null_ids_and_odd_labels_roll_up(spark):
    daily = spark.createDataFrame(random_daily(seed=11, n=300), DAILY_LOADED_SCHEMA)
    weekly = weekly_rollup(daily)
    assert weekly.where(F.col("id").isNull()).count() > 0
    assert weekly.select(*WEEK_KEYS).distinct().count() == weekly.count()
