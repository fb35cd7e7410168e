"""Placebo promotions: regular weeks treated as promotion weeks, to test the baseline.

What a product would have sold without a promotion is never observed.  On a
regular week it is, so the estimate of a promotion that never took place can be
held against real sales.  A test run is three regular weeks in a row at the
start of a four-week period, with a row that isn't a promotion on either side,
as the seasonal lift needs.

The thirteen periods of a year are separate trials, since test runs close to
each other would take each other's clean weeks away.  A trial holds copies of
the series that have a test run in its period; all trials run as one plan, each
copy as a series of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.functions.columns import series_window
from promolift.functions.types import FINAL

PERIOD_WEEKS = 4
RUN_WEEKS = 3
LAST_WEEK = 52


def _period() -> Column:
    return F.floor((F.col("week") - 1) / PERIOD_WEEKS).cast("int") + 1


def starts_test_run() -> Column:
    """True on the first week of a test run; all offsets share the series window."""
    w = series_window()
    row = F.struct("year", "week", "type_2", "reg_units")
    regular = lambda r: (r["type_2"] == "R") & (r["reg_units"] > 0)
    in_week = lambda r, ahead: r["year"].eqNullSafe(F.col("year")) & r["week"].eqNullSafe(F.col("week") + ahead)
    before, after = F.lag(row).over(w), F.lead(row, RUN_WEEKS).over(w)
    found = (F.col("week") % PERIOD_WEEKS == 1) & F.col("week").between(1, LAST_WEEK) & F.col("year").isNotNull()
    found = found & regular(row) & (before["type_2"] != "P") & (after["type_2"] != "P")
    # A second row of the first or last week stands next to the run.
    found = found & ~in_week(before, 0) & ~in_week(after, RUN_WEEKS - 1)
    for ahead in range(1, RUN_WEEKS):
        found = found & in_week(F.lead(row, ahead).over(w), ahead) & regular(F.lead(row, ahead).over(w))
    return F.coalesce(found, F.lit(False))


def placebo_trials(labelled: DataFrame) -> DataFrame:
    """Labelled series with their test runs turned into promotions, one copy for each trial.

    ``id`` names trial and product.  Rows of test runs are those with ``type_2`` 'P' and ``type`` 'R'.
    """
    w = series_window()
    rows = labelled.withColumn("_starts", starts_test_run())
    in_run = F.max("_starts").over(w.rowsBetween(1 - RUN_WEEKS, 0))
    periods = F.collect_set(F.when(F.col("_starts"), _period())).over(Window.partitionBy("id"))
    rows = rows.withColumns({"_in_run": in_run, "_periods": periods}).withColumn("_trial", F.explode("_periods"))
    tested = F.col("_in_run") & (F.col("_trial") == _period())
    return rows.select(
        F.concat(F.col("_trial").cast("string"), F.coalesce(F.concat(F.lit(":"), "id"), F.lit(""))).alias("id"),
        *[c for c in labelled.columns if c not in ("id", "type_2", "promo_units", "reg_units")],
        F.when(tested, F.lit("P")).otherwise(F.col("type_2")).alias("type_2"),
        F.when(tested, F.col("reg_units")).otherwise(F.col("promo_units")).alias("promo_units"),
        F.when(tested, F.lit(0).cast("bigint")).otherwise(F.col("reg_units")).alias("reg_units"),
    )


def placebo_errors(final: DataFrame) -> DataFrame:
    """Per category and period: real units of the test runs against both estimates.

    ``final`` is the final baseline table over ``placebo_trials``.  Runs without an estimate for every week don't count.
    """
    tested = final.where((F.col("type_2") == "P") & (F.col("type") == "R"))
    runs = tested.groupBy("id", "year").agg(
        F.min_by("category", "week").alias("category"),
        F.min(_period()).alias("period"),
        F.count("estimated_reg_units").alias("_weeks"),
        F.sum("promo_units").alias("_actual"),
        F.sum("estimated_reg_units").alias("_plain"),
        F.sum("estimated_reg_units_2").cast(FINAL).alias("_lifted"),
    ).where(F.col("_weeks") == RUN_WEEKS)
    # The narrower type leaves room for all places of the difference.
    off = lambda estimate: F.sum(F.abs(F.col(estimate).cast("decimal(30,8)") - F.col("_actual"))).cast("double")
    return runs.groupBy("category", "period").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("_actual").cast("bigint").alias("actual_units"),
        F.sum("_plain").cast("decimal(28,2)").alias("plain_units"),
        F.sum("_lifted").cast(FINAL).alias("lifted_units"),
        (off("_plain") / F.sum("_actual")).alias("plain_wape"),
        (off("_lifted") / F.sum("_actual")).alias("lifted_wape"),
    )
