"""Figures for planning promotions: regular demand of the weeks ahead, and the rest between promotions.

The regular units of a coming week are the product's level times its category's
season.  The level comes from the latest clean regular weeks, each divided by the
season it fell in.  The season factor of a category and ISO week compares what its
products sold around that week with what the same products sell on average, so a
change of products doesn't pass for season.  The average is over a product's whole
history: where sales have grown much, the factor is less exact.

A forecast uses only rows up to its origin, a week counted from the first ISO week
of 2017.  Several origins run as one plan, which makes the backtest: the same
forecast from earlier weeks, held against what was sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolift.functions.calendar import iso_week_ordinal, ordinal_monday
from promolift.functions.columns import decimal_ratio, from_scaled, scaled_round_div
from promolift.functions.types import FINAL
from promolift.operators.cannibalization import CATEGORY_WEEK_SHARE_SQL
from promolift.operators.reports import join_null_safe, promo_run_efficiency, ratio_of_units
from promolift.operators.weekly import WEEKLY_ROLLUP_SQL

HORIZON = 8  # weeks ahead
LEVEL_WEEKS = 8  # latest clean weeks that make a product's level
LAPSED_WEEKS = 26  # without a clean week for so long, a product has no forecast
SEASON_WEEKS = 52  # week 53 counts as week 52

# Shortest rest of each group of promotion runs, in weeks.
RESTS = (0, 5, 9, 14, 27)


def clean_weeks(labelled: DataFrame) -> DataFrame:
    """Regular weeks that tell demand; rows without product, year or week, and net returns, don't."""
    at = iso_week_ordinal("year", "week")
    rows = labelled.where((F.col("type_2") == "R") & (F.col("reg_units") >= 0) & F.col("id").isNotNull())
    return rows.select(
        "id", "category", at.alias("at"), F.least("week", F.lit(SEASON_WEEKS)).alias("season_week"), "reg_units"
    ).where(F.col("at").isNotNull())


def last_week(clean: DataFrame) -> int:
    """The latest week with a clean row; 0 if there is none."""
    return clean.agg(F.max("at")).first()[0] or 0


def season_factors(history: DataFrame) -> DataFrame:
    """Per origin, category and ISO week: ten-thousandths of usual sales, over that week and its neighbours.

    ``history`` has each product's mean in hundredths of a unit as ``usual``.
    """
    by_week = history.where(F.col("category").isNotNull()).groupBy("origin", "category", "season_week").agg(
        F.sum("reg_units").alias("units"), F.sum("usual").alias("usual")
    )
    near = by_week.withColumn("shift", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))
    week = (F.col("season_week") - 1 + F.col("shift") + SEASON_WEEKS) % SEASON_WEEKS + 1
    sums = near.groupBy("origin", "category", week.alias("season_week")).agg(
        F.sum("units").alias("units"), F.sum("usual").alias("usual")
    )
    factor = decimal_ratio(F.col("units") * 100, F.col("usual"), 4, 18)
    return sums.select("origin", "category", "season_week", (factor * 10_000).cast("bigint").alias("season"))


def upcoming_regular_units(clean: DataFrame, origins: list[int]) -> DataFrame:
    """Expected regular units of the weeks after each origin, with and without season.

    ``clean`` is read for levels and for seasons, so have it stored.  A product is
    forecast under the category of its latest clean week.
    """
    after = F.filter(F.array(*(F.lit(o).cast("bigint") for o in origins)), lambda o: o >= F.col("at"))
    series = Window.partitionBy("origin", "id")
    latest_first = series.orderBy(F.desc("at"), F.col("category").asc_nulls_last())
    history = clean.withColumn("origin", F.explode(after)).withColumns({
        "_sum": F.sum("reg_units").over(series), "_n": F.count(F.lit(1)).over(series),
        "place": F.row_number().over(latest_first),
    }).withColumn("usual", scaled_round_div("_sum", "_n", 2))
    seasons = season_factors(history)
    on = ["origin", "category", "season_week"]
    season = F.coalesce("season", F.lit(10_000).cast("bigint"))
    levels = history.where(F.col("place") <= LEVEL_WEEKS).join(seasons, on, "left").groupBy("origin", "id").agg(
        F.count(F.lit(1)).alias("clean_weeks"),
        F.sum("reg_units").alias("units"),
        F.sum(season).alias("seasons"),
        F.min_by("category", "place").alias("category"),
        F.max("at").alias("last_at"),
    ).where(F.col("last_at") > F.col("origin") - LAPSED_WEEKS)
    ahead = levels.withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
    thursday = F.date_add(ordinal_monday(F.col("origin") + F.col("weeks_ahead")), 3)
    ahead = ahead.withColumns({"year": F.year(thursday), "week": F.weekofyear(thursday)})
    ahead = ahead.withColumn("season_week", F.least("week", F.lit(SEASON_WEEKS))).join(seasons, on, "left")
    ahead = ahead.withColumn("season", season)
    return ahead.select(
        "origin", "id", "category", "year", "week", "weeks_ahead", "clean_weeks",
        from_scaled(scaled_round_div("units", "clean_weeks", 2), 2, 18).alias("recent_units"),
        from_scaled("season", 4, 18).alias("season_factor"),
        # Only weeks without any sales have no season at all.
        from_scaled(F.coalesce(scaled_round_div("units * season", "seasons", 2), F.lit(0)), 2, 18).alias("expected_units"),
    )


def upcoming_units_errors(clean: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per category and weeks ahead: errors of forecasts on the clean weeks that came after.

    The recent level alone is the yardstick: season should bring the error below it.
    """
    sold = clean.select("id", "category", "at", "reg_units")
    made = forecast.withColumn("at", F.col("origin") + F.col("weeks_ahead"))
    rows = made.join(sold, ["id", "category", "at"])
    off = lambda estimate: F.sum(F.abs(F.col(estimate) - F.col("reg_units"))).cast("double")
    actual = F.sum("reg_units")
    return rows.groupBy("category", "weeks_ahead").agg(
        F.count(F.lit(1)).alias("weeks"),
        actual.cast("bigint").alias("actual_units"),
        F.sum("expected_units").cast("decimal(28,2)").alias("expected_units"),
        F.when(actual > 0, off("expected_units") / actual).alias("expected_wape"),
        F.when(actual > 0, off("recent_units") / actual).alias("recent_wape"),
    )


def promo_rest_effect(runs: DataFrame, final: DataFrame) -> DataFrame:
    """Per category and rest before a promotion run: what runs sold against their baseline.

    The rest is counted in calendar weeks since the product's previous run.  ``rest_from``
    is the shortest rest of a group; it is NULL for first runs and runs without a year or
    week.  Runs without a baseline above 0 are counted but not measured.
    """
    gains = promo_run_efficiency(runs, final, "first_year", "first_week", "last_year", "last_week")
    first = final.select("id", F.col("id_row_num").alias("first_pos"), "category")
    before = F.lag(iso_week_ordinal("last_year", "last_week")).over(Window.partitionBy("id").orderBy("first_pos"))
    rest = F.greatest(iso_week_ordinal("first_year", "first_week") - before - 1, F.lit(0).cast("bigint"))
    rest = F.when(before.isNotNull() & F.col("first_year").isNotNull() & F.col("first_week").isNotNull(), rest)
    rows = join_null_safe(gains.withColumn("rest", rest), first, ["id", "first_pos"], "left")
    rest_from = F.array_max(F.filter(F.array(*map(F.lit, RESTS)), lambda least: least <= F.col("rest")))
    measured = (F.col("baseline_total") > 0) & F.col("promo_units_total").isNotNull()
    sums = rows.groupBy("category", rest_from.alias("rest_from")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(measured).alias("measured_runs"),
        F.sum("run_weeks").alias("promo_weeks"),
        F.sum(F.when(measured, F.col("promo_units_total"))).cast("bigint").alias("promo_units"),
        F.sum(F.when(measured, F.col("baseline_total"))).cast(FINAL).alias("baseline_units"),
    )
    return sums.withColumn("lift_ratio", ratio_of_units(F.col("promo_units"), F.col("baseline_units")))


# Expected regular units of the eight weeks after the last clean week, in SQL (DuckDB
# dialect) over a ``daily_sales`` view; a reference for ``upcoming_regular_units``.
UPCOMING_REGULAR_UNITS_SQL = f"""
WITH weekly AS ({WEEKLY_ROLLUP_SQL}),
shares AS ({CATEGORY_WEEK_SHARE_SQL}),
clean AS (
  SELECT id, category, least(week, 52) AS season_week, reg_units,
         date_diff('day', DATE '2017-01-02', CAST(date_trunc('week', make_date(year, 1, 4)) AS DATE)) // 7 + week AS week_no
  FROM weekly LEFT JOIN shares USING (category, year, week)
  WHERE type = 'R' AND reg_units >= 0 AND id IS NOT NULL AND year IS NOT NULL AND week IS NOT NULL
    AND (category_all_count IS NULL OR 5 * category_p_count < category_all_count)
),
origin AS (SELECT max(week_no) AS origin FROM clean),
means AS (
  SELECT id, (200 * sum(reg_units) + count(*)) // (2 * count(*)) AS usual FROM clean GROUP BY id
),
near AS (
  SELECT category, (season_week + 51 + shift) % 52 + 1 AS season_week, reg_units, usual
  FROM clean JOIN means USING (id), (VALUES (-1), (0), (1)) AS s(shift)
  WHERE category IS NOT NULL
),
seasons AS (
  SELECT category, season_week, (2000000 * sum(reg_units) + sum(usual)) // (2 * sum(usual)) AS season
  FROM near GROUP BY category, season_week HAVING sum(usual) > 0
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY week_no DESC, category ASC NULLS LAST) AS place FROM clean
),
levels AS (
  SELECT id, count(*) AS clean_weeks, sum(reg_units) AS units, sum(coalesce(season, 10000)) AS seasons,
         max(CASE WHEN place = 1 THEN category END) AS category, max(week_no) AS last_week_no
  FROM latest LEFT JOIN seasons USING (category, season_week)
  WHERE place <= 8
  GROUP BY id
),
ahead AS (
  SELECT levels.*, weeks_ahead, DATE '2017-01-02' + CAST(7 * (origin + weeks_ahead - 1) AS INTEGER) AS monday
  FROM levels, origin, (SELECT unnest(range(1, 9)) AS weeks_ahead)
  WHERE last_week_no > origin - 26
),
found AS (
  SELECT ahead.*, coalesce(season, 10000) AS factor
  FROM ahead LEFT JOIN seasons ON ahead.category = seasons.category AND least(week(monday), 52) = season_week
)
SELECT id, category, CAST(isoyear(monday) AS INTEGER) AS year, CAST(week(monday) AS INTEGER) AS week,
       CAST(weeks_ahead AS INTEGER) AS weeks_ahead, clean_weeks,
       CAST((200 * units + clean_weeks) // (2 * clean_weeks) * 0.01 AS DECIMAL(18,2)) AS recent_units,
       CAST(factor * 0.0001 AS DECIMAL(18,4)) AS season_factor,
       CAST(CASE WHEN seasons > 0 THEN (200 * units * factor + seasons) // (2 * seasons) ELSE 0 END * 0.01 AS DECIMAL(18,2)) AS expected_units
FROM found
"""
