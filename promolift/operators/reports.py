"""Run-level and product-level reports over the final baseline table.

Every report is an aggregate over rows keyed by product or category, so
Spark combines map-side and shuffles only the partial rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.config import DEFAULT_CONFIG, PipelineConfig
from promolift.functions.columns import decimal_ratio, from_scaled, scaled_round_div, series_window, units
from promolift.functions.types import FINAL
from promolift.operators.weekly import WEEKLY_ROLLUP_SQL

KEYS = ["id", "category", "year", "week"]


def _long(config: PipelineConfig):
    return F.col("window_size") >= config.min_run


def frame_week_pairs(final: DataFrame) -> DataFrame:
    return final.select(
        *KEYS, "window_frame", "window_frame_reg_units_up", "window_frame_reg_units_down",
        "window_frame_estimated_units_up", "window_frame_estimated_units_down",
    )


def seasonal_lift_factors(final: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per long run, keyed by (id, b0)."""
    long_rows = final.where(_long(config) & (F.col("type_2") == "P"))
    agg = long_rows.groupBy("id", "b0").agg(
        F.first("f0").alias("f0"),
        F.first("window_size").alias("window_size"),
        F.first("window_frame_reg_units_1").alias("frame_reg_units_1"),
        F.first("window_frame_reg_units_2").alias("frame_reg_units_2"),
        F.first("window_frame_estimated_units_1").alias("frame_estimated_units_1"),
        F.first("window_frame_estimated_units_2").alias("frame_estimated_units_2"),
        F.first("up_degree").alias("up_degree"),
        F.first("up_degree_2").alias("up_degree_2"),
    )
    return agg.withColumn("lifted", (F.col("up_degree_2") > 1).cast("int"))


def promo_weights(final: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per P week of a long run: its units, the run's units and its weight."""
    by_run = Window.partitionBy("id", "f0")
    p_long = final.where(_long(config) & (F.col("type_2") == "P"))
    return p_long.select(
        *KEYS, "f0", "promo_units",
        F.sum("promo_units").over(by_run).cast("bigint").alias("run_promo_units"),
        F.when(F.col("promo_units").isNotNull(), F.col("promo_weight")).alias("promo_weight"),
    )


def lifted_run_totals(final: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per long run (id, f0): baselines before and after the lift, over its P rows."""
    p_long = final.where(_long(config) & (F.col("type_2") == "P"))
    agg = p_long.groupBy("id", "f0").agg(
        F.first("window_size").alias("window_size"),
        F.first("up_degree_2").alias("up_degree_2"),
        F.sum("estimated_reg_units").alias("_base"),
        F.count_if(F.col("estimated_reg_units").isNull()).alias("_base_nulls"),
        F.sum("estimated_reg_units_2").alias("_redis"),
        F.count_if(F.col("estimated_reg_units_2").isNull()).alias("_redis_nulls"),
    )
    base = F.when(F.col("_base_nulls") == 0, F.col("_base")).cast("decimal(28,2)")
    return agg.select(
        "id", "f0", "window_size", "up_degree_2",
        base.alias("baseline_total"),
        (base * F.col("up_degree_2")).cast("decimal(38,5)").alias("lifted_total"),
        F.when(F.col("_redis_nulls") == 0, F.col("_redis")).cast(FINAL).alias("redistributed_total"),
    )


def _units_less(total: Column, baseline: Column) -> Column:
    """``total - baseline`` with all 8 places: Spark drops a place for a wider baseline."""
    return (total - baseline.cast("decimal(30,8)")).cast(FINAL)


def ratio_of_units(total: Column, baseline: Column) -> Column:
    """``total / baseline`` rounded once, half away from zero, to 3 places.

    Both are whole numbers of 10^-8 units, so the division is one of integers.
    """
    whole = (baseline.cast("decimal(27,8)") * 100_000_000).cast("decimal(28,0)")
    scaled = total.cast("decimal(19,0)") * F.lit(2 * 10**11).cast("decimal(12,0)")
    sign = F.when(total < 0, F.lit(-1)).otherwise(F.lit(1))
    # div of decimals truncates to a long, thousandths up to 9 * 10^18.
    rounded = F.call_function("div", F.abs(scaled) + whole, whole * 2)
    return (sign * rounded.cast("decimal(19,0)") / 1000).cast("decimal(18,3)")


def promo_incremental_units(final: DataFrame) -> DataFrame:
    """Per P week: units sold beyond the final baseline and the lift ratio."""
    base = F.col("estimated_reg_units_2")
    promo = F.col("promo_units")
    ratio = ratio_of_units(promo, base)
    return final.where(F.col("type_2") == "P").select(
        *KEYS, "promo_units",
        base.alias("baseline"),
        _units_less(promo, base).alias("incremental_units"),
        F.when(base > 0, ratio).alias("lift_ratio"),
    )


def promo_run_efficiency(runs: DataFrame, final: DataFrame, *also: str) -> DataFrame:
    """Per run: promotion units against the summed final baseline of its weeks.

    ``also`` names further columns of ``runs`` to keep.

    The final rows of a run's P weeks are grouped by the run's first position
    (``b0 + 1``, or 1 for a run opening the series) and joined to the run
    summary on (id, first_pos): an equi-join on the product key.
    """
    p_rows = final.where(F.col("type_2") == "P")
    base = p_rows.groupBy("id", (F.coalesce(F.col("b0"), F.lit(0)) + 1).alias("first_pos")).agg(
        F.sum("estimated_reg_units_2").alias("_base"),
        F.count_if(F.col("estimated_reg_units_2").isNull()).alias("_nulls"),
    )
    joined = join_null_safe(runs, base, ["id", "first_pos"], "left")
    total = F.col("promo_units_total")
    baseline = F.when(F.col("_nulls") == 0, F.col("_base")).cast(FINAL)
    return joined.select(
        "id", "first_pos", "run_weeks", "window_size", "promo_units_total",
        baseline.alias("baseline_total"),
        _units_less(total, baseline).alias("incremental_total"),
        F.when(baseline > 0, ratio_of_units(total, baseline)).alias("efficiency"),
        *also,
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps one copy of each key."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def category_cannibalization_summary(labelled: DataFrame) -> DataFrame:
    t2 = F.col("type_2")
    agg = labelled.groupBy("category", "year").agg(
        F.count_if(t2 == "P").alias("p_weeks"),
        F.count_if(t2 == "D").alias("d_weeks"),
        F.count_if(t2 == "R").alias("r_weeks"),
        F.coalesce(F.sum(F.when(t2 == "D", F.col("reg_units"))), F.lit(0)).cast("bigint").alias("d_reg_units"),
    )
    share = decimal_ratio(F.col("d_weeks"), F.col("d_weeks") + F.col("r_weeks"), 3)
    return agg.select("category", "year", "p_weeks", "d_weeks", "r_weeks", share.alias("d_share"), "d_reg_units")


def cannibalized_units_gap(baseline: DataFrame) -> DataFrame:
    """Per category and year: D weeks' actual units against their baseline.

    Rows without an estimate are skipped inside the aggregates rather than by
    a filter, so the optimizer keeps the baseline projection whole instead of
    inlining its arithmetic into a pushed-down predicate.
    """
    rows = baseline.where((F.col("type_2") == "D") & F.col("reg_units").isNotNull())
    est = F.col("estimated_reg_units")
    agg = rows.groupBy("category", "year").agg(
        F.count(est).alias("d_weeks"),
        F.sum(F.when(est.isNotNull(), F.col("reg_units"))).cast("bigint").alias("actual_units"),
        F.sum(est).cast("decimal(28,2)").alias("estimated_units"),
    )
    return agg.where(F.col("d_weeks") > 0).withColumn(
        "gap_units", (F.col("estimated_units") - F.col("actual_units")).cast("decimal(28,2)")
    )


def top_promoted_products(weekly: DataFrame, shares: DataFrame, k: int = 10) -> DataFrame:
    """Per category, the k products with the highest promotion-week share."""
    counts = weekly.where(F.col("category").isNotNull()).groupBy("id", "category").count()
    pick = Window.partitionBy("id").orderBy(F.desc("count"), F.col("category").asc())
    main = counts.withColumn("_r", F.row_number().over(pick)).where("_r = 1").select("id", "category")
    ranked = shares.where(F.col("id").isNotNull() & F.col("promo_pct").isNotNull()).join(main, "id")
    ranked = ranked.where(F.col("category").isNotNull())
    order = Window.partitionBy("category").orderBy(
        F.desc("promo_pct"), F.desc("weeks"), F.col("id").asc()
    )
    return (
        ranked.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("category", "rank", "id", "promo_pct", "weeks")
    )


def top_unit_weeks(weekly: DataFrame, k: int = 100) -> DataFrame:
    """The k product-weeks with the most units (a top-k report)."""
    rows = weekly.withColumn("units", units()).where(F.col("units").isNotNull())
    order = [F.desc("units")] + [F.col(c).asc_nulls_last() for c in ("id", "year", "week", "category")]
    top = rows.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).alias("rank"), "id", "category", "year", "week", "type", "units"
    )


def seasonal_index_by_category(weekly: DataFrame, peak_index: float = 1.2) -> DataFrame:
    rows = weekly.withColumn("units", units()).where(
        F.col("category").isNotNull() & F.col("week").isNotNull() & F.col("units").isNotNull()
    )
    by_week = rows.groupBy("category", "week").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("units").alias("_sum")
    )
    by_cat = Window.partitionBy("category")
    overall = F.sum("_sum").over(by_cat) / F.sum("rows").over(by_cat)
    avg = F.col("_sum") / F.col("rows")
    index = F.try_divide(avg, overall)  # NULL for a category whose units add up to 0
    return by_week.select(
        "category", "week", "rows",
        avg.cast("double").alias("avg_units"),
        index.cast("double").alias("season_index"),
        F.when(index >= peak_index, F.lit(1)).otherwise(F.lit(0)).alias("peak"),
    )


def run_length_histogram(runs: DataFrame, factors: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    lifted = factors.select(
        "id", (F.col("b0") + 1).alias("first_pos"), F.col("lifted").alias("_lifted")
    )
    joined = join_null_safe(runs, lifted, ["id", "first_pos"], "left")
    return joined.groupBy("run_weeks").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("window_size").isNull()).alias("edge_runs"),
        F.count_if(
            (F.col("run_weeks") >= config.min_run) & F.col("window_size").isNotNull() & (F.col("_lifted") == 1)
        ).alias("lifted_runs"),
    )


def product_series_summary(final: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    t2 = F.col("type_2")
    n = F.col("id_row_num")
    return final.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t2 == "P").alias("p_rows"),
        F.count_if(t2 == "D").alias("d_rows"),
        F.count_if(t2 == "R").alias("r_rows"),
        F.min_by("year", n).alias("first_year"),
        F.min_by("week", n).alias("first_week"),
        F.max_by("year", n).alias("last_year"),
        F.max_by("week", n).alias("last_week"),
        F.count_distinct("category").alias("categories"),
        F.count_if(F.col("estimated_reg_units_2").isNull()).alias("baseline_null_rows"),
        F.count_distinct(F.when(_long(config), F.col("f0"))).alias("long_runs"),
    )


def baseline_backtest_error(baseline: DataFrame) -> DataFrame:
    """Per category: error of the baseline against actual units on clean weeks."""
    rows = baseline.where(
        (F.col("type_2") == "R") & F.col("category").isNotNull() & F.col("reg_units").isNotNull()
    )
    err = F.col("estimated_reg_units").cast("double") - F.col("reg_units").cast("double")
    with_err = rows.withColumn("_err", err)
    e = F.col("_err")
    agg = with_err.groupBy("category").agg(
        F.count(e).alias("weeks"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e).alias("bias"),
        F.sum(F.abs(e)).alias("_abs"),
        F.sum(F.when(e.isNotNull(), F.col("reg_units").cast("double"))).alias("_actual"),
    )
    return agg.where(F.col("weeks") > 0).select(
        "category", "weeks", "mae", "bias",
        F.when(F.col("_actual") > 0, F.col("_abs") / F.col("_actual")).alias("wape"),
    )


def peak_season_run_share(factors: DataFrame, final: DataFrame) -> DataFrame:
    frames = final.select("id", F.col("id_row_num").alias("b0"), "category")
    runs = join_null_safe(factors, frames, ["id", "b0"], "left")
    agg = runs.groupBy("category").agg(
        F.count(F.lit(1)).alias("long_runs"),
        F.count_if(F.col("lifted") == 1).alias("lifted_runs"),
        F.count_if(F.col("up_degree").isNull()).alias("null_factor_runs"),
        F.avg(F.col("up_degree").cast("double")).alias("avg_up_degree"),
    )
    return agg.select(
        "category", "long_runs", "lifted_runs",
        decimal_ratio(F.col("lifted_runs"), F.col("long_runs"), 3).alias("lifted_share"),
        "null_factor_runs", "avg_up_degree",
    )


def promo_roi_by_category(efficiency: DataFrame, final: DataFrame) -> DataFrame:
    """Per category and year of a run's first week: units gained against promotion weeks spent."""
    first = final.select("id", F.col("id_row_num").alias("first_pos"), "category", "year")
    runs = join_null_safe(efficiency, first, ["id", "first_pos"], "left")
    gained = F.col("incremental_total")
    agg = runs.groupBy("category", "year").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("run_weeks").alias("promo_weeks"),
        F.coalesce(F.sum(F.when(gained.isNotNull(), F.col("run_weeks"))), F.lit(0)).alias("measured_weeks"),
        F.sum(gained).cast(FINAL).alias("incremental_units"),
    )
    # Thousandths of a unit per week, rounded once on whole numbers.
    units, weeks = F.col("incremental_units"), F.col("measured_weeks").cast("decimal(19,0)") * 100_000
    whole = (F.abs(units).cast("decimal(28,8)") * 100_000_000).cast("decimal(28,0)")
    rounded = F.call_function("div", whole * 2 + weeks, weeks * 2).cast("decimal(19,0)")
    sign = F.when(units < 0, F.lit(-1)).otherwise(F.lit(1))
    return agg.withColumn("units_per_week", F.when(units.isNotNull(), sign * rounded / 1000).cast("decimal(18,3)"))


def net_category_promo_effect(final: DataFrame) -> DataFrame:
    """Per category and week: units promotions gained against units their neighbours lost."""
    keyed = final.where(F.col("category").isNotNull() & F.col("year").isNotNull() & F.col("week").isNotNull())
    p, d = F.col("type_2") == "P", F.col("type_2") == "D"
    gained = _units_less(F.col("promo_units"), F.col("estimated_reg_units_2"))
    lost = (F.col("estimated_reg_units") - F.col("reg_units")).cast("decimal(28,2)")
    agg = keyed.groupBy("category", "year", "week").agg(
        F.count_if(p).alias("p_rows"),
        F.count_if(d).alias("d_rows"),
        F.count_if((p & gained.isNull()) | (d & lost.isNull())).alias("unmeasured_rows"),
        F.coalesce(F.sum(F.when(p, gained)), F.lit(0)).cast(FINAL).alias("gained_units"),
        F.coalesce(F.sum(F.when(d, lost)), F.lit(0)).cast("decimal(28,2)").alias("lost_units"),
    )
    net = (F.col("gained_units").cast("decimal(36,8)") - F.col("lost_units")).cast(FINAL)
    return agg.where("p_rows > 0").withColumn("net_units", net)


def promo_run_net_effect(runs: DataFrame, final: DataFrame, weeks_after: int = 4) -> DataFrame:
    """Per run: units gained, less those taken from other products and those borrowed from later weeks.

    Units that cannibalized products lost in a category-week are shared by the
    promotions of that week.  The clean weeks up to the next promotion, at most
    ``weeks_after`` rows on, are held against the regular level before the run:
    what they lack, customers bought ahead.
    """
    following = F.collect_list(F.struct("type_2", "reg_units")).over(series_window().rowsBetween(1, weeks_after))
    next_p = F.expr("array_position(transform(_after, r -> r.type_2), 'P')")
    until_p = F.when(next_p > 0, F.slice("_after", 1, (next_p - 1).cast("int"))).otherwise(F.col("_after"))
    clean = F.filter(until_p, lambda r: (r["type_2"] == "R") & r["reg_units"].isNotNull())
    p_rows = final.withColumn("_after", following).where(F.col("type_2") == "P").withColumn("_clean", clean)

    shared = net_category_promo_effect(final).select(
        "category", "year", "week", F.col("p_rows"), (F.col("lost_units") * 100).cast("bigint").alias("_lost_h")
    )
    charged = p_rows.join(shared, ["category", "year", "week"], "left")
    last = F.struct(
        F.col("pre_wma").cast("decimal(18,2)").alias("level"),
        F.size("_clean").cast("bigint").alias("weeks"),
        F.aggregate("_clean", F.lit(0).cast("bigint"), lambda total, r: total + r["reg_units"]).alias("units"),
    )
    costs = charged.groupBy("id", (F.coalesce(F.col("b0"), F.lit(0)) + 1).alias("first_pos")).agg(
        F.coalesce(F.sum(scaled_round_div("_lost_h", "p_rows", 0)), F.lit(0)).cast("bigint").alias("_taken_h"),
        F.max_by(last, "id_row_num").alias("_last"),
    )
    weeks, level = F.col("_last.weeks"), F.col("_last.level")
    borrowed = F.when(weeks == 0, F.lit(0)).otherwise(level * weeks.cast("decimal(3,0)") - F.col("_last.units"))
    gains = promo_run_efficiency(runs, final, "first_year", "first_week")
    rows = join_null_safe(gains, costs, ["id", "first_pos"], "left").select(
        "id", "first_pos", "first_year", "first_week", "run_weeks",
        F.col("incremental_total").alias("gained_units"),
        from_scaled("_taken_h", 2, 28).alias("taken_units"),
        weeks.alias("later_weeks"),
        borrowed.cast("decimal(28,2)").alias("borrowed_units"),
    )
    net = F.col("gained_units").cast("decimal(36,8)") - (F.col("taken_units") + F.col("borrowed_units")).cast("decimal(28,2)")
    return rows.withColumn("net_units", net.cast(FINAL))


def promo_run_significance(runs: DataFrame, final: DataFrame, least_weeks: int = 8, certain: float = 2.0) -> DataFrame:
    """Per run: whether its gain stands out from the usual error of the product's baseline.

    The usual error is the root mean square of what the baseline missed on the
    product's clean weeks.  Errors of several weeks partly cancel out, so over a
    run it grows with the square root of the weeks.  A run is a ``gain`` or ``loss``
    from ``certain`` times that error on, else ``unclear``; without a baseline, or
    with fewer than ``least_weeks`` clean weeks to judge by, it is ``unknown``.
    """
    missed = (F.col("reg_units") - F.col("estimated_reg_units")).cast("decimal(18,2)")
    clean = final.where((F.col("type_2") == "R") & missed.isNotNull())
    errors = clean.groupBy("id").agg(
        F.count(F.lit(1)).alias("clean_weeks"),
        F.sqrt(F.sum(missed * missed).cast("double") / F.count(F.lit(1))).alias("usual_error"),
    )
    gains = promo_run_efficiency(runs, final, "first_year", "first_week")
    rows = join_null_safe(gains, errors, ["id"], "left").withColumn("clean_weeks", F.coalesce("clean_weeks", F.lit(0)))
    gained = F.col("incremental_total").cast("double")
    bound = F.lit(certain) * F.col("usual_error") * F.sqrt("run_weeks")
    verdict = (
        F.when(gained.isNull() | (F.col("clean_weeks") < least_weeks), "unknown")
        .when((gained > 0) & (gained >= bound), "gain")
        .when((gained < 0) & (-gained >= bound), "loss")
        .otherwise("unclear")
    )
    return rows.select(
        "id", "first_pos", "first_year", "first_week", "run_weeks",
        F.col("incremental_total").alias("gained_units"), "clean_weeks", "usual_error", verdict.alias("verdict"),
    )


def revised_estimates(old: DataFrame, new: DataFrame, late_weeks: DataFrame) -> DataFrame:
    """Rows of ``old`` whose label or final estimate differs in ``new``.

    ``late_weeks`` holds the product-weeks that have late rows themselves.
    """
    columns = lambda df, name: df.select(
        *KEYS, F.col("type_2").alias(f"{name}_type_2"), F.col("estimated_reg_units_2").alias(f"{name}_estimate")
    )
    both = join_null_safe(columns(old, "old"), columns(new, "new"), KEYS, "inner")
    same = F.col("old_type_2").eqNullSafe(F.col("new_type_2")) & F.col("old_estimate").eqNullSafe(F.col("new_estimate"))
    own = late_weeks.withColumn("own_rows", F.lit(1))
    change = (F.col("new_estimate").cast("decimal(37,8)") - F.col("old_estimate").cast("decimal(37,8)")).cast(FINAL)
    revised = both.where(~same).withColumn("change_units", change)
    return join_null_safe(revised, own, KEYS, "left").fillna(0, ["own_rows"]).select(
        *KEYS, "old_type_2", "new_type_2", "old_estimate", "new_estimate", "change_units", "own_rows"
    )


def threshold_errors(estimates: dict[Decimal, DataFrame]) -> DataFrame:
    """Per threshold: cannibalized weeks, and baseline errors on weeks that all thresholds can be held to."""
    names = {t: f"estimate_{i}" for i, t in enumerate(estimates)}
    union = None
    for t, df in estimates.items():
        rows = df.select(*KEYS, "type", "type_2", "cat_week_promo_pct", "reg_units", "estimated_reg_units", F.lit(t).cast("decimal(2,1)").alias("threshold"))
        union = rows if union is None else union.unionByName(rows)
    least = F.col("cat_week_promo_pct") < F.lit(min(estimates))
    # One row per weekly row with the estimates of all thresholds side by side.
    rows = union.groupBy(*KEYS).agg(
        F.first(F.coalesce((F.col("type") == "R") & least, F.lit(False))).alias("regular"),
        F.first("reg_units").alias("reg_units"),
        *(F.max(F.when(F.col("threshold") == t, F.col("estimated_reg_units"))).alias(n) for t, n in names.items()),
        *(F.max(F.when((F.col("threshold") == t) & (F.col("type_2") == "D"), 1)).alias(f"d_{n}") for t, n in names.items()),
    )
    measured = F.col("regular") & F.col("reg_units").isNotNull()
    for n in names.values():
        measured = measured & F.col(n).isNotNull()
    each = F.array(*(
        F.struct(
            F.lit(t).cast("decimal(2,1)").alias("threshold"), F.col(f"d_{n}").alias("d"),
            F.when(measured, F.col(n) - F.col("reg_units")).alias("error"), F.when(measured, F.col("reg_units")).alias("units"),
        )
        for t, n in names.items()
    ))
    error = F.col("error").cast("double")
    return rows.select(F.inline(each)).groupBy("threshold").agg(
        F.count("d").alias("d_rows"),
        F.count("error").alias("weeks"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        F.when(F.sum("units") > 0, F.sum(F.abs(error)) / F.sum("units")).alias("wape"),
    )


# The 100 product-weeks with the most units, in SQL (DuckDB dialect) over a
# ``daily_sales`` view; a reference for ``top_unit_weeks``.
TOP_UNIT_WEEKS_SQL = f"""
WITH weekly AS ({WEEKLY_ROLLUP_SQL}),
u AS (
  SELECT id, category, year, week, type, promo_units + reg_units AS units
  FROM weekly
  WHERE promo_units + reg_units IS NOT NULL
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY units DESC, id ASC NULLS LAST, year ASC NULLS LAST,
                                 week ASC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
         id, category, year, week, type, units
  FROM u
)
SELECT * FROM ranked WHERE rank <= 100
"""
