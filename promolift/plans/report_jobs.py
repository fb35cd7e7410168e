"""Runnable diagnostic, report, approximate and model jobs.

Like ``plans.jobs``, each takes a SparkSession and the folder of input tables
and returns a DataFrame.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from promolift.config import PipelineConfig
from promolift.operators import approx, models, placebo, planning, quality, reports
from promolift.operators.baseline import estimate_baseline
from promolift.operators.calendar_baseline import calendar_distance_baseline as calendar_baseline_of
from promolift.operators.cannibalization import cannibalization_label, category_week_promo_share
from promolift.operators.metrics import product_promo_share
from promolift.operators.runs import promo_run_markers_cross_series as cross_markers_of
from promolift.operators.runs import promo_run_summary as run_summary_of
from promolift.operators.weekly import mixed_type_weeks as mixed_of
from promolift.operators.weekly import weekly_rollup
from promolift.operators.weekly import weekly_units_discarded as discarded_of
from promolift.plans.promotion import baseline_from_labelled, baseline_from_weekly
from promolift.plans.staged import weekly_once
from promolift.sinks.store import job_dir, store_and_reload
from promolift.sources import csv_feed
from promolift.sources.tables import read_daily_sales, read_sales_feed, read_weekly_sales


def _daily(spark, sf_dir):
    return read_daily_sales(spark, sf_dir)


def _weekly(spark, sf_dir):
    return weekly_rollup(_daily(spark, sf_dir))


def _weekly_once(spark, sf_dir):
    return weekly_once(spark, _daily(spark, sf_dir), job_dir(spark, "weekly_once", sf_dir))


def _final(spark, sf_dir):
    return baseline_from_weekly(_weekly_once(spark, sf_dir))


# What reports on whole runs read of the final table.
RUN_COLUMNS = [
    "id", "category", "year", "week", "type_2", "promo_units", "id_row_num", "flag", "b0", "f0", "window_size",
    "window_frame_reg_units_1", "window_frame_reg_units_2", "window_frame_estimated_units_1",
    "window_frame_estimated_units_2", "up_degree", "up_degree_2", "estimated_reg_units_2",
]


def _final_once(spark, sf_dir, *more):
    """The final table's run columns, stored for reports that use them more than once."""
    rows = _final(spark, sf_dir).select(*RUN_COLUMNS, *more)
    return store_and_reload(spark, rows, f"{job_dir(spark, 'final_once', sf_dir)}/final")


def _labelled(spark, sf_dir):
    return cannibalization_label(_weekly_once(spark, sf_dir))


def promo_run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per promotion run with bounds, size, units and frames."""
    return run_summary_of(_final(spark, sf_dir))


def promo_run_markers_cross_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run markers where series ends see the neighbouring product's rows."""
    final = _final_once(spark, sf_dir)
    return cross_markers_of(final).select(
        "id", "category", "year", "week", "flag", "window_frame", "window_start", "window_end"
    )


def frame_week_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frame weeks with their own and the next frame week's units and estimates."""
    return reports.frame_week_pairs(_final(spark, sf_dir))


def seasonal_lift_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per long promotion run with frame values and lift factor."""
    return reports.seasonal_lift_factors(_final(spark, sf_dir))


def promo_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promotion weeks of long runs with their share of the run's units."""
    return reports.promo_weights(_final(spark, sf_dir))


def lifted_run_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per long run: baseline totals before and after the lift."""
    return reports.lifted_run_totals(_final(spark, sf_dir))


def weekly_units_discarded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product-week: daily units the weekly vote discards."""
    return discarded_of(_daily(spark, sf_dir))


def mixed_type_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product-weeks mixing promotion and regular rows, with ties flagged."""
    return mixed_of(_daily(spark, sf_dir))


def series_gap_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product: calendar weeks missing between first and last sale."""
    return quality.series_gap_report(_weekly(spark, sf_dir))


def product_category_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products sold under more than one category."""
    return quality.product_category_conflicts(_daily(spark, sf_dir))


def date_week_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily rows whose date is unreadable or disagrees with year and week."""
    return quality.date_week_mismatch(_daily(spark, sf_dir))


def daily_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Offending row counts of each daily data-quality check."""
    return quality.daily_quality_profile(_daily(spark, sf_dir))


def dedupe_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily rows with exact repeats removed."""
    return quality.dedupe_daily_sales(_daily(spark, sf_dir))


def csv_quarantine_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected raw CSV lines per file and reason."""
    return csv_feed.csv_quarantine_report(read_sales_feed(spark, sf_dir))


def delivery_file_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivery file: rows, load times, dates covered and late rows."""
    return quality.delivery_file_profile(_daily(spark, sf_dir))


def late_row_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per ISO week of sale: rows that arrived after the week ended."""
    return quality.late_row_weeks(_daily(spark, sf_dir))


def weekly_feed_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Offending row counts of each weekly-feed data-quality check."""
    return quality.weekly_feed_quality_profile(read_weekly_sales(spark, sf_dir))


def feed_file_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per raw export file: header, blank, valid, quarantined and repeated lines."""
    return csv_feed.feed_file_summary(read_sales_feed(spark, sf_dir))


def promo_incremental_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per promotion week: units beyond the final baseline."""
    return reports.promo_incremental_units(_final(spark, sf_dir))


def promo_run_efficiency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per promotion run: promotion units against its summed baseline."""
    final = _final_once(spark, sf_dir)
    return reports.promo_run_efficiency(run_summary_of(final), final)


def category_cannibalization_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category and year: promotion, cannibalized and clean weeks."""
    return reports.category_cannibalization_summary(_labelled(spark, sf_dir))


def cannibalized_units_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category and year: cannibalized weeks' units against their baseline."""
    return reports.cannibalized_units_gap(estimate_baseline(_labelled(spark, sf_dir)))


def top_promoted_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category: the ten products with the highest promotion-week share."""
    weekly = _weekly(spark, sf_dir)
    return reports.top_promoted_products(weekly, product_promo_share(weekly))


def top_unit_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 100 product-weeks with the most units."""
    return reports.top_unit_weeks(_weekly(spark, sf_dir))


def seasonal_index_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category and ISO week number: units relative to the category mean."""
    return reports.seasonal_index_by_category(_weekly(spark, sf_dir))


def run_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Promotion runs by length, with edge and lifted counts."""
    final = _final_once(spark, sf_dir)
    return reports.run_length_histogram(run_summary_of(final), reports.seasonal_lift_factors(final))


def product_series_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product: series span, label counts, categories and baseline coverage."""
    return reports.product_series_summary(_final(spark, sf_dir))


def baseline_backtest_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category: baseline error against actual units on clean weeks."""
    return reports.baseline_backtest_error(estimate_baseline(_labelled(spark, sf_dir)))


def peak_season_run_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category: share of long promotion runs that were lifted."""
    final = _final_once(spark, sf_dir)
    return reports.peak_season_run_share(reports.seasonal_lift_factors(final), final)


def approx_products_per_category_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct products per category-week (HyperLogLog++)."""
    return approx.approx_products_per_category_week(_daily(spark, sf_dir))


def approx_weekly_units_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly units per category."""
    return approx.approx_weekly_units_quantiles(_weekly(spark, sf_dir))


def approx_top_products_by_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products holding at least one percent of all units."""
    return approx.approx_top_products_by_units(_daily(spark, sf_dir))


def regular_units_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model-predicted regular units of promotion weeks."""
    return models.regular_units_forecast(_final(spark, sf_dir))


def promo_uplift_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model-predicted promotion units and uplift of promotion weeks."""
    weekly = _weekly_once(spark, sf_dir)
    return models.promo_uplift_model(baseline_from_weekly(weekly), category_week_promo_share(weekly))


def calendar_distance_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Baseline with neighbour distances in calendar weeks."""
    return calendar_baseline_of(_labelled(spark, sf_dir))


def promo_roi_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category and year: units gained by promotion runs per promotion week."""
    final = _final_once(spark, sf_dir)
    return reports.promo_roi_by_category(reports.promo_run_efficiency(run_summary_of(final), final), final)


def net_category_promo_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per category and week: did promotions grow the category or only shift its sales?"""
    return reports.net_category_promo_effect(_final(spark, sf_dir))


def cannibalization_threshold_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Baseline errors under five cannibalization thresholds, on the same clean weeks."""
    weekly = _weekly_once(spark, sf_dir)
    thresholds = [Decimal(f"0.{i}") for i in range(1, 6)]
    labelled = {t: cannibalization_label(weekly, PipelineConfig(cannibalization_threshold=t)) for t in thresholds}
    return reports.threshold_errors({t: estimate_baseline(df) for t, df in labelled.items()})


def promo_run_net_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per promotion run: what is left of its gain after what other products and later weeks lost."""
    final = _final_once(spark, sf_dir, "reg_units", "estimated_reg_units", "pre_wma")
    return reports.promo_run_net_effect(run_summary_of(final), final)


def promo_run_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per promotion run: is its gain more than the baseline's usual error?"""
    final = _final_once(spark, sf_dir, "reg_units", "estimated_reg_units")
    return reports.promo_run_significance(run_summary_of(final), final)


def placebo_promotion_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Final baseline errors on regular weeks that are treated as promotions."""
    return placebo.placebo_errors(baseline_from_labelled(placebo.placebo_trials(_labelled(spark, sf_dir))))


def _clean_once(spark, sf_dir):
    rows = planning.clean_weeks(_labelled(spark, sf_dir))
    return store_and_reload(spark, rows, f"{job_dir(spark, 'clean_once', sf_dir)}/clean")


def upcoming_regular_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Regular units to expect of each product in the eight weeks after the last one sold."""
    clean = _clean_once(spark, sf_dir)
    return planning.upcoming_regular_units(clean, [planning.last_week(clean)]).drop("origin")


def upcoming_units_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Errors of the same forecast made at six earlier weeks, by category and weeks ahead."""
    clean = _clean_once(spark, sf_dir)
    last = planning.last_week(clean)
    forecast = planning.upcoming_regular_units(clean, [last - i * planning.HORIZON for i in range(1, 7)])
    return planning.upcoming_units_errors(clean, forecast)


def promo_rest_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Do promotions sell more after a longer rest?  Lift over the baseline by weeks since the previous run."""
    final = _final_once(spark, sf_dir)
    return planning.promo_rest_effect(run_summary_of(final), final)
