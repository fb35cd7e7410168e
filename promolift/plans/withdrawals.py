"""Take faulty delivery files back out of the stored weekly table and baseline.

The weekly table is a ledger: one part with the sums of everything loaded, and
a part with negative sums for each withdrawal.  Adding the parts up gives the
weekly rows without the withdrawn files, so only the rows of those files are
read, not the history.  Besides units, the sums count rows and units present:
a product-week disappears with its last row, and its units are unknown once
every row left lacks them.

The final table then gets new rows only for products whose own weeks changed,
or whose regular weeks became or ceased to be cannibalized because the share
of promotions in their category crossed the threshold.  A part and its refresh
carry the same label, so a run that was cut off is completed by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.config import DEFAULT_CONFIG, PipelineConfig
from promolift.functions.columns import pad_product_id
from promolift.operators.cannibalization import category_week_promo_share
from promolift.operators.merge import add_counts, key_set, matches
from promolift.operators.weekly import WEEK_KEYS, WEEKLY_COLUMNS, masked_units
from promolift.plans.incremental import relabelled_products
from promolift.plans.promotion import BASELINE_COLUMNS, baseline_from_weekly
from promolift.sinks.store import committed_tags, committed_versions, read_newest_rows, write_tagged

MEASURES = ["rows", "p_count", "r_count", "promo_present", "promo_sum", "reg_present", "reg_sum"]


def file_sums(daily: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows and units of every product-week of each delivery file."""
    padded = daily.withColumn("id", pad_product_id("id", config.id_width))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return padded.groupBy("source_file", *WEEK_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("type") == "P").alias("p_count"),
        F.count_if(F.col("type") == "R").alias("r_count"),
        F.count("promo_units").alias("promo_present"), total("promo_units").alias("promo_sum"),
        F.count("reg_units").alias("reg_present"), total("reg_units").alias("reg_sum"),
    )


def _parts(spark: SparkSession, ledger: str, tags: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{ledger}/{v}" for v in committed_versions(spark, ledger) if v.split(".", 1)[1] in tags])


def weekly_left(parts: DataFrame) -> DataFrame:
    """The weekly rollup of all rows that no part has taken out."""
    left = add_counts(WEEK_KEYS, MEASURES)(parts).where("rows > 0")
    return masked_units(left.withColumns({
        "daily_promo_units": F.when(F.col("promo_present") > 0, F.col("promo_sum")),
        "daily_reg_units": F.when(F.col("reg_present") > 0, F.col("reg_sum")),
    })).select(*WEEKLY_COLUMNS)


def refresh(spark: SparkSession, workdir: str, config: PipelineConfig = DEFAULT_CONFIG) -> None:
    """Bring the final table up to date with every part of the ledger that it lacks."""
    ledger, final = f"{workdir}/ledger", f"{workdir}/final"
    tags = committed_tags(spark, ledger)
    for at, tag in enumerate(tags):
        if tag in committed_tags(spark, final):
            continue
        weekly = weekly_left(_parts(spark, ledger, tags[: at + 1]))
        if at == 0:
            write_tagged(baseline_from_weekly(weekly, config).select(*BASELINE_COLUMNS), final, tag)
            continue
        shares = category_week_promo_share(weekly)
        touched = _parts(spark, ledger, [tag]).select(*WEEK_KEYS)
        relabelled = relabelled_products(stored_baseline(spark, workdir), shares, touched, config)
        affected = key_set(touched.select("id").unionByName(relabelled), ["id"])
        series = weekly.join(affected, matches(weekly, affected, ["id"]), "left_semi")
        rows = baseline_from_weekly(series, config, shares).select(*BASELINE_COLUMNS)
        # A product without any rows left is stored without a label, which hides its older rows.
        gone = affected.join(weekly, matches(weekly, affected, ["id"]), "left_anti").select(F.col("_key_id").alias("id"))
        write_tagged(rows.unionByName(gone, allowMissingColumns=True), final, tag)


def store_baseline(spark: SparkSession, daily: DataFrame, workdir: str, config: PipelineConfig = DEFAULT_CONFIG) -> None:
    """Store the weekly ledger and the final table of all daily rows in an empty working folder."""
    if not committed_tags(spark, f"{workdir}/ledger"):
        loaded = add_counts(WEEK_KEYS, MEASURES)(file_sums(daily, config))
        write_tagged(loaded.withColumn("source_file", F.lit(None).cast("string")), f"{workdir}/ledger", "loaded")
    refresh(spark, workdir, config)


def withdraw_files(
    spark: SparkSession, daily: DataFrame, workdir: str, files: Column, config: PipelineConfig = DEFAULT_CONFIG
) -> bool:
    """Take the rows of all ``files`` (a condition on ``source_file``) out of the stored tables.

    Files that were withdrawn before stay withdrawn; returns False when there was nothing else to take out.
    """
    ledger = f"{workdir}/ledger"
    withdrawn = _parts(spark, ledger, committed_tags(spark, ledger)).where("source_file is not null").select("source_file")
    rows = daily.where(files).join(withdrawn.distinct(), "source_file", "left_anti")
    found = not rows.isEmpty()
    if found:
        negative = [(-F.col(m)).alias(m) for m in MEASURES]
        write_tagged(file_sums(rows, config).select("source_file", *WEEK_KEYS, *negative), ledger, f"withdrawn-{uuid.uuid4().hex}")
    refresh(spark, workdir, config)
    return found


def stored_baseline(spark: SparkSession, workdir: str) -> DataFrame:
    """The final table as it stands after all withdrawals."""
    return read_newest_rows(spark, f"{workdir}/final", ["id"]).where("type_2 is not null")
