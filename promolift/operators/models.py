"""Learned baselines and uplift with Spark ML.

Both models train distributed (Spark ML linear regression on a handful of
numeric features, solved in one pass by the normal equations) from the weekly
series that the pipeline builds, and score every row of interest with a
plain ``transform``.  Only the columns that a model needs are checkpointed to
the session's shared checkpoint folder, so fitting and scoring read them once.

* ``regular_units_forecast`` learns log regular units of clean weeks from the
  product's typical level (mean log units over its other clean weeks) and season
  (sine and cosine of the ISO week), and predicts the regular units a
  promotion week would have sold.
* ``promo_uplift_model`` learns the log ratio of promotion units to the
  estimated baseline on promotion weeks from run length, position in the
  run, season and the category's promotion share.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["id", "category", "year", "week"]


def _season(df: DataFrame) -> DataFrame:
    angle = 2 * math.pi * F.coalesce(F.col("week"), F.lit(26)).cast("double") / 52.0
    return df.withColumns({"season_sin": F.sin(angle), "season_cos": F.cos(angle)})


def _mean_of_others(level: str, total: Column, n: Column) -> Column:
    """Mean of a group's ``n`` levels without the row's own one; NULL if there is no other."""
    own = F.coalesce(F.col(level), F.lit(0.0))
    return F.try_divide(total - own, n - F.col(level).isNotNull().cast("int"))


def with_usual_levels(df: DataFrame) -> DataFrame:
    """Add ``product_level``, the mean ``_label`` of the product's other clean weeks.

    A product without another clean week is taken to sell as its category does.  Categories are
    added up and joined, since one of them may hold a large part of all rows.
    """
    product = Window.partitionBy("id")
    totals = df.groupBy(F.col("category").alias("_category")).agg(F.sum("_label").alias("_total"), F.count("_label").alias("_n"))
    joined = df.join(F.broadcast(totals), df["category"].eqNullSafe(totals["_category"]))
    of_product = _mean_of_others("_label", F.sum("_label").over(product), F.count("_label").over(product))
    of_category = _mean_of_others("_label", F.col("_total"), F.col("_n"))
    return joined.withColumn("product_level", F.coalesce(of_product, of_category)).drop("_category", "_total", "_n")


def _fitted(train: DataFrame, features: list[str], reg_param: float) -> PipelineModel:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_label", regParam=reg_param, solver="normal"),
    ]).fit(train)


def regular_units_forecast(final: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Model-based regular units for promotion weeks, next to the rule baseline."""
    clean = F.col("type_2") == "R"
    log_units = F.log1p(F.greatest(F.col("reg_units"), F.lit(0)).cast("double"))
    df = final.select(
        *KEYS, "type_2", "promo_units", "estimated_reg_units_2",
        F.when(clean & F.col("reg_units").isNotNull(), log_units).alias("_label"),
    )
    # One materialization feeds both the fit and the scoring.
    df = _season(with_usual_levels(df).where(F.col("product_level").isNotNull())).checkpoint()
    train = df.where(F.col("_label").isNotNull())
    model = _fitted(train, ["product_level", "season_sin", "season_cos"], reg_param)
    scored = model.transform(df.where(F.col("type_2") == "P"))
    return scored.select(
        *KEYS, "promo_units", "estimated_reg_units_2",
        F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)).alias("predicted_reg_units"),
    )


def promo_uplift_model(final: DataFrame, shares: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Predicted promotion units of promotion weeks from run shape and season."""
    by_run = Window.partitionBy("id", "b0")
    # Runs are measured before weeks that can't be learned from are left out.
    df = final.where(F.col("type_2") == "P").select(
        *KEYS, "promo_units", "estimated_reg_units_2",
        F.count(F.lit(1)).over(by_run).cast("double").alias("run_length"),
        (F.col("id_row_num") - F.coalesce(F.col("b0"), F.lit(0))).cast("double").alias("run_position"),
    )
    df = df.where((F.col("estimated_reg_units_2") > 0) & (F.col("promo_units") > 0)).withColumn(
        "_label", F.log(F.col("promo_units").cast("double") / F.col("estimated_reg_units_2").cast("double"))
    )
    df = df.join(
        shares.select("category", "year", "week", F.col("cat_week_promo_pct").cast("double").alias("category_promo_share")),
        ["category", "year", "week"], "left",
    ).fillna(0.0, ["category_promo_share"])
    df = _season(df).checkpoint()
    features = ["run_length", "run_position", "season_sin", "season_cos", "category_promo_share"]
    model = _fitted(df, features, reg_param)
    scored = model.transform(df)
    baseline = F.col("estimated_reg_units_2").cast("double")
    predicted = baseline * F.exp(F.col("prediction"))
    return scored.select(
        *KEYS, "run_length", "run_position", "promo_units", "estimated_reg_units_2",
        predicted.alias("predicted_promo_units"),
        (predicted - baseline).alias("predicted_uplift_units"),
    )
