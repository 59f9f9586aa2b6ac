"""Predictive models: cancellation risk and carrier passenger forecasts.

Both train on Spark: the risk model is an MLlib pipeline whose fitting is a
distributed tree-aggregate over the training rows; the forecast is a linear
trend plus a calendar-month level per carrier, fitted in closed form with
windows and grouped aggregates over monthly totals, so no carrier's history is ever gathered in one
place.
"""

from __future__ import annotations

import uuid
import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.functions.periods import year_month_padded
from contrail.plans.traffic import DOMESTIC, NAME
from contrail.session import shared_dir

# --- cancellation risk -----------------------------------------------------------------

RISK_FEATURES = ["month_of_year", "day_of_week", "unique_carrier", "state", "origin", "dest"]


def cancellation_examples(flights: DataFrame) -> DataFrame:
    """Flights with a valid flag as labelled examples (label 1.0 = cancelled)."""
    rows = flights.where(F.col("cancelled").isNotNull() & F.col("fl_date").isNotNull())
    return rows.select(
        "fl_date", "unique_carrier", "state", "origin", "dest",
        F.when(F.col("cancelled") >= 1, 1.0).otherwise(0.0).alias("label"),
        F.month("fl_date").cast("string").alias("month_of_year"),
        F.dayofweek("fl_date").cast("string").alias("day_of_week"),
    ).fillna({"state": "(unknown)"})


def cancellation_pipeline(reg_param: float = 0.01, max_iter: int = 10_000) -> Pipeline:
    """Categorical features one-hot encoded, then a logistic regression.

    Unseen categories at scoring time fall into an extra bucket rather than
    failing.
    """
    indexed = [f"{c}_idx" for c in RISK_FEATURES]
    encoded = [f"{c}_vec" for c in RISK_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=RISK_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter, weightCol="flights"),
    ])


def fit_cancellation_model(examples: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on counted groups of equal features and label, which is the same fit on far fewer rows.

    The model returned was written to the shared folder and loaded again: a model fresh from
    fitting carries its training summary and with it the session, which executors can't be sent.
    """
    groups = examples.groupBy(*RISK_FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("flights"))
    model = cancellation_pipeline(reg_param).fit(groups)
    fitted = model.stages[-1]
    if fitted.summary.totalIterations >= fitted.getMaxIter():
        warnings.warn("the cancellation model has not converged", stacklevel=2)
    path = f"{shared_dir(examples.sparkSession)}/cancellation-model-{uuid.uuid4().hex}"
    model.write().save(path)
    return PipelineModel.load(path)


def score_cancellation_risk(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Each flight with its predicted cancellation probability."""
    scored = model.transform(examples)
    return scored.select(
        "fl_date", "unique_carrier", "state", "origin", "dest",
        F.col("label").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"))


def cancellation_risk_model(flights: DataFrame, holdout_fraction: float = 0.2,
                            seed: int = 42) -> DataFrame:
    """Train on a random share of flights and score the held-out rest.

    A hash of the row decides, so equal rows fall on the same side and the split does
    not depend on partitioning; every held-out flight gets a probability.
    """
    examples = cancellation_examples(flights)
    held_out = F.pmod(F.xxhash64(*examples.columns, F.lit(seed)), F.lit(10_000)) < holdout_fraction * 10_000
    model = fit_cancellation_model(examples.where(~held_out))
    return score_cancellation_risk(model, examples.where(held_out))


# --- passenger forecast -----------------------------------------------------------------


def carrier_monthly_passengers(market: DataFrame) -> DataFrame:
    """DU passengers per named carrier and month, with a month index `t`."""
    rows = market.where((F.col("data_source") == DOMESTIC) & F.col("year").isNotNull()
                        & F.col("month").isNotNull() & F.col(NAME).isNotNull()
                        & F.col("passengers").isNotNull())
    return (rows.groupBy(NAME, "year", "month").agg(F.sum("passengers").alias("passengers"))
            .withColumn("t", F.col("year") * 12 + F.col("month") - 1))


def fit_trend_and_season(monthly: DataFrame) -> DataFrame:
    """One row per carrier: trend slope, calendar-month levels and history size.

    The slope is the mean change between months twelve apart, divided by
    twelve (seasonal differencing: seasonality cancels out); a carrier with
    no such pair falls back to the least-squares slope over the month index,
    covar_pop(t, y) / var_pop(t), and to 0 with a single month. A calendar
    month's level is the mean of passengers minus slope * t over that month's
    history; months never seen use the carrier's overall level.

    Everything runs as windows over the carrier's monthly rows and two small
    aggregates; the month levels travel as a map of at most twelve entries.
    """
    carrier = Window.partitionBy(NAME)
    year_ago = Window.partitionBy(NAME).orderBy("t").rangeBetween(-12, -12)
    y, t = F.col("passengers"), F.col("t")
    fitted = (monthly
              .withColumn("_prev", F.first(y).over(year_ago))
              .withColumn("_s12", F.avg((y - F.col("_prev")) / 12.0).over(carrier))
              .withColumn("_cov", F.covar_pop(t, y).over(carrier))
              .withColumn("_var", F.var_pop(t).over(carrier))
              .withColumn("slope", F.coalesce(
                  F.col("_s12"), F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var")),
                  F.lit(0.0)))
              .withColumn("_level", y - F.col("slope") * t))
    per_month = (fitted.groupBy(NAME, "month")
                 .agg(F.avg("_level").alias("_month_level"), F.sum("_level").alias("_sum"),
                      F.count(F.lit(1)).alias("_n"), F.max("slope").alias("slope"),
                      F.max("t").alias("_last")))
    return (per_month.groupBy(NAME)
            .agg(F.max("slope").alias("slope"), F.max("_last").alias("_last"),
                 F.sum("_n").alias("history_months"),
                 (F.sum("_sum") / F.sum("_n")).alias("_level"),
                 F.map_from_entries(F.collect_list(F.struct("month", "_month_level")))
                 .alias("_levels")))


def monthly_passenger_forecast(market: DataFrame, horizon: int = 12) -> DataFrame:
    """Each carrier's domestic passengers for the `horizon` months after its last month.

    forecast = slope * t + level of the calendar month, floored at 0.
    Carriers are independent; the future months are generated per carrier
    with `sequence`, so the output has `horizon` rows per carrier.
    """
    fit = fit_trend_and_season(carrier_monthly_passengers(market))
    future = (fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
              .withColumn("t", F.col("_last") + F.col("horizon"))
              .withColumn("month", (F.col("t") % 12 + 1).cast("int"))
              .withColumn("year", F.floor(F.col("t") / 12).cast("int")))
    level = F.coalesce(F.element_at("_levels", F.col("month")), F.col("_level"))
    return (future.select(NAME, year_month_padded("year", "month").alias("period"), "horizon",
                          F.greatest(F.lit(0.0), F.col("slope") * F.col("t") + level)
                          .alias("forecast_passengers"),
                          "history_months", F.col("slope").alias("trend_per_month"))
            .orderBy(NAME, "horizon"))
