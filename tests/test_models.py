"""Models: held-out quality of the risk model, exact recovery for the forecast."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from contrail.jobs import models as jobs
from contrail.operators.typing import typed_market
from contrail.plans import models
from tests.helpers import market_df


def test_risk_model_beats_chance_and_is_calibrated(spark, data_root):
    # A session that has observed metrics can no longer be serialised with a model.
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    scored = jobs.cancellation_risk_model(spark, os.path.join(data_root, "sf0.01")).cache()
    n, rate, mean_p, lo, hi = scored.agg(
        F.count(F.lit(1)), F.avg("cancelled"), F.avg("cancel_probability"),
        F.min("cancel_probability"), F.max("cancel_probability")).first()
    assert n > 3000
    assert 0.0 <= lo <= hi <= 1.0
    assert abs(mean_p - rate) < 0.01
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability",
                                        labelCol="cancelled").evaluate(scored)
    assert auc > 0.55
    scored.unpersist()


def test_forecast_recovers_trend_and_season(spark):
    # A made-up carrier whose passengers follow 1000 + 10 t plus a fixed monthly pattern.
    pattern = [50, -20, 0, 30, -10, 5, 40, -40, 15, -25, -30, -15]
    rows = []
    for year in (2015, 2016, 2017):
        for month in range(1, 13):
            t = year * 12 + month - 1
            y = 1000 + 10 * (t - 2015 * 12) + pattern[month - 1]
            rows.append(dict(passengers=f"{y:.2f}", freight="0.00", mail="0.00", distance="1.00",
                             unique_carrier_name="Test Air", year=str(year), month=str(month),
                             data_source="DU"))
    got = models.monthly_passenger_forecast(typed_market(market_df(spark, rows))).collect()
    assert [r.horizon for r in got] == list(range(1, 13))
    assert got[0].period == "2018-01" and got[-1].period == "2018-12"
    for r in got:
        t = 2018 * 12 + r.horizon - 1
        assert r.forecast_passengers == pytest.approx(
            1000 + 10 * (t - 2015 * 12) + pattern[r.horizon - 1], abs=1e-6)


def test_forecast_matches_least_squares(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    monthly = models.carrier_monthly_passengers(
        typed_market(spark.read.parquet(f"{path}/t100_market.parquet"))).toPandas()
    got = {(r.unique_carrier_name, r.horizon): r.forecast_passengers
           for r in jobs.monthly_passenger_forecast(spark, path).collect()}
    for name, g in list(monthly.groupby("unique_carrier_name"))[:10]:
        t, y = g["t"].to_numpy(float), g["passengers"].to_numpy(float)
        by_t = dict(zip(t, y))
        diffs = [(by_t[x] - by_t[x - 12]) / 12 for x in t if x - 12 in by_t]
        if diffs:
            slope = float(np.mean(diffs))
        elif len(set(t)) > 1:
            slope = float(np.polyfit(t, y, 1)[0])
        else:
            slope = 0.0
        level = y - slope * t
        months = g["month"].to_numpy()
        for h in range(1, 13):
            tt = t.max() + h
            m = int(tt % 12 + 1)
            lv = level[months == m].mean() if (months == m).any() else level.mean()
            expected = max(0.0, slope * tt + lv)
            assert got[(name, h)] == pytest.approx(expected, rel=1e-6, abs=1e-6)
