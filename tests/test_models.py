"""Clustering and forecasting: properties and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from plantstream.plans import explore
from plantstream.plans.common import clean_series
from plantstream.tables import read_table


def test_clusters_cover_sensors_deterministically(spark, sf001):
    a = explore.sensor_profile_clusters(spark, sf001, k=4).toPandas().sort_values("sensor_id")
    b = explore.sensor_profile_clusters(spark, sf001, k=4).toPandas().sort_values("sensor_id")
    assert a.sensor_id.is_unique and len(a) > 0
    assert a.cluster.between(0, 3).all() and (a.distance >= 0).all() and (a.n_hours >= 12).all()
    assert (a.cluster.to_numpy() == b.cluster.to_numpy()).all()


def test_forecast_held_out_day(spark, sf001):
    until = "2026-03-29 00:00:00"
    f = explore.forecast_next_day(spark, sf001, until=until).toPandas()
    s = clean_series(read_table(spark, sf001, "sensor_readings"))
    day = s.where((F.col("ts") >= F.to_timestamp(F.lit(until)))
                  & (F.col("ts") < F.to_timestamp(F.lit(until)) + F.expr("INTERVAL 1 DAY")))
    actual = day.groupBy("sensor_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.avg("value").alias("m")).toPandas()
    hist = s.where(F.col("ts") < F.to_timestamp(F.lit(until))).groupBy("sensor_id").agg(
        F.avg("value").alias("flat")).toPandas()
    assert f.groupby("sensor_id").size().eq(24).all()
    assert pd.to_datetime(f.hour).min() == pd.Timestamp(until)
    j = actual.merge(f, on=["sensor_id", "hour"]).merge(hist, on="sensor_id")
    assert len(j) > 100
    mae = np.abs(j.forecast - j.m).mean()
    flat = np.abs(j.flat - j.m).mean()
    assert mae <= flat * 1.5, (mae, flat)
