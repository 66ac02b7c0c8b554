"""Per-sensor time-series jobs over the readings dataset.

Ordered operations split each sensor's series into event-time slices (see
``plantstream.operators.sequences``) so a sensor with a large share of all
readings is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream.functions.cleaning import in_percent, seconds_between
from plantstream.operators.sequences import (
    HOUR,
    exponential_smoothing as smooth,
    grid_fill,
    linear_trend,
    previous_in_order,
    time_slice,
    trailing_mean,
    value_runs,
)
from plantstream.plans.common import CLEAN_SQL, clean_series, distinct_readings, tables, with_kind

# Width of the slices an ordered per-sensor series is cut into.
SLICE_SECONDS = HOUR

# Distinct clean readings, as SQL for the equivalent statements below.
_SERIES_SQL = f"""SELECT reading_id, sensor_id, ts, value FROM sensor_readings
WHERE ts IS NOT NULL AND {CLEAN_SQL} QUALIFY row_number() OVER (PARTITION BY reading_id) = 1"""


def _series(spark: SparkSession, folder: str) -> DataFrame:
    (r,) = tables(spark, folder, "sensor_readings")
    return clean_series(r.select("reading_id", "sensor_id", "ts", "value"))


def exponential_smoothing(spark: SparkSession, folder: str, alpha: float = 0.2) -> DataFrame:
    """Exponentially smoothed value per reading, weight ``alpha`` on the newest value."""
    s = _series(spark, folder)
    out = smooth(s, ["sensor_id"], ["ts", "reading_id"], "value", alpha, time_slice("ts", SLICE_SECONDS))
    return out.select("reading_id", "sensor_id", "ts", "value", "smoothed")


EXPONENTIAL_SMOOTHING_SQL = f"""
WITH RECURSIVE d AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS rn FROM ({_SERIES_SQL})),
s AS (SELECT reading_id, sensor_id, ts, value, rn, value AS smoothed FROM d WHERE rn = 1
      UNION ALL
      SELECT d.reading_id, d.sensor_id, d.ts, d.value, d.rn, 0.2 * d.value + 0.8 * s.smoothed
      FROM s JOIN d ON d.sensor_id = s.sensor_id AND d.rn = s.rn + 1)
SELECT reading_id, sensor_id, ts, value, smoothed FROM s
"""


def hourly_profile_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and spread of each sensor's values per UTC hour of the day."""
    s = _series(spark, folder)
    return (s.groupBy("sensor_id", F.hour("ts").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev")))


HOURLY_PROFILE_BASELINE_SQL = f"""
SELECT sensor_id, CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS n, avg(value) AS mean,
       stddev_samp(value) AS stddev
FROM ({_SERIES_SQL}) GROUP BY 1, 2
"""


def anomaly_zscore(spark: SparkSession, folder: str, split_at: str = "2026-03-23 00:00:00",
                   min_n: int = 30, threshold: float = 4.0) -> DataFrame:
    """Readings after ``split_at`` more than ``threshold`` deviations from the sensor's
    mean and spread fitted on the readings before it."""
    s = _series(spark, folder)
    cut = F.to_timestamp(F.lit(split_at))
    fit = (s.where(F.col("ts") < cut).groupBy("sensor_id")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mu"), F.stddev_samp("value").alias("sd"))
           .where((F.col("n") >= min_n) & (F.col("sd") > 0)))
    scored = s.where(F.col("ts") >= cut).join(fit.select("sensor_id", "mu", "sd"), "sensor_id")
    z = (F.col("value") - F.col("mu")) / F.col("sd")
    return scored.select("reading_id", "sensor_id", "ts", "value", z.alias("z")).where(F.abs("z") > threshold)


ANOMALY_ZSCORE_SQL = f"""
WITH s AS ({_SERIES_SQL}),
f AS (SELECT sensor_id, avg(value) AS mu, stddev_samp(value) AS sd FROM s
      WHERE ts < TIMESTAMPTZ '2026-03-23 00:00:00+00' GROUP BY 1 HAVING count(*) >= 30 AND stddev_samp(value) > 0)
SELECT s.reading_id, s.sensor_id, s.ts, s.value, (s.value - f.mu) / f.sd AS z
FROM s JOIN f ON s.sensor_id = f.sensor_id
WHERE s.ts >= TIMESTAMPTZ '2026-03-23 00:00:00+00' AND abs((s.value - f.mu) / f.sd) > 4
"""


def hourly_means(series: DataFrame) -> DataFrame:
    return (series.groupBy("sensor_id", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n")))


def hourly_grid_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means on a gap-free grid per sensor, last mean carried into empty hours."""
    return grid_fill(hourly_means(_series(spark, folder)), ["sensor_id"], "hour", "mean_value", "n")


HOURLY_GRID_FILL_SQL = f"""
WITH h AS (SELECT sensor_id, date_trunc('hour', ts) AS hour, avg(value) AS m, count(*) AS n
           FROM ({_SERIES_SQL}) GROUP BY 1, 2),
sp AS (SELECT sensor_id, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY 1),
g AS (SELECT sensor_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM sp)
SELECT g.sensor_id, g.hour,
       last_value(h.m IGNORE NULLS) OVER (PARTITION BY g.sensor_id ORDER BY g.hour
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mean_value,
       coalesce(h.n, 0) AS n, h.n IS NULL AS is_filled
FROM g LEFT JOIN h ON g.sensor_id = h.sensor_id AND g.hour = h.hour
"""


def rolling_hour_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean of the sensor's values over [ts - 1 hour, ts] for each reading."""
    s = _series(spark, folder)
    out = trailing_mean(s, ["sensor_id"], "ts", "value", HOUR)
    return out.select("reading_id", "sensor_id", "ts", "value", "n_window", "mean_window")


ROLLING_HOUR_MEAN_SQL = f"""
SELECT reading_id, sensor_id, ts, value, count(value) OVER w AS n_window, avg(value) OVER w AS mean_window
FROM ({_SERIES_SQL})
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
"""


def step_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change from each reading's predecessor of the same sensor, with the elapsed seconds."""
    s = _series(spark, folder)
    p = previous_in_order(s, ["sensor_id"], ["ts", "reading_id"], time_slice("ts", SLICE_SECONDS), ["value", "ts"])
    return (p.where(F.col("prev_ts").isNotNull())
            .select("reading_id", "sensor_id", "ts", "value", "prev_value",
                    (F.col("value") - F.col("prev_value")).alias("delta"),
                    seconds_between("ts", "prev_ts").alias("seconds")))


STEP_CHANGES_SQL = f"""
WITH l AS (SELECT *, lag(value) OVER w AS prev_value, lag(ts) OVER w AS prev_ts FROM ({_SERIES_SQL})
           WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id))
SELECT reading_id, sensor_id, ts, value, prev_value, value - prev_value AS delta,
       (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS seconds
FROM l WHERE prev_ts IS NOT NULL
"""


def stuck_sensor_runs(spark: SparkSession, folder: str, min_length: int = 10) -> DataFrame:
    """Runs of ``min_length`` or more consecutive readings repeating exactly one value."""
    s = _series(spark, folder)
    runs = value_runs(s, ["sensor_id"], ["ts", "reading_id"], "ts", "value", time_slice("ts", SLICE_SECONDS))
    return runs.where(F.col("length") >= min_length).select("sensor_id", "start_ts", "end_ts", "value", "length")


STUCK_SENSOR_RUNS_SQL = f"""
WITH m AS (SELECT *, CASE WHEN lag(value) OVER w = value THEN 0 ELSE 1 END AS new_run FROM ({_SERIES_SQL})
           WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id)),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m)
SELECT sensor_id, min(ts) AS start_ts, max(ts) AS end_ts, first(value) AS value, count(*) AS length
FROM r GROUP BY sensor_id, run HAVING count(*) >= 10
"""


def battery_drain_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares battery drain rate per sensor in percent per day, and mean charge."""
    (r,) = tables(spark, folder, "sensor_readings")
    d = distinct_readings(r.where(F.col("ts").isNotNull() & in_percent("battery_pct").isNotNull())
                          .select("reading_id", "sensor_id", "ts", "battery_pct"))
    days = F.unix_micros("ts") / F.lit(86_400_000_000.0)
    t = linear_trend(d, ["sensor_id"], days, "battery_pct")
    return t.select("sensor_id", "n", F.col("slope").alias("slope_per_day"), F.col("mean_y").alias("mean_battery"))


BATTERY_DRAIN_TREND_SQL = """
WITH d AS (SELECT * FROM sensor_readings WHERE ts IS NOT NULL AND battery_pct BETWEEN 0 AND 100
           QUALIFY row_number() OVER (PARTITION BY reading_id) = 1)
SELECT sensor_id, count(*) AS n,
       CASE WHEN var_pop(epoch_us(ts) / 86400e6) > 0 THEN regr_slope(battery_pct, epoch_us(ts) / 86400e6) END
         AS slope_per_day,
       avg(battery_pct) AS mean_battery
FROM d GROUP BY 1
"""


def top_noisy_sensors(spark: SparkSession, folder: str, k: int = 10, min_n: int = 30) -> DataFrame:
    """The k sensors of each kind with the largest spread of values.

    ``row_number() <= k`` is planned with a partial per-partition limit before
    the shuffle, so each kind's candidates are cut to k per task early.
    """
    s = _series(spark, folder)
    (g,) = tables(spark, folder, "sensor_registry")
    per = (with_kind(s, g).groupBy("kind", "sensor_id")
           .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("stddev"))
           .where(F.col("n") >= min_n))
    w = Window.partitionBy("kind").orderBy(F.col("stddev").desc_nulls_last(), F.col("sensor_id"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("kind", "rank", "sensor_id", "n", "stddev"))


TOP_NOISY_SENSORS_SQL = f"""
WITH p AS (SELECT lower(trim(g.sensor_kind)) AS kind, s.sensor_id, count(*) AS n, stddev_samp(s.value) AS stddev
           FROM ({_SERIES_SQL}) s JOIN sensor_registry g ON s.sensor_id = g.sensor_id
           GROUP BY 1, 2 HAVING count(*) >= 30)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY stddev DESC NULLS LAST, sensor_id) AS INTEGER) AS rank,
       sensor_id, n, stddev
FROM p QUALIFY rank <= 10
"""


def sequence_gaps(spark: SparkSession, folder: str, seq_slice: int = 1 << 16) -> DataFrame:
    """Missing device counter values between consecutive distinct counters per sensor."""
    (r,) = tables(spark, folder, "sensor_readings")
    d = r.select("sensor_id", "seq").distinct()
    p = previous_in_order(d, ["sensor_id"], ["seq"], F.floor(F.col("seq") / seq_slice), ["seq"])
    return (p.where((F.col("seq") - F.col("prev_seq")) > 1)
            .select("sensor_id", F.col("prev_seq").alias("after_seq"), F.col("seq").alias("next_seq"),
                    (F.col("seq") - F.col("prev_seq") - 1).alias("missing")))


SEQUENCE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT sensor_id, seq FROM sensor_readings),
l AS (SELECT sensor_id, lag(seq) OVER (PARTITION BY sensor_id ORDER BY seq) AS after_seq, seq AS next_seq FROM d)
SELECT sensor_id, after_seq, next_seq, next_seq - after_seq - 1 AS missing FROM l WHERE next_seq - after_seq > 1
"""


def sensor_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered sensor and UTC day with readings: distinct readings received,
    readings expected from the nominal sample period, and their ratio.

    Low coverage points at gateways or sensors that lose readings.
    """
    (r,) = tables(spark, folder, "sensor_readings")
    (g,) = tables(spark, folder, "sensor_registry")
    d = distinct_readings(r.where(F.col("ts").isNotNull()).select("reading_id", "sensor_id", "ts"))
    per_day = d.groupBy("sensor_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    j = per_day.join(g.select("sensor_id", "sample_period_s"), "sensor_id")
    expected = F.lit(86_400.0) / F.col("sample_period_s")
    return j.select("sensor_id", "day", "n", expected.alias("expected"),
                    F.try_divide(F.col("n"), expected).alias("coverage"))


SENSOR_COVERAGE_DAILY_SQL = """
WITH d AS (SELECT sensor_id, ts FROM sensor_readings WHERE ts IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY reading_id) = 1)
SELECT d.sensor_id, CAST(d.ts AS DATE) AS day, count(*) AS n, 86400.0 / g.sample_period_s AS expected,
       count(*) / (86400.0 / g.sample_period_s) AS coverage
FROM d JOIN sensor_registry g ON d.sensor_id = g.sensor_id GROUP BY d.sensor_id, 2, g.sample_period_s
"""
