"""Reports on sites: condensation risk, energy use and the nightly report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.functions.cleaning import clean_value, seconds_between
from plantstream.operators.asof import latest_before
from plantstream.operators.eda import join_groups
from plantstream.operators.sequences import HOUR, previous_in_order, time_slice
from plantstream.plans.common import CLEAN_SQL, clean_series, distinct_readings, tables, with_kind
from plantstream.session import scratch_dir

# Magnus formula for the dew point over water.
MAGNUS_A, MAGNUS_B = 17.62, 243.12


def site_dew_point(spark: SparkSession, folder: str) -> DataFrame:
    """Each temperature reading with its site's latest humidity reading and the dew point."""
    readings, registry = tables(spark, folder, "sensor_readings", "sensor_registry")
    known = with_kind(distinct_readings(readings.where("ts IS NOT NULL")).drop("unit"), registry, "site_id", "unit")
    known = known.where("site_id IS NOT NULL")
    celsius = F.when(F.col("unit") == "F", (F.col("value") - 32) / 1.8).otherwise(F.col("value"))
    warm = known.where("kind = 'temperature'").select("reading_id", "site_id", "ts", celsius.alias("temp_c"))
    humid = known.where("kind = 'humidity' AND value > 0 AND value <= 100").select(
        "site_id", "ts", F.col("reading_id").alias("humidity_id"), F.col("value").alias("humidity"),
        F.col("ts").alias("humidity_ts"))
    found = latest_before(warm.where("temp_c >= -45 AND temp_c <= 60"), humid, ["site_id"], "ts", "humidity_id",
                          ["humidity_id", "humidity", "humidity_ts"])
    found = found.select("reading_id", "site_id", "ts", "temp_c", "latest.*")
    g = F.log(F.col("humidity") / 100) + MAGNUS_A * F.col("temp_c") / (MAGNUS_B + F.col("temp_c"))
    return found.select("reading_id", "site_id", "ts", "temp_c", "humidity_id", "humidity",
                        seconds_between("ts", "humidity_ts").alias("age_s"),
                        (MAGNUS_B * g / (MAGNUS_A - g)).alias("dew_point_c"))


SITE_DEW_POINT_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, sensor_id, ts, value FROM sensor_readings WHERE ts IS NOT NULL),
k AS (SELECT reading_id, site_id, ts, value, unit, lower(trim(sensor_kind)) AS kind
      FROM r JOIN sensor_registry USING (sensor_id) WHERE site_id IS NOT NULL AND NOT isnan(value)),
t AS (SELECT reading_id, site_id, ts, CASE WHEN unit = 'F' THEN (value - 32) / 1.8 ELSE value END AS temp_c
      FROM k WHERE kind = 'temperature'),
h AS (SELECT site_id, ts AS humidity_ts, max(reading_id) AS humidity_id, max_by(value, reading_id) AS humidity
      FROM k WHERE kind = 'humidity' AND value > 0 AND value <= 100 GROUP BY 1, 2),
j AS (SELECT t.*, humidity_id, humidity, epoch_us(ts) / 1e6 - epoch_us(humidity_ts) / 1e6 AS age_s,
             ln(humidity / 100) + 17.62 * temp_c / (243.12 + temp_c) AS g
      FROM t ASOF LEFT JOIN h ON t.site_id = h.site_id AND t.ts >= h.humidity_ts WHERE temp_c BETWEEN -45 AND 60)
SELECT reading_id, site_id, ts, temp_c, humidity_id, humidity, age_s, 243.12 * g / (17.62 - g) AS dew_point_c FROM j
"""


def daily_area(points: DataFrame, key: str) -> DataFrame:
    """Area under each key's line through its points (key, ts, value), cut at UTC midnights:
    key, day, hours covered and area in value-hours.  Points of a key have distinct times."""
    lines = previous_in_order(points, [key], ["ts"], time_slice("ts", 24 * HOUR), ["ts", "value"])
    lines = lines.where("prev_ts IS NOT NULL")
    days = F.explode(F.sequence(F.to_date("prev_ts"), F.to_date("ts"))).alias("day")
    parts = lines.select(key, "ts", "value", "prev_ts", "prev_value", days)
    begin = F.greatest(F.col("prev_ts"), F.col("day").cast("timestamp"))
    end = F.least(F.col("ts"), F.date_add("day", 1).cast("timestamp"))
    parts = parts.withColumn("_begin", begin).withColumn("_end", end).where("_end > _begin")
    hours = seconds_between("_end", "_begin") / 3600
    # The mean of a straight line is its value in the middle.
    middle = (seconds_between("_begin", "prev_ts") + seconds_between("_end", "prev_ts")) / 2
    slope = (F.col("value") - F.col("prev_value")) / seconds_between("ts", "prev_ts")
    parts = parts.select(key, "day", hours.alias("hours"), (F.col("prev_value") + slope * middle).alias("mean"))
    return parts.groupBy(key, "day").agg(F.sum("hours").alias("hours"), F.sum(F.expr("mean * hours")).alias("area"))


def site_energy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per site and UTC day from the power readings of its sensors."""
    readings, registry = tables(spark, folder, "sensor_readings", "sensor_registry")
    meters = registry.where("unit = 'kW'").select("sensor_id", "site_id")
    points = clean_series(readings).join(meters.select("sensor_id"), "sensor_id", "left_semi")
    points = points.groupBy("sensor_id", "ts").agg(F.avg("value").alias("value"))
    return daily_area(points, "sensor_id").join(meters, "sensor_id").groupBy("site_id", "day").agg(
        F.count("*").alias("n_sensors"), F.sum("hours").alias("covered_hours"), F.sum("area").alias("energy_kwh"))


SITE_ENERGY_DAILY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, sensor_id, ts, value FROM sensor_readings
           WHERE ts IS NOT NULL AND {CLEAN_SQL}),
p AS (SELECT sensor_id, site_id, ts, epoch_us(ts) / 3.6e9 AS t, avg(value) AS v
      FROM r JOIN sensor_registry g USING (sensor_id) WHERE g.unit = 'kW' GROUP BY 1, 2, 3),
l AS (SELECT *, lag(ts) OVER w AS ts0, lag(t) OVER w AS t0, lag(v) OVER w AS v0 FROM p
      WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)),
d AS (SELECT *, unnest(generate_series(date_trunc('day', ts0), ts, INTERVAL 1 DAY)) AS day FROM l WHERE t0 IS NOT NULL),
c AS (SELECT *, greatest(t0, epoch_us(day) / 3.6e9) AS a, least(t, epoch_us(day) / 3.6e9 + 24) AS b FROM d)
SELECT site_id, CAST(day AS DATE) AS day, count(DISTINCT sensor_id) AS n_sensors, sum(b - a) AS covered_hours,
       sum((b - a) * (v0 + (v - v0) * ((a + b) / 2 - t0) / (t - t0))) AS energy_kwh
FROM c WHERE b > a GROUP BY 1, 2
"""

REPORT_KEYS = ["site_id", "kind", "unit", "day"]
REPORT_SCHEMA = ("site_id bigint, kind string, unit string, day date, version int, n_new bigint, n bigint, "
                 "n_clean bigint, sum_value double, run_date date")


def current_reports(spark: SparkSession, store: str) -> DataFrame:
    """The latest issue of every report in a store."""
    issues = spark.read.schema(REPORT_SCHEMA).parquet(store)
    rest = [c for c in issues.columns if c not in REPORT_KEYS]
    latest = issues.groupBy(*REPORT_KEYS).agg(F.max_by(F.struct(*rest), "run_date").alias("_latest"))
    return latest.select(*REPORT_KEYS, "_latest.*")


def run_nightly_report(readings: DataFrame, registry: DataFrame, store: str, run_date: dt.date) -> None:
    """Take in the readings received on a date and reissue the reports that they change.

    The store holds counts and sums, so a run reads one day of readings and no older ones.
    Runs go in order of date.  A date that the store has is left as it is."""
    spark = readings.sparkSession
    # Makes an empty store at the first run and adds nothing later.
    spark.createDataFrame([], REPORT_SCHEMA).write.mode("append").partitionBy("run_date").parquet(store)
    if not spark.read.schema(REPORT_SCHEMA).parquet(store).where(F.col("run_date") >= F.lit(run_date)).isEmpty():
        return
    midnight = F.lit(run_date).cast("timestamp")
    received = (F.col("received_at") >= midnight) & (F.col("received_at") < midnight + F.expr("INTERVAL 1 DAY"))
    new = distinct_readings(readings.where(received & F.col("ts").isNotNull()))
    new = with_kind(new.drop("unit").withColumn("day", F.to_date("ts")), registry, "site_id", "unit")
    new = new.groupBy(*REPORT_KEYS).agg(
        F.count("*").alias("n_new"), F.count(clean_value("value")).alias("new_clean"),
        F.sum(clean_value("value")).alias("new_sum"))
    before = current_reports(spark, store).drop("n_new", "run_date")
    issued = join_groups(new, before, REPORT_KEYS).select(
        *REPORT_KEYS, (F.coalesce("version", F.lit(0)) + 1).alias("version"), "n_new",
        (F.coalesce("n", F.lit(0)) + F.col("n_new")).alias("n"),
        (F.coalesce("n_clean", F.lit(0)) + F.col("new_clean")).alias("n_clean"),
        F.when(F.coalesce("sum_value", "new_sum").isNotNull(),
               F.coalesce("sum_value", F.lit(0.0)) + F.coalesce("new_sum", F.lit(0.0))).alias("sum_value"),
        F.lit(run_date).alias("run_date"))
    issued.write.mode("append").partitionBy("run_date").parquet(store)


def nightly_site_report(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Run the nightly report for every date on which readings arrived; all issues."""
    readings, registry = tables(spark, folder, "sensor_readings", "sensor_registry")
    store = store or scratch_dir(spark, "site-reports")
    dates = readings.select(F.to_date("received_at").alias("d")).where("d IS NOT NULL").distinct().orderBy("d")
    for (run_date,) in dates.collect():
        run_nightly_report(readings, registry, store, run_date)
    return spark.read.schema(REPORT_SCHEMA).parquet(store).select(
        "run_date", *REPORT_KEYS, "version", "n_new", "n", "n_clean",
        F.try_divide("sum_value", "n_clean").alias("mean_value"))


NIGHTLY_SITE_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, sensor_id, ts, value, received_at FROM sensor_readings
           WHERE ts IS NOT NULL),
i AS (SELECT CAST(received_at AS DATE) AS run_date, site_id, lower(trim(sensor_kind)) AS kind, unit,
             CAST(ts AS DATE) AS day, count(*) AS n_new, count(*) FILTER ({CLEAN_SQL}) AS c,
             sum(value) FILTER ({CLEAN_SQL}) AS s
      FROM r JOIN sensor_registry USING (sensor_id) WHERE received_at IS NOT NULL GROUP BY ALL)
SELECT run_date, site_id, kind, unit, day, CAST(row_number() OVER w AS INTEGER) AS version, n_new,
       CAST(sum(n_new) OVER w AS BIGINT) AS n, CAST(sum(c) OVER w AS BIGINT) AS n_clean,
       sum(s) OVER w / nullif(sum(c) OVER w, 0) AS mean_value
FROM i WINDOW w AS (PARTITION BY site_id, kind, unit, day ORDER BY run_date)
"""
