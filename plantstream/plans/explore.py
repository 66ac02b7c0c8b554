"""Exploration jobs: line-item measures, approximate statistics, sampling,
clustering of sensor profiles and a next-day forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream.functions.cleaning import is_clean
from plantstream.operators.eda import correlations, numeric_summary_long
from plantstream.plans.common import clean_series, distinct_readings, tables, with_kind
from plantstream.session import materialize

LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_summary_by_returnflag(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of the four measures per return flag."""
    (li,) = tables(spark, folder, "lineitem")
    return numeric_summary_long(li.select("l_returnflag", *LINEITEM_MEASURES), LINEITEM_MEASURES, ["l_returnflag"])


LINEITEM_SUMMARY_BY_RETURNFLAG_SQL = "\nUNION ALL\n".join(f"""
SELECT l_returnflag, '{m}' AS measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (SELECT l_returnflag, CASE WHEN NOT isnan({m}) THEN {m} END AS v FROM lineitem) GROUP BY 1""" for m in LINEITEM_MEASURES)


def lineitem_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between each pair of the four measures, in one aggregation."""
    (li,) = tables(spark, folder, "lineitem")
    return correlations(li, LINEITEM_MEASURES)


def _corr_sql(a: str, b: str) -> str:
    def fin(c: str) -> str:
        return f"CASE WHEN NOT isnan({c}) AND NOT isinf({c}) THEN {c} END"

    return f"""
SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
                 AND stddev_samp(x) FILTER (WHERE y IS NOT NULL) > 0 AND stddev_samp(y) FILTER (WHERE x IS NOT NULL) > 0
            THEN corr(x, y) END AS corr
FROM (SELECT {fin(a)} AS x, {fin(b)} AS y FROM lineitem)"""


LINEITEM_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    _corr_sql(a, b) for i, a in enumerate(LINEITEM_MEASURES) for b in LINEITEM_MEASURES[i + 1:])


def approx_quantiles_by_kind(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of clean values per sensor kind.

    ``percentile_approx`` keeps a bounded sketch per group and task, so memory
    does not grow with the group; rank error is at most n / accuracy.
    """
    r, g = tables(spark, folder, "sensor_readings", "sensor_registry")
    j = with_kind(r.where(is_clean("value")).select("sensor_id", "value"), g)
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (j.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("kind", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def stratified_sample(spark: SparkSession, folder: str, per_kind: int = 1000, seed: int = 7) -> DataFrame:
    """A uniform sample without replacement of up to ``per_kind`` distinct readings per kind.

    Every reading gets a seeded pseudo-random rank; the ``per_kind`` smallest
    ranks of a kind form its sample.  The ``row_number() <= k`` filter is
    planned with a partial per-task limit before the shuffle, so only k rows
    per kind and task move.
    """
    r, g = tables(spark, folder, "sensor_readings", "sensor_registry")
    d = with_kind(distinct_readings(r.select("reading_id", "sensor_id", "ts", "value")), g)
    rank_key = F.xxhash64(F.col("reading_id"), F.lit(seed))
    w = Window.partitionBy("kind").orderBy(rank_key, F.col("reading_id"))
    return (d.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_kind)
            .select("kind", "reading_id", "sensor_id", "ts", "value"))


def daily_profiles(series: DataFrame) -> DataFrame:
    """Per sensor: mean value per UTC hour of day, z-scored across the 24 hours so
    sensors are compared by the shape of their day, not their level or unit."""
    hourly = series.groupBy("sensor_id", F.hour("ts").alias("h")).agg(F.avg("value").alias("m"))
    stats = Window.partitionBy("sensor_id")
    z = F.try_divide(F.col("m") - F.avg("m").over(stats), F.stddev_pop("m").over(stats))
    scored = hourly.withColumn("z", F.coalesce(z, F.lit(0.0)))
    wide = scored.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.map_from_entries(F.collect_list(F.struct("h", "z"))).alias("_p"))
    return wide.select("sensor_id", "n_hours", F.array(*[F.coalesce(F.col("_p")[h], F.lit(0.0))
                                                         for h in range(24)]).alias("profile"))


def sensor_profile_clusters(spark: SparkSession, folder: str, k: int = 6, seed: int = 11) -> DataFrame:
    """Cluster sensors by the shape of their daily value profile (k-means on 24 z-scores).

    Output per sensor: kind, hours with data, its cluster and the distance to
    the cluster centre.  Only sensors with data in at least 12 hours of the day
    are clustered.  k-means runs distributed in Spark ML.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    r, g = tables(spark, folder, "sensor_readings", "sensor_registry")
    prof = daily_profiles(clean_series(r.select("reading_id", "sensor_id", "ts", "value")))
    # Fitted over several passes and then scored: materialise the profiles once.
    prof = materialize(prof.where(F.col("n_hours") >= 12), "sensor-profiles")
    prof = prof.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(prof)
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre array<double>")
    out = model.transform(prof).join(F.broadcast(centres), "cluster")
    dist = F.sqrt(F.aggregate(F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    kinds = g.select("sensor_id", F.lower(F.trim("sensor_kind")).alias("kind"))
    return (out.join(kinds, "sensor_id", "left")
            .select("sensor_id", "kind", "n_hours", F.col("cluster").cast("int"), dist.alias("distance")))


def forecast_next_day(spark: SparkSession, folder: str, history_days: int = 7,
                      until: str | None = None) -> DataFrame:
    """Forecast each sensor's 24 hourly means for the UTC day after the data ends
    (or, with ``until``, for the day starting at that UTC midnight, using only
    readings before it - for checking against held-out data).

    Seasonal average: the forecast for an hour of the day is the mean of the
    sensor's hourly means at that hour over the last ``history_days`` days,
    shifted by the sensor's level change (last-day mean minus window mean);
    hours never seen fall back to the window's overall mean.
    """
    (r,) = tables(spark, folder, "sensor_readings")
    s = clean_series(r.select("reading_id", "sensor_id", "ts", "value"))
    if until is None:
        day0 = F.date_trunc("day", s.select(F.max("ts")).scalar()) + F.expr("INTERVAL 1 DAY")
    else:
        day0 = F.to_timestamp(F.lit(until))
        s = s.where(F.col("ts") < day0)
    since = day0 - F.expr(f"INTERVAL {history_days} DAYS")
    hourly = (s.where(F.col("ts") >= since)
              .groupBy("sensor_id", F.date_trunc("hour", "ts").alias("hour")).agg(F.avg("value").alias("m")))
    last_day = day0 - F.expr("INTERVAL 1 DAY")
    level = hourly.groupBy("sensor_id").agg(
        F.avg("m").alias("_all"), F.avg(F.when(F.col("hour") >= last_day, F.col("m"))).alias("_last"),
        F.count(F.lit(1)).alias("n_hours"))
    by_hour = hourly.groupBy("sensor_id", F.hour("hour").alias("h")).agg(F.avg("m").alias("_hm"),
                                                                         F.count(F.lit(1)).alias("n_days"))
    grid = level.select("sensor_id", "_all", "_last", "n_hours", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    shift = F.coalesce(F.col("_last") - F.col("_all"), F.lit(0.0))
    return (grid.join(by_hour, ["sensor_id", "h"], "left")
            .select("sensor_id", (day0 + F.make_interval(hours=F.col("h"))).alias("hour"),
                    (F.coalesce("_hm", "_all") + shift).alias("forecast"),
                    F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days")))


