"""Reports on sensors: usual value ranges, drift out of calibration, and which ones to visit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream.functions.cleaning import is_clean, kind_code
from plantstream.operators.eda import join_groups
from plantstream.operators.quantiles import exact_quantiles
from plantstream.plans.common import CLEAN_SQL, clean_series, tables, with_kind
from plantstream.plans.messages import unit_mismatch
from plantstream.plans.readings import stale_sensors
from plantstream.plans.series import sequence_gaps, stuck_sensor_runs
from plantstream.session import scratch_dir

BAND_KEYS = ["site_id", "kind", "unit"]
BAND_SCHEMA = "site_id bigint, kind string, unit string, n bigint, sketch binary, day date"
BANDS = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
#: Size of a sketch.  Ranks are then off by about 0.3 % of the values, also after merging.
SKETCH_K = 1000


def store_summaries(readings: DataFrame, registry: DataFrame, store: str) -> None:
    """Summarise whole days of readings: per site, kind, unit and day the number of values and
    a quantile sketch of bounded size.  Days that the store already has are replaced, others stay."""
    values = with_kind(clean_series(readings).drop("unit"), registry, "site_id", "unit")
    daily = values.groupBy(*BAND_KEYS, F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("value", SKETCH_K).alias("sketch"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(BAND_SCHEMA).parquet(store)


def value_bands(summaries: DataFrame, keys: Sequence[str] = BAND_KEYS) -> DataFrame:
    """Number of values and usual range per group over all the days in ``summaries``."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))
    return merged.select(*keys, "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
                                       for name, q in BANDS.items()])


def trailing_bands(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For each day of a group, up to its last one, the band of the ``days`` days that end with it."""
    known = summaries.withColumn("last", F.max("day").over(Window.partitionBy(*BAND_KEYS)))
    ends = F.sequence("day", F.least(F.date_add("day", days - 1), "last"))
    return value_bands(known.withColumn("day", F.explode(ends)), [*BAND_KEYS, "day"])


def site_value_bands(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Usual range of values per site and kind over the trailing week, from daily summaries."""
    readings, registry = tables(spark, folder, "sensor_readings", "sensor_registry")
    store = store or scratch_dir(spark, "value-bands")
    store_summaries(readings, registry, store)
    return trailing_bands(read_summaries(spark, store))


def peer_deviation(levels: DataFrame, group: Sequence[str], level: str) -> DataFrame:
    """Adds ``deviation``: a row's level minus the median of the other rows of its group.
    Rows with fewer than two others are left out."""
    whole = Window.partitionBy(*group)
    ranked = levels.withColumn("_n", F.count("*").over(whole)).where("_n > 2")
    ranked = ranked.withColumn("_rank", F.row_number().over(whole.orderBy(level)))

    def other(position: str):
        """The level at a position (from 1) once the row itself is taken out."""
        here, after = (F.max(F.when(F.expr(f"_rank = {position} + {i}"), F.col(level))).over(whole) for i in (0, 1))
        return F.when(here < F.col(level), here).otherwise(after)

    # Of the n - 1 others, the middle two, which are the same one if n is even.
    median = (other("_n div 2") + other("(_n + 1) div 2")) / 2
    return ranked.withColumn("deviation", F.col(level) - median).drop("_n", "_rank")


def sensor_calibration_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """How far each sensor is from the others of its kind at its site, week by week."""
    readings, registry = tables(spark, folder, "sensor_readings", "sensor_registry")
    known = with_kind(clean_series(readings).drop("unit"), registry.where("site_id IS NOT NULL"), "site_id", "unit")
    celsius = F.when(F.col("unit") == "F", (F.col("value") - 32) / 1.8).otherwise(F.col("value"))
    values = known.select("sensor_id", "site_id", "kind", F.to_date("ts").alias("day"), celsius.alias("value"))
    levels = exact_quantiles(values, "value", ["sensor_id", "site_id", "kind", "day"], [0.5], "level")
    levels = levels.withColumn("level", F.col("level")[0])
    apart = peer_deviation(levels, ["site_id", "kind", "day"], "level")
    return apart.groupBy("sensor_id", F.trunc("day", "week").alias("week_start")).agg(
        F.count("*").cast("int").alias("n_days"), F.median("deviation").alias("bias"))


SENSOR_CALIBRATION_WEEKLY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id, sensor_id, ts, value FROM sensor_readings
           WHERE ts IS NOT NULL AND {CLEAN_SQL}),
l AS (SELECT sensor_id, site_id, lower(trim(sensor_kind)) AS kind, CAST(ts AS DATE) AS day,
             median(CASE WHEN g.unit = 'F' THEN (value - 32) / 1.8 ELSE value END) AS level
      FROM r JOIN sensor_registry g USING (sensor_id) WHERE site_id IS NOT NULL GROUP BY ALL),
d AS (SELECT a.sensor_id, a.day, a.level - median(b.level) AS deviation
      FROM l a JOIN l b ON a.site_id = b.site_id AND a.kind IS NOT DISTINCT FROM b.kind AND a.day = b.day
                       AND a.sensor_id <> b.sensor_id
      GROUP BY a.sensor_id, a.day, a.level HAVING count(*) >= 2)
SELECT sensor_id, CAST(date_trunc('week', day) AS DATE) AS week_start, CAST(count(*) AS INTEGER) AS n_days,
       median(deviation) AS bias
FROM d GROUP BY 1, 2
"""

HEALTH_SCHEMA = ("sensor_id bigint, site_id bigint, kind string, n_lost bigint, n_out_of_range bigint, n_stuck bigint, "
                 "n_wrong_unit bigint, is_silent boolean, n_findings int, site_rank int")
FINDINGS = ["n_lost", "n_out_of_range", "n_stuck", "n_wrong_unit"]
#: Sensors are ranked in slices of this many ids, so that a large site isn't one task.
RANK_SLICE = 100_000


def out_of_range(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings beyond the bounds of a sensor: sensor_id, min_valid, max_valid, n_out_of_range."""
    bounds = registry.select("sensor_id", "min_valid", "max_valid").distinct()
    low, high = (F.nanvl(c, F.lit(None)) for c in ("min_valid", "max_valid"))
    beyond = readings.where(is_clean("value")).select("reading_id", "sensor_id", "value").join(bounds, "sensor_id")
    beyond = beyond.where((F.col("value") < low) | (F.col("value") > high))
    return (beyond.select("reading_id", *bounds.columns).distinct()
            .groupBy(*bounds.columns).agg(F.count("reading_id").alias("n_out_of_range")))


def rank_by_findings(found: DataFrame) -> DataFrame:
    """Adds ``site_rank``: 1 for the sensor of a site with most findings, ties by least id."""
    part = ["site_id", "n_findings", "_slice"]
    found = found.withColumn("_slice", F.floor(F.col("sensor_id") / RANK_SLICE))
    earlier = Window.partitionBy("site_id").orderBy(F.desc("n_findings"), "_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    before = found.groupBy(*part).agg(F.count("*").alias("_rows")).select(
        *part, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*part).orderBy("sensor_id"))
    ranked = join_groups(found.withColumn("_within", within), before, part)
    return ranked.withColumn("site_rank", (F.col("_before") + F.col("_within")).cast("int")).drop(
        "_slice", "_before", "_within")


def sensor_health_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All faults found for each sensor in service, ranked per site; written with a folder per site."""
    readings, registry = tables(spark, folder, "sensor_readings", "sensor_registry")
    live = registry.where("retired_at IS NULL").select(
        "sensor_id", "site_id", kind_code("sensor_kind").alias("kind"), "min_valid", "max_valid")
    lost = sequence_gaps(spark, folder).groupBy("sensor_id").agg(F.sum("missing").alias("n_lost"))
    stuck = stuck_sensor_runs(spark, folder).groupBy("sensor_id").agg(F.count("*").alias("n_stuck"))
    unit = unit_mismatch(spark, folder).groupBy("sensor_id").agg(F.sum("n").alias("n_wrong_unit"))
    silent = stale_sensors(spark, folder).select("sensor_id", F.lit(True).alias("is_silent")).distinct()
    found = join_groups(live, out_of_range(readings, live), ["sensor_id", "min_valid", "max_valid"])
    for part in (lost, stuck, unit, silent):
        found = found.join(part, "sensor_id", "left")
    found = found.fillna(0, FINDINGS).fillna(False, ["is_silent"])
    n_findings = sum(((F.col(c) > 0).cast("int") for c in FINDINGS), F.col("is_silent").cast("int"))
    ranked = rank_by_findings(found.select(
        "sensor_id", "site_id", "kind", *FINDINGS, "is_silent", n_findings.alias("n_findings")))
    out = out or scratch_dir(spark, "sensor-health")
    ranked.write.mode("errorifexists").partitionBy("site_id").parquet(out)
    report = spark.read.schema(HEALTH_SCHEMA).parquet(out)
    return report.select(*ranked.columns)
