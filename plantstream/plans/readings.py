"""Batch jobs over the readings dataset, the sensor registry and the sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.functions.cleaning import clean_value, code, in_percent, is_clean, kind_code, trimmed, unit_code
from plantstream.operators.cleaning import check_rules, fill_from_group_median
from plantstream.operators.eda import (
    category_correlations,
    flag_outliers,
    histogram,
    numeric_summary,
    profile_columns,
    value_counts,
    with_quartiles,
)
from plantstream.plans.common import CLEAN_SQL, distinct_readings, tables, with_kind
from plantstream.session import materialize, scratch_dir


# --- cleaning -----------------------------------------------------------------

def normalize_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings: unusable values become null, text codes get one spelling."""
    (r,) = tables(spark, folder, "sensor_readings")
    return r.select("reading_id", "sensor_id", "ts", clean_value("value").alias("value"),
                    unit_code("unit").alias("unit"), code("quality").alias("quality"),
                    in_percent("battery_pct").alias("battery_pct"), "seq", "received_at")


NORMALIZE_READINGS_SQL = f"""
SELECT reading_id, sensor_id, ts,
       CASE WHEN {CLEAN_SQL} THEN value END AS value,
       CASE nullif(lower(trim(unit)), '') WHEN 'c' THEN 'C' WHEN 'f' THEN 'F'
            ELSE nullif(lower(trim(unit)), '') END AS unit,
       nullif(lower(trim(quality)), '') AS quality,
       CASE WHEN battery_pct BETWEEN 0 AND 100 THEN battery_pct END AS battery_pct,
       seq, received_at
FROM sensor_readings
"""


def reading_rules(registered: str = "_registered") -> list:
    """The named validity rules for a reading, in reporting order."""
    v = F.col("value")
    q = code("quality")
    return [
        ("has_ts", F.col("ts").isNotNull()),
        ("clean_value", is_clean("value")),
        ("registered", F.col(registered)),
        ("in_range", F.col("min_valid").isNull() | F.col("max_valid").isNull() | ~F.col(registered)
         | ((v >= F.col("min_valid")) & (v <= F.col("max_valid")))),
        ("not_bad", q.isNull() | (q != "bad")),
    ]


def check_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with ``valid`` and the list of rules it fails."""
    r, g = tables(spark, folder, "sensor_readings", "sensor_registry")
    reg = g.select("sensor_id", "min_valid", "max_valid", F.lit(True).alias("_registered"))
    j = r.join(reg, "sensor_id", "left").withColumn("_registered", F.coalesce("_registered", F.lit(False)))
    return check_rules(j, reading_rules())


def readings_quality_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and UTC day: readings, and the share failing each validity rule.

    Shows where bad data arises.  Readings without a site (unregistered sensors
    or sensors without a site) form the null site; readings without ts the null
    day.  One aggregation over the checked readings; the registry join is left
    to the planner.
    """
    checked = check_readings(spark, folder)
    (g,) = tables(spark, folder, "sensor_registry")
    j = checked.join(g.select("sensor_id", F.col("site_id")), "sensor_id", "left")
    names = [name for name, _ in reading_rules()]
    return (j.groupBy("site_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("valid").cast("double")).alias("share_valid"),
                 *[F.avg(F.array_contains("failed_rules", n).cast("double")).alias(f"share_{n}") for n in names]))


def filter_valid_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split readings into a clean table and a quarantine of rejected rows.

    Valid rows go to ``<out>/clean``, rejected rows with their failed rules to
    ``<out>/quarantine``; the result is both, read back.
    """
    out = out or scratch_dir(spark, "filter_valid_readings")
    checked = check_readings(spark, folder).select(
        "reading_id", "sensor_id", "ts", "value", "valid", "failed_rules")
    checked.where("valid").write.mode("errorifexists").parquet(f"{out}/clean")
    checked.where("NOT valid").write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean").unionByName(spark.read.parquet(f"{out}/quarantine"))


FILTER_VALID_READINGS_SQL = f"""
WITH j AS (
  SELECT r.*, g.sensor_id IS NOT NULL AS registered, g.min_valid, g.max_valid
  FROM sensor_readings r LEFT JOIN sensor_registry g ON r.sensor_id = g.sensor_id),
c AS (
  SELECT reading_id, sensor_id, ts, value, list_filter([
    CASE WHEN ts IS NULL THEN 'has_ts' END,
    CASE WHEN NOT coalesce({CLEAN_SQL}, false) THEN 'clean_value' END,
    CASE WHEN NOT registered THEN 'registered' END,
    CASE WHEN NOT coalesce(min_valid IS NULL OR max_valid IS NULL OR NOT registered
                           OR (value >= min_valid AND value <= max_valid), false) THEN 'in_range' END,
    CASE WHEN nullif(lower(trim(quality)), '') = 'bad' THEN 'not_bad' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM j)
SELECT reading_id, sensor_id, ts, value, len(failed_rules) = 0 AS valid, failed_rules FROM c
"""


READINGS_QUALITY_BY_SITE_SQL = f"""
WITH c AS ({FILTER_VALID_READINGS_SQL}),
j AS (SELECT c.*, g.site_id FROM c LEFT JOIN sensor_registry g ON c.sensor_id = g.sensor_id)
SELECT site_id, CAST(ts AS DATE) AS day, count(*) AS n, avg(CAST(valid AS DOUBLE)) AS share_valid,
       avg(CAST(list_contains(failed_rules, 'has_ts') AS DOUBLE)) AS share_has_ts,
       avg(CAST(list_contains(failed_rules, 'clean_value') AS DOUBLE)) AS share_clean_value,
       avg(CAST(list_contains(failed_rules, 'registered') AS DOUBLE)) AS share_registered,
       avg(CAST(list_contains(failed_rules, 'in_range') AS DOUBLE)) AS share_in_range,
       avg(CAST(list_contains(failed_rules, 'not_bad') AS DOUBLE)) AS share_not_bad
FROM j GROUP BY 1, 2
"""


def fill_missing_battery(spark: SparkSession, folder: str) -> DataFrame:
    """Missing or out-of-range battery charge filled with the sensor's median charge."""
    (r,) = tables(spark, folder, "sensor_readings")
    filled = fill_from_group_median(r.select("reading_id", "sensor_id", "battery_pct"), ["sensor_id"],
                                    in_percent("battery_pct"), "battery_filled", "was_filled")
    return filled.select("reading_id", "sensor_id", "battery_pct", "battery_filled", "was_filled")


FILL_MISSING_BATTERY_SQL = """
WITH b AS (SELECT reading_id, sensor_id, battery_pct,
                  CASE WHEN battery_pct BETWEEN 0 AND 100 THEN battery_pct END AS ok FROM sensor_readings),
m AS (SELECT sensor_id, quantile_cont(ok, 0.5) AS med FROM b GROUP BY sensor_id)
SELECT b.reading_id, b.sensor_id, b.battery_pct, coalesce(b.ok, m.med) AS battery_filled,
       b.ok IS NULL AND m.med IS NOT NULL AS was_filled
FROM b LEFT JOIN m ON b.sensor_id = m.sensor_id
"""


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading_id of the readings dataset."""
    (r,) = tables(spark, folder, "sensor_readings")
    return distinct_readings(r)


DEDUP_READINGS_SQL = """
SELECT * FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
"""


# --- registry and site checks ------ -----------------------------------------

def normalize_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry with one spelling per code: serials, kinds, firmware, tags; location flattened."""
    (g,) = tables(spark, folder, "sensor_registry")
    tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    return g.select(
        "sensor_id", F.upper(trimmed("device_serial")).alias("device_serial"), "site_id",
        kind_code("sensor_kind").alias("sensor_kind"), "unit",
        F.regexp_replace(trimmed("firmware"), "^[vV]", "").alias("firmware"),
        F.array_sort(F.array_distinct(F.transform(tags, lambda t: F.lower(trimmed(t))))).alias("tags"),
        F.col("location.building").alias("building"), F.col("location.floor").alias("floor"),
        F.col("location.room").alias("room"))


NORMALIZE_REGISTRY_SQL = """
SELECT sensor_id, upper(trim(device_serial)) AS device_serial, site_id,
       lower(trim(sensor_kind)) AS sensor_kind, unit,
       regexp_replace(trim(firmware), '^[vV]', '') AS firmware,
       list_sort(list_distinct(list_transform(coalesce(tags, []::VARCHAR[]), lambda t: lower(trim(t))))) AS tags,
       location.building AS building, location.floor AS floor, location.room AS room
FROM sensor_registry
"""


def duplicate_serials(spark: SparkSession, folder: str) -> DataFrame:
    """Hardware serials registered to more than one sensor."""
    (g,) = tables(spark, folder, "sensor_registry")
    return (g.groupBy(F.upper(trimmed("device_serial")).alias("serial"))
            .agg(F.count(F.lit(1)).alias("n_sensors"), F.array_sort(F.collect_list("sensor_id")).alias("sensor_ids"))
            .where("n_sensors >= 2"))


DUPLICATE_SERIALS_SQL = """
SELECT upper(trim(device_serial)) AS serial, count(*) AS n_sensors, list_sort(list(sensor_id)) AS sensor_ids
FROM sensor_registry GROUP BY 1 HAVING count(*) >= 2
"""


def orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor the registry does not know.

    Readings are reduced to one row per sensor before the anti-join, so the
    join handles a sensor count, not a reading count.
    """
    r, g = tables(spark, folder, "sensor_readings", "sensor_registry")
    per_sensor = r.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_readings"),
                                           F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_sensor.join(g.select("sensor_id"), "sensor_id", "left_anti")


ORPHAN_READINGS_SQL = """
SELECT sensor_id, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM sensor_readings r
WHERE NOT EXISTS (SELECT 1 FROM sensor_registry g WHERE g.sensor_id = r.sensor_id)
GROUP BY sensor_id
"""


def registry_site_check(spark: SparkSession, folder: str) -> DataFrame:
    """Registered sensors without a usable site."""
    g, s = tables(spark, folder, "sensor_registry", "sites")
    # Sites are a small fixed list (one row per physical site).
    known = s.select("site_id", F.lit(True).alias("_known"))
    j = g.select("sensor_id", "site_id").join(known, "site_id", "left")
    return (j.where(F.col("site_id").isNull() | F.col("_known").isNull())
            .select("sensor_id", "site_id",
                    F.when(F.col("site_id").isNull(), "no_site").otherwise("unknown_site").alias("problem")))


REGISTRY_SITE_CHECK_SQL = """
SELECT g.sensor_id, g.site_id,
       CASE WHEN g.site_id IS NULL THEN 'no_site' ELSE 'unknown_site' END AS problem
FROM sensor_registry g LEFT JOIN sites s ON g.site_id = s.site_id
WHERE g.site_id IS NULL OR s.site_id IS NULL
"""


def readings_outside_service(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stamped before the sensor's installation or after its retirement."""
    r, g = tables(spark, folder, "sensor_readings", "sensor_registry")
    j = (r.where(F.col("ts").isNotNull()).select("reading_id", "sensor_id", "ts")
         .join(g.select("sensor_id", "installed_at", "retired_at"), "sensor_id"))
    before = F.col("ts") < F.col("installed_at")
    after = F.col("retired_at").isNotNull() & (F.col("ts") > F.col("retired_at"))
    return (j.where(before | after)
            .select("reading_id", "sensor_id", "ts",
                    F.when(before, "before_install").otherwise("after_retire").alias("problem")))


READINGS_OUTSIDE_SERVICE_SQL = """
SELECT r.reading_id, r.sensor_id, r.ts,
       CASE WHEN r.ts < g.installed_at THEN 'before_install' ELSE 'after_retire' END AS problem
FROM sensor_readings r JOIN sensor_registry g ON r.sensor_id = g.sensor_id
WHERE r.ts IS NOT NULL AND (r.ts < g.installed_at OR (g.retired_at IS NOT NULL AND r.ts > g.retired_at))
"""


def stale_sensors(spark: SparkSession, folder: str, quiet_since: str = "2026-03-29 00:00:00") -> DataFrame:
    """In-service sensors with no reading since ``quiet_since`` (UTC)."""
    g, r = tables(spark, folder, "sensor_registry", "sensor_readings")
    last = r.groupBy("sensor_id").agg(F.max("ts").alias("last_ts"))
    live = g.where(F.col("retired_at").isNull()).select("sensor_id")
    j = live.join(last, "sensor_id", "left")
    return j.where(F.col("last_ts").isNull() | (F.col("last_ts") < F.to_timestamp(F.lit(quiet_since))))


STALE_SENSORS_SQL = """
SELECT g.sensor_id, l.last_ts
FROM sensor_registry g LEFT JOIN (SELECT sensor_id, max(ts) AS last_ts FROM sensor_readings GROUP BY 1) l
  ON g.sensor_id = l.sensor_id
WHERE g.retired_at IS NULL AND (l.last_ts IS NULL OR l.last_ts < TIMESTAMPTZ '2026-03-29 00:00:00+00')
"""


# --- exploration ---------------------------------------------------------------

def profile_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Type, rows, nulls and exact distinct values of every readings column."""
    (r,) = tables(spark, folder, "sensor_readings")
    return profile_columns(r, exact=True)


_PROFILE_TYPES = [("reading_id", "bigint"), ("sensor_id", "bigint"), ("ts", "timestamp"), ("value", "double"),
                  ("unit", "string"), ("quality", "string"), ("battery_pct", "double"), ("seq", "bigint"),
                  ("received_at", "timestamp"), ("note", "string")]
PROFILE_READINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS type, count(*) AS n_rows, count(*) - count({c}) AS n_nulls, "
    f"count(DISTINCT {c}) AS n_distinct FROM sensor_readings" for c, t in _PROFILE_TYPES)


def numeric_summary_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of clean reading values per sensor kind and registry unit."""
    r, g = tables(spark, folder, "sensor_readings", "sensor_registry")
    j = with_kind(r.select("sensor_id", "value"), g, "unit")
    return numeric_summary(j, clean_value("value"), ["kind", "unit"])


NUMERIC_SUMMARY_BY_KIND_SQL = f"""
WITH j AS (
  SELECT lower(trim(g.sensor_kind)) AS kind, g.unit, CASE WHEN {CLEAN_SQL} THEN value END AS v
  FROM sensor_readings r JOIN sensor_registry g ON r.sensor_id = g.sensor_id)
SELECT kind, unit, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max_value
FROM j GROUP BY kind, unit
"""


def value_counts_sensors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k sensors with the most readings and their share of all readings."""
    (r,) = tables(spark, folder, "sensor_readings")
    return value_counts(r.select("sensor_id"), "sensor_id", k)


VALUE_COUNTS_SENSORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, sensor_id) AS INTEGER) AS rank, sensor_id, n,
       n / (SELECT count(*) FROM sensor_readings) AS share
FROM (SELECT sensor_id, count(*) AS n FROM sensor_readings GROUP BY 1)
ORDER BY n DESC, sensor_id LIMIT 20
"""


def battery_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of battery charge, sentinels included, empty bins kept."""
    (r,) = tables(spark, folder, "sensor_readings")
    return histogram(r, "battery_pct", bins)


BATTERY_HISTOGRAM_SQL = """
WITH v AS (SELECT battery_pct AS b FROM sensor_readings WHERE battery_pct IS NOT NULL AND NOT isnan(battery_pct)),
s AS (SELECT min(b) AS lo0, max(b) AS hi0, (max(b) - min(b)) / 10.0 AS w FROM v),
c AS (SELECT CAST(CASE WHEN s.hi0 = s.lo0 THEN 0 ELSE least(floor((b - s.lo0) / s.w), 9) END AS INTEGER) AS bin,
             count(*) AS n FROM v, s GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(10) t(i), s WHERE i = 0 OR s.hi0 <> s.lo0)
SELECT g.bin, CASE WHEN s.hi0 = s.lo0 THEN s.lo0 ELSE s.lo0 + g.bin * s.w END AS lo,
       CASE WHEN s.hi0 = s.lo0 THEN s.hi0 ELSE s.lo0 + (g.bin + 1) * s.w END AS hi, coalesce(c.n, 0) AS n
FROM g CROSS JOIN s LEFT JOIN c ON g.bin = c.bin
"""


def kind_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of hourly site means between sensor kinds (Fahrenheit as Celsius)."""
    r, g = tables(spark, folder, "sensor_readings", "sensor_registry")
    ok = r.where(F.col("ts").isNotNull() & is_clean("value")).select("sensor_id", "ts", "value")
    j = with_kind(ok, g.where(F.col("site_id").isNotNull()), "site_id", "unit")
    celsius = F.when(F.col("unit") == "F", (F.col("value") - 32) / 1.8).otherwise(F.col("value"))
    cells = j.groupBy("site_id", "kind", F.date_trunc("hour", "ts").alias("hour")).agg(F.avg(celsius).alias("m"))
    # The cells are read twice (kind names, then the pivot): materialise them once.
    return category_correlations(materialize(cells, "kind-cells"), ["site_id", "hour"], "kind", "m")


KIND_CORRELATIONS_SQL = f"""
WITH c AS (
  SELECT g.site_id, lower(trim(g.sensor_kind)) AS kind, date_trunc('hour', r.ts) AS h,
         avg(CASE WHEN g.unit = 'F' THEN (r.value - 32) / 1.8 ELSE r.value END) AS m
  FROM sensor_readings r JOIN sensor_registry g ON r.sensor_id = g.sensor_id
  WHERE r.ts IS NOT NULL AND {CLEAN_SQL.replace('value', 'r.value')} AND g.site_id IS NOT NULL
  GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT kind FROM c),
p AS (SELECT a.kind AS kind_a, b.kind AS kind_b FROM k a JOIN k b ON a.kind < b.kind),
x AS (SELECT a.kind AS kind_a, b.kind AS kind_b, a.m AS ma, b.m AS mb
      FROM c a JOIN c b ON a.site_id = b.site_id AND a.h = b.h AND a.kind < b.kind)
SELECT p.kind_a, p.kind_b, count(x.ma) AS n_cells,
       CASE WHEN count(x.ma) >= 2 AND stddev_samp(x.ma) > 0 AND stddev_samp(x.mb) > 0
            THEN corr(x.ma, x.mb) END AS corr
FROM p LEFT JOIN x ON p.kind_a = x.kind_a AND p.kind_b = x.kind_b GROUP BY 1, 2
"""


def flag_outliers_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clean readings flagged outside their sensor's interquartile fences."""
    (r,) = tables(spark, folder, "sensor_readings")
    d = distinct_readings(r.where(is_clean("value")).select("reading_id", "sensor_id", "value"))
    return flag_outliers(d, "value", ["sensor_id"]).select(
        "reading_id", "sensor_id", "value", "q1", "q3", "is_outlier")


FLAG_OUTLIERS_BY_SENSOR_SQL = f"""
WITH d AS (SELECT reading_id, sensor_id, value FROM sensor_readings WHERE {CLEAN_SQL}
           QUALIFY row_number() OVER (PARTITION BY reading_id) = 1),
q AS (SELECT sensor_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM d GROUP BY 1)
SELECT d.reading_id, d.sensor_id, d.value, q.q1, q.q3,
       (d.value < q.q1 - 1.5 * (q.q3 - q.q1) OR d.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS is_outlier
FROM d JOIN q ON d.sensor_id = q.sensor_id
"""


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distribution of the delay between event time and collector receipt."""
    (r,) = tables(spark, folder, "sensor_readings")
    d = distinct_readings(r.where(F.col("ts").isNotNull()).select("reading_id", "ts", "received_at"))
    lag = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    d = d.select(F.to_date("ts").alias("day"), lag.alias("lag"))
    stats = d.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.max("lag").alias("max_lag"),
                                 F.count(F.when(F.col("lag") > 600, 1)).alias("n_late"))
    return (with_quartiles(stats, d, "lag", ["day"], probs=[0.5, 0.99])
            .select("day", "n", F.col("_q")[0].alias("median_lag"), F.col("_q")[1].alias("p99_lag"),
                    "max_lag", "n_late"))


LATENESS_PROFILE_SQL = """
WITH d AS (SELECT ts, received_at FROM sensor_readings WHERE ts IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY reading_id) = 1),
l AS (SELECT CAST(ts AS DATE) AS day, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag FROM d)
SELECT day, count(*) AS n, quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.99) AS p99_lag,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag > 600) AS n_late
FROM l GROUP BY day
"""


def quality_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every raw quality code with the normalised code it maps to."""
    (r,) = tables(spark, folder, "sensor_readings")
    total = r.select(F.count(F.lit(1))).scalar()
    return (r.groupBy("quality").agg(F.count(F.lit(1)).alias("n"))
            .select("quality", F.lower(trimmed("quality")).alias("normalized"), "n", (F.col("n") / total).alias("share")))


QUALITY_CODE_COUNTS_SQL = """
SELECT quality, lower(trim(quality)) AS normalized, count(*) AS n,
       count(*) / (SELECT count(*) FROM sensor_readings) AS share
FROM sensor_readings GROUP BY quality
"""


def daily_rollup_site_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and means by site, kind and day with subtotals (site, kind), (site) and overall."""
    r, g = tables(spark, folder, "sensor_readings", "sensor_registry")
    d = distinct_readings(r.where(F.col("ts").isNotNull()).select("reading_id", "sensor_id", "ts", "value"))
    j = with_kind(d, g, "site_id").select("site_id", "kind", F.to_date("ts").alias("day"),
                                          clean_value("value").alias("v"))
    level = F.grouping_id("site_id", "kind", "day")
    return (j.rollup("site_id", "kind", "day")
            .agg(level.alias("_gid"), F.count(F.lit(1)).alias("n"), F.count("v").alias("n_clean"),
                 F.avg("v").alias("mean_value"))
            .select(F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2)
                    .otherwise(3).alias("level"), "site_id", "kind", "day", "n", "n_clean", "mean_value"))


DAILY_ROLLUP_SITE_KIND_SQL = f"""
WITH d AS (SELECT * FROM sensor_readings WHERE ts IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY reading_id) = 1),
j AS (SELECT g.site_id, lower(trim(g.sensor_kind)) AS kind, CAST(d.ts AS DATE) AS day,
             CASE WHEN {CLEAN_SQL.replace('value', 'd.value')} THEN d.value END AS v
      FROM d JOIN sensor_registry g ON d.sensor_id = g.sensor_id)
SELECT CAST(CASE grouping(site_id, kind, day) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER)
         AS level,
       site_id, kind, day, count(*) AS n, count(v) AS n_clean, avg(v) AS mean_value
FROM j GROUP BY ROLLUP (site_id, kind, day)
"""


def daily_extremes_local(spark: SparkSession, folder: str) -> DataFrame:
    """Daily min and max per site, kind and unit, with days in each site's time zone."""
    r, g, s = tables(spark, folder, "sensor_readings", "sensor_registry", "sites")
    ok = r.where(F.col("ts").isNotNull() & is_clean("value")).select("sensor_id", "ts", "value")
    j = with_kind(ok, g, "site_id", "unit")
    # Sites are a small fixed list (one row per physical site).
    j = j.join(s.select("site_id", "tz_name"), "site_id")
    local_day = F.to_date(F.from_utc_timestamp("ts", F.col("tz_name")))
    return (j.groupBy("site_id", "kind", "unit", local_day.alias("local_day"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value")))


DAILY_EXTREMES_LOCAL_SQL = f"""
SELECT g.site_id, lower(trim(g.sensor_kind)) AS kind, g.unit, CAST(timezone(s.tz_name, r.ts) AS DATE) AS local_day,
       count(*) AS n, min(r.value) AS min_value, max(r.value) AS max_value
FROM sensor_readings r JOIN sensor_registry g ON r.sensor_id = g.sensor_id JOIN sites s ON g.site_id = s.site_id
WHERE r.ts IS NOT NULL AND {CLEAN_SQL.replace('value', 'r.value')}
GROUP BY 1, 2, 3, 4
"""


def write_result(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily per-site reading summary written as Parquet partitioned by day, then read back.

    The write refuses an existing folder, so a result is never overwritten.
    """
    from plantstream.sources.files import write_result as deliver

    r, g = tables(spark, folder, "sensor_readings", "sensor_registry")
    j = r.where(F.col("ts").isNotNull()).select("sensor_id", "ts").join(g.select("sensor_id", "site_id"), "sensor_id")
    summary = j.groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct("sensor_id").alias("n_sensors"))
    out = out or scratch_dir(spark, "write_result")
    deliver(summary, out, "parquet", partition_by=("day",), mode="errorifexists")
    back = spark.read.schema("site_id bigint, n_readings bigint, n_sensors bigint, day date").parquet(out)
    return back.select("site_id", "day", "n_readings", "n_sensors")


WRITE_RESULT_SQL = """
SELECT g.site_id, CAST(r.ts AS DATE) AS day, count(*) AS n_readings, count(DISTINCT r.sensor_id) AS n_sensors
FROM sensor_readings r JOIN sensor_registry g ON r.sensor_id = g.sensor_id
WHERE r.ts IS NOT NULL GROUP BY 1, 2
"""
