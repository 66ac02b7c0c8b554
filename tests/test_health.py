"""Sensor reports: against SQL over whole tables, and against plain Python for small made-up rows."""

import bisect
import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plantstream.plans import health, readings, series
from plantstream.plans.common import CLEAN_SQL
from plantstream.plans.messages import unit_mismatch
from plantstream.tables import read_table
from tests.compare import check, duck

VALUES_SQL = f"""
SELECT site_id, lower(trim(sensor_kind)) AS kind, g.unit, CAST(ts AS DATE) AS day, list(value) AS vals
FROM (SELECT DISTINCT ON (reading_id) * FROM sensor_readings WHERE ts IS NOT NULL AND {CLEAN_SQL}) r
JOIN sensor_registry g USING (sensor_id) GROUP BY ALL
"""

# The table ``mismatches`` holds the result of the unit check.
HEALTH_SQL = f"""
WITH g AS (SELECT *, lower(trim(sensor_kind)) AS kind FROM sensor_registry WHERE retired_at IS NULL),
o AS (SELECT g.sensor_id, count(DISTINCT reading_id) AS n FROM sensor_readings r JOIN g USING (sensor_id)
      WHERE {CLEAN_SQL} AND ((NOT isnan(min_valid) AND value < min_valid) OR (NOT isnan(max_valid) AND value > max_valid))
      GROUP BY 1),
l AS (SELECT sensor_id, sum(missing) AS n FROM ({series.SEQUENCE_GAPS_SQL}) GROUP BY 1),
s AS (SELECT sensor_id, count(*) AS n FROM ({series.STUCK_SENSOR_RUNS_SQL}) GROUP BY 1),
u AS (SELECT sensor_id, sum(n) AS n FROM mismatches GROUP BY 1),
q AS (SELECT DISTINCT sensor_id FROM ({readings.STALE_SENSORS_SQL})),
f AS (SELECT g.sensor_id, site_id, kind, CAST(coalesce(l.n, 0) AS BIGINT) AS n_lost, coalesce(o.n, 0) AS n_out_of_range,
             coalesce(s.n, 0) AS n_stuck, CAST(coalesce(u.n, 0) AS BIGINT) AS n_wrong_unit,
             q.sensor_id IS NOT NULL AS is_silent
      FROM g LEFT JOIN o USING (sensor_id) LEFT JOIN l USING (sensor_id) LEFT JOIN s USING (sensor_id)
             LEFT JOIN u USING (sensor_id) LEFT JOIN q USING (sensor_id)),
n AS (SELECT *, (n_lost > 0)::INT + (n_out_of_range > 0)::INT + (n_stuck > 0)::INT + (n_wrong_unit > 0)::INT
                + is_silent::INT AS n_findings FROM f)
SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY n_findings DESC, sensor_id) AS site_rank FROM n
"""


def in_rank(values: list, found: float, q: float) -> bool:
    """Whether a value lies within 1 % of the rank that quantile ``q`` has."""
    values = sorted(values)
    slack = 0.01 * len(values) + 1
    first, last = bisect.bisect_left(values, found) + 1, bisect.bisect_right(values, found)
    return first <= last and first - slack <= q * len(values) <= last + slack


def test_bands_of_the_trailing_week(spark, sf001, odd):
    for folder in (sf001, odd):
        days = defaultdict(dict)
        for *key, day, values in duck(folder).execute(VALUES_SQL).fetchall():
            days[tuple(key)][day] = values
        want = {}
        for key, found in days.items():
            day = min(found)
            while day <= max(found):
                week = [v for i in range(7) for v in found.get(day - dt.timedelta(i), ())]
                if week:
                    want[*key, day] = week
                day += dt.timedelta(1)
        rows = {(r.site_id, r.kind, r.unit, r.day): r for r in health.site_value_bands(spark, folder).collect()}
        assert rows.keys() == want.keys()
        for key, r in rows.items():
            assert r.n == len(want[key]) and r.p05 <= r.p50 <= r.p95
            assert all(in_rank(want[key], r[name], q) for name, q in health.BANDS.items()), key


def test_days_are_added_and_replaced_one_by_one(spark, tmp_path):
    # Made-up readings: 20,000 a day, so that sketches no longer hold every value.
    ids = spark.range(60_000).withColumn("day", F.floor(F.col("id") / 20_000).cast("int"))
    rows = ids.select(
        F.col("id").alias("reading_id"), F.lit(7).cast("long").alias("sensor_id"), F.lit("C").alias("unit"),
        F.date_add(F.lit(dt.date(2026, 3, 2)), F.col("day")).cast("timestamp").alias("ts"),
        (F.pmod(F.xxhash64("id"), F.lit(100_000)) * (F.col("day") + 1)).cast("double").alias("value"))
    registry = spark.createDataFrame([(7, None, " Co2 ", "ppm")],
                                     "sensor_id long, site_id long, sensor_kind string, unit string")
    store = str(tmp_path / "store")
    for day in (2, 3, 4, 3):
        health.store_summaries(rows.where(F.dayofmonth("ts") == day), registry, store)
    summaries = health.read_summaries(spark, store)
    values = {r.d: r.v for r in rows.groupBy(F.dayofmonth("ts").alias("d")).agg(F.collect_list("value").alias("v")).collect()}
    for days in ((2, 3, 4), (3,), (3, 4)):
        (band,) = health.value_bands(summaries.where(F.dayofmonth("day").isin(*days))).collect()
        chosen = [v for d in days for v in values[d]]
        assert (band.site_id, band.kind, band.unit, band.n) == (None, "co2", "ppm", len(chosen))
        assert all(in_rank(chosen, band[name], q) for name, q in health.BANDS.items())
    assert summaries.agg(F.max(F.length("sketch"))).first()[0] < 40_000


def test_calibration_equals_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert check(health.sensor_calibration_weekly(spark, folder), duck(folder),
                     health.SENSOR_CALIBRATION_WEEKLY_SQL, ["sensor_id", "week_start"])


def test_deviation_from_peers(spark):
    rng = random.Random(2)
    # Groups of 1 to 12 made-up sensors; few distinct levels, so many are equal.
    rows = [(g, i, float(rng.randrange(6))) for g in range(1, 13) for i in range(g)]
    found = health.peer_deviation(spark.createDataFrame(rows, "g int, i int, level double"), ["g"], "level")
    want = {(g, i): level - statistics.median([x for h, j, x in rows if h == g and j != i])
            for g, i, level in rows if g > 2}
    assert {(r.g, r.i): r.deviation for r in found.collect()} == want


def test_health_report_equals_sql(spark, sf001, tmp_path):
    out = tmp_path / "report"
    report = health.sensor_health_report(spark, sf001, str(out))
    con = duck(sf001)
    con.register("mismatches", unit_mismatch(spark, sf001).toPandas())
    assert check(report, con, HEALTH_SQL, ["sensor_id"])
    sites = read_table(spark, sf001, "sensor_registry").where("retired_at IS NULL").select("site_id").distinct().count()
    assert len(list(out.glob("site_id=*"))) == sites


@pytest.mark.parametrize("site", [5, None])
def test_ranks_run_on_across_slices(spark, site):
    step = health.RANK_SLICE // 2
    rows = [(i * step, site, i % 3) for i in range(12)]
    ranked = health.rank_by_findings(spark.createDataFrame(rows, "sensor_id long, site_id long, n_findings int"))
    want = sorted(rows, key=lambda r: (-r[2], r[0]))
    assert [r.sensor_id for r in ranked.orderBy("site_rank").collect()] == [r[0] for r in want]
    assert sorted(r.site_rank for r in ranked.collect()) == list(range(1, 13))
