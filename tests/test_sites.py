"""Site reports: against SQL over whole tables, and against plain Python for small made-up series."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from plantstream.operators.asof import latest_before
from plantstream.plans import sites
from plantstream.tables import read_table
from tests.compare import check, duck

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job, sql", [
    (sites.site_dew_point, sites.SITE_DEW_POINT_SQL),
    (sites.site_energy_daily, sites.SITE_ENERGY_DAILY_SQL),
    (sites.nightly_site_report, sites.NIGHTLY_SITE_REPORT_SQL),
])
def test_equals_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        result = job(spark, folder)
        keys = [c for c in result.columns if c in ("reading_id", "run_date", "site_id", "kind", "unit", "day")]
        check(result, duck(folder), sql, keys, abs_=1e-6)


def test_latest_before_equals_search(spark):
    rng = random.Random(4)

    def rows(n):
        # Few distinct times, so many are equal; gaps of several slices; one busy key.
        return [(i, rng.choice([1, 1, 1, 2, None]), T0 + dt.timedelta(minutes=20 * rng.randrange(60) ** 2)) for i in range(n)]

    left, right = rows(300), rows(120) + [(500, 3, T0)]
    found = latest_before(spark.createDataFrame(left, "id int, site int, ts timestamp"),
                          spark.createDataFrame(right, "other int, site int, ts timestamp"), ["site"], "ts", "other", ["other"])
    want = {}
    for i, site, ts in left:
        before = [(t, other) for other, s, t in right if s == site and t <= ts]
        want[i] = max(before)[1] if before else None
    assert {r.id: r.latest and r.latest.other for r in found.collect()} == want
    assert found.count() == len(left)


def test_days_add_up_to_the_whole_area(spark):
    rng = random.Random(9)
    points = [(k, T0 + dt.timedelta(seconds=s), rng.uniform(-5, 50))
              for k in range(3) for s in sorted(rng.sample(range(86_400 * 9), 40))]
    points += [(7, T0, 10.0), (7, T0 + dt.timedelta(days=2), 10.0), (8, T0, 1.0)]
    area = sites.daily_area(spark.createDataFrame(points, "k int, ts timestamp, value double"), "k")
    total = {r.k: (r.hours, r.area) for r in area.groupBy("k").agg(F.sum("hours").alias("hours"), F.sum("area").alias("area")).collect()}
    for k in range(3):
        own = [(ts, v) for key, ts, v in points if key == k]
        want = sum((b[0] - a[0]).total_seconds() / 3600 * (a[1] + b[1]) / 2 for a, b in zip(own, own[1:]))
        assert total[k] == (pytest.approx((own[-1][0] - own[0][0]).total_seconds() / 3600), pytest.approx(want))
    assert {(r.day.day, r.hours, r.area) for r in area.where("k = 7").collect()} == {(1, 24, 240), (2, 24, 240)}
    assert 8 not in total


def test_repeated_run_changes_nothing(spark, sf001, tmp_path):
    readings, registry = (read_table(spark, sf001, t) for t in ("sensor_readings", "sensor_registry"))
    store, days = str(tmp_path / "reports"), [dt.date(2026, 3, d) for d in (5, 6, 7)]
    for day in days:
        sites.run_nightly_report(readings, registry, store, day)
    before = sorted(map(str, spark.read.parquet(store).collect()))
    assert before
    for day in (days[2], days[0]):
        sites.run_nightly_report(readings, registry, store, day)
    assert sorted(map(str, spark.read.parquet(store).collect())) == before
