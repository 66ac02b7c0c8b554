"""Topic queries without an SQL statement, against pandas over the plain decoder,
and the approximate and sampling queries against their allowed error."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from plantstream.plans import explore, messages
from plantstream.tables import read_table
from tests.test_batch_report import _messages


def test_key_payload_mismatch(spark, sf001):
    m = _messages(spark, sf001)
    ok = m[m._error.isna() & m.key.notna() & m.sensor_id.notna()]
    keys = ok.key.map(lambda k: bytes(k).decode("utf-8"))
    exp = ok[keys != ok.sensor_id.map(lambda s: str(int(s)))]
    got = messages.key_payload_mismatch(spark, sf001).collect()
    assert sorted((r.partition, r.offset) for r in got) == sorted(zip(exp.partition, exp.offset))


def test_unit_mismatch(spark, sf001):
    m = _messages(spark, sf001)
    reg = read_table(spark, sf001, "sensor_registry").select("sensor_id", "unit").toPandas()
    ok = m[m._error.isna() & m.sensor_id.notna() & m.unit.notna()].merge(
        reg.rename(columns={"unit": "registry_unit"}), on="sensor_id")
    bad = ok[ok.unit != ok.registry_unit]
    exp = bad.groupby(["sensor_id", "registry_unit", "unit"]).size().to_dict()
    got = {(r.sensor_id, r.registry_unit, r.message_unit): r.n for r in messages.unit_mismatch(spark, sf001).collect()}
    assert got == exp and got


def test_end_to_end_latency(spark, sf001):
    m = _messages(spark, sf001)
    ok = m[m._error.isna() & m.ts.notna()].copy()
    kts = pd.to_datetime(ok.kafka_ts, utc=True).dt.tz_localize(None)
    ok["delay"] = (kts - pd.to_datetime(ok.ts)).dt.total_seconds()
    ok["hour"] = kts.dt.floor("h")
    got = {pd.Timestamp(r.hour): r for r in messages.end_to_end_latency(spark, sf001).collect()}
    assert len(got) == ok.hour.nunique()
    for h, g in ok.groupby("hour"):
        r = got[h]
        p50, p95 = np.percentile(g.delay, [50, 95])
        assert r.n == len(g) and math.isclose(r.p50_delay, p50, abs_tol=1e-6)
        assert math.isclose(r.p95_delay, p95, abs_tol=1e-6) and math.isclose(r.max_delay, g.delay.max(), abs_tol=1e-6)


def _fields(raw):
    if raw is None or len(raw) == 0:
        return None
    try:
        obj = json.loads(bytes(raw).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return ",".join(sorted(obj)) if isinstance(obj, dict) else None


def test_payload_schema_drift(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "sensor_messages.parquet")).select(
        F.to_date("kafka_ts").alias("day"), "headers", "value").collect()
    exp = {}
    for r in raw:
        schema = next((bytes(h.value).decode() for h in (r.headers or []) if h.key == "schema"), None)
        k = (r.day, schema, _fields(r.value))
        exp[k] = exp.get(k, 0) + 1
    got = {(r.day, r.schema, r.field_set): r.n for r in messages.payload_schema_drift(spark, sf001).collect()}
    assert got == exp


def test_heavy_hitters(spark, sf001):
    m = spark.read.parquet(os.path.join(sf001, "sensor_messages.parquet")).select("key").toPandas()
    total = len(m)
    counts = m.key.dropna().map(bytes).value_counts()
    got = {r.key: r.n_est for r in messages.approx_top_sensors(spark, sf001).collect()}
    for k, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert abs(got[k.decode()] - n) <= 0.001 * total
        if share < 0.005:
            assert k.decode() not in got


def test_approx_quantiles_rank_error(spark, sf001):
    r = read_table(spark, sf001, "sensor_readings").select("sensor_id", "value").toPandas()
    g = read_table(spark, sf001, "sensor_registry").select("sensor_id", "sensor_kind").toPandas()
    j = r.merge(g, on="sensor_id")
    j = j[j.value.notna() & np.isfinite(j.value) & (j.value != -9999)]
    j["kind"] = j.sensor_kind.str.strip().str.lower()
    got = {row.kind: row for row in explore.approx_quantiles_by_kind(spark, sf001).collect()}
    for kind, grp in j.groupby("kind"):
        vals = np.sort(grp.value.to_numpy())
        n = len(vals)
        assert got[kind].n == n
        for q, est in ((0.5, got[kind].p50), (0.9, got[kind].p90), (0.99, got[kind].p99)):
            lo, hi = np.searchsorted(vals, est, "left"), np.searchsorted(vals, est, "right")
            assert hi > lo, "estimate must be one of the values"
            assert min(abs(k - q * n) for k in range(lo, hi + 1)) <= 0.01 * n + 1


def test_stratified_sample_properties(spark, sf001):
    s = explore.stratified_sample(spark, sf001, per_kind=50).toPandas()
    again = explore.stratified_sample(spark, sf001, per_kind=50).toPandas()
    r = read_table(spark, sf001, "sensor_readings").dropDuplicates(["reading_id"])
    g = read_table(spark, sf001, "sensor_registry").select("sensor_id", F.lower(F.trim("sensor_kind")).alias("kind"))
    sizes = {row.kind: row.n for row in r.join(g, "sensor_id").groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert s.reading_id.is_unique
    assert s.groupby("kind").size().to_dict() == {k: min(50, n) for k, n in sizes.items()}
    assert sorted(s.reading_id) == sorted(again.reading_id)


def test_gateway_daily_health(spark, sf001):
    m = _messages(spark, sf001)
    raw = spark.read.parquet(os.path.join(sf001, "sensor_messages.parquet")).select(
        "partition", "offset", "headers").collect()
    gw = {(r.partition, r.offset): next((bytes(h.value).decode() for h in (r.headers or []) if h.key == "producer"),
                                        None) for r in raw}
    m["gateway"] = [gw[(p, o)] for p, o in zip(m.partition, m.offset)]
    kts = pd.to_datetime(m.kafka_ts, utc=True).dt.tz_localize(None)
    m["day"] = kts.dt.date
    ok = m._error.isna() & m.ts.notna()
    m["delay"] = np.where(ok, (kts - pd.to_datetime(m.ts.where(ok))).dt.total_seconds(), np.nan)
    got = {(r.gateway, r.day): r for r in messages.gateway_daily_health(spark, sf001).collect()}
    groups = m.groupby(["gateway", "day"], dropna=False)
    assert len(got) == groups.ngroups
    for (g, d), grp in groups:
        r = got[(None if isinstance(g, float) else g, d)]
        assert r.n == len(grp) and math.isclose(r.share_bad, grp._error.notna().mean())
        if grp.delay.notna().any():
            assert math.isclose(r.mean_delay, grp.delay.mean(), rel_tol=1e-9)
            assert math.isclose(r.max_delay, grp.delay.max(), rel_tol=1e-12)
