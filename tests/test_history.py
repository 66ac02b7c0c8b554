"""The merged history, rule by rule on small made-up tables, and its counts on whole ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantstream.plans.history import unified_sensor_history
from plantstream.tables import LANDED_LINES, SENSOR_MESSAGES, SENSOR_READINGS, SENSOR_REGISTRY, read_table

T1, T2 = dt.datetime(2026, 3, 2, 10), dt.datetime(2026, 3, 3, 11)


def table(spark, folder, name, schema, rows):
    full = [{f.name: row.get(f.name) for f in schema} for row in rows]
    spark.createDataFrame([tuple(r.values()) for r in full], schema).write.parquet(f"{folder}/{name}.parquet")


def payload(reading, value, ts='"2026-03-03T11:00:00Z"'):
    return f'{{"reading_id": {reading}, "sensor_id": 1, "ts": {ts}, "value": {value}, "quality": " OK", "battery": 120}}'.encode()


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    table(spark, folder, "sensor_registry", SENSOR_REGISTRY, [
        {"sensor_id": 1, "site_id": 7, "sensor_kind": " Temperature", "unit": "F"},
        {"sensor_id": 2, "sensor_kind": "co2", "unit": "ppm"}])
    kept = {"reading_id": 10, "sensor_id": 1, "ts": T1, "value": 50.0, "quality": " Bad ", "battery_pct": 99.5}
    table(spark, folder, "sensor_readings", SENSOR_READINGS, [
        kept, kept, {"reading_id": 11, "sensor_id": 1}, {"reading_id": 12, "sensor_id": 1, "ts": T1, "value": 1.0},
        {"reading_id": 13, "sensor_id": 2, "ts": T1, "value": -9999.0, "quality": " ", "battery_pct": 255.0},
        {"reading_id": 14, "sensor_id": 3, "ts": T1, "value": float("nan")}])
    table(spark, folder, "sensor_messages", SENSOR_MESSAGES, [
        {"topic": "t", "partition": p, "offset": o, "kafka_ts": ts, "value": v} for p, o, ts, v in [
            (0, 1, T1, payload(12, 14)), (0, 2, T2, payload(12, 32)), (1, 1, T2, payload(12, 212)),
            (0, 3, T1, payload(20, '"n/a"')), (0, 4, T1, payload(21, 5, '"noon"')), (0, 5, T1, None)]])
    lines = ["sensor_id,ts,value,quality,battery", "2,2026-03-02 10:00:00,5.5,OK,50", "2,2026-03-02 10:00:00,x,OK,50"]
    table(spark, folder, "landed_lines", LANDED_LINES, [
        {"file_path": path, "line_no": i, "line": line, "landed_at": at}
        for path, at in (("a.csv", T1), ("a-copy.csv", T2)) for i, line in enumerate(lines, 1)])
    return folder


def test_every_rule(spark, small, tmp_path):
    found = {tuple(r) for r in unified_sensor_history(spark, small, str(tmp_path / "out")).collect()}
    assert found == {
        ("store", 10, None, None, 1, T1, 10.0, "bad", 99.5, 7, "temperature"),
        ("store", 13, None, None, 2, T1, None, None, None, None, "co2"),
        ("store", 14, None, None, 3, T1, None, None, None, None, None),
        ("topic", 12, None, None, 1, T2, 100.0, "ok", None, 7, "temperature"),
        ("topic", 20, None, None, 1, T2, None, "ok", None, 7, "temperature"),
        ("file", None, "a.csv", 2, 2, T1, 5.5, "ok", 50.0, None, "co2"),
    }
    days = {str(r.day) for r in spark.read.parquet(str(tmp_path / "out" / "history")).select("day").collect()}
    assert days == {"2026-03-02", "2026-03-03"}
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).select("source", "reading_id", "line_no", "offset", "reason")
    assert sorted(map(tuple, bad.collect()), key=repr) == sorted([
        ("store", 11, None, None, "no ts"), ("topic", 21, None, 4, "no ts"), ("topic", None, None, 5, "no reading_id"),
        ("file", None, 3, None, "bad_value"), ("file", None, 3, None, "bad_value")], key=repr)


def test_whole_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        history = unified_sensor_history(spark, folder)
        counts = {r.source: r.n for r in history.groupBy("source").agg(F.count("*").alias("n")).collect()}
        ids = history.where("reading_id IS NOT NULL").select("reading_id")
        assert ids.count() == ids.distinct().count() == counts["store"] + counts["topic"]
        stored = read_table(spark, folder, "sensor_readings").where("ts IS NOT NULL").select("reading_id").distinct()
        assert stored.join(ids, "reading_id", "left_anti").count() == 0
        assert counts["file"] == history.select("file_path", "line_no").where("line_no IS NOT NULL").distinct().count() > 100
