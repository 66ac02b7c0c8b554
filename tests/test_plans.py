"""Plan shape: filters and column pruning reach the scan, no Python runs in batch
jobs, per-group top-k is cut before the shuffle and each payload is parsed once."""

from __future__ import annotations

import os

import pytest

from plantstream.plans import explore, messages, readings, series

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_filter_and_columns_pushed_to_scan(spark, tiny):
    p = plan(readings.readings_outside_service(spark, tiny))
    assert "PushedFilters: [IsNotNull(ts)" in p
    scan = [line for line in p.splitlines() if "sensor_readings.parquet" in line][0]
    assert "ReadSchema: struct<reading_id:bigint,sensor_id:bigint,ts:timestamp>" in scan


LAZY_JOBS = [
    readings.normalize_readings, readings.fill_missing_battery, readings.profile_readings,
    readings.numeric_summary_by_kind, readings.value_counts_sensors, readings.battery_histogram,
    readings.flag_outliers_by_sensor, readings.lateness_profile, readings.daily_rollup_site_kind,
    readings.daily_extremes_local, series.exponential_smoothing, series.rolling_hour_mean,
    series.step_changes, series.stuck_sensor_runs, series.hourly_grid_fill, series.sequence_gaps,
    messages.decode_messages, messages.end_to_end_latency, messages.dedup_redeliveries,
    explore.lineitem_summary_by_returnflag, explore.stratified_sample, explore.forecast_next_day,
    explore.lineitem_correlations, readings.kind_correlations, readings.stale_sensors,
    readings.orphan_readings, readings.readings_quality_by_site, series.top_noisy_sensors,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation_or_pair_joins(spark, tiny, job):
    df = job(spark, tiny)
    df.write.format("noop").mode("overwrite").save()
    p = plan(df)
    assert not [n for n in PYTHON_NODES + PAIR_NODES if n in p]


def test_top_k_per_group_is_limited_before_shuffle(spark, tiny):
    for job in (series.top_noisy_sensors, explore.stratified_sample):
        df = job(spark, tiny)
        df.collect()
        assert "WindowGroupLimit" in plan(df), job.__name__


def test_payload_parsed_once(spark, tiny):
    assert plan(messages.end_to_end_latency(spark, tiny)).count("from_json") == 1
    assert plan(messages.unit_mismatch(spark, tiny)).count("from_json") == 1


def test_ordered_work_is_partitioned_by_slice(spark, tiny):
    for job in (series.step_changes, series.stuck_sensor_runs, series.rolling_hour_mean):
        df = job(spark, tiny)
        df.write.format("noop").mode("overwrite").save()
        windows = [line for line in plan(df).splitlines() if "Window [" in line or "Window(" in line]
        assert windows and all("_slice" in w or "_b" in w for w in windows if "sensor_id" in w), job.__name__
