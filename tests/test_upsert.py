"""The upsert table on messages built by the test: latest wins, re-merges change
nothing, and a version without its commit mark is never read."""

from __future__ import annotations

import datetime as dt
import tempfile

from plantstream.sources.upsert import LatestTable

T0 = dt.datetime(2026, 3, 2)
SCHEMA = "reading_id long, value double, kafka_ts timestamp, partition int, offset long"


def _t(s):
    return T0 + dt.timedelta(seconds=s)


def _table(spark, path):
    return LatestTable(spark, path, "reading_id", ["kafka_ts", "partition", "offset"], ["partition", "offset"])


def test_latest_wins_and_remerge_is_noop(spark):
    path = tempfile.mkdtemp()
    table = _table(spark, path)
    first = spark.createDataFrame([(1, 1.0, _t(10), 0, 1), (2, 2.0, _t(11), 0, 2), (1, 1.5, _t(5), 1, 1)], SCHEMA)
    second = spark.createDataFrame([(1, 9.0, _t(20), 1, 2), (3, 3.0, _t(21), 0, 3)], SCHEMA)
    assert table.merge(first) == 1
    assert table.merge(second) == 2
    assert table.merge(first) == 2
    got = {r.reading_id: (r.value, r.n_messages) for r in table.current().collect()}
    assert got == {1: (9.0, 3), 2: (2.0, 1), 3: (3.0, 1)}


def test_uncommitted_version_is_ignored(spark):
    path = tempfile.mkdtemp()
    table = _table(spark, path)
    table.merge(spark.createDataFrame([(1, 1.0, _t(10), 0, 1)], SCHEMA))
    # A merge that stopped before its commit mark: its files exist but must not count.
    spark.createDataFrame([(1, 7.0, _t(30), 0, 9, 1)], SCHEMA + ", n_messages long").write.parquet(
        f"{path}/commits/000000002-stopped/snapshot")
    assert table.version() == 1
    assert [(r.value, r.n_messages) for r in table.current().collect()] == [(1.0, 1)]
