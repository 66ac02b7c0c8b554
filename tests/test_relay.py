"""The relay: payloads by rule, and a stream stopped midway.  All payloads are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantstream.functions.messages import payload_object
from plantstream.plans import relay
from plantstream.sources.topics import publish_topic, stream_topic

TS = '"ts": "2026-03-02T00:00:01.500000Z"'
IDS = '"reading_id": 1, "sensor_id": 2, ' + TS
WHEN = dt.datetime(2026, 3, 2, 0, 0, 1, 500_000)

CLEAN = [
    ("{%s}" % IDS, {}),
    ('{"reading_id": 1, "sensorId": 2, "ts_ms": 1772409601500, "fw": "9"}', {}),
    ('{"sensor_id": "2", "sensorId": 2, "ts": "noon", "ts_ms": 1772409601500, "reading_id": 1}', {}),
    ('{%s, "value": NaN, "unit": " °C ", "quality": " OK "}' % IDS, {"unit": "C", "quality": "ok"}),
    ('{%s, "value": " -3,25 ", "battery": "+7", "seq": 9}' % IDS, {"value": -3.25, "battery": 7.0, "seq": 9}),
    ('{%s, "value": -9999, "battery": "1,234.5", "seq": "9", "unit": ""}' % IDS, {}),
    ('{%s, "value": 1e3, "battery": true, "quality": 5, "unit": null}' % IDS, {"value": 1000.0}),
    ('{%s, "meta": {"value": 5, "sensor_id": "x"}, "note": "a: NaN, }"}' % IDS, {}),
    ('{"\\u0072eading_id": 1, "sensor_id": 2, %s, "value": 1.5}  ' % TS, {"value": 1.5}),
]
DEAD = [None, b"", b"\xff\xfe", b"[1]", b"{}", b"null", ("{%s" % IDS).encode(), ("{%s} x" % IDS).encode(),
        ("{%s}, {}" % IDS).encode(), ("{%s}{%s}" % (IDS, IDS)).encode(),
        b'{"reading_id": 1.0, "sensor_id": 2, "ts_ms": 5}', b'{"reading_id": 1, "sensor_id": 2, "ts": "2026-03-02T00:00:01"}']
SCHEMA = "partition int, offset bigint, key binary, value binary"


@pytest.fixture(scope="module")
def messages(spark):
    payloads = [p.encode() for p, _ in CLEAN] + DEAD
    return spark.createDataFrame([(3, i, b"k" if i % 2 else None, p) for i, p in enumerate(payloads)], SCHEMA)


def test_payload_rules(messages):
    found = relay.clean_messages(messages, ("offset",)).orderBy("offset").collect()
    for row, (payload, fields) in zip(found, CLEAN):
        want = dict.fromkeys(relay.CLEAN_FIELDS) | {"reading_id": 1, "sensor_id": 2, "ts": WHEN} | fields
        assert {c: row[c] for c in relay.CLEAN_FIELDS} == want, payload
    assert [r.usable for r in found] == [True] * len(CLEAN) + [False] * len(DEAD)


def test_stop_and_restart_lose_and_repeat_nothing(spark, messages, tmp_path):
    source, dest, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    for part in (0, 1):
        publish_topic(messages.where(F.col("offset") % 2 == part).repartition(4), source)
        # The first run is stopped while messages are left.
        stream = stream_topic(spark, source, 1, 1)
        if part == 0:
            query = relay.run_relay(stream, dest, checkpoint, {"processingTime": "0 seconds"})
            while not query.recentProgress:
                query.awaitTermination(0.05)
            query.stop()
        else:
            relay.run_relay(stream, dest, checkpoint).awaitTermination()
    found = sorted(relay.read_relayed(spark, dest).collect(), key=lambda r: r.source_offset)
    assert [r.source_offset for r in found] == list(range(len(CLEAN) + len(DEAD)))
    assert {r.source_partition for r in found} == {3}
    for i, row in enumerate(found):
        if i < len(CLEAN):
            assert (row.topic, bytes(row.key), row.ts, row.raw_value) == (relay.CLEAN_TOPIC, b"2", WHEN, None)
        else:
            assert (row.topic, row.key, row.reading_id) == (relay.DEAD_TOPIC, b"k" if i % 2 else None, None)
            assert row.raw_value == DEAD[i - len(CLEAN)]


def test_a_payload_is_parsed_in_one_place(spark):
    found = spark.createDataFrame([(b"{}",)], "value binary").select(payload_object(F.col("value")))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2  # as it is, and with NaN replaced
