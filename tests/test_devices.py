"""Jobs that watch devices, each stopped halfway and started again, against plain Python.
All messages are made up for the test."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from plantstream.plans import devices
from plantstream.sources.topics import publish_topic, stream_topic
from plantstream.tables import SENSOR_MESSAGES

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SECOND = dt.timedelta(seconds=1)
HALF_HOUR = dt.timedelta(minutes=30)


def message(i, at, payload, gateway=b"gw-1"):
    value = None if payload is None else json.dumps(payload).encode()
    headers = [("schema", b"v1")] + ([("producer", gateway), ("producer", b"second")] if gateway != b"" else [])
    return ("sensor_data", i % 3, i, T0 + at, None, value, headers)


def in_two_runs(spark, rows, folder, start):
    """Publish messages in order of time, in small files, and run the job after each half."""
    rows = sorted(rows, key=lambda r: r[3])
    half = len(rows) // 2
    for part in (rows[:half], rows[half:]):
        for i in range(0, len(part), 25):
            publish_topic(spark.createDataFrame(part[i : i + 25], SENSOR_MESSAGES).coalesce(1), f"{folder}/topic")
        start(stream_topic(spark, f"{folder}/topic", 2, 1), f"{folder}/out").awaitTermination()


def utc(t):
    return t and t.replace(tzinfo=None)


def test_latest_known_value_of_every_field(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for i in range(120):
        # Few event times, so that newer messages often tie or come late; most fields are missing.
        payload = {"reading_id": i, "sensorId": rng.randrange(6), "ts_ms": 1772409600000 + 1000 * rng.randrange(9)}
        for name, value in (("value", float(i)), ("unit", f"u{i}"), ("quality", f"q{i}"), ("battery", i / 2), ("fw", f" {i} ")):
            if rng.random() < 0.3:
                payload[name] = value
        rows.append(message(i, rng.randrange(40) * SECOND, payload, rng.choice([b"", b"a", b"b", b"\xff", None])))
    rows.append(message(900, SECOND, {"reading_id": 1, "fw": "no sensor"}))
    want = defaultdict(dict)
    for row in sorted(rows[:-1], key=lambda r: (json.loads(r[5])["ts_ms"], r[3], r[1], r[2])):
        payload = json.loads(row[5])
        new = {k: payload.get(k) for k in ("value", "unit", "quality", "battery")}
        new["fw"] = payload.get("fw", "").strip()
        new["gateway"] = {b"a": "a", b"b": "b"}.get(row[6][1][1] if len(row[6]) > 1 else None)
        new["last_ts"] = utc(dt.datetime.fromtimestamp(payload["ts_ms"] / 1000, dt.timezone.utc))
        want[payload["sensorId"]].update({k: v for k, v in new.items() if v not in (None, "")})
    in_two_runs(spark, rows, tmp_path, devices.run_current_state)
    found = {r.sensor_id: r.asDict() for r in devices.read_current_state(spark, f"{tmp_path}/out").collect()}
    assert {k: {c: v for c, v in r.items() if v is not None and c != "sensor_id"} for k, r in found.items()} == want
    # Six micro-batches ran; of each run's results only the last few stay.
    assert len(list((tmp_path / "out/state").glob("batch_id=*"))) <= 2 * 3


def test_one_alarm_for_each_silence(spark, tmp_path):
    rng = random.Random(6)
    heard = {g: sorted(rng.sample(range(0, 40_000, 100), 25)) for g in (b"a", b"b")}
    # Exactly half an hour is no silence; a microsecond more is one.
    heard[b"c"] = [0, 1800, 3600.000001, 41_000]
    heard[b""] = [43_000]
    rows = [message(i, t * SECOND, {}, g) for i, (g, t) in enumerate((g, t) for g, times in heard.items() for t in times)]
    rows.append(message(990, 200 * SECOND, None, b"\xff"))
    want = set()
    for g, times in heard.items():
        for t, back in zip(times, [*times[1:], None]):
            if g and (43_000 if back is None else back) - t > 1800:
                last = utc(T0 + t * SECOND)
                want.add((g.decode(), last, last + HALF_HOUR, None if back is None else utc(T0 + back * SECOND)))
    in_two_runs(spark, rows, tmp_path, devices.run_silence_watch)
    alarms = devices.silence_alarms(spark, f"{tmp_path}/out").collect()
    assert len(alarms) == len(want) and {tuple(a) for a in alarms} == want


def test_alarm_is_raised_while_the_gateway_is_silent(spark, tmp_path):
    def publish(*rows):
        publish_topic(spark.createDataFrame(rows, SENSOR_MESSAGES), f"{tmp_path}/topic")
        devices.run_silence_watch(stream_topic(spark, f"{tmp_path}/topic"), f"{tmp_path}/out").awaitTermination()
        return [(a.gateway, a.back_at) for a in devices.silence_alarms(spark, f"{tmp_path}/out").collect()]

    assert publish(message(0, 0 * SECOND, {}, b"a"), message(1, HALF_HOUR, {}, b"b")) == []
    assert publish(message(2, HALF_HOUR + SECOND, {}, b"b")) == [("a", None)]
    assert publish(message(3, 2 * HALF_HOUR, {}, b"a")) == [("a", utc(T0 + 2 * HALF_HOUR))]


@pytest.mark.parametrize("tick", [True, False])
def test_corrections_find_their_originals(spark, tmp_path, tick):
    rng = random.Random(7)
    hour = 3600 * SECOND
    rows = []
    for i in range(150):
        payload = {"reading_id": rng.randrange(25), "sensorId": 1, "ts_ms": 1, "value": rng.choice([float(i), None])}
        rows.append(message(i, rng.randrange(90) * hour, payload | rng.choice([{}, {"rev": 1}, {"rev": 2}, {"rev": "2"}])))
    # Exactly a day before still counts.
    rows += [message(200, 5 * hour, {"reading_id": 77, "sensorId": 1, "ts_ms": 1, "value": 1}),
             message(201, 29 * hour, {"reading_id": 77, "sensorId": 1, "ts_ms": 1, "value": 3, "rev": 3})]
    parsed = [(r[3], r[1], r[2], json.loads(r[5])) for r in rows]
    corrects = lambda p: isinstance(p.get("rev"), int) and p["rev"] > 1
    want = {}
    for at, partition, offset, new in parsed:
        if corrects(new):
            old = max(((t, p, o, x["value"]) for t, p, o, x in parsed if not corrects(x)
                       and x["reading_id"] == new["reading_id"] and at - 24 * hour <= t <= at), default=None)
            change = None if not old or None in (old[3], new["value"]) else new["value"] - old[3]
            want[partition, offset] = (old is not None, old and old[3], new["value"], change,
                                       old and (at - old[0]).total_seconds())
    assert {w[0] for w in want.values()} == {True, False}
    if tick:
        rows.append(message(999, 200 * hour, None))
    in_two_runs(spark, rows, tmp_path, devices.run_correction_audit)
    found = devices.correction_report(spark, f"{tmp_path}/out").collect()
    got = {(r.partition, r.offset): (r.found, r.old_value, r.new_value, r.change, r.delay_s) for r in found}
    assert len(found) == len(got)
    if tick:
        assert got == want
    else:
        # Without a later message, only corrections that may still find an original are missing.
        assert got.items() <= want.items() and all(not want[k][0] for k in want.keys() - got.keys())
