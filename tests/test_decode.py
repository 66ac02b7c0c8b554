"""Message decoding: labelled bad payloads, and agreement with an independent decoder."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstream.functions.messages import decode_payload, finish_payload, plain_payload
from plantstream.plans.messages import decode_messages, decode_topic
from plantstream.plans.relay import clean_messages
from plantstream.plans.streams import clean_readings
from plantstream.sources.topics import read_topic
from plantstream.tables import SENSOR_MESSAGES

AB = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType())])


def test_bad_payload_labels(spark):
    # Made-up payloads, some deliberately corrupted, one per decoding rule.
    rows = [b'{"a":1,"b":2}', b"{}", b'{"a":1,"b":"x"}', b"{bad", b"", None, b"\xff",
            b'{"a":1,"b":NaN}', b"[1,2]", b'{"a":1.5,"b":2}', b'{"A":3}']
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, v binary")
    out = {r.i: r for r in df.select("i", decode_payload("v", AB).alias("d")).select("i", "d.*").collect()}
    assert (out[0].a, out[0].b, out[0]._error) == (1, 2.0, None)
    assert (out[1].a, out[1].b, out[1]._error) == (None, None, None)
    assert (out[2].a, out[2].b, out[2]._error) == (1, None, "malformed")
    assert (out[3].a, out[3].b, out[3]._error) == (None, None, "malformed")
    assert out[4]._error == "empty" and out[5]._error == "empty"
    assert out[6]._error == "invalid_utf8" and out[6].a is None
    assert out[7].a == 1 and math.isnan(out[7].b) and out[7]._error is None
    assert out[8]._error == "malformed"
    assert (out[9].a, out[9].b, out[9]._error) == (None, 2.0, "malformed")
    assert (out[10].a, out[10]._error) == (None, None)


def test_timestamp_must_have_zone(spark):
    schema = T.StructType([T.StructField("ts", T.TimestampType())])
    rows = [b'{"ts":"2026-03-07T21:15:41.239455Z"}', b'{"ts":"2026-03-07 21:15:41"}', b'{"ts":"2026-03-07T23:15:41+02:00"}',
            b'{"ts":12345}']
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, v binary")
    out = {r.i: r for r in df.select("i", decode_payload("v", schema).alias("d")).select("i", "d.*").collect()}
    assert out[0].ts == dt.datetime(2026, 3, 7, 21, 15, 41, 239455) and out[0]._error is None
    assert out[1].ts is None and out[1]._error == "malformed"
    assert out[2].ts == dt.datetime(2026, 3, 7, 21, 15, 41) and out[2]._error is None
    assert out[3]._error == "malformed"


_INTS = ("reading_id", "sensor_id", "seq")
_NUMS = ("value", "battery")
_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def plain_decode(v):
    """The decoding rules restated with the standard json module."""
    fields = dict.fromkeys(["reading_id", "sensor_id", "ts", "value", "unit", "quality", "battery", "seq"])
    if v is None or len(v) == 0:
        return fields, "empty"
    try:
        text = v.decode("utf-8")
    except UnicodeDecodeError:
        return fields, "invalid_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return fields, "malformed"
    if not isinstance(obj, dict):
        return fields, "malformed"
    err = None
    for f in fields:
        x = obj.get(f)
        if x is None:
            continue
        if f in _INTS:
            ok = isinstance(x, int) and not isinstance(x, bool)
        elif f in _NUMS:
            ok = isinstance(x, (int, float)) and not isinstance(x, bool)
            x = float(x) if ok else x
        elif f == "ts":
            ok = isinstance(x, str) and bool(_ISO.match(x))
            if ok:
                x = dt.datetime.fromisoformat(x.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
        else:
            ok = isinstance(x, str)
        if ok:
            fields[f] = x
        else:
            err = "malformed"
    return fields, err


def test_topic_decoding_matches_independent_decoder(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw = spark.read.parquet(os.path.join(folder, "sensor_messages.parquet")).select("partition", "offset", "value")
    expected = {(r.partition, r.offset): plain_decode(r.value) for r in raw.collect()}
    got = decode_messages(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        fields, err = expected[(r.partition, r.offset)]
        assert r._error == err, (r.partition, r.offset)
        for f, x in fields.items():
            y = r[f]
            if isinstance(x, float) and math.isnan(x):
                assert isinstance(y, float) and math.isnan(y)
            else:
                assert x == y, (f, x, y)


def test_decode_keeps_every_message(spark, odd):
    n = spark.read.parquet(os.path.join(odd, "sensor_messages.parquet")).count()
    d = decode_messages(spark, odd)
    assert d.count() == n
    assert d.where(F.col("_error").isNotNull()).count() > 0


def test_structure_decides_not_patterns(spark):
    # Made-up payloads, some deliberately corrupted.
    schema = T.StructType([*AB, T.StructField("unit", T.StringType())])
    cases = [
        (b'{"a":1,"unit":"C","meta":{"unit":5,"a":"x"}}', (1, None, "C", None)),
        (b'{"a":1,"unit":"C","note":"} \\" }, \\"a\\": \\"x"}', (1, None, "C", None)),
        (b'{"a":1,"b":NaN,"meta":{}}', (1, "nan", None, None)),
        (b'{"a":1,"unit":"C"}{"a":2}', (1, None, "C", "malformed")),
        (b'{"a":1,"unit":"C"},{"a":2}', (1, None, "C", "malformed")),
        (b'{"a":1} junk}', (1, None, None, "malformed")),
        (b'{"a":1,"\\u0075nit":5}', (1, None, None, "malformed")),
        (b'{"a":1,"\\u0075nit":"C"} \n', (1, None, "C", None)),
        (b'{"a":"1","b":2,"unit":"C"}', (None, 2.0, "C", "malformed")),
        (b'{"a":null,"b":null,"unit":null}', (None, None, None, None)),
    ]
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(cases)], "i int, v binary")
    found = df.select("i", decode_payload("v", schema).alias("d")).orderBy("i").select("d.*").collect()
    for row, (payload, want) in zip(found, cases):
        got = tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in row)
        assert got == want, payload


def test_strict_parse_is_for_the_doubtful_few(spark):
    # Made-up payloads, some deliberately corrupted.
    schema = T.StructType([*AB, T.StructField("unit", T.StringType())])
    plain = ['{"a": 1, "b": -2.5e3, "unit": "C"}', '{"unit":null,"a":null,"b":NaN}', '{"fw":"2.1","rev":2,"a":1}']
    doubtful = ['{"a":"1"}', '{"unit":5}', '{"a":1}"b":2}', '{"a":1} junk', '{"a":1,}', '{"a":1,"\\u0075nit":5}', '{"a":1']
    df = spark.createDataFrame([(t,) for t in plain + doubtful], "v string")
    found = {r.v for r in df.where(F.col("v").rlike(plain_payload(schema))).collect()}
    assert found == set(plain)
    # Every message is finished, so that step has no part in the strict parse.
    assert "variant" not in str(finish_payload("p", schema))


def test_decoding_below_a_filter_is_compiled(spark, tmp_path, capsys):
    """The JVM compiles only methods of up to 8,000 bytes of code and interprets longer ones."""
    spark.createDataFrame([], SENSOR_MESSAGES).write.parquet(f"{tmp_path}/topic")
    messages = read_topic(spark, f"{tmp_path}/topic")
    for rows in (clean_readings(decode_topic(messages)), clean_messages(messages, ("offset",)).where("usable")):
        capsys.readouterr()
        rows.explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) <= 8000
