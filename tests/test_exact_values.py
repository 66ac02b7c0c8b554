"""Values that must survive loading, cleaning and decoding unchanged.  The messages are made up."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from plantstream.functions.cleaning import kind_code
from plantstream.functions.messages import decode_payload
from plantstream.operators.eda import histogram
from plantstream.sources.files import load_table, save_table, write_result
from plantstream.sources.topics import KafkaTopic


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_empty_text_and_null_stay_apart(spark, fmt):
    rows = [(1, ""), (2, None), (3, '""'), (4, " "), (5, '"'), (6, "a,b\n")]
    df = spark.createDataFrame(rows, "i int, s string")
    path = f"{tempfile.mkdtemp()}/t"
    save_table(df, path, fmt)
    assert sorted(map(tuple, load_table(spark, path, fmt, df.schema).collect())) == rows


def test_codes_lose_white_space_of_any_kind(spark):
    df = spark.createDataFrame([("\tCO2  \n",)], "k string")
    assert df.select(kind_code("k")).first()[0] == "co2"


def test_histogram_leaves_infinite_values_out(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)] + [(math.inf,), (-math.inf,), (math.nan,)], "v double")
    rows = histogram(df, "v", 10).orderBy("bin").collect()
    assert [r.n for r in rows] == [1] * 9 + [2] and rows[-1].hi == 10


@pytest.mark.parametrize("text, error", [
    ('{"sensor_id": 5, "unit": "C", "value": 1.5}', None),
    ('{"sensor_id": 5, "unit": null, "value": NaN}', None),
    ('{"sensor_id": 5, "unit": "\\"value\\": \\"x", "value": 1}', None),
    ('{"sensor_id": 5, "unit": 7}', "malformed"),
    ('{"sensor_id": 5, "unit": true}', "malformed"),
    ('{"sensor_id": 5, "unit": {"a": 1}}', "malformed"),
    ('{"sensor_id": 5, "value": "NaN"}', "malformed"),
    ('{"sensor_id": 5} and more', "malformed"),
])
def test_decoding_is_strict(spark, text, error):
    df = spark.createDataFrame([(text.encode(),)], "value binary")
    row = df.select(decode_payload("value").alias("d")).first().d
    assert row._error == error
    assert row.sensor_id == 5
    if error and "unit" in text:
        assert row.unit is None


def test_results_never_overwrite_a_folder(spark):
    path = f"{tempfile.mkdtemp()}/out"
    write_result(spark.range(3), path)
    with pytest.raises(Exception, match="(?i)exist"):
        write_result(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_connection_settings_reach_the_writer():
    topic = KafkaTopic("host:1", "t", {"kafka.security.protocol": "SSL", "failOnDataLoss": "false"})
    assert topic.writer_options() == {
        "kafka.bootstrap.servers": "host:1", "topic": "t", "kafka.security.protocol": "SSL"}
