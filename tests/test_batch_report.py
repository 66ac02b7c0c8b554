"""The batch EDA report against the same steps done with pandas and the plain decoder."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from plantstream.plans.messages import batch_eda_report, quarantine_bad_messages
from tests.test_decode import plain_decode


def _messages(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "sensor_messages.parquet")).select(
        "partition", "offset", "kafka_ts", "key", "value").toPandas()
    rows = []
    for r in raw.itertuples():
        fields, err = plain_decode(None if r.value is None else bytes(r.value))
        rows.append({"partition": r.partition, "offset": r.offset, "kafka_ts": r.kafka_ts, "_error": err,
                     "key": r.key, "value_raw": r.value, **fields})
    return pd.DataFrame(rows)


def test_report_matches_pandas(spark, sf001):
    m = _messages(spark, sf001)
    ok = m[m._error.isna() & m.reading_id.notna() & m.sensor_id.notna() & m.ts.notna()]
    latest = ok.sort_values(["kafka_ts", "partition", "offset"]).groupby("reading_id").tail(1)
    reg = spark.read.parquet(os.path.join(sf001, "sensor_registry.parquet")).select(
        "sensor_id", "sensor_kind", "unit").toPandas().rename(columns={"unit": "reg_unit"})
    j = latest.merge(reg, on="sensor_id")
    j["kind"] = j.sensor_kind.str.strip().str.lower()
    v = j.value.astype(float)
    j["v"] = v.where(v.notna() & np.isfinite(v) & (v != -9999))
    got = {(r.kind, r.unit): r for r in batch_eda_report(spark, sf001).collect()}
    assert len(got) == j.groupby(["kind", "reg_unit"]).ngroups
    for (kind, unit), g in j.groupby(["kind", "reg_unit"]):
        r = got[(kind, unit)]
        c = g.v.dropna()
        q1, med, q3 = np.percentile(c, [25, 50, 75])
        out = ((c < q1 - 1.5 * (q3 - q1)) | (c > q3 + 1.5 * (q3 - q1))).sum()
        assert (r.n_readings, r.n_sensors, r.n_clean, r.n_outliers) == (len(g), g.sensor_id.nunique(), len(c), out)
        for a, b in [(r.mean, c.mean()), (r.stddev, c.std()), (r.min_value, c.min()), (r.max_value, c.max()),
                     (r.q1, q1), (r.median, med), (r.q3, q3)]:
            assert math.isclose(a, b, rel_tol=1e-9), (kind, a, b)


def test_quarantine_reasons(spark, sf001):
    m = _messages(spark, sf001)
    m["reason"] = m._error
    m.loc[m.reason.isna() & m.reading_id.isna(), "reason"] = "missing_reading_id"
    m.loc[m.reason.isna() & m.sensor_id.isna(), "reason"] = "missing_sensor_id"
    m.loc[m.reason.isna() & m.ts.isna(), "reason"] = "missing_ts"
    exp = m[m.reason.notna()].set_index(["partition", "offset"]).reason.to_dict()
    got = {(r.partition, r.offset): r for r in quarantine_bad_messages(spark, sf001).collect()}
    assert {k: r.reason for k, r in got.items()} == exp
    assert "missing_sensor_id" in exp.values()
    for (p, o), r in got.items():
        raw = m[(m.partition == p) & (m.offset == o)].value_raw.iloc[0]
        assert (None if raw is None else bytes(raw)) == (None if r.raw_value is None else bytes(r.raw_value))
