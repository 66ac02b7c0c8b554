"""Ordered per-key operators against brute-force versions on series built by the test.

The series are long enough and the slices narrow enough that every boundary
case - runs and windows across slices, several smoothing blocks, empty
slices - occurs.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from plantstream.operators.sequences import (
    exponential_smoothing,
    ordinal,
    previous_in_order,
    time_slice,
    trailing_mean,
    value_runs,
)

T0 = dt.datetime(2026, 3, 2)


def series(spark, n=3000, keys=3, seed=5):
    rnd = random.Random(seed)
    rows, rid = [], 0
    for k in range(keys):
        t = T0
        for _ in range(n if k == 0 else n // 10):
            t += dt.timedelta(seconds=rnd.choice([0, 1, 30, 300, 1800, 7200]))
            rid += 1
            v = rnd.choice([1.0, 1.0, 1.0, 2.5, rnd.uniform(0, 10)])
            rows.append((rid, k, t, v))
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, "rid long, k long, ts timestamp, v double"), pd.DataFrame(
        rows, columns=["rid", "k", "ts", "v"]).sort_values(["k", "ts", "rid"]).reset_index(drop=True)


def test_previous_in_order(spark):
    df, pdf = series(spark)
    got = previous_in_order(df, ["k"], ["ts", "rid"], time_slice("ts", 600), ["v", "rid"]).toPandas()
    exp = pdf.assign(prev_rid=pdf.groupby("k")["rid"].shift())
    m = got.merge(exp[["rid", "prev_rid"]], on="rid", suffixes=("", "_e"))
    assert len(m) == len(pdf)
    assert ((m.prev_rid.isna() & m.prev_rid_e.isna()) | (m.prev_rid == m.prev_rid_e)).all()


def test_ordinal(spark):
    df, pdf = series(spark)
    got = ordinal(df, ["k"], ["ts", "rid"], time_slice("ts", 3600)).toPandas().set_index("rid")["ordinal"]
    exp = pdf.assign(o=pdf.groupby("k").cumcount()).set_index("rid")["o"]
    assert (got.sort_index() == exp.sort_index()).all()


def test_exponential_smoothing_many_blocks(spark):
    df, pdf = series(spark, n=3000)
    got = exponential_smoothing(df, ["k"], ["ts", "rid"], "v", 0.2, time_slice("ts", 3600), block=256)
    got = got.toPandas().set_index("rid")["smoothed"]
    exp = pdf.groupby("k")["v"].transform(lambda s: s.ewm(alpha=0.2, adjust=False).mean())
    exp.index = pdf["rid"]
    diff = (got.sort_index() - exp.sort_index()).abs()
    assert diff.max() < 1e-9


def test_value_runs_across_slices(spark):
    df, pdf = series(spark)
    got = value_runs(df, ["k"], ["ts", "rid"], "ts", "v", time_slice("ts", 600)).toPandas()
    runs = []
    for k, g in pdf.groupby("k"):
        start = 0
        vals = g["v"].tolist()
        ts = g["ts"].tolist()
        for i in range(1, len(vals) + 1):
            if i == len(vals) or vals[i] != vals[start]:
                runs.append((k, ts[start], ts[i - 1], vals[start], i - start))
                start = i
    exp = sorted(runs)
    got_rows = sorted((r.k, r.start_ts.to_pydatetime(), r.end_ts.to_pydatetime(), r.value, r.length)
                      for r in got.itertuples())
    assert got_rows == [(k, a.to_pydatetime(), b.to_pydatetime(), v, n) for k, a, b, v, n in exp]
    assert max(r[4] for r in exp) >= 5


def test_trailing_mean_includes_equal_times(spark):
    df, pdf = series(spark, n=800)
    got = trailing_mean(df, ["k"], "ts", "v", 3600, slice_seconds=3600).toPandas().set_index("rid")
    for _, g in pdf.groupby("k"):
        for row in g.itertuples():
            w = g[(g.ts >= row.ts - pd.Timedelta(hours=1)) & (g.ts <= row.ts)]
            assert got.loc[row.rid, "n_window"] == len(w)
            assert math.isclose(got.loc[row.rid, "mean_window"], w.v.mean(), rel_tol=1e-9)
    assert len(got) == len(pdf)


def test_slices_do_not_change_results(spark):
    df, _ = series(spark, n=500)
    a = previous_in_order(df, ["k"], ["ts", "rid"], time_slice("ts", 60), ["rid"]).select("rid", "prev_rid")
    b = previous_in_order(df, ["k"], ["ts", "rid"], F.lit(0), ["rid"]).select("rid", "prev_rid")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
