"""File streams take files of any age."""

from __future__ import annotations

import os
import tempfile
import time

from plantstream.plans.streams import landed_file_stream
from plantstream.streaming.sinks import read_appended, run_available


def test_an_old_file_that_arrives_late_is_ingested(spark):
    root = tempfile.mkdtemp()
    os.makedirs(f"{root}/landing")

    def land(name, days_old):
        with open(f"{root}/landing/{name}", "w") as f:
            f.write("sensor_id\n")
        at = time.time() - days_old * 86_400
        os.utime(f"{root}/landing/{name}", (at, at))

    def paths():
        run_available(landed_file_stream(spark, f"{root}/landing"), f"{root}/sink", f"{root}/checkpoint")
        return sorted(r.file_path for r in read_appended(spark, f"{root}/sink").collect())

    land("new.csv", 0)
    assert paths() == ["new.csv"]
    land("old.csv", 30)
    assert paths() == ["new.csv", "old.csv"]
