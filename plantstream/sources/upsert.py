"""A Parquet table kept current by merging batches of keyed messages (an upsert).

Each merge writes a new version - the full snapshot plus the positions of the
messages it merged - into a fresh folder, and marks the version committed only
after both are written.  Readers see the newest committed version, so a merge
that stops halfway leaves the table as it was.  Because merged positions are
logged, merging a batch again finds no new message and changes nothing, and
per-key message counts stay exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class LatestTable:
    """Latest row per key; the greatest ``order`` wins, ``ids`` identify a message."""

    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[str],
                 ids: Sequence[str], count_col: str = "n_messages"):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.order, self.ids, self.count_col = list(order), list(ids), count_col

    def _commits(self) -> list:
        try:
            marks = self.spark.read.parquet(f"{self.path}/commits/*/_committed")
        except AnalysisException:
            return []
        return sorted((r.version, r.folder) for r in marks.collect())

    def version(self) -> int:
        commits = self._commits()
        return commits[-1][0] if commits else 0

    def current(self) -> DataFrame | None:
        commits = self._commits()
        if not commits:
            return None
        return self.spark.read.parquet(f"{commits[-1][1]}/snapshot")

    def _merged_ids(self, commits: list) -> DataFrame | None:
        if not commits:
            return None
        return self.spark.read.parquet(*[f"{folder}/ids" for _, folder in commits])

    def merge(self, batch: DataFrame) -> int:
        """Merge a batch of messages; returns the version now current."""
        commits = self._commits()
        v = commits[-1][0] if commits else 0
        seen = self._merged_ids(commits)
        new = batch if seen is None else batch.join(seen.select(*self.ids).distinct(), self.ids, "left_anti")
        if new.isEmpty():
            return v
        fields = [c for c in batch.columns if c != self.key]
        agg = new.groupBy(self.key).agg(
            F.max_by(F.struct(*fields), F.struct(*self.order)).alias("_w"),
            F.count(F.lit(1)).alias("_n"))
        cur = self.current()
        if cur is None:
            merged = agg.select(self.key, "_w.*", F.col("_n").alias(self.count_col))
        else:
            old = cur.select(self.key, F.struct(*fields).alias("_o"), F.col(self.count_col).alias("_c"))
            j = old.join(agg, self.key, "full_outer")
            newer = F.col("_o").isNull() | (F.col("_w").isNotNull() & (
                F.struct(*[F.col("_w")[c] for c in self.order]) > F.struct(*[F.col("_o")[c] for c in self.order])))
            merged = j.select(self.key, F.when(newer, F.col("_w")).otherwise(F.col("_o")).alias("_r"),
                              (F.coalesce("_c", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias(self.count_col)
                              ).select(self.key, "_r.*", self.count_col)
        folder = f"{self.path}/commits/{v + 1:09d}-{uuid.uuid4().hex[:12]}"
        merged.write.mode("errorifexists").parquet(f"{folder}/snapshot")
        new.select(*self.ids).write.mode("errorifexists").parquet(f"{folder}/ids")
        (self.spark.createDataFrame([(v + 1, folder)], "version int, folder string")
         .write.mode("errorifexists").parquet(f"{folder}/_committed"))
        return v + 1
