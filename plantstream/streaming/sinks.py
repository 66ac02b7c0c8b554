"""Running streaming queries into restartable sinks.

Three sink shapes cover the output modes:

* ``append``   - Spark's Parquet file sink; its commit log makes it exactly-once.
* ``update``   - each micro-batch's changed rows land in their own folder
                 ``batch_id=<n>`` (rewritten if the batch is replayed, so a
                 restart neither loses nor doubles rows).  The current table is
                 the newest row per key.
* ``complete`` - each micro-batch writes the full result to ``batch_id=<n>``;
                 the current table is the newest batch.  A run removes the older
                 results that it wrote, so storage follows the size of the result.

Queries run with an ``availableNow`` trigger: they take everything published so
far in source-bounded micro-batches, then stop.  Running again on the same
checkpoint resumes where the last run ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_available(stream: DataFrame, sink: str, checkpoint: str, mode: str = "append",
                  partition_by: Sequence[str] = (),
                  per_batch: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Process all data available now, then stop; resumable from ``checkpoint``."""
    query = write_stream(stream, sink, checkpoint, mode, {"availableNow": True}, partition_by,
                         per_batch=per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_appended(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)


def read_updates(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """Current table of an update-mode sink: the newest row per key."""
    log = spark.read.parquet(sink)
    cols = [c for c in log.columns if c != "batch_id"]
    latest = (log.groupBy(*keys)
              .agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_row")))
    return latest.select("_row.*")


def read_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """Current table of a complete-mode sink: the newest batch's rows."""
    log = spark.read.parquet(sink)
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


#: Results of a complete-mode query that stay for readers of an earlier one.
KEPT_RESULTS = 3


def _remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder from whichever file system it lies on."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def write_stream(stream: DataFrame, sink: str, checkpoint: str, mode: str = "append",
                 trigger: dict | None = None, partition_by: Sequence[str] = (), fmt: str = "parquet",
                 per_batch: Callable[[DataFrame], DataFrame] | None = None):
    """Start a stream into a file sink (or an update/complete sink, see module notes)
    under ``checkpoint``; returns the running query.

    ``trigger`` takes DataStreamWriter.trigger keywords, e.g.
    ``{"processingTime": "1 minute"}`` or ``{"availableNow": True}`` (the default).
    ``per_batch`` transforms each micro-batch before an update or complete sink takes it.
    A restart on the same checkpoint resumes where the query stopped.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if mode == "append":
        writer = writer.format(fmt).option("path", sink)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    else:
        written: list[str] = []

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            folder = f"{sink}/batch_id={batch_id}"
            w = (per_batch(batch) if per_batch else batch).write.mode("overwrite")
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.format(fmt).save(folder)
            if mode == "complete":
                written.append(folder)
                if len(written) > KEPT_RESULTS:
                    _remove_folder(batch.sparkSession, written.pop(0))

        writer = writer.foreachBatch(write_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
