"""Idempotent sinks and helpers for running streams to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from lumenflow.sources.tables import complete_folders

BATCH_COLUMN = "batch_id"


class BatchFolderSink:
    """``foreachBatch`` writer: batch N goes to ``<path>/batch_id=N``, replacing any earlier attempt.

    Spark re-runs a batch that failed before its commit with the same ID and data,
    so overwriting that batch's folder makes the write exactly-once.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by a :class:`BatchFolderSink`, with their ``batch_id``; empty if none yet."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:  # a sink that has not written a batch yet has no folder
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], full)
        raise


def latest_by_key(rows: DataFrame, keys: list[str], order: str = BATCH_COLUMN, keep_batch: bool = False) -> DataFrame:
    """Of the rows with the same key the one with the greatest ``order``, an SQL expression; by default that of the latest batch."""
    values = [c for c in rows.columns if c not in keys and (keep_batch or c != BATCH_COLUMN)]
    if not values:
        return rows.select(*keys).distinct()
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.expr(order)).alias("r"))
    return latest.where(F.col("r").isNotNull()).select(*keys, "r.*")


class KeyedTable(BatchFolderSink):
    """``foreachBatch`` writer of a table in which a row replaces the earlier row with its key.

    Which of two rows is the earlier one, ``order`` tells, so rows may also arrive in another order. Before every
    ``compact_every``-th batch all rows so far are reduced to a snapshot with one row per key. Readers take
    the newest complete snapshot and the complete batches after it, so reading costs the number of keys, not of past
    batches. A snapshot only repeats what batches hold: after a crash while it is written it is not complete, and
    is written again. Batches that snapshots cover stay in their folders and may be removed at any time.
    """

    def __init__(self, path: str, keys: list[str], order: str = BATCH_COLUMN, compact_every: int = 10):
        super().__init__(path)
        self.keys, self.order, self.compact_every = keys, order, compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, batch.schema, batch_id - 1)
        super().__call__(batch if self.order == BATCH_COLUMN else latest_by_key(batch, self.keys, self.order), batch_id)

    def compact(self, spark: SparkSession, schema: T.StructType, upto: int) -> None:
        """Write the snapshot of all batches up to ``upto``, unless it is complete already."""
        if upto in complete_folders(spark, _snapshots(self.path), "upto="):
            return
        rows = latest_by_key(_stored(spark, self.path, schema), self.keys, self.order, keep_batch=True)
        rows.write.mode("overwrite").parquet(f"{_snapshots(self.path)}/upto={upto}")


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}-snapshots"


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot and the batches after it, with their ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    snapshots = complete_folders(spark, _snapshots(path), "upto=")
    upto = max(snapshots, default=-1)
    rows = spark.read.schema(full).parquet(snapshots[upto]) if snapshots else spark.createDataFrame([], full)
    if batches := complete_folders(spark, path.rstrip("/"), f"{BATCH_COLUMN}=", above=upto):
        rows = rows.unionByName(spark.read.schema(full).option("basePath", path).parquet(*batches.values()))
    return rows


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], order: str = BATCH_COLUMN) -> DataFrame:
    """The current rows of a :class:`KeyedTable`, one per key; none if nothing was written yet."""
    return latest_by_key(_stored(spark, path, schema), keys, order)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


def run_together(*queries: StreamingQuery, poll_seconds: float = 0.2) -> None:
    """Wait for all queries; when one fails, stop the others and raise its error.

    Only the given queries are asked, so others in the session, ended or failed, make no difference.
    """
    pending = list(queries)
    try:
        while pending:
            for query in list(pending):
                if query.awaitTermination(poll_seconds):
                    if (error := query.exception()) is not None:
                        raise error
                    pending.remove(query)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def start_stream(df: DataFrame, checkpoint: str, mode: str = "append", sink: str = "parquet",
                 path: str | None = None, name: str | None = None, available_now: bool = False,
                 **options) -> StreamingQuery:
    """Start ``df`` as a streaming query to ``sink`` in output ``mode`` with a durable checkpoint.

    ``append`` suits row outputs and ``complete``/``update`` aggregates; file sinks take
    ``path``. Every query gets a checkpoint so a restart resumes where it stopped.
    """
    writer = df.writeStream.outputMode(mode).format(sink).option("checkpointLocation", checkpoint).options(**options)
    if path is not None:
        writer = writer.option("path", path)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
