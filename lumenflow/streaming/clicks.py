"""Click-log lines as a stream: the time-of-day histogram and the quarantine of bad lines.

Two queries read the stream: a streaming aggregation keeps one count per bucket,
and an append-only file sink collects malformed lines with their path and line
number. Each has its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from lumenflow.operators.clicks import click_log_quarantine, click_time_buckets
from lumenflow.streaming.sinks import KeyedTable, read_latest

HISTOGRAM = T.StructType([T.StructField("bucket", T.StringType()), T.StructField("clicks", T.LongType())])
QUARANTINE = T.StructType([T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("value", T.StringType())])


def start_click_histogram(lines: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    agg = click_time_buckets(lines).groupBy("bucket").agg(F.count(F.lit(1)).alias("clicks"))
    writer = (agg.writeStream.outputMode("update").foreachBatch(KeyedTable(out_dir, ["bucket"]))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_quarantine(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (click_log_quarantine(lines).writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_click_histogram(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, HISTOGRAM, ["bucket"])
