"""Replaying export files to a topic as a checkpointed stream.

New export files are split into one message per line after the first and appended to
the topic through Spark's file sink, whose commit log makes each file's messages appear
exactly once even when a batch is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from lumenflow.operators.messages import replay_segments

REPLAYED = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("value", T.BinaryType()), T.StructField("key", T.BinaryType())])


def start_replay(files: DataFrame, topic_dir: str, checkpoint: str, skip: int = 1,
                 available_now: bool = True) -> StreamingQuery:
    """Publish every line after the first ``skip`` of each arriving file as a keyless message."""
    messages = replay_segments(files, skip).withColumn("key", F.lit(None).cast("binary"))
    writer = (messages.writeStream.format("parquet").outputMode("append")
              .option("path", topic_dir).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
