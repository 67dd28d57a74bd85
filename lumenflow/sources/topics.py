"""Message topics.

A topic is read with Spark's Kafka source when ``fmt="kafka"`` (the connector must be
on the classpath); otherwise a folder of Parquet files with a binary ``value`` column
stands in for it, with the same columns the Kafka source yields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

# Columns of a topic record, as Spark's Kafka source yields them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def read_topic_stream(spark: SparkSession, topic: str, fmt: str = "parquet", starting_offsets: str = "earliest",
                      max_files_per_trigger: int | None = None, schema: T.StructType | None = None,
                      **options) -> DataFrame:
    """Messages of ``topic`` as a stream, from ``starting_offsets`` when the topic is Kafka.

    For ``fmt="parquet"``, ``topic`` is the folder that holds the topic's files.
    """
    if fmt == "kafka":
        return (spark.readStream.format("kafka").option("subscribe", topic)
                .option("startingOffsets", starting_offsets).options(**options).load())
    reader = spark.readStream.schema(schema or TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.options(**options).parquet(topic)


def write_topic(df: DataFrame, topic: str, fmt: str = "parquet", mode: str = "append", **options) -> None:
    """Publish each row's ``value`` (and ``key`` when present) as one message, in one distributed write.

    Extra columns travel with the message in the Parquet form; Kafka takes key and value only.
    """
    if fmt == "kafka":
        cols = [c for c in ("key", "value") if c in df.columns]
        df.select(*cols).write.format("kafka").option("topic", topic).options(**options).save()
        return
    out = df if "key" in df.columns else df.withColumn("key", F.lit(None).cast("binary"))
    out.write.mode(mode).options(**options).parquet(topic)
