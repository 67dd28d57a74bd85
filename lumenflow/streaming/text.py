"""Text lines as a stream: line counts per file, running mean words per line, word counts.

Each job is a streaming aggregation whose state holds only summable totals (one row
per file or word, or one global row). Update mode sends each batch's changed totals
to a :class:`KeyedTable`, whose newest row per key is the current value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from lumenflow.functions.text import lf_count, word_count as words_in, words
from lumenflow.operators.text import file_line_stats, safe_mean
from lumenflow.streaming.sinks import KeyedTable, read_latest

PATH_COUNTS = T.StructType([T.StructField("path", T.StringType()), T.StructField("n_lines", T.LongType())])
WORD_TOTALS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_lines", T.LongType())])
SEGMENTS = T.StructType([T.StructField("path", T.StringType()), T.StructField("n_segments", T.LongType())])
FILE_STATS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("n_lines", T.LongType()),
    T.StructField("n_segments", T.LongType()), T.StructField("n_words", T.LongType()),
    T.StructField("n_blank", T.LongType())])
WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def _start(agg: DataFrame, keys: list[str], out_dir: str, checkpoint: str, name: str | None, available_now: bool) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").foreachBatch(KeyedTable(out_dir, keys))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_line_counts(lines: DataFrame, out_dir: str, checkpoint: str, name: str | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep ``path, n_lines`` up to date as lines arrive."""
    agg = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
    return _start(agg, ["path"], out_dir, checkpoint, name, available_now)


def read_line_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, PATH_COUNTS, ["path"])


def start_word_totals(lines: DataFrame, out_dir: str, checkpoint: str, name: str | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the global ``n_words, n_lines`` up to date; the state is these two numbers."""
    agg = lines.select(words_in("value").alias("w")).agg(
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("n_words"), F.count(F.lit(1)).alias("n_lines"))
    return _start(agg, [], out_dir, checkpoint, name, available_now)


def read_mean_words(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row ``n_words, n_lines, avg_words`` (zeros and NaN before any line arrived)."""
    latest = read_latest(spark, out_dir, WORD_TOTALS, [])
    zero = spark.createDataFrame([(0, 0)], WORD_TOTALS)
    totals = latest.unionByName(zero).agg(F.max("n_words").alias("n_words"), F.max("n_lines").alias("n_lines"))
    return totals.withColumn("avg_words", safe_mean(F.col("n_words"), F.col("n_lines")))


def start_word_counts(lines: DataFrame, out_dir: str, checkpoint: str, name: str | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep ``word, n`` up to date; state holds one count per distinct word."""
    agg = lines.select(F.explode(words("value")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start(agg, ["word"], out_dir, checkpoint, name, available_now)


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, WORD_COUNTS, ["word"])


def start_file_line_stats(lines: DataFrame, out_dir: str, checkpoint: str, name: str | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keep per-file line, segment, word and blank-line totals up to date; all are sums."""
    return _start(file_line_stats(lines), ["path"], out_dir, checkpoint, name, available_now)


def read_file_line_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, FILE_STATS, ["path"])


def start_segment_index(lines: DataFrame, out_dir: str, checkpoint: str, name: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep ``path, n_segments`` (one more than the file's LF count) up to date; the state is one sum per file."""
    lf = lf_count("value") + F.when(F.col("eol").contains("\n"), 1).otherwise(0)
    agg = lines.select("path", lf.alias("lf")).groupBy("path").agg((F.sum("lf") + 1).cast("bigint").alias("n_segments"))
    return _start(agg, ["path"], out_dir, checkpoint, name, available_now)


def read_segment_index(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, SEGMENTS, ["path"])
