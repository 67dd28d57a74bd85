"""Measurement messages: parsing with reasons, and replaying export files as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lumenflow.functions.messages import encode_utf8, parse_measurements
from lumenflow.operators.measurements import FEATURES, drop_incomplete


def parse_with_reasons(messages: DataFrame) -> DataFrame:
    """``partition, offset, reason`` (null when good), four float features and ``class``."""
    return parse_measurements(messages, ["partition", "offset"])


def parse_measurement_messages(messages: DataFrame) -> DataFrame:
    """Typed rows of the good messages: ``partition, offset``, four floats and ``class``."""
    return (parse_with_reasons(messages).where(F.col("reason").isNull())
            .select("partition", "offset", *FEATURES, "class"))


def message_rejects(messages: DataFrame) -> DataFrame:
    """``partition, offset, reason`` of each message that fails a check."""
    return parse_with_reasons(messages).where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def replay_segments(files: DataFrame, skip: int = 1) -> DataFrame:
    """One message per LF-separated segment after the first ``skip`` of each file.

    ``path, seq, value``: seq is the segment's 0-based position; value is its UTF-8
    bytes, CR and empty segments kept (including the one after a final LF). An empty
    file gives no message.
    """
    segments = files.select("path", F.posexplode(F.split(F.col("content"), "\n", -1)).alias("seq", "segment"))
    return (segments.where(F.col("seq") >= skip)
            .select("path", F.col("seq").cast("bigint").alias("seq"), encode_utf8(F.col("segment")).alias("value")))


def message_reject_summary(messages: DataFrame) -> DataFrame:
    """``partition, reason, n_messages``: rejected messages per topic partition and reason."""
    return message_rejects(messages).groupBy("partition", "reason").agg(F.count(F.lit(1)).alias("n_messages"))


def export_file_stats(files: DataFrame, training: DataFrame) -> DataFrame:
    """``path, n_messages, n_accepted`` and a count per reason for every export file, replayed without its first line.

    A class that no complete training row has is ``unseen_class``. Messages are counted by file, reason and class
    before classes are looked up, so a class that most messages have is no hot key.
    """
    parsed = parse_measurements(replay_segments(files), ["path"], metrics="export_messages")
    counted = parsed.groupBy("path", "reason", "class").agg(F.count(F.lit(1)).alias("n"))
    classes = drop_incomplete(training).select("class").distinct().withColumn("seen", F.lit(True))
    reason = F.coalesce("reason", F.when(F.col("seen").isNull(), F.lit("unseen_class")), F.lit("n_accepted"))
    judged = counted.join(classes, "class", "left").select("path", reason.alias("reason"), "n")
    names = ("n_accepted", "missing_fields", "not_a_number", "not_finite", "unseen_class")
    stats = judged.groupBy("path").agg(F.sum("n").alias("n_messages"), *(F.sum(F.when(F.col("reason") == c, F.col("n"))).alias(c) for c in names))
    return files.select("path").join(stats, "path", "left").na.fill(0)
