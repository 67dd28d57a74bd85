"""Click-log operators: header removal, parsing, quarantine and time-of-day histograms.

Input rows are click-log lines: ``path``, ``line_no``, ``value``. Parsing splits
each line at its separators in generated JVM code; the histograms are counts, so
partial aggregation before the shuffle keeps a very active user or a hot bucket from
piling into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lumenflow.functions.clicks import click_date, is_header, parse_click_lines, time_of_day_bucket


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Remove every line exactly equal to the header, wherever it stands."""
    return lines.where(~is_header(F.col("value")))


def _classified(lines: DataFrame) -> DataFrame:
    """Non-header lines with their parsed fields and a ``valid`` flag."""
    return parse_click_lines(drop_header_lines(lines), ["path", "line_no", "value"])


def parse_click_log(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed rows of the valid lines: ``path, line_no, date, hour, minute, second, user_id``.

    With ``on_error="drop"`` malformed lines are left out (see :func:`click_log_quarantine`
    for them); with ``"fail"`` the first malformed line stops the job with its location.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    classified = _classified(lines)
    if on_error == "fail":
        classified = classified.withColumn("valid", F.when(F.col("valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed click line "), F.col("path"), F.lit(":"),
                                   F.col("line_no").cast("string")))))
    return (classified.where("valid")
            .select("path", "line_no", "date", "hour", "minute", "second", "user_id"))


def click_log_quarantine(lines: DataFrame) -> DataFrame:
    """The lines that are neither a header nor valid, unchanged: ``path, line_no, value``."""
    return _classified(lines).where(~F.col("valid")).select("path", "line_no", "value")


def click_time_buckets(lines: DataFrame) -> DataFrame:
    """``path, line_no, bucket`` for every valid line."""
    parsed = _classified(lines).where("valid")
    return parsed.select("path", "line_no",
                         time_of_day_bucket(F.col("hour"), F.col("negative_hour")).alias("bucket"))


def click_histogram(lines: DataFrame) -> DataFrame:
    """``bucket, clicks``: valid lines per six-hour part of the day, all dates and users pooled."""
    return click_time_buckets(lines).groupBy("bucket").agg(F.count(F.lit(1)).alias("clicks"))


def clicks_by_user_and_bucket(lines: DataFrame) -> DataFrame:
    """``user_id, bucket, clicks``; summed over users it equals :func:`click_histogram`."""
    parsed = _classified(lines).where("valid")
    keyed = parsed.select("user_id", time_of_day_bucket(F.col("hour"), F.col("negative_hour")).alias("bucket"))
    return keyed.groupBy("user_id", "bucket").agg(F.count(F.lit(1)).alias("clicks"))


def clicks_by_date_and_bucket(lines: DataFrame) -> DataFrame:
    """``date, bucket, clicks``; summed over dates, unreadable (null) ones too, it equals :func:`click_histogram`."""
    parsed = _classified(lines).where("valid")
    keyed = parsed.select(click_date(F.col("date")).alias("date"),
                          time_of_day_bucket(F.col("hour"), F.col("negative_hour")).alias("bucket"))
    return keyed.groupBy("date", "bucket").agg(F.count(F.lit(1)).alias("clicks"))


def clicks_by_time_of_day_events(events: DataFrame, click_type: str = "click") -> DataFrame:
    """``bucket, clicks`` from a typed event table, using the hour of ``ts``."""
    clicks = events.where((F.col("event_type") == click_type) & F.col("ts").isNotNull())
    return (clicks.select(time_of_day_bucket(F.hour("ts")).alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("clicks")))


def click_quarantine_summary(lines: DataFrame) -> DataFrame:
    """``path, problem, n_lines``: malformed lines per file and the first rule they break.

    Points at the log producers that write broken lines, and how they break them.
    """
    bad = _classified(lines).where(~F.col("valid"))
    return bad.groupBy("path", "problem").agg(F.count(F.lit(1)).alias("n_lines"))
