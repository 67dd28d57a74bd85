"""Reconciling uploaded files: what storage events announced, what notices named and what is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lumenflow.functions.messages import decode_utf8

# The event type of a complete upload.
FINALIZE = "OBJECT_FINALIZE"


def upload_audit(events: DataFrame, notices: DataFrame, lines: DataFrame) -> DataFrame:
    """``name, n_uploads, last_event, reported_bytes, n_notices, stored_bytes`` for every name that any of the three has.

    Redelivered events and notices count once. The last event has the highest generation, then the latest time, then the
    greatest id. Each source is reduced to one row per name before the three meet, so nothing is joined.
    """
    once = events.groupBy("name", "event_id").agg(
        F.max((F.col("event_type") == FINALIZE).cast("long")).alias("uploads"),
        F.max(F.struct("generation", "event_time", "event_id", "event_type", "size")).alias("last"))
    uploads = once.groupBy("name").agg(F.sum("uploads").alias("uploads"), F.max("last").alias("last"))
    named = notices.select(decode_utf8(F.col("data")).alias("name"), "message_id").where(F.col("name").isNotNull()).distinct()
    told = named.groupBy("name").agg(F.count(F.lit(1)).alias("notices"))
    stored = lines.groupBy(F.col("path").alias("name")).agg(F.sum((F.octet_length("value") + F.octet_length("eol")).cast("long")).alias("bytes"))
    all_sides = uploads.unionByName(told, allowMissingColumns=True).unionByName(stored, allowMissingColumns=True)
    merged = all_sides.groupBy("name").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("uploads", "notices", "bytes")), F.max("last").alias("last"))
    return merged.select("name", F.col("uploads").alias("n_uploads"), F.col("last.event_type").alias("last_event"),
                         F.col("last.size").alias("reported_bytes"), F.col("notices").alias("n_notices"), F.col("bytes").alias("stored_bytes"))
