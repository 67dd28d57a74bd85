"""File events: line counts on upload, publishing arrivals, and answering file notices.

Events and notices arrive as streams. The per-file facts they need (line counts,
newline segments) come from an index with one row per file, kept up to date by a
stream over the text lines; each batch of events looks up only the files it names,
so the lines are read once, as they arrive, not once per batch of events. Results
are written per batch with overwrite of that batch's folder; the checkpoint commit
after the write is the acknowledgement, so a failed batch is redone and never
reported twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from lumenflow.functions.messages import decode_utf8, encode_utf8
from lumenflow.operators.uploads import FINALIZE
from lumenflow.streaming.sinks import BatchFolderSink, KeyedTable, read_batches, read_latest

# Batches naming more files than this join the per-file index by shuffle instead of broadcast.
MAX_BROADCAST_NAMES = 200_000

# Event type of a removed file, and which row of several for one key stays: the one with the greatest of these.
DELETE = "OBJECT_DELETE"
EVENT_ORDER = "struct(generation, event_time, event_id)"

FIRST_DELIVERY = "-delivery_attempt"
EARLIEST_UPLOAD = "-unix_micros(event_time)"

CATALOG = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("generation", T.LongType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("event_id", T.StringType()), T.StructField("event_type", T.StringType()), T.StructField("size", T.LongType())])
WAITING = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("publish_time", T.TimestampType()), T.StructField("data", T.BinaryType())])
FIRST_UPLOADS = T.StructType([T.StructField("name", T.StringType()), T.StructField("event_time", T.TimestampType())])
EMPTY_FILES = T.StructType([T.StructField("name", T.StringType())])
UPLOADED = T.StructType([T.StructField("path", T.StringType())])
NOTICE_REPORTS = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("filename", T.StringType()), T.StructField("n_lines", T.LongType()),
    T.StructField("report", T.StringType())])


def _names_side(names: DataFrame, max_rows: int = MAX_BROADCAST_NAMES) -> DataFrame:
    """Broadcast a batch's name list when its size is within the bound."""
    n = names.limit(max_rows + 1).count()
    return F.broadcast(names) if n <= max_rows else names


def lookup(index: DataFrame, names: DataFrame) -> DataFrame:
    """The index rows (keyed by ``path``) of the distinct names, joined by a broadcast of the names."""
    return index.join(_names_side(names.select("path").distinct()), "path", "left_semi")


class UploadNames:
    """``foreachBatch`` step: keep the names of the finalized uploads in the batch."""

    def __init__(self, out_dir: str):
        self.sink = KeyedTable(out_dir, ["path"])

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        self.sink(events.where(F.col("event_type") == FINALIZE).select(F.col("name").alias("path")).distinct(), batch_id)


def start_upload_names(events: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Record every finalized upload's name."""
    writer = events.writeStream.foreachBatch(UploadNames(out_dir)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_upload_counts(spark: SparkSession, out_dir: str, line_index: DataFrame) -> DataFrame:
    """``path, n_lines`` of every recorded upload.

    Counts are looked up in the ``path, n_lines`` index when they are read, so lines that
    arrive after their file's event count too. A file without lines has 0.
    """
    names = read_latest(spark, out_dir, UPLOADED, ["path"])
    return names.join(line_index, "path", "left").select("path", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))


def file_arrival_messages(events: DataFrame, dedupe_delay: str | None = None) -> DataFrame:
    """One ``event_id, value`` message per distinct finalize event; value is the name in UTF-8.

    Without ``dedupe_delay`` the stream remembers every event ID it has published, so a
    redelivery at any later time is dropped. With it, IDs are forgotten once the
    event-time watermark passes them, bounding state at the cost of that guarantee.
    """
    finals = events.where(F.col("event_type") == FINALIZE)
    if dedupe_delay:
        finals = finals.withWatermark("event_time", dedupe_delay).dropDuplicatesWithinWatermark(["event_id"])
    else:
        finals = finals.dropDuplicates(["event_id"])
    return finals.select("event_id", encode_utf8(F.col("name")).alias("value"))


def start_publish_file_arrivals(events: DataFrame, topic_dir: str, checkpoint: str, dedupe_delay: str | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Publish arrivals to a topic folder (keyless messages) through the exactly-once file sink."""
    msgs = file_arrival_messages(events, dedupe_delay).withColumn("key", F.lit(None).cast("binary"))
    writer = (msgs.writeStream.format("parquet").outputMode("append")
              .option("path", topic_dir).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def refused_name(filename) -> F.Column:
    """Names the reader will not open: null, empty, absolute, or with a '..' segment."""
    return (filename.isNull() | (filename == "") | filename.startswith("/")
            | F.array_contains(F.split(filename, "/", -1), ".."))


class NoticeReporter:
    """``foreachBatch`` step: report the newline-segment count of every file a notice names.

    ``segment_index()`` returns the current ``path, n_segments`` index.
    """

    def __init__(self, segment_index, uploads: DataFrame, out_dir: str):
        self.segment_index = segment_index
        self.uploads = uploads
        self.sink = BatchFolderSink(out_dir)

    def __call__(self, notices: DataFrame, batch_id: int) -> None:
        named = notices.select("message_id", "delivery_attempt", decode_utf8(F.col("data")).alias("filename"))
        named = named.persist()
        try:
            self.sink(report_notices(named, self.segment_index(), self.uploads), batch_id)
        finally:
            named.unpersist()


def report_notices(named: DataFrame, segment_index: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per notice: ``message_id, delivery_attempt, filename, n_lines, report``.

    ``segment_index`` holds ``path, n_segments`` for every file with lines. A name
    without lines is an empty file (one segment) when a finalize event with size 0
    exists for it, and missing (null) otherwise.
    """
    wanted = named.where(~refused_name(F.col("filename"))).select(F.col("filename").alias("path")).distinct()
    segments = lookup(segment_index.select("path", "n_segments"), wanted)
    empty = (uploads.where((F.col("event_type") == FINALIZE) & (F.col("size") == 0))
             .select(F.col("name").alias("path")).join(_names_side(wanted), "path", "left_semi")
             .distinct().withColumn("empty", F.lit(True)))
    joined = (named.join(segments, named["filename"] == segments["path"], "left").drop("path")
              .join(empty, named["filename"] == empty["path"], "left").drop("path"))
    n_lines = (F.when(refused_name(F.col("filename")), F.lit(None))
               .when(F.col("n_segments").isNotNull(), F.col("n_segments"))
               .when(F.col("empty"), F.lit(1))).cast("bigint")
    return joined.select(
        "message_id", "delivery_attempt", "filename", n_lines.alias("n_lines"),
        F.when(n_lines.isNotNull(), F.concat(F.lit("Number of lines in the file, "), F.col("filename"),
                                             F.lit(": "), n_lines.cast("string"))).alias("report"))


def start_count_notified_files(notices: DataFrame, segment_index, uploads: DataFrame, out_dir: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (notices.writeStream.foreachBatch(NoticeReporter(segment_index, uploads, out_dir))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_notice_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, NOTICE_REPORTS).drop("batch_id")


def start_file_catalog(events: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest event of every file, deletions too, as an older event may still arrive after them."""
    writer = (events.select(*CATALOG.names).writeStream.foreachBatch(KeyedTable(out_dir, ["name"], EVENT_ORDER))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_file_catalog(spark: SparkSession, out_dir: str, line_index: DataFrame) -> DataFrame:
    """``name, generation, size, updated_at, n_lines`` of the files that exist; lines are looked up in a ``path, n_lines`` index."""
    files = read_latest(spark, out_dir, CATALOG, ["name"], EVENT_ORDER).where(F.col("event_type") != DELETE)
    return (files.join(line_index.withColumnRenamed("path", "name"), "name", "left")
            .select("name", "generation", "size", F.col("event_time").alias("updated_at"), F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines")))


class FirstUploads:
    """``foreachBatch`` step: keep when each file was first uploaded, and which files had an empty upload."""

    def __init__(self, out_dir: str):
        self.first = KeyedTable(f"{out_dir}/first", ["name"], EARLIEST_UPLOAD)
        self.empty = KeyedTable(f"{out_dir}/empty", ["name"])

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        uploads = events.where(F.col("event_type") == FINALIZE)
        self.first(uploads.select(*FIRST_UPLOADS.names), batch_id)
        self.empty(uploads.where("size = 0").select("name").distinct(), batch_id)


def start_waiting_notices(notices: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the first delivery of every notice."""
    writer = (notices.select(*WAITING.names).writeStream.foreachBatch(KeyedTable(out_dir, ["message_id"], FIRST_DELIVERY))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_first_uploads(events: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = events.writeStream.foreachBatch(FirstUploads(out_dir)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_matched_notices(spark: SparkSession, notices_dir: str, uploads_dir: str, segment_index: DataFrame, wait_hours: int = 168) -> DataFrame:
    """``message_id, name, reported_at, n_lines``: each notice once, answered when its file was there or given up.

    Both streams only keep facts that later arrivals can't contradict but by an earlier upload, so notices and
    uploads may arrive in any order, and again. A notice waits ``wait_hours`` from its publication for the first
    upload of its file; without one its ``n_lines`` is null. So is that of a name the reader refuses.
    """
    notices = read_latest(spark, notices_dir, WAITING, ["message_id"], FIRST_DELIVERY)
    files = (read_latest(spark, f"{uploads_dir}/first", FIRST_UPLOADS, ["name"], EARLIEST_UPLOAD)
             .join(read_latest(spark, f"{uploads_dir}/empty", EMPTY_FILES, ["name"]).withColumn("empty", F.lit(1)), "name", "left")
             .join(segment_index.withColumnRenamed("path", "name"), "name", "left")
             .select("name", "event_time", F.coalesce("n_segments", "empty").cast("long").alias("n_lines")).where(~refused_name(F.col("name"))))
    given_up = F.col("publish_time") + F.make_dt_interval(hours=F.lit(wait_hours))
    in_time = F.col("event_time") <= given_up
    named = notices.select("message_id", "publish_time", decode_utf8(F.col("data")).alias("name"))
    return named.join(files, "name", "left").select(
        "message_id", "name", F.when(in_time, F.greatest("publish_time", "event_time")).otherwise(given_up).alias("reported_at"),
        F.when(in_time, F.col("n_lines")).alias("n_lines"))
