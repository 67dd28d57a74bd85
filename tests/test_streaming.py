"""Streams equal their batch results under any micro-batch split, and restarts resume exactly."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from lumenflow.operators import clicks as click_ops
from lumenflow.operators import text as text_ops
from lumenflow.plans import streams
from lumenflow.sources.tables import read_table
from lumenflow.streaming import scoring


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _append(df, data_dir, name):
    df.coalesce(1).write.mode("append").parquet(os.path.join(data_dir, f"{name}.parquet"))


def _staged(spark, source_dir, data_dir, name, key, parts=3):
    """Split a table into ``parts`` groups by a hash of ``key``."""
    table = read_table(spark, source_dir, name)
    groups = [table.where(F.pmod(F.hash(key), F.lit(parts)) == i) for i in range(parts)]
    return table, groups


def test_line_counts_and_words_resume(spark, scratch, sf001):
    data = os.path.join(scratch, "data")
    run_counts, run_words, run_mean = (os.path.join(scratch, n) for n in ("counts", "words", "mean"))
    table, groups = _staged(spark, sf001, data, "text_lines", "path")
    for g in groups[:2]:
        _append(g, data, "text_lines")
    seen = groups[0].unionByName(groups[1])
    first = streams.count_lines_on_arrival(spark, data, run_counts, max_files_per_trigger=1)
    assert _rows(first) == _rows(seen.groupBy("path").count())
    streams.word_count_stream(spark, data, run_words, max_files_per_trigger=1)
    streams.mean_words_per_line_stream(spark, data, run_mean, max_files_per_trigger=1)
    _append(groups[2], data, "text_lines")
    again = streams.count_lines_on_arrival(spark, data, run_counts, max_files_per_trigger=1)
    assert _rows(again) == _rows(table.groupBy("path").count())
    words = streams.word_count_stream(spark, data, run_words, max_files_per_trigger=1)
    assert _rows(words) == _rows(text_ops.word_count(table))
    mean = streams.mean_words_per_line_stream(spark, data, run_mean, max_files_per_trigger=1).first()
    totals = text_ops.word_totals(table).first()
    assert (mean["n_words"], mean["n_lines"]) == (totals["n_words"], totals["n_lines"])
    assert mean["avg_words"] == text_ops.mean_words_per_line(table).first()["avg_words"]


def test_click_histogram_stream_resumes(spark, scratch, sf001):
    data, run = os.path.join(scratch, "data"), os.path.join(scratch, "run")
    table, groups = _staged(spark, sf001, data, "click_lines", "line_no")
    _append(groups[0], data, "click_lines")
    streams.click_histogram_stream(spark, data, run)
    for g in groups[1:]:
        _append(g, data, "click_lines")
    result = streams.click_histogram_stream(spark, data, run, max_files_per_trigger=1)
    assert _rows(result) == _rows(click_ops.click_histogram(table))
    quarantine = spark.read.parquet(os.path.join(run, "quarantine"))
    assert _rows(quarantine) == _rows(click_ops.click_log_quarantine(table))


def test_upload_counts_and_arrivals_resume(spark, scratch, sf01):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    read_table(spark, sf01, "text_lines").write.parquet(os.path.join(data, "text_lines.parquet"))
    events = read_table(spark, sf01, "upload_events")
    first_ids = [r["event_id"] for r in events.select("event_id").distinct().orderBy("event_id").limit(10).collect()]
    early = events.where(F.col("event_id").isin(first_ids))
    _append(early, data, "upload_events")
    run_counts, run_pub = os.path.join(scratch, "counts"), os.path.join(scratch, "pub")
    streams.count_lines_on_upload(spark, data, run_counts)
    streams.publish_file_arrivals(spark, data, run_pub)
    # The rest of the events, plus a redelivery of an early event.
    _append(events.where(~F.col("event_id").isin(first_ids)).unionByName(early.limit(1)), data, "upload_events")
    counts = streams.count_lines_on_upload(spark, data, run_counts)
    lines = read_table(spark, sf01, "text_lines").groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    finals = events.where("event_type = 'OBJECT_FINALIZE'").select(F.col("name").alias("path")).distinct()
    want = finals.join(lines, "path", "left").select("path", F.coalesce("n", F.lit(0)).alias("n"))
    assert _rows(counts) == _rows(want)
    published = streams.publish_file_arrivals(spark, data, run_pub)
    assert published.count() == published.select("event_id").distinct().count()
    assert published.count() == events.where("event_type = 'OBJECT_FINALIZE'").select("event_id").distinct().count()
    batches = {r["batch_id"] for r in spark.read.parquet(os.path.join(run_counts, "uploads")).collect()}
    assert len(batches) == 2


def test_running_accuracy_per_batch(spark, scratch):
    data = os.path.join(scratch, "scored")
    schema = "partition int, offset bigint, reason string, class string, label double, prediction double, correct int"
    for batch in ([1, 1], [0], [1]):
        rows = [(0, i, None, "c", 0.0, 0.0 if c else 1.0, c) for i, c in enumerate(batch)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(data)
    stream = spark.readStream.schema(spark.read.parquet(data).schema).option("maxFilesPerTrigger", 1).parquet(data)
    out = os.path.join(scratch, "acc")
    scoring.start_running_accuracy(stream, out, os.path.join(scratch, "ck")).awaitTermination()
    history = [r["accuracy"] for r in scoring.read_running_accuracy(spark, out, history=True).orderBy("batch_id").collect()]
    assert history == ["100.00", "66.67", "75.00"]
    assert scoring.read_running_accuracy(spark, out).first()["accuracy"] == "75.00"
    assert scoring.read_running_accuracy(spark, os.path.join(scratch, "none")).first()["accuracy"] is None


def test_predictions_resume_without_loss_or_repeats(spark, scratch, sf001):
    data, run = os.path.join(scratch, "data"), os.path.join(scratch, "run")
    os.makedirs(data)
    read_table(spark, sf001, "measurements").write.parquet(os.path.join(data, "measurements.parquet"))
    topic = read_table(spark, sf001, "topic_records")
    _append(topic.where("offset % 2 = 0"), data, "topic_records")
    streams.stream_predictions(spark, data, run)
    _append(topic.where("offset % 2 = 1"), data, "topic_records")
    # A measurement of a new class, made up for the test: the run's model must not learn it halfway.
    _append(read_table(spark, sf001, "measurements").limit(1).withColumn("class", F.lit("new")), data, "measurements")
    before = [stage.uid for stage in streams.run_model(spark, data, run).stages]
    rows = streams.stream_predictions(spark, data, run)
    assert [stage.uid for stage in streams.run_model(spark, data, run).stages] == before
    rejects = scoring.read_rejects(spark, os.path.join(run, "scored"))
    keys = rows.select("partition", "offset").unionByName(rejects.select("partition", "offset"))
    assert keys.count() == topic.count() == keys.distinct().count()
    assert rows.where("correct <> CAST(prediction = label AS INT)").count() == 0
    summary = streams.monitor_predictions(spark, sf001).first()
    assert summary["n_scored"] + summary["n_rejected"] == topic.count()
    assert summary["n_scored"] == rows.count()


def test_replay_and_score_counts_every_line(spark, scratch, sf001):
    from lumenflow.operators.messages import replay_segments

    data, run = os.path.join(scratch, "data"), os.path.join(scratch, "run")
    os.makedirs(data)
    read_table(spark, sf001, "measurements").write.parquet(os.path.join(data, "measurements.parquet"))
    exports = read_table(spark, sf001, "export_files")
    paths = [r["path"] for r in exports.select("path").orderBy("path").collect()]
    _append(exports.where(F.col("path") == paths[0]), data, "export_files")
    first = streams.replay_and_score(spark, data, run).first()
    _append(exports.where(F.col("path") != paths[0]), data, "export_files")
    final = streams.replay_and_score(spark, data, run).first()
    expected = replay_segments(exports).count()
    assert final["n_messages"] == expected >= first["n_messages"]
    assert final["n_scored"] + final["n_rejected"] == expected


def test_file_line_stats_stream_resumes(spark, scratch, sf001):
    data, run = os.path.join(scratch, "data"), os.path.join(scratch, "run")
    table, groups = _staged(spark, sf001, data, "text_lines", "line_no")
    _append(groups[0], data, "text_lines")
    streams.file_line_stats_stream(spark, data, run)
    for g in groups[1:]:
        _append(g, data, "text_lines")
    result = streams.file_line_stats_stream(spark, data, run, max_files_per_trigger=1)
    assert _rows(result) == _rows(text_ops.file_line_stats(table))


def test_generic_stream_writer_resumes(spark, scratch):
    from lumenflow.streaming.sinks import start_stream

    source, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    spark.range(0, 5).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema("id long").parquet(source)
    start_stream(stream, ck, path=out, available_now=True).awaitTermination()
    spark.range(5, 9).coalesce(1).write.mode("append").parquet(source)
    start_stream(spark.readStream.schema("id long").parquet(source), ck, path=out,
                 available_now=True).awaitTermination()
    assert sorted(r["id"] for r in spark.read.parquet(out).collect()) == list(range(9))


def test_arrivals_with_bounded_dedupe_state(spark, scratch):
    from lumenflow.streaming import uploads

    schema = ("event_id string, event_type string, bucket string, name string, size bigint, generation bigint, "
              "event_time timestamp")
    # Made-up storage events: one finalize delivered twice, one delete, one upload of a name with a space.
    rows = [("e1", "OBJECT_FINALIZE", "b", "in/a.txt", 3, 1, "2026-03-01 10:00:00"),
            ("e1", "OBJECT_FINALIZE", "b", "in/a.txt", 3, 1, "2026-03-01 10:00:00"),
            ("e2", "OBJECT_DELETE", "b", "in/a.txt", 0, 1, "2026-03-01 11:00:00"),
            ("e3", "OBJECT_FINALIZE", "b", "in/b c.txt", 0, 2, "2026-03-01 12:00:00")]
    source = os.path.join(scratch, "events")
    (spark.createDataFrame(rows, "event_id string, event_type string, bucket string, name string, size bigint, "
                                 "generation bigint, event_time string")
     .withColumn("event_time", F.col("event_time").cast("timestamp")).coalesce(1).write.parquet(source))
    stream = spark.readStream.schema(schema).parquet(source)
    topic = os.path.join(scratch, "topic")
    uploads.start_publish_file_arrivals(stream, topic, os.path.join(scratch, "ck"),
                                        dedupe_delay="1 day").awaitTermination()
    got = sorted((r["event_id"], bytes(r["value"])) for r in spark.read.parquet(topic).collect())
    assert got == [("e1", b"in/a.txt"), ("e3", b"in/b c.txt")]


def test_upload_event_before_its_lines(spark, scratch):
    data, run = os.path.join(scratch, "data"), os.path.join(scratch, "run")
    os.makedirs(data)
    line = "path string, line_no long, value string, eol string"
    event = ("event_id string, event_type string, bucket string, name string, size long, generation long, "
             "event_time timestamp")
    # Made-up files: the event of "late" comes before its lines.
    _append(spark.createDataFrame([("early", 0, "x", "")], line), data, "text_lines")
    _append(spark.createDataFrame([(n, "OBJECT_FINALIZE", "b", n, 1, 1, None) for n in ("early", "late", "none")], event),
            data, "upload_events")
    assert _rows(streams.count_lines_on_upload(spark, data, run)) == _rows(
        spark.createDataFrame([("early", 1), ("late", 0), ("none", 0)], "path string, n_lines long"))
    _append(spark.createDataFrame([("late", 0, "x", "\n"), ("late", 1, "y", "")], line), data, "text_lines")
    assert _rows(streams.count_lines_on_upload(spark, data, run)) == _rows(
        spark.createDataFrame([("early", 1), ("late", 2), ("none", 0)], "path string, n_lines long"))


class _Query:
    """A stand-in for a streaming query that ends after some waits, perhaps with an error."""

    def __init__(self, waits, error=None):
        self.waits, self.error, self.stopped = waits, error, False

    isActive = property(lambda self: self.waits > 0 and not self.stopped)

    def awaitTermination(self, timeout=None):
        self.waits -= 1
        return self.waits <= 0

    def exception(self):
        return self.error

    def stop(self):
        self.stopped = True


def test_waiting_for_queries_together():
    from lumenflow.streaming.sinks import run_together

    run_together(_Query(1), _Query(1))
    run_together(_Query(5), _Query(2))
    other = _Query(10**9)
    with pytest.raises(ValueError, match="broken"):
        run_together(other, _Query(3, ValueError("broken")))
    assert other.stopped
