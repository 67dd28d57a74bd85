"""Streaming jobs run to completion over the tables in ``data_dir``.

Each job reads its table as a file stream, runs with ``availableNow`` so it drains
what is there and stops, and keeps its checkpoint and outputs in a fresh folder
below ``spark.checkpoint.dir``. Running a job again with the same ``run_dir``
resumes from its checkpoint and handles only new input.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lumenflow.plans.measurements import train_scoring_model
from lumenflow.session import new_run_dir
from lumenflow.sources.tables import complete_folders, read_table, read_table_stream
from lumenflow.sources.topics import read_topic_stream
from lumenflow.streaming import clicks as sc
from lumenflow.streaming import scoring as ss
from lumenflow.streaming import text as st
from lumenflow.streaming import uploads as su
from lumenflow.streaming.replay import REPLAYED, start_replay
from lumenflow.streaming.sinks import run_to_end, run_together


def _run_dir(spark: SparkSession, name: str, run_dir: str | None) -> str:
    return run_dir or new_run_dir(spark, name)


def _reader(read, spark: SparkSession, folder: str):
    """A function returning the current contents of a stream's output, read afresh on each call."""
    return lambda: read(spark, folder)


def click_histogram_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The click histogram kept up to date over streamed click-log lines; bad lines quarantined."""
    run = _run_dir(spark, "click_histogram_stream", run_dir)
    hist = sc.start_click_histogram(read_table_stream(spark, data_dir, "click_lines",
                                                      max_files_per_trigger=max_files_per_trigger),
                                    f"{run}/histogram", f"{run}/checkpoints/histogram")
    quarantine = sc.start_quarantine(read_table_stream(spark, data_dir, "click_lines",
                                                       max_files_per_trigger=max_files_per_trigger),
                                     f"{run}/quarantine", f"{run}/checkpoints/quarantine")
    run_together(hist, quarantine)
    return sc.read_click_histogram(spark, f"{run}/histogram")


def count_lines_on_arrival(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Line count per file, kept up to date as lines of new files stream in."""
    run = _run_dir(spark, "count_lines_on_arrival", run_dir)
    lines = read_table_stream(spark, data_dir, "text_lines", max_files_per_trigger=max_files_per_trigger)
    run_to_end(st.start_line_counts(lines, f"{run}/counts", f"{run}/checkpoint"))
    return st.read_line_counts(spark, f"{run}/counts")


def mean_words_per_line_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running ``n_words, n_lines, avg_words`` over streamed text lines."""
    run = _run_dir(spark, "mean_words_per_line_stream", run_dir)
    lines = read_table_stream(spark, data_dir, "text_lines", max_files_per_trigger=max_files_per_trigger)
    run_to_end(st.start_word_totals(lines, f"{run}/totals", f"{run}/checkpoint"))
    return st.read_mean_words(spark, f"{run}/totals")


def word_count_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Word occurrence counts kept up to date over streamed text lines."""
    run = _run_dir(spark, "word_count_stream", run_dir)
    lines = read_table_stream(spark, data_dir, "text_lines", max_files_per_trigger=max_files_per_trigger)
    run_to_end(st.start_word_counts(lines, f"{run}/counts", f"{run}/checkpoint"))
    return st.read_word_counts(spark, f"{run}/counts")


def file_line_stats_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-file line records, LF segments, words and blank lines, kept up to date as lines stream in."""
    run = _run_dir(spark, "file_line_stats_stream", run_dir)
    lines = read_table_stream(spark, data_dir, "text_lines", max_files_per_trigger=max_files_per_trigger)
    run_to_end(st.start_file_line_stats(lines, f"{run}/stats", f"{run}/checkpoint"))
    return st.read_file_line_stats(spark, f"{run}/stats")


def count_lines_on_upload(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Line count of every finalized upload, from the stream of storage events, keyed by path."""
    run = _run_dir(spark, "count_lines_on_upload", run_dir)
    lines = read_table_stream(spark, data_dir, "text_lines", max_files_per_trigger=max_files_per_trigger)
    run_to_end(st.start_line_counts(lines, f"{run}/line_index", f"{run}/checkpoints/line_index"))
    events = read_table_stream(spark, data_dir, "upload_events", max_files_per_trigger=max_files_per_trigger)
    run_to_end(su.start_upload_names(events, f"{run}/uploads", f"{run}/checkpoints/uploads"))
    return su.read_upload_counts(spark, f"{run}/uploads", st.read_line_counts(spark, f"{run}/line_index"))


def publish_file_arrivals(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish each finalized upload's name once per event ID; returns the published messages."""
    run = _run_dir(spark, "publish_file_arrivals", run_dir)
    events = read_table_stream(spark, data_dir, "upload_events", max_files_per_trigger=max_files_per_trigger)
    run_to_end(su.start_publish_file_arrivals(events, f"{run}/topic", f"{run}/checkpoint"))
    return spark.read.schema("event_id string, value binary, key binary").parquet(f"{run}/topic") \
        .select("event_id", "value")


def count_notified_files(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """For every delivered notice, the named file's newline-segment count and a report line."""
    run = _run_dir(spark, "count_notified_files", run_dir)
    lines = read_table_stream(spark, data_dir, "text_lines", max_files_per_trigger=max_files_per_trigger)
    run_to_end(st.start_segment_index(lines, f"{run}/segment_index", f"{run}/checkpoints/segment_index"))
    notices = read_table_stream(spark, data_dir, "file_notices", max_files_per_trigger=max_files_per_trigger)
    uploads = read_table(spark, data_dir, "upload_events")
    index = _reader(st.read_segment_index, spark, f"{run}/segment_index")
    run_to_end(su.start_count_notified_files(notices, index, uploads, f"{run}/reports", f"{run}/checkpoints/reports"))
    return su.read_notice_reports(spark, f"{run}/reports")


def file_catalog(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files that now exist, with size and line count, from the stream of upload events."""
    run = _run_dir(spark, "file_catalog", run_dir)
    lines = read_table_stream(spark, data_dir, "text_lines", max_files_per_trigger=max_files_per_trigger)
    events = read_table_stream(spark, data_dir, "upload_events", max_files_per_trigger=max_files_per_trigger)
    run_together(st.start_line_counts(lines, f"{run}/line_index", f"{run}/checkpoints/line_index"),
                 su.start_file_catalog(events, f"{run}/catalog", f"{run}/checkpoints/catalog"))
    return su.read_file_catalog(spark, f"{run}/catalog", st.read_line_counts(spark, f"{run}/line_index"))


def match_notices_to_uploads(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Each file notice with the line count once its file is uploaded, or none after a week of waiting."""
    run = _run_dir(spark, "match_notices_to_uploads", run_dir)
    lines, notices, events = (read_table_stream(spark, data_dir, name, max_files_per_trigger=max_files_per_trigger)
                              for name in ("text_lines", "file_notices", "upload_events"))
    run_together(st.start_segment_index(lines, f"{run}/segment_index", f"{run}/checkpoints/segment_index"),
                 su.start_waiting_notices(notices, f"{run}/notices", f"{run}/checkpoints/notices"),
                 su.start_first_uploads(events, f"{run}/uploads", f"{run}/checkpoints/uploads"))
    return su.read_matched_notices(spark, f"{run}/notices", f"{run}/uploads", st.read_segment_index(spark, f"{run}/segment_index"))


def run_model(spark: SparkSession, data_dir: str, run: str) -> PipelineModel:
    """The scoring model of a run: trained when the run first starts, and the same one after each restart.

    The table of its classes is written once the model is saved, so a model that a crash cut short is trained again.
    """
    if not complete_folders(spark, run, "classes-of-model-"):
        train_scoring_model(spark, data_dir, f"{run}/model").write.mode("overwrite").parquet(f"{run}/classes-of-model-1")
    return PipelineModel.load(f"{run}/model")


def _scored_topic(spark: SparkSession, data_dir: str, run: str, max_files_per_trigger: int | None):
    model = run_model(spark, data_dir, run)
    messages = read_table_stream(spark, data_dir, "topic_records", max_files_per_trigger=max_files_per_trigger)
    return ss.score_messages(messages, model)


def stream_predictions(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Score every good message of the topic with the run's model; rejects are kept with their reason."""
    run = _run_dir(spark, "stream_predictions", run_dir)
    scored = _scored_topic(spark, data_dir, run, max_files_per_trigger)
    run_to_end(ss.start_predictions(scored, f"{run}/scored", f"{run}/checkpoints/rows"))
    return ss.read_predictions(spark, f"{run}/scored")


def running_accuracy(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Percentage of correctly predicted messages so far, as text."""
    run = _run_dir(spark, "running_accuracy", run_dir)
    scored = _scored_topic(spark, data_dir, run, max_files_per_trigger)
    run_to_end(ss.start_running_accuracy(scored, f"{run}/accuracy", f"{run}/checkpoints/accuracy"))
    return ss.read_running_accuracy(spark, f"{run}/accuracy")


def _monitor(spark: SparkSession, scored: DataFrame, run: str, ids=ss.TOPIC_IDS,
             topic: str | None = None) -> DataFrame:
    rows = ss.start_predictions(scored, f"{run}/scored", f"{run}/checkpoints/rows")
    acc = ss.start_running_accuracy(scored, f"{run}/accuracy", f"{run}/checkpoints/accuracy")
    run_together(rows, acc)
    return ss.summarize(spark, f"{run}/scored", f"{run}/accuracy", ids, topic)


def monitor_predictions(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Row output and running accuracy from one scored stream, as two checkpointed queries."""
    run = _run_dir(spark, "monitor_predictions", run_dir)
    scored = _scored_topic(spark, data_dir, run, max_files_per_trigger)
    return _monitor(spark, scored, run)


def replay_and_score(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay export files to a topic, score the topic live and report message counts and accuracy.

    Both ends are checkpointed streams: the replay appends each new file's lines to the
    topic exactly once, and the scoring queries read the topic as it grows.
    """
    run = _run_dir(spark, "replay_and_score", run_dir)
    topic = f"{run}/topic"
    files = read_table_stream(spark, data_dir, "export_files", max_files_per_trigger=max_files_per_trigger)
    run_to_end(start_replay(files, topic, f"{run}/checkpoints/replay"))
    model = run_model(spark, data_dir, run)
    messages = read_topic_stream(spark, topic, schema=REPLAYED)
    scored = ss.score_messages(messages, model, ids=ss.FILE_IDS)
    return _monitor(spark, scored, run, ids=ss.FILE_IDS, topic=topic)


# Check SQL (DuckDB) stating the same results over the same tables, used to test the jobs above.

COUNT_LINES_ON_UPLOAD_SQL = """
SELECT e.name AS path, COALESCE(c.n, 0)::BIGINT AS n_lines
FROM (SELECT DISTINCT name FROM upload_events WHERE event_type = 'OBJECT_FINALIZE') e
LEFT JOIN (SELECT path, COUNT(*) AS n FROM text_lines GROUP BY path) c ON c.path = e.name
"""

PUBLISH_FILE_ARRIVALS_SQL = """
SELECT DISTINCT event_id, encode(name) AS value FROM upload_events WHERE event_type = 'OBJECT_FINALIZE'
"""

COUNT_NOTIFIED_FILES_SQL = """
WITH named AS (
    SELECT message_id, delivery_attempt, TRY(decode(data)) AS filename FROM file_notices),
segments AS (
    SELECT path, 1 + SUM(length(value || eol) - length(replace(value || eol, chr(10), ''))) AS n_segments
    FROM text_lines GROUP BY path),
empty AS (
    SELECT DISTINCT name FROM upload_events WHERE event_type = 'OBJECT_FINALIZE' AND size = 0),
counted AS (
    SELECT n.message_id, n.delivery_attempt, n.filename,
           CASE WHEN n.filename IS NULL OR n.filename = '' OR starts_with(n.filename, '/')
                     OR list_contains(string_split(n.filename, '/'), '..') THEN NULL
                WHEN s.n_segments IS NOT NULL THEN s.n_segments
                WHEN e.name IS NOT NULL THEN 1 END::BIGINT AS n_lines
    FROM named n LEFT JOIN segments s ON s.path = n.filename LEFT JOIN empty e ON e.name = n.filename)
SELECT message_id, delivery_attempt, filename, n_lines,
       'Number of lines in the file, ' || filename || ': ' || n_lines AS report
FROM counted
"""

FILE_CATALOG_SQL = """
SELECT e.name, e.generation, e.size, e.event_time AS updated_at, (SELECT COUNT(*) FROM text_lines l WHERE l.path = e.name) AS n_lines
FROM (SELECT name, arg_max(u, (generation, event_time, event_id)) AS e FROM upload_events u GROUP BY name)
WHERE e.event_type <> 'OBJECT_DELETE'
"""

MATCH_NOTICES_TO_UPLOADS_SQL = """
WITH deliveries AS (SELECT message_id, arg_min(n, delivery_attempt) AS n FROM file_notices n GROUP BY message_id),
notices AS (SELECT message_id, n.publish_time AS publish_time, TRY(decode(n.data)) AS name FROM deliveries),
uploads AS (SELECT name, MIN(event_time) AS t, BOOL_OR(size = 0) AS empty FROM upload_events WHERE event_type = 'OBJECT_FINALIZE' GROUP BY name),
segments AS (SELECT path, 1 + SUM(length(value || eol) - length(replace(value || eol, chr(10), ''))) AS n FROM text_lines GROUP BY path),
found AS (
    SELECT n.message_id, n.name, n.publish_time, u.t, u.t <= n.publish_time + INTERVAL 168 HOURS AS in_time, COALESCE(s.n, CASE WHEN u.empty THEN 1 END) AS n_lines
    FROM notices n LEFT JOIN uploads u ON u.name = n.name AND n.name <> '' AND NOT starts_with(n.name, '/')
        AND NOT list_contains(string_split(n.name, '/'), '..') LEFT JOIN segments s ON s.path = n.name)
SELECT message_id, name, CASE WHEN in_time THEN GREATEST(publish_time, t) ELSE publish_time + INTERVAL 168 HOURS END AS reported_at,
       CASE WHEN in_time THEN n_lines END::BIGINT AS n_lines
FROM found
"""
