"""Jobs over measurement messages (``topic_records``) and export files (``export_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.operators import drift
from lumenflow.operators import messages as ops
from lumenflow.session import new_run_dir
from lumenflow.sources.tables import read_table, spread
from lumenflow.sources.topics import write_topic


def parse_measurement_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of good messages; rejects with their reason are written to ``rejects``."""
    out = out_dir or new_run_dir(spark, "parse_measurement_messages")
    messages = spread(read_table(spark, data_dir, "topic_records"))
    ops.message_rejects(messages).write.mode("overwrite").parquet(f"{out}/rejects")
    return ops.parse_measurement_messages(messages)


def message_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected measurement messages counted per topic partition and reason."""
    return ops.message_reject_summary(spread(read_table(spark, data_dir, "topic_records")))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.message_rejects(spread(read_table(spark, data_dir, "topic_records")))


def replay_exports_to_topic(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish every line after the first of each export file to a topic in one distributed write."""
    topic = topic_dir or new_run_dir(spark, "replayed_topic")
    messages = ops.replay_segments(read_table(spark, data_dir, "export_files"))
    write_topic(messages, topic)
    return spark.read.parquet(topic).select("path", "seq", "value")


def export_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that each export file produces, accepted ones and those rejected by reason."""
    return ops.export_file_stats(read_table(spark, data_dir, "export_files"), read_table(spark, data_dir, "measurements"))


def daily_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's live measurements stray from the training table, to tell when a model needs retraining."""
    return drift.daily_feature_drift(spread(read_table(spark, data_dir, "topic_records")), read_table(spark, data_dir, "measurements"))


# Check SQL (DuckDB) stating the same results over the same tables, used to test the jobs above.

# Each message with the first failing check's reason (null when good) and typed fields.
_PARSED_MESSAGES = r"""
WITH decoded AS (
    SELECT partition, "offset", value, TRY(decode(value)) AS text FROM topic_records),
split AS (
    SELECT *, string_split(regexp_replace(text, '\r$', ''), ',') AS f FROM decoded),
fields AS (
    SELECT partition, "offset", value, text, f, len(f) AS n_fields,
           trim(f[1], ' ') AS r1, trim(f[2], ' ') AS r2, trim(f[3], ' ') AS r3, trim(f[4], ' ') AS r4,
           f[5] AS class
    FROM split),
checked AS (
    SELECT *,
           list_bool_and(list_transform([r1, r2, r3, r4], lambda x: COALESCE(regexp_matches(x,
               '^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$'), false))) AS numeric,
           TRY_CAST(r1 AS FLOAT) AS sepal_length, TRY_CAST(r2 AS FLOAT) AS sepal_width,
           TRY_CAST(r3 AS FLOAT) AS petal_length, TRY_CAST(r4 AS FLOAT) AS petal_width
    FROM fields),
reasoned AS (
    SELECT *, CASE
        WHEN value IS NULL THEN 'null_value'
        WHEN text IS NULL THEN 'invalid_utf8'
        WHEN n_fields < 5 THEN 'missing_fields'
        WHEN NOT numeric THEN 'not_a_number'
        WHEN NOT list_bool_and(list_transform([sepal_length, sepal_width, petal_length, petal_width],
                 lambda x: x IS NOT NULL AND isfinite(x))) THEN 'not_finite'
        END AS reason
    FROM checked)
"""

PARSE_MEASUREMENT_MESSAGES_SQL = _PARSED_MESSAGES + """
SELECT partition, "offset", sepal_length, sepal_width, petal_length, petal_width, class
FROM reasoned WHERE reason IS NULL
"""

MESSAGE_REJECTS_SQL = _PARSED_MESSAGES + """
SELECT partition, "offset", reason FROM reasoned WHERE reason IS NOT NULL
"""

REPLAY_EXPORTS_TO_TOPIC_SQL = """
SELECT path, i::BIGINT AS seq, encode(parts[i + 1]) AS value
FROM (SELECT path, string_split(content, chr(10)) AS parts FROM export_files) f,
     range(1, len(f.parts)) t(i)
"""

MESSAGE_REJECT_SUMMARY_SQL = _PARSED_MESSAGES + """
SELECT partition, reason, COUNT(*) AS n_messages FROM reasoned WHERE reason IS NOT NULL GROUP BY partition, reason
"""

EXPORT_FILE_STATS_SQL = (
    "WITH topic_records AS (SELECT path AS partition, i AS \"offset\", encode(parts[i + 1]) AS value "
    "FROM (SELECT path, string_split(content, chr(10)) AS parts FROM export_files) f, range(1, len(f.parts)) t(i)),"
    + _PARSED_MESSAGES.strip().removeprefix("WITH") + """,
judged AS (
    SELECT partition AS path, CASE WHEN reason IS NOT NULL THEN reason
        WHEN class NOT IN (SELECT class FROM measurements WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL
                           AND petal_length IS NOT NULL AND petal_width IS NOT NULL AND class IS NOT NULL) THEN 'unseen_class' END AS reason
    FROM reasoned)
SELECT f.path, COUNT(j.path) AS n_messages, COUNT(j.path) FILTER (reason IS NULL) AS n_accepted,
       COUNT(*) FILTER (reason = 'missing_fields') AS missing_fields, COUNT(*) FILTER (reason = 'not_a_number') AS not_a_number,
       COUNT(*) FILTER (reason = 'not_finite') AS not_finite, COUNT(*) FILTER (reason = 'unseen_class') AS unseen_class
FROM export_files f LEFT JOIN judged j ON j.path = f.path GROUP BY f.path
""")

# Both shares at every value that either side has.
DAILY_FEATURE_DRIFT_SQL = _PARSED_MESSAGES + """,
live AS (
    UNPIVOT (SELECT m.timestamp::DATE AS date, r.sepal_length, r.sepal_width, r.petal_length, r.petal_width
             FROM reasoned r JOIN topic_records m ON m.partition = r.partition AND m."offset" = r."offset" WHERE reason IS NULL)
    ON sepal_length, sepal_width, petal_length, petal_width INTO NAME feature VALUE x),
trained AS (
    SELECT feature, x FROM (
        UNPIVOT (SELECT sepal_length::FLOAT AS sepal_length, sepal_width::FLOAT AS sepal_width, petal_length::FLOAT AS petal_length,
                        petal_width::FLOAT AS petal_width FROM measurements
                 WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL AND petal_width IS NOT NULL AND class IS NOT NULL)
        ON sepal_length, sepal_width, petal_length, petal_width INTO NAME feature VALUE x) WHERE isfinite(x)),
days AS (SELECT date, feature, COUNT(*) AS n_live FROM live GROUP BY date, feature),
steps AS (
    SELECT date, feature, x, COUNT(*) AS l, 0 AS t FROM live GROUP BY ALL
    UNION ALL SELECT d.date, d.feature, x, 0, COUNT(*) FROM days d JOIN trained USING (feature) GROUP BY ALL),
shares AS (
    SELECT date, feature, SUM(l) OVER w / SUM(l) OVER a AS live_share, SUM(t) OVER w / NULLIF(SUM(t) OVER a, 0) AS trained_share
    FROM (SELECT date, feature, x, SUM(l) AS l, SUM(t) AS t FROM steps GROUP BY ALL)
    WINDOW w AS (PARTITION BY date, feature ORDER BY x), a AS (PARTITION BY date, feature))
SELECT date, feature, n_live, MAX(ABS(live_share - trained_share)) AS distance FROM shares JOIN days USING (date, feature) GROUP BY ALL
"""
