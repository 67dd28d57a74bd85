"""Jobs over click-log lines (table ``click_lines``) and the typed ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.operators import clicks as ops
from lumenflow.operators import visits
from lumenflow.plans.common import materialize
from lumenflow.session import new_run_dir
from lumenflow.sources.tables import read_table, spread
from lumenflow.sources.text_files import write_key_counts


def click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "click_lines"))


def click_histogram(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks per six-hour part of the day over all raw lines.

    Writes the malformed lines (with path and line number) to ``quarantine`` and the
    histogram as Python-tuple text lines such as ``('0-6', 12)`` to ``histogram``.
    """
    out = out_dir or new_run_dir(spark, "click_histogram")
    lines = click_lines(spark, data_dir)
    ops.click_log_quarantine(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    result = materialize(ops.click_histogram(lines))
    write_key_counts(result.coalesce(1), "bucket", "clicks", f"{out}/histogram")
    return result


def click_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed click-log lines counted per file and per first broken rule."""
    return ops.click_quarantine_summary(click_lines(spark, data_dir))


def click_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.click_log_quarantine(click_lines(spark, data_dir))


def parse_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_click_log(click_lines(spark, data_dir))


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.drop_header_lines(click_lines(spark, data_dir))


def click_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.click_time_buckets(click_lines(spark, data_dir))


def clicks_by_user_and_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clicks_by_user_and_bucket(click_lines(spark, data_dir))


def clicks_by_date_and_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per calendar date and six-hour part of the day, to see daily patterns."""
    return ops.clicks_by_date_and_bucket(click_lines(spark, data_dir))


def clicks_by_time_of_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clicks_by_time_of_day_events(read_table(spark, data_dir, "events"))


def late_click_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines an hour or more behind earlier lines of their file, to measure late delivery.

    Writes per file its timed lines, late lines and longest delay to ``summary``.
    """
    lines = click_lines(spark, data_dir)
    parts = materialize(visits.file_parts(lines))
    late = materialize(visits.late_click_lines(lines, parts))
    out = out_dir or new_run_dir(spark, "late_click_lines")
    visits.late_line_summary(parts, late).write.mode("overwrite").parquet(f"{out}/summary")
    return late


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of users: clicks with pauses of 30 minutes at most."""
    return visits.click_sessions(click_lines(spark, data_dir))


def peak_concurrent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most users online in the same second of each day, for capacity planning."""
    return visits.peak_concurrent_users(click_lines(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users first seen in a week click again in each later week."""
    return visits.user_retention(click_lines(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per day and over the 7 and 30 days up to it, to follow growth and loyalty."""
    return visits.active_users(click_lines(spark, data_dir))


# Check SQL (DuckDB) stating the same results over the same tables, used to test the jobs above.

# Valid click lines with their typed fields; the base of the other click-log queries.
_VALID_CLICKS_SQL = r"""
WITH fields AS (
    SELECT path, line_no, value,
           regexp_matches(value, '^([^ ,]*) ([+-]?[0-9]+):([+-]?[0-9]+):([+-]?[0-9]+),([^,]*)$') AS shaped,
           regexp_extract(value, '^([^ ,]*) ([+-]?[0-9]+):([+-]?[0-9]+):([+-]?[0-9]+),([^,]*)$', 1) AS date,
           regexp_extract(value, '^([^ ,]*) ([+-]?[0-9]+):([+-]?[0-9]+):([+-]?[0-9]+),([^,]*)$', 2) AS h,
           regexp_extract(value, '^([^ ,]*) ([+-]?[0-9]+):([+-]?[0-9]+):([+-]?[0-9]+),([^,]*)$', 3) AS m,
           regexp_extract(value, '^([^ ,]*) ([+-]?[0-9]+):([+-]?[0-9]+):([+-]?[0-9]+),([^,]*)$', 4) AS s,
           regexp_extract(value, '^([^ ,]*) ([+-]?[0-9]+):([+-]?[0-9]+):([+-]?[0-9]+),([^,]*)$', 5) AS user_id
    FROM click_lines
    WHERE value <> 'Datetime,User ID'
),
classified AS (
    SELECT *, shaped AND (starts_with(h, '-') OR TRY_CAST(h AS DOUBLE) < 24) AS valid,
           CASE WHEN starts_with(h, '-') OR TRY_CAST(h AS DOUBLE) < 6 THEN '0-6'
                WHEN TRY_CAST(h AS DOUBLE) < 12 THEN '6-12'
                WHEN TRY_CAST(h AS DOUBLE) < 18 THEN '12-18'
                ELSE '18-24' END AS bucket
    FROM fields
)
"""

CLICK_HISTOGRAM_SQL = _VALID_CLICKS_SQL + """
SELECT bucket, COUNT(*) AS clicks FROM classified WHERE valid GROUP BY bucket
"""

CLICK_LOG_QUARANTINE_SQL = _VALID_CLICKS_SQL + """
SELECT path, line_no, value FROM classified WHERE NOT valid
"""

PARSE_CLICK_LOG_SQL = _VALID_CLICKS_SQL + """
SELECT path, line_no, date, TRY_CAST(h AS INTEGER) AS hour, TRY_CAST(m AS INTEGER) AS minute,
       TRY_CAST(s AS INTEGER) AS second, user_id
FROM classified WHERE valid
"""

DROP_HEADER_LINES_SQL = """
SELECT path, line_no, value FROM click_lines WHERE value <> 'Datetime,User ID'
"""

CLICK_TIME_BUCKETS_SQL = _VALID_CLICKS_SQL + """
SELECT path, line_no, bucket FROM classified WHERE valid
"""

CLICKS_BY_USER_AND_BUCKET_SQL = _VALID_CLICKS_SQL + """
SELECT user_id, bucket, COUNT(*) AS clicks FROM classified WHERE valid GROUP BY user_id, bucket
"""

CLICKS_BY_DATE_AND_BUCKET_SQL = _VALID_CLICKS_SQL + r"""
SELECT TRY_CAST(CASE
           WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN date
           WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN date[7:10] || '-' || date[4:5] || '-' || date[1:2]
       END AS DATE) AS date, bucket, COUNT(*) AS clicks
FROM classified WHERE valid GROUP BY 1, 2
"""

CLICKS_BY_TIME_OF_DAY_EVENTS_SQL = """
SELECT CASE WHEN hour(ts) < 6 THEN '0-6' WHEN hour(ts) < 12 THEN '6-12'
            WHEN hour(ts) < 18 THEN '12-18' ELSE '18-24' END AS bucket,
       COUNT(*) AS clicks
FROM events WHERE event_type = 'click' AND ts IS NOT NULL
GROUP BY 1
"""

CLICK_QUARANTINE_SUMMARY_SQL = r"""
WITH parts AS (
    SELECT path, string_split(value, ',') AS c FROM click_lines WHERE value <> 'Datetime,User ID'),
heads AS (SELECT path, c, string_split(c[1], ' ') AS s FROM parts),
clocks AS (SELECT path, c, s, string_split(s[2], ':') AS t FROM heads),
judged AS (
    SELECT path, CASE
        WHEN len(c) <> 2 THEN 'comma_count'
        WHEN len(s) <> 2 THEN 'space_count'
        WHEN len(t) <> 3 THEN 'clock_fields'
        WHEN NOT (regexp_full_match(t[1], '[+-]?[0-9]+') AND regexp_full_match(t[2], '[+-]?[0-9]+')
                  AND regexp_full_match(t[3], '[+-]?[0-9]+')) THEN 'clock_digits'
        WHEN NOT (starts_with(t[1], '-') OR TRY_CAST(t[1] AS DOUBLE) < 24) THEN 'hour_range'
        END AS problem
    FROM clocks)
SELECT path, problem, COUNT(*) AS n_lines FROM judged WHERE problem IS NOT NULL GROUP BY path, problem
"""

# Lines with a real day and time, as the timestamp ``t`` without a time zone.
_TIMED_CLICKS_SQL = r"""
WITH fields AS (
    SELECT path, line_no, regexp_extract(value,
        '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}) ([+-]?[0-9]+):([+-]?[0-9]+):([+-]?[0-9]+),([^,]*)$',
        ['day', 'h', 'm', 's', 'user_id'], 's') AS f
    FROM click_lines),
typed AS (
    SELECT path, line_no, f.user_id AS user_id, TRY_CAST(f.h AS INTEGER) AS h, TRY_CAST(f.m AS INTEGER) AS m, TRY_CAST(f.s AS INTEGER) AS s,
           TRY_CAST(CASE WHEN f.day LIKE '%/%' THEN f.day[7:10] || '-' || f.day[4:5] || '-' || f.day[1:2] ELSE f.day END AS DATE) AS day
    FROM fields WHERE f.day <> ''),
timed AS (
    SELECT path, line_no, user_id, day::TIMESTAMP + to_seconds(h * 3600 + m * 60 + s) AS t
    FROM typed WHERE day IS NOT NULL AND h BETWEEN 0 AND 23 AND m BETWEEN 0 AND 59 AND s BETWEEN 0 AND 59)
"""

LATE_CLICK_LINES_SQL = _TIMED_CLICKS_SQL + """
SELECT path, line_no, t AS click_time, epoch(latest - t)::BIGINT AS seconds_behind
FROM (SELECT *, MAX(t) OVER (PARTITION BY path ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM timed)
WHERE latest - t >= INTERVAL 1 HOUR
"""

_SESSIONS_SQL = _TIMED_CLICKS_SQL + """,
marked AS (
    SELECT user_id, t, COALESCE(t - LAG(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE, TRUE) AS starts FROM timed),
numbered AS (
    SELECT user_id, t, SUM(starts::INT) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM marked),
sessions AS (
    SELECT user_id, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS clicks FROM numbered GROUP BY user_id, visit)
"""

CLICK_SESSIONS_SQL = _SESSIONS_SQL + "SELECT user_id, session_start, session_end, clicks FROM sessions"

# The most users are online at the start of a visit or of a day.
PEAK_CONCURRENT_USERS_SQL = _SESSIONS_SQL + """,
days AS (
    SELECT session_start, session_end,
           unnest(generate_series(date_trunc('day', session_start)::TIMESTAMP, session_end, INTERVAL 1 DAY)) AS day FROM sessions),
moments AS (SELECT DISTINCT day, GREATEST(day, session_start) AS moment FROM days),
online AS (
    SELECT m.day, m.moment, COUNT(*) AS n FROM moments m JOIN days d
    ON d.day = m.day AND d.session_start <= m.moment AND d.session_end >= m.moment GROUP BY m.day, m.moment)
SELECT day::DATE AS date, MAX(n) AS peak, arg_min(moment, (-n, moment)) AS peak_at FROM online GROUP BY day
"""

USER_RETENTION_SQL = _TIMED_CLICKS_SQL + """,
weeks AS (SELECT DISTINCT user_id, date_trunc('week', t)::DATE AS week FROM timed),
cohorts AS (SELECT user_id, week, MIN(week) OVER (PARTITION BY user_id) AS cohort_week FROM weeks),
sizes AS (SELECT cohort_week, COUNT(DISTINCT user_id) AS size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, COUNT(*) AS n_users, COUNT(*) / ANY_VALUE(size) AS retention
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY cohort_week, week
"""

ACTIVE_USERS_SQL = _TIMED_CLICKS_SQL + """,
days AS (SELECT DISTINCT user_id, t::DATE AS day FROM timed)
SELECT a.day AS date, COUNT(DISTINCT CASE WHEN b.day = a.day THEN b.user_id END) AS users_1d,
       COUNT(DISTINCT CASE WHEN b.day > a.day - 7 THEN b.user_id END) AS users_7d, COUNT(DISTINCT b.user_id) AS users_30d
FROM (SELECT DISTINCT day FROM days) a JOIN days b ON b.day BETWEEN a.day - 29 AND a.day GROUP BY a.day
"""
