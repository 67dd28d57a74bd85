"""Jobs that compare upload events, file notices and stored lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.operators import uploads as ops
from lumenflow.plans.text import text_lines
from lumenflow.sources.tables import read_table


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file what was uploaded, announced and stored, to find lost notices, missing files and wrong sizes."""
    return ops.upload_audit(read_table(spark, data_dir, "upload_events"), read_table(spark, data_dir, "file_notices"), text_lines(spark, data_dir))


# Check SQL (DuckDB) stating the same result over the same tables, used to test the job above.

UPLOAD_AUDIT_SQL = """
WITH told AS (SELECT TRY(decode(data)) AS name, message_id FROM file_notices),
names AS (SELECT name FROM upload_events UNION SELECT name FROM told WHERE name IS NOT NULL UNION SELECT path FROM text_lines)
SELECT name,
       (SELECT COUNT(DISTINCT event_id) FROM upload_events e WHERE e.name = n.name AND event_type = 'OBJECT_FINALIZE') AS n_uploads,
       (SELECT arg_max(event_type, (generation, event_time, event_id)) FROM upload_events e WHERE e.name = n.name) AS last_event,
       (SELECT arg_max(size, (generation, event_time, event_id)) FROM upload_events e WHERE e.name = n.name) AS reported_bytes,
       (SELECT COUNT(DISTINCT message_id) FROM told t WHERE t.name = n.name) AS n_notices,
       (SELECT COALESCE(SUM(strlen(value) + strlen(eol)), 0)::BIGINT FROM text_lines l WHERE l.path = n.name) AS stored_bytes
FROM names n
"""
