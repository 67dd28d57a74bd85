"""Jobs over the lines of uploaded text files (table ``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.operators import text as ops
from lumenflow.plans.common import materialize
from lumenflow.session import new_run_dir
from lumenflow.sources.tables import read_table, spread
from lumenflow.sources.text_files import write_csv, write_lines


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "text_lines"))


def line_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count all lines of all files and write the total as one text line."""
    result = materialize(ops.line_count(text_lines(spark, data_dir)))
    write_lines(result.coalesce(1), "n_lines", out_dir or new_run_dir(spark, "line_count"))
    return result


def mean_words_per_line(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean words per line over all lines, written as one text line."""
    result = materialize(ops.mean_words_per_line(text_lines(spark, data_dir)))
    write_lines(result.coalesce(1), "avg_words", out_dir or new_run_dir(spark, "mean_words_per_line"))
    return result


def mergeable_word_mean_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mergeable_word_mean_by_file(text_lines(spark, data_dir))


def words_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.words_per_line(text_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of every distinct word, written as CSV lines ``word,n``."""
    result = materialize(ops.word_count(text_lines(spark, data_dir)))
    write_csv(result, out_dir or new_run_dir(spark, "word_count"))
    return result


def word_count_single_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The word count written as exactly one CSV part file (only after aggregation)."""
    result = materialize(ops.word_count(text_lines(spark, data_dir)))
    write_csv(result, out_dir or new_run_dir(spark, "word_count_single_file"), single_file=True)
    return result


def distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_words(text_lines(spark, data_dir))


def file_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.file_line_stats(text_lines(spark, data_dir))


def reconstruct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reconstruct_files(text_lines(spark, data_dir))


def file_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search index over the uploaded files: which files hold a word, and how telling it is for each."""
    lines = text_lines(spark, data_dir)
    n_files = read_table(spark, data_dir, "text_lines").select("path").distinct().count()
    return ops.file_word_index(materialize(ops.words_by_file(lines)), n_files)


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words that occur together more often than chance: names and set phrases of the uploaded files."""
    return ops.word_collocations(materialize(ops.word_pairs(text_lines(spark, data_dir))))


# Check SQL (DuckDB) stating the same results over the same tables, used to test the jobs above.
# Words are runs of characters outside Python's whitespace set (RE2 syntax).

_WORDS = r"'[^\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'"

LINE_COUNT_SQL = "SELECT COUNT(*) AS n_lines FROM text_lines"

MEAN_WORDS_PER_LINE_SQL = f"""
SELECT CASE WHEN COUNT(*) = 0 THEN 'NaN'::DOUBLE
            ELSE SUM(len(regexp_extract_all(value, {_WORDS})))::DOUBLE / COUNT(*) END AS avg_words
FROM text_lines
"""

MERGEABLE_WORD_MEAN_BY_FILE_SQL = f"""
SELECT path, SUM(len(regexp_extract_all(value, {_WORDS})))::BIGINT AS n_words, COUNT(*) AS n_lines,
       SUM(len(regexp_extract_all(value, {_WORDS})))::DOUBLE / COUNT(*) AS avg_words
FROM text_lines GROUP BY path
"""

WORDS_PER_LINE_SQL = f"""
SELECT path, line_no, len(regexp_extract_all(value, {_WORDS}))::INTEGER AS n_words FROM text_lines
"""

WORD_COUNT_SQL = f"""
SELECT word, COUNT(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, {_WORDS})) AS word FROM text_lines)
GROUP BY word
"""

DISTINCT_WORDS_SQL = f"""
SELECT COUNT(DISTINCT word) AS n_distinct
FROM (SELECT unnest(regexp_extract_all(value, {_WORDS})) AS word FROM text_lines)
"""

FILE_LINE_STATS_SQL = f"""
SELECT path, COUNT(*) AS n_lines,
       (1 + SUM(length(value || eol) - length(replace(value || eol, chr(10), ''))))::BIGINT AS n_segments,
       SUM(len(regexp_extract_all(value, {_WORDS})))::BIGINT AS n_words,
       COUNT(*) FILTER (WHERE len(regexp_extract_all(value, {_WORDS})) = 0) AS n_blank
FROM text_lines GROUP BY path
"""

RECONSTRUCT_FILES_SQL = """
SELECT path, text, length(text)::BIGINT AS n_chars
FROM (SELECT path, string_agg(value || eol, '' ORDER BY line_no) AS text FROM text_lines GROUP BY path)
"""

# Streamed line counts per path equal the batch counts.
COUNT_LINES_PER_PATH_SQL = "SELECT path, COUNT(*) AS n_lines FROM text_lines GROUP BY path"

MEAN_WORDS_STREAM_SQL = f"""
SELECT COALESCE(SUM(len(regexp_extract_all(value, {_WORDS}))), 0)::BIGINT AS n_words,
       COUNT(*) AS n_lines,
       CASE WHEN COUNT(*) = 0 THEN 'NaN'::DOUBLE
            ELSE SUM(len(regexp_extract_all(value, {_WORDS})))::DOUBLE / COUNT(*) END AS avg_words
FROM text_lines
"""

FILE_WORD_INDEX_SQL = f"""
WITH counts AS (
    SELECT path, word, COUNT(*) AS n
    FROM (SELECT path, unnest(regexp_extract_all(value, {_WORDS})) AS word FROM text_lines) GROUP BY path, word),
files AS (SELECT word, COUNT(*) AS n_files FROM counts GROUP BY word)
SELECT path, word, n, n_files, n * ln(((SELECT COUNT(DISTINCT path) FROM text_lines) + 1) / (n_files + 1)) AS score
FROM counts JOIN files USING (word)
"""

WORD_COLLOCATIONS_SQL = f"""
WITH listed AS (SELECT regexp_extract_all(value, {_WORDS}) AS w FROM text_lines),
pairs AS (
    SELECT pair[1] AS first, pair[2] AS second, COUNT(*) AS n
    FROM (SELECT unnest(list_transform(range(1, len(w)), lambda i: [w[i], w[i + 1]])) AS pair FROM listed) GROUP BY 1, 2)
SELECT first, second, n, n * ln(n * SUM(n) OVER () / (SUM(n) OVER (PARTITION BY first) * SUM(n) OVER (PARTITION BY second))) AS score
FROM pairs
"""
