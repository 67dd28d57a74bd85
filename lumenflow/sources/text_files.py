"""Text-file sources and sinks.

Line records come from Spark's text reader with the file path from the hidden
``_metadata`` column, so many files are scanned in parallel and split by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per text line: ``path``, ``value``.

    Spark ends a line at LF, CRLF or a lone CR unless ``line_sep`` is given. Blank
    lines are kept. Empty files give no rows.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.text(path)
    return df.select(F.col("_metadata.file_path").alias("path"), "value")


def read_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder`` as a stream: ``path``, ``value``.

    Each new file is read once, when it first appears.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("path"), "value")


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``path`` and its whole UTF-8 ``text``.

    Each file becomes one value in one task, so this suits files that fit in a task's
    memory; large files should be read with :func:`read_lines` instead.
    """
    df = spark.read.text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))


def write_lines(df: DataFrame, column: Column | str, out_dir: str, mode: str = "overwrite") -> None:
    """Write one text line per row, the value of ``column`` cast to a string."""
    col = F.col(column) if isinstance(column, str) else column
    df.select(col.cast("string").alias("value")).write.mode(mode).text(out_dir)


def python_pair_text(key: Column, count: Column) -> Column:
    """Render a (text key, count) pair the way Python prints a tuple: ``('0-6', 12)``.

    Only keys without quotes or backslashes print this way; arbitrary words belong in
    CSV (:func:`write_csv`).
    """
    return F.format_string("('%s', %d)", key, count)


def write_key_counts(df: DataFrame, key: str, count: str, out_dir: str, mode: str = "overwrite") -> None:
    """Write (key, count) pairs as Python tuple text lines, one part file per partition."""
    df.select(python_pair_text(F.col(key), F.col(count)).alias("value")).write.mode(mode).text(out_dir)


def write_csv(df: DataFrame, out_dir: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write rows as CSV with standard quoting (RFC 4180 style double quotes).

    ``single_file`` asks for exactly one part file. That moves every row through one
    task, so callers use it only for results already reduced by an aggregation.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode)
        .option("quoteAll", False).option("escape", '"').option("header", False)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir))


def read_csv_pairs(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Read back a CSV result written by :func:`write_csv`."""
    return (spark.read.schema(schema).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("header", False).csv(out_dir))
