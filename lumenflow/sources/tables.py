"""Table sources.

Tables are read with their own schema; Catalyst prunes columns and pushes filters
into the scan, so callers select and filter after reading rather than before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Load table ``name`` from ``data_dir`` with its stored schema.

    ``fmt`` and ``options`` pass straight to ``spark.read`` so that a warehouse
    connector (for example ``format("jdbc")`` with its options) can stand
    in for the Parquet files.
    """
    if fmt == "parquet":
        return spark.read.options(**options).parquet(table_path(data_dir, name))
    return spark.read.format(fmt).options(**options).load()


def sql_over_views(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run ``query``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


#: Files that one batch of a stream takes at most, so that a long backlog is worked off, and retried, in parts.
BATCH_FILES = 1000


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of new Parquet files, by default up to ``BATCH_FILES`` in a batch.

    A table stored as a folder (``<name>.parquet/part-*``) is watched as that folder.
    A table stored as a single file is watched through its parent folder, taking only
    files with the table's name. Files that appear later are read as new batches.
    """
    path = table_path(data_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or BATCH_FILES)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a directory, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def complete_folders(spark: SparkSession, path: str, prefix: str, above: int = -1) -> dict[int, str]:
    """The folders in ``path`` named ``prefix`` and a number greater than ``above`` whose writing job has ended, by number.

    A job has ended when its success marker is there (``mapreduce.fileoutputcommitter.marksuccessfuljobs``, on by default).
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    numbered = {int(name[len(prefix):]): f"{path}/{name}" for name in names if name.startswith(prefix) and name[len(prefix):].isdigit()}
    return {n: folder for n, folder in sorted(numbered.items()) if n > above and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS"))}


# Inputs at most this large are spread when they yield too few splits; a larger input
# already spans many splits, and one that does not should lower
# spark.sql.files.maxPartitionBytes rather than pay a shuffle of its full size.
SPREAD_MAX_BYTES = 1 << 30


def spread(df: DataFrame, min_partitions: int | None = None, max_bytes: int = SPREAD_MAX_BYTES) -> DataFrame:
    """Give per-row work at least one task per core when the input is small.

    A small table stored in one row group yields a single scan task, so CPU-heavy
    per-row work (regular expressions over long lines) would run on one core. Such an
    input (fewer splits than the session's default parallelism and at most
    ``max_bytes`` by the plan's size estimate) is spread round-robin; anything else is
    left as it is. Filters and column pruning still reach the scan below the spread.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(target) if size <= max_bytes else df
