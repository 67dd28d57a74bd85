"""Tables that streams keep current: snapshots, crashes while they are written, and any order of arrival."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F, types as T

from lumenflow.plans import streams
from lumenflow.sources.tables import read_table
from lumenflow.streaming.sinks import KeyedTable, read_latest

ROWS = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_snapshots_replace_past_batches(spark, scratch):
    path = os.path.join(scratch, "table")
    assert read_latest(spark, path, ROWS, ["k"]).collect() == []
    table, want = KeyedTable(path, ["k"], compact_every=3), {}
    for n in range(8):
        rows = [("all", n), (f"k{n % 4}", 10 * n)]
        want |= dict(rows)
        table(spark.createDataFrame(rows, ROWS), n)
        assert dict(map(tuple, read_latest(spark, path, ROWS, ["k"]).collect())) == want
    assert sorted(os.listdir(f"{path}-snapshots")) == ["upto=2", "upto=5"]
    for n in range(6):
        shutil.rmtree(f"{path}/batch_id={n}")
    assert dict(map(tuple, read_latest(spark, path, ROWS, ["k"]).collect())) == want


def test_crash_while_compacting(spark, scratch):
    path = os.path.join(scratch, "table")
    table = KeyedTable(path, ["k"], compact_every=2)
    for n in range(2):
        table(spark.createDataFrame([("a", n), (f"b{n}", n)], ROWS), n)
    # Half a snapshot, as a job leaves it that dies before its end.
    spark.createDataFrame([("a", -1)], ROWS).withColumn("batch_id", F.lit(0).cast("long")).write.parquet(f"{path}-snapshots/upto=1")
    os.remove(f"{path}-snapshots/upto=1/_SUCCESS")
    assert dict(map(tuple, read_latest(spark, path, ROWS, ["k"]).collect())) == {"a": 1, "b0": 0, "b1": 1}
    for _ in range(2):  # The batch runs again after the crash, and once more after a crash behind the snapshot.
        table(spark.createDataFrame([("a", 2)], ROWS), 2)
        assert dict(map(tuple, read_latest(spark, path, ROWS, ["k"]).collect())) == {"a": 2, "b0": 0, "b1": 1}


def test_catalog_and_notices_in_any_order(spark, scratch, sf001):
    whole = {job: sorted(map(tuple, job(spark, sf001).collect()), key=repr) for job in (streams.file_catalog, streams.match_notices_to_uploads)}
    data = os.path.join(scratch, "data")
    tables = {name: read_table(spark, sf001, name).withColumn("_part", F.pmod(F.xxhash64(key), F.lit(12)))
              for name, key in (("text_lines", "value"), ("upload_events", "event_time"), ("file_notices", "delivery_attempt"))}
    for parts in (range(11, 5, -1), range(5, -1, -1)):
        for name, table in tables.items():
            for part in parts:
                table.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{data}/{name}.parquet")
        # The second run goes on where the first one stopped.
        found = {job: sorted(map(tuple, job(spark, data, f"{scratch}/{job.__name__}", 1).collect()), key=repr) for job in whole}
    assert found == whole
    assert any("upto=" in name for name in os.listdir(f"{scratch}/file_catalog/catalog-snapshots"))
