"""Message parsing reasons, and replaying export files as messages."""

from __future__ import annotations

from lumenflow.functions.formatting import format_percent
from lumenflow.operators import messages as ops
from pyspark.sql import functions as F

SCHEMA = "partition int, offset bigint, value binary"

# Made-up payloads for the test: (payload, expected reason or None when the message is good)
PAYLOADS = [
    (b"5.0,3.1,1.4,0.3,Iris-setosa", None),
    (b"5.0,3.1,1.4,0.3,Iris-setosa,extra", None),
    (b"5.0,3.1,1.4,0.3,Iris-setosa\r", None),
    (b" 5.0 , 3.1,1.4,0.3,Iris-setosa", None),
    (b"+5,.5,1e2,3.,Iris-setosa", None),
    (b"5.0,3.1,1.4,0.3,", None),
    (b"5.0,3.1", "missing_fields"),
    (b"", "missing_fields"),
    (b"abc,3.1,1.4,0.3,Iris-setosa", "not_a_number"),
    (b"5.0,,1.4,0.3,Iris-setosa", "not_a_number"),
    (b'"6.3",2.9,4.6,1.0,Iris-versicolor', "not_a_number"),
    (b"5.0\t,3.1,1.4,0.3,Iris-setosa", "not_a_number"),
    (b"NaN,3.1,1.4,0.3,Iris-setosa", "not_finite"),
    (b"5.0,Infinity,1.4,0.3,Iris-setosa", "not_finite"),
    (b"5.0,3.1,1e39,0.3,Iris-setosa", "not_finite"),
    (b"\xff", "invalid_utf8"),
    (b"5.0,3.1,1.4,0.3,Iris-\xc3", "invalid_utf8"),
    (None, "null_value"),
    (b"5.0,3.1,1.4,0.3,Iris-setosa\r\r", None),
]


def test_reasons(spark):
    df = spark.createDataFrame([(0, i, p) for i, (p, _) in enumerate(PAYLOADS)], SCHEMA)
    reasons = {r["offset"]: r["reason"] for r in ops.message_rejects(df).collect()}
    good = {r["offset"]: r for r in ops.parse_measurement_messages(df).collect()}
    for i, (payload, expected) in enumerate(PAYLOADS):
        assert reasons.get(i) == expected, payload
        assert (i in good) == (expected is None)
    assert good[2]["class"] == "Iris-setosa"
    assert good[18]["class"] == "Iris-setosa\r"
    assert good[5]["class"] == ""
    assert good[4]["sepal_width"] == 0.5 and good[4]["petal_length"] == 100.0


def test_replay_segments(spark):
    files = spark.createDataFrame([
        ("a", "header\n1,2\r\n\n3,4\n"),
        ("b", ""),
        ("c", "only one line"),
        ("d", "h\nx"),
    ], "path string, content string")
    got = sorted((r["path"], r["seq"], bytes(r["value"])) for r in ops.replay_segments(files).collect())
    assert got == [("a", 1, b"1,2\r"), ("a", 2, b""), ("a", 3, b"3,4"), ("a", 4, b""), ("d", 1, b"x")]


def test_percent_text_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.03125,), (2 / 3,), (1.0,), (0.0,), (0.75,)], "r double")
    assert [r[0] for r in df.select(format_percent(F.col("r"))).collect()] == ["3.12", "66.67", "100.00", "0.00",
                                                                              "75.00"]


def _python_reason(payload):
    """The message rule written directly in Python: the first failing check, or None."""
    import re

    import numpy as np

    if payload is None:
        return "null_value"
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    if text.endswith("\r"):
        text = text[:-1]
    fields = text.split(",")
    if len(fields) < 5:
        return "missing_fields"
    raw = [f.strip(" ") for f in fields[:4]]
    number = r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)"
    if not all(re.fullmatch(number, r) for r in raw):
        return "not_a_number"
    with np.errstate(over="ignore"):
        values = [np.float32(float(r)) for r in raw]
    if not all(np.isfinite(v) for v in values):
        return "not_finite"
    return None


def test_random_payloads_follow_the_rule(spark):
    import random

    rng = random.Random(9)
    pieces = [b"5", b"3.1", b".5", b"1e3", b"-2", b"+7", b"NaN", b"Infinity", b"abc", b"1e40", b" ", b",",
              b",", b",", b"\r", b"Iris-setosa", b"", b"\xff", b"\xc3\xa9", b'"', b"\t"]
    payloads = [b"".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    payloads += [None]
    df = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)], SCHEMA)
    reasons = {r["offset"]: r["reason"] for r in ops.message_rejects(df).collect()}
    for i, p in enumerate(payloads):
        assert reasons.get(i) == _python_reason(p), p


def test_topic_round_trip(spark, tmp_path):
    import os

    from lumenflow.sources.topics import TOPIC_SCHEMA, read_topic_stream, write_topic
    from lumenflow.streaming.sinks import start_stream

    topic = os.path.join(str(tmp_path), "topic")
    msgs = spark.createDataFrame([(bytearray(b"a,b"),), (bytearray(b""),), (None,)], "value binary")
    write_topic(msgs.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
                            F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")), topic)
    out = os.path.join(str(tmp_path), "out")
    start_stream(read_topic_stream(spark, topic, schema=TOPIC_SCHEMA).select("value"),
                 os.path.join(str(tmp_path), "ck"), path=out, available_now=True).awaitTermination()
    got = sorted("null" if r["value"] is None else bytes(r["value"]).decode()
                 for r in spark.read.parquet(out).collect())
    assert got == ["", "a,b", "null"]
