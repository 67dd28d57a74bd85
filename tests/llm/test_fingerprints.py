"""Sketches of texts against plain sets of word sequences."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lumenflow.llm import fingerprints as fp


def shingles(text: str) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[max(0, i - 4):i + 1]) for i in range(len(words))}


def test_small_texts_are_exact(spark):
    texts = ["a b c d e f", "A  b\nc d e x", "", None, "one", "one", "a b c d e f a b c d e f"]
    rows = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id int, text string, sketch int")
    made = fp.fingerprint_texts(rows.drop("sketch"))
    assert {r.doc_id: r.n_shingles for r in made.collect()} == {i: len(shingles(text)) for i, text in enumerate(texts)}
    left, right = made.toDF("a", "x", "_a"), made.toDF("b", "y", "_b")
    pairs = left.join(right, F.col("a") <= F.col("b")).select("a", "b", fp.resemblance(F.col("x"), F.col("y")).alias("near"),
                                                             fp.containment(F.col("x"), F.col("y")).alias("within")).collect()
    for row in pairs:
        a, b = shingles(texts[row.a]), shingles(texts[row.b])
        assert row.near == (len(a & b) / len(a | b) if a | b else 1.0)
        assert row.within == (len(a & b) / len(a) if a else 1.0)


def test_large_texts_are_estimated_and_parts_merge(spark):
    draw = random.Random(7)
    words = [f"w{draw.randrange(5000)}" for _ in range(9000)]
    first, second = " ".join(words[:6000]), " ".join(words[3000:])
    rows = spark.createDataFrame([(1, first, "x"), (2, second, "x"), (3, first, "y"), (4, " ", "z")], "doc_id int, text string, source string")
    made = rows.select("*", fp.sketch(F.col("text")).alias("sketch"))
    one, two = (made.where(F.col("doc_id") == i).select(F.col("sketch").alias(f"s{i}")) for i in (1, 2))
    got = one.join(two).select(fp.resemblance(F.col("s1"), F.col("s2")).alias("near"), fp.containment(F.col("s1"), F.col("s2")).alias("within"),
                               fp.distinct_shingles(F.col("s1")).alias("n"), fp.merge_sketches(F.col("s1"), F.col("s2")).alias("both"),
                               (fp.from_text(fp.as_text(F.col("s1"))) == F.col("s1")).alias("same")).first()
    assert abs(got.near - 1 / 3) < 0.15 and abs(got.within - 1 / 2) < 0.2 and abs(got.n / 6000 - 1) < 0.3 and got.same
    groups = {r.source: r.sketch for r in fp.merge_groups(made, "source").collect()}
    assert groups["x"] == got.both and len(groups["x"]) == fp.SIZE and set(groups) == {"x", "y"}


def test_empty_table(spark):
    assert fp.fingerprint_texts(spark.createDataFrame([], "doc_id string, text string")).collect() == []
