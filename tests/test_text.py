"""Line and word statistics on hand-built files, including blank, CR and no-break-space lines."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from lumenflow.operators import text as ops
from lumenflow.operators.joins import look_up
from lumenflow.functions.text import newline_segments
from lumenflow.plans import text as jobs
from lumenflow.sources import text_files

LINES_SCHEMA = "path string, line_no bigint, value string, eol string"


def file_rows(path: str, content: str, first_line_no: int = 0) -> list[tuple]:
    """Split file content into (path, line_no, value, eol) rows the way the line table stores files."""
    rows, pos, n = [], 0, first_line_no
    while pos < len(content):
        end = pos
        while end < len(content) and content[end] not in "\r\n":
            end += 1
        if end == len(content):
            rows.append((path, n, content[pos:], ""))
            break
        eol = "\r\n" if content.startswith("\r\n", end) else content[end]
        rows.append((path, n, content[pos:end], eol))
        pos = end + len(eol)
        n += 1
    return rows


# (content, lines, LF segments, words, mean words per line)
CASES = [
    ("", 0, 1, 0, float("nan")),
    ("a b\nc", 2, 2, 3, 1.5),
    ("a b\nc\n", 2, 3, 3, 1.5),
    ("\n\n", 2, 3, 0, 0.0),
    ("a\r\nb\r\n", 2, 3, 2, 1.0),
    ("  a \t b  ", 1, 1, 2, 2.0),
    ("a\xa0b", 1, 1, 2, 2.0),
    ("x​y z　w", 1, 1, 3, 3.0),
    ("one\rtwo\rthree", 3, 1, 3, 1.0),
]


def _one_file(spark, content):
    return spark.createDataFrame(file_rows("f.txt", content), LINES_SCHEMA)


def test_line_and_word_rules(spark):
    for content, n_lines, n_segments, n_words, mean in CASES:
        lines = _one_file(spark, content)
        assert ops.line_count(lines).first()["n_lines"] == n_lines, content
        got_mean = ops.mean_words_per_line(lines).first()["avg_words"]
        assert (math.isnan(got_mean) and math.isnan(mean)) or got_mean == mean, content
        assert ops.word_count(lines).agg(F.sum("n")).first()[0] in (n_words, None if n_words == 0 else -1)
        if n_lines:
            stats = ops.file_line_stats(lines).first()
            assert (stats["n_lines"], stats["n_segments"], stats["n_words"]) == (n_lines, n_segments, n_words)
            rebuilt = ops.reconstruct_files(lines).first()
            assert rebuilt["text"] == content and rebuilt["n_chars"] == len(content)
        seg = spark.createDataFrame([(content,)], "t string").select(newline_segments("t")).first()[0]
        assert seg == n_segments


def test_words_agree_with_python_split(spark):
    rng = random.Random(7)
    alphabet = ["a", "B", "é", "中", "\U0001F600", ",", "​", "\x01", " ", "\t", "\n", "\x0b",
                "\x0c", "\r", "\x1c", "\x1f", "\x85", "\xa0", " ", " ", " ", " ", " ",
                " ", " ", " ", "　", "᠎", "﻿"]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(800)]
    rows = [("p", i, v, "\n") for i, v in enumerate(values)]
    got = {r["line_no"]: r["n_words"] for r in ops.words_per_line(spark.createDataFrame(rows, LINES_SCHEMA)).collect()}
    assert all(got[i] == len(v.split()) for i, v in enumerate(values))
    words = ops.word_count(spark.createDataFrame(rows, LINES_SCHEMA)).collect()
    expected = {}
    for v in values:
        for w in v.split():
            expected[w] = expected.get(w, 0) + 1
    assert {r["word"]: r["n"] for r in words} == expected


def test_partials_merge_to_the_global_mean(spark):
    rows = (file_rows("a", "x y z\n\nq") + file_rows("b", "  \n w w w w") + file_rows("c [1]", "é"))
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    per_file = ops.mergeable_word_mean_by_file(lines)
    merged = ops.merge_word_totals(per_file).first()
    assert merged["avg_words"] == ops.mean_words_per_line(lines).first()["avg_words"]
    halves = ops.merge_word_totals(per_file.where("path = 'a'")).unionByName(
        ops.merge_word_totals(per_file.where("path <> 'a'")))
    assert ops.merge_word_totals(halves.drop("avg_words")).first()["avg_words"] == merged["avg_words"]


def test_reconstruct_spans_many_pieces(spark):
    content = "".join(f"line {i}" + ("\r\n" if i % 3 else "\n") for i in range(-50, 250))
    lines = spark.createDataFrame(file_rows("big", content, first_line_no=-50), LINES_SCHEMA)
    assert ops.reconstruct_files(lines, piece_lines=16).first()["text"] == content


def test_text_reader_and_line_writer(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("a b\n\nc\r\nd")
    lines = text_files.read_lines(spark, folder)
    assert lines.count() == 4
    whole = text_files.read_whole_files(spark, folder).first()
    assert whole["text"] == "a b\n\nc\r\nd"
    text_files.write_lines(ops.line_count(lines), "n_lines", os.path.join(scratch, "out"))
    assert spark.read.text(os.path.join(scratch, "out")).first()["value"] == "4"


def test_word_count_files(spark, scratch):
    # A table of made-up lines with quotes, commas and control characters inside words.
    data = os.path.join(scratch, "tables")
    os.makedirs(data)
    rows = file_rows("p", 'he said "hi", ok\n\x01odd\x02 a,b "" ,\n')
    spark.createDataFrame(rows, LINES_SCHEMA).write.parquet(os.path.join(data, "text_lines.parquet"))
    many = os.path.join(scratch, "many")
    single = os.path.join(scratch, "single")
    result = jobs.word_count(spark, data, many)
    jobs.word_count_single_file(spark, data, single)
    parts = [f for f in os.listdir(single) if f.startswith("part-")]
    assert len(parts) == 1
    back = text_files.read_csv_pairs(spark, single, "word string, n bigint")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, result.collect()))
    assert sorted(map(tuple, text_files.read_csv_pairs(spark, many, "word string, n bigint").collect())) == \
        sorted(map(tuple, result.collect()))


def test_line_stream_over_text_files(spark, scratch):
    from lumenflow.streaming import text as st

    folder = os.path.join(scratch, "uploads")
    os.makedirs(folder)
    for name, content in (("a.txt", "x y\n\nz"), ("b c.txt", "one\r\ntwo\r\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    out, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    st.start_line_counts(text_files.read_lines_stream(spark, folder), out, ck).awaitTermination()
    got = {os.path.basename(r["path"]).replace("%20", " "): r["n_lines"]
           for r in st.read_line_counts(spark, out).collect()}
    assert got == {"a.txt": 3, "b c.txt": 2}


def test_sql_over_views(spark):
    from lumenflow.sources.tables import sql_over_views

    df = spark.createDataFrame([(1, None), (2, "a")], "id int, c string")
    out = sql_over_views(spark, "SELECT id FROM rows_seen WHERE c IS NOT NULL", rows_seen=df)
    assert [r["id"] for r in out.collect()] == [2]


def test_collocations_of_common_and_rare_words(spark):
    lines = [None, "", "  ", "one", "a b", "a b", "a b \x1cc", "b\u200b a", "the The, the the"] + [f"the w{i} of w{i + 1}" for i in range(400)]
    counts = Counter(pair for line in lines for pair in itertools.pairwise((line or "").split()))
    firsts, seconds = Counter(), Counter()
    for (first, second), n in counts.items():
        firsts[first] += n
        seconds[second] += n
    pairs = ops.word_pairs(spark.createDataFrame([(line,) for line in lines], "value string")).cache()
    found = {(r.first, r.second): (r.n, r.score) for r in ops.word_collocations(pairs).collect()}
    assert {pair: n for pair, (n, _) in found.items()} == counts
    assert ops.word_pairs(spark.createDataFrame([], "value string")).count() == 0
    for (first, second), (n, score) in found.items():
        assert math.isclose(score, n * math.log(n * counts.total() / (firsts[first] * seconds[second])), abs_tol=1e-9)


def test_look_up_finds_the_same_facts_for_any_share(spark):
    rows = spark.createDataFrame([("often", i) for i in range(50)] + [("twice", 1), ("twice", 1), (None, 2), ("unknown", 3)], "k string, v int")
    facts = spark.createDataFrame([("often", 50, "x"), ("twice", 2, "y"), (None, 1, "z")], "k string, n_rows long, fact string")
    want = Counter({("often", i, "x"): 1 for i in range(50)} | {("twice", 1, "y"): 2})
    for share in (0.0, 1e-5, 0.1, 1.0):
        assert Counter(map(tuple, look_up(rows, facts, "k", rows.count(), common_share=share).collect())) == want
