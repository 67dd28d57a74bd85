"""Benchmark overlap against a search of every window in every text."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from lumenflow.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        of_item = words(item_text)
        size = min(window, len(of_item))
        windows = {tuple(of_item[i:i + size]) for i in range(len(of_item) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_random_texts_match_a_plain_search(spark):
    draw = random.Random(5)
    text = lambda n: "".join(draw.choice(["a", "B", "c", "É", "7"]) + draw.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(draw.randrange(12))) for i in range(30)] + [(7, "a a a a"), (40, None), (41, "...")]
    docs = [(i, text(draw.randrange(60))) for i in range(150)] + [(900, None), (901, ""), (902, "x " * 60_000 + items[3][1])]
    found = decontaminate.find_benchmark(
        spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), window=4).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {i: expected(t, items, 4) for i, t in docs}


def test_spans_point_into_the_original(spark):
    docs = spark.createDataFrame([(1, "É so: One -- TWO, three! end")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two three"), (5, "zwei")], "item_id long, text string")
    row = decontaminate.find_benchmark(docs, items, window=3).first()
    assert ["É so: One -- TWO, three! end"[s.start:s.end] for s in row.spans] == ["One -- TWO, three"]
    assert (row.n_hit, row.n_items) == (3, 0)
    assert decontaminate.find_benchmark(docs, items.limit(0)).first().contaminated is False
    assert decontaminate.find_benchmark(docs.limit(0), items).count() == 0


def test_a_benchmark_beyond_the_limit_is_refused(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "MAX_BENCHMARK_BYTES", 5)
    items = spark.createDataFrame([(1, "six by")], "item_id long, text string")
    with pytest.raises(ValueError, match="in parts"):
        decontaminate.find_benchmark(items.withColumnRenamed("item_id", "doc_id"), items)
