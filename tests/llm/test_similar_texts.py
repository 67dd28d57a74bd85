"""Links between similar texts against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from lumenflow.llm import jobs, similar_texts
from lumenflow.llm.components import connected_components
from lumenflow.sources.tables import read_table


def expected(texts, size, percent):
    sets, parent = {}, {}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(size, len(words))
        sets[doc_id] = frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1) if width)
        parent[doc_id] = doc_id

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sorted((i, len(sets[i]), root(i)) for i in ids)


def edited(draw, words, share):
    return [draw.choice(["new", "other", "é", "x1"]) + str(draw.randrange(99)) if draw.random() < share else w for w in words]


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 1_000_000), (3, 90, 900), (5, 80, 900), (1, 60, 1_000_000)])
def test_all_links_are_found(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", block)
    draw = random.Random(percent + block)
    texts = [(1, None), (2, ""), (3, " \t"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "a a a a a a"), (8, "a a a"), (9, "a " * 9_000)]
    for family in range(25):
        words = [f"w{draw.randrange(300)}" for _ in range(draw.choice([4, 8, 12, 20, 60, 200]))]
        for _ in range(draw.randrange(1, 9)):
            words = edited(draw, words, draw.choice([0, 0.01, 0.02, 0.04]))
            texts.append((draw.randrange(10, 10**9), " ".join(words)))
    shared = " ".join(f"hot{i}" for i in range(60))
    texts += [(10**9 + i, shared + " " + " ".join(f"w{draw.randrange(9999)}" for _ in range(3))) for i in range(70)]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in texts], "doc_id long, text string, n int, component string")
    found = similar_texts.similar_texts(docs, shingle_words=size, percent=percent)
    assert sorted(map(tuple, found.collect())) == expected(texts, size, percent)


def test_blocks_of_one_group_are_compared_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", 500)
    words = " ".join(f"w{i}" for i in range(102))
    texts = spark.createDataFrame([(i, f"{words} x{i}") for i in range(60)], "own_id long, text string")
    candidates = texts.selectExpr("own_id", "own_id AS id", "own_id div 100000 AS component", "101L AS n")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():  # as with tables too large to broadcast
        spark.conf.set(name, value)
    try:
        links = similar_texts._links(texts, candidates, 3, 90).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert len({row.task for row in links}) > 4


def test_sets_give_no_more_signatures_than_links_need():
    for count in (40, 200, 1000):
        own = similar_texts.shingles(" ".join(f"w{i}" for i in range(count)), 5)
        levels = {similar_texts._level(len(own), 80), similar_texts._level(len(own) * 100 // 80, 80)}
        assert len(similar_texts.signatures(own, 80)) == len(levels) * (similar_texts.most_changes(len(own), 80) + 1)


def test_given_documents_match_all_pairs(spark, sf001):
    texts = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").collect()]
    assert sorted(map(tuple, jobs.near_copies(spark, sf001).collect())) == expected(texts, 3, 90)


def test_components_of_chains_and_empty_tables(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (200, 200), (3, 2)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)} | {(i, 100) for i in (100, 101, 102)}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_texts.similar_texts(empty).count() == 0
