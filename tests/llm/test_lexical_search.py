"""Ranked search against scores computed text by text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from lumenflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c < "\x7f" else c for c in text or ""))


def plain_search(docs, queries, k=10):
    held = [(i, Counter(terms(text))) for i, text in docs]
    n_texts, total = sum(1 for _, t in held if t), sum(sum(t.values()) for _, t in held)
    df = Counter(term for _, t in held for term in t)
    rows = []
    for item, text in queries:
        scores = []
        for i, own in held:
            if not own:
                continue
            m = 25 + 75 * sum(own.values()) * n_texts // total
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in terms(text) if t in own)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        rows += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def test_equals_scores_of_all_texts(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "naïve", "7"]
    docs = [(i, " ".join(draw.choices(words, [1 / (j + 1) for j in range(len(words))], k=draw.randrange(40)))) for i in range(900)]
    docs += [(i, docs[5][1]) for i in range(1500, 1530)] + [(1600, None), (1601, ""), (1602, "-- !"), (None, "w1 w2 w3"), (1603, "w50 " * 3000)]
    queries = [(i, " ".join(draw.choices(words, k=12))) for i in range(30)] + [(90, docs[5][1]), (91, None), (92, "unknown"), (93, "W50, w50!")]
    docs_df = spark.createDataFrame([(i, text, 1, 2) for i, text in docs], "doc_id long, text string, rank int, _score int").repartition(2)
    found = lexical_search.search_texts(docs_df, spark.createDataFrame(queries, "item_id int, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(docs, queries)


def test_several_passes_and_string_ids(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 12)
    docs = spark.createDataFrame([("a", "red fox"), ("b", "red red fox"), ("c", "blue")], "name string, body string")
    queries = spark.createDataFrame([("q1", "red fox", 0), ("q2", "blue sky", 0), ("q2", "blue sky", 0)], "q string, body string, name int")
    rows = lexical_search.search_texts(docs, queries, 1, "name", "body", "q", "body").collect()
    assert sorted((r.q, r.rank, r.name) for r in rows) == [("q1", 1, "b"), ("q2", 1, "c"), ("q2", 1, "c")]


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id int, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical_search.search_texts(none, one).collect() == []
    assert lexical_search.search_texts(one.toDF("doc_id", "text"), none.toDF("item_id", "text")).collect() == []
