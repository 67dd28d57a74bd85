"""The toxicity classifier on invented texts that it has not seen."""

from __future__ import annotations

import random

from lumenflow.llm import toxicity

#: Made-up insults, so that the test holds no real abuse.
INSULTS = ["grumblewort", "snivelbeak", "dunderclod"]


def texts(seed, n):
    draw = random.Random(seed)
    syllables = ["ta", "ri", "mon", "el", "ver", "so", "qui", "pa", "lor", "den"]
    for i in range(n):
        words = ["".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(draw.randrange(20, 200))]
        if toxic := i % 5 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        yield i, " ".join(words), int(toxic)


def test_held_out_texts_are_told_apart(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame(list(texts(1, 1000)), "doc_id long, text string, toxic int"))
    unseen = list(texts(2, 500))
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(
        spark.createDataFrame(unseen, "doc_id long, text string, score int"), model).collect()}
    right = sum((scored[i] >= 0.3) == bool(toxic) for i, _, toxic in unseen)
    assert right >= 0.95 * len(unseen)


def test_odd_texts_and_missing_classes(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 300_000), (3, "...")], "doc_id long, text string")
    for labels in ([], [("a", 1)], [("a", 1), ("b", 0), ("c", None), (None, 0), ("d", 7)]):
        model = toxicity.fit_toxicity(spark.createDataFrame(labels, "text string, toxic int"))
        scores = [r.score for r in toxicity.score_toxicity(docs, model).collect()]
        assert len(scores) == 4 and all(0 <= score <= 1 for score in scores)
