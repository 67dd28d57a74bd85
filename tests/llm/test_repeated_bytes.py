"""Repeated strings against a count of every string of the given length."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenflow.llm import jobs, repeated_bytes
from lumenflow.sources.tables import read_table


def expected(texts, length):
    bodies = [(i, (text or "").encode()) for i, text in texts]
    counts = Counter(body[at:at + length] for _, body in bodies for at in range(len(body) - length + 1))
    for doc_id, body in bodies:
        gone = np.zeros(len(body) + 2, bool)
        for at in range(len(body) - length + 1):
            if counts[body[at:at + length]] > 1:
                gone[at + 1:at + length + 1] = True
        left = bytes(b for b, g in zip(body, gone[1:]) if not g)
        yield doc_id, len(body), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()), hashlib.sha256(left).hexdigest()


def test_merging_finds_every_repeated_string():
    draw = random.Random(2)
    for length in (1, 2, 5, 8):
        pieces = [bytes(draw.choices(b"ab", k=draw.randrange(30))) for _ in range(9)]
        counts = Counter(p[i:i + length] for p in pieces for i in range(len(p) - length + 1))
        at, wanted = 0, []
        for piece in pieces:
            wanted += [at + i for i in range(len(piece) - length + 1) if counts[piece[i:i + length]] > 1]
            at += len(piece)
        assert repeated_bytes.repeated_starts(pieces, length).tolist() == wanted


@pytest.mark.parametrize("chunk", [64, 1 << 20])
def test_random_texts_match_a_plain_count(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeated_bytes, "CHUNK", chunk)
    monkeypatch.setattr(repeated_bytes, "MERGE_BYTES", 2_000)
    draw = random.Random(chunk)
    words = lambda n: " ".join(draw.choice(["a", "bé", "cdef", "日", "xy"]) + str(draw.randrange(9)) for _ in range(n))
    shared = [words(40) for _ in range(6)]
    texts = [(i, "".join(draw.choice([words(3), words(20), s[draw.randrange(30):], s[:draw.randrange(20, 200)]])
                         for s in draw.choices(shared, k=draw.randrange(5)))) for i in range(120)]
    texts += [(500, None), (501, ""), (502, "ab" * 700), (503, "x" * 39), (504, "x" * 45), (505, texts[3][1]), (505, texts[3][1])]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in texts], "doc_id long, text string, first int, core string")
    found = repeated_bytes.remove_repeated_bytes(docs.repartition(3), length=40)
    assert sorted(tuple(r)[:5] for r in found.collect()) == sorted(expected(texts, 40))
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).count() == 0


def test_given_documents_match_a_plain_count(spark, sf001):
    texts = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").collect()]
    assert sorted(tuple(r)[:5] for r in jobs.repeated_bytes(spark, sf001).collect()) == sorted(expected(texts, 400))


def test_a_passage_in_many_surroundings_is_parted_for_merging(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "MERGE_BYTES", 2_000)
    largest, merge = [], repeated_bytes._merged

    def merged(pieces, groups, length):
        largest.append(pieces.groupBy("core").agg(F.sum(F.octet_length("piece")).alias("n")).agg(F.max("n")).first()[0])
        return merge(pieces, groups, length)

    monkeypatch.setattr(repeated_bytes, "_merged", merged)
    draw = random.Random(5)
    letters = lambda n: "".join(draw.choices("abcdefgh", k=n))
    passage, ends = letters(60), [letters(12) for _ in range(9)]
    texts = [(i, letters(20) + draw.choice(ends)[draw.randrange(12):] + passage + draw.choice(ends)[:draw.randrange(12)] + letters(20))
             for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = repeated_bytes.remove_repeated_bytes(docs.repartition(3), length=40)
    assert sorted(tuple(r)[:5] for r in found.collect()) == sorted(expected(texts, 40))
    assert largest[0] <= 2_500
