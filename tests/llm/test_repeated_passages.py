"""Repeated passages against a plain walk through all documents in order of their ids."""

from __future__ import annotations

import random
import re

from lumenflow.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, known int, high string"


def expected(texts, min_words):
    seen, answers = set(), {}
    for doc_id, text in sorted(texts, key=lambda row: row[0]):
        kept, run, answer = set(seen), [], ""
        parts = re.findall(r".*?(?:(?<=[.!?])\s+|\n+|\Z)", text or "", re.DOTALL)
        for part in [*parts, None]:
            words = tuple(re.findall(r"[a-z0-9\x80-\U0010ffff]+", part.lower())) if part else ()
            if words and words in kept:
                run.append(part)
                continue
            if part and not words and run:
                run.append(part)
                continue
            if len(re.findall(r"[a-z0-9\x80-\U0010ffff]+", "".join(run).lower())) < min_words:
                answer += "".join(run)
            run, answer = [], answer + (part or "")
            kept.add(words)
        seen |= kept
        answers[doc_id] = answer
    return answers


def test_random_texts_match_a_plain_walk(spark):
    draw = random.Random(8)
    sentences = [" ".join(draw.choices(["One", "two", "é", "4"], k=draw.randrange(1, 7))) + "." for _ in range(60)]
    texts = [(i, "".join(draw.choice(sentences) + draw.choice([" ", "\n", "\n\n"]) for _ in range(draw.randrange(14))))
             for i in draw.sample(range(1000), 200)]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in texts], SCHEMA).repartition(4)
    found = {r.doc_id: r for r in remove_repeated_passages(docs, min_words=6).collect()}
    assert {i: r.text for i, r in found.items()} == expected(texts, 6)
    for doc_id, text in texts:
        row = found[doc_id]
        assert sum(s.end - s.start for s in row.removed) == len(text) - len(row.text)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(40_000)) + "."
    rows = [(1, None), (2, ""), (3, "...\n\n"), (4, long), (5, f"Before it\n{long.upper()} After."), (6, "a b. a b."), (6, "a b. a b.")]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in rows], SCHEMA)
    found = sorted((r.doc_id, r.text if r.doc_id != 4 else "", r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert found == [(1, "", 0), (2, "", 0), (3, "...\n\n", 0), (4, "", 0), (5, "Before it\nAfter.", 40_000),
                     (6, "a b. a b.", 0), (6, "a b. a b.", 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_a_sentence_may_end_with_closing_signs(spark):
    shared = "(One two three four five six seven eight nine ten eleven.)"
    rows = [(1, f"He came. {shared} Then he left."), (2, f"She came. {shared} Later she stayed."), (3, "." * 200_000)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == dict(rows) | {2: "She came. Later she stayed."}
