"""Exact duplicates against a plain grouping in Python and against SQL."""

from __future__ import annotations

import hashlib

from lumenflow.llm import exact_dedup, jobs
from tests.oracle import duckdb_over

SCHEMA = "doc_id long, text string, digest string, salt int, n long"


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault("".join((text or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"})), []).append(
            (-len(text or ""), doc_id))
    answers = []
    for body, members in groups.items():
        keep = min(members)[1]
        answers += [(doc_id, keep, len(members), doc_id == keep, hashlib.sha256(body.encode()).hexdigest())
                    for _, doc_id in members]
    return sorted(answers)


def test_odd_texts_match_a_plain_grouping(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a b"), (5, "ab"), (6, "a b"), (7, "a b"), (8, "A b"),
            (9, "x " * 50_000), (10, "x" * 50_000), (11, "\x1cab"), (12, "日本 語"), (13, "日本語")]
    rows += [(100 + i, "copy of one text") for i in range(500)]
    docs = spark.createDataFrame([(i, text, "x", 1, 2) for i, text in rows], SCHEMA)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "", 0, 0)] * 2 + [(2, "a ", "", 0, 0)], SCHEMA)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {(1, 2, 3), (2, 2, 3)} and len(found) == 3
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_plan_has_no_python(spark, sf001):
    plan = jobs.exact_copies(spark, sf001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_matches_sql(spark, sf01):
    wanted = duckdb_over(sf01).execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, jobs.exact_copies(spark, sf01).collect())) == sorted(wanted)
