"""Exact duplicates of texts, found with DataFrame operations alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32) -> DataFrame:
    """For each row, the row that stays for its text, the group's size and the text's SHA-256.

    Texts are equal when they agree after ASCII white space is deleted; null counts as empty.
    Of equal texts the longest original stays, then the smallest id. Rows that repeat both an
    id and a text get the same answer. An empty table gives an empty result.

    Equal texts first combine within each task, then within one of ``salts`` parts of their
    group, then across the parts, and each step groups by the whole text. So a text held by a
    third of all rows never meets in one task. Rows find their group again by the digest, a
    second hash and the length of the text they were grouped by.
    """
    body = without_white_space(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("id"), F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
        body.alias("body"), F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts)).cast("int").alias("salt"),
    ).select("id", "chars", "body", "salt", F.sha2("body", 256).alias("digest"),
             F.xxhash64("body").alias("check"), F.octet_length("body").alias("bytes"))
    key = ["digest", "check", "bytes"]
    best = F.min(F.struct((-F.col("chars")).alias("rank"), F.col("id"))).alias("best")
    parts = rows.groupBy(*key, "salt", "body").agg(best, F.count("*").alias("n"))
    groups = parts.groupBy(*key, "body").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"),
                                             F.collect_set("salt").alias("salts"))
    winners = groups.select(*key, F.col("best.id").alias("keep_id"), "group_size", F.explode("salts").alias("salt"))
    return (rows.select("id", *key, "salt").join(winners, [*key, "salt"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")))


EXACT_DUPLICATES_SQL = r"""
WITH bodies AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY body ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY body ORDER BY chars DESC, doc_id) AS kept,
       sha256(body) AS text_sha256
FROM bodies
"""
