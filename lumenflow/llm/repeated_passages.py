"""Removing passages that an earlier document has already, by hashes of lines and sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.arrow import map_texts, slices
from lumenflow.llm.shipping import ship_package
from lumenflow.llm.words import FOLD
from lumenflow.operators.joins import look_up
from lumenflow.session import new_run_dir

#: A passage ends with a line, a paragraph or a sentence, whose stop may stand among quotes, brackets and other signs.
PASSAGE_END = re.compile(r"(?<![^\w\s])[^\w\s.!?]*+[.!?][^\w\s]*+\s+|\n+")


def passages(text: str) -> list[tuple[int, int, bytes, int]]:
    """Start, end, digest and number of words of each passage with words; together they cover the text."""
    cuts = [0, *(found.end() for found in PASSAGE_END.finditer(text)), len(text)]
    found = []
    for start, end in zip(cuts, cuts[1:]):
        if words := text[start:end].encode().translate(FOLD).split():
            found.append((start, end, xxhash.xxh3_128_digest(b" ".join(words)), len(words)))
    return found


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row for each document and digest that it has."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in slices(map(len, texts)):
                own = [{digest for _, _, digest, _ in passages(text)} for text in texts[start:end]]
                rows_of = np.repeat(np.arange(start, end), [len(digests) for digests in own])
                halves = np.frombuffer(b"".join(digest for digests in own for digest in digests), "<i8").reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows_of)), pa.array(halves[:, 0].copy()),
                                                  pa.array(halves[:, 1].copy())], names=["id", "high", "low"])

    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, high long, low long")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 10) -> DataFrame:
    """Each text without the passages that a document with a smaller id, or an earlier place of its own, has too.

    Passages are lines, cut at sentence ends, and are equal when their letters and digits agree,
    ASCII case aside. A run of repeated passages goes if it has ``min_words`` words or more, so
    common short sentences stay. Returns the id, the text that is left, the numbers of words and
    of words removed, and the removed runs as character offsets of the original.

    Null and empty texts stay empty. Rows that repeat an id count as one document, and a null id
    is never later than another. A digest's documents are only counted and compared by their
    smallest id, and what is known of common digests is broadcast, so one that a third of all
    documents share never meets in one task. Digests are made once and kept in the shared folder.
    """
    spark = docs.sparkSession
    ship_package(spark)
    made, folder = _digests(docs, id_col, text_col), new_run_dir(spark, "passages")
    made.write.parquet(folder)
    digests = spark.read.schema(made.schema).parquet(folder)
    firsts = digests.groupBy("high", "low").agg(F.min("id").alias("first"), F.count("*").alias("n_rows")).where("n_rows > 1")
    known = (look_up(digests, firsts, ["high", "low"], digests.count()).where("first < id")
             .groupBy("id").agg(F.collect_set(F.struct("high", "low")).alias("known")))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.join(known, "id", "left").select(F.col("id").alias(id_col), F.struct("text", "known").alias("row"))

    def work(found: list[dict]) -> dict[str, list]:
        kept, words, removed, spans = [], [], [], []
        for row in found:
            text, seen, runs = row["text"], set(), []
            if row["known"]:
                halves = np.array([(d["high"], d["low"]) for d in row["known"]], "<i8").tobytes()
                seen = {halves[at:at + 16] for at in range(0, len(halves), 16)}
            own = passages(text)
            follows = False
            for start, end, digest, n in own:
                if digest in seen:
                    if follows:
                        runs[-1] = (runs[-1][0], end, runs[-1][2] + n)
                    else:
                        runs.append((start, end, n))
                follows = digest in seen
                seen.add(digest)
            runs = [run for run in runs if run[2] >= min_words]
            edges = [0, *(edge for start, end, _ in runs for edge in (start, end)), len(text)]
            kept.append("".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            words.append(sum(n for *_, n in own))
            removed.append(sum(n for *_, n in runs))
            spans.append([{"start": start, "end": end} for start, end, _ in runs])
        return {"text": kept, "n_words": words, "n_removed": removed, "removed": spans}

    return map_texts(rows, id_col, "row", "text string, n_words long, n_removed long, "
                     "removed array<struct<start:int,end:int>>", work, empty=F.lit(None))
