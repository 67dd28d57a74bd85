"""Joining texts whose sets of word sequences are alike, exactly and without comparing all pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lumenflow.llm.arrow import slices
from lumenflow.llm.components import connected_components
from lumenflow.llm.shipping import ship_package
from lumenflow.llm.workers import keep_nothing
from lumenflow.operators.joins import COMMON_SHARE, look_up
from lumenflow.session import new_run_dir

LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))
#: Odd multipliers that spread hashes over 64 bits.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                   0xE7037ED1A0B428DB], np.uint64)
#: Shingles that one task compares at once.
BLOCK_SHINGLES = 500_000
#: One of so many nodes is in the sample that finds common marks.
SAMPLED = 64


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * SPREAD[0]
    return values ^ (values >> np.uint64(29))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct sequences of ``size`` words; a shorter text is one sequence."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.encode().translate(LOWER).split()), np.uint64)
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        total = _mixed(total + words[i:len(words) - width + 1 + i])
    return np.unique(total)


def most_changes(size: int, percent: int) -> int:
    """Shingles that only one of two linked texts may have, if the smaller one has ``size``."""
    return size * (100 - percent) // percent


def _level(size: int, percent: int) -> int:
    """Bits of a hash that deal the shingles of a text into parts, more parts than it may have changes."""
    return math.ceil(math.log2(1.15 * (most_changes(size, percent) + 1)))


def signatures(own: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set, one of which any linked set has too.

    Changes touch fewer parts than there are, so two linked sets agree in a whole part. Of its
    parts a set gives the largest, one more than it may have changes, and of equal ones the first.
    That is enough: only changed parts can come before the first part that survives, in both sets.
    """
    found = []
    for level in {_level(len(own), percent), _level(len(own) * 100 // percent, percent)}:
        part = (own >> np.uint64(64 - level)).astype(np.int64) if level else np.zeros(len(own), np.int64)
        counts = np.bincount(part, minlength=1 << level)
        sums = np.zeros(1 << level, np.uint64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        sums[part[starts]] = np.add.reduceat(own * SPREAD[1], starts)
        chosen = np.argsort(-counts, kind="stable")[:most_changes(len(own), percent) + 1]
        found.append(_mixed(sums[chosen] + chosen.astype(np.uint64) * SPREAD[2] + np.uint64(level + 1) * SPREAD[3]))
    return np.unique(np.concatenate(found))


def _described(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For each document its number of shingles, two hashes of the whole set, and its signatures."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_nothing()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in slices(map(len, texts)):
                sets = [shingles(text, size) for text in texts[start:end]]
                marks = [signatures(own, percent) if len(own) else own for own in sets]
                whole = np.array([[(own * SPREAD[k]).sum(dtype=np.uint64) for k in (4, 5)] for own in sets], np.uint64)
                ends = np.cumsum([0, *map(len, marks)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array([len(own) for own in sets], pa.int64()),
                     *(pa.array(whole[:, k].view(np.int64)) for k in (0, 1)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(marks).view(np.int64)))],
                    names=["id", "n", "first", "second", "marks"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n long, first long, second long, "
                                "marks array<long>")


def link_groups(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """A group number for each of the sets: linked sets of different sides, or all if there is one side, share it.

    For each set, the inverted lists of its rarest shingles are merged, just as many lists as a
    linked set cannot miss altogether. Sets found there that are not in its group yet are looked
    up in the long lists, or, if they are many, those lists are merged too.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    sides = sides[order]
    single = bool((sides == sides[0]).all())
    values, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owners = np.repeat(np.arange(len(order)), sizes)
    lists = owners[np.argsort(tokens, kind="stable")]
    bounds = np.concatenate(([0], np.cumsum(np.bincount(tokens, minlength=len(values)))))
    of_set = np.split(tokens, np.cumsum(sizes)[:-1])
    group = np.arange(len(order))
    for k, own in enumerate(of_set):
        low = int(np.searchsorted(sizes, math.ceil(sizes[k] * percent / 100)))
        if low >= k:
            continue
        own = own[np.argsort(bounds[own + 1] - bounds[own], kind="stable")]
        needed = math.ceil(sizes[k] * percent / 100)
        short, long = own[:len(own) - needed + 1], own[len(own) - needed + 1:]

        def merged(which: np.ndarray) -> np.ndarray:
            found = np.concatenate([lists[bounds[t]:bounds[t + 1]] for t in which] or [owners[:0]])
            return found[(found >= low) & (found < k)]

        found = np.bincount(merged(short) - low, minlength=1)
        others = np.flatnonzero(found) + low
        others = others[group[others] != group[k]]
        if not single:
            others = others[sides[others] != sides[k]]
        if len(others) > 50:
            overlap = np.bincount(merged(own) - low, minlength=k - low)[others - low]
            others = others[overlap * 100 >= percent * (sizes[others] + sizes[k] - overlap)]
            for other in others:
                if group[other] != group[k]:
                    group[group == group[other]] = group[k]
            continue
        sought = np.sort(long)
        for other in others:
            if group[other] == group[k]:
                continue
            at = np.searchsorted(of_set[other], sought)
            overlap = int(found[other - low]) + int((of_set[other][np.minimum(at, sizes[other] - 1)] == sought).sum())
            if overlap * 100 >= percent * (sizes[other] + sizes[k] - overlap):
                group[group == group[other]] = group[k]
    numbers = np.empty(len(order), np.int64)
    numbers[order] = group
    return numbers


def _met(marks: DataFrame, n_marks: int) -> DataFrame:
    """Edges from each ``node`` to the smallest one with the same ``mark``.

    Marks are many and most are unique, so they are shuffled only once. Those that a sample of the nodes shows to be
    common would meet in one task; they are at most ``1 / COMMON_SHARE``, and their smallest nodes are broadcast.
    """
    sample = marks.where(F.pmod(F.xxhash64("node"), F.lit(SAMPLED)) == 0).groupBy("mark").agg(F.count("*").alias("n_rows"))
    common = sample.where(F.col("n_rows") > max(8, n_marks * COMMON_SHARE / SAMPLED)).select("mark")
    hubs = F.broadcast(marks.join(F.broadcast(common), "mark").groupBy("mark").agg(F.min("node").alias("hub")))
    rest = marks.join(hubs, "mark", "left_anti").withColumn("hub", F.min("node").over(Window.partitionBy("mark")))
    return marks.join(hubs, "mark").unionByName(rest).where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))


def _links(texts: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges that join all linked texts of each candidate component, compared in blocks of bounded size.

    Texts are joined to the pairs of blocks they belong to, not to components, so that the pairs of a large component
    are spread over tasks.
    """
    weights = (texts.select("own_id").join(candidates, "own_id").groupBy("component")
               .agg(F.sum("n").alias("total"), (F.min("id") < F.max("id")).alias("several")).where("several"))
    split = weights.select("component", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    places = (candidates.join(split, "component").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "own_id"))
    rows = texts.join(places, "own_id").drop("own_id")
    kind = candidates.schema["id"].dataType

    def compare(table: pa.Table) -> pa.Table:
        keep_nothing()
        ids = table["id"].combine_chunks()
        sets = [shingles(text.as_py(), size) for text in table["text"]]
        groups = link_groups(sets, table["own"].to_numpy(), percent)
        _, first, of = np.unique(groups, return_index=True, return_inverse=True)
        return pa.table({"a": ids, "b": ids.take(pa.array(first[of]))})

    return rows.groupBy("component", "i", "j").applyInArrow(compare, StructType().add("a", kind).add("b", kind)).where("a <> b")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                  percent: int = 80) -> DataFrame:
    """The number of shingles of each text and the smallest id that links lead to from it.

    A text's shingles are its distinct sequences of ``shingle_words`` words, ASCII case aside;
    a shorter text is one sequence. Two texts are linked when they share at least ``percent``
    per cent of all shingles of both. A text without words has none and is linked to nothing.
    Null counts as empty, and rows that repeat an id count as one document with all their links. A text
    that has only null ids is linked to nothing but texts with an equal set.

    Texts with equal sets stand behind one number, and all links are found between numbers. The others meet if they have
    a signature in common, which no linked pair can lack, and only texts connected in this way
    are compared. A group of any size is compared block by block, within a task's memory, and
    texts that are joined already are not compared again.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    folder = new_run_dir(spark, "shingles")
    _described(texts, shingle_words, percent).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    described = spark.read.parquet(folder)
    sets = ["first", "second", "n"]
    # The first row with an id stands for all with an equal set. Each row's marks meet under its own number, so
    # they need not be shuffled to learn another.
    node = F.coalesce(F.min(F.when(F.col("id").isNotNull(), F.col("row"))), F.min("row"))
    numbered = described.where("n > 0").groupBy(*sets).agg(F.min("id").alias("id"), node.alias("node"))
    numbered.write.parquet(f"{folder}-sets")
    classes = spark.read.schema(numbered.schema).parquet(f"{folder}-sets")
    known = described.where("id IS NOT NULL")
    marks = known.select(F.col("row").alias("node"), F.explode("marks").alias("mark"))
    n_marks = known.agg(F.sum(F.size("marks"))).first()[0] or 0
    candidates = connected_components(_met(marks, n_marks), "candidates").join(classes.select(F.col("id").alias("own_id"), F.col("node").alias("id"), "n"), "id")
    links = _links(texts.withColumnRenamed("id", "own_id"), candidates, shingle_words, percent)
    found = connected_components(links, "links").withColumnRenamed("id", "node")
    grouped = classes.join(found, "node", "left").select(*sets, "id", F.coalesce("component", "node").alias("component"))
    least = grouped.groupBy("component").agg(F.min("id").alias("least"), F.count("*").alias("n_rows"))
    components = look_up(grouped, least, "component", classes.count()).select(*sets, "least")
    return (described.select("id", *sets).join(components, sets, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")))
