"""Ranked search for words: the texts with the highest scores for each query, found exactly with ball trees.

A term is a run of letters, digits and non-ASCII characters, A to Z in lower case. Its weight is
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for ``N`` texts with terms, ``df`` of which have it.
With ``m = 100 - 75 + (75 * n * N) div L`` for a text of ``n`` terms out of ``L`` in all, a term that
occurs ``tf`` times adds its weight times ``(10**9 * tf) div (1000 * tf + 8 * m)`` to the text's score,
as often as the query has it. All but the logarithm is whole-number arithmetic, so scores are exact.

A score is an inner product of a query and a text, both sparse vectors over the terms of the queries.
Each task puts a few thousand texts at a time into a tree of balls. By Cauchy and Schwarz, no text of a
ball scores more than its centre does, plus the radius times the length of the query. A query opens the
balls with the highest bounds first and stops when none can change its result.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lumenflow.llm.arrow import map_texts
from lumenflow.llm.words import folded_words
from lumenflow.session import new_run_dir

#: Text of the queries that travel to the workers at once; more are searched in several passes.
QUERY_BYTES = 4 << 20
#: Texts that are scored one by one.
LEAF = 48
#: What rounding may take from a bound, relative to it; sums of a million products lose far less.
SLACK = 1e-6


class Texts:
    """Sparse vectors one after the other: those from ``starts[i]`` to ``starts[i + 1]`` belong to text ``i``."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.starts, self.terms, self.values = starts, terms, values

    def take(self, chosen: np.ndarray) -> Texts:
        sizes = np.diff(self.starts)[chosen]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[chosen] - starts[:-1], sizes) + np.arange(starts[-1])
        return Texts(starts, self.terms[at], self.values[at])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of every text with one vector. No text is empty."""
        return np.add.reduceat(self.values * dense[self.terms], self.starts[:-1])


class Ball:
    """Texts around a centre: ``terms`` and ``centre`` are its sparse vector; a leaf has texts, others two parts."""

    def __init__(self, stretched: Texts, exact: Texts, rows: np.ndarray, space: np.ndarray):
        size = len(rows)
        self.terms, where = np.unique(stretched.terms, return_inverse=True)
        self.centre = np.bincount(where, stretched.values) / size
        lengths = np.add.reduceat(stretched.values**2, stretched.starts[:-1])
        space[self.terms] = self.centre
        from_centre = lengths - 2 * stretched.times(space) + self.centre @ self.centre
        self.radius = math.sqrt(max(from_centre.max(), 0) + SLACK * lengths.max())
        self.parts, self.rows, self.exact = [], rows, exact
        if size > LEAF and self.radius > 0:
            # Two texts far apart pull the others to their sides; halves of equal size keep the tree shallow.
            sides = []
            for far in (from_centre.argmax(), None):
                far = (lengths - 2 * sides[0]).argmax() if far is None else far
                one = stretched.take(np.array([far]))
                space[self.terms] = 0
                space[one.terms] = one.values
                sides.append(stretched.times(space))
            space[self.terms] = 0
            order = np.argsort(sides[0] - sides[1], kind="stable")
            self.exact = None
            for half in (np.sort(order[:size // 2]), np.sort(order[size // 2:])):
                self.parts.append(Ball(stretched.take(half), exact.take(half), rows[half], space))
        space[self.terms] = 0

    def bound(self, query: Query) -> float:
        """At least the score of every text inside."""
        at = np.minimum(np.searchsorted(self.terms, query.terms), len(self.terms) - 1)
        inside = np.where(self.terms[at] == query.terms, self.centre[at], 0.0) @ query.stretched
        return (inside + self.radius * query.length) * (1 + SLACK) + 1


class Query:
    """A query's terms with weights, whole ones and ones divided by how far the terms are stretched, and its best texts."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, stretch: np.ndarray):
        self.terms, self.weights = terms, weights
        self.stretched = weights / stretch[terms]
        self.length = math.sqrt(self.stretched @ self.stretched)
        self.best: list[tuple] = []

    def search(self, root: Ball, keys: list, k: int, space: np.ndarray) -> None:
        """Let the texts below ``root`` compete for the best ``k``; ``keys`` decides between equal scores."""
        space[self.terms] = self.weights
        opened, turn = [(-root.bound(self), 0, root)], 0
        while opened:
            bound, _, ball = heapq.heappop(opened)
            least = -self.best[-1][0] if len(self.best) == k else 1
            if -bound < least:
                break
            for part in ball.parts:
                turn += 1
                heapq.heappush(opened, (max(bound, -part.bound(self)), turn, part))
            if not ball.parts:
                scores = ball.exact.times(space)
                good = np.flatnonzero(scores >= least)
                if len(good):
                    found = zip((-scores[good]).tolist(), (keys[row] for row in ball.rows[good]), strict=True)
                    self.best = heapq.nsmallest(k, [*self.best, *found])
        space[self.terms] = 0


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _search_part(docs: DataFrame, queries: DataFrame, k: int, id_col: str, text_col: str, query_id: str, query_text: str) -> DataFrame:
    """``_query``, ``_id``, ``_score`` of up to ``k`` candidates from each task, and all queries' own ids."""
    wanted = [(row[0], Counter(folded_words(row[1] or ""))) for row in queries.select(query_id, query_text).collect()]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in wanted))))}

    def occurrences(texts: list[str]) -> dict[str, list]:
        out: dict[str, list] = {"_n": [], "_terms": [], "_times": []}
        for text in texts:
            words = folded_words(text)
            known = Counter(map(vocabulary.get, words))
            known.pop(None, None)
            for name, value in zip(out, (len(words), list(known), list(known.values())), strict=True):
                out[name].append(value)
        return out

    spark = docs.sparkSession
    folder = new_run_dir(spark, "search")
    own = docs.select(F.struct(F.col(id_col).alias("id")).alias("_row"), F.col(text_col).alias("_text"))
    map_texts(own, "_row", "_text", "_n long, _terms array<int>, _times array<long>", occurrences).write.parquet(folder)
    index = spark.read.parquet(folder)
    n_texts, n_terms = index.where("_n > 0").agg(F.count("*"), F.coalesce(F.sum("_n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select(F.explode("_terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    # Stretching a term in the texts and shrinking it in the queries changes no product. Bounds are tightest
    # where terms that are heavy in queries and rare in texts are long.
    stretch = np.sqrt(np.maximum(weights, 1) / np.sqrt(np.maximum(holders, 1) / max(n_texts, 1)))
    items = []
    for number, (_, terms) in enumerate(wanted):
        at = np.array(sorted(vocabulary[term] for term in terms if weights[vocabulary[term]]), np.int64)
        names = {vocabulary[term]: n for term, n in terms.items()}
        if len(at):
            items.append((number, at, weights[at] * np.array([names[i] for i in at.tolist()], np.int64)))
    schema = StructType([StructField("_query", IntegerType()), StructField("_row", own.schema["_row"].dataType), StructField("_score", LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(number, Query(at, own, stretch)) for number, at, own in items]
        whole, real = np.zeros(len(vocabulary), np.int64), np.zeros(len(vocabulary))
        for batch in batches:
            ids = [row["id"] for row in batch.column(0).to_pylist()]
            sizes = batch.column(2).value_lengths().to_numpy()
            length = np.repeat(batch.column(1).to_numpy(), sizes)
            terms, times = _flat(batch.column(2)).astype(np.int64), _flat(batch.column(3))
            m = 100 - 75 + 75 * length * n_texts // max(n_terms, 1)
            rows = np.flatnonzero(sizes)
            if not len(rows):
                continue
            starts = np.concatenate([[0], np.cumsum(sizes[rows])])
            exact = Texts(starts, terms, 1_000_000_000 * times // (1000 * times + 8 * m))
            root = Ball(Texts(starts, terms, exact.values * stretch[terms]), exact, rows, real)
            keys = [(value is None, value) if value is not None else (True, 0) for value in ids]
            for _, query in asked:
                query.search(root, keys, k, whole)
        found = [(number, {"id": None if key[0] else key[1]}, -score) for number, query in asked for score, key in query.best]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, arrow, strict=True)], names=arrow.names)

    # Only bounded rows of each task travel on: k for each query.
    candidates = index.select("_n", "_terms", "_times", "_row").select("_row", "_n", "_terms", "_times").mapInArrow(run, schema)
    names = spark.createDataFrame([(i, (value,)) for i, (value, _) in enumerate(wanted)],
                                  StructType([StructField("_query", IntegerType()), StructField("_item", StructType([queries.schema[query_id]]))]))
    place = F.row_number().over(Window.partitionBy("_query").orderBy(F.desc("_score"), F.asc_nulls_last("_row.id")))
    best = candidates.withColumn("rank", place).where(F.col("rank") <= k)
    return best.join(F.broadcast(names), "_query").select(F.col("_item")[query_id].alias(query_id), "rank", F.col("_row.id").alias(id_col),
                                                          F.col("_score").alias("score"))


def search_texts(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                 query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_id``, ``rank``, ``id_col`` and ``score`` of the ``k`` texts with the highest scores for each query.

    Equal scores are ranked by ascending id, null ids last. Only scores above 0 count, so a query without a
    known term has no rows. Repeated rows, of texts or queries, are ranked each. Queries go to every worker,
    about ``QUERY_BYTES`` of them at a time, against all texts each time.
    """
    passes = 1 + (queries.agg(F.sum(F.octet_length(query_text))).first()[0] or 0) // QUERY_BYTES
    found = None
    for turn in range(passes):
        part = queries if passes == 1 else queries.where(F.pmod(F.xxhash64(query_id, query_text), F.lit(passes)) == turn)
        best = _search_part(docs, part, k, id_col, text_col, query_id, query_text)
        found = best if found is None else found.union(best)
    return found
