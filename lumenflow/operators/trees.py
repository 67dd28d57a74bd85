"""Growing many decision trees at once, each level of all of them being one pass over the rows.

Features are cut into bins first, so rows with equal bins, label and fold are the same to every tree
and are counted together. Tasks add up these counts for the nodes that may still be split, the best
splits are found where the sums of a tree meet, and only the splits reach the driver. So the number
of jobs grows with the depth of the trees, not with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from lumenflow.operators.networks import total

SEED = 0
MAX_BINS = 32
#: Rows that are counted together at once.
CHUNK_ROWS = 1 << 20


@dataclass(frozen=True)
class Candidate:
    """A tree's impurity (``gini`` or ``entropy``) and greatest depth, and how many trees a forest has.

    Without ``n_trees`` it is a single tree that learns from every row once. Those of a forest learn from rows drawn
    with replacement, and where there are several, each split tries only some of the features.
    """

    impurity: str
    depth: int
    n_trees: int | None = None

    def draws(self) -> list[int]:
        """The draw of rows that each tree learns from; 0 is every row once."""
        return [0] if self.n_trees is None else list(range(1, self.n_trees + 1))


@dataclass
class Tree:
    """Nodes as arrays. A row goes from a node to ``left`` or, if its bin of ``feature`` is above ``cut``, to the next one.

    Node 0 is the root, and a ``left`` of 0 marks a leaf. Shallower trees are its first levels, so each node keeps the
    ``shares`` of its classes. ``open`` nodes may be split by one of the features that they have ``tried``.
    """

    fold: int
    impurity: str
    draw: int
    depth: int
    shares: np.ndarray
    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    cut: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    open: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    tried: np.ndarray = field(default_factory=lambda: np.zeros((1, 0), np.int32))

    def nodes(self, bins: np.ndarray, depth: int) -> np.ndarray:
        """The node of each row after ``depth`` steps."""
        at, rows = np.zeros(bins.shape[1], np.int32), np.arange(bins.shape[1])
        for _ in range(depth):
            left = self.left[at]
            at = np.where(left > 0, left + (bins[self.feature[at], rows] > self.cut[at]), at)
        return at

    def split(self, gains: np.ndarray, which: np.ndarray, cuts: np.ndarray, counts: np.ndarray) -> None:
        """Split the open nodes that gain by it; ``counts`` are the classes of each, and of its left and right part."""
        self.shares[self.open] = _shares(counts[:, 0])
        good = np.flatnonzero(gains > 1e-9 * counts[:, 0].sum(axis=1))
        nodes, first = self.open[good], len(self.left)
        self.feature[nodes], self.cut[nodes] = self.tried[good, which[good]], cuts[good]
        self.left[nodes] = first + 2 * np.arange(len(good))
        parts = counts[good, 1:].reshape(2 * len(good), counts.shape[-1])
        self.feature, self.cut, self.left = (np.append(own, np.zeros(len(parts), np.int32)) for own in (self.feature, self.cut, self.left))
        self.shares = np.vstack([self.shares, _shares(parts)])
        self.open = (first + np.flatnonzero((parts > 0).sum(axis=1) > 1)).astype(np.int32)


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def bin_bounds(rows: DataFrame, width: int) -> list[np.ndarray]:
    """For each feature the upper bounds of all bins but the last, which hold about equally many rows."""
    numbers = vector_to_array("features")
    columns = rows.select(*(numbers[i].alias(f"x{i}") for i in range(width)))
    found = columns.approxQuantile(columns.columns, [i / MAX_BINS for i in range(MAX_BINS)], 0.1 / MAX_BINS)
    return [np.unique(np.array(own, float)) for own in found]


def count_alike(blocks: RDD, bounds: list[np.ndarray], n_draws: int) -> RDD:
    """Distinct rows as columns of bins, label and fold, with how often each is there and in each draw with replacement."""
    def counted(number: int, part: Iterator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        random, waiting, size = np.random.default_rng([SEED, number]), [], 0

        def count() -> tuple[np.ndarray, np.ndarray]:
            rows = np.concatenate(waiting, axis=1)
            rows = rows[:, np.lexsort(rows)]
            starts = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)))
            n = np.diff(starts, append=rows.shape[1])
            # A row is drawn a Poisson number of times, and so are several alike, with the sum of their means.
            return rows[:, starts], np.vstack([n, *(random.poisson(n) for _ in range(n_draws))]).astype(np.int32)

        for folds, x, y in part:
            waiting.append(np.vstack([*(np.searchsorted(own, values) for own, values in zip(bounds, x)), y, folds]).astype(np.int32))
            size += len(y)
            if size >= CHUNK_ROWS:
                yield count()
                waiting, size = [], 0
        if size:
            yield count()

    few = blocks.coalesce(blocks.context.defaultParallelism)
    return few.mapPartitionsWithIndex(counted).persist(StorageLevel.MEMORY_AND_DISK)


def best_splits(counts: np.ndarray, impurity: str) -> tuple[np.ndarray, ...]:
    """The gain, feature and bin of each node's best split, and the classes of the node and of both parts.

    ``counts`` has the axes node, feature, bin and class.
    """
    def disorder(n: np.ndarray) -> np.ndarray:
        size = n.sum(axis=-1)
        if impurity == "gini":
            return size - (n * n).sum(axis=-1) / np.maximum(size, 1)
        return size * np.log(np.maximum(size, 1)) - (n * np.log(np.maximum(n, 1))).sum(axis=-1)

    left = counts.cumsum(axis=2)
    whole = left[:, :, -1:]
    gains = (disorder(whole) - disorder(left) - disorder(whole - left)).reshape(len(counts), -1)
    best, nodes = gains.argmax(axis=1), np.arange(len(counts))
    which, cuts = np.divmod(best, counts.shape[2])
    chosen = left[nodes, which, cuts]
    return gains[nodes, best], which, cuts, np.stack([whole[:, 0, 0], chosen, whole[:, 0, 0] - chosen], axis=1)


def grow(alike: RDD, trees: list[Tree], width: int, n_bins: int, classes: int) -> None:
    """Split the nodes of all trees, level by level, until none gains by it or has its tree's greatest depth."""
    # Those of forests try the same features whether or not single trees grow beside them.
    single, drawn = np.random.default_rng(SEED), np.random.default_rng(SEED)
    for depth in range(max(tree.depth for tree in trees)):
        growing = [(k, tree) for k, tree in enumerate(trees) if len(tree.open) and depth < tree.depth]
        if not growing:
            break
        for _, tree in growing:
            order = (drawn if tree.draw else single).permuted(np.tile(np.arange(width, dtype=np.int32), (len(tree.open), 1)), axis=1)
            tree.tried = order[:, :tree.tried.shape[1]]

        def counts(part: Iterator, growing=growing, depth=depth) -> Iterator[tuple[int, np.ndarray]]:
            chunks = list(part)
            for k, tree in growing if chunks else []:
                places, tries = np.full(len(tree.left), -1), tree.tried.shape[1]
                places[tree.open] = np.arange(len(tree.open))
                shape, found = (len(tree.open), tries, n_bins, classes), 0
                for rows, drawn in chunks:
                    used = np.flatnonzero((rows[-1] != tree.fold) & (drawn[tree.draw] > 0))
                    place = places[tree.nodes(rows[:, used], depth)]
                    used, place = used[place >= 0], place[place >= 0]
                    for i in range(tries):
                        at = ((place * tries + i) * n_bins + rows[tree.tried[place, i], used]) * classes + rows[-2, used]
                        found = found + np.bincount(at, drawn[tree.draw, used], minlength=int(np.prod(shape)))
                yield k, found.reshape(shape)

        impurities = [tree.impurity for tree in trees]
        sums = alike.mapPartitions(counts).reduceByKey(add)
        for k, found in sums.map(lambda own: (own[0], best_splits(own[1], impurities[own[0]]))).collect():
            trees[k].split(*found)


def cross_validated(rows: DataFrame, blocks: RDD, candidates: list[Candidate], num_folds: int, width: int,
                    classes: int) -> list[list[float]]:
    """Each candidate's accuracy on each fold, when grown on all other folds; NaN for a fold without rows.

    Candidates share trees: a shallow one is the top of a deep one, and a small forest the first trees of a large one.
    The bins are those of all ``rows``, of which ``blocks`` holds the numbers.
    """
    bounds = bin_bounds(rows, width)
    some = max(1, int(np.ceil(np.sqrt(width))))
    trees: dict[tuple, Tree] = {}

    def of(c: Candidate, fold: int) -> list[tuple]:
        """The keys of a candidate's trees."""
        return [(fold, c.impurity, draw, some if len(c.draws()) > 1 else width) for draw in c.draws()]

    for c in candidates:
        for fold in range(num_folds):
            for key in of(c, fold):
                tree = trees.setdefault(key, Tree(*key[:3], 0, np.zeros((1, classes)), tried=np.zeros((1, key[3]), np.int32)))
                tree.depth = max(tree.depth, c.depth)
    alike = count_alike(blocks, bounds, max(max(c.draws()) for c in candidates))
    try:
        grow(alike, list(trees.values()), width, max(map(len, bounds)) + 1, classes)

        def correct(rows: np.ndarray, drawn: np.ndarray) -> np.ndarray:
            found = np.zeros((len(candidates) + 1, num_folds))
            for fold in range(num_folds):
                own, n = rows[:, rows[-1] == fold], drawn[0, rows[-1] == fold]
                found[-1, fold] = n.sum()
                for i, c in enumerate(candidates):
                    votes = sum(trees[key].shares[trees[key].nodes(own, c.depth)] for key in of(c, fold))
                    found[i, fold] = n[votes.argmax(axis=1) == own[-2]].sum()
            return found

        *right, sizes = np.zeros((len(candidates) + 1, num_folds)) + total(alike, correct)
    finally:
        alike.unpersist()
    return [[float(n / size) if size else float("nan") for n, size in zip(row, sizes)] for row in right]
