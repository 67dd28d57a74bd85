"""Training many small classifiers at once, each step of all of them being one pass over the rows.

A classifier is a feed-forward network with a softmax on top; one without hidden layers is a
multinomial logistic regression. Tasks add up losses and gradients over their rows, and only these
sums reach the driver, where every model takes its next step. So the number of jobs doesn't
grow with the number of models.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from lumenflow.llm.shipping import ship_package

MAX_STEPS = 100
TOLERANCE = 1e-6

Search = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]


def fold_blocks(rows: DataFrame) -> RDD:
    """Blocks of rows as arrays ``folds, features, labels``, features first, kept for many passes and dealt over all cores."""
    ship_package(rows.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                parts = [np.ascontiguousarray(x.T), *(batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))]
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()]) for part in parts], names=["x", "y", "folds"])

    def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        y = np.frombuffer(row.y, np.int32)
        return np.frombuffer(row.folds, np.int32), np.frombuffer(row.x).reshape(-1, len(y)), y

    cores = rows.sparkSession.sparkContext.defaultParallelism
    numbers = rows.select(vector_to_array("features").alias("x"), F.col("label").cast("int").alias("y"), F.col("fold").cast("int"))
    dealt = numbers.repartition(cores) if numbers.rdd.getNumPartitions() < cores else numbers.coalesce(4 * cores)
    return dealt.mapInArrow(pack, "x binary, y binary, folds binary").rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def total(blocks: RDD, work: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | float:
    """The sum of what ``work`` returns for each block; a task sends one sum."""
    def add(part: Iterator) -> Iterator[np.ndarray]:
        found = None
        for block in part:
            own = work(*block)
            found = own if found is None else found + own
        if found is not None:
            yield found

    return sum(blocks.mapPartitions(add).collect())


def _layers(weights: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """The matrix of each layer, whose last column is added to the inputs' sums."""
    ends = np.cumsum([(n + 1) * m for n, m in zip(sizes, sizes[1:])])
    return [part.reshape(m, n + 1) for part, n, m in zip(np.split(weights, ends[:-1]), sizes, sizes[1:])]


def _outputs(layers: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    """The inputs, then each layer's outputs: those of hidden layers between 0 and 1, the last ones unbounded."""
    found = [x]
    for layer in layers:
        if len(found) > 1:
            found[-1] = 0.5 * (1 + np.tanh(0.5 * found[-1]))
        found.append(layer[:, :-1] @ found[-1] + layer[:, -1:])
    return found


def loss_and_gradient(weights: np.ndarray, sizes: list[int], x: np.ndarray, y: np.ndarray, used: np.ndarray) -> np.ndarray:
    """The summed cross-entropy of the labels of ``used`` rows, followed by its gradient."""
    layers, at = _layers(weights, sizes), np.arange(len(y))
    *inputs, scores = _outputs(layers, x)
    scores -= scores.max(axis=0)
    chosen = scores[y, at]
    error = np.exp(scores)
    sums = error.sum(axis=0)
    loss = (np.log(sums) - chosen) @ used
    error *= used / sums
    error[y, at] -= used
    gradient = []
    for layer, given in zip(reversed(layers), reversed(inputs)):
        gradient.append(np.column_stack([error @ given.T, error.sum(axis=1)]).ravel())
        if given is not x:
            error = (layer[:, :-1].T @ error) * given * (1 - given)
    return np.concatenate([[loss], *reversed(gradient)])


def minimise(x: np.ndarray, l1: np.ndarray, memory: int = 10) -> Search:
    """Yield points, be sent the value and gradient there, and return the lowest point of that function plus ``l1 * |x|``.

    This is the orthant-wise quasi-Newton method: L-BFGS that doesn't let a penalised weight change its sign in one step.
    """
    value, gradient = yield x
    value += l1 @ np.abs(x)
    values, pairs = [value], []
    for _ in range(MAX_STEPS):
        left, right = gradient - l1, gradient + l1
        slope = np.where(x > 0, right, np.where(x < 0, left, np.where(left > 0, left, np.where(right < 0, right, 0))))
        if np.linalg.norm(slope) <= TOLERANCE * max(abs(value), 1e-2):
            break
        way, used = -slope, []
        for s, y in reversed(pairs):
            used.append(s @ way / (s @ y))
            way = way - used[-1] * y
        if pairs:
            s, y = pairs[-1]
            way = way * (s @ y) / (y @ y)
        for (s, y), part in zip(pairs, reversed(used)):
            way = way + (part - y @ way / (s @ y)) * s
        way = np.where((l1 > 0) & (way * slope >= 0), 0, way)
        side = np.where(x != 0, np.sign(x), -np.sign(slope))
        step = 1.0 if pairs else min(1.0, 1 / np.linalg.norm(slope))
        for _ in range(30):
            after = x + step * way
            after = np.where((l1 > 0) & (after * side <= 0), 0, after)
            new_value, new_gradient = yield after
            new_value += l1 @ np.abs(after)
            if new_value <= value + 1e-4 * (slope @ (after - x)):
                break
            step /= 2
        else:
            break
        s, y = after - x, new_gradient - gradient
        if s @ y > 1e-10 * np.linalg.norm(s) * np.linalg.norm(y):
            pairs = [*pairs, (s, y)][-memory:]
        x, value, gradient = after, new_value, new_gradient
        values.append(value)
        if len(values) > 5 and values[-6] - value <= TOLERANCE * abs(value):
            break
    return x


@dataclass(frozen=True)
class Candidate:
    """A network's layer sizes, first weights and penalties.

    ``scaled`` is for one without hidden layers: its weights are penalised as if all inputs had unit variance, and it
    starts from the shares of the classes.
    """

    sizes: list[int]
    start: np.ndarray
    l1: float = 0.0
    l2: float = 0.0
    scaled: bool = False


def _scaling(sizes: list[int], n: float, sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The matrix that turns a first layer's weights for centred inputs of unit variance into those for plain ones."""
    mean = sums / max(n, 1)
    deviation = np.sqrt(np.maximum(squares / max(n, 1) - mean ** 2, 0) * n / max(n - 1, 1))
    inverse = np.where(deviation > 1e-9, 1 / np.maximum(deviation, 1e-9), 0)
    turn = np.eye(sizes[0] + 1)
    turn[:-1, :-1] = np.diag(inverse)
    turn[:-1, -1] = -mean * inverse
    return turn


def cross_validated(blocks: RDD, candidates: list[Candidate], num_folds: int) -> list[list[float]]:
    """Each candidate's accuracy on each fold, when trained on all other folds; NaN for a fold without rows."""
    width, classes = candidates[0].sizes[0], candidates[0].sizes[-1]

    def moments(folds: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (folds == np.arange(num_folds)[:, None]).astype(float) @ np.vstack([np.ones(len(y)), x, x * x, y == np.arange(classes)[:, None]]).T

    own = np.zeros((num_folds, 1 + 2 * width + classes)) + total(blocks, moments)
    others = own.sum(axis=0) - own
    models = [(c, fold) for c in candidates for fold in range(num_folds)]
    turns = [_scaling(c.sizes, others[f, 0], others[f, 1:width + 1], others[f, width + 1:2 * width + 1]) if c.scaled else None for c, f in models]

    def plain(k: int, weights: np.ndarray) -> np.ndarray:
        return weights if turns[k] is None else (weights.reshape(-1, width + 1) @ turns[k]).ravel()

    def penalised(c: Candidate) -> np.ndarray:
        return np.concatenate([np.column_stack([np.ones((m, n)), np.zeros(m)]).ravel() for n, m in zip(c.sizes, c.sizes[1:])])

    def start(c: Candidate, fold: int) -> np.ndarray:
        if not c.scaled:
            return c.start
        shares = np.log(others[fold, 2 * width + 1:] + 1)
        return c.start + np.column_stack([np.zeros((classes, width)), shares - shares.mean()]).ravel()

    searches = [minimise(start(c, fold), c.l1 * penalised(c)) for c, fold in models]
    points, found = {k: next(search) for k, search in enumerate(searches)}, {}
    while points:
        asked = [(models[k][1], models[k][0].sizes, plain(k, x)) for k, x in points.items()]

        def losses(folds: np.ndarray, x: np.ndarray, y: np.ndarray, asked=asked) -> np.ndarray:
            used = [(folds != f).astype(float) for f in range(num_folds)]
            return np.concatenate([loss_and_gradient(w, sizes, x, y, used[f]) for f, sizes, w in asked])

        ends = np.cumsum([len(w) + 1 for _, _, w in asked])
        sums = np.split(np.zeros(ends[-1]) + total(blocks, losses), ends[:-1])
        for (k, x), got in zip(list(points.items()), sums):
            c, fold = models[k]
            value, *gradient = got / max(others[fold, 0], 1)
            gradient = np.array(gradient)
            if turns[k] is not None:
                gradient = (gradient.reshape(-1, width + 1) @ turns[k].T).ravel()
            kept = x * penalised(c) * c.l2
            try:
                points[k] = searches[k].send((value + kept @ x / 2, gradient + kept))
            except StopIteration as end:
                found[k] = plain(k, end.value)
                del points[k]

    def correct(folds: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.array([float((_outputs(_layers(found[k], c.sizes), x[:, folds == f])[-1].argmax(axis=0) == y[folds == f]).sum())
                         for k, (c, f) in enumerate(models)])

    right = (np.zeros(len(models)) + total(blocks, correct)).reshape(-1, num_folds)
    return [[float(n / size) if size else float("nan") for n, size in zip(row, own[:, 0])] for row in right]
