"""Classifier searches, comparison and the saved scoring model (MLlib).

The searches compare candidates over prepared rows with a fold column assigned by
key hash, so folds do not depend on partitioning. Prepared rows are checkpointed
once and folds cached once, and every search uses them again. The candidates of a search are trained together,
and MLlib fits the best one of each family.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import MinMaxScaler, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, functions as F
from pyspark.util import inheritable_thread_target

from lumenflow.functions.formatting import correct_flag
from lumenflow.operators.features import Prepared, assign_folds, collect_labels, index_labels
from lumenflow.operators.measurements import FEATURES, LABEL_SOURCE
from lumenflow.operators import networks, trees
from lumenflow.operators.naive_bayes import best_candidate, cross_validate_naive_bayes, fit_naive_bayes, search_table

SEED = 0

# Candidate fits in flight at once. Each fit is a chain of short distributed jobs and
# waits on the driver between them, so more fits than cores keep the cluster busy;
# each fit also caches its own training copy, which bounds how many can run together.
SEARCH_PARALLELISM = 16

# Candidate grids, in search order (outer parameter first).
NAIVE_BAYES_SMOOTHING = (0.01, 0.1, 1.0, 10.0)
LOGISTIC_REG_PARAMS = (0.01, 0.1, 1.0, 10.0)
LOGISTIC_ELASTIC_NET = (0.01, 0.1, 1.0)
TREE_IMPURITIES = ("gini", "entropy")
TREE_DEPTHS = (1, 5, 10)
FOREST_SIZES = (1, 5, 10)
PERCEPTRON_HIDDEN = ((5, 4), (5, 6, 5, 4))

FAMILIES = ("naive_bayes", "logistic_regression", "decision_tree", "random_forest", "multilayer_perceptron")


def classification_accuracy(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row ``accuracy``: the share of rows whose prediction equals the label."""
    return scored.agg(F.avg(correct_flag(F.col(prediction), F.col(label)).cast("double")).alias("accuracy"))


def _accuracy_value(scored: DataFrame) -> float:
    v = classification_accuracy(scored).first()["accuracy"]
    return float(v) if v is not None else float("nan")


@dataclass(frozen=True)
class Folds:
    """Training rows with their ``fold``, for each fold the rows of all others, and all rows as blocks of numbers."""

    rows: DataFrame
    others: list[DataFrame]
    blocks: RDD


@contextmanager
def cached_folds(prepared: Prepared, num_folds: int = 6) -> Iterator[Folds]:
    """The folds of the training rows, cached for all searches made inside the ``with`` block.

    A fit caches its own copy of rows that aren't cached, so many fits at once share these instead.
    """
    rows = assign_folds(prepared.train(), num_folds=num_folds).persist()
    others = [rows.where(F.col("fold") != f).persist() for f in range(num_folds)]
    blocks = networks.fold_blocks(rows)
    try:
        yield Folds(rows, others, blocks)
    finally:
        for cached in [*others, rows, blocks]:
            cached.unpersist()


def cross_validate(folds: Folds, estimator, param_maps: list[dict], parallelism: int = SEARCH_PARALLELISM) -> list[float]:
    """Each candidate's mean accuracy over the folds, on each of which a model of the other folds is scored.

    All (fold, candidate) fits run concurrently, each fit being its own distributed jobs.
    """
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                  metricName="accuracy")
    num_folds = len(folds.others)
    scores = [[float("nan")] * num_folds for _ in param_maps]

    def score(task):
        i, f = task
        model = estimator.fit(folds.others[f], param_maps[i])
        return i, f, evaluator.evaluate(model.transform(folds.rows.where(F.col("fold") == f)))

    tasks = [(i, f) for f in range(num_folds) for i in range(len(param_maps))]
    pool = ThreadPool(processes=max(1, min(parallelism, len(tasks))))
    try:
        for i, f, value in pool.imap_unordered(inheritable_thread_target(score), tasks):
            scores[i][f] = float(value)
    finally:
        pool.close()
    return [sum(s) / num_folds for s in scores]


@dataclass(frozen=True)
class Family:
    """A kind of classifier: MLlib's estimator, and its candidates as rows of a table, as MLlib's parameters and as the search trains them."""

    estimator: Estimator
    grid: list[tuple]
    param_schema: str
    param_maps: list[dict]
    candidates: list[networks.Candidate] | list[trees.Candidate]


def _scores(prepared: Prepared, families: list[Family], folds: Folds) -> list[list[float]]:
    """For each family its candidates' mean accuracies over the folds. All families must be networks, or all trees: they are trained together."""
    candidates = [c for family in families for c in family.candidates]
    if isinstance(candidates[0], trees.Candidate):
        found = trees.cross_validated(folds.rows, folds.blocks, candidates, len(folds.others), len(prepared.features), len(prepared.classes))
    else:
        found = networks.cross_validated(folds.blocks, candidates, len(folds.others))
    means = iter([sum(s) / len(s) for s in found])
    return [list(itertools.islice(means, len(family.candidates))) for family in families]


def _refit(prepared: Prepared, family: Family, scores: list[float]):
    """The best candidate, fitted on all training rows."""
    return family.estimator.fit(prepared.train(), family.param_maps[best_candidate(scores) or 0])


def _search(prepared: Prepared, family: Family, folds: Folds | None, refit: bool):
    """A table of all candidates, and with ``refit`` the best one fitted on all training rows."""
    with nullcontext(folds) if folds else cached_folds(prepared) as shared:
        scores, = _scores(prepared, [family], shared)
    table = search_table(prepared.rows.sparkSession, family.grid, scores, family.param_schema)
    return table, _refit(prepared, family, scores) if refit else None


def _logistic_regressions(prepared: Prepared) -> Family:
    est = LogisticRegression(family="multinomial", labelCol="label", featuresCol="features")
    grid = list(itertools.product(LOGISTIC_REG_PARAMS, LOGISTIC_ELASTIC_NET))
    maps = [{est.regParam: r, est.elasticNetParam: e} for r, e in grid]
    sizes = [len(prepared.features), len(prepared.classes)]
    candidates = [networks.Candidate(sizes, np.zeros((sizes[0] + 1) * sizes[1]), r * e, r * (1 - e), scaled=True) for r, e in grid]
    return Family(est, grid, "reg_param double, elastic_net_param double", maps, candidates)


def _decision_trees(prepared: Prepared) -> Family:
    est = DecisionTreeClassifier(labelCol="label", featuresCol="features", seed=SEED)
    grid = list(itertools.product(TREE_IMPURITIES, TREE_DEPTHS))
    maps = [{est.impurity: i, est.maxDepth: d} for i, d in grid]
    return Family(est, grid, "impurity string, max_depth int", maps, [trees.Candidate(i, d) for i, d in grid])


def _random_forests(prepared: Prepared) -> Family:
    est = RandomForestClassifier(labelCol="label", featuresCol="features", seed=SEED)
    grid = list(itertools.product(FOREST_SIZES, TREE_DEPTHS, TREE_IMPURITIES))
    maps = [{est.numTrees: n, est.maxDepth: d, est.impurity: i} for n, d, i in grid]
    return Family(est, grid, "num_trees int, max_depth int, impurity string", maps, [trees.Candidate(i, d, n) for n, d, i in grid])


def perceptron_layers(prepared: Prepared) -> list[list[int]]:
    """Full layer sizes: the feature count, each hidden shape, then the number of labels."""
    return [[len(prepared.features), *hidden, len(prepared.classes)] for hidden in PERCEPTRON_HIDDEN]


def _perceptrons(prepared: Prepared) -> Family:
    est = MultilayerPerceptronClassifier(labelCol="label", featuresCol="features", seed=SEED)
    layers = perceptron_layers(prepared)
    draw = np.random.default_rng(SEED)
    candidates = [networks.Candidate(sizes, np.concatenate([draw.uniform(-2.4, 2.4, (n + 1) * m) / n for n, m in zip(sizes, sizes[1:])]))
                  for sizes in layers]
    return Family(est, [(",".join(map(str, sizes)),) for sizes in layers], "layers string", [{est.layers: sizes} for sizes in layers], candidates)


def logistic_regression_search(prepared: Prepared, folds: Folds | None = None, refit: bool = True):
    return _search(prepared, _logistic_regressions(prepared), folds, refit)


def decision_tree_search(prepared: Prepared, folds: Folds | None = None, refit: bool = True):
    return _search(prepared, _decision_trees(prepared), folds, refit)


def random_forest_search(prepared: Prepared, folds: Folds | None = None, refit: bool = True):
    return _search(prepared, _random_forests(prepared), folds, refit)


def multilayer_perceptron_search(prepared: Prepared, folds: Folds | None = None, refit: bool = True):
    return _search(prepared, _perceptrons(prepared), folds, refit)


def naive_bayes_search(prepared: Prepared, folds: Folds | None = None, refit: bool = True):
    """The naive Bayes search, and with ``refit`` the chosen smoothing fitted on all training rows."""
    train = folds.rows if folds else assign_folds(prepared.train())
    num_folds = len(folds.others) if folds else 6
    table = cross_validate_naive_bayes(train, len(prepared.classes), len(prepared.features),
                                       NAIVE_BAYES_SMOOTHING, num_folds)
    if not refit:
        return table, None
    chosen = table.where("chosen").first()
    smoothing = chosen["smoothing"] if chosen else 1.0
    return table, fit_naive_bayes(prepared.train(), len(prepared.classes), len(prepared.features), smoothing)


def _side_by_side(work: Callable, items: Iterable) -> list:
    """``work`` on each item, all at once, so that one that waits on the driver does not leave the cluster idle."""
    items = list(items)
    pool = ThreadPool(processes=max(1, len(items)))
    try:
        return pool.map(inheritable_thread_target(work), items)
    finally:
        pool.close()


def compare_classifiers(prepared: Prepared, families=FAMILIES, num_folds: int = 6) -> DataFrame:
    """``classifier, train_accuracy, test_accuracy`` for each family's chosen, refitted candidate.

    Regressions and perceptrons are searched together, and so are trees and forests, as the jobs of a search
    take most of its time and don't grow with the number of candidates. All share the cached folds.
    """
    train, test = prepared.train(), prepared.test()
    kinds = [{"logistic_regression": _logistic_regressions, "multilayer_perceptron": _perceptrons},
             {"decision_tree": _decision_trees, "random_forest": _random_forests}]

    with cached_folds(prepared, num_folds) as folds:
        def bayes() -> dict[str, list[float]]:
            _, nb = naive_bayes_search(prepared, folds)
            pred = nb.prediction(F.col("features"))
            return {"naive_bayes": [_accuracy_value(part.withColumn("prediction", pred)) for part in (train, test)]}

        def together(kind: dict[str, Callable[[Prepared], Family]]) -> dict[str, list[float]]:
            found = {name: make(prepared) for name, make in kind.items()}

            def report(searched: tuple[Family, list[float]]) -> list[float]:
                best = _refit(prepared, *searched)
                return [_accuracy_value(best.transform(part)) for part in (train, test)]

            return dict(zip(found, _side_by_side(report, zip(found.values(), _scores(prepared, list(found.values()), folds)))))

        wanted = [{name: make for name, make in kind.items() if name in families} for kind in kinds]
        searches = [partial(together, kind) for kind in wanted if kind] + [bayes] * ("naive_bayes" in families)
        results = {name: found for part in _side_by_side(lambda search: search(), searches) for name, found in part.items()}
    rows = [(family, *results[family]) for family in families]
    return prepared.rows.sparkSession.createDataFrame(
        rows, "classifier string, train_accuracy double, test_accuracy double")


# ---------------------------------------------------------------------------
# Saved scoring model


def _clamp_statement(ranges: dict, features=FEATURES) -> str:
    """SQL that replaces each feature by a finite value at or above the training minimum.

    Non-finite values take the minimum, so scoring never fails on NaN or infinity.
    """
    cols = []
    for f in features:
        low = float(ranges[f][0])
        x = f"CAST({f} AS DOUBLE)"
        cols.append(f"greatest(CASE WHEN {x} IS NULL OR isnan({x}) OR abs({x}) = double('inf') "
                    f"THEN {low!r} ELSE {x} END, {low!r}) AS {f}__in")
    return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


def _finite_ranges(rows: DataFrame, features=FEATURES) -> dict[str, tuple[float, float]]:
    """Smallest and largest finite value of each feature; 0 to 0 where there is none."""
    def finite(f):
        return F.when(~F.isnan(f) & (F.abs(f) < float("inf")), F.col(f).cast("double"))

    found = rows.agg(*(pick(finite(f)).alias(f"{name}_{f}") for f in features for name, pick in (("low", F.min), ("high", F.max)))).first()
    return {f: (found[f"low_{f}"] or 0.0, found[f"high_{f}"] or 0.0) for f in features}


def train_scoring_model(rows: DataFrame, path: str, features=FEATURES) -> PipelineModel:
    """Fit and save a pipeline that takes raw features and ``class`` and adds ``label`` and ``prediction``.

    It is fitted on all ``rows``, which must be complete; NaN and infinite features count as
    the smallest finite value, as they do in scoring. Stages: the label index (unknown classes
    get the next index instead of failing), clamping to the smallest value, feature assembly,
    scaling to the range of finite values and a multinomial logistic regression.
    """
    ranges = _finite_ranges(rows, features)
    indexer = StringIndexerModel.from_labels(collect_labels(index_labels(rows)), inputCol=LABEL_SOURCE,
                                             outputCol="label", handleInvalid="keep")
    clamp = SQLTransformer(statement=_clamp_statement(ranges, features))
    assembler = VectorAssembler(inputCols=[f"{f}__in" for f in features], outputCol="raw_features",
                                handleInvalid="keep")
    # The scaler needs only each feature's smallest and largest value, which are known.
    bounds = rows.sparkSession.createDataFrame(
        [tuple(ranges[f][i] for f in features) for i in (0, 1)], ", ".join(f"{f}__in double" for f in features))
    scaler = MinMaxScaler(inputCol="raw_features", outputCol="features").fit(assembler.transform(bounds))
    prepared = PipelineModel(stages=[indexer, clamp, assembler, scaler]).transform(rows)
    classifier = LogisticRegression(family="multinomial", regParam=0.01, elasticNetParam=0.0, labelCol="label",
                                    featuresCol="features").fit(
        prepared.select(F.col("label").alias("label", metadata={}), "features"))
    model = PipelineModel(stages=[indexer, clamp, assembler, scaler, classifier])
    model.write().overwrite().save(path)
    return model


def model_classes(model: PipelineModel) -> list[str]:
    """Class names the model knows, in label order."""
    return list(model.stages[0].labels)


def score_with_saved_model(rows: DataFrame, path: str) -> DataFrame:
    """Load the pipeline at ``path`` and add ``label`` and ``prediction``; unknown classes give no row."""
    model = PipelineModel.load(path)
    known = len(model_classes(model))
    scored = model.transform(rows)
    return scored.where(F.col("label") < known)
