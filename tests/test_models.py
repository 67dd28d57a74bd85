"""Classifier searches, naive Bayes against MLlib refits, and the saved scoring model."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lumenflow.operators import features as fe
from lumenflow.operators import models as md
from lumenflow.operators.naive_bayes import cross_validate_naive_bayes
from lumenflow.plans import measurements as jobs


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return jobs.prepare(spark, sf001)


def test_naive_bayes_search_equals_mllib_refits(spark):
    # Made-up rows where every fold's complement holds every label.
    rows = [(i, "train", float(i % 3), [((i * 7) % 11) / 10, ((i * 3) % 5) / 4, (i % 3) / 2, ((i * 13) % 17) / 16])
            for i in range(600)]
    df = (spark.createDataFrame(rows, "row_id long, split string, label double, f array<double>")
          .select("row_id", "split", "label", array_to_vector("f").alias("features")))
    train = fe.assign_folds(df)
    table = {r["smoothing"]: r["cv_accuracy"] for r in cross_validate_naive_bayes(train, 3, 4).collect()}
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    for a in (0.01, 1.0, 10.0):
        scores = []
        for f in range(6):
            model = NaiveBayes(smoothing=a).fit(train.where(F.col("fold") != f))
            scores.append(evaluator.evaluate(model.transform(train.where(F.col("fold") == f))))
        assert table[a] == pytest.approx(sum(scores) / 6, abs=1e-12)


def _check_search(table, n_candidates):
    rows = table.collect()
    assert len(rows) == n_candidates
    assert sum(r["chosen"] for r in rows) == 1
    assert all(0.0 <= r["cv_accuracy"] <= 1.0 for r in rows)
    best = max(r["cv_accuracy"] for r in rows)
    chosen = [i for i, r in enumerate(rows) if r["chosen"]][0]
    assert rows[chosen]["cv_accuracy"] == best
    assert all(r["cv_accuracy"] < best for r in rows[:chosen])
    return rows


def test_tree_search_beats_majority(prepared):
    table, best = md.decision_tree_search(prepared)
    rows = _check_search(table, 6)
    assert [(r["impurity"], r["max_depth"]) for r in rows] == [("gini", 1), ("gini", 5), ("gini", 10),
                                                               ("entropy", 1), ("entropy", 5), ("entropy", 10)]
    test = best.transform(prepared.test())
    majority = prepared.train().groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    share = prepared.test().where(F.col("label") == majority).count() / prepared.test().count()
    accuracy = md.classification_accuracy(test).first()["accuracy"]
    assert accuracy > share


def test_perceptron_layers_follow_labels(prepared):
    layers = md.perceptron_layers(prepared)
    k = len(prepared.classes)
    assert layers == [[4, 5, 4, k], [4, 5, 6, 5, 4, k]]


def _rows_by_corner(spark):
    """Made-up training and test rows of three classes, one around each of three corners."""
    at = {0: (0.1, 0.1, 0.9, 0.5), 1: (0.9, 0.1, 0.1, 0.5), 2: (0.1, 0.9, 0.1, 0.5)}
    rows = [(i, "train" if i % 5 else "test", float(i % 3), [x + (i * 7 % 10) / 100 for x in at[i % 3]]) for i in range(300)]
    df = (spark.createDataFrame(rows, "row_id long, split string, label double, f array<double>")
          .select("row_id", "split", "label", array_to_vector("f").alias("features")).coalesce(1).persist())
    return fe.Prepared(df, ["a", "b", "c"], {}, {})


def test_forest_and_perceptron_searches_tell_classes_apart(spark):
    rows = _rows_by_corner(spark)
    with md.cached_folds(rows, 3) as folds:
        table, forest = md.random_forest_search(rows, folds)
        found = _check_search(table, 18)
        assert [(r["num_trees"], r["max_depth"], r["impurity"]) for r in found[:3]] == [(1, 1, "gini"), (1, 1, "entropy"), (1, 5, "gini")]
        layers, perceptron = md.multilayer_perceptron_search(rows, folds)
        assert [r["layers"] for r in _check_search(layers, 2)] == ["4,5,4,3", "4,5,6,5,4,3"]
        assert md.decision_tree_search(rows, folds, refit=False)[1] is None
    for model in (forest, perceptron):
        assert md.classification_accuracy(model.transform(rows.test())).first()["accuracy"] > 0.95


def _jobs_of(spark, name, search):
    """How many Spark jobs a search starts, and its table."""
    rows = _rows_by_corner(spark)
    with md.cached_folds(rows, 3) as folds:
        spark.sparkContext.setJobGroup(name, name)
        try:
            table = search(rows, folds, refit=False)[0].collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)), table


def test_regressions_are_trained_together_and_as_well_as_by_mllib(spark, prepared):
    jobs_started, table = _jobs_of(spark, "regressions", md.logistic_regression_search)
    assert jobs_started < 250 and len(table) == 12
    with md.cached_folds(prepared) as folds:
        found = {(r.reg_param, r.elastic_net_param): r.cv_accuracy for r in md.logistic_regression_search(prepared, folds, refit=False)[0].collect()}
        est = LogisticRegression(family="multinomial")
        for reg, net in ((0.01, 0.1), (0.1, 1.0)):
            assert found[reg, net] == pytest.approx(md.cross_validate(folds, est, [{est.regParam: reg, est.elasticNetParam: net}])[0], abs=0.01)


def test_perceptrons_are_trained_together(spark):
    jobs_started, table = _jobs_of(spark, "perceptrons", md.multilayer_perceptron_search)
    assert jobs_started < 250 and max(r.cv_accuracy for r in table) > 0.95


@pytest.mark.parametrize("search", [md.decision_tree_search, md.random_forest_search])
def test_trees_are_grown_together(spark, search):
    jobs_started, table = _jobs_of(spark, search.__name__, search)
    assert jobs_started < 60 and max(r.cv_accuracy for r in table) > 0.95


def test_trees_without_a_useful_split_are_leaves(spark):
    df = (spark.createDataFrame([(i, "train", float(i % 3 == 0), [0.5, 0.5]) for i in range(60)], "row_id long, split string, label double, f array<double>")
          .select("row_id", "split", "label", array_to_vector("f").alias("features")))
    rows = fe.Prepared(df, ["a", "b"], {}, {}, ("one", "two"))
    with md.cached_folds(rows, 2) as folds:
        sizes = {(r.fold, r.label): r["count"] for r in folds.rows.groupBy("fold", "label").count().collect()}
        table = md.decision_tree_search(rows, folds, refit=False)[0].collect()
    share = sum(sizes[f, 0.0] / (sizes[f, 0.0] + sizes[f, 1.0]) for f in (0, 1)) / 2
    assert [r.cv_accuracy for r in table] == pytest.approx([share] * 6)


def test_trees_are_as_good_as_those_of_mllib(prepared):
    with md.cached_folds(prepared) as folds:
        found = {(r.impurity, r.max_depth): r.cv_accuracy for r in md.decision_tree_search(prepared, folds, refit=False)[0].collect()}
        est = DecisionTreeClassifier(seed=0)
        grid = [("gini", 1), ("entropy", 5)]
        scores = md.cross_validate(folds, est, [{est.impurity: i, est.maxDepth: d} for i, d in grid])
    assert [found[key] for key in grid] == pytest.approx(scores, abs=0.03)


def test_comparison_reports_families(spark):
    report = md.compare_classifiers(_rows_by_corner(spark), num_folds=2).collect()
    assert [r["classifier"] for r in report] == list(md.FAMILIES)
    assert all(r["test_accuracy"] > 0.9 for r in report)
    assert all(0.0 <= r["train_accuracy"] <= 1.0 and 0.0 <= r["test_accuracy"] <= 1.0 for r in report)


def test_comparison_searches_trees_and_forests_together(spark, monkeypatch):
    search, asked = md.trees.cross_validated, []
    monkeypatch.setattr(md.trees, "cross_validated", lambda rows, blocks, candidates, *sizes: asked.append(len(candidates)) or search(
        rows, blocks, candidates, *sizes))
    rows = _rows_by_corner(spark)
    with md.cached_folds(rows, 2) as folds:
        alone = [[r.cv_accuracy for r in find(rows, folds, refit=False)[0].collect()] for find in (md.decision_tree_search, md.random_forest_search)]
        assert md._scores(rows, [md._decision_trees(rows), md._random_forests(rows)], folds) == alone
    asked.clear()
    report = md.compare_classifiers(rows, ("random_forest", "decision_tree"), num_folds=2).collect()
    assert {r["classifier"] for r in report} == {"random_forest", "decision_tree"} and asked == [24]


def test_saved_model_round_trip(spark, sf001, scratch):
    path = os.path.join(scratch, "model")
    known = jobs.train_scoring_model(spark, sf001, path).collect()
    model = PipelineModel.load(path)
    assert [r["class"] for r in known] == md.model_classes(model)
    classes = md.model_classes(model)
    # Made-up rows: below the training minimum, NaN, infinite, and an unseen class.
    odd = spark.createDataFrame([
        (1, -100.0, -5.0, 0.0, -1.0, classes[0]),
        (2, float("nan"), 3.0, 1.5, 0.2, classes[0]),
        (3, float("inf"), 3.0, 1.5, 0.2, classes[-1]),
        (4, 5.0, 3.0, 1.5, 0.2, "never seen"),
    ], "row_id bigint, sepal_length float, sepal_width float, petal_length float, petal_width float, class string")
    first = {r["row_id"]: r["prediction"] for r in md.score_with_saved_model(odd, path).collect()}
    assert sorted(first) == [1, 2, 3]
    assert all(p in {float(i) for i in range(len(classes))} for p in first.values())
    again = {r["row_id"]: r["prediction"] for r in PipelineModel.load(path).transform(odd).collect()}
    assert all(again[k] == v for k, v in first.items())
    scored = jobs.score_with_saved_model(spark, sf001, path)
    assert scored.count() == scored.select("row_id").distinct().count()


def test_saved_model_is_fitted_on_every_complete_row(spark, scratch):
    # Made-up measurements: each class and the ends of the range occur in one row only.
    rows = [(i, float(i), 3.0, 1.5, 0.2, f"class {i}") for i in range(12)]
    rows += [(20, float("nan"), 3.0, float("inf"), 0.2, "class 3"), (21, 4.0, 9.0, 1.5, 0.2, "class 3")]
    df = spark.createDataFrame(rows, "row_id bigint, sepal_length float, sepal_width float, petal_length float, "
                                     "petal_width float, class string")
    model = md.train_scoring_model(df, os.path.join(scratch, "model"))
    assert md.model_classes(model)[0] == "class 3" and len(md.model_classes(model)) == 12
    scaler = model.stages[3]
    assert list(scaler.originalMin) == pytest.approx([0.0, 3.0, 1.5, 0.2])
    assert list(scaler.originalMax) == pytest.approx([11.0, 9.0, 1.5, 0.2])
    assert model.stages[-1].numClasses == 12
    assert model.transform(df).where("prediction IS NULL").count() == 0


def test_logistic_search_beats_majority(prepared):
    table, best = md.logistic_regression_search(prepared)
    rows = _check_search(table, 12)
    assert [(r["reg_param"], r["elastic_net_param"]) for r in rows][:4] == [(0.01, 0.01), (0.01, 0.1), (0.01, 1.0),
                                                                            (0.1, 0.01)]
    majority = prepared.train().groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    share = prepared.test().where(F.col("label") == majority).count() / prepared.test().count()
    assert md.classification_accuracy(best.transform(prepared.test())).first()["accuracy"] > share
