"""Cleaning, quartiles, fences, labels, splits and scaling on hand-built measurement rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lumenflow.operators import features as fe
from lumenflow.operators import measurements as ms

SCHEMA = ("row_id bigint, sepal_length double, sepal_width double, petal_length double, "
          "petal_width double, class string")
NAN = float("nan")


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_filtered_count_ignores_nan_and_null(spark):
    df = _rows(spark, [
        (1, 5.0, 3.5, 1.5, 0.2, "Iris-virginica"),
        (2, 5.0, NAN, 1.5, 0.2, "Iris-virginica"),
        (3, 5.0, 3.5, NAN, 0.2, "Iris-virginica"),
        (4, 5.0, None, 1.5, 0.2, "Iris-virginica"),
        (5, 5.0, 3.0, 1.5, 0.2, "Iris-virginica"),
        (6, 5.0, 3.5, 1.5, 0.2, "Iris-virginica "),
        (7, 5.0, 3.5, 1.5, 0.2, "Iris-virginica"),
    ])
    assert ms.filtered_count(df, *ms.virginica_conditions()).first()["n"] == 2
    assert ms.filtered_count(df.where("row_id > 100"), *ms.virginica_conditions()).first()["n"] == 0


def test_drop_incomplete_keeps_nan_and_empty_class(spark):
    df = _rows(spark, [(1, NAN, 1.0, 1.0, 1.0, ""), (2, None, 1.0, 1.0, 1.0, "a"), (3, 1.0, 1.0, 1.0, 1.0, None)])
    assert [r["row_id"] for r in ms.drop_incomplete(df).collect()] == [1]


def _brute_quartile(values, p):
    ordered = sorted(values, key=lambda v: (math.isnan(v), v))
    return ordered[math.ceil(p * len(ordered)) - 1]


def test_exact_quartiles_match_brute_force(spark):
    import random
    rng = random.Random(3)
    rows = []
    for i in range(301):
        vals = [rng.choice([rng.uniform(0, 10), 2.5, 7.0, NAN if i % 37 == 0 else 1.0]) for _ in range(4)]
        rows.append((i, *vals, "c"))
    df = _rows(spark, rows)
    got = {r["feature"]: r for r in ms.column_quartiles_exact(df).collect()}
    for j, f in enumerate(ms.FEATURES):
        col = [r[1 + j] for r in rows]
        for p, name in ((0.25, "q1"), (0.75, "q3")):
            want = _brute_quartile(col, p)
            assert (math.isnan(want) and math.isnan(got[f][name])) or got[f][name] == want


@pytest.mark.parametrize("error", [0.0001, 0.01, 0.5])
def test_approx_quartiles_within_rank_error(spark, error):
    rows = [(i, float(i % 97), float(i), NAN if i % 4 == 0 else float(i), 1.0, "c") for i in range(1, 401)]
    df = _rows(spark, rows)
    got = {r["feature"]: r for r in ms.column_quartiles_approx(df, relative_error=error).collect()}
    for j, f in enumerate(ms.FEATURES):
        col = sorted((r[1 + j] for r in rows), key=lambda v: (math.isnan(v), v))
        n = len(col)
        for p, name in ((0.25, "q1"), (0.75, "q3")):
            v = got[f][name]
            ranks = [k + 1 for k, x in enumerate(col) if (math.isnan(x) and math.isnan(v)) or x == v]
            lo, hi = math.floor((p - error) * n), math.ceil((p + error) * n)
            assert ranks and any(lo <= r <= hi for r in ranks), (f, name, v)


def test_fences_include_ends_and_reject_nan(spark):
    df = _rows(spark, [(1, 1.0, 1.0, 1.0, 1.0, "a"), (2, 2.0, 1.0, 1.0, 1.0, "a"), (3, NAN, 1.0, 1.0, 1.0, "a"),
                       (4, 2.5, 1.0, 1.0, 1.0, "a")])
    bounds = {f: (1.0, 2.0) for f in ms.FEATURES}
    assert sorted(r["row_id"] for r in ms.filter_iqr_outliers(df, bounds).collect()) == [1, 2]


def test_labels_by_frequency_then_code_points(spark):
    df = _rows(spark, [(i, 1.0, 1.0, 1.0, 1.0, c) for i, c in enumerate(["b", "a", "B", "b", "a", "", "é"])])
    got = [(r["class"], r["n"], r["label"]) for r in fe.index_labels(df).orderBy("label").collect()]
    assert got == [("a", 2, 0.0), ("b", 2, 1.0), ("", 1, 2.0), ("B", 1, 3.0), ("é", 1, 4.0)]


def test_split_and_folds_ignore_partitioning(spark):
    base = spark.range(0, 5000).withColumnRenamed("id", "row_id")
    a = fe.assign_folds(fe.train_test_split(base.repartition(1)))
    b = fe.assign_folds(fe.train_test_split(base.repartition(13)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where("split = 'train'").count() / 5000
    assert 0.77 < share < 0.83
    assert {r["fold"] for r in a.select("fold").distinct().collect()} == set(range(6))


def test_scaling_uses_training_range_and_constant_half(spark):
    df = _rows(spark, [(1, 1.0, 5.0, 0.0, 1.0, "a"), (2, 3.0, 5.0, 1.0, 1.0, "a"), (3, -1.0, 5.0, 2.0, 1.0, "a")])
    ranges = fe.feature_ranges(df.where("row_id < 3"))
    got = {r["row_id"]: r for r in fe.minmax_scale(df, ranges).collect()}
    assert got[1]["sepal_length"] == 0.0 and got[2]["sepal_length"] == 1.0 and got[3]["sepal_length"] == -1.0
    assert got[3]["sepal_width"] == 0.5 and got[3]["petal_length"] == 2.0


def test_prepared_rows_on_tables(spark, sf01):
    from lumenflow.plans import measurements as jobs
    prepared = jobs.prepare(spark, sf01)
    rows = prepared.rows.select("split", F.col("features")).collect()
    train = [r["features"] for r in rows if r["split"] == "train"]
    for j in range(4):
        assert min(v[j] for v in train) == 0.0 and max(v[j] for v in train) == 1.0
    assert prepared.classes[:3] == sorted(prepared.classes[:3], key=lambda c: c) or len(prepared.classes) >= 3


def test_project_columns(spark):
    df = _rows(spark, [(1, 1.0, 2.0, 3.0, 4.0, "a")])
    out = ms.project_columns(df, keep=["row_id", "class", "petal_width"], drop=["petal_width"],
                             rename={"class": "species"})
    assert out.columns == ["row_id", "species"]


def test_cast_can_reproduce_an_overwrite(spark):
    df = _rows(spark, [(1, 5.9, 3.0, 5.1, 1.8, "a")])
    row = ms.cast_columns(df, {"petal_width": "int"}, sources={"petal_width": "sepal_length"}).first()
    assert row["petal_width"] == 5


def test_exact_quartiles_across_many_ranges(spark, monkeypatch):
    import random
    rng = random.Random(11)
    rows = [(i, rng.choice([NAN, rng.uniform(-5, 5), 1.5]), float(i % 13), rng.uniform(0, 1), 2.0, "c")
            for i in range(257)]
    monkeypatch.setattr(ms, "ROWS_PER_RANGE", 7)
    got = {r["feature"]: r for r in ms.column_quartiles_exact(_rows(spark, rows)).collect()}
    for j, f in enumerate(ms.FEATURES):
        col = [r[1 + j] for r in rows]
        for p, name in ((0.25, "q1"), (0.75, "q3")):
            want = _brute_quartile(col, p)
            assert (math.isnan(want) and math.isnan(got[f][name])) or got[f][name] == want, (f, name)


def test_assembled_vectors_round_trip(spark, sf001):
    from lumenflow.plans import measurements as jobs

    raw = {r["row_id"]: [r[f] for f in ms.FEATURES]
           for r in ms.drop_incomplete(jobs.measurements(spark, sf001)).collect()}
    got = {r["row_id"]: list(r["features"]) for r in jobs.assemble_features(spark, sf001).collect()}
    assert got.keys() == raw.keys()
    for k, v in got.items():
        assert all((math.isnan(a) and math.isnan(b)) or a == b for a, b in zip(v, raw[k]))


def test_prepared_rows_match_a_pandas_recomputation(spark, sf01):
    import hashlib

    import numpy as np

    from lumenflow.plans import measurements as jobs

    pdf = jobs.measurements(spark, sf01).toPandas()
    pdf = pdf.dropna(subset=list(ms.FEATURES) + ["class"])
    counts = pdf["class"].value_counts()
    order = sorted(counts.index, key=lambda c: (-counts[c], [ord(ch) for ch in c]))
    label = {c: float(i) for i, c in enumerate(order)}

    def h(prefix, key):
        return int(hashlib.md5(f"{prefix}{key}".encode()).hexdigest()[:8], 16)

    pdf["split"] = ["train" if h("0:", k) % 100 < 80 else "test" for k in pdf["row_id"]]
    for f in ms.FEATURES:
        pdf[f] = pdf[f].astype(np.float32).astype(np.float64)
    train = pdf[pdf["split"] == "train"]
    keep = np.ones(len(pdf), dtype=bool)
    for f in ms.FEATURES:
        values = sorted(train[f], key=lambda v: (math.isnan(v), v))
        q1, q3 = values[math.ceil(0.25 * len(values)) - 1], values[math.ceil(0.75 * len(values)) - 1]
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        x = pdf[f].to_numpy()
        keep &= ~np.isnan(x) & (x >= low) & (x <= high)
    kept = pdf[keep]
    kept_train = kept[kept["split"] == "train"]
    expected = {}
    for _, r in kept.iterrows():
        vec = []
        for f in ms.FEATURES:
            lo, hi = kept_train[f].min(), kept_train[f].max()
            vec.append(0.5 if hi == lo else (r[f] - lo) / (hi - lo))
        expected[r["row_id"]] = (r["split"], label[r["class"]], vec)
    got = {r["row_id"]: (r["split"], r["label"], list(r["features"]))
           for r in jobs.prepare_training_data(spark, sf01).collect()}
    assert got.keys() == expected.keys()
    for k, (split, lab, vec) in got.items():
        assert (split, lab) == expected[k][:2]
        assert vec == pytest.approx(expected[k][2], abs=1e-12)


def test_label_join_matches_literal_map(spark, monkeypatch):
    df = _rows(spark, [(i, 1.0, 1.0, 1.0, 1.0, c) for i, c in enumerate(["b", "a", "B", "b", "a", "", "é"])])
    labels = fe.index_labels(df)
    by_map = sorted(map(tuple, fe.apply_labels(df, labels).select("row_id", "label").collect()))
    monkeypatch.setattr(fe, "MAX_LITERAL_LABELS", 1)
    by_join = sorted(map(tuple, fe.apply_labels(df, labels).select("row_id", "label").collect()))
    assert by_map == by_join
    assert fe.collect_labels(labels) == ["a", "b", "", "B", "é"]


@pytest.mark.parametrize("n", [9, 40, 99, 103])
def test_approx_quartiles_with_nan_keep_their_rank(spark, n):
    values = [float("nan") if i % 12 == 5 else float(i) for i in range(n)]
    df = spark.createDataFrame([(v, v, v, v) for v in values], "sepal_length double, sepal_width double, "
                                                               "petal_length double, petal_width double")
    numbers = sorted(v for v in values if not math.isnan(v))
    for row in ms.column_quartiles_approx(df).collect():
        for p, value in ((0.25, row["q1"]), (0.75, row["q3"])):
            rank = numbers.index(value) + 1
            assert math.floor((p - 0.0001) * n) <= rank <= math.ceil((p + 0.0001) * n)
