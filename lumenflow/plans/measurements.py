"""Jobs over the labelled measurement table (``measurements``): cleaning, statistics,
feature preparation, classifier searches and the saved scoring model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lumenflow.operators import features as fe
from lumenflow.operators import measurements as ms
from lumenflow.operators import models as md
from lumenflow.operators.naive_bayes import fit_naive_bayes
from lumenflow.session import new_run_dir
from lumenflow.sources.tables import read_table


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def virginica_filtered_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of class Iris-virginica with sepal width above 3 and petal length below 2."""
    return ms.filtered_count(measurements(spark, data_dir), *ms.virginica_conditions())


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.drop_incomplete(measurements(spark, data_dir))


def cast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.project_columns(ms.cast_features(measurements(spark, data_dir)), keep=["row_id", *ms.FEATURES, "class"])


def column_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.column_quartiles_exact(ms.drop_incomplete(measurements(spark, data_dir)))


def column_quartiles_approx(spark: SparkSession, data_dir: str, relative_error: float = 0.0001) -> DataFrame:
    return ms.column_quartiles_approx(ms.drop_incomplete(measurements(spark, data_dir)),
                                      relative_error=relative_error)


def filter_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    complete = ms.drop_incomplete(measurements(spark, data_dir))
    fences = ms.fences_from_quartiles(ms.column_quartiles_exact(complete))
    return ms.filter_iqr_outliers(complete, fences)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.index_labels(ms.drop_incomplete(measurements(spark, data_dir)))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.train_test_split(ms.drop_incomplete(measurements(spark, data_dir))).select("row_id", "split")


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    split = fe.train_test_split(ms.drop_incomplete(measurements(spark, data_dir)))
    return fe.assign_folds(split.where("split = 'train'")).select("row_id", "fold")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.assemble_features(ms.drop_incomplete(measurements(spark, data_dir))).select("row_id", "features")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fenced complete rows scaled to the training range; test rows are not clipped."""
    kept = fe.train_test_split(filter_iqr_outliers(spark, data_dir))
    ranges = fe.feature_ranges(kept.where("split = 'train'"))
    return fe.minmax_scale(kept, ranges).select("row_id", "split", *ms.FEATURES)


def training_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.training_fences(measurements(spark, data_dir))


def prepare(spark: SparkSession, data_dir: str) -> fe.Prepared:
    return fe.prepare_training_data(measurements(spark, data_dir))


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, split, fenced and scaled vectors, kept as a checkpoint for reuse."""
    return prepare(spark, data_dir).rows


def naive_bayes_predictions(spark: SparkSession, data_dir: str, smoothing: float = 1.0) -> DataFrame:
    prepared = prepare(spark, data_dir)
    model = fit_naive_bayes(prepared.train(), len(prepared.classes), len(prepared.features), smoothing)
    return prepared.rows.select("row_id", "split", "label",
                                model.prediction(F.col("features")).alias("prediction"))


def naive_bayes_parameters(spark: SparkSession, data_dir: str, smoothing: float = 1.0) -> DataFrame:
    prepared = prepare(spark, data_dir)
    model = fit_naive_bayes(prepared.train(), len(prepared.classes), len(prepared.features), smoothing)
    return model.parameters(spark, prepared.features)


def naive_bayes_cross_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.naive_bayes_search(prepare(spark, data_dir), refit=False)[0]


def logistic_regression_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.logistic_regression_search(prepare(spark, data_dir), refit=False)[0]


def decision_tree_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.decision_tree_search(prepare(spark, data_dir), refit=False)[0]


def random_forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.random_forest_search(prepare(spark, data_dir), refit=False)[0]


def multilayer_perceptron_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.multilayer_perceptron_search(prepare(spark, data_dir), refit=False)[0]


def classifier_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tune the five families on rows prepared once; write and return the report table."""
    out = out_dir or new_run_dir(spark, "classifier_comparison")
    report = md.compare_classifiers(prepare(spark, data_dir))
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def saved_model_path(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Train the scoring model on all complete measurements and save it; returns its path."""
    path = path or new_run_dir(spark, "scoring_model")
    md.train_scoring_model(ms.cast_features(ms.drop_incomplete(measurements(spark, data_dir))), path)
    return path


def train_scoring_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Train and save the scoring model; one row per class it knows, with its label."""
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(saved_model_path(spark, data_dir, path))
    classes = md.model_classes(model)
    return spark.createDataFrame([(c, float(i)) for i, c in enumerate(classes)], "class string, label double")


def score_with_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score complete rows (features as 32-bit floats) with the saved model."""
    path = model_path or saved_model_path(spark, data_dir)
    rows = ms.cast_features(ms.drop_incomplete(measurements(spark, data_dir)))
    return md.score_with_saved_model(rows, path).select("row_id", "class", "label", "prediction")


# Check SQL (DuckDB) stating the same results over the same tables, used to test the jobs above.

VIRGINICA_FILTERED_COUNT_SQL = """
SELECT COUNT(*) AS n FROM measurements
WHERE class = 'Iris-virginica' AND sepal_width > 3 AND NOT isnan(sepal_width)
  AND petal_length < 2 AND NOT isnan(petal_length)
"""

_COMPLETE = """complete AS (
    SELECT * FROM measurements
    WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
      AND petal_width IS NOT NULL AND class IS NOT NULL)"""

DROP_INCOMPLETE_SQL = f"WITH {_COMPLETE} SELECT * FROM complete"

CAST_FEATURES_SQL = """
SELECT row_id, sepal_length::FLOAT AS sepal_length, sepal_width::FLOAT AS sepal_width,
       petal_length::FLOAT AS petal_length, petal_width::FLOAT AS petal_width, class
FROM measurements
"""

# Exact quartiles of table ``src`` (columns row_id and the four features): the value at
# 1-based position ceil(p * n), NaN sorting above numbers.
_QUARTILES = """
long_{src} AS (
    SELECT 'sepal_length' AS feature, sepal_length AS v FROM {src}
    UNION ALL SELECT 'sepal_width', sepal_width FROM {src}
    UNION ALL SELECT 'petal_length', petal_length FROM {src}
    UNION ALL SELECT 'petal_width', petal_width FROM {src}),
ranked_{src} AS (
    SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS pos,
           COUNT(*) OVER (PARTITION BY feature) AS n
    FROM long_{src} WHERE v IS NOT NULL),
quartiles_{src} AS (
    SELECT feature, MAX(v) FILTER (WHERE pos = ceil(0.25 * n)) AS q1,
           MAX(v) FILTER (WHERE pos = ceil(0.75 * n)) AS q3
    FROM ranked_{src} GROUP BY feature),
fences_{src} AS (
    SELECT feature, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM quartiles_{src})"""

COLUMN_QUARTILES_EXACT_SQL = f"""
WITH {_COMPLETE}, {_QUARTILES.format(src='complete')}
SELECT feature, q1, q3, iqr FROM fences_complete
"""

# Rows of ``src`` whose four features all lie within ``fences``; NaN lies in no range.
_WITHIN = """
    NOT EXISTS (
        SELECT 1 FROM {fences} f
        WHERE NOT (CASE f.feature WHEN 'sepal_length' THEN r.sepal_length WHEN 'sepal_width' THEN r.sepal_width
                                  WHEN 'petal_length' THEN r.petal_length ELSE r.petal_width END
                   BETWEEN f.low AND f.high
                   AND NOT isnan(CASE f.feature WHEN 'sepal_length' THEN r.sepal_length
                                 WHEN 'sepal_width' THEN r.sepal_width
                                 WHEN 'petal_length' THEN r.petal_length ELSE r.petal_width END)
                   AND NOT isnan(f.low) AND NOT isnan(f.high)))"""

FILTER_IQR_OUTLIERS_SQL = f"""
WITH {_COMPLETE}, {_QUARTILES.format(src='complete')}
SELECT r.* FROM complete r WHERE {_WITHIN.format(fences='fences_complete')}
"""

INDEX_LABELS_SQL = f"""
WITH {_COMPLETE}
SELECT class, n, (row_number() OVER (ORDER BY n DESC, class) - 1)::DOUBLE AS label
FROM (SELECT class, COUNT(*) AS n FROM complete GROUP BY class)
"""

_SPLIT = """split AS (
    SELECT *, CASE WHEN ('0x' || substr(md5('0:' || row_id), 1, 8))::BIGINT % 100 < 80
                   THEN 'train' ELSE 'test' END AS split
    FROM complete)"""

TRAIN_TEST_SPLIT_SQL = f"WITH {_COMPLETE}, {_SPLIT} SELECT row_id, split FROM split"

CV_FOLD_ASSIGNMENT_SQL = f"""
WITH {_COMPLETE}, {_SPLIT}
SELECT row_id, (('0x' || substr(md5('1:' || row_id), 1, 8))::BIGINT % 6)::INTEGER AS fold
FROM split WHERE split = 'train'
"""

TRAINING_FENCES_SQL = f"""
WITH {_COMPLETE}, {_SPLIT},
train AS (SELECT row_id, sepal_length::FLOAT::DOUBLE AS sepal_length, sepal_width::FLOAT::DOUBLE AS sepal_width,
                 petal_length::FLOAT::DOUBLE AS petal_length, petal_width::FLOAT::DOUBLE AS petal_width
          FROM split WHERE split = 'train'),
{_QUARTILES.format(src='train')}
SELECT feature, q1, q3, iqr, low, high FROM fences_train
"""

MINMAX_SCALE_SQL = f"""
WITH {_COMPLETE}, {_QUARTILES.format(src='complete')},
kept AS (SELECT r.* FROM complete r WHERE {_WITHIN.format(fences='fences_complete')}),
split AS (
    SELECT *, CASE WHEN ('0x' || substr(md5('0:' || row_id), 1, 8))::BIGINT % 100 < 80
                   THEN 'train' ELSE 'test' END AS split
    FROM kept),
ranges AS (
    SELECT MIN(sepal_length) a0, MAX(sepal_length) b0, MIN(sepal_width) a1, MAX(sepal_width) b1,
           MIN(petal_length) a2, MAX(petal_length) b2, MIN(petal_width) a3, MAX(petal_width) b3
    FROM split WHERE split = 'train')
SELECT row_id, split,
       CASE WHEN b0 = a0 THEN 0.5 ELSE (sepal_length - a0) / (b0 - a0) END AS sepal_length,
       CASE WHEN b1 = a1 THEN 0.5 ELSE (sepal_width - a1) / (b1 - a1) END AS sepal_width,
       CASE WHEN b2 = a2 THEN 0.5 ELSE (petal_length - a2) / (b2 - a2) END AS petal_length,
       CASE WHEN b3 = a3 THEN 0.5 ELSE (petal_width - a3) / (b3 - a3) END AS petal_width
FROM split, ranges
"""

# The prepared rows of the classifier jobs: complete rows, labels by frequency, hash
# split, 32-bit features, training fences (exact quartiles) on both splits, and
# scaling to the surviving training range; x0..x3 are the scaled features.
_PREPARED = f"""{_COMPLETE},
labels AS (
    SELECT class, (row_number() OVER (ORDER BY n DESC, class) - 1)::DOUBLE AS label
    FROM (SELECT class, COUNT(*) AS n FROM complete GROUP BY class)),
{_SPLIT},
floats AS (
    SELECT s.row_id, s.split, l.label,
           s.sepal_length::FLOAT::DOUBLE AS sepal_length, s.sepal_width::FLOAT::DOUBLE AS sepal_width,
           s.petal_length::FLOAT::DOUBLE AS petal_length, s.petal_width::FLOAT::DOUBLE AS petal_width
    FROM split s JOIN labels l ON s.class = l.class),
train AS (SELECT * FROM floats WHERE split = 'train'),
{_QUARTILES.format(src='train')},
kept AS (SELECT r.* FROM floats r WHERE {_WITHIN.format(fences='fences_train')}),
ranges AS (
    SELECT MIN(sepal_length) a0, MAX(sepal_length) b0, MIN(sepal_width) a1, MAX(sepal_width) b1,
           MIN(petal_length) a2, MAX(petal_length) b2, MIN(petal_width) a3, MAX(petal_width) b3
    FROM kept WHERE split = 'train'),
prepared AS (
    SELECT row_id, split, label,
           CASE WHEN b0 = a0 THEN 0.5 ELSE (sepal_length - a0) / (b0 - a0) END AS x0,
           CASE WHEN b1 = a1 THEN 0.5 ELSE (sepal_width - a1) / (b1 - a1) END AS x1,
           CASE WHEN b2 = a2 THEN 0.5 ELSE (petal_length - a2) / (b2 - a2) END AS x2,
           CASE WHEN b3 = a3 THEN 0.5 ELSE (petal_width - a3) / (b3 - a3) END AS x3
    FROM kept, ranges),
nonneg AS (
    SELECT row_id, split, label, greatest(x0, 0) AS x0, greatest(x1, 0) AS x1,
           greatest(x2, 0) AS x2, greatest(x3, 0) AS x3
    FROM prepared)"""

# Per-label training counts and feature sums with smoothing 1 and d = 4.
_NB_FIT = """
sums AS (
    SELECT l.label, COUNT(n.row_id) AS n, COALESCE(SUM(n.x0), 0) AS s0, COALESCE(SUM(n.x1), 0) AS s1,
           COALESCE(SUM(n.x2), 0) AS s2, COALESCE(SUM(n.x3), 0) AS s3
    FROM labels l LEFT JOIN nonneg n ON n.label = l.label AND n.split = 'train'
    GROUP BY l.label),
weights AS (
    SELECT label, n, ln(n + 1.0) AS prior_term,
           ln((s0 + 1.0) / (s0 + s1 + s2 + s3 + 4.0)) AS w0, ln((s1 + 1.0) / (s0 + s1 + s2 + s3 + 4.0)) AS w1,
           ln((s2 + 1.0) / (s0 + s1 + s2 + s3 + 4.0)) AS w2, ln((s3 + 1.0) / (s0 + s1 + s2 + s3 + 4.0)) AS w3
    FROM sums)"""

NAIVE_BAYES_PREDICTIONS_SQL = f"""
WITH {_PREPARED}, {_NB_FIT},
scores AS (
    SELECT r.row_id, r.split, r.label, w.label AS k,
           w.prior_term + r.x0 * w.w0 + r.x1 * w.w1 + r.x2 * w.w2 + r.x3 * w.w3 AS score
    FROM nonneg r, weights w)
SELECT row_id, split, label, k AS prediction
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY score DESC, k) AS rk FROM scores)
WHERE rk = 1
"""

NAIVE_BAYES_PARAMETERS_SQL = f"""
WITH {_PREPARED}, {_NB_FIT},
totals AS (SELECT SUM(n) AS big_n, COUNT(*) AS k FROM sums)
SELECT w.label, f.feature, ln((w.n + 1.0) / (t.big_n + t.k * 1.0)) AS log_prior,
       CASE f.feature WHEN 'sepal_length' THEN w.w0 WHEN 'sepal_width' THEN w.w1
                      WHEN 'petal_length' THEN w.w2 ELSE w.w3 END AS log_weight
FROM weights w, totals t,
     (VALUES ('sepal_length'), ('sepal_width'), ('petal_length'), ('petal_width')) f(feature)
"""

NAIVE_BAYES_CROSS_VALIDATED_SQL = f"""
WITH {_PREPARED},
folded AS (
    SELECT *, ('0x' || substr(md5('1:' || row_id), 1, 8))::BIGINT % 6 AS fold FROM nonneg WHERE split = 'train'),
grid AS (SELECT * FROM (VALUES (0, 0.01), (1, 0.1), (2, 1.0), (3, 10.0)) g(i, a)),
folds AS (SELECT * FROM range(6) t(f)),
fold_sums AS (
    SELECT fo.f, l.label, COUNT(r.row_id) AS n, COALESCE(SUM(r.x0), 0) AS s0, COALESCE(SUM(r.x1), 0) AS s1,
           COALESCE(SUM(r.x2), 0) AS s2, COALESCE(SUM(r.x3), 0) AS s3
    FROM folds fo CROSS JOIN labels l LEFT JOIN folded r ON r.label = l.label AND r.fold <> fo.f
    GROUP BY fo.f, l.label),
weights AS (
    SELECT g.i, g.a, s.f, s.label, ln(s.n + g.a) AS prior_term,
           ln((s0 + g.a) / (s0 + s1 + s2 + s3 + 4 * g.a)) AS w0, ln((s1 + g.a) / (s0 + s1 + s2 + s3 + 4 * g.a)) AS w1,
           ln((s2 + g.a) / (s0 + s1 + s2 + s3 + 4 * g.a)) AS w2, ln((s3 + g.a) / (s0 + s1 + s2 + s3 + 4 * g.a)) AS w3
    FROM fold_sums s, grid g),
scores AS (
    SELECT w.i, w.a, r.row_id, r.fold, r.label, w.label AS k,
           w.prior_term + r.x0 * w.w0 + r.x1 * w.w1 + r.x2 * w.w2 + r.x3 * w.w3 AS score
    FROM folded r JOIN weights w ON w.f = r.fold),
best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY i, row_id ORDER BY score DESC, k) AS rk FROM scores)
    WHERE rk = 1),
per_fold AS (
    SELECT i, a, fold, AVG(CASE WHEN k = label THEN 1.0 ELSE 0.0 END) AS acc FROM best GROUP BY i, a, fold),
cv AS (SELECT i, a, fsum(acc) / 6 AS cv_accuracy FROM per_fold GROUP BY i, a)
SELECT a::DOUBLE AS smoothing, cv_accuracy,
       i = (SELECT i FROM cv ORDER BY round(cv_accuracy, 12) DESC, i LIMIT 1) AS chosen
FROM cv
"""
