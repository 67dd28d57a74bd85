"""Multinomial naive Bayes as aggregations.

Training is a sum per label of each (non-negative) feature, so it is one partially
aggregated pass. Cross-validation needs no refits: the sums for "all folds but f"
are the totals minus fold f's sums, so every candidate and fold is scored in a
single further pass. Only the per-label sums (labels x features numbers) reach the
driver, where they become literal weights in the scoring expression.

For label k with n_k training rows, feature sums s_kj and s_k = sum_j s_kj, smoothing
a and d features, a row's score is ln(n_k + a) + sum_j x_j ln((s_kj + a) / (s_k + d a));
the prediction is the best-scoring label, ties to the smaller label.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lumenflow.functions.formatting import correct_flag


def nonnegative_features(features: Column, d: int) -> list[Column]:
    """Scaled features raised to 0, i.e. raw features raised to the training minimum."""
    arr = vector_to_array(features)
    return [F.greatest(arr[j], F.lit(0.0)) for j in range(d)]


def label_sums(rows: DataFrame, d: int, by: tuple[str, ...] = ()) -> list:
    """Per (``by``..., label): row count and feature sums, collected (labels x features values)."""
    xs = nonnegative_features(F.col("features"), d)
    parts = rows.select(*by, "label", *(x.alias(f"x{j}") for j, x in enumerate(xs)))
    return (parts.groupBy(*by, "label")
            .agg(F.count(F.lit(1)).alias("n"), *(F.sum(f"x{j}").alias(f"s{j}") for j in range(d)))
            .collect())


class NaiveBayesModel:
    """Fitted parameters: per label, count ``n`` and feature sums ``s``."""

    def __init__(self, num_labels: int, d: int, counts: dict, sums: dict, smoothing: float):
        self.num_labels, self.d, self.smoothing = num_labels, d, smoothing
        self.counts = counts  # label index -> n_k
        self.sums = sums      # label index -> [s_k0, ..., s_k(d-1)]

    def log_weights(self, k: int) -> list[float]:
        a, s = self.smoothing, self.sums.get(k, [0.0] * self.d)
        denom = sum(s) + self.d * a
        return [math.log((s[j] + a) / denom) for j in range(self.d)]

    def log_prior(self, k: int) -> float:
        a = self.smoothing
        total = sum(self.counts.values())
        return math.log((self.counts.get(k, 0) + a) / (total + self.num_labels * a))

    def prior_terms(self) -> list[float]:
        """ln(n_k + a) for each label: the label's term of the score."""
        return [math.log(self.counts.get(k, 0) + self.smoothing) for k in range(self.num_labels)]

    def flat_weights(self) -> list[float]:
        """Log weights of all labels, label-major."""
        return [w for k in range(self.num_labels) for w in self.log_weights(k)]

    def prediction(self, features: Column) -> Column:
        """Best label as a double; ties go to the smaller label."""
        xs = nonnegative_features(features, self.d)
        priors, weights = self.prior_terms(), self.flat_weights()
        return argmax_label(xs, lambda k: F.lit(priors[k]), lambda k, j: F.lit(weights[k * self.d + j]),
                            self.num_labels)

    def parameters(self, spark: SparkSession, feature_names) -> DataFrame:
        """``label, feature, log_prior, log_weight`` for every label and feature."""
        rows = []
        for k in range(self.num_labels):
            lw = self.log_weights(k)
            for j, name in enumerate(feature_names):
                rows.append((float(k), name, self.log_prior(k), lw[j]))
        return spark.createDataFrame(rows, "label double, feature string, log_prior double, log_weight double")


def argmax_label(xs: list[Column], prior, weight, num_labels: int) -> Column:
    """The label with the highest score, ties to the smaller label, as a double.

    ``prior(k)`` gives ln(n_k + a) and ``weight(k, j)`` the log weight of feature j for
    label k, each as a column (a literal, or a per-fold pick from a literal array). The
    score is plain arithmetic, so it runs inside generated code.
    """
    if num_labels == 0:
        return F.lit(None).cast("double")
    candidates = []
    for k in range(num_labels):
        total = prior(k)
        for j, x in enumerate(xs):
            total = total + x * weight(k, j)
        candidates.append(F.struct(total.alias("score"), F.lit(-k).alias("neg")))
    best = F.greatest(*candidates) if num_labels > 1 else candidates[0]
    return (-best["neg"]).cast("double")


def _from_sums(sum_rows, num_labels: int, d: int, smoothing: float) -> NaiveBayesModel:
    counts, sums = {}, {}
    for r in sum_rows:
        k = int(r["label"])
        counts[k] = counts.get(k, 0) + r["n"]
        prev = sums.get(k, [0.0] * d)
        sums[k] = [prev[j] + (r[f"s{j}"] or 0.0) for j in range(d)]
    return NaiveBayesModel(num_labels, d, counts, sums, smoothing)


def fit_naive_bayes(train: DataFrame, num_labels: int, d: int, smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit on rows with ``label`` and a ``features`` vector of ``d`` non-negative values."""
    return _from_sums(label_sums(train, d), num_labels, d, smoothing)


def cross_validate_naive_bayes(train: DataFrame, num_labels: int, d: int, grid=(0.01, 0.1, 1.0, 10.0),
                               num_folds: int = 6) -> DataFrame:
    """``smoothing, cv_accuracy, chosen`` for each smoothing, using the ``fold`` column.

    cv_accuracy is the mean over folds of the share of a fold's rows predicted right
    by the model fitted on the other folds. chosen marks the best, earliest on ties.
    """
    by_fold = label_sums(train, d, by=("fold",))
    xs_cols = [f"x{j}" for j in range(d)]
    rows = train.select("fold", "label",
                        *(x.alias(n) for x, n in zip(nonnegative_features(F.col("features"), d), xs_cols)))
    xs = [F.col(n) for n in xs_cols]
    fold_index = F.col("fold") + 1
    pred_cols = []
    for i, a in enumerate(grid):
        models = [_from_sums([r for r in by_fold if r["fold"] != f], num_labels, d, a) for f in range(num_folds)]
        priors = [m.prior_terms() for m in models]
        weights = [m.flat_weights() for m in models]

        def prior(k, priors=priors):
            return F.element_at(F.array(*(F.lit(p[k]) for p in priors)), fold_index)

        def weight(k, j, weights=weights):
            return F.element_at(F.array(*(F.lit(w[k * d + j]) for w in weights)), fold_index)

        pred = argmax_label(xs, prior, weight, num_labels)
        pred_cols.append(correct_flag(pred, F.col("label")).alias(f"c{i}"))
    per_fold = (rows.select("fold", *pred_cols)
                .groupBy("fold").agg(*(F.avg(f"c{i}").alias(f"a{i}") for i in range(len(grid)))).collect())
    # One share per (fold, candidate) reaches the driver; fsum makes the mean independent
    # of the order the folds arrive in, so exactly tied candidates stay tied.
    scores = [math.fsum(r[f"a{i}"] for r in per_fold) / num_folds if per_fold else float("nan")
              for i in range(len(grid))]
    return search_table(train.sparkSession, [(float(a),) for a in grid], scores, "smoothing double")


def best_candidate(scores: list[float]) -> int | None:
    """The candidate with the highest score, the earliest on ties; none if no score is a number."""
    return max((i for i, s in enumerate(scores) if not math.isnan(s)), key=lambda i: (scores[i], -i), default=None)


def search_table(spark: SparkSession, params: list[tuple], scores: list[float], param_schema: str) -> DataFrame:
    """One row per candidate with its ``cv_accuracy`` and whether it is the best, ``chosen``."""
    best = best_candidate(scores)
    rows = [(*p, s, i == best) for i, (p, s) in enumerate(zip(params, scores))]
    return spark.createDataFrame(rows, f"{param_schema}, cv_accuracy double, chosen boolean")
