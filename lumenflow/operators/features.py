"""Labels, splits, folds and scaling for the classifier jobs.

Statistics that parametrise later steps (label order, fences, feature ranges) are
aggregated in Spark and only their few result rows reach the driver, where they
become literals in the next projection.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, functions as F

from lumenflow.functions.hashing import fold_of, is_training
from lumenflow.operators.measurements import (
    FEATURES, LABEL_SOURCE, cast_features, column_quartiles_exact, drop_incomplete,
    fences_from_quartiles, filter_iqr_outliers,
)

# Label maps larger than this are applied by a join instead of a literal map.
MAX_LITERAL_LABELS = 10_000


def index_labels(df: DataFrame, col: str = LABEL_SOURCE) -> DataFrame:
    """``class, n, label``: label 0.0 for the most frequent value, ties to the smaller code points.

    The window runs over one row per distinct class, after the counts are aggregated.
    """
    counts = df.groupBy(F.col(col).alias("class")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.asc("class"))
    return counts.select("class", "n", (F.row_number().over(order) - 1).cast("double").alias("label"))


def collect_labels(labels: DataFrame) -> list[str]:
    """Class names in label order (label 0 first): the model's label metadata, one per class."""
    return [r["class"] for r in labels.orderBy("label").select("class").collect()]


def label_of(classes: list[str], col: str = LABEL_SOURCE) -> Column:
    """Label of each row's class from a known class list; null for an unknown class."""
    if not classes:
        return F.lit(None).cast("double")
    pairs = []
    for i, c in enumerate(classes):
        pairs += [F.lit(c), F.lit(float(i))]
    return F.try_element_at(F.create_map(*pairs), F.col(col))


def apply_labels(df: DataFrame, labels: DataFrame, col: str = LABEL_SOURCE) -> DataFrame:
    """Add ``label`` by class.

    A bounded label list becomes a literal map in the projection (no shuffle);
    a larger one is joined.
    """
    few = labels.select("class", "label").limit(MAX_LITERAL_LABELS + 1).collect()
    if len(few) <= MAX_LITERAL_LABELS:
        classes = [r["class"] for r in sorted(few, key=lambda r: r["label"])]
        return df.withColumn("label", label_of(classes, col))
    return df.join(labels.select(F.col("class").alias(col), "label"), on=col, how="left")


def train_test_split(df: DataFrame, key: str = "row_id", seed: int = 0, train_percent: int = 80) -> DataFrame:
    """Add ``split`` = 'train' or 'test' by a hash of the key (independent of partitioning)."""
    return df.withColumn("split", F.when(is_training(F.col(key), seed, train_percent), "train").otherwise("test"))


def assign_folds(train: DataFrame, key: str = "row_id", num_folds: int = 6, fold_seed: int = 1) -> DataFrame:
    """Add ``fold`` in [0, num_folds) by a hash of the key."""
    return train.withColumn("fold", fold_of(F.col(key), num_folds, fold_seed))


def assemble_features(df: DataFrame, features=FEATURES, out: str = "features") -> DataFrame:
    """Add a dense vector of the features as doubles, in the given order (NaN kept)."""
    return df.withColumn(out, array_to_vector(F.array(*(F.col(f).cast("double") for f in features))))


def feature_ranges(train: DataFrame, features=FEATURES) -> dict[str, tuple[float, float]]:
    """``{feature: (min, max)}`` over the training rows (one aggregate row)."""
    aggs = []
    for f in features:
        aggs += [F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max")]
    row = train.agg(*aggs).first()
    return {f: (row[f"{f}__min"], row[f"{f}__max"]) for f in features}


def scaled(col: Column, low, high) -> Column:
    """``(x - min) / (max - min)``, or 0.5 when the range is a single value; not clipped."""
    if low is None or high is None:
        return F.lit(None).cast("double")
    if high == low:
        return F.when(col.isNotNull(), F.lit(0.5))
    return (col.cast("double") - F.lit(float(low))) / F.lit(float(high) - float(low))


def minmax_scale(df: DataFrame, ranges: dict[str, tuple[float, float]], features=FEATURES) -> DataFrame:
    """Scale each feature with the given (training) range."""
    return df.withColumns({f: scaled(F.col(f), *ranges[f]) for f in features})


def training_fences(measurements: DataFrame, features=FEATURES, k: float = 1.5) -> DataFrame:
    """``feature, q1, q3, iqr, low, high`` over training rows, features as 32-bit floats.

    The quartiles are exact; arithmetic is in doubles on the float values.
    """
    train = train_test_split(drop_incomplete(measurements)).where("split = 'train'")
    floats = cast_features(train, features).select(*(F.col(f).cast("double").alias(f) for f in features))
    return fences_from_quartiles(column_quartiles_exact(floats, features), k)


class Prepared:
    """Prepared classifier rows and the statistics that produced them.

    ``rows`` has ``row_id, split, label, features`` (a dense vector of the scaled
    features); ``classes`` lists class names in label order; ``fences`` and
    ``ranges`` are the training fences and the training feature ranges.
    """

    def __init__(self, rows: DataFrame, classes: list[str], fences: dict, ranges: dict, features=FEATURES):
        self.rows = rows
        self.classes = classes
        self.fences = fences
        self.ranges = ranges
        self.features = tuple(features)

    def train(self) -> DataFrame:
        return self.rows.where("split = 'train'")

    def test(self) -> DataFrame:
        return self.rows.where("split = 'test'")


def prepare_training_data(measurements: DataFrame, features=FEATURES, k: float = 1.5,
                          persist: bool = True) -> Prepared:
    """Clean, label, split, narrow, fence and scale measurements into labelled vectors.

    In order: keep complete rows; label classes by frequency; split by key hash; cast
    each feature to a 32-bit float from its own column; drop rows of either split
    outside the training fences (exact quartiles, NaN fails); scale with the range of
    the surviving training rows, unclipped. With ``persist`` the result is written as
    a reliable checkpoint so the searches that reuse it neither recompute it nor lose
    it with an executor.
    """
    from lumenflow.operators.measurements import collect_fences

    complete = drop_incomplete(measurements.select("row_id", *features, LABEL_SOURCE))
    labels = index_labels(complete)
    classes = collect_labels(labels)
    if len(classes) <= MAX_LITERAL_LABELS:
        labelled = complete.withColumn("label", label_of(classes))
    else:
        labelled = apply_labels(complete, labels)
    split = train_test_split(labelled)
    floats = split.select("row_id", "split", "label",
                          *(F.col(f).cast("float").cast("double").alias(f) for f in features))
    train_floats = floats.where("split = 'train'")
    fences = collect_fences(fences_from_quartiles(column_quartiles_exact(train_floats, features), k))
    kept = filter_iqr_outliers(floats, fences, features)
    ranges = feature_ranges(kept.where("split = 'train'"), features)
    rows = (minmax_scale(kept, ranges, features)
            .select("row_id", "split", "label",
                    array_to_vector(F.array(*(F.col(f) for f in features))).alias("features")))
    if persist:
        from lumenflow.session import ensure_checkpoint_dir
        ensure_checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint(eager=True)
    return Prepared(rows, classes, fences, ranges, features)
