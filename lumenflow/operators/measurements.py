"""Cleaning and summarising a labelled measurement table.

Rows carry ``row_id``, four double features and a string ``class``. Comparisons
follow arithmetic: a null or NaN never satisfies one (Spark orders NaN above every
number, so NaN is excluded explicitly).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

# The four measurement features, in the order models see them.
FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
LABEL_SOURCE = "class"


def not_nan(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def drop_incomplete(df: DataFrame, cols=FEATURES + (LABEL_SOURCE,)) -> DataFrame:
    """Keep rows where every column in ``cols`` is non-null. NaN and '' count as present."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def cast_columns(df: DataFrame, types: dict[str, str], sources: dict[str, str] | None = None) -> DataFrame:
    """Cast each column to its type, each from its own column unless ``sources`` names another.

    One projection, so the casts fuse into the scan's generated code.
    """
    sources = sources or {}
    return df.withColumns({c: F.col(sources.get(c, c)).cast(t) for c, t in types.items()})


def project_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
                    rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (all columns when None), drop ``drop``, then rename by ``rename``."""
    out = df.select(*keep) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    return out.withColumnsRenamed(rename) if rename else out


def cast_features(df: DataFrame, features=FEATURES, to: str = "float") -> DataFrame:
    """Narrow the features to 32-bit floats (nearest float; null and NaN stay)."""
    return cast_columns(df, {c: to for c in features})


def filter_rows(df: DataFrame, *conditions: Column) -> DataFrame:
    """AND of the given predicates."""
    cond = conditions[0]
    for c in conditions[1:]:
        cond = cond & c
    return df.where(cond)


def filtered_count(df: DataFrame, *conditions: Column) -> DataFrame:
    """One row ``n``: rows satisfying every predicate (0 when none; the row is always present)."""
    return filter_rows(df, *conditions).agg(F.count(F.lit(1)).alias("n"))


def virginica_conditions(cls: str = "Iris-virginica", min_sepal_width: float = 3.0,
                         max_petal_length: float = 2.0) -> list[Column]:
    """Class equal to ``cls``, sepal width strictly above and petal length strictly below the limits."""
    sw, pl = F.col("sepal_width"), F.col("petal_length")
    return [F.col(LABEL_SOURCE) == cls, not_nan(sw) & (sw > min_sepal_width), not_nan(pl) & (pl < max_petal_length)]


def _long_values(df: DataFrame, features) -> DataFrame:
    """(feature, value) pairs of non-null values."""
    return (df.unpivot([], list(features), "feature", "value")
            .where(F.col("value").isNotNull()))


# Distinct (feature, value) pairs per range when exact quantiles sort the values.
ROWS_PER_RANGE = 1_000_000


def column_quartiles_exact(df: DataFrame, features=FEATURES, probabilities=(0.25, 0.75)) -> DataFrame:
    """``feature, q1, q3, iqr``; q(p) is the value at 1-based position ceil(p * n).

    Values are sorted ascending with NaN above every number. This is a distributed
    sort: values are counted per distinct (feature, value) (partially aggregated in
    each task), the counts are range-partitioned by (feature, value) into ranges of at
    most ``ROWS_PER_RANGE`` pairs, and only the per-range totals reach the driver. The
    running count is then taken inside the few ranges that hold a wanted position, so
    no task ever sees more than one range, whatever the number of distinct values.
    """
    from lumenflow.session import ensure_checkpoint_dir

    spark = df.sparkSession
    counts = _long_values(df, features).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c"))
    feature_totals = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("pairs"), F.sum("c").alias("s")).collect()
    n_pairs = sum(r["pairs"] for r in feature_totals)
    empty = spark.createDataFrame([], "feature string, q1 double, q3 double, iqr double")
    if n_pairs == 0:
        return empty
    ranges = max(1, math.ceil(n_pairs / ROWS_PER_RANGE))
    if ranges == 1:
        ranged = counts.withColumn("range_id", F.lit(0))
        totals = [{"range_id": 0, "feature": r["feature"], "s": r["s"]} for r in feature_totals]
    else:
        ensure_checkpoint_dir(spark)
        # Checkpointed so the sampled range boundaries and the range ids stay fixed.
        ranged = (counts.repartitionByRange(ranges, "feature", "value")
                  .withColumn("range_id", F.spark_partition_id()).checkpoint(eager=True))
        totals = ranged.groupBy("range_id", "feature").agg(F.sum("c").alias("s")).collect()
    per_feature: dict[str, list] = {}
    for r in sorted(totals, key=lambda r: r["range_id"]):
        per_feature.setdefault(r["feature"], []).append((r["range_id"], r["s"]))
    wanted = []  # (feature, name, range_id, rank within the range)
    for feature, parts in per_feature.items():
        n = sum(s for _, s in parts)
        for p, name in zip(probabilities, ("q1", "q3")):
            rank, before = math.ceil(p * n), 0
            for range_id, s in parts:
                if before + s >= rank:
                    wanted.append((feature, name, range_id, rank - before))
                    break
                before += s
    if not wanted:
        return empty
    running = Window.partitionBy("range_id", "feature").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    in_wanted = ranged.where(F.col("range_id").isin(sorted({w[2] for w in wanted})))
    cum = in_wanted.select("range_id", "feature", "value", F.sum("c").over(running).alias("cum"))
    picks = cum.agg(*(F.min(F.when((F.col("range_id") == r) & (F.col("feature") == f) & (F.col("cum") >= k),
                                   F.col("value"))).alias(f"{name}_{i}")
                      for i, (f, name, r, k) in enumerate(wanted)))
    by_feature: dict[str, dict] = {}
    for i, (f, name, _, _) in enumerate(wanted):
        by_feature.setdefault(f, {})[name] = f"{name}_{i}"
    rows = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(cols["q1"]).alias("q1"), F.col(cols["q3"]).alias("q3"))
                     for f, cols in by_feature.items()))
    q = picks.select(F.inline(rows))
    return q.select("feature", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))


def column_quartiles_approx(df: DataFrame, features=FEATURES, relative_error: float = 0.0001,
                            probabilities=(0.25, 0.75)) -> DataFrame:
    """``feature, q1, q3, iqr`` from Spark's quantile sketch, within ``relative_error`` in rank.

    NaN sorts above every number. One pass counts each feature's values, and one builds all
    sketches over the numbers alone, asked for the middle of the wanted rank's share so that
    rounding cannot reach the next rank. A rank beyond the numbers is NaN.
    """
    counts = df.agg(*(F.count(f).alias(f"n_{f}") for f in features),
                    *(F.count(F.when(not_nan(F.col(f)), 1)).alias(f"numbers_{f}") for f in features)).first()
    picks = []
    for f in features:
        n, numbers = counts[f"n_{f}"], counts[f"numbers_{f}"]
        quartiles = []
        for p in probabilities:
            rank = max(1, math.ceil(n * p))
            if not n:
                quartiles.append(F.lit(None).cast("double"))
            elif rank > numbers:
                quartiles.append(F.lit(float("nan")))
            else:
                value = F.when(not_nan(F.col(f)), F.col(f).cast("double"))
                quartiles.append(F.percentile_approx(value, (rank - 0.5) / numbers, _accuracy(relative_error / 2)))
        picks.append(F.struct(F.lit(f).alias("feature"), quartiles[0].alias("q1"), quartiles[1].alias("q3")))
    found = df.agg(F.array(*picks).alias("rows")).select(F.inline("rows")).where("q1 IS NOT NULL")
    return found.select("feature", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))


def _accuracy(relative_error: float) -> int:
    """Sketch accuracy parameter for a relative rank error (1 / error)."""
    if relative_error <= 0:
        return 1_000_000_000
    return min(1_000_000_000, max(1, math.ceil(1.0 / relative_error)))


def fences_from_quartiles(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Add ``low = q1 - k*iqr`` and ``high = q3 + k*iqr``."""
    return quartiles.select("*", (F.col("q1") - k * F.col("iqr")).alias("low"),
                            (F.col("q3") + k * F.col("iqr")).alias("high"))


def collect_fences(fences: DataFrame) -> dict[str, tuple[float, float]]:
    """The fences as ``{feature: (low, high)}``; one row per feature, so a handful of numbers."""
    return {r["feature"]: (r["low"], r["high"]) for r in fences.select("feature", "low", "high").collect()}


def within_fences(bounds: dict[str, tuple[float, float]]) -> Column:
    """True when every feature lies in its [low, high], ends included; NaN lies in no range."""
    cond = F.lit(True)
    for feature, (low, high) in bounds.items():
        if low is None or high is None or math.isnan(low) or math.isnan(high):
            return F.lit(False)
        x = F.col(feature)
        cond = cond & not_nan(x) & (x >= F.lit(low)) & (x <= F.lit(high))
    return cond


def filter_iqr_outliers(df: DataFrame, fences: DataFrame | dict, features=FEATURES) -> DataFrame:
    """Keep rows whose features all lie within the fences (a fences table or a bounds dict)."""
    bounds = fences if isinstance(fences, dict) else collect_fences(fences)
    missing = [f for f in features if f not in bounds]
    if missing:
        # No value of these features exists, so no row can lie within their fences.
        return df.where(F.lit(False))
    return df.where(within_fences({f: bounds[f] for f in features}))
