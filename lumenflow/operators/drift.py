"""How far live measurements stray from the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lumenflow.functions.clicks import day_of
from lumenflow.functions.messages import parse_measurements
from lumenflow.operators.measurements import FEATURES, drop_incomplete

# Ranges per factor of e in which values are added up, so that no task needs all distinct values in order.
RANGES_PER_E = 64


def value_counts(rows: DataFrame, by: list[str], features=FEATURES) -> DataFrame:
    """``by, feature, value, n``: how often each finite value occurs, as 32-bit floats."""
    values = rows.select(*by, *(F.col(f).cast("float").alias(f) for f in features)).unpivot(by, list(features), "feature", "value")
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf"))
    return values.where(finite).groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def with_running_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """Add ``below``, the count of smaller values of the group, and ``total``, that of all its values.

    Values are added up in ranges, and the totals of the ranges before each are added to it.
    """
    ranged = counts.withColumn("_range", F.floor(F.asinh("value") * RANGES_PER_E))
    group = Window.partitionBy(*by)
    before = F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = (ranged.groupBy(*by, "_range").agg(F.sum("n").alias("_n"))
              .select(*by, "_range", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(group).alias("total")))
    inside = F.sum("n").over(Window.partitionBy(*by, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1))
    joined = ranged.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(ranges, [*by, "_range"])
    return joined.withColumn("below", F.col("_inside") + F.col("_before")).drop("_range", "_inside", "_before")


def daily_feature_drift(messages: DataFrame, training: DataFrame) -> DataFrame:
    """``date, feature, n_live, distance``: each day's live values against those of the complete training rows.

    ``distance`` is the largest difference, at any value, between the shares of both that are no larger (the
    Kolmogorov-Smirnov distance); null without training values. Live values are those of messages that parse,
    whatever their class, replays included, on the UTC day of their timestamp. Shares only change at values, and
    between two live values the live share stays, so it is enough to compare at and just below each live value.
    """
    good = parse_measurements(messages, ["timestamp"], metrics="drift_messages").where(F.col("reason").isNull())
    live = value_counts(good.withColumn("date", day_of(F.unix_seconds("timestamp"))), ["date"])
    trained = value_counts(drop_incomplete(training), [])
    # Live values that no training row has get a count of 0, and so their place among the others.
    places = trained.unionByName(live.select("feature", "value", F.lit(0).cast("long").alias("n"))).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    known = with_running_counts(places, ["feature"]).select("feature", "value", F.col("n").alias("t_n"), F.col("below").alias("t_below"),
                                                            F.col("total").alias("t_total"))
    both = with_running_counts(live, ["date", "feature"]).join(known, ["feature", "value"])
    apart = [F.abs(F.try_divide(a, F.col("total")) - F.try_divide(b, F.col("t_total")))
             for a, b in ((F.col("below"), F.col("t_below")), (F.col("below") + F.col("n"), F.col("t_below") + F.col("t_n")))]
    return both.groupBy("date", "feature").agg(F.max("total").alias("n_live"), F.max(F.greatest(*apart)).alias("distance"))
