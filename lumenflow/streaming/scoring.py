"""Scoring measurement messages live with a saved model, and tracking accuracy.

Messages are parsed with column expressions, scored by the saved pipeline inside
the same plan, and kept in one table, where rejects have a reason. The running
accuracy is a streaming aggregation whose state is one (correct, count) pair.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from lumenflow.functions.formatting import correct_flag, format_percent
from lumenflow.functions.messages import parse_measurements
from lumenflow.streaming.sinks import BATCH_COLUMN, BatchFolderSink, KeyedTable, read_batches, read_latest

# Message identity: (partition, offset) on a topic; replayed files use (path, seq).
TOPIC_IDS = (T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()))
FILE_IDS = (T.StructField("path", T.StringType()), T.StructField("seq", T.LongType()))


ACCURACY_TOTALS = T.StructType([T.StructField("n_correct", T.LongType()), T.StructField("n_scored", T.LongType())])


def scored_schema(ids=TOPIC_IDS) -> T.StructType:
    return T.StructType([*ids, *T.StructType.fromDDL("reason string, class string, label double, prediction double, correct int").fields])


def _names(ids) -> list[str]:
    return [f.name for f in ids]


def parse_messages(messages: DataFrame, ids=TOPIC_IDS) -> DataFrame:
    """Message ``ids``, ``reason`` (null when good), the four float features and ``class``."""
    return parse_measurements(messages, _names(ids))


def score_messages(messages: DataFrame, model: PipelineModel, ids=TOPIC_IDS) -> DataFrame:
    """Parsed messages scored by ``model`` in one pass; a good message of a class the model
    does not know gets reason ``unseen_class``. Columns: ids, ``reason, class, label,
    prediction, correct`` (the last three null for rejects).

    The saved pipeline maps unknown classes to an extra index and replaces missing or
    non-finite features, so it runs over every parsed message without failing.
    """
    known = len(model.stages[0].labels)
    scored = model.transform(parse_messages(messages, ids))
    reason = F.coalesce(F.col("reason"), F.when(F.col("label") >= known, F.lit("unseen_class")))
    staged = scored.select(*_names(ids), reason.alias("reason"), "class", "label", "prediction")
    good = F.col("reason").isNull()
    return staged.select(*_names(ids), "reason", "class",
                         F.when(good, F.col("label")).alias("label"),
                         F.when(good, F.col("prediction")).alias("prediction"),
                         F.when(good, correct_flag(F.col("prediction"), F.col("label"))).alias("correct"))


def _ids_of(scored: DataFrame) -> list[str]:
    return [c for c in scored.columns if c not in ("reason", "class", "label", "prediction", "correct", BATCH_COLUMN)]


def accepted(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("reason").isNull()).select(*_ids_of(scored), "class", "label", "prediction",
                                                         "correct")


def rejected(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("reason").isNotNull()).select(*_ids_of(scored), "reason")


def start_predictions(scored: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each message's prediction or the reason why it has none.

    Both go into one table by one write, so no batch is scored twice or cached; see :func:`read_predictions` and
    :func:`read_rejects`.
    """
    writer = scored.writeStream.foreachBatch(BatchFolderSink(out_dir)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_running_accuracy(scored: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep (correct, scored) totals over all accepted messages so far."""
    agg = accepted(scored).agg(F.coalesce(F.sum("correct"), F.lit(0)).cast("bigint").alias("n_correct"),
                               F.count(F.lit(1)).alias("n_scored"))
    writer = (agg.writeStream.outputMode("update").foreachBatch(KeyedTable(out_dir, []))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def accuracy_text(n_correct, n_scored):
    """100 x the mean of ``correct`` with two decimals, half to even; null before any message."""
    return F.when(n_scored > 0, format_percent(n_correct.cast("double") / n_scored.cast("double")))


def read_running_accuracy(spark: SparkSession, out_dir: str, history: bool = False) -> DataFrame:
    """The latest accuracy as one row, or with ``history`` the value after each batch."""
    if history:
        batches = read_batches(spark, out_dir, ACCURACY_TOTALS)
        return batches.select("batch_id", accuracy_text(F.col("n_correct"), F.col("n_scored")).alias("accuracy"))
    latest = read_latest(spark, out_dir, ACCURACY_TOTALS, [])
    totals = latest.unionByName(spark.createDataFrame([(None, None)], ACCURACY_TOTALS)).agg(
        F.max("n_correct").alias("n_correct"), F.max("n_scored").alias("n_scored"))
    return totals.select(accuracy_text(F.col("n_correct"), F.col("n_scored")).alias("accuracy"))


def _read_scored(spark: SparkSession, out_dir: str, ids) -> DataFrame:
    return read_batches(spark, out_dir, scored_schema(ids))


def read_predictions(spark: SparkSession, out_dir: str, ids=TOPIC_IDS) -> DataFrame:
    return accepted(_read_scored(spark, out_dir, ids))


def read_rejects(spark: SparkSession, out_dir: str, ids=TOPIC_IDS) -> DataFrame:
    return rejected(_read_scored(spark, out_dir, ids))


def summarize(spark: SparkSession, scored_dir: str, accuracy_dir: str, ids=TOPIC_IDS, topic: str | None = None) -> DataFrame:
    """One row ``[n_messages,] n_scored, n_rejected, accuracy`` over the outputs of a scoring run.

    The outputs are stacked and reduced by one aggregation.
    """
    zero, none = F.lit(0), F.lit(None).cast("bigint")
    good = F.col("reason").isNull().cast("int")
    parts = [
        _read_scored(spark, scored_dir, ids).select(zero.alias("m"), good.alias("s"), (1 - good).alias("r"),
                                                    none.alias("nc"), none.alias("ns"), none.alias("b")),
        read_latest(spark, accuracy_dir, ACCURACY_TOTALS, []).select(
            zero.alias("m"), zero.alias("s"), zero.alias("r"), F.col("n_correct").alias("nc"),
            F.col("n_scored").alias("ns"), zero.cast("bigint").alias("b")),
    ]
    if topic is not None:
        parts.append(spark.read.parquet(topic).select(F.lit(1).alias("m"), zero.alias("s"), zero.alias("r"),
                                                      none.alias("nc"), none.alias("ns"), none.alias("b")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    totals = stacked.agg(F.sum("m").cast("bigint").alias("n_messages"), F.sum("s").cast("bigint").alias("n_scored"),
                         F.sum("r").cast("bigint").alias("n_rejected"),
                         F.max_by(F.struct("nc", "ns"), "b").alias("acc"))
    cols = [F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages")] if topic is not None else []
    return totals.select(*cols, F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
                         F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
                         accuracy_text(F.col("acc.nc"), F.col("acc.ns")).alias("accuracy"))
