"""Parsing comma-separated measurement messages.

A payload is UTF-8 text ``sepal_length,sepal_width,petal_length,petal_width,class``.
Checks run in order and the first failure names the reason:

1. ``null_value``: no payload.
2. ``invalid_utf8``: the bytes are not valid UTF-8.
3. ``missing_fields``: after removing one trailing CR and splitting on ',' (no
   quoting, no trimming) there are fewer than five fields; later fields are ignored.
4. ``not_a_number``: one of the first four fields, with ASCII spaces trimmed, is not
   a decimal number (optional sign, digits, optional point and exponent), NaN or
   Infinity.
5. ``not_finite``: one of them, as a 32-bit float, is NaN or infinite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lumenflow.operators.measurements import FEATURES

# A decimal number, or NaN / Infinity, each with an optional sign.
NUMBER_PATTERN = r"\A[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"

REASONS = ("null_value", "invalid_utf8", "missing_fields", "not_a_number", "not_finite", "unseen_class")


def decode_utf8(payload: Column) -> Column:
    """Payload bytes as text; null when they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def encode_utf8(text: Column) -> Column:
    """Text as UTF-8 bytes."""
    return F.encode(text, "UTF-8")


def parse_measurements(messages: DataFrame, keep: list[str], value: str = "value",
                       features=FEATURES, metrics: str = "measurement_messages") -> DataFrame:
    """Columns ``keep``, ``reason`` (null when the message is good), the float features and ``class``.

    The work is staged as successive projections (decode and split once, then trim and
    convert each field once, then decide the reason), so no intermediate value is
    recomputed inside the later conditions. The result is observed under ``metrics``
    (messages and rejects seen); the observation also keeps a later filter on
    ``reason`` above the parse, so a filter does not re-inline the whole parse below
    it and every message is parsed once.
    """
    d = len(features)
    decoded = messages.select(*keep, F.col(value).isNull().alias("_null"),
                              decode_utf8(F.col(value)).alias("_text"))
    split = decoded.select(*keep, "_null", "_text",
                           F.split(F.regexp_replace("_text", r"\r\z", ""), ",", -1).alias("_fields"))
    raw = split.select(*keep, "_null", "_text", F.size("_fields").alias("_n"),
                       *(F.btrim(F.get("_fields", i), F.lit(" ")).alias(f"_r{i}") for i in range(d)),
                       F.get("_fields", d).alias("class"))
    typed = raw.select(*keep, "_null", "_text", "_n", "class",
                       *(F.coalesce(F.col(f"_r{i}").rlike(NUMBER_PATTERN), F.lit(False)).alias(f"_ok{i}")
                         for i in range(d)),
                       *(F.col(f"_r{i}").try_cast("float").alias(f"_v{i}") for i in range(d)))
    numeric = _all(F.col(f"_ok{i}") for i in range(d))
    finite = _all(F.col(f"_v{i}").isNotNull() & ~F.isnan(f"_v{i}") & (F.abs(f"_v{i}") != F.lit(float("inf")))
                  for i in range(d))
    reason = (F.when(F.col("_null"), F.lit("null_value"))
              .when(F.col("_text").isNull(), F.lit("invalid_utf8"))
              .when(F.col("_n") < d + 1, F.lit("missing_fields"))
              .when(~numeric, F.lit("not_a_number"))
              .when(~finite, F.lit("not_finite")))
    parsed = typed.select(*keep, reason.alias("reason"),
                          *(F.when(F.col(f"_ok{i}"), F.col(f"_v{i}")).alias(f) for i, f in enumerate(features)),
                          "class")
    return parsed.observe(metrics, F.count(F.lit(1)).alias("messages"), F.count("reason").alias("rejected"))


def _all(conds):
    out = None
    for c in conds:
        out = c if out is None else out & c
    return out
