"""Deterministic row assignment by a hash of the row key.

A row's split or fold depends only on its key, never on partitioning or order:
h(p) is the first 8 hex digits of the MD5 of the text ``p || key``, read as an
unsigned integer.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def key_hash(key: Column, prefix: str) -> Column:
    """h(prefix) for each key, as BIGINT in [0, 2^32)."""
    digest = F.md5(F.concat(F.lit(prefix), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_training(key: Column, seed: int = 0, train_percent: int = 80) -> Column:
    """True for the training share of rows: h('<seed>:') mod 100 < train_percent."""
    return (key_hash(key, f"{seed}:") % 100) < train_percent


def fold_of(key: Column, num_folds: int = 6, fold_seed: int = 1) -> Column:
    """Fold number in [0, num_folds): h('<fold_seed>:') mod num_folds."""
    return (key_hash(key, f"{fold_seed}:") % num_folds).cast("int")
