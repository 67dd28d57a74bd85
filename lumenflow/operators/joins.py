"""Looking up facts about keys of which a few may have a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# A key with more than this share of all rows is common; there can't be more common keys than its inverse.
COMMON_SHARE = 1e-4


def look_up(rows: DataFrame, facts: DataFrame, key: str | list[str], n_rows: int, count: str = "n_rows",
            common_share: float = COMMON_SHARE) -> DataFrame:
    """``rows`` with the columns that ``facts`` has for their ``key``; rows without facts are left out.

    ``facts`` has one row per key, with how many of the ``n_rows`` rows have it as ``count``, which is dropped. The
    facts of common keys are broadcast, at most ``1 / common_share`` of them, as their rows would otherwise
    meet in one task. Other keys are joined by a shuffle. Both inputs are read twice and should be stored or cheap.
    """
    common = F.col(count) > n_rows * common_share
    few = F.broadcast(facts.where(common).drop(count))
    rest = rows.join(few.select(key), key, "left_anti").join(facts.where(~common).drop(count), key)
    return rows.join(few, key).unionByName(rest)
