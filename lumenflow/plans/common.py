"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lumenflow.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used before a result is both written and returned, so the work is not repeated
    and a lost executor does not force recomputation from the sources.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
