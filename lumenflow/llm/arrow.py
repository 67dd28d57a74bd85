"""Running a Python function over the texts of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from lumenflow.llm.shipping import ship_package

#: Characters of text that a function gets at once; a longer text comes alone.
SLICE_CHARS = 8 << 20


def slices(sizes: Iterable[int], most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts, given their lengths, that hold about ``most`` characters each."""
    start, total, end = 0, 0, 0
    for at, size in enumerate(sizes):
        if total and total + size > most:
            yield start, at
            start, total = at, 0
        total, end = total + size, at + 1
    if start < end:
        yield start, end


def _lengths(lists: pa.Array) -> pa.Array:
    return pc.list_value_length(lists).fill_null(0)


def _sizes(texts: pa.Array) -> list[int]:
    """Lengths of texts, of rows with a ``text``, or of lists, which take the memory of longer texts."""
    if pa.types.is_list(texts.type):
        return pc.multiply(_lengths(texts), 8).to_pylist()
    return pc.utf8_length(pc.struct_field(texts, "text") if pa.types.is_struct(texts.type) else texts).to_pylist()


def _values(texts: pa.Array) -> list:
    """The Python values of a column; lists of numbers go through numpy, which is many times faster."""
    if not pa.types.is_list(texts.type):
        return texts.to_pylist()
    ends = np.cumsum(_lengths(texts).to_numpy())
    return [own.tolist() for own in np.split(texts.flatten().to_numpy(), ends[:-1])]


def map_texts(df: DataFrame, keep: str | list[str], text_col: str, columns: str,
              work: Callable[[list], dict[str, list]], empty: Column | None = None) -> DataFrame:
    """One output row per input row: the columns to ``keep``, then the ``columns`` that ``work`` returns for some texts.

    Null texts reach ``work`` as ``empty``, an empty text by default. Only the named columns are read, so others may
    have any name.
    """
    ship_package(df.sparkSession)
    keep = [keep] if isinstance(keep, str) else keep
    # Lists that are kept too are sent once, as a batch of long ones fills much memory. Null ones count as empty.
    once = text_col in keep and isinstance(df.schema[text_col].dataType, ArrayType)
    place = keep.index(text_col) if once else len(keep)
    rows = df.select(*keep, *([] if once else [F.coalesce(F.col(text_col), F.lit("") if empty is None else empty).alias("_text")]))
    schema = StructType([*(df.schema[name] for name in keep), *StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            for start, end in slices(_sizes(texts)):
                found = work(_values(texts.slice(start, end - start)))
                kept = [batch.column(i).slice(start, end - start) for i in range(len(keep))]
                made = [pa.array(found[field.name], field.type) for field in list(arrow)[len(keep):]]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=arrow.names)

    return rows.mapInArrow(run, schema)
