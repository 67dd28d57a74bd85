"""Token ids of a corpus in compressed files, in id order, and reading them back."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lumenflow.llm import id_coder
from lumenflow.llm.arrow import slices
from lumenflow.llm.shipping import ship_package
from lumenflow.llm.token_alignment import BYTE_LEVEL, byte_level_ids
from lumenflow.llm.workers import keep

#: Ids that are coded together, in whole documents; a longer document makes a longer segment.
SEGMENT_IDS = 2 << 20


def _fast_encoding(model: str) -> tiktoken.Encoding | None:
    """The tokenizer for ``tiktoken``, which takes a third of the time, or none if only its own library gives its ids."""
    rule = json.loads(model)
    added = rule.get("added_tokens") or []
    if (any(rule["model"].get(name) for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
            or any(token.get(name) for token in added for name in ("single_word", "lstrip", "rstrip"))):
        return None
    try:
        ids = byte_level_ids(model)
    except (KeyError, ValueError):
        return None
    return tiktoken.Encoding("ids", pat_str=BYTE_LEVEL, mergeable_ranks=ids, special_tokens={token["content"]: token["id"] for token in added})


class TextIds:
    """Ids of whole texts under a byte-level tokenizer."""

    def __init__(self, model: str):
        self.model = model
        self.fast = _fast_encoding(model)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._ids(text) for text in texts]

    def _ids(self, text: str) -> np.ndarray:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # a run of a million spaces is too long for its regular expressions
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def _encoder_of(model: str) -> TextIds:
    """One object for each worker process, as a vocabulary takes a while to load."""
    return keep((TextIds, model), lambda: TextIds(model))


def _segment(number: int, before: int, doc_ids: list[pa.Array], ids: list[np.ndarray]) -> dict[str, list]:
    stream = np.concatenate(ids)
    blocks = [stream[at:at + id_coder.BLOCK_IDS] for at in range(0, len(stream), id_coder.BLOCK_IDS)]
    return {"part": [TaskContext.get().partitionId()], "segment": [number], "before": [before], "n_ids": [len(stream)],
            "doc_ids": [pa.concat_arrays(doc_ids).to_pylist()], "lengths": [[len(own) for own in ids]],
            "blocks": [id_coder.encode(blocks)]}


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                    text_col: str = "text", partitions: int | None = None) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to ``path`` in order of ``id_col``.

    The folder holds Parquet files. Each row is a segment: consecutive documents, their numbers
    of ids, and their ids in blocks of the code described in ``id_coder``. Null and empty texts
    have only the end id; rows that repeat an id are all written, and a null id comes first.
    ``partitions`` defaults to the session's shuffle partitions.
    """
    model = Path(tokenizer_file).read_text(encoding="utf-8")
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType
    if kind.typeName() not in ("long", "integer", "short", "byte"):
        raise ValueError(f"{id_col} must be an integer, not {kind.simpleString()}")
    count = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .repartitionByRange(count, "id").sortWithinPartitions("id"))
    arrow = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                       ("blocks", pa.list_(pa.binary()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder_of(model)
        doc_ids: list[pa.Array] = []
        ids: list[np.ndarray] = []
        number = before = size = 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in slices(map(len, texts)):
                doc_ids.append(batch.column(0).slice(start, end - start))
                ids += [np.append(own, np.uint32(end_id)) for own in encoder.encode(texts[start:end])]
                size = sum(map(len, ids))
                if size >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_pydict(_segment(number, before, doc_ids, ids), arrow)
                    number, before, doc_ids, ids = number + 1, before + size, [], []
        if ids:
            yield pa.RecordBatch.from_pydict(_segment(number, before, doc_ids, ids), arrow)

    rows.mapInArrow(run, "part int, segment int, before long, n_ids long, doc_ids array<long>, lengths array<long>, "
                         "blocks array<binary>").write.parquet(path)


def read_token_ids(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """One row per document of the files: its id, the ids of all documents before it, its number of ids,
    their CRC-32 as little-endian 32-bit integers, and the ids themselves unless ``with_ids`` is false.

    A damaged block raises ``ValueError``.
    """
    ship_package(spark)
    segments = spark.read.parquet(path)
    # One row for each partition that was written, few enough to broadcast; the coded ids stay where they are.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    rows = segments.join(F.broadcast(starts), "part").select((F.col("first") + F.col("before")).alias("first"), "doc_ids", "lengths",
                                                "blocks")
    fields = [(id_col, pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    arrow = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * with_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, doc_ids, lengths, blocks = (column[row].as_py() for column in batch.columns)
                stream = np.concatenate(id_coder.decode(blocks))
                ends = np.cumsum(lengths)
                own = [stream[end - n:end] for end, n in zip(ends, lengths, strict=True)]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(first + ends - lengths), pa.array(lengths, pa.int64()),
                           pa.array([zlib.crc32(ids.tobytes()) for ids in own], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                                            pa.array(stream.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return rows.mapInArrow(run, f"{id_col} long, start long, n_tokens long, ids_crc32 long"
                           + ", ids array<int>" * with_ids)
