"""Removing every byte that lies in a long string which occurs somewhere else too.

Which strings repeat is decided by merging the Burrows-Wheeler transforms of text pieces with an
interleave that each round refines by more symbols. Before that, hashes leave out all text whose
answer is certain: text that shares nothing, and text that lies whole inside a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.arrow import map_texts, slices
from lumenflow.llm.shipping import ship_package
from lumenflow.llm.similar_texts import SPREAD
from lumenflow.session import new_run_dir

#: Strings of a text looked at together, so that memory does not grow with its length.
CHUNK = 1 << 20
#: Bytes of text pieces whose transforms one task merges.
MERGE_BYTES = 4 << 20
KEY = ["id", "digest"]
PIECE = "id long, digest long, first int, core long, open boolean, left int, right int, piece binary"


def repeated_starts(pieces: list[bytes], length: int) -> np.ndarray:
    """Where strings of ``length`` bytes start that occur twice or more in the pieces, as places in their sequence.

    Every piece is a shard. The interleave starts with the ends of all strings, in shard order. A
    round walks through it, takes the two symbols before each place, and deals the places out by
    those symbols, keeping their order. After ``k`` symbols it is sorted by them, and places that
    share them are neighbours without a boundary between. A place alone between two boundaries
    shares its symbols with no other, and will not with more of them, so it leaves the interleave.
    """
    text = np.frombuffer(b"".join(pieces), np.uint8)
    pairs = text[:-1].astype(np.uint16) << np.uint16(8) | text[1:]
    sizes = np.array([len(piece) for piece in pieces], np.int64)
    counts = np.maximum(sizes - length + 1, 0)
    offsets = np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts) + length
    place = (np.arange(counts.sum()) + np.repeat(offsets, counts)).astype(np.int32)
    shared, done = np.zeros(len(place), np.int32), 0
    while done < length and len(place):
        step = 2 if length - done >= 2 else 1
        place -= step
        symbol = pairs[place] if step == 2 else text[place]
        order = np.argsort(symbol, kind="stable")
        place, shared, symbol = place[order], shared[order], symbol[order]
        boundary = np.ones(len(place) + 1, bool)
        np.logical_or(symbol[1:] != symbol[:-1], shared[1:] != shared[:-1], out=boundary[1:-1])
        shared = np.cumsum(boundary[:-1], dtype=np.int32)
        alone = boundary[:-1] & boundary[1:]
        if alone.any():
            place, shared = place[~alone], shared[~alone]
        done += step
    return np.sort(place).astype(np.int64)


def anchor_reach(length: int) -> int:
    """Places from the start of a string that may be its anchor. What follows the last of them is as long in all strings."""
    return length * 3 // 8


def anchors(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """First and last start of strings of ``length`` bytes that share an anchor, and the anchor's place.

    A string's anchor is the place of the smallest hash of eight bytes among its first
    ``anchor_reach(length)`` places, so equal strings have it at the same place.
    """
    reach, total = anchor_reach(length), len(text) - length + 1
    for at in range(0, total, CHUNK):
        count = min(CHUNK, total - at)
        part = text[at:at + count + reach + 6]
        grams = np.empty(len(part) - 7, np.uint64)
        for shift in range(min(8, len(grams))):
            own = np.frombuffer(part, "<u8", (len(part) - shift) // 8, shift)
            grams[shift::8] = own[:len(grams[shift::8])]
        grams = (grams ^ (grams >> np.uint64(29))) * SPREAD[0]
        ranks = np.full(-(-len(grams) // reach) * reach, np.uint64(2**64 - 1))
        ranks[:len(grams)] = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        rows = ranks.reshape(-1, reach)
        ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(rows, axis=1).ravel()
        place = (np.minimum(ahead[:count], behind[reach - 1:reach - 1 + count]) & np.uint64(2**32 - 1)).astype(np.int64)
        firsts = np.flatnonzero(np.diff(place, prepend=-1))
        lasts = np.append(firsts[1:], count) - 1
        yield from zip((firsts + at).tolist(), (lasts + at).tolist(), (place[firsts] + at).tolist(), strict=True)


def _marks(texts: DataFrame, length: int) -> DataFrame:
    """For each anchor the starts that share it, a hash of what all of them cover, and one of all that they cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column(2).to_pylist()
            for start, end in slices(map(len, bodies)):
                rows, firsts, places, lasts, cores, wholes = [], [], [], [], [], []
                for row in range(start, end):
                    text = memoryview(bodies[row].encode())
                    for first, last, place in anchors(text, length):
                        rows.append(row)
                        firsts.append(first)
                        places.append(place)
                        lasts.append(last)
                        cores.append(xxhash.xxh3_64_intdigest(text[place:place + length - anchor_reach(length)]))
                        wholes.append(xxhash.xxh3_64_intdigest(text[first:last + length], place - first))
                of = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(of), batch.column(1).take(of),
                     *(pa.array(values, pa.int32()) for values in (firsts, places, lasts)),
                     *(pa.array(np.array(values, np.uint64).view(np.int64)) for values in (cores, wholes))],
                    names=[*KEY, "first", "place", "last", "core", "whole"])

    return texts.mapInArrow(run, "id long, digest long, first int, place int, last int, core long, whole long")


def _pieces(texts: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """The text around each anchor that has to be compared, with a short name in place of its middle.

    The middle is the same in all strings that are compared with each other. A byte that UTF-8
    never has and the middle's hash stand for it, so strings get shorter but stay as different.
    """
    middle = length - anchor_reach(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, digest, text, asks = (column[row].as_py() for column in batch.columns)
                text = text.encode()
                yield pa.RecordBatch.from_pydict({
                    "id": [doc_id] * len(asks), "digest": [digest] * len(asks), "first": [a["first"] for a in asks],
                    "core": [a["core"] for a in asks], "open": [a["open"] for a in asks],
                    "left": [0] * len(asks), "right": [0] * len(asks),
                    "piece": [text[a["first"]:a["place"]] + b"\xff" + a["core"].to_bytes(8, "little", signed=True)
                              + text[a["place"] + middle:a["last"] + length] for a in asks]},
                    pa.schema([("id", pa.int64()), ("digest", pa.int64()), ("first", pa.int32()), ("core", pa.int64()),
                               ("open", pa.bool_()), ("left", pa.int32()), ("right", pa.int32()), ("piece", pa.binary())]))

    return texts.join(asked, KEY).select(*KEY, "text", "asks").mapInArrow(run, PIECE)


def halves(piece: bytes, left: int, right: int, reach: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """The strings of a piece in two parts, by the side on which they reach further beyond what all share.

    A string has ``reach`` bytes around the middle, and all strings to be compared agree in
    ``left`` bytes before it and ``right`` bytes after it. Of the other bytes each string has half
    on one side. Equal strings have it on the same side, and the same bytes there. Returns the
    first and last string of each part, the bytes that its strings share on both sides, and these
    bytes with the middle between them.
    """
    middle, count = piece.index(b"\xff"), len(piece) - reach - 8
    half = left + (reach - left - right + 1) // 2
    cut = min(max(middle - half + 1, 0), count)
    if cut:
        yield 0, cut - 1, half, right, piece[middle - half:middle + 9 + right]
    if cut < count:
        after = reach - half + 1
        yield cut, count - 1, left, after, piece[middle - left:middle + 9 + after]


def _halved(pieces: DataFrame, length: int) -> DataFrame:
    """Both parts of each piece, with a hash of what their strings share as the core, and one of the whole part."""
    reach = anchor_reach(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, firsts, cores, lefts, rights, bodies, wholes = [], [], [], [], [], [], []
            columns = (batch.column(name).to_pylist() for name in ("first", "left", "right", "piece"))
            for row, (start, left, right, piece) in enumerate(zip(*columns, strict=True)):
                for first, last, before, after, shared in halves(piece, left, right, reach):
                    rows.append(row)
                    firsts.append(start + first)
                    cores.append(xxhash.xxh3_64_intdigest(shared))
                    lefts.append(before)
                    rights.append(after)
                    bodies.append(piece[first:last + reach + 9])
                    wholes.append(xxhash.xxh3_64_intdigest(bodies[-1]))
            of = pa.array(rows, pa.int64())
            cores, wholes = (pa.array(np.array(values, np.uint64).view(np.int64)) for values in (cores, wholes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(of), batch.column("digest").take(of), pa.array(firsts, pa.int32()), cores,
                 batch.column("open").take(of), pa.array(lefts, pa.int32()), pa.array(rights, pa.int32()),
                 pa.array(bodies, pa.binary()), wholes],
                names=[*KEY, "first", "core", "open", "left", "right", "piece", "whole"])

    return pieces.mapInArrow(run, f"{PIECE}, whole long")


def _split(pieces: DataFrame, folder: str, length: int) -> tuple[DataFrame, DataFrame]:
    """Pieces whose middle is too common for one task, parted until each group fits, and ranges found repeated on the way.

    Each round parts the strings by half of the bytes in which they may still differ. Equal parts
    are combined to one, as equal pieces were before. After the last round a group has one kind
    of string, so this ends however many texts share a passage.
    """
    spark, turn = pieces.sparkSession, 0
    pieces.write.parquet(f"{folder}/common")
    pieces, ready, ranges = spark.read.parquet(f"{folder}/common"), [], []
    while not pieces.isEmpty():
        parts = _halved(pieces, length)
        kinds = parts.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*KEY, "first")).alias("owner"))
        cores = kinds.groupBy("core").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
        known = kinds.join(cores, "core").select("core", "whole", "n", "owner", "kinds")
        (parts.join(known, ["core", "whole"])
         .withColumn("asked", (F.col("n") == 1) | ((F.col("kinds") > 1) & (F.struct(*KEY, "first") == F.col("owner"))))
         .withColumn("found", F.col("open") & (F.col("n") > 1)).where("asked or found")
         .withColumn("open", F.col("open") & (F.col("n") == 1))
         .withColumn("common", _too_common("kinds", length)).drop("whole", "n", "owner", "kinds")
         .write.parquet(f"{folder}/parts-{turn}"))
        judged = spark.read.parquet(f"{folder}/parts-{turn}")
        start, strings = F.col("first").cast("long"), F.octet_length("piece") - anchor_reach(length) - 8
        ranges.append(judged.where("found").select(*KEY, start.alias("start"), (start + strings - 1 + length).alias("end")))
        ready.append(judged.where("asked and not common").select(pieces.columns))
        pieces, turn = judged.where("asked and common").select(pieces.columns), turn + 1
    return reduce(DataFrame.union, ready), reduce(DataFrame.union, ranges)


def _too_common(kinds: str, length: int) -> Column:
    """Whether so many different pieces around one middle are more than a task should merge."""
    return F.col(kinds) * (length * 3 // 4) > MERGE_BYTES


def _merged(pieces: DataFrame, groups: int, length: int) -> DataFrame:
    """Byte ranges covered by repeated strings, for the pieces that are still open."""
    def run(table: pa.Table) -> pa.Table:
        bodies = table["piece"].to_pylist()
        ends = np.cumsum([0, *map(len, bodies)])
        starts = repeated_starts(bodies, anchor_reach(length) + 9)
        of = np.searchsorted(ends, starts, "right") - 1
        breaks = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(of, prepend=-1) != 0))
        lasts = np.append(breaks[1:], len(starts))[:len(breaks)] - 1
        owner, base = of[breaks], table["first"].to_numpy().astype(np.int64)[of[breaks]] - ends[of[breaks]]
        found = pa.table({"id": table["id"].take(pa.array(owner)), "digest": table["digest"].take(pa.array(owner)),
                          "start": pa.array(starts[breaks] + base), "end": pa.array(starts[lasts] + base + length)})
        return found.filter(table["open"].take(pa.array(owner)))

    return (pieces.groupBy(F.pmod("core", F.lit(groups)).alias("group"))
            .applyInArrow(run, "id long, digest long, start long, end long"))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Each text without the bytes of strings of ``length`` bytes that start anywhere else too.

    Strings are judged on the input, so all their occurrences go, the first one included, and
    they may overlap. Matches never cross texts. Returns the id, the text's UTF-8 bytes, the
    bytes removed, the removed runs as byte ranges, and the SHA-256 of the bytes that are left,
    which need not be whole characters. Null counts as empty. Repeated rows repeat each other.

    Strings are grouped by an anchor that equal ones share. Text around an anchor that occurs as
    a whole elsewhere is removed, and text whose middle occurs nowhere else stays. For the rest,
    one piece of each kind goes to the task that merges the pieces with that middle. So copies
    are combined before any shuffle, and only different surroundings of one passage meet there.
    If these are too many for a task, they are parted by more of the text around the middle.
    """
    if length < 40:
        raise ValueError("length must be 40 bytes or more")
    ship_package(docs.sparkSession)
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "repeated-bytes")
    body = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_col), F.lit(-(1 << 63))).cast("long").alias("id"),
                        F.xxhash64(body).alias("digest"), body.alias("text"))
    marks = _marks(texts.where(F.octet_length("text") >= length), length)
    kinds = marks.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min("id").alias("owner"))
    cores = kinds.groupBy("core").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
    known = kinds.join(cores, "core").select("core", "whole", "n", "owner", "kinds")
    mark = F.struct("first", "place", "last", "core", (F.col("n") == 1).alias("open"), _too_common("kinds", length).alias("common"))
    asks = F.when((F.col("n") == 1) | ((F.col("kinds") > 1) & (F.col("id") == F.col("owner"))), mark)
    whole = F.when(F.col("n") > 1, F.struct(F.col("first").cast("long").alias("start"), (F.col("last").cast("long") + length).alias("end")))
    (marks.join(known, ["core", "whole"]).groupBy(*KEY)
     .agg(F.collect_list(whole).alias("whole"), F.collect_list(asks).alias("asks")).write.parquet(f"{folder}/found"))
    found = spark.read.parquet(f"{folder}/found")
    asked = found.where(F.size("asks") > 0).select(*KEY, "asks")
    common = F.filter("asks", lambda ask: ask["common"])
    count, n_common = (n or 0 for n in asked.agg(F.sum(F.size("asks")), F.sum(F.size(common))).first())
    if n_common:
        rare = F.filter("asks", lambda ask: ~ask["common"])
        split, repeated = _split(_pieces(texts, asked.select(*KEY, common.alias("asks")).where(F.size("asks") > 0), length),
                                 folder, length)
        pieces = _pieces(texts, asked.select(*KEY, rare.alias("asks")).where(F.size("asks") > 0), length).union(split)
        count += split.count() - n_common
    else:
        pieces = _pieces(texts, asked, length)
    parts = _merged(pieces, 1 + count * length * 3 // 4 // MERGE_BYTES, length)
    if n_common:
        parts = parts.union(repeated)
    ranges = (parts.groupBy(*KEY).agg(F.collect_list(F.struct("start", "end")).alias("part"))
              .join(found.select(*KEY, "whole"), KEY, "full")
              .select(*KEY, F.concat(F.coalesce("part", F.array()), F.coalesce("whole", F.array())).alias("ranges")))
    rows = texts.join(ranges, KEY, "left").select(F.col("id").alias(id_col), F.struct("text", "ranges").alias("row"))

    def work(found: list[dict]) -> dict[str, list]:
        answers: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "removed": []}
        for row in found:
            text, runs = row["text"].encode(), []
            for start, end in sorted((r["start"], r["end"]) for r in row["ranges"] or ()):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(end, runs[-1][1])
                else:
                    runs.append([start, end])
            edges = [0, *(edge for run in runs for edge in run), len(text)]
            kept = hashlib.sha256()
            for start, end in zip(edges[::2], edges[1::2], strict=True):
                kept.update(text[start:end])
            for name, value in zip(answers, (len(text), sum(b - a for a, b in runs), len(runs), kept.hexdigest(),
                                             [{"start": a, "end": b} for a, b in runs]), strict=True):
                answers[name].append(value)
        return answers

    return map_texts(rows, id_col, "row", "n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                     "removed array<struct<start:long,end:long>>", work, empty=F.lit(None))
