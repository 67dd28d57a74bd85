"""Aligning the tokens of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the same bytes. Where tokens of both end together the text is cut into groups, and
every token of a group is linked to every token of the other tokenizer in it. How often a pair of ids
is linked anywhere tells translations of a token from chance neighbours.

Texts are parted at single spaces between words, which both tokenizers cut at anyway, so each distinct
word of a million characters is aligned once, and texts are added up from their words.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from lumenflow.llm.arrow import slices
from lumenflow.llm.shipping import ship_package
from lumenflow.llm.workers import keep, keep_nothing
from lumenflow.session import new_run_dir

SPACE = "▁"
#: How byte-level tokenizers part a text before they merge bytes: short English endings, letters, digits, signs, white space.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where both tokenizers cut whatever stands around.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Characters of text that are aligned at once, and of distinct words that are tokenized at once.
PART_CHARS, WORD_CHARS = 1 << 20, 200_000
LINE_WORDS = 50
TOTALS = ("n_a", "n_b", "n_groups", "n_links")


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in turn for those from U+0100.
    """
    own = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}


def byte_level_ids(tokenizer: str) -> dict[bytes, int]:
    """The id of each token's bytes in a byte-level tokenizer file, where lower ids are merged first. Other files raise ``ValueError``."""
    rule, symbols = json.loads(tokenizer), byte_symbols()
    splitter, vocabulary = rule.get("pre_tokenizer") or {}, rule["model"]["vocab"]
    ids = {bytes(symbols[c] for c in name): i for name, i in vocabulary.items()}
    merges = (vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in rule["model"]["merges"])
    if (rule.get("normalizer") or splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True) or splitter.get("add_prefix_space")
            or any(i != at for at, i in enumerate(merges, 256))):
        raise ValueError("the tokenizer must be a byte-level file that leaves texts as they are and numbers its merges in order")
    return ids


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions from each start on, as many as its size, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def count_pairs(left: np.ndarray, right: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two lists of small numbers, in order, and how often each occurs (the sum of ``times``)."""
    width = int(right.max(initial=0)) + 1
    keys, where = np.unique(left * width + right, return_inverse=True)
    return *np.divmod(keys, width), np.bincount(where, times, len(keys)).astype(np.int64)


def coalesce_tokens(a_ends: np.ndarray, a_sizes: np.ndarray, b_ends: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A token and of every B token, from 0.

    All tokens are sorted by start. A group ends where a token starts at or after everything before it has ended.
    """
    ends = np.concatenate([a_ends, b_ends])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.concatenate([[0], np.cumsum(starts[order][1:] >= reached[:-1])]) if len(order) else 0
    return groups[:len(a_ends)], groups[len(a_ends):]


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: the lowest bytes of all differences, then the next ones, and so on."""
    return zstandard.compress(np.diff(numbers, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(data: bytes) -> np.ndarray:
    """The numbers that :func:`pack` was given."""
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel())


class WordAligner:
    """Groups and linked ids of the distinct words of some texts."""

    def __init__(self, tokenizer: str, model: bytes):
        ids = byte_level_ids(tokenizer)
        self.a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL, mergeable_ranks=ids, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = {i: name for name, i in ids.items()}
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]
        self.a_sizes = np.array([len(self.a_bytes[i]) for i in range(len(ids))])
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])
        # A model that cuts otherwise gets its texts whole.
        self.parts = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.totals = np.zeros((0, len(TOTALS) + 1), np.int64)
        self.ends, self.pairs, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _tokens(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """The ids of all words on both sides, whose words they are, and which words both sides leave as they are.

        Words are tokenized in lines of many, unless a line doesn't come back as it was. Other words have no ids.
        """
        step = LINE_WORDS if self.parts and not any(word[:1].isspace() or word[-1:].isspace() for word in words) else 1
        while True:
            lines = [" ".join(words[i:i + step]) for i in range(0, len(words), step)]
            a, b = [self.a.encode_ordinary(" " + line) for line in lines], self.b.encode(lines, num_threads=1)
            whole = [b"".join(map(self.a_bytes.__getitem__, own)) == text == b"".join(map(self.b_bytes.__getitem__, other))
                     for own, other, text in zip(a, b, ((" " + line).encode() for line in lines), strict=True)]
            if step == 1 or all(whole):
                break
            step = 1
        sides = [[own if good else [] for own, good in zip(side, whole, strict=True)] for side in (a, b)]
        ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in sides]
        if step == 1:
            return ids, [np.repeat(np.arange(len(words)), list(map(len, side))) for side in sides], np.array(whole, np.int64)
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        words_of = [np.searchsorted(ends, np.cumsum(sizes[own])) for sizes, own in zip((self.a_sizes, self.b_sizes), ids, strict=True)]
        return ids, words_of, np.ones(len(words), np.int64)

    def learn(self, words: list[str]) -> None:
        """Align words that are new: their totals, groups as text, and distinct pairs with how often each is linked."""
        ids, words_of, whole = self._tokens(words)
        sizes = [self.a_sizes[ids[0]], self.b_sizes[ids[1]]]
        groups = coalesce_tokens(np.cumsum(sizes[0]), sizes[0], np.cumsum(sizes[1]), sizes[1])
        n_groups = 1 + max((int(group[-1]) for group in groups if len(group)), default=-1)
        counts = [np.bincount(group, minlength=n_groups) for group in groups]
        word_of = np.zeros(n_groups, np.int64)
        word_of[groups[0]] = words_of[0]
        totals = [*(np.bincount(own, minlength=len(words)) for own in words_of), np.bincount(word_of, minlength=len(words)),
                  np.bincount(word_of, counts[0] * counts[1], len(words)).astype(np.int64), whole]
        self.totals = np.concatenate([self.totals, np.stack(totals, 1)])
        self.groups += self._written(ids, groups, word_of, len(words))
        # Each distinct A id of a group with each distinct B id of it, so that long runs of one token stay small.
        (a_groups, a_ids, a_times), (b_groups, b_ids, b_times) = (count_pairs(group, own) for group, own in zip(groups, ids, strict=True))
        per_group = np.bincount(b_groups, minlength=n_groups)
        at_a = np.repeat(np.arange(len(a_times)), per_group[a_groups])
        at_b = expand((np.cumsum(per_group) - per_group)[a_groups], per_group[a_groups])
        distinct, pairs = np.unique(a_ids[at_a] << 32 | b_ids[at_b], return_inverse=True)
        linking, pairs, times = count_pairs(word_of[a_groups[at_a]], pairs, a_times[at_a] * b_times[at_b])
        self.pairs, self.times = np.concatenate([self.pairs, distinct[pairs]]), np.concatenate([self.times, times])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.bincount(linking, minlength=len(words)))])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))

    @staticmethod
    def _written(ids: list[np.ndarray], groups: tuple, word_of: np.ndarray, n_words: int) -> list[str]:
        """``a1,a2|b1;`` for each group, one string for each word."""
        side = np.repeat([0, 1], [len(own) for own in ids])
        group = np.concatenate(groups)
        order = np.lexsort((side, group))
        group, side = group[order], side[order]
        last = np.ones(len(order), bool)
        last[:-1] = (group[1:] != group[:-1]) | (side[1:] != side[:-1])
        marks = np.where(last, side + 1, 0).tolist()
        tokens = [f"{i}{',|;'[mark]}" for i, mark in zip(np.concatenate(ids)[order].tolist(), marks, strict=True)]
        ends = np.cumsum(np.bincount(word_of[group], minlength=n_words)).tolist()
        return ["".join(tokens[start:end]) for start, end in zip([0, *ends], ends, strict=False)]

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts as numbers, and how many each text has."""
        parted = [(CUT.split(text) if self.parts else [text]) if text else [] for text in texts]
        self.forget()
        new = list(set().union(*parted))
        # Words with white space at an end, or a sign that stands for a space, are tokenized one by one.
        new.sort(key=lambda word: SPACE in word or word[:1].isspace() or word[-1:].isspace())
        for start, end in slices(map(len, new), WORD_CHARS):
            self.learn(new[start:end])
        return (np.fromiter((self.known[word] for words in parted for word in words), np.int64), np.array([len(words) for words in parted], np.int64))


def _aligner(tokenizer: str, model: bytes) -> WordAligner:
    """One object for each worker process, as a vocabulary takes a while to load."""
    return keep((WordAligner, tokenizer, model), lambda: WordAligner(tokenizer, model))


def align_slice(aligner: WordAligner, texts: list[str]) -> dict[str, list]:
    """What is known of some texts before counts over all texts are: totals and groups of each, and their ids linked.

    ``pairs`` are the distinct pairs (the A id in the upper half) with ``pair_docs``, the texts that hold each. The
    rest says how often each text holds each distinct word (``doc_words``, ``word``, ``word_times``) and each word
    links each pair (``word_pairs``, ``pair``, ``pair_times``).
    """
    words, sizes = aligner.words(texts)
    docs = np.repeat(np.arange(len(texts)), sizes)
    good = np.bincount(docs, 1 - aligner.totals[words, -1], len(texts)) == 0
    written, at, groups = aligner.groups, 0, []
    for size, fine in zip(sizes.tolist(), good.tolist(), strict=True):
        own = "".join([written[word] for word in words[at:at + size].tolist()])[:-1] if fine else ""
        groups.append(hashlib.sha256(own.encode()).hexdigest() if own else "")
        at += size
    words, docs = words[good[docs]], docs[good[docs]]
    distinct, words = np.unique(words, return_inverse=True)
    held, times = np.unique(docs * max(len(distinct), 1) + words, return_counts=True)
    docs, words = np.divmod(held, max(len(distinct), 1))
    starts, n_pairs = aligner.ends[distinct], np.diff(aligner.ends)[distinct]
    of_words = expand(starts, n_pairs)
    pairs, pair = np.unique(aligner.pairs[of_words], return_inverse=True)
    firsts = np.cumsum(n_pairs) - n_pairs
    in_docs = np.unique(np.repeat(docs, n_pairs[words]) * max(len(pairs), 1) + pair[expand(firsts[words], n_pairs[words])])
    pair_times = aligner.times[of_words]
    totals = {name: np.bincount(docs, aligner.totals[distinct[words], i] * times, len(texts)).astype(np.int64) for i, name in enumerate(TOTALS)}
    aligner.forget()
    return totals | {"groups_sha256": groups, "doc_words": np.bincount(docs, minlength=len(texts)), "word": words, "word_times": times,
                     "word_pairs": n_pairs, "pair": pair, "pair_times": pair_times,
                     "pairs": pairs, "pair_docs": np.bincount(in_docs % max(len(pairs), 1), minlength=len(pairs))}


def _add_up(row: dict[str, np.ndarray], per_pair: np.ndarray) -> np.ndarray:
    """The sum over the links of each text of what ``per_pair`` says of their ids."""
    word = np.repeat(np.arange(len(row["word_pairs"])), row["word_pairs"])
    per_word = np.zeros(len(row["word_pairs"]), np.int64)
    np.add.at(per_word, word, row["pair_times"] * per_pair[row["pair"]])
    out = np.zeros(len(row["doc_words"]), np.int64)
    np.add.at(out, np.repeat(np.arange(len(out)), row["doc_words"]), row["word_times"] * per_word[row["word"]])
    return out


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) align in each text after a space.

    One row per text: ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``, links whose ids are linked in as many
    texts as any pair with that A id; ``count_sum``, over all links the number of texts that link these ids;
    ``groups_sha256`` of ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that a tokenizer changes, have zeros
    and an empty string. Repeated rows count each.

    Workers send each distinct pair once for about ``PART_CHARS`` characters of text, so pairs that most texts have
    are no hot keys, and texts themselves are never shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer, model = Path(tokenizer_file).read_text(encoding="utf-8"), Path(model_file).read_bytes()
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = StructType.fromDDL("n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>")
    # Long lists of numbers travel as compressed bytes, which Spark need not take apart.
    links = ["doc_words", "word", "word_times", "word_pairs", "pair", "pair_times"]
    packed = [*links, "pairs", "pair_docs"]
    schema = StructType([StructField("id", ArrayType(own.schema["id"].dataType)), *texts.fields, *(StructField(name, BinaryType()) for name in packed)])
    arrow = to_arrow_schema(schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(pc.utf8_length(batch.column(1)).to_pylist(), PART_CHARS):
                part = batch.slice(start, end - start)
                found = align_slice(_aligner(tokenizer, model), part.column(1).to_pylist())
                columns = [pa.ListArray.from_arrays([0, len(part)], part.column(0))]
                for field in list(arrow)[1:]:
                    value = found[field.name]
                    columns.append(pa.array([pack(value) if field.name in packed else value], field.type))
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], names=arrow.names)

    folder = new_run_dir(spark, "alignment")
    # Readers take thousands of rows of a file at once, and these rows are large.
    made = own.mapInArrow(align, schema).withColumn("part", F.monotonically_increasing_id())
    made.write.option("maxRecordsPerFile", 4).parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")

    def links_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_nothing()
        for batch in batches:
            for i in range(len(batch)):  # one row at a time, as each is large
                part, pairs, docs = (column[i].as_py() for column in batch.columns)
                pairs, docs = unpack(pairs), unpack(docs)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), part)), pa.array(pairs), pa.array(docs)], names=["part", "pairs", "pair_docs"])

    held = parts.select("part", "pairs", "pair_docs").mapInArrow(links_of_parts, "part long, pairs long, pair_docs long")
    counts = held.groupBy("pairs").agg(F.sum("pair_docs").alias("n")).withColumn("a", F.shiftright("pairs", 32))
    judged = counts.join(counts.groupBy("a").agg(F.max("n").alias("most")), "a").select("pairs", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    known = (held.select("part", "pairs").join(judged, "pairs").groupBy("part")
             .agg(F.array_sort(F.collect_list(F.struct("pairs", "n", "best"))).alias("known")))
    whole = parts.drop("pairs", "pair_docs").join(known, "part", "left").select(
        "id", *texts.names, *links, F.col("known.n").alias("n"), F.col("known.best").alias("best"))
    out = StructType([StructField(id_col, own.schema["id"].dataType), *StructType.fromDDL(
        "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string").fields])
    made = to_arrow_schema(out)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_nothing()
        for batch in batches:
            for i in range(len(batch)):
                row = {name: unpack(batch.column(name)[i].as_py()) for name in links}
                part = {name: batch.column(name)[i].values for name in batch.schema.names if name not in links}
                sums = {name: _add_up(row, np.zeros(0, np.int64) if part[key] is None else part[key].to_numpy())
                        for name, key in (("n_best", "best"), ("count_sum", "n"))}
                columns = [part["id"], *(pa.array(sums[f.name]) if f.name in sums else part[f.name] for f in list(made)[1:])]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, made, strict=True)], names=made.names)

    return whole.mapInArrow(finish, out)
