"""Fingerprints of texts: the smallest hashes of a text's word sequences, which tell how alike two texts are.

A shingle is a word with up to four words before it, so even a text of one word has one. Of the hashes
of a text's distinct shingles, a sketch keeps the ``size`` smallest, in order. These are a random sample
that two texts draw alike: whatever hash both could hold, both do hold or neither. A sketch with fewer
hashes holds all of them, and what it tells is exact.

Everything here is made of column functions. Null texts count as empty and have an empty sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes of a sketch. Shares of texts have a standard error of at most 1 / (2 * sqrt(SIZE)).
SIZE = 128
#: Hashes lie from 0 up to here.
HASHES = 2**63


def sketch(text: Column, size: int = SIZE, shingle_words: int = 5) -> Column:
    """The ``size`` smallest hashes of the text's distinct shingles, ascending; letter case and how much white space stands between words don't count."""

    def hashes(found: Column) -> Column:
        before = [lambda i, back=back: F.get(found, i - back) for back in range(shingle_words - 1, 0, -1)]
        return F.transform(found, lambda word, i: F.shiftrightunsigned(F.xxhash64(*(at(i) for at in before), word), 1))

    # A list of one value, so that the text is parted into words only once.
    parted = F.array(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""))
    return F.slice(F.sort_array(F.array_distinct(F.get(F.transform(parted, hashes), F.lit(0)))), 1, size)


def merge_sketches(left: Column, right: Column, size: int = SIZE) -> Column:
    """The sketch of all shingles that two texts or parts of one have, as if they had been one text."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def resemblance(left: Column, right: Column, size: int = SIZE) -> Column:
    """Shingles in both texts as a share of those in either, from 0 to 1; two texts without words are alike."""
    sample = merge_sketches(left, right, size)
    common = F.size(F.array_intersect(F.array_intersect(sample, left), right))
    return F.coalesce(F.try_divide(common, F.size(sample)), F.lit(1.0))


def containment(part: Column, whole: Column, size: int = SIZE) -> Column:
    """The share of the first text's shingles that the second has too; 1 for a text without words.

    A text much smaller than the other has few shingles in the sample, so its share is a rough one.
    """
    own = F.array_intersect(merge_sketches(part, whole, size), part)
    return F.coalesce(F.try_divide(F.size(F.array_intersect(own, whole)), F.size(own)), F.lit(1.0))


def distinct_shingles(of: Column, size: int = SIZE) -> Column:
    """How many distinct shingles a text has: exact below ``size``, else from how dense the smallest hashes lie."""
    dense = F.lit(float(size - 1) * HASHES) / F.get(of, F.lit(size - 1))
    return F.when(F.size(of) < size, F.size(of).cast("double")).otherwise(dense)


def as_text(of: Column) -> Column:
    """A sketch as a string: its hashes, separated by commas."""
    return F.array_join(of.cast("array<string>"), ",")


def from_text(of: Column) -> Column:
    """The sketch that :func:`as_text` wrote."""
    return F.array_compact(F.split(of, ",").try_cast("array<bigint>"))


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE) -> DataFrame:
    """``id_col``, ``sketch`` and ``n_shingles`` (distinct ones) of each row, without a shuffle; repeated rows have one each."""
    made = docs.select(F.col(id_col), sketch(F.col(text_col), size).alias("sketch"))
    return made.withColumn("n_shingles", distinct_shingles(F.col("sketch"), size))


def merge_groups(sketches: DataFrame, by: str, sketch_col: str = "sketch", size: int = SIZE) -> DataFrame:
    """One sketch for all texts of each group, such as a source, as if they had been one text.

    Copies of a hash meet first. Of the rest each task sends ``size`` hashes of a group at most, so
    that even a group with most of the texts fits one task. A group without any words has no row.
    """
    hashes = sketches.select(by, F.explode(sketch_col).alias("_hash")).distinct()
    least = F.row_number().over(Window.partitionBy(by).orderBy("_hash"))
    return (hashes.withColumn("_rank", least).where(F.col("_rank") <= size)
            .groupBy(by).agg(F.sort_array(F.collect_list("_hash")).alias(sketch_col)))
