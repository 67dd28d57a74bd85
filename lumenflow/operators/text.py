"""Line and word statistics over text lines.

Input rows are lines of text files: ``path``, ``line_no``, ``value`` and, where the
file bytes matter, ``eol`` (the terminator after the line: LF, CRLF, CR or empty).
Every statistic here is a sum or count, so Spark aggregates partially in each task
before the shuffle and a hot file or word never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lumenflow.functions.text import lf_count, word_count as words_in, words
from lumenflow.operators.joins import look_up

NAN = float("nan")

# Lines per piece when a file is rebuilt: pieces are joined in parallel, then in order.
RECONSTRUCT_PIECE_LINES = 4096

# Words with more than this share of all distinct pairs are broadcast: at most 100,000 of them, a few MB however many pairs there are.
COMMON_WORD_SHARE = 1e-5


def safe_mean(total, count):
    """``total / count`` as a double, NaN (not null) when ``count`` is 0."""
    return F.coalesce(F.try_divide(total.cast("double"), count.cast("double")), F.lit(NAN))


def line_count(lines: DataFrame) -> DataFrame:
    """One row: ``n_lines``, every line counted, blank and repeated ones included."""
    return lines.agg(F.count(F.lit(1)).alias("n_lines"))


def words_per_line(lines: DataFrame) -> DataFrame:
    """``path``, ``line_no``, ``n_words`` for every line."""
    return lines.select("path", "line_no", words_in("value").cast("int").alias("n_words"))


def word_totals(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Summable partials ``n_words``, ``n_lines`` (per ``by`` group, or overall)."""
    counted = lines.select(*(by or []), words_in("value").alias("w"))
    aggs = [F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("n_words"),
            F.count(F.lit(1)).alias("n_lines")]
    return counted.groupBy(*by).agg(*aggs) if by else counted.agg(*aggs)


def with_mean(totals: DataFrame) -> DataFrame:
    """Add ``avg_words`` = ``n_words / n_lines`` (NaN for no lines)."""
    return totals.withColumn("avg_words", safe_mean(F.col("n_words"), F.col("n_lines")))


def mean_words_per_line(lines: DataFrame) -> DataFrame:
    """One row: ``avg_words``; blank lines count as lines with no words; NaN for no lines."""
    return with_mean(word_totals(lines)).select("avg_words")


def mergeable_word_mean_by_file(lines: DataFrame) -> DataFrame:
    """Per path: ``n_words``, ``n_lines``, ``avg_words``.

    The totals merge by addition, so summing any grouping of files and dividing gives
    the global mean of :func:`mean_words_per_line`.
    """
    return with_mean(word_totals(lines, ["path"])).select("path", "n_words", "n_lines", "avg_words")


def merge_word_totals(partials: DataFrame) -> DataFrame:
    """Merge per-file (or per-shard) partials into the global ``n_words, n_lines, avg_words``."""
    merged = partials.agg(F.coalesce(F.sum("n_words"), F.lit(0)).cast("bigint").alias("n_words"),
                          F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"))
    return with_mean(merged)


def explode_words(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: ``word``. Lines without words give no rows."""
    return lines.select(F.explode(words("value")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """``word``, ``n``: occurrences of each distinct word, exact code points."""
    return explode_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def distinct_words(lines: DataFrame) -> DataFrame:
    """One row: ``n_distinct``, the number of distinct words (0 when there are none)."""
    return word_count(lines).agg(F.count(F.lit(1)).alias("n_distinct"))


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Per path: line records, LF-separated segments, words and blank lines.

    ``n_segments`` is one more than the LF count of the file's bytes (value and
    terminator of each line); it needs no ordering, so the file is never assembled.
    """
    per_line = lines.select(
        "path",
        (lf_count("value") + F.when(F.col("eol").contains("\n"), 1).otherwise(0)).alias("lf"),
        words_in("value").alias("w"),
    )
    return per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("lf") + 1).cast("bigint").alias("n_segments"),
        F.sum("w").cast("bigint").alias("n_words"),
        F.count(F.when(F.col("w") == 0, 1)).alias("n_blank"),
    )


def reconstruct_files(lines: DataFrame, piece_lines: int = RECONSTRUCT_PIECE_LINES) -> DataFrame:
    """Per path: ``text`` = each line's value and terminator in ``line_no`` order, and ``n_chars``.

    Lines are first joined into pieces of at most ``piece_lines`` consecutive line
    numbers, which spreads a large file over many tasks; the pieces of a file are then
    joined in order. The final text of a file is one value, so a file must fit in a
    task's memory (and below 2 GB, Spark's string limit).
    """
    piece = F.expr(f"line_no div {int(piece_lines)}")
    pieces = (lines
              .select("path", piece.alias("piece"), "line_no", F.concat("value", "eol").alias("s"))
              .groupBy("path", "piece")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "s"))),
                                            lambda x: x["s"]), "").alias("s")))
    files = (pieces.groupBy("path")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "s"))),
                                           lambda x: x["s"]), "").alias("text")))
    return files.select("path", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def file_word_index(counts: DataFrame, n_files: int) -> DataFrame:
    """``path, word, n, n_files, score`` from ``path, word, n``: which files hold a word, and how telling it is for each.

    ``score`` is ``n * ln((N + 1) / (n_files + 1))`` for ``N`` = ``n_files`` files in all, so a word in every file has 0.
    ``counts`` is read several times and should be stored. A word in most files is no hot key.
    """
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"), F.count(F.lit(1)).alias("n_rows"))
    indexed = look_up(counts, files, "word", counts.count())
    score = F.col("n") * F.log((F.lit(n_files) + 1) / (F.col("n_files") + 1))
    return indexed.select("path", "word", "n", "n_files", score.alias("score"))


def words_by_file(lines: DataFrame) -> DataFrame:
    """``path, word, n``: occurrences of each distinct word in each file."""
    return lines.select("path", F.explode(words("value")).alias("word")).groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))


def word_pairs(lines: DataFrame) -> DataFrame:
    """``first, second, n``: occurrences of each pair of neighbouring words within a line.

    Pairs are counted as one text each, which makes smaller rows to shuffle; words have no spaces, so one parts them again.
    """
    found = lines.select(words("value").alias("w")).where(F.size("w") > 1)
    pairs = F.explode(F.arrays_zip(F.expr("slice(w, 1, size(w) - 1)").alias("first"), F.expr("slice(w, 2, size(w) - 1)").alias("second")))
    joined = found.select(pairs.alias("pair")).select(F.concat_ws(" ", "pair.first", "pair.second").alias("pair"))
    counted = joined.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.substring_index("pair", " ", 1).alias("first"), F.substring_index("pair", " ", -1).alias("second"), "n")


def word_collocations(pairs: DataFrame) -> DataFrame:
    """``first, second, n, score`` from the counts of :func:`word_pairs`: above 0 for pairs more frequent than chance.

    ``score`` is ``n * ln(n * N / (a * b))`` for ``N`` pairs in all, ``a`` with this first and ``b`` with this second word.
    ``pairs`` is read several times and should be stored. A word with very many partners is no hot key.
    """
    rows, total = pairs.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    scored = pairs
    for side, name in (("first", "a"), ("second", "b")):
        totals = pairs.groupBy(side).agg(F.sum("n").alias(name), F.count(F.lit(1)).alias("n_rows"))
        scored = look_up(scored, totals, side, rows, common_share=COMMON_WORD_SHARE)
    more_than_chance = F.col("n").cast("double") * total / (F.col("a").cast("double") * F.col("b"))
    return scored.select("first", "second", "n", (F.col("n") * F.log(more_than_chance)).alias("score"))
