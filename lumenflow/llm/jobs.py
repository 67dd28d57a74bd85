"""Jobs over the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables of a data folder.

Each takes ``(spark, data_dir)`` and returns one row per document or page. Tokenizer files are
read from the folder in the environment variable ``TOKENIZER_DIR`` unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.llm import (decontaminate, exact_dedup, html_text, lexical_search, similar_texts, token_alignment, token_counts, token_files,
                           toxicity)
from lumenflow.llm import repeated_bytes as byte_repeats
from lumenflow.llm import repeated_passages as passages
from lumenflow.llm import sentencepiece_ids as sentencepiece
from lumenflow.session import new_run_dir
from lumenflow.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts, forms and comments."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    return decontaminate.find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def text_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"),
                                     tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is kept from training, to measure the classifier on it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model of the labelled documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    return toxicity.fit_toxicity(documents.select("doc_id", "text").join(known, "doc_id"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, and 1 where it is 0.3 or more."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(documents, fit_on_labels(documents, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all documents with its text, white space aside."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to compressed files in ``doc_id`` order and report what they hold."""
    out_dir = out_dir or new_run_dir(spark, "token-ids")
    token_files.write_token_ids(read_table(spark, data_dir, "documents"), out_dir,
                                tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    return token_files.read_token_ids(spark, out_dir, with_ids=False)


def sentencepiece_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and whether decoding them gives its text back."""
    return encoded_and_checked(read_table(spark, data_dir, "documents"),
                               tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def encoded_and_checked(documents: DataFrame, model_file: str, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``round_trip`` for each document.

    With a new ``folder``, ids are written there before they are decoded. A task then has one Python worker at a time
    instead of two, which takes less memory and some more time.
    """
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    encoded = sentencepiece.encode_texts(documents.select(F.struct("doc_id", digest.alias("digest")).alias("doc"), "text"),
                                         model_file, "doc")
    if folder:
        encoded.write.parquet(folder)
        encoded = documents.sparkSession.read.schema(encoded.schema).parquet(folder)
    decoded = sentencepiece.decode_ids(encoded, model_file, ["doc", "n_tokens", "ids"])
    return decoded.select("doc.doc_id", "n_tokens", "ids", (F.col("doc.digest") == digest).alias("round_trip"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier document has too."""
    return passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word sequences."""
    return similar_texts.similar_texts(read_table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice or more in all documents."""
    return byte_repeats.remove_repeated_bytes(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item the ten documents that answer it best by their words."""
    return lexical_search.search_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align in every document."""
    return token_alignment.align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
                                        tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
