"""Token counts against the tokenizer's own encoding of whole texts."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from lumenflow.llm import jobs, token_counts
from lumenflow.sources.tables import read_table

ODD = [None, "", " \n\t", "Hello  WORLD's\x1cend", "a<|endoftext|>b <|endoftext|>", "é ́x", "日本語" * 400, "x" * 30_000,
       " non breaking\x85", "it's I'LL 12,345 ...!?", "\U0001f600‍\U0001f600 ok"]


def test_counts_equal_the_tokenizer(spark, sf01):
    file = jobs.tokenizer_file("word_bpe_49k.json")
    texts = [(i, text, 0) for i, text in enumerate(ODD * 2)]
    texts += [(100 + r.doc_id, r.text, 0) for r in read_table(spark, sf01, "documents").limit(300).collect()]
    docs = spark.createDataFrame(texts, "doc_id long, text string, n_tokens long")
    tokenizer = Tokenizer.from_file(file)
    wanted = {}
    for doc_id, text, _ in texts:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        wanted[doc_id] = (len((text or "").encode()), n, n > 2048)
    assert {r.doc_id: tuple(r)[1:] for r in token_counts.token_counts(docs, file).collect()} == wanted
    assert token_counts.token_counts(docs.limit(0), file).count() == 0


def test_tokenizer_that_keeps_white_space_is_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError, match="drops white space"):
        token_counts.token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
