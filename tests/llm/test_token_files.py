"""Token-id files: exact round trips, and agreement with the tokenizer on whole texts."""

from __future__ import annotations

import json
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lumenflow.llm import id_coder, jobs, token_files
from lumenflow.sources.tables import read_table

ODD = [None, "", " ", "\n\n", "a  b\n\n c \n", "tab\t x\xa0 y", "\x1c\x1d a", "it's <|endoftext|> <|endoftext|>x", "日本語 é " * 900,
       "x" * 20_000, "word " * 20_000, " \n", "end  "]


def test_blocks_round_trip():
    draw = np.random.default_rng(3)
    for _ in range(8):
        blocks = [draw.integers(0, draw.integers(1, 1 << 17), draw.integers(0, 200)).astype(np.uint32) for _ in range(9)]
        blocks += [np.zeros(700, np.uint32), np.full(300, (1 << 17) - 1, np.uint32), np.arange(500, dtype=np.uint32) % 7]
        back = id_coder.decode(id_coder.encode(blocks))
        assert all(np.array_equal(a, b) for a, b in zip(blocks, back, strict=True))
    coded = id_coder.encode(blocks)
    assert len(coded[-1]) < 500  # a repeating block takes less than a byte an id
    damaged = bytearray(coded[-1])
    damaged[20] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode([bytes(damaged)])
    assert id_coder.decode(id_coder.encode([])) == []
    with pytest.raises(ValueError, match="can't be coded"):
        id_coder.encode([np.array([1, 1 << 17], np.uint32)])


@pytest.mark.parametrize("segment_ids", [500, 4 << 20])
def test_files_hold_the_tokenizers_ids(spark, sf001, scratch, monkeypatch, segment_ids):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", segment_ids)
    file = jobs.tokenizer_file("byte_bpe_50k.json")
    texts = [(1000 - i, text, 7) for i, text in enumerate(ODD)]
    texts += [(r.doc_id, r.text, 7) for r in read_table(spark, sf001, "documents").limit(60).collect()]
    docs = spark.createDataFrame(texts, "doc_id long, text string, start int")
    token_files.write_token_ids(docs, f"{scratch}/ids", file, 0, partitions=5)
    found = {r.doc_id: r for r in token_files.read_token_ids(spark, f"{scratch}/ids").collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for doc_id, text, _ in sorted(texts, key=lambda row: row[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        row = found.pop(doc_id)
        assert row.ids == ids
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not found


@pytest.mark.parametrize("change", ["none", "prefix space", "token takes spaces", "merges out of order"])
def test_whole_texts_have_the_tokenizers_ids(change):
    with open(jobs.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        rule = json.load(file)
    if change == "prefix space":
        rule["pre_tokenizer"]["add_prefix_space"] = True
    if change == "token takes spaces":
        rule["added_tokens"][0]["lstrip"] = True
    if change == "merges out of order":
        rule["model"]["merges"].reverse()
    encoder, tokenizer = token_files.TextIds(json.dumps(rule)), Tokenizer.from_str(json.dumps(rule))
    assert (encoder.fast is not None) == (change == "none")
    texts = [text or "" for text in ODD] + ["a" + " " * 1_200_000 + "b", "they'll\r\n\r\n  go", "x1_é\u2028\u200b٣", "word word  <|endoftext|>"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.dtype == np.uint32
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_ids(docs, f"{scratch}/none", jobs.tokenizer_file("byte_bpe_50k.json"), 0)
    assert token_files.read_token_ids(spark, f"{scratch}/none").count() == 0
