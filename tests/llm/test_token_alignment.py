"""Alignment of tokens against the two libraries and a plain count over whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from lumenflow.llm.token_alignment import align_tokens, byte_symbols, pack, unpack

TEXTS = ["The cat sat.", "The cat, it sat on  the mat!\n\nNaïve 東京タワー 🦊", "", None, " ", "  two", "a▁b <s> </s> <|endoftext|>", "<|endoftext|> <s>",
         "a" * 5000, "=" * 333 + " aa" * 40, "tab\tand   nbsp  x \x1c y\x85z", "The cat sat.", "1234567 12,000.50 don't we'll", "🦊🦊🦊 🦊" * 9, "x \n y\r\n",
         "antidisestablishmentarianism Donaudampfschifffahrt"]


def plain_alignment(texts: list, files: tuple[str, str]) -> list[tuple]:
    a_side, b_side = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    symbols, rows = byte_symbols(), []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(symbols[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            rows.append([])
            continue
        ends = []
        for side in (a_bytes, b_bytes):
            ends.append([sum(map(len, side[:i + 1])) for i in range(len(side))] if len(side) < 200 else None)
            if ends[-1] is None:
                at, own = 0, []
                for token in side:
                    own.append(at := at + len(token))
                ends[-1] = own
        cuts, groups = sorted(set(ends[0]) & set(ends[1])), []
        for start, end in zip([0, *cuts], cuts):
            groups.append(tuple([i for i, e in zip(ids, own) if start < e <= end] for ids, own in ((a, ends[0]), (b, ends[1]))))
        rows.append(groups)
    linked = [Counter(pair for group in groups for pair in product(*group)) for groups in rows]
    counts, most = Counter(pair for own in linked for pair in own), defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
             sum(n for pair, n in own.items() if counts[pair] == most[pair[0]]), sum(n * counts[pair] for pair, n in own.items()),
             hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups).encode()).hexdigest() if groups else "")
            for i, (groups, own) in enumerate(zip(rows, linked))]


def test_equals_plain_alignment(spark, sf001):
    files = tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    texts = TEXTS + [row.text for row in spark.read.parquet(f"{sf001}/documents.parquet").limit(60).collect()]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id int, text string, pairs string").repartition(3)
    found = align_tokens(docs, *files)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for row, want in zip(sorted(map(tuple, found.collect())), plain_alignment(texts, files), strict=True):
        assert row == want, texts[want[0]]


def test_empty_tables_and_null_ids(spark):
    files = tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    assert align_tokens(spark.createDataFrame([], "doc_id string, text string"), *files).collect() == []
    rows = align_tokens(spark.createDataFrame([(None, None), (None, "hi"), (None, "hi")], "doc_id string, text string"), *files).collect()
    assert sorted((row.doc_id, row.n_a > 0) for row in rows) == [(None, False), (None, True), (None, True)]


def test_packed_numbers_come_back():
    for numbers in ([], [5], [3, 3, 1 << 47, 0, 7], list(range(1000))):
        assert unpack(pack(np.array(numbers, np.int64))).tolist() == numbers
