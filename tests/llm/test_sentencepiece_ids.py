"""SentencePiece ids against the library, against a search of all cuts, and as exact round trips."""

from __future__ import annotations

from itertools import combinations

import sentencepiece

from lumenflow.llm import jobs, sentencepiece_ids
from lumenflow.sources.tables import read_table

ODD = [None, "", " ", "  two  spaces ", "a\n\tb\x00c", "ﬁ Ａ é é", "日本語 текст \U0001f600", "x" * 5_000, "=-" * 3_000,
       "▁ literal ▁▁mark", "un" + "believ" * 30 + "able", "word " * 30_000]


def test_ids_equal_the_library_and_decode_to_the_text(spark, sf001):
    file = jobs.tokenizer_file("piece_bpe_32k.model")
    texts = [(i, text, [1]) for i, text in enumerate(ODD * 2)]
    texts += [(100 + r.doc_id, r.text, None) for r in read_table(spark, sf001, "documents").collect()]
    docs = spark.createDataFrame(texts, "doc_id long, text string, ids array<int>")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    encoded = sentencepiece_ids.encode_texts(docs, file)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(text or "") for i, text, _ in texts}
    decoded = {r.doc_id: r.text for r in sentencepiece_ids.decode_ids(encoded, file).collect()}
    assert decoded == {i: (text or "").replace("▁", " ") for i, text, _ in texts}
    assert jobs.encoded_and_checked(docs.limit(0), file).count() == 0


def test_scores_without_merges_give_the_best_sum():
    pieces = sentencepiece_ids.PieceSearch(
        {"a": -2.5, "b": -2.25, "c": -3.0, "ab": -3.5, "bc": -2.75, "abc": -6.1, "ca": -4.0})

    def total(parts):
        return sum(pieces.scores.get(part, pieces.lowest if len(part) == 1 else -1e9) for part in parts)

    for text in ("abcabcab", "ccabxbca", "bbbbaaca"):
        cuts = (sorted({0, len(text), *inner}) for n in range(len(text)) for inner in combinations(range(1, len(text)), n))
        best = max(total([text[a:b] for a, b in zip(cut, cut[1:])]) for cut in cuts)
        found = list(pieces.cut(text))
        assert "".join(found) == text and total(found) == best
    assert "".join(pieces.cut("abcab" * 2_000)) == "abcab" * 2_000


def test_kept_ids_are_sent_to_python_once(spark, capsys):
    file = jobs.tokenizer_file("piece_bpe_32k.model")
    encode = sentencepiece.SentencePieceProcessor(model_file=file).encode
    rows = [(1, encode("two words")), (2, None), (3, []), (4, encode("a third"))]
    decoded = sentencepiece_ids.decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"), file, ["doc_id", "ids"])
    decoded.explain()
    assert "_text" not in capsys.readouterr().out
    assert [tuple(r) for r in decoded.orderBy("doc_id").collect()] == [(*row, text) for row, text in zip(rows, ("two words", "", "", "a third"))]
