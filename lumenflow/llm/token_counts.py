"""Token counts without token ids: each distinct pre-token is tokenized once per worker."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lumenflow.llm.arrow import map_texts
from lumenflow.llm.workers import keep

MAX_CACHED = 500_000


class PieceCounts:
    """Pieces per white-space-delimited pre-token, remembered up to ``MAX_CACHED`` pre-tokens."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces: dict[bytes, int] = {}

    def totals(self, texts: list[bytes]) -> list[int]:
        frequencies = [Counter(text.split()) for text in texts]
        new = list(set().union(*frequencies).difference(self.pieces))
        if len(self.pieces) + len(new) > MAX_CACHED:
            self.pieces = {}
            new = list(set().union(*frequencies))
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            encoded = self.tokenizer.encode_batch_fast([word.decode() for word in part], add_special_tokens=False)
            self.pieces.update(zip(part, map(len, encoded), strict=True))
        pieces = self.pieces
        return [sum(n * pieces[word] for word, n in words.items()) for words in frequencies]


def _counts_of(model: str) -> PieceCounts:
    """One object for each worker process, which keeps what earlier tasks have counted."""
    return keep((PieceCounts, model), lambda: PieceCounts(model))


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """UTF-8 bytes and tokens of each whole text, and whether the tokens exceed ``limit``.

    The counts equal the tokenizer's own for a tokenizer that drops white space, such as a
    word-level BPE: no token then spans two runs of other characters, so a text's count is
    the sum over its pre-tokens. Other tokenizers are refused. Frequencies of a document's pre-tokens are
    joined to the piece counts inside the task that holds the document, so nothing is
    shuffled. Null and empty texts have 0 tokens; repeated rows are counted each.
    """
    model = Path(tokenizer_file).read_text(encoding="utf-8")
    probe = Tokenizer.from_str(model)
    if probe.encode("a b", add_special_tokens=False).ids != probe.encode("a \n\tb ", add_special_tokens=False).ids:
        raise ValueError("token_counts needs a tokenizer that drops white space")

    def work(texts: list[str]) -> dict[str, list]:
        encoded = [text.encode() for text in texts]
        totals = _counts_of(model).totals(encoded)
        return {"n_bytes": [len(text) for text in encoded], "n_tokens": totals,
                "over_limit": [n > limit for n in totals]}

    return map_texts(docs, id_col, text_col, "n_bytes long, n_tokens long, over_limit boolean", work)
