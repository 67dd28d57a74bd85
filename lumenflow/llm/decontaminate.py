"""Finding benchmark questions and answers inside training texts."""

from __future__ import annotations

import hashlib
import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.arrow import map_texts
from lumenflow.llm.words import FOLD, folded_words
from lumenflow.llm.workers import keep

#: A worker keeps about 150 MB for each MB of benchmark text.
MAX_BENCHMARK_BYTES = 8 << 20
#: Stands for a word that no item has.
UNKNOWN = "\x01\x01"


class Windows:
    """An automaton of all windows of the items; each value is the number of words and the items that have it.

    It reads two characters for each word, the halves of the word's number. So it is a third as large as one that
    reads letters, and no state has many successors. First and second halves are different characters.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        vocabulary = sorted({word for _, words in items for word in words})
        base = math.isqrt(len(vocabulary)) + 1
        self.codes = {word: chr(2 + i // base) + chr(2 + base + i % base) for i, word in enumerate(vocabulary)}
        owners = defaultdict(set)
        for item, words in items:
            own, size = self._coded(words), 2 * min(window, len(words))
            for at in range(0, len(own) - size + 1 if own else 0, 2):
                owners[own[at:at + size]].add(item)
        self.automaton = ahocorasick.Automaton()
        values: dict[tuple, tuple] = {}
        for key, found in owners.items():
            value = len(key) // 2, frozenset(found)
            self.automaton.add_word(key, values.setdefault(value, value))
        self.automaton.make_automaton()

    def _coded(self, words: list[bytes]) -> str:
        return "".join(map(self.codes.get, words, repeat(UNKNOWN)))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, frozenset]]:
        """First word, end and items of each occurrence of a window."""
        if len(self.automaton):
            for last, (size, items) in self.automaton.iter(self._coded(words)):
                yield last // 2 + 1 - size, last // 2 + 1, items


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as character offsets of the original text."""
    raw = np.frombuffer(text.encode(), np.uint8)
    inside = np.frombuffer(text.encode().translate(FOLD), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    starts, ends = edges[::2], edges[1::2]
    chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    runs = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False]))))
    return [{"start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])}
            for a, b in zip(runs[::2], runs[1::2], strict=True)]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                   short_items: bool = True) -> DataFrame:
    """Words of each text that lie in an occurrence of ``window`` consecutive benchmark words.

    Words are runs of letters and digits, ASCII letters in lower case. An item of fewer words
    is one window, or has none without ``short_items``; one without words has none. Per document: its words, the words hit, the
    items found, a digest of their sorted ids, and the hit runs as character offsets of the
    original text. Null texts have no words. An item without an id hits words but is not
    listed, and repeated items count once.

    Documents are never shuffled: each worker scans a text once with an Aho-Corasick automaton
    of the benchmark, built once. The benchmark is a stated query set and travels to every worker, so it
    may have ``MAX_BENCHMARK_BYTES`` at most; a larger one raises ``ValueError`` and can be given in parts.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; give it in parts of {MAX_BENCHMARK_BYTES} at most")
    name = uuid.uuid4().hex
    found_words = [(r.item, folded_words(r.text)) for r in items.collect()]
    sought = docs.sparkSession.sparkContext.broadcast([(item, words) for item, words in found_words if short_items or len(words) >= window])

    def work(texts: list[str]) -> dict[str, list]:
        words = [folded_words(text) for text in texts]
        hits: dict[int, np.ndarray] = {}
        found: dict[int, set] = defaultdict(set)
        windows = keep((Windows, name), lambda: Windows(sought.value, window))
        for k, own in enumerate(words):
            for start, end, owners in windows.find(own):
                hits.setdefault(k, np.zeros(len(own), bool))[start:end] = True
                found[k] |= owners
        ids = [sorted(found[k] - {None}) if k in found else [] for k in range(len(texts))]
        n_hit = [int(hits[k].sum()) if k in hits else 0 for k in range(len(texts))]
        return {"n_words": [len(w) for w in words], "n_hit": n_hit, "n_items": [len(i) for i in ids],
                "items_sha256": [hashlib.sha256(",".join(i).encode()).hexdigest() for i in ids],
                "contaminated": [n > 0 for n in n_hit],
                "spans": [_spans(texts[k], hits[k]) if k in hits else [] for k in range(len(texts))]}

    return map_texts(docs, id_col, text_col, "n_words long, n_hit long, n_items long, items_sha256 string, "
                     "contaminated boolean, spans array<struct<start:int,end:int>>", work)
