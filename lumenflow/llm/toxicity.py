"""Toxicity of texts by how much shorter a dictionary of toxic text makes their passages."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.arrow import map_texts
from lumenflow.llm.words import folded_words
from lumenflow.llm.workers import keep

#: Shortest match that the compressor uses, so shorter chance matches do not count.
MATCH_BYTES = 5
WINDOW_BYTES = 48
COMMON_WORDS = 1500
TOXIC_BYTES = 2048
#: Nats of evidence for the toxic class, and the least share of toxic texts, that a passage needs.
EVIDENCE, LEAST_SHARE = 10.0, 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Two zstandard dictionaries and the weights that turn length differences into a score."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]
    name: str = field(default_factory=lambda: uuid.uuid4().hex)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, window_log=16, chain_log=16, hash_log=16, search_log=6,
        min_match=MATCH_BYTES, strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=0, write_checksum=0,
        write_dict_id=0)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _gains(text: str, model: ToxicityModel) -> np.ndarray:
    """For each window of the whole text, the bytes that the toxic dictionary saves over the ordinary one."""
    toxic, ordinary = keep(("compressors", model.name), lambda: (_compressor(model.toxic).compress, _compressor(model.ordinary).compress))
    body, start, gains = b" ".join(folded_words(text)) + b" ", 0, []
    while start < len(body):
        end = body.find(b" ", start + WINDOW_BYTES) + 1 or len(body)
        window = b" " + body[start:end]
        gains.append(len(ordinary(window)) - len(toxic(window)))
        start = end
    return np.array(gains or [0])


def _features(gains: np.ndarray) -> list[float]:
    top = np.sort(gains)[-2:]
    return [1.0, float(top[-1]), float(top[0]) if len(gains) > 1 else 0.0, float((gains >= 3).mean()),
            math.log(len(gains)), float(gains.mean())]


def _toxic_passages(toxic: list[set[bytes]], ordinary: list[set[bytes]]) -> list[bytes]:
    """Words and beginnings of words that mark toxic texts, the strongest first."""
    def parts(words: set[bytes]) -> set[bytes]:
        spaced = [b" " + word + b" " for word in words]
        return {word[:size] for word in spaced for size in range(MATCH_BYTES, 9)} | set(spaced)

    counts = Counter(part for words in toxic for part in parts(words))
    least = max(3, LEAST_SHARE * len(toxic))
    counts = {part: n for part, n in counts.items() if n >= least and len(part) >= MATCH_BYTES}
    owners: dict[bytes, list[int]] = {part: [] for part in counts}
    for i, words in enumerate(toxic):
        for part in parts(words) & counts.keys():
            owners[part].append(i)
    others = Counter(part for words in ordinary for part in parts(words) & counts.keys())
    share = len(toxic) / (len(toxic) + len(ordinary))
    scored = []
    for part, n in counts.items():
        m, rate = others[part], n / len(toxic)
        evidence = n * math.log(n / ((n + m) * share)) + (m * math.log(m / ((n + m) * (1 - share))) if m else 0)
        if evidence >= EVIDENCE and rate > 8 * m / max(len(ordinary), 1):
            scored.append((-rate * math.log(rate * (len(ordinary) + 1) / (m + 0.5)), -len(part), part))
    chosen: list[bytes] = []
    found = Counter()
    for _, _, part in sorted(scored):
        if any(part in other or other in part for other in chosen):
            continue
        # Copies of one text share its rare words; those add no text that isn't covered already.
        if sum(found[i] < 2 for i in owners[part]) >= max(2, least / 2) and sum(map(len, chosen)) < TOXIC_BYTES:
            chosen.append(part)
            found.update(owners[part])
    return chosen


def _dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Both end with the same common words; before those, each has passages of its own class.

    The ordinary passages are the commonest words that share ``MATCH_BYTES`` bytes with a toxic
    passage, so that only what ordinary text never says is cheaper with the toxic dictionary.
    """
    plain = [set(folded_words(text)) for text in ordinary]
    passages = b"".join(reversed(_toxic_passages([set(folded_words(text)) for text in toxic], plain)))
    frequent = [word for word, _ in Counter(word for words in plain for word in words).most_common()]
    wanted = {passages[i:i + MATCH_BYTES] for i in range(len(passages) - MATCH_BYTES + 1)}
    similar = {}
    for word in frequent:
        spaced = b" " + word + b" "
        for i in range(len(spaced) - MATCH_BYTES + 1):
            if spaced[i:i + MATCH_BYTES] in wanted:
                similar.setdefault(spaced[i:i + MATCH_BYTES], word)
    counterpart = b" " + b" ".join(dict.fromkeys(similar.values())) + b" "
    size = max(len(passages), len(counterpart), 8)
    common = b" ".join(reversed(frequent[:COMMON_WORDS])) + b" "
    return passages.rjust(size, b"#") + common, counterpart.rjust(size, b"#") + common


def _logistic(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton steps on scaled columns."""
    mean, spread = rows.mean(0), rows.std(0)
    mean[0], spread = 0.0, np.where(spread > 0, spread, 1.0)
    scaled, weights = (rows - mean) / spread, np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(scaled @ weights, -30, 30)))
        slope = scaled.T @ (labels - chance) - 0.1 * weights
        weights += np.linalg.solve((scaled.T * (chance * (1 - chance))) @ scaled + 0.1 * np.eye(len(weights)), slope)
    weights = weights / spread
    weights[0] -= mean @ weights
    return weights


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = 8000,
                 max_bytes: int = 48 << 20) -> ToxicityModel:
    """Fit the dictionaries on half of a sample of labelled rows and the thresholds on the other half.

    The sample is chosen by a hash of the text. It has about ``max_rows`` rows, and ends at
    ``max_bytes`` of text. Labels other than 0 and 1 are left out. If a class is missing, the
    model scores every text by the share of toxic rows.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.coalesce(text_col, F.lit("")).alias("text"),
                                                              F.col(label_col).cast("int").alias("label"))
    share = min(1.0, max_rows / max(rows.count(), 1))
    sample: list[tuple[int, str]] = []
    size = 0
    chosen = rows.withColumn("turn", F.pmod(F.xxhash64("text"), F.lit(1_000_000))).where(F.col("turn") < share * 1e6)
    for row in chosen.toLocalIterator():
        size += len(row.text)
        if size > max_bytes:
            break
        sample.append((row.turn, row.label, row.text))
    sample.sort()
    first, second = sample[::2], sample[1::2]
    toxic, ordinary = ([text for _, label, text in first if label == kind] for kind in (1, 0))
    if not toxic or not ordinary or len({label for _, label, _ in second}) < 2:
        rate = np.clip(np.mean([label for _, label, _ in sample] or [0]), 1e-6, 1 - 1e-6)
        return ToxicityModel(b"#" * 8, b"#" * 8, (float(np.log(rate / (1 - rate))), 0.0, 0.0, 0.0, 0.0, 0.0))
    model = ToxicityModel(*_dictionaries(toxic, ordinary), ())
    rows = np.array([_features(_gains(text, model)) for _, _, text in second])
    weights = _logistic(rows, np.array([label for _, label, _ in second]))
    return ToxicityModel(model.toxic, model.ordinary, tuple(map(float, weights)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A score from 0 to 1 for each whole text. Null and empty texts are scored as one window without gain."""
    def work(texts: list[str]) -> dict[str, list]:
        rows = np.array([_features(_gains(text, model)) for text in texts])
        return {"score": (1 / (1 + np.exp(-np.clip(rows @ np.array(model.weights), -30, 30)))).tolist()}

    return map_texts(docs, id_col, text_col, "score double", work)
