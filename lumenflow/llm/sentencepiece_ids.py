"""SentencePiece ids of texts, found by a Viterbi search that settles ids as it goes, and texts of ids."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.arrow import map_texts
from lumenflow.llm.workers import keep

SPACE = "▁"
#: A run of spaces with what follows it. No piece holds a space after another character, so every path parts there.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: The same, parted also between letters, digits and signs, for files without a piece of two kinds.
PART = re.compile(rf"{SPACE}*(?:[^\W\d_]+|[\d_]+|[^\w{SPACE}]+)|{SPACE}+")
BYTES = re.compile("[\udc00-\udcff]+")
MAX_CACHED = 400_000
#: Longer words are not remembered.
MAX_WORD = 100
#: Characters read between two looks for a boundary that all paths share.
STRIDE = 32
#: The longest end of the text read so far that begins a piece, the pieces that end with it, each with its length and
#: the pieces known to stand before it or not, and the states that follow by the next character.
type State = tuple[str, list[tuple[str, int, dict[str, bool]]], dict[str, State]]


class PieceSearch:
    """The best way to cut text into pieces with scores."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.prefixes = {piece[:size] for piece in scores for size in range(1, len(piece) + 1)}
        # Merge ranks are whole numbers below zero, one for each piece; log-probabilities are not.
        self.merges = all(score == int(score) for score in scores.values())
        self.lowest = min(scores.values()) - 10
        self.histories: dict[str, tuple[list[float], list[str], list[str], bool]] = {}
        self.lefts: dict[str, dict[str, bool]] = {}
        self.n_pairs = self.n_steps = 0
        self.states: dict[str, State] = {"": ("", [], {})}

    def _history(self, piece: str) -> tuple[list[float], list[str], list[str], bool]:
        """How merging makes a piece: the rank of each merge, the first and last part before and after each, and
        whether one part is left."""
        if piece not in self.histories:
            parts, ranks, firsts, lasts = list(piece), [], [piece[0]], [piece[-1]]
            while True:
                found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.scores]
                if not found:
                    break
                rank, i = min(found)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                ranks.append(rank)
                firsts.append(parts[0])
                lasts.append(parts[-1])
            if len(self.histories) > MAX_CACHED:
                self.histories.clear()
            self.histories[piece] = ([*ranks, math.inf], firsts, lasts, len(parts) == 1)
        return self.histories[piece]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging makes ``right`` and keeps the boundary between it and ``left``, which is empty at the start
        of a text. A way of cutting a text is the one that merging finds if this holds for all its neighbours.

        The best-ranked merge comes first, so both pieces are made step by step until one across
        the boundary would come before the next step of either.
        """
        right_ranks, firsts, _, apart = self._history(right)
        if left:
            left_ranks, _, lasts, left_whole = self._history(left)
            apart = apart and left_whole
        i = j = 0
        while left and apart:
            across = self.scores.get(lasts[i] + firsts[j])
            if across is not None and -across < left_ranks[i] and -across <= right_ranks[j]:
                apart = False
            elif left_ranks[i] == right_ranks[j] == math.inf:
                break
            elif left_ranks[i] <= right_ranks[j]:
                i += 1
            else:
                j += 1
        if self.n_pairs > MAX_CACHED:
            self.n_pairs = 0
            for known in self.lefts.values():
                known.clear()
        self.n_pairs += 1
        self.lefts[right][left] = apart
        return apart

    def _step(self, state: State, character: str) -> State:
        """The state after one more character."""
        seen = state[0] + character
        while len(seen) > 1 and seen not in self.prefixes:
            seen = seen[1:]
        if seen not in self.states:
            ends = [seen[i:] for i in range(len(seen)) if seen[i:] in self.scores or i == len(seen) - 1]
            self.states[seen] = (seen, [(piece, len(piece), self.lefts.setdefault(piece, {})) for piece in ends], {})
        if self.n_steps > MAX_CACHED:
            self.n_steps = 0
            for _, _, following in self.states.values():
                following.clear()
        self.n_steps += 1
        state[2][character] = self.states[seen]
        return self.states[seen]

    def cut(self, text: str) -> Iterator[str]:
        """The pieces of a text. Paths are kept only from the last settled boundary on."""
        last, value, settled, state = {0: ""}, {0: 0.0}, 0, self.states[""]

        def path(at: int) -> list[int]:
            """Boundaries of the best way from the settled one to ``at``, in reverse."""
            found = [at]
            while at > settled:
                at -= len(last[at])
                found.append(at)
            return found

        for end, character in enumerate(text, 1):
            state = state[2].get(character) or self._step(state, character)
            if self.merges:
                for piece, size, lefts in state[1]:
                    left = last[end - size]
                    apart = lefts.get(left)
                    if self._may_follow(left, piece) if apart is None else apart:
                        last[end] = piece
                        break
            else:
                value[end], last[end] = max((value[end - size] + self.scores.get(piece, self.lowest), piece)
                                            for piece, size, _ in state[1])
            if end % STRIDE == 0:
                # No later piece begins before the state's own text; what all paths to there on share is settled.
                shared = sorted(set.intersection(*(set(path(at)) for at in range(end - len(state[0]), end + 1))))
                for bound in shared[1:]:
                    yield last[bound]
                settled = shared[-1]
                last = {at: piece for at, piece in last.items() if at >= settled}
                value = {at: total for at, total in value.items() if at >= settled}
        for bound in path(len(text))[-2::-1]:
            yield last[bound]


class KnownWords(dict[str, tuple[int, ...]]):
    """The ids of words, found when first asked for."""

    def __init__(self, find: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.find(word)
        if len(word) <= MAX_WORD:
            if len(self) >= MAX_CACHED:
                self.clear()
            self[word] = ids
        return ids


def _names(library: sentencepiece.SentencePieceProcessor) -> tuple[dict[str, int], dict[int, int]]:
    """The ids of the pieces that stand for text, and of those that stand for single bytes."""
    texts, values = {}, {}
    for i in range(library.get_piece_size()):
        if library.is_byte(i):
            values[int(library.id_to_piece(i)[3:-1], 16)] = i
        elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
            texts[library.id_to_piece(i)] = i
    return texts, values


class Encoder:
    """Ids of texts under a SentencePiece file."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = library.normalize
        self.ids, self.byte_ids = _names(library)
        self.unknown = library.unk_id()
        self.search = PieceSearch({piece: library.get_score(i) for piece, i in self.ids.items()})
        self.split = (PART if all(len(PART.findall(piece)) == 1 for piece in self.ids) else WORD).findall
        self.words = KnownWords(self._word_ids)

    def _word_ids(self, word: str) -> tuple[int, ...]:
        found: list[int] = []
        for piece in self.search.cut(word):
            if piece in self.ids:
                found.append(self.ids[piece])
            elif self.byte_ids:
                found += [self.byte_ids[value] for value in piece.encode()]
            else:
                found.append(self.unknown)
        return tuple(found)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.words.__getitem__, self.split(self.normalize(text)))))


class Decoder:
    """Texts of ids under a SentencePiece file."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces, byte_ids = _names(library)
        self.prefixed = library.normalize("a").startswith(SPACE)
        self.texts = [""] * library.get_piece_size()
        for piece, i in pieces.items():
            self.texts[i] = piece.replace(SPACE, " ")
        for value, i in byte_ids.items():
            self.texts[i] = chr(0xDC00 + value)

    def decode(self, ids: list[int]) -> str:
        text = "".join(map(self.texts.__getitem__, ids))
        text = BYTES.sub(lambda run: bytes(ord(c) - 0xDC00 for c in run[0]).decode("utf-8", "replace"), text)
        return text[1:] if self.prefixed and text.startswith(" ") else text


def _ready[T: (Encoder, Decoder)](kind: type[T], model: bytes) -> T:
    """One object for each worker process, which keeps the words that earlier tasks have cut.

    Workers that encode and workers that decode run side by side and change places between tasks. One that decodes
    drops the words it knew, so that only those that encode hold any.
    """
    return keep((kind, model), lambda: kind(model))


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The SentencePiece ids of each whole text, and how many there are.

    The search walks through the text once. For a unigram file it looks for the highest sum of
    scores; for a merge-based file it keeps only cuts that merging would leave, which gives the
    library's own ids. It keeps paths no further back than the last boundary that all surviving
    paths share. Characters without a piece become byte pieces, or the unknown id where the
    file has none. Null and empty texts have no ids; repeated rows are encoded each.
    """
    model = Path(model_file).read_bytes()

    def work(texts: list[str]) -> dict[str, list]:
        encode = _ready(Encoder, model).encode
        ids = [encode(text) for text in texts]
        return {"n_tokens": [len(own) for own in ids], "ids": ids}

    return map_texts(docs, id_col, text_col, "n_tokens long, ids array<int>", work)


def decode_ids(encoded: DataFrame, model_file: str, keep: str | list[str] = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The columns to ``keep`` and the ``text`` of each row's ids; null and empty ids give an empty text.

    The text equals the encoded one whenever the file's normalisation changes nothing but spaces.
    """
    model = Path(model_file).read_bytes()
    no_ids = F.array().cast("array<int>")
    return map_texts(encoded, keep, ids_col, "text string",
                     lambda rows: {"text": list(map(_ready(Decoder, model).decode, rows))}, empty=no_ids)
