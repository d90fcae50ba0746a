"""N-best segmentation of texts into the pieces of a SentencePiece model.

All ways to spell a text with the model's pieces form a lattice. A forward
Viterbi pass finds the best score up to every position. For alternatives, a
backward A-star search starts at the end and uses those scores as its estimate
of what is left; as they are exact, it meets the segmentations in order, best
first.

A score is the log probability of a segmentation, the sum over its pieces.
Models made by merging store only the order of merges, so
``piece_log_probabilities`` counts how often the model uses each of its pieces
in a corpus. The pieces stay as they are.

No piece reaches across the boundary between a word and what follows it, so
both run word by word, and each word is worked out once for all texts that a
worker has at hand. The n best segmentations of a text differ from its best
one in at most n-1 words, namely those whose second choice costs least; only
these are searched for alternatives.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from itertools import accumulate, chain, pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"

# A word with the spaces before it, its letters apart from other characters.
PARTS = re.compile(r" *[^\W\d_]+| *[^ \n\w]+| *[\d_]+| +|\n| *\w")


# Words up to this length are worked out many at a time.
SHORT = 32
WORDS_AT_A_TIME = 8192

# Texts are worked on together up to so many characters, which bounds a worker's memory.
CHARACTERS_AT_A_TIME = 300_000

# Texts that are spelled and handed on together.
TEXTS_AT_A_TIME = 256


class Segmentation(NamedTuple):
    score: float
    ids: bytes  # unsigned 32-bit integers


# More than any character's number.
CODE_POINTS = 1 << 21


class Words(dict):
    """The best segmentation of every word looked up so far, by row.

    ``words[word]`` is the word's row; a new word gets the next one and waits
    in ``new`` until its results are added to the arrays.
    """

    def __init__(self) -> None:
        self.new: list[str] = []
        self.scores, self.losses, self.starts, self.sizes, self.ids = array("d"), array("d"), array("q"), array("q"), array("I")

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = row = len(self)
        return row


def runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and sizes, one after the other."""
    ends = sizes.cumsum()
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]


class Pieces:
    """The pieces of a SentencePiece model file and what they spell."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.names = [model.id_to_piece(i) for i in range(len(model))]
        self.file_scores = [model.get_score(i) for i in range(len(model))]
        self.plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        spelled = {i: self.names[i].replace(SPACE, " ").encode() for i in self.plain} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.spelling = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(len(model))), np.uint8)
        self.spelling_sizes = np.array([len(spelled.get(i, b"")) for i in range(len(model))])
        self.spelling_starts = self.spelling_sizes.cumsum() - self.spelling_sizes

    def text(self, ids: bytes) -> str:
        """The text that ``ids`` spell."""
        pieces = np.frombuffer(ids, np.uint32)
        spelled = runs(self.spelling, self.spelling_starts[pieces], self.spelling_sizes[pieces])
        return spelled.tobytes().decode("utf-8", "replace").removeprefix(" ")


class PieceModel(Pieces):
    """Finds the best segmentations into the pieces of a model.

    ``scores`` has a log probability for every id; without it, those of the
    file hold. At most about ``remembered`` words are kept between calls.
    """

    def __init__(self, path: str, scores: Sequence[float] | None = None, remembered: int = 120_000):
        super().__init__(path)
        self.scores = self.file_scores if scores is None else scores
        self.pieces = {self.names[i]: (self.scores[i], array("I", [i]).tobytes()) for i in self.plain}
        # Every opening of a piece, with the piece itself where there is one.
        self.openings = {piece[:k]: None for piece in self.pieces for k in range(1, len(piece))} | self.pieces
        # The tree of openings as numbers: its steps (from an opening, by a character) in order; step i leads to opening i + 1.
        order = sorted(self.openings, key=lambda opening: (len(opening), opening))
        number = {"": 0} | {opening: i + 1 for i, opening in enumerate(order)}
        self.steps = np.array([number[o[:-1]] * CODE_POINTS + ord(o[-1]) for o in order] + [np.iinfo(np.int64).max])
        id_of = {self.names[i]: i for i in self.plain}
        self.piece_at = np.array([-1] + [id_of.get(o, -1) for o in order])
        self.score_of = np.array(self.scores)
        self.characters = {" ", *(p for p in self.pieces if len(p) == 1)} - {SPACE}
        joined = re.compile(rf"[^{SPACE}]{SPACE}|\n|[^\W\d_][\W\d_]|(?![{SPACE}])[\W\d_][^\W\d_]")
        crossing = [re.escape(piece.replace(SPACE, " ")) for piece in self.pieces if joined.search(piece)]
        self.crossing = re.compile(f"(?=({'|'.join(crossing)}))") if crossing else None
        self.words, self.remembered = Words(), remembered
        self.alternatives = lru_cache(maxsize=remembered // 10)(self.search)

    def parts(self, text: str) -> list[str]:
        """``text`` cut where no piece of the model reaches across."""
        parts = PARTS.findall(text)
        spans = [m.span(1) for m in self.crossing.finditer(text)] if self.crossing else []
        if not spans:
            return parts
        cuts = [0, *accumulate(map(len, parts))]
        for start, end in spans:
            del cuts[bisect_right(cuts, start) : bisect_left(cuts, end)]
        return [text[i:j] for i, j in pairwise(cuts)]

    def spelled(self, character: str) -> tuple[float, bytes]:
        """Score and ids of a character that no piece has, as its bytes."""
        ids = [self.byte_ids[b] for b in character.replace("\0", SPACE).encode("utf-8", "replace")]
        return sum(self.scores[i] for i in ids), array("I", ids).tobytes()

    def viterbi(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
        """The best segmentation of many short words whose characters are all pieces.

        Returns scores, what the second best costs, the numbers of ids, and the
        ids of all words one after the other. Every step moves all words that
        are still on their way to a piece one character further in the tree of pieces.
        """
        letters = np.array([w.replace(" ", SPACE) for w in words], f"U{SHORT}").view(np.uint32).reshape(-1, SHORT).T.astype(np.int64)
        sizes = (letters > 0).sum(0)
        shape = (sizes.max() + 1, len(words))
        best, second = np.full(shape, -inf), np.full(shape, -inf)
        origin, piece = np.zeros(shape, np.int64), np.full(shape, -1)
        best[0] = 0
        for start in range(len(best) - 1):
            rows, node, end = np.flatnonzero(sizes > start), 0, start
            while len(rows):
                step = node * CODE_POINTS + letters[end, rows]
                found = np.searchsorted(self.steps, step)
                known = self.steps[found] == step
                rows, node, end = rows[known], found[known] + 1, end + 1
                ids = self.piece_at[node]
                whole = ids >= 0
                at, ids = rows[whole], ids[whole]
                score, behind, top = best[start, at] + self.score_of[ids], second[start, at] + self.score_of[ids], best[end, at]
                second[end, at] = np.maximum(np.maximum(second[end, at], behind), np.minimum(score, top))
                better = score > top
                at = at[better]
                best[end, at], origin[end, at], piece[end, at] = score[better], start, ids[better]
                if end == len(best) - 1:
                    break
                longer = sizes[rows] > end
                rows, node = rows[longer], node[longer]
        rows, end = np.arange(len(words)), sizes.copy()
        chosen = np.full((len(words), len(best)), -1)
        while len(rows):
            chosen[rows, end] = piece[end, rows]
            end = origin[end, rows]
            rows, end = rows[end > 0], end[end > 0]
        used, rows = chosen >= 0, np.arange(len(words))
        return best[sizes, rows], best[sizes, rows] - second[sizes, rows], used.sum(1), chosen[used].astype(np.uint32).tobytes()

    def learn(self, words: Words) -> None:
        """Work out the new words: short ones together, odd ones by searching for their two best."""
        new = words.new
        short = np.array([len(w) <= SHORT and self.characters.issuperset(w) for w in new], bool)
        scores, losses, sizes, ids = np.zeros(len(new)), np.full(len(new), inf), np.zeros(len(new), np.int64), b""
        if short.any():
            plain = [w for w, s in zip(new, short) if s]
            found = [self.viterbi(plain[at : at + WORDS_AT_A_TIME]) for at in range(0, len(plain), WORDS_AT_A_TIME)]
            scores[short], losses[short], sizes[short] = (np.concatenate(column) for column in list(zip(*found))[:3])
            ids = b"".join(own for *_, own in found)
        odd = np.flatnonzero(~short)
        for i in odd:
            first, *rest = self.search(new[i], 2)
            scores[i], sizes[i] = first.score, len(first.ids) // 4
            losses[i] = first.score - rest[0].score if rest else inf
            ids += first.ids
        order, starts = np.concatenate([np.flatnonzero(short), odd]), np.zeros(len(new), np.int64)
        starts[order] = len(words.ids) + sizes[order].cumsum() - sizes[order]
        for stored, found in zip((words.scores, words.losses, words.starts, words.sizes), (scores, losses, starts, sizes)):
            stored.frombytes(found.tobytes())
        words.ids.frombytes(ids)
        new.clear()

    def search(self, part: str, n: int) -> list[Segmentation]:
        """The ``n`` best segmentations of ``part`` (fewer if there are fewer)."""
        text = part.replace(SPACE, "\0").replace(" ", SPACE)
        size, opening = len(text), self.openings.get
        ahead, into = [-inf] * (size + 1), [[] for _ in range(size + 1)]
        ahead[0] = 0.0
        for start in range(size):
            reached = ahead[start]
            for end in range(start + 1, size + 1):
                if (piece := opening(text[start:end], False)) is False:
                    break
                if piece:
                    into[end].append((start, piece))
                    if reached + piece[0] > ahead[end]:
                        ahead[end] = reached + piece[0]
            if text[start] not in self.pieces:
                piece = self.spelled(text[start])
                into[start + 1].append((start, piece))
                ahead[start + 1] = max(ahead[start + 1], reached + piece[0])
        found, order = [], 0
        # Ids are linked from front to back. Of equally good paths the newest goes on, so that ties don't multiply.
        paths = [(-round(ahead[size], 6), order, size, 0.0, None)]
        while paths and len(found) < n:
            _, _, at, behind, ids = heappop(paths)
            if not at:
                spelled = []
                while ids:
                    piece, ids = ids
                    spelled.append(piece)
                found.append(Segmentation(behind, b"".join(spelled)))
                continue
            for start, (score, piece) in into[at]:
                order -= 1
                heappush(paths, (-round(ahead[start] + behind + score, 6), order, start, behind + score, (piece, ids)))
        return found

    def segment(self, texts: list[str], n: int) -> list[list[Segmentation]]:
        """The ``n`` best segmentations of each text, which starts as if after a space."""
        if len(self.words) > self.remembered:
            self.words = Words()
        words, parts = self.words, [self.parts(" " + text) for text in texts]
        rows = np.fromiter(map(words.__getitem__, chain.from_iterable(parts)), np.int64)
        if words.new:
            self.learn(words)
        scores, losses = np.frombuffer(words.scores)[rows], np.frombuffer(words.losses)[rows]
        sizes = np.frombuffer(words.sizes, np.int64)[rows]
        ids = runs(np.frombuffer(words.ids, np.uint32), np.frombuffer(words.starts, np.int64)[rows], sizes)
        places = np.concatenate([[0], sizes.cumsum()])
        results, end = [], 0
        for own in parts:
            start, end = end, end + len(own)
            best = ids[places[start] : places[end]].tobytes()
            results.append(self.departures(own, scores[start:end].sum(), losses[start:end], best, 4 * (places[start : end + 1] - places[start]), n))
        return results

    def departures(self, parts: list[str], total: float, losses: np.ndarray, best: bytes, places: np.ndarray, n: int) -> list[Segmentation]:
        """The best segmentation of a text and the ``n - 1`` cheapest ways to depart from it.

        ``losses`` says what the second choice of each part costs, ``places``
        where its ids begin in ``best``.
        """
        if n > 1 and len(losses) >= n:
            near = np.flatnonzero(losses <= np.partition(losses, n - 2)[n - 2])
            near = np.sort(near[np.argsort(losses[near], kind="stable")][: n - 1])
        else:
            near = np.arange(len(losses) if n > 1 else 0)
        near = [int(i) for i in near if losses[i] < inf]
        choices = [self.alternatives(parts[i], n) for i in near]
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for options in choices:
            ways = nsmallest(n, [(cost + options[0].score - o.score, (*picks, k)) for cost, picks in ways for k, o in enumerate(options)])
        found = []
        for cost, picks in ways:
            at, ids = 0, []
            for i, k, options in zip(near, picks, choices):
                ids += [best[at : places[i]], options[k].ids]
                at = places[i + 1]
            found.append(Segmentation(float(total - cost), b"".join([*ids, best[at:]])))
        return found


def piece_log_probabilities(texts: DataFrame, model_path: str, text_col: str = "text") -> list[float]:
    """The log probability of every piece of a model, by id, over all ``texts``.

    Each distinct word is encoded once by the model itself and counts as often
    as it occurs. Pieces that never occur count half a time. Only one number
    for each piece of the model comes back to the session.
    """
    from sentencepiece import SentencePieceProcessor

    words = texts.select(F.explode(F.split(text_col, " ")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = SentencePieceProcessor(model_file=model_path)
        uses = np.zeros(len(model))
        for batch in batches:
            ids = model.encode(batch["word"].tolist(), num_threads=1)
            times = np.repeat(batch["n"].to_numpy(), [len(i) for i in ids])
            uses += np.bincount(np.fromiter(chain.from_iterable(ids), np.int64), times, len(uses))
        used = np.flatnonzero(uses)
        yield pd.DataFrame({"piece": used, "n": uses[used]})

    found = words.mapInPandas(count, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    uses = np.full(len(SentencePieceProcessor(model_file=model_path)), 0.5)
    uses[found["piece"]] = found["n"]
    return np.log(uses / uses.sum()).tolist()


def _in_portions(texts: pd.Series) -> Iterator[pd.Series]:
    """``texts`` in order, a bounded number of characters (or one text) at a time."""
    portion = texts.str.len().cumsum().to_numpy() // CHARACTERS_AT_A_TIME
    for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(portion)) + 1):
        yield texts.iloc[at]


def segmentations(text: Column, model_path: str, n: int, scores: Sequence[float] | None = None) -> Column:
    """An array of up to ``n`` structs (``score``, ``ids``), best first.

    ``scores`` are log probabilities of the pieces by id, as
    ``piece_log_probabilities`` learns them; without them, those of the model
    file hold. ``ids`` holds unsigned 32-bit integers. A null text counts as
    empty, which is the single piece of a space. The model file is read on the
    executors.
    """

    @F.pandas_udf("array<struct<score:double,ids:binary>>")
    def segment(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = PieceModel(model_path, scores)
        for texts in batches:
            for some in _in_portions(texts.fillna("")):
                yield pd.Series([[s._asdict() for s in found] for found in model.segment(some.tolist(), n)], dtype=object)

    return segment(text)


def spelled_text(ids: Column, model_path: str) -> Column:
    """The text of a column of ids; null for null."""

    @F.pandas_udf("string")
    def spell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = Pieces(model_path)
        for rows in batches:
            for at in range(0, len(rows), TEXTS_AT_A_TIME):
                yield rows.iloc[at : at + TEXTS_AT_A_TIME].map(lambda r: None if r is None else model.text(r))

    return spell(ids)
