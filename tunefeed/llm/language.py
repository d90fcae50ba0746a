"""Language identification by sparse multinomial logistic regression.

A text is its character n-grams (one to three characters, hashed), weighted by
TF-IDF and scaled to length one. The weights are learned by
follow-the-regularised-leader, whose elastic-net penalty leaves most of them at
exactly zero. A temperature fitted on documents kept out of training then turns
the scores into probabilities that can be taken at face value.

Document frequencies are counted over all labelled documents on the executors.
Only the regression is fitted on a sample of bounded size, on Spark's driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hashed n-grams; a power of two.
BUCKETS = 2**14

NGRAM_LENGTHS = (1, 2, 3)

# Characters looked at together, which bounds memory for very long texts.
BLOCK = 1_000_000

UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # one row per bucket and a last one for the bias
    temperature: float


# For every character whether it is a letter.
IS_LETTER = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def ngram_counts(text: str) -> np.ndarray | None:
    """Occurrences per hashed n-gram of the lower-cased text; None without a letter.

    All characters but letters count as blanks.
    """
    text, counts, lettered = text.lower(), np.zeros(BUCKETS, np.int64), False
    reach = max(NGRAM_LENGTHS) - 1
    for at in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[at : at + BLOCK + reach].encode("utf-32-le", "replace"), np.uint32)
        is_letter = IS_LETTER[codes]
        lettered |= bool(is_letter.any())
        codes = np.where(is_letter, codes, np.uint32(32))
        for n in NGRAM_LENGTHS:
            size = min(BLOCK, len(codes) - n + 1)
            if size <= 0:
                continue
            mixed = np.full(size, n, np.uint32)
            for k in range(n):
                mixed = (mixed ^ codes[k : k + size]) * np.uint32(0x9E3779B1)
            counts += np.bincount(mixed >> np.uint32(18), minlength=BUCKETS)
    return counts if lettered else None


def features(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF of length one, with a constant 1 for the bias at the end."""
    weighted = np.log1p(counts) * idf
    return np.append(weighted / np.sqrt((weighted**2).sum()), 1.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    epochs: int = 3,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.5,
) -> np.ndarray:
    """Weights (bucket by class) from rows of (non-zero places, values, class)."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            places, values, label = rows[i]
            w = weights(z[places], n[places])
            error = softmax(values @ w)
            error[label] -= 1
            gradient = np.outer(values, error)
            grown = n[places] + gradient**2
            z[places] += gradient - (np.sqrt(grown) - np.sqrt(n[places])) / alpha * w
            n[places] = grown
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are most likely.

    One wrong label in all is assumed on top of those seen, so that a model
    without an error on these rows does not claim to be certain.
    """
    grid = np.geomspace(0.02, 50, 161)
    truth = np.full(scores.shape, 1 / (len(labels) + 1) / max(1, scores.shape[1] - 1))
    truth[np.arange(len(labels)), labels] = 1 - 1 / (len(labels) + 1)
    loss = [-(truth * np.log(np.maximum(softmax(scores / t), 1e-300))).sum() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(texts: DataFrame, text_col: str) -> tuple[int, np.ndarray]:
    """How many texts have a letter, and in how many each hashed n-gram occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch[text_col]:
                if (counts := ngram_counts(text)) is not None:
                    seen += np.append(counts > 0, True)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS + 1), "texts": seen})

    rows = texts.select(text_col).mapInPandas(count, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts"))
    found = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in rows.collect():
        found[bucket] = n
    return int(found[-1]), found[:-1]


def train_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", per_language: int = 1000
) -> LanguageModel:
    """Learn from documents with a text and a label; rows that lack either are ignored.

    The regression sees about ``per_language`` documents of each language,
    chosen by a hash of their id, a fifth of them only for the temperature.
    Without any labelled text the model knows no language.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
    sizes = {r[0]: r[1] for r in usable.groupBy(label_col).count().collect()}
    languages = sorted(sizes)
    n_texts, frequency = document_frequencies(usable, text_col)
    idf = np.log((1 + n_texts) / (1 + frequency)) + 1
    if not languages or not n_texts:
        return LanguageModel([], idf, np.zeros((BUCKETS + 1, 0)), 1.0)

    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, per_language / sizes[name]))])
    chance = F.pmod(F.xxhash64(F.col(id_col)), F.lit(2**20)) / F.lit(2.0**20)
    sample = usable.where(chance < share[F.col(label_col)])

    @F.pandas_udf("places binary, weights binary")
    def sparse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            x = features(counts, idf) if (counts := ngram_counts(text)) is not None else np.zeros(0)
            rows.append((np.flatnonzero(x).astype(np.int32).tobytes(), x[x != 0].astype(np.float32).tobytes()))
        return pd.DataFrame(rows, columns=["places", "weights"])

    numbers = {name: i for i, name in enumerate(languages)}
    rows = [
        (np.frombuffer(places, np.int32), np.frombuffer(values, np.float32).astype(float), numbers[label])
        for label, places, values in sample.select(label_col, sparse(text_col).alias("x")).select(label_col, "x.*").orderBy("places").collect()
        if places
    ]
    tuning = rows[::5] if len(rows) >= 50 else rows
    training = [row for i, row in enumerate(rows) if i % 5] if len(rows) >= 50 else rows
    weights = fit_ftrl(training, len(languages))
    scores = np.array([values @ weights[places] for places, values, _ in tuning])
    temperature = fit_temperature(scores, np.array([label for *_, label in tuning]))
    return LanguageModel(languages, idf, weights, temperature)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` (its probability) for every text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            counts = ngram_counts(text) if text and model.languages else None
            if counts is None:
                found.append((UNDETERMINED, 0.0))
                continue
            chances = softmax(features(counts, model.idf) @ model.weights / model.temperature)
            best = int(chances.argmax())
            found.append((model.languages[best], float(chances[best])))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)
