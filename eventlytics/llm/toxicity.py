"""Toxicity severity: cumulative-link ordinal regression over sparse word features.

The features are word beginnings of 3 to 8 letters (so inflected forms share
them), counted per hundred words of the text.  Labels only tell toxic from clean,
so a fit first grades the toxic rows: markers are beginnings far more frequent in
toxic than in clean rows, and a toxic row's share of marker words gives grade 1, 2
or 3 by thirds.  One weight per beginning is then shared by all ordered
thresholds, ``P(grade >= k) = 1 / (1 + exp(threshold_k - weighted features))``, and the
expected severity is the sum of those probabilities (0 to ``GRADES``).

The fit reads a bounded sample of the labelled rows; scoring reads every text whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from eventlytics.llm.training import labelled_sample

GRADES = 3
LENGTHS = range(3, 9)
SMOOTHING = 60
_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    """Lower-case runs of letters; null and empty texts have none."""
    return _WORD.findall(text.lower()) if text else []


def beginnings(word: str) -> list[str]:
    return [word[:k] for k in LENGTHS if len(word) >= k]


def _scale(n: int) -> float:
    """Turns a count into one per hundred words; short texts count as longer by ``SMOOTHING`` words."""
    return 100 / (n + SMOOTHING)


class _Sums(dict):
    """Total weight per word, worked out on first sight; forgets all when it holds many words."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= 500_000:
            self.clear()
        total = self[word] = sum(self.weights.get(b, 0.0) for b in beginnings(word))
        return total


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings and the ascending thresholds of the grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def severities(self, texts: pd.Series, sums: _Sums | None = None) -> pd.DataFrame:
        weigh = (sums or _Sums(self.weights)).__getitem__
        totals = np.fromiter((sum(map(weigh, found)) * _scale(len(found)) for found in map(words, texts)), float, len(texts))
        reach = 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - totals[:, None], -30, 30)))
        return pd.DataFrame({"severity": reach.sum(1), "toxic_probability": reach[:, 0], "grade": (reach >= 0.5).sum(1).astype("int32")})

    def severity(self, text: Column) -> Column:
        """Struct of expected severity, probability of any toxicity, and the grade; null counts as empty."""

        @pandas_udf("severity double, toxic_probability double, grade int")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            sums = _Sums(self.weights)
            for texts in batches:
                yield self.severities(texts, sums)

        return toxicity(text)


def _markers(rows: list[list[str]], toxic: np.ndarray, least: int, odds: float) -> list[str]:
    """Beginnings held by at least ``least`` words of toxic rows, ``odds`` times as often as in clean ones.

    A word counts once per row, so a text that repeats one word adds little.
    """
    seen = [Counter(), Counter()]
    for found, y in zip(rows, toxic):
        seen[int(y)].update(set(found))
    counts = [Counter(), Counter()]
    for mine, of_words in zip(counts, seen):
        for word, n in of_words.items():
            for b in beginnings(word):
                mine[b] += n
    share = (sum(seen[0].values()) + 1) / (sum(seen[1].values()) + 1)
    return sorted(b for b, n in counts[1].items() if n >= least and n * share >= odds * (counts[0][b] + 1))


def fit_rows(texts: list[str | None], toxic: np.ndarray, least: int = 10, odds: float = 6.0, decay: float = 0.02, steps: int = 400) -> ToxicityModel:
    """Fit on texts in memory; ``toxic`` is 1 or 0.  Repeated texts count once.

    Without rows of both classes no word has a weight and no text is toxic.
    """
    unique = dict(zip(texts, np.asarray(toxic, int)))
    once: dict[str, str] = {}  # one object for each distinct word keeps the rows small
    rows = [[once.setdefault(w, w) for w in words(text)] for text in unique]
    toxic = np.fromiter(unique.values(), int, len(unique))
    markers = _markers(rows, toxic, least, odds) if 0 < toxic.sum() < len(toxic) else []
    if not markers:
        return ToxicityModel({}, np.array([30.0, 31.0, 32.0]))
    column = {b: i for i, b in enumerate(markers)}
    x, share = np.zeros((len(rows), len(column)), np.float32), np.zeros(len(rows))
    for i, found in enumerate(rows):
        for word in found:
            if hits := [column[b] for b in beginnings(word) if b in column]:
                x[i, hits] += _scale(len(found))
                share[i] += _scale(len(found))
    cuts = np.quantile(share[toxic == 1], [k / GRADES for k in range(1, GRADES)])
    grades = np.where(toxic == 1, 1 + np.searchsorted(cuts, share), 0)

    # Thresholds are a first value and positive gaps, which keeps them in order.
    w, first, gaps = np.zeros(len(column)), 2.0, np.zeros(GRADES - 1)
    state = [np.zeros(len(column) + GRADES), np.zeros(len(column) + GRADES)]
    index = np.arange(len(rows))
    for t in range(1, steps + 1):
        theta = first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
        reach = 1 / (1 + np.exp(np.clip(theta[None, :] - (x @ w)[:, None], -30, 30)))
        bounds = np.hstack([np.ones((len(rows), 1)), reach, np.zeros((len(rows), 1))])
        slopes = bounds * (1 - bounds)
        chance = np.maximum(bounds[index, grades] - bounds[index, grades + 1], 1e-9)
        upper, lower = slopes[index, grades] / chance, slopes[index, grades + 1] / chance
        by_theta = np.array([(upper * (grades == k + 1) - lower * (grades == k)).sum() for k in range(GRADES)])
        gradient = np.concatenate([x.T @ (lower - upper) + decay * w, [by_theta.sum()], [by_theta[k + 1 :].sum() * np.exp(gaps[k]) for k in range(GRADES - 1)]])
        state = [0.9 * state[0] + 0.1 * gradient, 0.99 * state[1] + 0.01 * gradient**2]
        move = 0.05 * (state[0] / (1 - 0.9**t)) / (np.sqrt(state[1] / (1 - 0.99**t)) + 1e-8)
        w, first, gaps = w - move[: len(w)], first - move[len(w)], np.clip(gaps - move[len(w) + 1 :], -4, 4)
    theta = first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
    return ToxicityModel({b: float(w[i]) for b, i in column.items()}, theta)


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 6000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents, joined on ``doc_id``."""
    sample = labelled_sample(documents, labels, label, max_rows)
    return fit_rows(list(sample["text"]), sample["label"].to_numpy())
