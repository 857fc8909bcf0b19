"""Document quality: a linear support vector model over naive Bayes scaled n-grams.

Each text becomes a set of character n-grams (all digits count alike, and so do
all runs of blanks) and of n-grams over its words that only tell which words
repeat the one before them.  A fit weighs every n-gram by the log ratio of its smoothed
counts in the two classes and then solves the L2-regularised hinge loss over
those scaled indicators by dual coordinate descent.  A logistic curve fitted to
the margins turns them into scores between 0 and 1.

The fit reads a bounded sample of the labelled rows (``max_rows``); scoring
reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from eventlytics.llm.training import labelled_sample

SIZES = (1, 2, 3)
BITS = 16
REPEATS = 5
_MIX = np.uint32(0x9E3779B1)


def ngrams(text: str | None) -> np.ndarray:
    """Sorted distinct hashed n-grams of a text; null and empty texts have none.

    The last ``2 ** REPEATS`` numbers stand for n-grams over the words, where a
    word only tells whether it repeats the one before it.
    """
    if not text:
        return np.empty(0, np.int64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[(codes >= 48) & (codes <= 57)] = 48
    blank = codes <= 32
    codes[blank] = 32
    codes = codes[~(blank & np.concatenate(([False], blank[:-1])))]
    seen = np.zeros((1 << BITS) + (1 << REPEATS), bool)
    rolled = np.zeros(len(codes), np.uint32)
    for n in range(1, max(SIZES) + 1):
        if len(codes) < n:
            break
        rolled = (rolled[: len(codes) - n + 1] + codes[n - 1 :] + np.uint32(n)) * _MIX
        rolled ^= rolled >> np.uint32(15)
        if n in SIZES:
            seen[rolled & np.uint32((1 << BITS) - 1)] = True
    words = text.split()
    same = np.fromiter(map(eq, words, words[1:]), np.int64, max(len(words) - 1, 0))
    if len(same) >= REPEATS:
        windows = sum(same[k : len(same) - REPEATS + 1 + k] << k for k in range(REPEATS))
        seen[(1 << BITS) + windows] = True
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed n-grams, their bias, and the curve from margin to score."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, text: str | None) -> float:
        grams = ngrams(text)
        return float(self.weights[grams].sum() / np.sqrt(max(len(grams), 1)) + self.bias)

    def scores(self, texts: pd.Series) -> np.ndarray:
        margins = np.fromiter(map(self.margin, texts), float, len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))

    def score(self, text: Column) -> Column:
        """Score of a text column, 0 to 1; higher: more like the good rows.  Null counts as empty."""

        @pandas_udf("double")
        def quality_score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(self.scores(texts))

        return quality_score(text)


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to classes, by Newton steps."""
    x, w = np.stack([margins, np.ones_like(margins)], 1), np.array([2.0, 0.0])
    pull = np.array([2.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - good) + 0.1 * (w - pull))
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return float(max(w[0], 1e-3)), float(w[1])


def fit_rows(texts: list[str | None], good: np.ndarray, cost: float = 1.0, epochs: int = 20, seed: int = 7) -> QualityModel:
    """Fit on texts in memory; ``good`` is 1 for rows to keep and 0 for the others.

    Without rows of both classes every text scores the share of good rows.
    """
    size = (1 << BITS) + (1 << REPEATS)
    good = np.asarray(good, float)
    if not 0 < good.sum() < len(good):
        share = float(good.mean()) if len(good) else 0.5
        return QualityModel(np.zeros(size), 0.0, 1.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    rows = [ngrams(t).astype(np.int32) for t in texts]
    sides = [np.ones(size), np.ones(size)]
    for grams, y in zip(rows, good):
        sides[int(y)][grams] += 1
    ratio = np.log(sides[1] / sides[1].sum()) - np.log(sides[0] / sides[0].sum())

    y = np.where(good > 0, 1.0, -1.0)
    # Each class carries half of the total cost, so the rarer one is not drowned.
    cap = np.where(good > 0, cost * len(y) / (2 * good.sum()), cost * len(y) / (2 * (len(y) - good.sum())))
    values = [ratio[g] / np.sqrt(max(len(g), 1)) for g in rows]
    norms = np.array([v @ v + 1 for v in values])
    alpha, w, bias = np.zeros(len(y)), np.zeros(size), 0.0
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(y)):
            g, v = rows[i], values[i]
            gradient = y[i] * (w[g] @ v + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cap[i])
            if (step := (new - alpha[i]) * y[i]) != 0:
                w[g] += step * v
                bias += step
                moved = max(moved, abs(step))
                alpha[i] = new
        if moved < 1e-3:
            break
    margins = np.array([w[g] @ v + bias for g, v in zip(rows, values)])
    return QualityModel(w * ratio, bias, *_curve(margins, good))


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 6000) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents, joined on ``doc_id``; label 1 is good, 0 is not."""
    sample = labelled_sample(documents, labels, label, max_rows).drop_duplicates()
    return fit_rows(list(sample["text"]), sample["label"].to_numpy())
