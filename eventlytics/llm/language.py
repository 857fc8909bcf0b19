"""Language identification that weighs text, markup and address against each other.

Every text gets likelihoods from letter n-grams.  Three more kinds of evidence count
beside them: the language that the markup declares, the suffix of the address, and the
languages usual on the host.  How far each can be trusted comes from grouped sums of
the text likelihoods over all rows: a host's shares lean on those of its domain, and
these on the shares of all rows, the more so the fewer texts it has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventlytics.llm.training import labelled_sample
from eventlytics.session import ensure_checkpoint_dir

BITS = 15
LEAN = 5.0
# The n-grams of a text depend on each other; more than these do not add certainty.
MOST_GRAMS = 40
UNKNOWN = "und"  # the standard tag of an undetermined language
# Parts of a page that hold no words of it, and how each of them ends.
_HIDDEN = [(re.compile(f"{start}.*?{end}", re.DOTALL | re.IGNORECASE), re.compile(end, re.IGNORECASE))
           for start, end in ((r"<script\b", "</script"), (r"<style\b", "</style"), ("<!--", "-->"))]
_MARKUP = re.compile(r"</?[a-z!?][^<>]*>|&#?\w+;", re.IGNORECASE)


def visible(text: str) -> str:
    """A text without tags, scripts, styles and comments.

    A sign that opens none of these stays, as in ``a < b``.  Parts that never end are not
    hidden; what follows the last end is not searched for them, which keeps the time linear.
    """
    for hidden, end in _HIDDEN:
        last = 0
        for found in end.finditer(text):
            last = found.end()
        text = hidden.sub(" ", text[:last]) + text[last:]
    return _MARKUP.sub(" ", text)


def _grams(text: str) -> np.ndarray:
    """Hashed pairs and triples of the lower-case letters of a text; none if it has no letters."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[codes < 97] = 32
    if (codes == 32).all():
        return np.empty(0, np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) ^ codes[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([pairs, triples]) >> np.uint32(32 - BITS)


@dataclass(frozen=True)
class TextModel:
    """Log-probability of every hashed n-gram in each language."""

    languages: list[str]
    weights: np.ndarray

    def shares(self, text: str | None) -> list[float]:
        """Likelihood of each language, summing to 1; equal ones without any letters."""
        grams = _grams(visible(text)) if text else []
        if not len(grams):
            return [1 / len(self.languages)] * len(self.languages)
        counts = np.bincount(grams, minlength=1 << BITS).astype(np.float32)
        scores = counts @ self.weights * (min(len(grams), MOST_GRAMS) / len(grams))
        likelihood = np.exp(scores - scores.max())
        return (likelihood / likelihood.sum()).tolist()

    def of(self, text: Column) -> Column:
        @pandas_udf("array<double>")
        def text_languages(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([self.shares(t) for t in texts], dtype=object)

        return text_languages(text)


def fit(documents: DataFrame, label: str = "lang", max_rows: int = 4000) -> TextModel:
    """Fit on at most ``max_rows`` documents with a known language.

    Without any, every text is of the undetermined language ``und``.
    """
    sample = labelled_sample(documents, documents, label, max_rows)
    languages = sorted(sample["label"].unique()) or [UNKNOWN]
    counts = np.ones((1 << BITS, len(languages)))
    for text, language in zip(sample["text"], sample["label"]):
        counts[:, languages.index(language)] += np.bincount(_grams(text), minlength=1 << BITS)
    return TextModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def _sums(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Per value of ``key``, the summed text likelihoods of each language."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.array(*[F.sum(F.get("text_shares", F.lit(i))) for i in range(size)]).alias(f"{key}_sums"))


def identify(rows: DataFrame, model: TextModel) -> DataFrame:
    """Language of every row of (key, text, declared, host), with its probability.

    ``key`` may be any column, ``text`` may hold markup, ``declared`` is a language tag such as
    ``en-GB``, and ``host`` a host name or another name of the source.  Any of them may be
    null and then counts as no evidence.  Result: key, language, probability, text_language.
    """
    size = len(model.languages)
    ensure_checkpoint_dir(rows.sparkSession)
    parts = F.split("host", r"\.")
    known = rows.select(
        "key", "host", F.lower(F.regexp_extract("declared", "^[A-Za-z]+", 0)).alias("declared"),
        F.when(F.size(parts) > 1, F.element_at(parts, -1)).alias("suffix"),
        F.when(F.size(parts) > 1, F.array_join(F.slice(parts, -2, 2), ".")).alias("domain"),
        model.of(F.col("text")).alias("text_shares"),
    ).withColumn("declared", F.when(F.col("declared") != "", F.col("declared"))).checkpoint()

    every = known.agg(*[F.sum(F.get("text_shares", F.lit(i))) for i in range(size)]).first()
    total = sum(x or 0.0 for x in every)
    overall = [((x or 0.0) + 1) / (total + size) for x in every]

    def lean(sums: Column, on: list[Column]) -> list[Column]:
        """Shares from the sums of a group, smoothed towards those of the larger group."""
        counts = [F.coalesce(F.get(sums, F.lit(i)), F.lit(0.0)) for i in range(size)]
        whole = sum(counts[1:], counts[0])
        return [(c + LEAN * o) / (whole + LEAN) for c, o in zip(counts, on)]

    for key in ("declared", "suffix", "domain", "host"):
        known = known.join(_sums(known.select(key, "text_shares"), key, size), key, "left")
    shared = [F.lit(x) for x in overall]
    domain = lean(F.col("domain_sums"), shared)
    host, declared, suffix = lean(F.col("host_sums"), domain), lean(F.col("declared_sums"), shared), lean(F.col("suffix_sums"), shared)
    # Each kind of evidence counts by how it shifts the shares of all rows.
    weights = F.array(*[F.get("text_shares", F.lit(i)) * host[i] * (declared[i] / overall[i]) * (suffix[i] / overall[i]) for i in range(size)])
    names = F.array(*map(F.lit, model.languages))
    best = lambda values: F.get(names, F.array_position(values, F.array_max(values)).cast("int") - 1)
    weighed = known.select("key", "text_shares", weights.alias("weights"))
    return weighed.select("key", best(F.col("weights")).alias("language"),
                          (F.array_max("weights") / F.aggregate("weights", F.lit(0.0), lambda a, x: a + x)).alias("probability"),
                          best(F.col("text_shares")).alias("text_language"))
