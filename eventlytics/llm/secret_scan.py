"""Finding secrets in whole texts: fixed patterns, widened by a linear-chain model.

The patterns give the base spans.  A conditional random field over tokens, with the
tags outside, begin and inside, adds further ones.  Its features are a token's shape,
the words around it and how much of the file looks like code; the most likely tags
come from the Viterbi algorithm.  It learns from the base spans of a bounded sample of
documents, so it finds tokens that look and stand like known secrets but that no
pattern covers.

Spans are (kind, start, end) in code points, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KINDS = ("assign", "access", "hex", "tagged")
NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"\w[\w+/.-]*=*|[^\w\s]")
OUTSIDE, BEGIN, INSIDE = range(3)
_NEVER = -1e6
SPANS = "array<struct<kind:string,start:int,end:int>>"


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of each kind; short values drop out."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def shape(token: str) -> str:
    """Length class and kinds of letters of a token."""
    size = sum(len(token) >= n for n in (4, 8, 12, 16, 24, 32))
    kinds = "".join(k for k, found in (("a", re.search("[a-z]", token)), ("A", re.search("[A-Z]", token)), ("0", re.search("[0-9]", token)),
                                       ("+", re.search("[+/_.=-]", token)), ("u", not token.isascii())) if found)
    changes = len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", token))
    return f"{size}{kinds}{min(changes, 4)}"


# Letters that count alike in a shape.
_ALIKE = str.maketrans({c: kind for kind, letters in (("a", ascii_lowercase), ("A", ascii_uppercase), ("0", digits), ("+", "+/_.=-")) for c in letters})


def file_class(text: str) -> int:
    """How much of a text looks like code or settings: 0 to 3 by its share of such signs."""
    share = sum(map(text.count, "={};\"")) / (len(text) + 50)
    return int(share > 0.002) + int(share > 0.01) + int(share > 0.05)


def _around(token: str) -> str:
    """What a token says about its neighbours: itself if a sign or a short word, ``=`` if it ends so, else nothing."""
    return "=" if token.endswith("=") else token.lower() if len(token) <= 12 else ""


class _TokenRows(dict):
    """Feature numbers of the tokens met so far, as rows of one array."""

    def __init__(self, features: dict[str, int]) -> None:
        self.features, self.numbers = features, np.empty((1024, 4), np.int32)
        self.shape_of = lru_cache(20_000)(lambda alike: self._number("s" + shape(alike)))

    def _number(self, name: str) -> int:
        return self.features.get(name, len(self.features))

    def __missing__(self, token: str) -> int:
        row, around = len(self), _around(token)
        if row == len(self.numbers):
            self.numbers = np.concatenate([self.numbers, np.empty_like(self.numbers)])
        self.numbers[row] = self.shape_of(token.translate(_ALIKE)), self._number(f"1{around}"), self._number(f"2{around}"), self._number(f"n{around}")
        self[token] = row
        return row

    def of(self, tokens: list[str]) -> np.ndarray:
        """Features that each token gives itself, the next two tokens and the one before."""
        if len(self) >= 300_000:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        return self.numbers[rows]


@dataclass
class SecretModel:
    """Scores of each feature for the three tags, and of each step from tag to tag.

    The last row of ``weights`` stands for unknown features and holds zeros.
    """

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray
    _tokens: _TokenRows = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._tokens = _TokenRows(self.features)

    def __reduce__(self):
        return SecretModel, (self.features, self.weights, self.steps)

    def scores(self, text: str) -> np.ndarray:
        """Scores of the three tags for every token of a text."""
        own, one, two, before = self._tokens.of(TOKEN.findall(text)).T
        scores = self.weights[own] + self.weights[self.features.get(f"f{file_class(text)}", -1)]
        scores[1:] += self.weights[one[:-1]]
        scores[2:] += self.weights[two[:-2]]
        scores[:-1] += self.weights[before[1:]]
        return scores

    def _open(self, scores: np.ndarray) -> np.ndarray:
        """Whether each token can be part of a secret at all.

        A secret is among the most likely tags only if it scores no less than outside tags in
        its place.  Each token adds at most ``most`` to that difference, and entering and
        leaving cost at least ``cost``.  A token is open if some stretch with it reaches that.
        """
        steps, stay = self.steps, self.steps[OUTSIDE, OUTSIDE]
        begin, inside = steps[:, BEGIN].max(), steps[BEGIN:, INSIDE].max()
        most = np.maximum(scores[:, BEGIN] + begin, scores[:, INSIDE] + inside) - scores[:, OUTSIDE] - stay
        most[:1] += max(stay, 0)
        cost = begin - steps[OUTSIDE, BEGIN] - max(steps[BEGIN:, OUTSIDE].max() - stay, 0)
        sums = np.concatenate([[0], np.cumsum(most)])
        highest = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(sums[:-1])
        return highest >= cost - 1e-6

    def tagged(self, text: str) -> list[tuple[str, int, int]]:
        """Spans of the most likely tags of all tokens."""
        scores = self.scores(text)
        edges = np.flatnonzero(np.diff(self._open(scores), prepend=False, append=False))
        if not len(edges):
            return []
        spans, found, steps = [], list(TOKEN.finditer(text)), self.steps.tolist()
        outside = [[0.0, _NEVER, _NEVER]]
        for start, end in edges.reshape(-1, 2).tolist():
            # The tokens next to an open stretch are outside.
            before, after = outside * (start > 0), outside * (end < len(found))
            tags = viterbi(before + scores[start:end].tolist() + after, steps)[len(before):]
            for match, tag in zip(found[start:end], tags):
                if tag == BEGIN:
                    spans.append(["tagged", *match.span()])
                elif tag == INSIDE:
                    spans[-1][2] = match.end()
        return [tuple(s) for s in spans]

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """Base spans, and tagged ones that overlap none of them, by start and kind."""
        if not text:
            return []
        base = base_spans(text)
        added = [s for s in self.tagged(text) if not any(a < s[2] and s[1] < b for _, a, b in base)]
        return sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))

    def find(self, text: Column) -> Column:
        """Array of spans of a text column; null and empty texts have none."""

        @pandas_udf(SPANS)
        def secrets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in self.spans(t)] for t in texts], dtype=object)

        return secrets(text)

    def redact(self, text: Column) -> Column:
        """The text column with every secret replaced by its kind; null stays null."""

        @pandas_udf("string")
        def hidden(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([t and hide(t, self.spans(t)) for t in texts], dtype=object)

        return hidden(text)


def hide(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace spans by their kind, as ``[assign]``; overlapping ones become one, named by the first."""
    parts, last = [], 0
    for kind, start, end in spans:
        if start >= last:
            parts += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join(parts) + text[last:]


# Places to learn from: a run of token letters that holds a digit, or 20 and more of plain ones.
_CANDIDATE = re.compile(r"[A-Za-z+/_.=-]*[0-9][A-Za-z0-9+/_.=-]*|[A-Za-z+/_.=-]{20,}")
CONTEXT = 40


def _stretch(text: str, start: int, end: int) -> tuple[int, int]:
    """Widen a place to the blanks at least ``CONTEXT`` letters around it."""
    before = max(text.rfind(" ", 0, max(start - CONTEXT, 0)), text.rfind("\n", 0, max(start - CONTEXT, 0))) + 1
    after = text.find(" ", end + CONTEXT)
    return before, len(text) if after < 0 else after


def viterbi(scores: list[list[float]], steps: list[list[float]]) -> list[int]:
    """Most likely tags; a text starts outside and no inside tag follows an outside one."""
    best, back = [scores[0][0], scores[0][1] + steps[0][1], _NEVER], []
    for own in scores[1:]:
        froms = [max(range(3), key=lambda a, b=b: best[a] + steps[a][b]) for b in range(3)]
        best = [best[a] + steps[a][b] + own[b] for b, a in enumerate(froms)]
        back.append(froms)
    tags = [max(range(3), key=best.__getitem__)]
    for froms in reversed(back):
        tags.append(froms[tags[-1]])
    return tags[::-1]


def _window(text: str, center: int, size: int = 12) -> tuple[list[list[str]], list[int]]:
    """Feature names and true tags of the tokens around a place."""
    start, end = _stretch(text, center, center)
    values = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text, start) if len(m[2]) >= 12 and m.start() < end]
    values += [s[1:] for s in base_spans(text[start:end + 200]) if s[0] != "assign" for s in [(s[0], s[1] + start, s[2] + start)]]
    found = list(TOKEN.finditer(text, start, end))
    middle = next((i for i, m in enumerate(found) if m.end() > center), 0)
    found = found[max(0, middle - size // 2) : middle + size // 2]
    tokens, tags, whole = [m[0] for m in found], [], file_class(text)
    for m in found:
        inside = next((v for v in values if v[0] < m.end() and m.start() < v[1]), None)
        tags.append(OUTSIDE if inside is None else INSIDE if tags and tags[-1] != OUTSIDE and m.start() > inside[0] else BEGIN)
    names = [["s" + shape(t), *([f"1{_around(tokens[i - 1])}"] if i else []), *([f"2{_around(tokens[i - 2])}"] if i > 1 else []),
              *([f"n{_around(tokens[i + 1])}"] if i + 1 < len(tokens) else []), f"f{whole}"] for i, t in enumerate(tokens)]
    return names, tags


def _unnamed(names: list[list[str]]) -> list[list[str]]:
    """The features of a window without the words around its tokens; signs stay."""
    return [[n for n in token if n[0] in "sf" or not any(map(str.isalnum, n[1:]))] for token in names]


def _varied(text: str, start: int, rng: np.random.Generator) -> tuple[str, int]:
    """The text with another made-up value assigned at ``start``, and that place."""
    match = ASSIGN.match(text, start)
    value = "".join(rng.choice(list(ascii_lowercase + ascii_uppercase + digits), rng.integers(12, 48)))
    sign = str(rng.choice(["=", ": ", " = ", '="', ': "']))
    return text[:start] + match[1] + sign + value + text[match.end():], start


def fit_texts(texts: list[str], windows: int = 3000, rounds: int = 80, decay: float = 0.02, seed: int = 5) -> SecretModel:
    """Fit on the base spans of texts in memory and on other places that hold digits or long words.

    A corpus shows few forms of secrets, so assigned ones are learnt with made-up values too.
    Every window counts twice, once with the words around its tokens hidden.  Else the names
    that all known secrets carry would explain them alone, and shape would count for nothing.
    """
    rng, chosen = np.random.default_rng(seed), []
    for text in texts:
        if spans := base_spans(text):
            chosen += [(text, s[1]) for s in spans[:4]]
            chosen += [_varied(text, s[1], rng) for s in spans[:4] if s[0] == "assign" for _ in range(12)]
        others = [m.start() for m in _CANDIDATE.finditer(text)]
        chosen += [(text, others[i]) for i in rng.integers(0, len(others), min(2, len(others)))]
        if text:
            chosen.append((text, int(rng.integers(len(text)))))
    chosen = [chosen[i] for i in rng.permutation(len(chosen))[:windows]]
    rows = [(names, tags) for names, tags in (_window(*c) for c in chosen) if tags]
    rows += [(_unnamed(names), tags) for names, tags in rows]
    counts = pd.Series([n for names, _ in rows for token in names for n in token], dtype=object).value_counts()
    features = {n: i for i, n in enumerate(sorted(counts.index[counts >= 8]))}
    steps = np.zeros((3, 3))
    steps[OUTSIDE, INSIDE] = _NEVER
    weights = np.zeros((len(features) + 1, 3))
    if not any(any(tags) for _, tags in rows):
        steps[:, BEGIN] = _NEVER
        return SecretModel(features, weights, steps)

    # One row per window, padded at its end; padding has no features and does not count.
    longest, slots = max(len(t) for _, t in rows), 5
    index = np.full((len(rows), longest, slots), len(features))
    truth, there = np.zeros((len(rows), longest), int), np.zeros((len(rows), longest), bool)
    for r, (names, tags) in enumerate(rows):
        truth[r, : len(tags)], there[r, : len(tags)] = tags, True
        for t, token in enumerate(names):
            index[r, t, : len(token)] = [features.get(n, len(features)) for n in token]
    gold = np.eye(3)[truth] * there[..., None]
    gold_steps = np.einsum("rta,rtb->ab", gold[:, :-1], gold[:, 1:])
    squares, step_squares = np.full(weights.shape, 1e-2), np.full((3, 3), 1e-2)
    for _ in range(rounds):
        own = weights[index].sum(2)
        tags, pairs = _expected(own, steps, there)
        change = gold - tags
        gradient = np.stack([np.bincount(index.ravel(), np.repeat(change[..., k].ravel(), slots), len(weights)) for k in range(3)], 1) - decay * weights
        gradient[-1] = 0
        move = gold_steps - pairs - decay * np.where(steps > _NEVER / 2, steps, 0)
        move[OUTSIDE, INSIDE] = 0
        squares, step_squares = squares + gradient**2, step_squares + move**2
        weights, steps = weights + 0.5 * gradient / np.sqrt(squares), steps + 0.5 * move / np.sqrt(step_squares)
    return SecretModel(features, weights, steps)


def _expected(own: np.ndarray, steps: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected tags of each token and counts of each step, by the forward-backward algorithm."""
    ahead, behind = np.zeros_like(own), np.zeros_like(own)
    add = np.logaddexp.reduce
    ahead[:, 0] = own[:, 0] + np.array([0, steps[0, 1], _NEVER])
    for t in range(1, own.shape[1]):
        new = add(ahead[:, t - 1, :, None] + steps, 1) + own[:, t]
        ahead[:, t] = np.where(there[:, t, None], new, ahead[:, t - 1])
    for t in range(own.shape[1] - 2, -1, -1):
        new = add(steps + (own[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        behind[:, t] = np.where(there[:, t + 1, None], new, 0)
    total = add(ahead[:, -1], 1)[:, None, None]
    tags = np.exp(ahead + behind - total) * there[..., None]
    pairs = np.exp(ahead[:, :-1, :, None] + steps + (own + behind)[:, 1:, None, :] - total[..., None]) * there[:, 1:, None, None]
    return tags, pairs.sum((0, 1))


def fit(documents: DataFrame, max_rows: int = 3000) -> SecretModel:
    """Fit on at most ``max_rows`` documents, picked by the hash of ``doc_id``."""
    picked = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id").select("text")
    return fit_texts(sorted(sample.toPandas()["text"]))
