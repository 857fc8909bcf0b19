"""Similarity join of texts by their word n-grams: every pair over a Jaccard threshold counts.

The join treats sets by size.  A small set gives a signature for each of its subsets of
the few sizes that a similar set must share, so two similar small sets share one.  For
a large set those subsets are too many.  Its n-grams are dealt by hash into a fixed number
of parts, one more than two similar sets can differ in, so they agree on a whole part;
each part is an inverted list of the sets that hold exactly its content.  The boundary
is the size at which subsets begin to cost more than lists.

A line that very many texts share can fill a part by itself, which makes a long list of
texts with little else in common.  Similar sets agree on a known number of parts, so a
set that stands in fewer long lists than that leaves them all: it still meets every
similar set in a short one.

Sets that meet on a signature fall into one cluster.  Inside a cluster, scanning the inverted
lists of its rarest n-grams gives the sets to compare exactly.  A cluster too large for one task is mostly a
chain of sets with little in common.  It is taken apart into groups around the smallest id of each signature, which
still hold every two sets that share one.  A group too large in itself is cut into blocks, and each pair of blocks is a task.  Tasks return what they join as stars, never
all pairs, and the stars of all tasks make up the groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import combinations
from math import ceil, comb, exp, sqrt

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlytics.llm.components import components
from eventlytics.session import ensure_checkpoint_dir

CLASS_RATIO = 1.4
LIST_COST = 4
LONG_LIST = 4
TOGETHER = 1 << 18
BLOCK_GRAMS = 1_500_000
BLOCK_TEXTS = 3000
_PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _PRIMES[1]
    return x ^ (x >> np.uint64(29))


_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# One number per byte; A-Z count as a-z.
_LETTERS = _mix(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) * _PRIMES[0] + _PRIMES[2]) | np.uint64(1)


@lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64, for texts of up to ``2 ** bits`` bytes."""
    base = int(_PRIMES[1])
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(1 << bits, x, np.uint64)), dtype=np.uint64) for x in (base, pow(base, -1, 1 << 64)))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its 64-bit hash: the polynomial over its bytes, taken from sums over the whole text."""
    data = np.frombuffer(text, np.uint8)
    forward, inverse = _powers(max(16, len(data).bit_length()))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _BLANK[data], [True]))))
    starts, ends = edges[::2], edges[1::2]
    sums = np.append(np.uint64(0), np.cumsum(_LETTERS[data] * forward[: len(data)], dtype=np.uint64))
    return starts, _mix((sums[ends] - sums[starts]) * inverse[starts])


def _runs(codes: np.ndarray, span: int) -> np.ndarray:
    """A hash of every run of ``span`` words."""
    rolled = np.full(max(len(codes) - span + 1, 0), span, np.uint64)
    for k in range(span):
        rolled = (rolled + codes[k : k + len(rolled)]) * _PRIMES[0]
        rolled ^= rolled >> np.uint64(32)
    return _mix(rolled)


def gram_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its runs of ``words`` words, A-Z in lower case.

    A text with fewer words has one, for all of them; without words it has none.
    Texts are hashed together, about ``TOGETHER`` bytes at a time.
    """
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1]) + 1
        if size >= TOGETHER:
            yield from _gram_sets(held, words)
            held, size = [], 0
    yield from _gram_sets(held, words)


def _gram_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    starts, codes = word_hashes(b"\n".join(texts))
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])).tolist()
    runs = _runs(codes, words)
    for first, end in zip([0, *ends], ends):
        grams = np.sort(runs[first : end - words + 1] if end - first >= words else _runs(codes[first:end], end - first) if end > first else codes[:0])
        yield grams[np.append(True, grams[1:] != grams[:-1])] if len(grams) > 1 else grams


@dataclass(frozen=True)
class Threshold:
    """Two sets are similar when ``whole * intersection >= part * union``."""

    part: int
    whole: int

    def similar(self, shared: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
        return self.whole * shared >= self.part * (sizes + size - shared)

    def overlap(self, a: int, b: int) -> int:
        """Fewest shared elements of similar sets of these sizes."""
        return -(-self.part * (a + b) // (self.whole + self.part))

    def smallest(self, size: int) -> int:
        """Size of the smallest set similar to one of ``size``."""
        return -(-self.part * size // self.whole)

    def subset_sizes(self, size: int, below: int) -> list[int]:
        """Sizes of the subsets that a set shares with a similar one, if the smaller has under ``below`` elements."""
        largest = size * self.whole // self.part
        pairs = [(a, size) for a in range(self.smallest(size), size)] + [(size, b) for b in range(size, largest + 1)]
        return sorted({self.overlap(a, b) for a, b in pairs if a < below and self.overlap(a, b) <= a})

    @cached_property
    def boundary(self) -> int:
        """First size at which subsets cost more than lists."""
        size = 1
        while sum(comb(size, n) for n in self.subset_sizes(size, size + 1)) <= LIST_COST * self.parts(self.size_class(size)):
            size += 1
        return size

    @staticmethod
    @lru_cache(None)
    def size_class(size: int) -> int:
        top, number = 1, 0
        while size > top:
            top, number = int(top * CLASS_RATIO) + 1, number + 1
        return number

    @staticmethod
    @lru_cache(None)
    def top(number: int) -> int:
        top = 1
        for _ in range(number):
            top = int(top * CLASS_RATIO) + 1
        return top

    @lru_cache(None)
    def spare(self, number: int) -> int:
        """Parts beyond the needed ones: more than are likely to stay empty in the smallest sets of a class."""
        least, spare = self.top(number - 1) + 1, 6
        for _ in range(3):
            parts = self.differing(number) + 1 + spare
            empty = parts * exp(-least / parts)
            spare = max(6, ceil(empty + 3 * sqrt(empty) + 2))
        return spare

    def differing(self, number: int) -> int:
        """Most elements in which a set of this size class differs from a larger similar one."""
        return self.top(number) * (self.whole - self.part) // self.part

    def parts(self, number: int) -> int:
        return self.differing(number) + 1 + self.spare(number)


def signatures(grams: np.ndarray, threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a set, of which any two similar sets share at least one, and their tags.

    A tag tells the group of a signature in its high bits and, in the lowest 16, how many
    signatures of that group the set shares at least with each set it is to meet there.
    """
    size, out = len(grams), []
    if not size:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    mixed = _mix(grams + _PRIMES[2])
    total = mixed.sum()
    for kept in threshold.subset_sizes(size, threshold.boundary) if threshold.smallest(size) < threshold.boundary else []:
        left_out = np.array(list(combinations(range(size), size - kept)), int).reshape(comb(size, kept), size - kept)
        out.append((_mix(total - mixed[left_out].sum(1, dtype=np.uint64) + np.uint64(kept)), 1))
    if size >= threshold.boundary:
        lowest = max(threshold.smallest(size), threshold.boundary)
        for number in range(threshold.size_class(lowest), threshold.size_class(size) + 1):
            out += _part_signatures(grams, mixed, number, threshold)
    return np.concatenate([x for x, _ in out]).view(np.int64), np.repeat(np.array([tag for _, tag in out], np.int32), [len(x) for x, _ in out])


def _part_signatures(grams: np.ndarray, mixed: np.ndarray, number: int, threshold: Threshold) -> Iterator[tuple[np.ndarray, int]]:
    """Content hashes of the non-empty parts; dealt anew while more parts are empty than may be."""
    parts = threshold.parts(number)
    for deal in range(64):
        group = deal * 64 + number
        place = ((grams if not deal else _mix(grams * np.uint64(2 * deal + 1))) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        order = np.argsort(place, kind="stable") if deal else slice(None)
        place, content = place[order], mixed[order]
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        sure = len(starts) - threshold.differing(number)
        yield _mix(np.add.reduceat(content, starts) + (place[starts] + np.uint64(group << 32)) * _PRIMES[0]), group << 16 | min(max(sure, 0), 0xFFFF)
        if sure > 0:
            return
    # No deal leaves few enough parts empty: the set joins one list of all such sets.
    yield np.array([number], np.uint64), 0


def joined(sets: list[np.ndarray], threshold: Threshold) -> np.ndarray:
    """For each set the first set that it is joined to by links, found by scanning inverted lists.

    Elements are ranked from the rarest up.  The rarest element that two similar sets share
    is among the first few of both, so the lists hold only those.  Sets that are joined
    already are not compared again.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    bounds = np.append(0, np.cumsum(sizes))
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, element, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(held, kind="stable")] = np.arange(len(values))
    ranks = np.sort(owner * len(values) + rank[element]) % len(values)

    firsts = np.fromiter((n - threshold.smallest(n) + 1 for n in sizes.tolist()), np.int64, len(sets))
    listed = np.flatnonzero(np.arange(len(ranks)) - bounds[owner] < firsts[owner])
    lists = owner[listed[np.argsort(ranks[listed], kind="stable")]]
    ends = np.cumsum(np.bincount(ranks[listed], minlength=len(values)))
    starts = np.append(0, ends[:-1])

    first, mine = np.arange(len(sets)), np.zeros(len(values), bool)
    for i, size in enumerate(sizes.tolist()):
        rare = ranks[bounds[i] : bounds[i] + firsts[i]]
        rare = rare[ends[rare] - starts[rare] > 1]
        if not len(rare):
            continue
        met = np.zeros(len(sets), bool)
        met[np.concatenate([lists[a:b] for a, b in zip(starts[rare].tolist(), ends[rare].tolist())])] = True
        near = np.flatnonzero(met[:i] & (first[:i] != first[i]) & threshold.similar(np.minimum(sizes[:i], size), sizes[:i], size))
        mine[ranks[bounds[i] : bounds[i + 1]]] = True
        while len(near):
            found = next((k for k, j in enumerate(near.tolist()) if threshold.similar(np.count_nonzero(mine[ranks[bounds[j] : bounds[j + 1]]]), sizes[j], size)), None)
            if found is None:
                break
            low, high = sorted((first[i], first[near[found]]))
            first[first == high] = low
            near = near[found + 1 :]
            near = near[first[near] != low]
        mine[ranks[bounds[i] : bounds[i + 1]]] = False
    return first


def similar_groups(documents: DataFrame, words: int, part: int, whole: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document of (doc_id, text).

    Documents link when ``whole * shared >= part * union`` over their sets of ``words``-word
    n-grams; ``component_id`` is the smallest id reachable by links.  Null texts and those
    without words are linked with nothing.  ``doc_id`` is expected unique; rows without one
    take no part.
    """
    threshold = Threshold(part, whole)
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text").where("doc_id is not null")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(gram_sets(batch["text"], words))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": list(map(len, sets)), "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]})

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            for start in range(0, len(batch), 500):
                ids, found = [], []
                some = batch.iloc[start : start + 500]
                for doc_id, grams in zip(some["doc_id"], gram_sets(some["text"], words)):
                    # A set repeated inside a task signs once; equal sets meet by digest.
                    if (digest := xxhash.xxh3_64_intdigest(grams.tobytes())) not in seen:
                        seen.add(digest)
                        found.append(signatures(grams, threshold))
                        ids.append(doc_id)
                if ids:
                    yield pd.DataFrame({"signature": np.concatenate([x for x, _ in found]), "tag": np.concatenate([t for _, t in found]),
                                        "doc_id": np.repeat(np.array(ids, np.int64), [len(x) for x, _ in found])})

    measured = documents.mapInPandas(measure, "doc_id long, n_shingles long, digest binary").checkpoint()
    signed = documents.mapInPandas(sign, "signature long, tag int, doc_id long")
    shared = signed.withColumn("met", F.count("*").over(Window.partitionBy("signature"))).where("met > 1")
    long_lists = F.count_if(F.col("met") > LONG_LIST).over(Window.partitionBy("doc_id", "tag"))
    useful = shared.withColumn("long_lists", long_lists).where((F.col("met") <= LONG_LIST) | (F.col("long_lists") >= F.col("tag").bitwiseAND(F.lit(0xFFFF))))
    first = F.first("doc_id").over(Window.partitionBy("signature").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    meetings = useful.select("doc_id", first.alias("first")).where("doc_id <> first").distinct().checkpoint()
    clusters = components(meetings.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))

    # Equal texts are one class, which its smallest id stands for in every cluster that one of them is in.
    worded = measured.where("n_shingles > 0")
    classes = worded.join(worded.groupBy("digest").agg(F.min("doc_id").alias("same")), "digest").select("doc_id", "same", "n_shingles")
    members = clusters.join(classes, clusters["node"] == classes["doc_id"]).select(
        F.col("same").alias("doc_id"), F.col("component").alias("cluster"), "n_shingles").distinct().checkpoint()

    def in_blocks(members: DataFrame) -> DataFrame:
        """The number of blocks of bounded size for every cluster."""
        return members.groupBy("cluster").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("grams")).where("texts > 1").select(
            "cluster", F.greatest(F.ceil(F.col("grams") / BLOCK_GRAMS), F.ceil(F.col("texts") / BLOCK_TEXTS)).alias("blocks"))

    large = in_blocks(members).where("blocks > 1").select("cluster").checkpoint()
    chained = clusters.join(large, clusters["component"] == large["cluster"], "left_semi").select(F.col("node").alias("doc_id"))
    around = meetings.union(meetings.select("first", "first")).join(chained, "doc_id", "left_semi").join(classes, "doc_id").select(
        F.col("same").alias("doc_id"), F.col("first").alias("cluster"), "n_shingles").distinct()
    members = members.join(large, "cluster", "left_anti").select("doc_id", "cluster", "n_shingles").union(around).checkpoint()
    # For each text the pairs of blocks it takes part in.
    blocks = in_blocks(members)
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    placed = members.join(blocks, "cluster").select("doc_id", "cluster", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tasks = placed.select("doc_id", "cluster", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        ids = rows["doc_id"].to_numpy()
        first = joined(list(gram_sets(rows["text"], words)), threshold)
        return pd.DataFrame({"a": ids, "b": ids[first]})[first != np.arange(len(ids))]

    stars = documents.join(tasks, "doc_id").groupBy("cluster", "low", "high").applyInPandas(verify, "a long, b long")
    copies = classes.where("doc_id <> same").select(F.col("doc_id").alias("a"), F.col("same").alias("b"))
    groups = components(stars.union(copies))
    return measured.join(groups, measured["doc_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
