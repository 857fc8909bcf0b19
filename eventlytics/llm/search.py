"""Exact top-k search by inner product over integer vectors, with MaxScore.

The components of a vector are the terms of a query and their columns the posting
lists.  In a shard, each term's largest possible contribution bounds what it can add.
Terms are taken from the largest bound down: while the bounds of the rest could
still lift an unseen vector into the top k, a term is essential and its whole list is
added up; the others are only looked up for vectors that remain competitive.
Shards give their best k for each query, and the merge keeps the best k of all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 2048
BLOCK_QUERIES = 4096
PROBED_TOGETHER = 8
HITS = "query_id long, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def max_score(query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of all vectors that can be among the best ``k``.

    ``postings`` has one row per term; ``low`` and ``high`` are the ends of its values; the
    positions in ``own`` take no part.
    """
    bounds = np.maximum(query * low, query * high)
    terms = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)
    sums = np.zeros(postings.shape[1], postings.dtype)
    sums[own] = -np.inf
    least, at = -np.inf, 0
    while at < len(terms) and rest[at] >= least:
        for term in terms[at : at + PROBED_TOGETHER]:
            sums += query[term] * postings[term]
        at = min(at + PROBED_TOGETHER, len(terms))
        if least == -np.inf and at >= min(2 * PROBED_TOGETHER, len(terms)) and len(sums) - len(own) >= k:
            # The kth best of some promising vectors, scored in full, is a first threshold.
            some = np.argpartition(-sums, min(2 * k, len(sums) - 1))[: 2 * k]
            full = np.sort(sums[some] + query[terms[at:]] @ postings[np.ix_(terms[at:], some)])
            least = full[-k] if len(full) >= k else -np.inf
    places = np.flatnonzero(sums + rest[at] >= least) if least > -np.inf else np.flatnonzero(sums > -np.inf)
    scores = sums[places]
    while at < len(terms):
        probed = terms[at : at + PROBED_TOGETHER]
        scores = scores + query[probed] @ postings[np.ix_(probed, places)]
        at = min(at + PROBED_TOGETHER, len(terms))
        keep = scores + rest[at] >= least
        places, scores = places[keep], scores[keep]
    return places, scores


def _once(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per id: of several, the one with the smallest vector."""
    if not rows["vec_id"].duplicated().any():
        return rows
    return rows.assign(order=rows["vector"].map(tuple)).sort_values(["vec_id", "order"]).drop_duplicates("vec_id")


def _search(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
    if len(queries) and len(vectors):
        queries, vectors = _once(queries), _once(vectors)  # all rows of an id meet in one group
        width = max(queries["vector"].map(len).max(), vectors["vector"].map(len).max())
        asked, stored = _matrix(queries["vector"], width), _matrix(vectors["vector"], width)
        # Sums of whole numbers are exact in single precision up to 2 ** 24.
        exact = np.abs(asked).max(initial=0) * np.abs(stored).max(initial=0) * max(width, 1) < 1 << 24
        postings = np.ascontiguousarray(stored.T, np.float32 if exact else np.float64)
        low, high = postings.min(1), postings.max(1)
        ids = vectors["vec_id"].to_numpy()
        for query_id, query in zip(queries["vec_id"], asked.astype(postings.dtype)):
            places, scores = max_score(query, postings, low, high, np.flatnonzero(ids == query_id), k)
            best = np.lexsort((ids[places], -scores))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[places[best]], "score": scores[best].astype("int64")}))
    return pd.concat(found, ignore_index=True)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, without the query's own id.

    Both tables have (vec_id long, vector array<long>).  A repeated id counts once, with its
    smallest vector.  Result: query_id, rank from 1, vec_id and score; ties go to the smaller id.  Null vectors
    take no part.  Scores are exact while their sums stay below 2 ** 53.
    """
    queries, vectors = (t.select("vec_id", "vector").where("vec_id is not null and vector is not null") for t in (queries, vectors))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), numbers(shards).alias("shard"))
    stored = vectors.select("*", numbers(blocks).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    hits = asked.groupBy("shard", "block").cogroup(stored.groupBy("shard", "block")).applyInPandas(lambda q, v: _search(q, v, k), HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
