"""The divergence audit and exact k-means against brute force on small made-up rows."""

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from eventlytics.llm import centroids, divergence


def expected_audit(rows, least, top):
    counts, documents, lower = defaultdict(Counter), defaultdict(Counter), {i: i + 32 for i in range(65, 91)}
    for lang, source, text in [tuple(v or "" for v in row) for row in rows]:
        terms = [t.translate(lower) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang, held in documents.items():
        kept, sources = [t for t, n in held.items() if n >= least], [s for one, s in counts if one == lang]
        total = sum((counts[lang, s] for s in sources), Counter())
        shares = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
                  for s, c in [*((s, counts[lang, s]) for s in sources), (None, total)]}
        gap = lambda a, b, t: (shares[a][t] - shares[b][t]) ** 2 // shares[b][t]
        for s in sources:
            found = {"pair": [(o, sum(gap(s, o, t) for t in kept)) for o in sources if o != s],
                     "term": [(t, gap(s, None, t)) for t in kept if counts[lang, s][t] and shares[s][t] > shares[None][t]]}
            for part, values in found.items():
                values.sort(key=lambda v: (-v[1], v[0].encode()))
                out += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(values, 1) if part == "pair" or i <= top]
    return sorted(out)


def test_audit_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    words = np.array([f"{a}{b}" for a in ("É", "x", "Yy", "日", "z😀") for b in "abcdefgh"])
    texts = [" 1".join(rng.choice(words, rng.integers(0, 30), p=np.arange(40, 0, -1) / 820)) for _ in range(90)]
    rows = [(rng.choice(["en", "de"]), rng.choice(list("pqrs")), t) for t in texts]
    # Copies over sources and languages, nulls, texts without terms, and a language that keeps none.
    rows += [("en", s, texts[0]) for s in "ppqrr"] * 6 + [("de", "p", texts[0]), (None, "p", "x y"), ("en", None, None), ("fr", "q", "12 -"), ("fr", "r", "one")]
    table = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, rank int")
    for held in (divergence.HELD_TERMS, 1):
        monkeypatch.setattr(divergence, "HELD_TERMS", held)
        assert sorted(map(tuple, divergence.audit(table, 3, 7).collect())) == expected_audit(rows, 3, 7)
    assert divergence.audit(table.limit(0)).count() == 0


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    points = (rng.normal(0, 40, (300, 5)) + 90 * rng.integers(-1, 2, (300, 1))).astype(int)
    points[40:80] = points[40]  # repeated vectors, whose centroids tie
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)] + [(900, None, "x"), (901, [1] * 4, "x"), (902, [None] * 5, "x"), (None, [1] * 5, "x")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, cluster string")
    start = points[np.lexsort((np.arange(300), np.arange(300) % 7))[:60]]
    for k, rounds in ((60, 3), (1, 0), (400, 1)):
        middle = start[:k] if k <= 60 else points[np.lexsort((np.arange(300), np.arange(300) % 7))]
        nearest = lambda: ((points[:, None] - middle) ** 2).sum(2)
        for _ in range(rounds):
            found = nearest().argmin(1)
            middle = np.array([points[found == c].sum(0) // max((found == c).sum(), 1) if (found == c).any() else m for c, m in enumerate(middle)])
        found, distance = nearest().argmin(1), nearest().min(1)
        got = centroids.cluster(table, 5, F.col("vec_id") % 7 * 1000 + F.col("vec_id"), k, rounds).toPandas().sort_values("vec_id")
        assert got["cluster"].tolist() == found.tolist() and got["distance"].tolist() == distance.tolist()
        assert got["cluster_inertia"].tolist() == [distance[found == c].sum() for c in found] and set(got["inertia"]) == {distance.sum()}
        assert [list(c) for c in got["centroid"]] == middle[found].tolist()
    assert centroids.cluster(table.limit(0), 5, F.col("vec_id")).count() == 0


def test_bounds_hold_and_spare_most_vectors():
    rng = np.random.default_rng(7)
    points = rng.integers(-500, 500, (400, 9))
    edges = np.quantile(points, np.linspace(0, 1, centroids.CELLS + 1), axis=0, method="nearest").T
    distances = centroids.Distances(points[:20], edges)
    cells = centroids.approximate(points, edges)
    least, most = (sum(t[cells[:, b]] for b, t in enumerate(tables)) for tables in (distances.least, distances.most))
    exact = ((points[:, None] - points[:20]) ** 2).sum(2)
    assert (least <= exact).all() and (exact <= most).all()
    assert (least <= most.min(1, keepdims=True)).sum() < 0.5 * least.size
