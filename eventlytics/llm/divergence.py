"""Audit of how the words of each source differ from those of the other sources of its language.

Identical texts of a language are collapsed first: each is tokenized once, and its terms
count as often as every source repeats it.  A language keeps the terms that enough of its
documents hold.  Every source, and the language itself, then gives each kept term a smoothed
share in billionths, and shares are compared by their squared difference over the second one.

Most sources lack most terms.  All terms that a source lacks have one share there, so a pair
of sources is compared as if both lacked everything, and corrected for the terms that one holds
(grouped by count, since equal counts give equal shares) and for those that both hold.
All numbers are whole, so results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlytics.session import ensure_checkpoint_dir, work_dir

HELD_TERMS = 600_000
PARTS = 1_000_000_000
# ASCII letters and all bytes of other characters make up terms; A-Z count as a-z.
_TERM_BYTES = bytes(b if chr(b).isalpha() or b >= 0x80 else 0x20 for b in bytes(range(128)).lower() + bytes(range(128, 256)))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and of characters beyond ASCII, in lower case for A-Z."""
    return text.translate(_TERM_BYTES).split()


def distinct_texts(documents: DataFrame) -> DataFrame:
    """(lang, text binary, sources, copies): each text of a language once, with how often every source has it.

    Copies are told by digest and combined before they are shuffled, so a text that fills a
    third of the table burdens no task.
    """
    rows = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = rows.withColumn("digest", F.unhex(F.md5("text")))
    texts = rows.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    counts = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
    held = counts.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("held"))
    return texts.join(held, ["lang", "digest"]).select(
        "lang", F.col("text").cast("binary").alias("text"), F.col("held.source").alias("sources"), F.col("held.copies").alias("copies"))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of terms, and documents with them, per language and source; sent on before they fill the memory."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, documents) in counts.items():
            held = sorted(found)  # neighbours that begin alike take less room in the shuffle
            yield pa.record_batch({
                "lang": pa.repeat(lang, len(held)), "source": pa.repeat(source, len(held)), "term": pa.array(held, pa.binary()),
                "count": np.fromiter(map(found.__getitem__, held), np.int64, len(held)),
                "documents": np.fromiter(map(documents.__getitem__, held), np.int64, len(held))})
        counts.clear()

    for batch in batches:
        columns = [batch.column(c) for c in ("lang", "text", "sources", "copies")]
        for lang, text, sources, copies in zip(*columns):
            held = terms(text.as_py())
            lang, once = lang.as_py(), None
            for source, n in zip(sources.as_py(), copies.as_py()):
                found, documents = counts.setdefault((lang, source), (Counter(), Counter()))
                size -= len(found)
                if n == 1:
                    found.update(held)
                    documents.update(set(held))
                else:
                    once = once or Counter(held)
                    for term, times in once.items():
                        found[term] += n * times
                        documents[term] += n
                size += len(found)
            if size > HELD_TERMS:
                yield from flush()
                size = 0
    yield from flush()


def _share(count: Column, total: Column, kept: Column) -> Column:
    """1 + floor(PARTS * (count + 1) / (total + kept)), exact for counts of any size; null without kept terms."""
    part = (count + 1).cast("decimal(28,0)") * F.lit(PARTS).cast("decimal(10,0)")
    return F.when(kept > 0, F.call_function("div", part, (total + kept).cast("decimal(28,0)")) + 1)


def _gap(p: Column | str, q: Column | str) -> Column:
    """floor((p - q) ** 2 / q)."""
    p, q = (F.col(x) if isinstance(x, str) else x for x in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value): the gap between every two sources of a language, summed over its kept terms.

    ``groups`` has (lang, source, kept, none), where ``none`` is the share of a term that the
    source lacks; ``shares`` has (lang, term, source, share, none) for the terms that it holds.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    lacking = _gap("none", "item_none")
    both_lack = groups.join(other, "lang").where("source <> item").select(
        "lang", "source", "item", F.coalesce(F.col("kept") * lacking, F.lit(0)).alias("value"))

    alike = shares.groupBy("lang", "source", "share", "none").agg(F.count("*").alias("terms")).join(other, "lang").where("source <> item")
    one_holds = alike.select("lang", F.explode(F.array(
        F.struct("source", "item", (F.col("terms") * (_gap("share", "item_none") - lacking)).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"),
                 (F.col("terms") * (_gap("item_none", "share") - _gap("item_none", "none"))).alias("value")))).alias("one")).select("lang", "one.*")

    held = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "none")).alias("held")).where(F.size("held") > 1)
    a, b = (lambda name: F.col(f"a.{name}")), (lambda name: F.col(f"b.{name}"))
    both_hold = held.select("lang", "held", F.explode("held").alias("a")).select("lang", "a", F.explode("held").alias("b")).where("a.source <> b.source").select(
        "lang", a("source").alias("source"), b("source").alias("item"),
        (_gap(a("share"), b("share")) - _gap(a("share"), b("none")) - _gap(a("none"), b("share")) + _gap(a("none"), b("none"))).alias("value"))
    parts = [part.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for part in (one_holds, both_hold)]
    return both_lack.union(parts[0]).union(parts[1]).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(documents: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language of (lang, source, text).

    Part ``pair`` ranks the other sources of the language by their gap to this one, summed over
    all terms that at least ``least`` documents of the language hold.  Part ``term`` ranks the ``top``
    terms that the source uses more than the language as a whole.  Ties go to the smaller item.
    Null texts, languages and sources are empty; repeated documents all count.  A language without
    kept terms has pairs of value 0.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    counted = distinct_texts(documents).mapInArrow(count_terms, "lang string, source string, term binary, count long, documents long")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    kept = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("in_lang"), F.collect_list(F.struct("source", "count")).alias("held"),
    ).where(F.col("documents") >= least).select("lang", F.col("term").cast("string").alias("term"), "in_lang", "held").checkpoint()

    uses = kept.select("lang", "term", "in_lang", F.inline("held"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("in_lang").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct().join(
        totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "kept", "lang_total"])
    # As a written table the groups have a known size; while it is small, the terms are not shuffled to meet them.
    path = work_dir(documents.sparkSession, "source-groups")
    groups.withColumn("none", _share(F.lit(0), F.col("total"), F.col("kept"))).write.parquet(path)
    groups = documents.sparkSession.read.parquet(path)

    shares = uses.join(groups, ["lang", "source"]).select(
        "lang", "term", "source", "none", _share(F.col("count"), F.col("total"), F.col("kept")).alias("share"),
        _share(F.col("in_lang"), F.col("lang_total"), F.col("kept")).alias("usual"))
    marked = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), _gap("share", "usual").alias("value"))
    return _ranked(_pairs(groups, shares), "pair").union(_ranked(marked, "term").where(F.col("rank") <= top))
