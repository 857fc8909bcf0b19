"""Document fingerprints from closed syncmers, in Spark expressions only.

A text is a row of words.  Of its runs of ``RUN`` words those are kept whose smallest word
hash lies at either end.  That choice depends on the run alone, so a passage gives the
same anchors wherever it stands, and their positions line up two texts that share it.
A fingerprint holds every anchor in order, as four letters each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 4
LOW = 0xFFFFFFFF


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def add_anchors(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the anchors of a text column, as an array of (position, code).

    Positions count words from 1; codes have 24 bits.  A text with words of which no run is
    kept, as in most texts of few words, has one anchor, for all of them; null texts and
    those without words have none.
    """
    hashed = texts.withColumn(name, F.transform(
        F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w)))
    size = F.size(name)

    def anchor(at: Column, words: Column = F.lit(RUN)) -> Column:
        return F.struct(at.alias("position"), F.xxhash64(F.slice(name, at, words)).bitwiseAND(F.lit(0xFFFFFF)).alias("code"))

    def at_an_end(at: Column) -> Column:
        return F.least(F.get(name, at - 1), F.get(name, at + RUN - 2)) == F.array_min(F.slice(name, at, F.lit(RUN)))

    none = F.slice(F.array(anchor(F.lit(1))), 1, 0)
    runs = F.when(size >= RUN, F.transform(F.filter(F.sequence(F.lit(1), size - RUN + 1), at_an_end), lambda at: anchor(at))).otherwise(none)
    whole = F.when(size > 0, F.array(anchor(F.lit(1), size))).otherwise(none)
    return hashed.withColumn(name, _with(runs, lambda kept: F.when(F.size(kept) > 0, kept).otherwise(whole)))


def fingerprint(anchors: Column) -> Column:
    """Text form of the anchors' codes; equal texts have equal ones."""
    return F.base64(F.unhex(F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a["code"]), 6, "0")), "")))


def _right_order(left: Column, right: Column) -> Column:
    """Shared anchors in the left text's order, each as its rank from 0 in the right text's order.

    An anchor that a text repeats counts where it stands first.
    """
    # Sorted by code, then left before right.  Left positions fall and right ones rise, so the first ones of both meet.
    lefts = F.transform(left, lambda a: F.shiftleft(a["code"], 33) + LOW - a["position"])
    rights = F.transform(right, lambda a: F.shiftleft(a["code"], 33) + LOW + 1 + a["position"])

    def meeting(keys: Column) -> Callable[[Column, Column], Column]:
        def both(key: Column, i: Column) -> Column:
            after, side = F.get(keys, i + 1), F.shiftright(key, 32)
            met = (side % 2 == 0) & (F.shiftright(after, 32) == side + 1)
            return F.when(met, F.shiftleft(after.bitwiseAND(F.lit(LOW)), 32) + LOW - key.bitwiseAND(F.lit(LOW)))
        return both

    places = _with(F.sort_array(F.concat(lefts, rights)), lambda keys: F.array_compact(F.transform(keys, meeting(keys))))
    ranked = F.transform(F.sort_array(places), lambda place, rank: F.shiftleft(place.bitwiseAND(F.lit(LOW)), 32) + rank)
    return F.transform(F.sort_array(ranked), lambda r: r.bitwiseAND(F.lit(LOW)).cast("int"))


def _longest_rise(ranks: Column) -> Column:
    """Length of the longest rising subsequence of an array that holds each of 0, 1, ... once.

    Stretches of consecutive ranks are taken whole, so texts that share long passages need few steps.
    """
    def start(rank: Column, i: Column) -> Column:
        return F.when((i == 0) | (F.get(ranks, i - 1) + 1 != rank), F.struct(rank.alias("rank"), i.alias("count")))

    def sized(starts: Column) -> Column:
        return F.transform(starts, lambda s, i: F.struct(
            s["rank"].alias("rank"), (F.coalesce(F.get(starts, i + 1)["count"], F.size(ranks)) - s["count"]).alias("count")))

    def longer(best: Column, stretch: Column) -> Column:
        """Add the best rise that ends with a stretch; drop those that end higher and are no longer."""
        before = F.array_max(F.transform(F.filter(best, lambda b: b["rank"] < stretch["rank"]), lambda b: b["count"]))
        return _with(F.coalesce(before, F.lit(0)) + stretch["count"], lambda count: F.concat(
            F.filter(best, lambda b: (b["rank"] < stretch["rank"]) | (b["count"] > count)), F.array(F.struct(stretch["rank"].alias("rank"), count.alias("count")))))

    stretches = _with(F.array_compact(F.transform(ranks, start)), sized)
    none = F.slice(F.array(F.struct(F.lit(0).alias("rank"), F.lit(0).alias("count"))), 1, 0)
    return F.aggregate(stretches, none, longer, lambda best: F.coalesce(F.array_max(F.transform(best, lambda b: b["count"])), F.lit(0)))


def likeness(left: Column, right: Column) -> Column:
    """Anchors that two texts share in the same order, over all anchors of both, 0 to 1.

    Words put in or left out shift what follows but keep its order; of passages that
    changed places only one counts.  Two texts without words are alike.
    """
    mine, other = F.transform(left, lambda a: a["code"]), F.transform(right, lambda a: a["code"])
    every = F.size(F.array_union(mine, other))
    shared = _with(_right_order(left, right), _longest_rise)
    return F.when(every == 0, 1.0).when(~F.arrays_overlap(mine, other), 0.0).otherwise(shared / every)
