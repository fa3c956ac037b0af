"""Mix sources in given proportions, to the word.

Each source gets a budget of words.  Its documents are taken whole as often as the
budget allows, and the rest of the budget is filled by documents taken once more.
Which lengths those have is decided on the number of documents of each exact length:
first the same share of every length, then, for the last words, a bounded knapsack
over the lengths that are left.  Which documents of a length are taken is decided by
a seeded draw.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.ordering import consecutive_number
from dbfleet.llm.tables import stored

#: Words that the knapsack fills exactly; its tables have twice this many cells.
KNAPSACK = 1 << 16
#: Documents of one source and length are ranked in this many groups of draws.
DRAWS = 4096


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of the ``counts`` documents of each of ``sizes`` words to take for a
    ``budget`` of words.

    All lengths give about the same share, so short and long documents keep their
    proportions; of the documents left, those are added whose words come nearest to
    the rest of the budget."""
    total = int((sizes * counts).sum())
    if budget <= 0 or budget >= total:
        return counts * (budget > 0)
    share = counts * (budget / total)
    taken = np.minimum(np.floor(share).astype(np.int64), counts)
    left = budget - int((sizes * taken).sum())
    for i in np.argsort(taken - share, kind="stable"):
        if left <= KNAPSACK:
            break
        if taken[i] < counts[i] and sizes[i] <= left:
            taken[i] += 1
            left -= int(sizes[i])
    if left > KNAPSACK:  # only documents that are longer than what is left
        nearest = np.argmin(np.where(taken < counts, np.abs(sizes - left), np.iinfo(np.int64).max))
        taken[nearest] += taken[nearest] < counts[nearest] and sizes[nearest] < 2 * left
        return taken
    return taken + _knapsack(sizes, counts - taken, left)


def _knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """The bounded choice whose sum is nearest to ``budget``."""
    chosen = np.zeros_like(counts)
    cells = 2 * budget + 1  # a sum beyond twice the budget is worse than none
    piece = np.full(cells, -1)  # the piece that first reached a sum
    reached = np.zeros(cells, bool)
    reached[0] = True
    pieces = []
    for i in np.argsort(-sizes, kind="stable"):
        rest, times = min(int(counts[i]), cells // max(1, int(sizes[i]))), 1
        while rest > 0 and sizes[i] > 0 and not reached[budget]:
            times = min(times, rest)
            words = times * int(sizes[i])
            if words < cells:
                new = ~reached[words:] & reached[:cells - words]
                piece[words:][new] = len(pieces)
                reached[words:] |= new
            pieces.append((i, times, words))
            rest, times = rest - times, 2 * times
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - budget))])
    while at:
        i, times, words = pieces[piece[at]]
        chosen[i] += times
        at -= words
    return chosen


def cyclic_weights(sources: DataFrame, cycle: int) -> DataFrame:
    """Weigh sources 1, 2 ... ``cycle``, repeating, by their names' code points, NULL last."""
    numbered = consecutive_number(sources.select("source", F.col("source").isNull().alias("_last")).distinct(),
                                  ["_last", "source"], "n")
    return numbered.select("source", ((F.col("n") - 1) % cycle + 1).alias("weight"))


def source_targets(sizes: DataFrame, most: int) -> DataFrame:
    """Share the words of all sources by weight, none above ``most`` times its own.

    ``sizes`` holds ``size`` and the whole-number ``weight`` of each source; ``target`` is
    added.  What a source can't take is shared again by weight among the others."""
    room, weight = F.col("size") * most, F.col("weight")
    rate = None
    while True:
        full = F.lit(False) if rate is None else weight * F.lit(rate) > room
        total, spent, weights = sizes.agg(
            F.sum("size"), F.sum(F.when(full, room).otherwise(0)), F.sum(F.when(full, 0).otherwise(weight))).first()
        if not weights or (total - spent) / weights == rate:
            break
        rate = (total - spent) / weights
    return sizes.withColumn("target", F.least(weight * F.lit(rate or 0.0), room.cast("double")))


def mix_sources(docs: DataFrame, weights: DataFrame | int, most: int = 3, seed: int = 0, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Choose how often to take each document, so that the sources are mixed by weight.

    ``weights`` holds a whole-number ``weight`` per ``source`` (sources that it leaves out
    weigh nothing), or is the length of a cycle for :func:`cyclic_weights`.  The mix has as
    many words as all documents, as far as the limit allows: none is taken more than ``most``
    times.  Returns one row per input row: ``doc_id, size`` (words between white space; 0 for
    a NULL text), ``source_size`` and ``target`` (of its source) and ``copies``.  Draws depend
    on ``seed``, id and text alone, so the same documents give the same mix in any order.
    NULL is a source of its own.
    """
    text, source = F.coalesce(F.col(text_column), F.lit("")), F.col(source_column).cast("string")
    draw = F.xxhash64(F.lit(seed), id_column, F.xxhash64(text))
    rows = stored(docs.select(
        F.col(id_column).alias("doc_id"), source.isNotNull().alias("named"), F.coalesce(source, F.lit("")).alias("name"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("size"), draw.alias("draw"),
        F.pmod(draw, F.lit(DRAWS)).cast("int").alias("part")), "sized")
    # A source that holds much of one length spreads over the parts.
    parts = stored(rows.groupBy("named", "name", "size", "part").agg(F.count("*").alias("n")), "lengths")
    lengths = parts.groupBy("named", "name", "size").agg(F.sum("n").alias("n"))
    sizes = (lengths.groupBy("named", "name").agg(F.sum(F.col("size") * F.col("n")).alias("size"))
             .withColumn("source", F.when(F.col("named"), F.col("name"))))
    if isinstance(weights, int):
        weights = cyclic_weights(sizes, weights)
    weighted = stored(sizes.join(weights.select(F.col("source").alias("_source"), "weight"),
                                 F.col("source").eqNullSafe(F.col("_source")), "left")
                      .select("named", "name", "size", F.coalesce("weight", F.lit(0)).cast("bigint").alias("weight")),
                      "sources")
    targets = source_targets(weighted, most).select("named", "name", F.col("size").alias("source_size"), "target")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ignore_index=True)
        words, target = int(group["source_size"][0]), float(group["target"][0])
        group["whole"] = whole = min(most, int(target // words)) if words else 0
        group["more"] = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(),
                                   round(target - whole * words) if whole < most else 0)
        return group[["named", "name", "size", "source_size", "target", "whole", "more"]]

    # A group has one row per length, so the longest document bounds it.
    plan = lengths.join(targets, ["named", "name"]).groupBy("named", "name").applyInPandas(
        choose, "named boolean, name string, size bigint, source_size bigint, target double, whole int, more bigint")

    # In each length, the documents of the first parts are taken once more, then the first draws of the next part.
    length = ["named", "name", "size"]
    before = Window.partitionBy(*length).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quota = (parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(plan, length)
             .select(*length, "part", "source_size", "target", "whole", (F.col("more") - F.col("before")).alias("more")))
    place = F.row_number().over(Window.partitionBy(*length, "part").orderBy("draw", "doc_id"))
    copies = F.col("whole") + (F.col("place") <= F.col("more")).cast("int")
    return (rows.withColumn("place", place).join(quota, [*length, "part"])
            .select("doc_id", "size", "source_size", "target", copies.alias("copies")))
