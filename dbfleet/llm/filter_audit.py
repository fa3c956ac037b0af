"""Show how text filters act on each other, for every order they can run in.

Documents are counted once by part and by which filters they fail.  For n filters
these counts form a tensor with n axes of length 2 (pass, fail), and every figure of
the audit is a contraction of it: along each axis it takes those that pass, those
that fail, or all.  No order of the filters needs another look at the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What a filter's axis is multiplied with.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)

#: Parts contracted at a time; each gives a row per order and step.
PARTS = 64

#: The filters of :func:`audit_text_filters`, in the order of their axes.
TEXT_FILTERS = ("A", "B", "C", "D", "E")

MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 2


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails the filters A to D: too few words, too many repeated words,
    too many capitals, and characters that belong to code or markup."""
    words = F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [F.size(words) < MIN_WORDS,
            100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
            100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
            text.rlike("[#$%&*|]")]


def filter_interactions(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Every figure of every order of some filters, from counts of what fails them.

    ``counts`` holds ``part``, ``cell`` (the failed filters as bits, the first of
    ``names`` highest) and ``docs, good, toxic``, one row per part and cell; cells
    without documents may be missing.  Returns for each part, order and step the
    documents ``kept`` after the step and ``removed`` by it, the ``redundant`` ones
    that fail its filter but went earlier, ``unique_fails`` (failing only that filter),
    the good and toxic ones removed, and ``shapley``: the filter's removals summed over
    all orders.
    """
    n = len(names)
    orders = list(permutations(range(n)))

    def contract(counts: np.ndarray) -> dict[str, np.ndarray]:
        tensor = counts.reshape(*counts.shape[:2], *[2] * n)
        known = {}

        def pick(passing: frozenset, failing: int | None = None) -> np.ndarray:
            if (passing, failing) not in known:
                chosen = [FAIL if i == failing else PASS if i in passing else ALL for i in range(n)]
                axes = [x for i, c in enumerate(chosen) for x in (np.array(c, np.int64), [2 + i])]
                known[passing, failing] = np.einsum(tensor, [0, 1, *range(2, 2 + n)], *axes, [0, 1])
            return known[passing, failing]

        every, rows = frozenset(range(n)), []
        for order in orders:
            for step, f in enumerate(order):
                earlier = frozenset(order[:step])
                removed = pick(earlier, f)
                rows.append([pick(earlier | {f})[:, 0], removed[:, 0], pick(frozenset(), f)[:, 0] - removed[:, 0],
                             pick(every - {f}, f)[:, 0], removed[:, 1], removed[:, 2]])
        # parts x orders x steps x figures
        out = np.array(rows).reshape(len(orders), n, 6, -1).transpose(3, 0, 1, 2)
        filters = np.array(orders)
        share = np.stack([(out[..., 1] * (filters == f)).sum((1, 2)) for f in range(n)], 1)
        return np.concatenate([out, share[:, filters][..., None]], 3).reshape(-1, 7)

    figures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    titles = np.repeat(["".join(names[f] for f in order) for order in orders], n)
    steps = np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))

    def audit(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, PARTS):
                parts, cells = batch.column("part").slice(at, PARTS), batch.column("cells").slice(at, PARTS)
                found, owner = cells.flatten(), pc.list_parent_indices(cells).to_numpy()
                tensor = np.zeros((len(parts), 3, 2 ** n), np.int64)
                for i, name in enumerate(("docs", "good", "toxic")):
                    tensor[owner, i, found.field("cell").to_numpy()] = found.field(name).to_numpy()
                rows = np.repeat(np.arange(len(parts)), len(titles))
                yield pa.RecordBatch.from_arrays(
                    [parts.take(pa.array(rows)), pa.array(np.tile(titles, len(parts)), pa.string()),
                     pa.array(np.tile(steps, len(parts))), *[pa.array(c) for c in contract(tensor).T]],
                    names=["part", "filter_order", "step", *figures])

    cells = F.collect_list(F.struct("cell", "docs", "good", "toxic"))  # at most 2 ** n
    return counts.groupBy("part").agg(cells.alias("cells")).mapInArrow(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{x} bigint" for x in figures))


def audit_text_filters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       part_column: str = "source") -> DataFrame:
    """The interactions of five filters on the documents of each part.

    Filters A to D are those of :func:`text_failures`; E fails a text that a document
    with a smaller id has as well, in any part, whether or not that one is removed.
    A NULL text counts as empty and a NULL part as the empty string.  A document
    without id has no smaller one and passes E, as do all rows that repeat the
    smallest id.  ``labels`` names good documents (``quality`` 1) and toxic ones
    (``toxic`` 1) by ``doc_id``; of several labels of one id the largest counts.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    failed = sum((F.coalesce(f, F.lit(False)).cast("int") * 2 ** (4 - i) for i, f in enumerate(text_failures(text))),
                 F.lit(0))
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), failed.alias("cell"))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    none = F.lit(0)
    kinds = ["digest", "part", "cell", "good", "toxic"]
    # Copies of a text are counted before they meet, so that one text may have any number of them.
    ids = (rows.join(marks, "doc_id", "left")
           .select("doc_id", "digest", "part", "cell", F.coalesce("good", none).alias("good"),
                   F.coalesce("toxic", none).alias("toxic"))
           .groupBy("doc_id", *kinds).agg(F.count("*").alias("n")))
    texts = ids.groupBy(*kinds).agg(
        F.sum("n").alias("docs"), F.min("doc_id").alias("first"),
        F.min_by(F.when(F.col("doc_id").isNotNull(), F.col("n")), "doc_id").alias("at_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("without_id"))
    is_first = F.col("first") == F.min("first").over(Window.partitionBy("digest"))
    originals = F.when(is_first, F.col("at_first")).otherwise(0) + F.col("without_id")
    split = F.inline(F.array(F.struct(F.col("cell").alias("cell"), F.col("originals").alias("n")),
                             F.struct((F.col("cell") + 1).alias("cell"), (F.col("docs") - F.col("originals")).alias("n"))))
    counts = (texts.withColumn("originals", originals).select("part", "good", "toxic", split)
              .groupBy("part", "cell").agg(F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                           F.sum(F.col("n") * F.col("toxic")).alias("toxic")))
    return filter_interactions(counts, TEXT_FILTERS)
