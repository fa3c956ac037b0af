"""Rank documents for text queries by the words they share (BM25 in whole numbers).

Only a query's own words and a document's length class decide its score, so
documents that agree in both score alike.  Documents are therefore reduced to the
words that occur in the queries, those with equal counts and length class are
folded into one class, each class is scored once, and the classes that win are
expanded to their documents by ascending id.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbfleet.functions.exprs import idiv, top_n
from dbfleet.llm import words as w
from dbfleet.llm.tables import stored

#: Queries are searched in blocks of about this many different words in all, which
#: bounds the vocabulary that a task holds.
BLOCK_TERMS = 1 << 19
#: Products of one scoring step, which bounds a task's memory.
STEP = 1 << 21

#: Length class of a document of average length, and its part that follows the length.
AVERAGE, SLOPE = 100, 25


def _query_terms(items: DataFrame) -> DataFrame:
    """Each query's words with their number of occurrences; ``items`` holds ``item`` and ``text``."""

    def cut(batches):
        for batch in batches:
            for at, data, offsets in w.text_groups(batch.column("text")):
                words = w.hash_words(data, offsets, w.NOT_ALPHANUMERIC)
                owners = np.repeat(np.arange(at, at + len(offsets) - 1), np.diff(words.first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(pa.array(owners)), pa.array(words.hashes.view(np.int64))],
                    names=["item", "term"])

    return items.mapInArrow(cut, "item bigint, term bigint").groupBy("item", "term").agg(F.count("*").alias("times"))


def _reduce_documents(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of words, and its words in ``vocabulary`` (as places in
    it, ascending) with their counts."""

    def scan(batches):
        for batch in batches:
            for at, data, offsets in w.text_groups(batch.column("text")):
                words, n = w.hash_words(data, offsets, w.NOT_ALPHANUMERIC), len(offsets) - 1
                place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = vocabulary[place] == words.hashes
                owner = np.repeat(np.arange(n), np.diff(words.first))[known]
                keys, times = np.unique(owner * len(vocabulary) + place[known], return_counts=True)
                ends = np.searchsorted(keys, np.arange(n + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32)))
                         for x in (keys % len(vocabulary), times)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, n), pa.array(np.diff(words.first), pa.int64()), *lists],
                    names=["doc_id", "n_words", "terms", "times"])

    return docs.mapInArrow(scan, "doc_id bigint, n_words bigint, terms array<int>, times array<int>")


def _best_first(item: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each item: highest score, then smallest first document."""
    order = np.lexsort((first, -score, item))
    starts = np.flatnonzero(np.r_[True, np.diff(item[order]) != 0][:len(order)])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


def _score_classes(classes: DataFrame, items: np.ndarray, owners: np.ndarray, starts: np.ndarray,
                   weights: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best classes of each of ``items``, within each task.

    The items that hold word t are at the places ``owners[starts[t]:starts[t + 1]]``,
    with the word's weight, times its occurrences there, in ``weights``."""

    def score(batches):
        best = [np.zeros(0, np.int64)] * 4  # item, score, first document, class
        for batch in batches:
            terms, times = batch.column("terms"), batch.column("times")
            sizes = np.diff(terms.offsets.to_numpy())
            t, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            length_class = batch.column("length_class").to_numpy()[row]
            impact = 1_000_000_000 * tf // (1000 * tf + 12 * length_class)
            first, ids = batch.column("first").to_numpy(), batch.column("class").to_numpy()
            uses = np.diff(starts)[t]
            work = np.r_[0, np.cumsum(np.bincount(row, uses, len(sizes)) + len(items))]
            a = 0
            while a < len(sizes):
                b = max(a + 1, int(np.searchsorted(work, work[a] + STEP, "right")) - 1)
                part = slice(*np.searchsorted(row, [a, b]))
                used = uses[part]
                at = np.arange(used.sum()) + np.repeat(starts[t[part]] - np.r_[0, np.cumsum(used)[:-1]][:len(used)], used)
                scores = np.zeros((b - a) * len(items), np.int64)
                cell = np.repeat((row[part] - a) * len(items), used) + owners[at]
                np.add.at(scores, cell, np.repeat(impact[part], used) * weights[at])
                hit = np.flatnonzero(scores)
                doc = a + hit // len(items)
                new = hit % len(items), scores[hit], first[doc], ids[doc]
                best = [np.concatenate(pair) for pair in zip(best, new, strict=True)]
                keep = _best_first(*best[:3], k)
                best = [x[keep] for x in best]
                a = b
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (items[best[0]], *best[1:])], names=["item", "score", "first", "class"])

    return classes.mapInArrow(score, "item bigint, score bigint, first bigint, class bigint")


def _search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each query of one block, as ``item, doc_id, score``."""
    terms = queries.toPandas()  # about BLOCK_TERMS rows
    vocabulary = np.unique(terms["term"].to_numpy(np.int64).view(np.uint64))
    rows = stored(_reduce_documents(docs, vocabulary), "reduced")
    n_docs, n_words = rows.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    weight = F.floor(F.lit(1000) * F.ln(F.lit(float(2 * n_docs + 2)) / (2 * F.count("*") + 1)))
    rarity = rows.select(F.explode("terms").alias("place")).groupBy("place").agg(weight.alias("weight")).toPandas()
    by_place = np.zeros(len(vocabulary), np.int64)
    by_place[rarity["place"].to_numpy(int)] = rarity["weight"].to_numpy(np.int64)

    items, owners = np.unique(terms["item"].to_numpy(np.int64), return_inverse=True)
    place = np.searchsorted(vocabulary, terms["term"].to_numpy(np.int64).view(np.uint64))
    order = np.lexsort((owners, place))
    starts = np.searchsorted(place[order], np.arange(len(vocabulary) + 1))
    weights = (by_place[place] * terms["times"].to_numpy(np.int64))[order]

    length_class = AVERAGE - SLOPE + idiv(SLOPE * F.col("n_words") * F.lit(n_docs), n_words)
    grouping = ["digest", "length_class", "terms", "times"]
    members = (rows.where(F.size("terms") > 0).withColumn("length_class", length_class)
               .withColumn("digest", F.xxhash64("length_class", "terms", "times")))
    # Equal digests are verified by grouping and joining on the counts themselves.
    last = F.lit((1 << 63) - 1)  # documents without id come last
    classes = stored(members.groupBy(*grouping).agg(F.min(F.coalesce("doc_id", last)).alias("first"))
                     .withColumn("class", F.monotonically_increasing_id()), "classes")
    scored = stored(_score_classes(classes, items, owners[order], starts, weights, k), "scored")
    best = top_n(scored, ["item"], [F.desc("score"), F.asc("first"), F.asc("class")], k)

    # A winning class gives at most its k smallest ids, which each task picks before they meet.
    winners = stored(classes.join(best.select("class").distinct(), "class", "left_semi").drop("first"), "winners")
    near = members.join(stored(winners.select("digest").distinct(), "digests"), "digest", "left_semi")
    expanded = (top_n(near, grouping, [F.asc_nulls_last("doc_id")], k).drop("rank").join(winners, grouping)
                .select("class", "doc_id"))
    found = best.select("item", "class", "score").join(expanded, "class")
    return top_n(found.select("item", "doc_id", "score"), ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id",
                     text_column: str = "text", item_column: str = "item_id",
                     item_text_column: str = "text") -> DataFrame:
    """The ``k`` documents that rank highest for the text of each item.

    Words are runs of ASCII letters (A to Z lower-cased), digits and characters
    beyond ASCII.  Returns ``item_id, rank, doc_id, score``: rank from 1, higher
    scores first, equal ones by ascending id (documents without id last).  Only
    scores above 0 count, so an item may have fewer than ``k`` documents, or none.
    A NULL or empty text has no words.  Repeated documents rank one by one; a
    repeated item counts once, and different texts of one item, or of items without
    id, are taken together.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    named = stored(items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).distinct()
                   .withColumn("item", F.xxhash64(F.col("item_id").isNull(), "item_id")), "items")
    terms = stored(_query_terms(named.select("item", "text")), "item_terms")
    n_blocks = -(-terms.count() // BLOCK_TERMS)
    block = F.pmod("item", F.lit(max(1, n_blocks)))
    found = [_search(docs, terms.where(block == i), k) for i in range(n_blocks)]
    if not found:
        return named.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("doc_id"),
                                     F.lit(0).cast("bigint").alias("score"))
    ids = named.select("item", "item_id").distinct()
    return reduce(DataFrame.union, found).join(ids, "item").select("item_id", "rank", "doc_id", "score")
