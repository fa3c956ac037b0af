"""Numbers that describe a text, and bounded samples of labelled ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbfleet.llm import words as w

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARKS = [x for x in range(33, 127) if not (_UPPER | _LOWER | _DIGIT)[x]]

#: What :func:`describe` returns for a text, in order.
DESCRIPTION = ("log_words", "word_length", "upper", "digits", "beyond_ascii", "marks", "line_breaks", "distinct_words",
               "repeated_words", "long_words", "short_words", *(f"mark_{chr(x)}" for x in _MARKS))


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers for each text: shares of kinds of characters and words.
    A text without words has zeros only."""
    words = w.hash_words(data, offsets, w.WHITE_SPACE)
    out = np.zeros((len(offsets) - 1, len(DESCRIPTION)))
    lengths = words.ends - words.starts
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        if a == b:
            continue
        n, counts = b - a, np.bincount(data[offsets[i]:offsets[i + 1]], minlength=256)
        size = counts.sum()
        _, times = np.unique(words.hashes[a:b], return_counts=True)
        marks = counts[_MARKS]
        letters = max(1, counts[_UPPER].sum() + counts[_LOWER].sum())
        out[i] = [np.log1p(n), np.log1p(lengths[a:b].mean()), counts[_UPPER].sum() / letters, counts[_DIGIT].sum() / size,
                  counts[128:].sum() / size, marks.sum() / n, counts[10] / n, len(times) / n ** 0.8, times.max() / n,
                  (lengths[a:b] > 15).mean(), (lengths[a:b] < 3).mean(), *np.minimum(marks / n, 3)]
    return out


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``_id`` and ``label`` of every document labelled 0 or 1.  Rows without id or
    label are left out; of several labels of one id the largest counts."""
    return (labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
            .where("_id is not null and label in (0, 1)").groupBy("_id").agg(F.max("label").alias("label")))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """The texts and labels of at most ``most`` documents for each value 0 and 1.

    Those with the smallest hashes of their id are taken, so the sample does not
    depend on the tables' layout."""
    known = known_labels(labels, label)
    chosen = [known.where(F.col("label") == x).orderBy(F.xxhash64("_id"), "_id").limit(most) for x in (0, 1)]
    # At most 2 * most ids.
    return (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", "label"))


def sorted_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """Collected sample rows in one order, so that a fit is repeatable."""
    return rows.sort_values("doc_id", kind="stable").reset_index(drop=True)
