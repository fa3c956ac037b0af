"""Grade how toxic texts are with a cumulative-link ordinal regression.

One set of weights over the words of a text gives its position on a line, and
ordered thresholds cut the line into grades: the chance of a grade above k is the
logistic function of the position less threshold k.  The expected grade is the
text's severity.  A text's features are which of a vocabulary's words and
beginnings of words it holds, whatever its length, so that inflected and compound
forms count too; the vocabulary holds those that tell the labelled documents apart.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbfleet.llm import words as w
from dbfleet.llm.features import labelled_sample, sorted_rows
from dbfleet.llm.tables import stored

#: Labelled documents of each kind that the model is fitted on at most, and the
#: words and beginnings that it may use.
SAMPLE, VOCABULARY = 8_000, 1_000
#: Bytes of the beginnings.
BEGINNINGS = range(4, 8)
#: Likelihood ratio from which a word counts as telling.
LEAST_GAIN = 20
#: Grades above 0 that toxic documents are divided into.
GRADES = 3


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words and beginnings of some texts, by hash, and the text each is from."""
    words = w.hash_words(data, offsets, w.NOT_ALPHANUMERIC)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    begin, word = w.beginnings(data, words, BEGINNINGS)
    return np.concatenate([words.hashes, begin]), np.concatenate([text, text[word]])


class Severity(NamedTuple):
    """Features by hash, ascending, with their weights, and the ordered thresholds."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def positions(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where each text lies on the line."""
        hashes, text = _features(data, offsets)
        known = np.isin(hashes, self.words)
        found = np.unique(np.stack([text[known].astype(np.uint64), hashes[known]]), axis=1)
        return np.bincount(found[0].astype(np.int64), self.weights[np.searchsorted(self.words, found[1])],
                           minlength=len(offsets) - 1)

    def above(self, positions: np.ndarray) -> np.ndarray:
        """The chance of a grade above 0, 1, ... for each position."""
        return 1 / (1 + np.exp(-np.clip(positions[:, None] - self.thresholds, -30, 30)))


def fit_ordinal(x: np.ndarray, grades: np.ndarray, steps: int = 1500, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights shared by all thresholds, and the thresholds, in order.

    Minimises the logistic loss of every "grade above k", by gradient descent with
    momentum.  Rows of grade 0 count as much as all others together."""
    n = int(grades.max())
    over = (grades[:, None] > np.arange(n)).astype(np.float32)
    share = over[:, 0].mean()
    importance = np.where(grades > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)[:, None] / len(x)
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    thresholds, drift = np.arange(n, dtype=np.float32), np.zeros(n, np.float32)
    rate = np.float32(2 / (np.square(x).sum(axis=1).mean() + 1))
    for _ in range(steps):
        error = importance * (over - 1 / (1 + np.exp(-np.clip((x @ weights)[:, None] - thresholds, -30, 30))))
        speed = np.float32(0.9) * speed + rate * (error.sum(axis=1) @ x - np.float32(decay) * weights)
        drift = np.float32(0.9) * drift - rate * error.sum(axis=0)
        weights, thresholds = weights + speed, np.maximum.accumulate(thresholds + drift)
    return weights, thresholds


def fit_severity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Severity:
    """Fit the model on documents (``doc_id``, ``text``) labelled toxic (1) or not (0).

    Toxic documents are graded 1 to ``GRADES``, in equal numbers, by how many
    different telling words they hold.  Without labels of both values, or without
    telling words, no text is toxic."""

    def features(batches):
        for batch in batches:
            for at, data, offsets in w.text_groups(batch.column("text")):
                hashes, text = _features(data, offsets)
                n = len(offsets) - 1
                sets = [np.unique(hashes[text == i]).view(np.int64) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, n), batch.column("label").slice(at, n),
                     pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "label", "words"])

    sample = stored(labelled_sample(docs, labels, label, SAMPLE)
                    .mapInArrow(features, "doc_id bigint, label int, words array<bigint>"), "sample")
    none = Severity(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES, 30.0))
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return none
    # Likelihood ratio of a word that keeps to one kind of document against one that does not.
    part = lambda count, total: F.when(F.col(count) > 0, F.col(count) * F.ln(
        F.col(count) * n / ((F.col("bad") + F.col("clean")) * total))).otherwise(0.0)
    telling = (sample.select("label", F.explode("words").alias("word")).groupBy("word")
               .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("clean"))
               .withColumn("gain", 2 * (part("bad", n_toxic) + part("clean", n - n_toxic)))
               .where(F.col("gain") > LEAST_GAIN).orderBy(F.desc("gain"), "word").limit(VOCABULARY).toPandas())
    if not len(telling):
        return none
    words = telling["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    words, telling = words[order], telling.iloc[order]
    known = words.view(np.int64)
    rows = sorted_rows(sample.select("doc_id", "label", F.array_intersect(
        "words", F.lit(known.tolist()).cast("array<bigint>")).alias("words")).toPandas())
    x = np.zeros((len(rows), len(words)), np.float32)
    for row, held in zip(x, rows["words"], strict=True):
        row[np.searchsorted(words, np.asarray(held, np.int64).view(np.uint64))] = 1
    toxic = rows["label"].to_numpy() == 1
    more_toxic = (telling["bad"] / n_toxic > 2 * telling["clean"] / (n - n_toxic)).to_numpy(bool)
    marks = x[:, more_toxic].sum(axis=1)
    cuts = np.quantile(marks[toxic], np.arange(1, GRADES) / GRADES)
    grades = np.where(toxic, 1 + (marks[:, None] > cuts).sum(axis=1), 0)
    weights, thresholds = fit_ordinal(x, grades)
    return Severity(words, weights, np.concatenate([thresholds, np.full(GRADES - len(thresholds), 30.0)]))


def _chances(batch: pa.RecordBatch, column: str, model: Severity) -> np.ndarray:
    """For each text of a batch, the chances of a grade above 0, 1, ..."""
    found = [np.zeros((0, len(model.thresholds)))]
    for _, data, offsets in w.text_groups(batch.column(column)):
        found.append(model.above(model.positions(data, offsets)))
    return np.concatenate(found)


def grade_toxicity(docs: DataFrame, model: Severity, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``severity`` (the expected grade, 0 to
    ``GRADES``), ``grade`` (how many grades are likelier reached than not) and
    ``toxic`` (grade above 0).  A NULL or empty text is graded as having no words."""

    def grade(batches):
        for batch in batches:
            above = _chances(batch, "text", model)
            grades = (above > 0.5).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(grades, pa.int32()), pa.array(grades > 0)],
                names=["doc_id", "severity", "grade", "toxic"])

    return (docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(grade, "doc_id bigint, severity double, grade int, toxic boolean"))


def drop_toxic(docs: DataFrame, model: Severity, text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, that :func:`grade_toxicity` does not
    call toxic."""

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_chances(batch, text_column, model)[:, 0] <= 0.5))

    return docs.mapInArrow(keep, docs.schema)
