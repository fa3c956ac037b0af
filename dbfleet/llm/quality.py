"""Score the quality of texts with a ranking learned from preferences.

In the Bradley-Terry model a document is preferred to another with a chance that
depends on the difference of their scores.  The scores are linear in a few
numbers that describe a text, and are fitted by logistic loss on the differences
between preferred and other documents, over all pairs of labelled documents.  A
quantile of the fitted scores then becomes the threshold: the one that lets
through as many labelled documents as are labelled good.

The loss of a pair depends on two scores only.  So each step of the fit sums the
documents whose scores nearly agree, and pairs these few sums in place of the
documents.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbfleet.llm import words as w
from dbfleet.llm.features import DESCRIPTION, describe, known_labels
from dbfleet.llm.tables import stored

#: The score of a document at the threshold.
CUT = 0.7
#: Documents whose utilities lie within this of each other are summed in a fit.
_NEAR = 0.1
_X = [f"x{i}" for i in range(len(DESCRIPTION))]
_SUMS = ["n", *_X]


class Ranking(NamedTuple):
    """Turns a text's description into a score between 0 and 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def utility(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        above = (self.utility(x) - self.threshold) / self.spread + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(above, -30, 30)))


def _sums(rows: DataFrame, part: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> dict[int, np.ndarray]:
    """For label 0 and 1, the sums of what ``part`` makes of the documents: for
    many at a time, groups and a row of ``_SUMS`` for each."""

    def add(batches):
        for batch in batches:
            x, label = _matrix(batch), batch.column("label").to_numpy()
            for kind in np.unique(label):
                groups, sums = part(x[label == kind])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(groups), kind), pa.int32()), pa.array(groups, pa.int64()), *map(pa.array, sums.T)],
                    names=["label", "place", *_SUMS])

    schema = ", ".join(["label int, place bigint", *(f"{c} double" for c in _SUMS)])
    found = rows.mapInArrow(add, schema).groupBy("label", "place").agg(*[F.sum(c).alias(c) for c in _SUMS]).toPandas()
    found = found.sort_values(["label", "place"])
    return {kind: found.loc[found["label"] == kind, _SUMS].to_numpy() for kind in (0, 1)}


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy() for c in _X])


def fit_pairs(rows: DataFrame, ranking: Ranking, steps: int = 25, decay: float = 1e-3) -> np.ndarray:
    """Weights that minimise the logistic loss of preferring every document labelled
    1 to every one labelled 0, by accelerated steps within the loss's largest curvature."""

    def moments(x):
        x = np.column_stack([np.ones(len(x)), ranking.scaled(x)])
        return np.arange(x.shape[1]), x.T @ x

    bad, good = (m / m[0, 0] for _, m in sorted(_sums(rows, moments).items()))
    across = np.outer(good[0, 1:], bad[0, 1:])
    curvature = (good[1:, 1:] + bad[1:, 1:] - across - across.T) / 4 + decay * np.eye(len(_X))
    weights = ahead = np.zeros(len(_X))
    for step in range(steps):

        def near(x, ahead=ahead):
            x = ranking.scaled(x)
            groups, group = np.unique(np.floor(np.clip(x @ ahead, -50, 50) / _NEAR), return_inverse=True)
            x = np.column_stack([np.ones(len(x)), x])
            return groups, np.column_stack([np.bincount(group, c, len(groups)) for c in x.T])

        sums = _sums(rows, near)
        worse, better = (sums[kind][:, 1:] @ ahead / sums[kind][:, 0] for kind in (0, 1))
        wrong = 1 / (1 + np.exp(np.clip(better[:, None] - worse, -30, 30)))
        n_bad, n_good = sums[0][:, 0], sums[1][:, 0]
        slope = ((wrong @ n_bad) @ sums[1][:, 1:] - (n_good @ wrong) @ sums[0][:, 1:]) / (n_bad.sum() * n_good.sum())
        before, weights = weights, ahead + np.linalg.solve(curvature, slope - decay * ahead)
        ahead = weights + step / (step + 3) * (weights - before)
    return weights


def fit_ranking(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Ranking:
    """Learn a ranking from all documents (``doc_id``, ``text``) labelled 1 or 0.

    Without labels of both values every document gets the score at the threshold.
    """

    def describe_all(batches):
        for batch in batches:
            for at, data, offsets in w.text_groups(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(offsets) - 1),
                                                  *map(pa.array, describe(data, offsets).T)], names=["doc_id", *_X])

    described = docs.select("doc_id", "text").mapInArrow(
        describe_all, ", ".join(["doc_id bigint", *(f"{c} double" for c in _X)]))
    rows = stored(described.join(known_labels(labels, label), F.col("doc_id") == F.col("_id")).select("label", *_X),
                  "described")
    means = rows.agg(F.avg("label"), *[F.avg(c) for c in _X], *[F.stddev_pop(c) for c in _X]).first()
    n = len(_X)
    if means[0] in (None, 0, 1):
        return Ranking(np.zeros(n), np.ones(n), np.zeros(n), 0.0, 1.0)
    ranking = Ranking(np.array(means[1:n + 1]), np.array(means[n + 1:]) + 1e-3, np.zeros(n), 0.0, 1.0)
    ranking = ranking._replace(weights=fit_pairs(rows, ranking))

    def utilities(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(ranking.utility(_matrix(batch)))], names=["utility"])

    around = [max(0.0, 0.99 - means[0]), min(1.0, 1.01 - means[0])]
    (low, high), deviation = rows.mapInArrow(utilities, "utility double").agg(
        F.percentile_approx("utility", around, 100_000), F.stddev_pop("utility")).first()
    return ranking._replace(threshold=(low + high) / 2, spread=deviation / 4 + 1e-9)


def score_quality(docs: DataFrame, ranking: Ranking, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``score``, higher for better texts.
    ``CUT`` and above is good.  NULL and empty texts are scored as having no words."""

    def score(batches):
        for batch in batches:
            for at, data, offsets in w.text_groups(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(offsets) - 1),
                     pa.array(ranking.score(describe(data, offsets)))], names=["doc_id", "score"])

    return (docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(score, "doc_id bigint, score double"))
