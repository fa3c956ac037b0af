"""Intermediate tables in the cluster's shared folder, and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbfleet.session import new_work_dir
from dbfleet.sources.folders import Folders


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, and Spark
    knows the table's size when it picks a join strategy."""
    return Steps().stored(df, label)


class Steps:
    """Stored tables of one run, each deleted once no later step reads it."""

    def __init__(self):
        self._made: list[tuple[DataFrame, str]] = []

    def stored(self, df: DataFrame, label: str) -> DataFrame:
        path = f"{new_work_dir(df.sparkSession, label)}/table"
        with _short_lived_shuffles(df.sparkSession):
            df.write.parquet(path)
        table = df.sparkSession.read.schema(df.schema).parquet(path)
        self._made.append((table, path))
        return table

    def delete(self, *tables: DataFrame) -> None:
        for made, path in self._made:
            if any(made is t for t in tables):
                Folders(made.sparkSession).remove(path)
        self._made = [(made, path) for made, path in self._made if all(made is not t for t in tables)]


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of queries that run meanwhile as soon as they end.

    Otherwise they stay until the driver collects its garbage, which may be long after
    the last step, so that the disks hold the shuffles of all steps at once."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    usual = spark.conf.get(name)
    spark.conf.set(name, True)
    try:
        yield
    finally:
        spark.conf.set(name, usual)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Hand at most ``rows`` rows at a time to the Python workers of jobs that run meanwhile.

    A batch is held outside the heap by the executor and by the worker, once for each
    task, so whole texts in batches of the usual size can fill an executor's memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, min(int(usual), rows) if int(usual) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of an undirected graph.

    ``links`` has two columns of one type, one row per link.  Returns ``node``
    and ``component`` for every node that differs from its component's smallest.
    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it sees, until the links form stars; every step is an
    aggregate and a join, so no node's neighbours meet in one task.
    """
    a, b = links.columns
    links = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select("node", F.col("near").alias("component"))
        seen = state
        both = links.union(links.select("near", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("root"))
        links = (both.join(least, "node").where("near > node")
                 .select(F.col("near").alias("node"), F.least("node", "root").alias("near")).distinct())
        least = links.groupBy("node").agg(F.min("near").alias("root"))
        links = (links.join(least, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("root").alias("near")),
                                           F.struct(F.col("near").alias("node"), F.col("root").alias("near"))))
                         .alias("link"))
                 .select("link.*").where("node > near").distinct())
        links = stored(links, "links")
