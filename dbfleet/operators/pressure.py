"""Unbroken CPU, task and disk pressure: runs of consecutive captures over a limit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.exprs import K, idiv

#: A scheduler's figures, and the average load from which on more is too much.
LIMITS = {"tasks": 10, "runnable": 1, "pending_io": 1}
_FIGURES = {"tasks": "current_tasks_count", "runnable": "runnable_tasks_count", "pending_io": "pending_disk_io_count"}
_VISIBLE = 255  # schedulers from this id on are the server's own


def scheduler_loads(captures: DataFrame) -> DataFrame:
    """The whole-number average load per scheduler of each capture, one row per metric.

    Works within each row, in batch and on streams.  Captures without a figure have no row."""
    visible = F.filter("task_queues", lambda q: q["scheduler_id"] < _VISIBLE)

    def average(field: str):
        known = F.filter(F.transform(visible, lambda q: q[field]), lambda x: x.isNotNull())
        return idiv(F.aggregate(known, F.lit(0).cast("bigint"), lambda a, x: a + x), F.size(known))

    loads = F.array(*[F.struct(F.lit(m).alias("metric"), average(f).alias("load")) for m, f in _FIGURES.items()])
    return captures.select(*K, F.inline(loads)).where(F.col("load").isNotNull())


def pressure_runs(loads: DataFrame, limits: Mapping[str, int] = LIMITS, least: int = 2) -> DataFrame:
    """One row per run of at least ``least`` consecutive loads above their limit.

    Rows that repeat a capture count once.  A run is open while no load follows it.  A
    window holds one server's loads of one metric, which the kept history bounds."""
    series = Window.partitionBy("server_id", "metric")
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("metric")]
    marked = (loads.groupBy(*K, "metric").agg(F.max("load").alias("load"))
              .withColumn("breach", F.col("load") > limit)
              .withColumn("run", F.count_if(~F.col("breach")).over(series.orderBy("captured_at")))
              .withColumn("newest", F.max("captured_at").over(series)))
    runs = marked.where("breach").groupBy("server_id", "metric", "run").agg(
        F.min("captured_at").alias("started_at"), F.max("captured_at").alias("last_at"),
        F.count(F.lit(1)).alias("captures"), F.max("load").alias("peak_load"), F.max("newest").alias("newest"))
    return runs.where(F.col("captures") >= least).select(
        "server_id", "metric", "started_at", "last_at", "captures", "peak_load",
        (F.col("last_at") == F.col("newest")).alias("is_open"))
