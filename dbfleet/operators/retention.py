"""Retention for stored telemetry: old detail gives way to weekly totals.

Counters are cumulative, so what a capture added is known only beside the one before
it.  The last capture of each counter before the cut-off therefore stays, and later
figures do not change.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbfleet.functions.exprs import ntz_literal
from dbfleet.operators.waits import wait_deltas
from dbfleet.sources.catalog import read_if_written
from dbfleet.sources.folders import Folders
from dbfleet.sources.history import DAY, read_days

_TOTALS = ("server_id bigint, wait_type string, week_start date, captures bigint, tasks bigint, wait_ms bigint, "
           "signal_ms bigint, cut_off string")
_SUMS = ["captures", "tasks", "wait_ms", "signal_ms"]


def _add_totals(spark: SparkSession, before: DataFrame, totals: str, cut_off: dt.datetime) -> None:
    """Total the captures that no earlier cut-off covered.  They appear under ``totals`` all at
    once, by a rename, so a run that failed leaves nothing that would count twice."""
    stamp = "%Y%m%dT%H%M%S%f"
    known = read_if_written(spark, totals, _TOTALS)
    last = None if known is None else known.agg(F.max("cut_off")).first()[0]
    fresh = F.col("captured_at") >= ntz_literal(dt.datetime.strptime(last, stamp)) if last else F.lit(True)
    if before.where(fresh).isEmpty():
        return
    added = lambda c: F.sum(F.coalesce(f"{c}_delta", F.lit(0))).alias(c)
    new = f"{totals}/_new-{uuid.uuid4().hex[:12]}"
    (wait_deltas(before).where(fresh)
     .groupBy("server_id", "wait_type", F.trunc(F.to_date("captured_at"), "week").alias("week_start"))
     .agg(F.count(F.lit(1)).alias("captures"), added("tasks"), added("wait_ms"), added("signal_ms")).write.parquet(new))
    Folders(spark).rename(new, f"{totals}/cut_off={cut_off.strftime(stamp)}")


def _retire_detail(spark: SparkSession, path: str, schema: T.StructType, cut_off: dt.datetime) -> None:
    """Replace each day that holds retired rows by what stays of it."""
    old = F.col("captured_at") < ntz_literal(cut_off)
    rows = read_days(spark, path, schema).where(F.col(DAY) <= F.lit(cut_off.date()))
    newest = F.max("captured_at").over(Window.partitionBy("server_id", "wait_type"))
    stays = rows.where(old).withColumn("_newest", newest).withColumn("_stays", F.col("captured_at") == F.col("_newest"))
    days = [r[0] for r in stays.where("not _stays").select(DAY).distinct().collect()]  # one value per calendar day
    if not days:
        return
    folders, run = Folders(spark), uuid.uuid4().hex[:12]
    new = f"{path}.new-{run}"
    kept = stays.where("_stays").select(*schema.names, DAY).union(rows.where(~old).select(*schema.names, DAY))
    kept = kept.where(F.col(DAY).isin(days))
    left = {r[0] for r in kept.select(DAY).distinct().collect()}
    kept.hint("rebalance", DAY).write.partitionBy(DAY).parquet(new)
    for day in days:
        folders.rename(f"{path}/{DAY}={day}", f"{path}.retired-{run}/{DAY}={day}")
        if day in left:
            folders.rename(f"{new}/{DAY}={day}", f"{path}/{DAY}={day}")
    folders.remove(new)


def retire_waits(spark: SparkSession, path: str, totals: str, schema: T.StructType, cut_off: dt.datetime) -> DataFrame:
    """Retire the wait statistics captured before ``cut_off`` from the history under ``path``.

    Returns the weekly totals of all retired captures, kept under ``totals``: per server,
    wait type and week the number of captures and what they added to the counters since
    the capture before.  A first capture adds nothing, and one after a restart its own
    values.  Only days up to the cut-off are read.  Running again changes nothing, and a
    later cut-off adds to the totals of earlier ones.  A capture that is delivered after
    its time was retired is not counted any more.

    Replaced days are moved to ``<path>.retired-<id>``, for their owner to remove.
    """
    before = read_days(spark, path, schema).where(
        (F.col(DAY) <= F.lit(cut_off.date())) & (F.col("captured_at") < ntz_literal(cut_off)))
    _add_totals(spark, before, totals, cut_off)
    _retire_detail(spark, path, schema, cut_off)
    known = read_if_written(spark, totals, _TOTALS)
    if known is None:
        known = spark.createDataFrame([], _TOTALS)
    return known.groupBy("server_id", "wait_type", "week_start").agg(*[F.sum(c).alias(c) for c in _SUMS])
