"""A history store of collected telemetry, one folder per table and day.

Deliveries overlap: a collector that was interrupted sends a capture again, days
later or in another order.  A load therefore adds only what the store does not hold
yet, so that running it again, or again after it failed half-way, changes nothing.
Broken rows go to a quarantine of the same layout.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbfleet.session import new_work_dir
from dbfleet.sources.catalog import read_if_written

DAY = "capture_day"


def negative_measure(df: DataFrame) -> Column:
    """Whether a row is broken: counts, sizes and durations can't be below zero."""
    measures = [f.name for f in df.schema.fields if isinstance(f.dataType, T.LongType) and f.name != "server_id"]
    return reduce(Column.__or__, [F.coalesce(F.col(m) < 0, F.lit(False)) for m in measures], F.lit(False))


def read_days(spark: SparkSession, path: str, schema: T.StructType, days: list | None = None) -> DataFrame:
    """Rows of one table of the store (none before its first load), by default of all days."""
    full = T.StructType([*schema.fields, T.StructField(DAY, T.DateType())])
    rows = read_if_written(spark, path, full)
    if rows is None:
        rows = spark.createDataFrame([], full)
    if days is None:
        return rows
    known = F.col(DAY).isin([d for d in days if d is not None])
    return rows.where(known | F.col(DAY).isNull() if None in days else known)


def _add(rows: DataFrame, path: str) -> None:
    """Add rows to their days, each day in files of a suitable size."""
    rows.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(path)


def load_history(spark: SparkSession, deliveries: Mapping[str, DataFrame], store: str, quarantine: str,
                 time: str = "captured_at") -> DataFrame:
    """Load deliveries, given by table name, into the store and the quarantine.

    Sound rows are stored once, however often they were delivered; broken rows
    (:func:`negative_measure`) are set aside with their repeats.  Only the days that a
    delivery brings are read back.  Returns one row per table and day of the
    deliveries: ``rows_read, rows_quarantined, rows_repeated`` (sound rows beyond the
    first of each set of equals) and ``rows_stored``, the day's rows in the store
    after the load.  Rows without a capture time form a day of their own.
    """
    reports = []
    for name, delivery in deliveries.items():
        columns, path, aside = delivery.columns, f"{store}/{name}", f"{quarantine}/{name}"
        # Equal rows are counted before they are compared with the store.
        work = new_work_dir(spark, f"load_{name}")
        (delivery.withColumn(DAY, F.to_date(time)).groupBy(*columns, DAY).agg(F.count(F.lit(1)).alias("_copies"))
         .withColumn("_broken", negative_measure(delivery)).write.mode("overwrite").parquet(work))
        counted = spark.read.parquet(work)
        copies, broken = F.col("_copies"), F.col("_broken")
        read = counted.groupBy(DAY).agg(
            F.sum(copies).alias("rows_read"), F.sum(F.when(broken, copies).otherwise(0)).alias("rows_quarantined"),
            F.sum(F.when(~broken, copies - 1).otherwise(0)).alias("rows_repeated"))
        days = [r[0] for r in read.select(DAY).collect()]  # one value per calendar day

        sound = counted.where(~broken).select(*columns, DAY)
        _add(sound.subtract(read_days(spark, path, delivery.schema, days)), path)
        repeated = counted.where(broken).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), copies)))
        _add(repeated.select(*columns, DAY).exceptAll(read_days(spark, aside, delivery.schema, days)), aside)

        stored = read_days(spark, path, delivery.schema, days).groupBy(F.col(DAY).alias("_day")).agg(
            F.count(F.lit(1)).alias("rows_stored"))
        reports.append(read.join(stored, F.col(DAY).eqNullSafe(F.col("_day")), "left").select(
            F.lit(name).alias("table_name"), DAY, "rows_read", "rows_quarantined", "rows_repeated",
            F.coalesce("rows_stored", F.lit(0)).cast("bigint").alias("rows_stored")))
    return reduce(DataFrame.unionByName, reports)
