"""Global running totals and consecutive numbering without a single-task window.

A window with an ``orderBy`` but no ``partitionBy`` runs in one task over the
whole input.  Here the input is range-partitioned on the ordering instead, each
partition computes its local running total, and a table with one row per
partition (so bounded by the partition count) supplies the offset that is
broadcast back.  The range-partitioned data is checkpointed to the session's
checkpoint folder first, so the partition ids stay the same between the local
pass and the offset pass even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.session import shared_dir


def running_total(df: DataFrame, order: Sequence[Column | str], value: Column | str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to and including this one
    in ``order``.  ``order`` must be a total order (unique) for a deterministic
    result."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    v = F.col(value) if isinstance(value, str) else value
    ranged = (df.withColumn("_v", v).repartitionByRange(n, *order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.sum("_v").over(Window.partitionBy("_pid").orderBy(*order_cols)
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = ranged.groupBy("_pid").agg(F.sum("_v").alias("_t"))
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(out, F.col("_off") + F.col("_local"))
            .drop("_pid", "_off", "_local", "_v"))


def consecutive_number(df: DataFrame, order: Sequence[Column | str], out: str,
                       partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3... in ``order`` across the whole DataFrame."""
    return running_total(df, order, F.lit(1).cast("bigint"), out, partitions)


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                      partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each of ``columns``: its value on the previous row
    of the same key in ``order`` (NULL on a key's first row), like ``lag`` over
    a window partitioned by the key, but without sending a key's rows to one
    task.

    The rows are range-partitioned on (keys, order), so a key that holds a third
    of all rows spreads over many partitions, and checkpointed so partition ids
    stay fixed.  Within a partition the previous row comes from a local window;
    a key's first row in a partition takes the last row of the nearest earlier
    non-empty partition when that row has the same key.  Those last rows form a
    table of at most one row per partition, which is broadcast.  Keys and order
    columns must not be NULL, and (keys, order) must be unique.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys, order, columns = list(keys), list(order), list(columns)
    ranged = (df.repartitionByRange(n, *keys, *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    w = Window.partitionBy("_pid", *keys).orderBy(*order)
    local = ranged.withColumn("_first", F.row_number().over(w) == 1)
    for c in columns:
        local = local.withColumn(f"prev_{c}", F.lag(c).over(w))
    fields = keys + order + [c for c in columns if c not in keys and c not in order]
    lasts = ranged.groupBy("_pid").agg(F.max(F.struct(*fields)).alias("_last"))
    handed = lasts.select(
        F.lead("_pid").over(Window.orderBy("_pid")).alias("_pid"),
        *[F.col(f"_last.{k}").alias(f"_hk_{k}") for k in keys],
        *[F.col(f"_last.{c}").alias(f"_hv_{c}") for c in columns]).filter(F.col("_pid").isNotNull())
    j = local.join(F.broadcast(handed), "_pid", "left")
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & (F.col(k) == F.col(f"_hk_{k}"))
    takes = F.col("_first") & F.coalesce(same_key, F.lit(False))
    for c in columns:
        j = j.withColumn(f"prev_{c}", F.when(takes, F.col(f"_hv_{c}")).otherwise(F.col(f"prev_{c}")))
    return j.drop("_pid", "_first", *[f"_hk_{k}" for k in keys], *[f"_hv_{c}" for c in columns])
