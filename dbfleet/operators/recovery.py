"""Which backups bring a database back to a point in time, and in which order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.exprs import ntz_literal


def restore_plan(backups: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The backups to restore, in order, to bring every database to ``as_of``.

    A plan starts with the last full backup that finished before ``as_of``, goes on
    with the last differential one after it, if any, and then takes every log backup
    up to the first that reaches ``as_of``.  Copy-only and file backups are no part of
    the chain; of equal finish times the higher backup set counts as later.  One row
    per backup with its ``step`` from 1, and whether the plan ``reaches_as_of``.  A
    database without a full backup to start from gives a single row with step 0.

    The bounds of each plan come from one aggregate that folds before the shuffle, so
    backups outside the plans are never sorted.
    """
    keys, at = ["server_id", "database_name"], ntz_literal(as_of)
    finish = F.col("backup_finish_date")
    usable = F.coalesce(~F.col("is_copy_only"), F.lit(True)) & finish.isNotNull()
    moment = F.struct(finish.alias("finish"), F.col("backup_set_id").alias("set"))
    kept = backups.select(*keys, "backup_set_id", "type", "backup_finish_date", "physical_device_name",
                          usable.alias("_usable"), moment.alias("_moment"))

    def bound(pick, kind: str, when):
        return pick(F.when(F.col("_usable") & (F.col("type") == kind) & when, F.col("_moment")))

    bounds = kept.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        bound(F.max, "D", finish < at).alias("_full"), bound(F.max, "I", finish < at).alias("_diff"),
        bound(F.min, "L", finish >= at).alias("_last"))
    bounds = bounds.withColumn("_diff", F.when(F.col("_diff") > F.col("_full"), F.col("_diff")))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    now, start = F.col("_moment"), F.coalesce("_diff", "_full")
    chosen = F.col("_usable") & (
        ((F.col("type") == "D") & (now == F.col("_full"))) | ((F.col("type") == "I") & (now == F.col("_diff")))
        | ((F.col("type") == "L") & (now > start) & (F.col("_last").isNull() | (now <= F.col("_last")))))
    order = Window.partitionBy(*keys).orderBy("_moment")
    plan = (kept.join(bounds, same).where(chosen).dropDuplicates([*keys, "backup_set_id"])
            .withColumn("step", F.row_number().over(order)))
    columns = ["backup_set_id", "type", "backup_finish_date", "physical_device_name"]
    types = {f.name: f.dataType for f in backups.schema.fields}
    hopeless = bounds.where("_full is null").select(
        *[F.col(f"_{k}").alias(k) for k in keys], F.lit(0).alias("step"),
        *[F.lit(None).cast(types[c]).alias(c) for c in columns], F.lit(False).alias("reaches_as_of"))
    return plan.select(*keys, "step", *columns, F.col("_last").isNotNull().alias("reaches_as_of")).unionByName(hopeless)
