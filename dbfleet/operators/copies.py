"""Find where a stored copy of a table differs from the original."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbfleet.session import new_work_dir
from dbfleet.sources.snapshots import row_hash


def compare_copies(original: DataFrame, copy: DataFrame, key: str, width: int = 100) -> DataFrame:
    """Compare a copy with its original, row by row only where they differ.

    Both are reduced to a row count and a checksum per range of ``width`` keys first, which
    ignores the order of rows and counts repeated ones.  Only the ranges whose checksums
    differ are read again.  One row per such range: the rows of each side, ``missing_ids``
    (keys found only in the original), ``extra_rows`` (the copy's rows with keys that the
    original lacks, and repeats of those that it has) and ``changed_ids`` (keys in both with
    other values in some row).  Equal tables give no rows.  Rows without key form a range
    of their own, whose ``range_start`` is NULL.
    """
    spark, start = original.sparkSession, (F.col(key) - F.pmod(F.col(key), F.lit(width))).cast("bigint")

    def sides(of):
        parts = [of(df.withColumn("range_start", start).withColumn("_hash", row_hash(df)), F.lit(side))
                 for side, df in enumerate((original, copy.select(original.columns)))]
        return parts[0].unionByName(parts[1])

    total = F.sum(F.col("_hash").cast("decimal(38,0)"))
    sums = sides(lambda df, side: df.groupBy("range_start").agg(
        F.count(F.lit(1)).alias("rows"), total.alias("total")).withColumn("side", side))
    of_side = lambda c, side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(c))), F.lit(0))
    ranges = sums.groupBy("range_start").agg(
        of_side("rows", 0).alias("original_rows"), of_side("rows", 1).alias("copy_rows"),
        (of_side("total", 0) != of_side("total", 1)).alias("differ"))
    path = new_work_dir(spark, "differing_ranges")
    ranges.where("differ or original_rows != copy_rows").drop("differ").write.mode("overwrite").parquet(path)
    damaged = spark.read.parquet(path)
    wanted = damaged.select(F.col("range_start").alias("_start"))

    rows = sides(lambda df, side: df.join(wanted, F.col("range_start").eqNullSafe(F.col("_start")), "left_semi")
                 .select("range_start", F.col(key).alias("id"), "_hash", side.alias("side")))
    pick = lambda side: F.when(F.col("side") == side, F.col("_hash"))
    by_id = rows.groupBy("range_start", "id").agg(
        *[f(pick(side)).alias(f"{name}{side}") for side in (0, 1)
          for f, name in ((F.count, "n"), (F.min, "low"), (F.max, "high"))])
    both = (F.col("n0") > 0) & (F.col("n1") > 0)
    found = by_id.groupBy(F.col("range_start").alias("_start")).agg(
        F.count_if(F.col("n1") == 0).alias("missing_ids"),
        F.sum(F.greatest(F.col("n1") - F.col("n0"), F.lit(0))).alias("extra_rows"),
        F.count_if(both & ((F.col("low0") != F.col("low1")) | (F.col("high0") != F.col("high1")))).alias("changed_ids"))
    return damaged.join(found, F.col("range_start").eqNullSafe(F.col("_start"))).drop("_start")
