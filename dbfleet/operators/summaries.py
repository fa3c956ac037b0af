"""Column statistics of a growing table, kept per day.

A day's summary holds a mergeable sketch of each column's distinct values and
quantiles.  Statistics of the whole table are made from the summaries alone, so a new
day costs a scan of that day and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Sizes of the sketches: distinct counts are within about 2 percent, and the rank of a
#: quantile within about 0.5 percent of the rows.
DISTINCT_SIZE, QUANTILE_SIZE = 14, 800
QUANTILES = {"median": 0.5, "p95": 0.95}

SUMMARY_SCHEMA = ("column_name string, rows bigint, nulls bigint, min_value bigint, max_value bigint, "
                  "distinct_sketch binary, quantile_sketch binary, day date")


def keep_statistics(df: DataFrame, path: str, day: Column, columns: Sequence[str] | None = None) -> None:
    """Summarise the days that ``df`` holds and keep them under ``path``.

    Only bigint columns are summarised.  A day that was kept before is replaced, other
    days are neither read nor written."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.LongType) and (not columns or f.name in columns)]
    figures = [F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(F.col(c).isNull()).alias("nulls"),
                        F.min(c).alias("min_value"), F.max(c).alias("max_value"),
                        F.hll_sketch_agg(c, DISTINCT_SIZE).alias("distinct_sketch"),
                        F.kll_sketch_agg_bigint(c, QUANTILE_SIZE).alias("quantile_sketch")) for c in names]
    (df.groupBy(day.alias("day")).agg(F.array(*figures).alias("figures")).select("day", F.inline("figures"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def kept_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Statistics of each column over all kept days, from their summaries.

    Rows, nulls, minimum and maximum are exact; NULL counts in none of the others, which
    are NULL (0 for the distinct values) for a column without values."""
    filled = F.col("rows") > F.col("nulls")
    merged = spark.read.schema(SUMMARY_SCHEMA).parquet(path).groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_values"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.kll_merge_agg_bigint(F.when(filled, F.col("quantile_sketch"))).alias("_ranks"))
    quantiles = [F.when(filled, F.kll_sketch_get_quantile_bigint("_ranks", F.lit(q))).alias(name)
                 for name, q in QUANTILES.items()]
    return merged.select("column_name", "rows", "nulls", "distinct_values", "min_value", "max_value", *quantiles)
