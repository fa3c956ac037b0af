"""Deal records over weighted shards by rendezvous hashing of a stable key.

Every shard draws a number for a key, scaled by the shard's weight, and the
largest draw wins.  A draw depends on the key and the shard alone, so with one
more shard a record either stays or goes to the new one, and a changed weight
moves only what that shard gains or loses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbfleet.llm.tables import stored


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``; shards with weight 0 win nothing."""
    if not any(x > 0 for x in weights) or any(x < 0 for x in weights):
        raise ValueError("weights must not be negative, and one must be positive")

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.lit(float(weight)) / F.ln(uniform)).alias("draw"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[draw(i, x) for i, x in enumerate(weights) if x > 0]))["shard"]


def record_key(docs: DataFrame, id_column: str) -> Column:
    """The id as a key that does not depend on how wide a whole number is stored."""
    whole = isinstance(docs.schema[id_column].dataType, T.IntegralType)
    return F.col(id_column).cast("bigint") if whole else F.col(id_column)


def assign_shards(docs: DataFrame, weights: Sequence[float], grown_by: float = 1.0,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give each document its shard and its place in it.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text
    plus 8 for the id), ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``,
    the shard it would have with one more shard of weight ``grown_by``.  Slots
    count from 0 without gaps in each shard, in the order the rows were read.  A
    NULL text counts as empty; equal ids, NULL ids among them, share a shard.
    """
    key, text = record_key(docs, id_column), F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(docs.select(
        key.alias("doc_id"), (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, grown_by]).alias("grown_shard"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "sharded")
    # Rows are numbered within each part that was read, after those of earlier parts.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
               .select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (rows.withColumn("place", place).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"),
                    "grown_shard"))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], id_column: str = "doc_id") -> None:
    """Write the documents with all their columns to one folder per shard."""
    shard = rendezvous_shard(record_key(docs, id_column), weights)
    docs.withColumn("shard", shard).write.partitionBy("shard").parquet(path)
