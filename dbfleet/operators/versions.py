"""Every version that a table's rows ever had, kept up to date from a change feed.

The history is a table of its own: one row per version, with the change that started
it and the one that ended it.  Deletions are kept too, as rows without a version
number, so that a change that arrives after the deletion it precedes still finds its
place.  The history is therefore the same in whatever order and portions the changes
come, and adding changes again alters nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = ["version", "from_seq", "to_seq", "valid_from", "valid_to"]
#: A key's changes are put in order by blocks of 2**17 sequence numbers, so that a key
#: with a large share of all changes is spread over many tasks.
_BLOCK_BITS = 17


def start_history(table: DataFrame, keys: Sequence[str], modified_at: str = "modified_at") -> DataFrame:
    """The history of a table without changes: the first version of each row."""
    values = [c for c in table.columns if c not in keys and c != modified_at]
    none = F.lit(None)
    return table.select(*keys, F.lit(1).alias("version"), none.cast("bigint").alias("from_seq"),
                        none.cast("bigint").alias("to_seq"), F.col(modified_at).alias("valid_from"),
                        none.cast("timestamp_ntz").alias("valid_to"), *values)


def add_changes(history: DataFrame, changes: DataFrame, keys: Sequence[str], seq: str = "change_seq",
                changed_at: str = "changed_at") -> DataFrame:
    """The history with more changes in it.

    In the order of ``seq``, an insert or update_after ends the current version, if any,
    and starts one; a delete only ends it; update_before rows are left out and repeated
    changes count once.  Columns that the feed does not carry keep their first value, NULL
    for new keys.  Of several first versions of a key, the greatest row counts.
    """
    keys = list(keys)
    values = [c for c in history.columns if c not in keys and c not in SPAN]
    fed = [c for c in values if c in changes.columns]
    kept = [c for c in values if c not in fed]
    at = F.struct("_starts", "_at", *fed).alias("_event")
    events = history.select(*keys, F.col("from_seq").alias("_seq"), F.col("version").isNotNull().alias("_starts"),
                            F.col("valid_from").alias("_at"), *fed, *kept)
    new = changes.where("op != 'update_before'").select(
        *keys, F.col(seq).alias("_seq"), (F.col("op") != "delete").alias("_starts"), F.col(changed_at).alias("_at"), *fed)
    events = (events.unionByName(new, allowMissingColumns=True).groupBy(*keys, "_seq")
              .agg(F.max(at).alias("_event"), *[F.max(c).alias(c) for c in kept])
              .select(*keys, "_seq", "_event.*", *kept)
              .withColumn("_block", F.coalesce(F.shiftright("_seq", _BLOCK_BITS), F.lit(-(1 << 62)))))

    change, starts = F.struct("_seq", "_at"), F.col("_starts").cast("int")
    blocks = events.groupBy(*keys, "_block").agg(F.sum(starts).alias("_n"), F.min(change).alias("_first"),
                                                 *[F.max(c).alias(c) for c in kept])
    of_key = Window.partitionBy(*keys)
    in_order = of_key.orderBy("_block")
    blocks = blocks.select(
        *keys, "_block", F.lead("_first").over(in_order).alias("_after"),
        F.coalesce(F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        *[F.max(c).over(of_key).alias(c) for c in kept])
    in_block = Window.partitionBy(*keys, "_block").orderBy(F.asc_nulls_first("_seq"))
    placed = (events.drop(*kept).withColumn("_next", F.lead(change).over(in_block))
              .withColumn("_n", F.sum(starts).over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .join(blocks, [*keys, "_block"]).withColumn("_next", F.coalesce("_next", "_after")))
    is_version = lambda c: F.when(F.col("_starts"), c)
    return placed.select(
        *keys, is_version(F.col("_before") + F.col("_n")).cast("int").alias("version"), F.col("_seq").alias("from_seq"),
        is_version(F.col("_next._seq")).alias("to_seq"), F.col("_at").alias("valid_from"),
        is_version(F.col("_next._at")).alias("valid_to"), *values)


def versions(history: DataFrame) -> DataFrame:
    """The versions in a history, without the deletions kept beside them."""
    return history.where("version is not null")
