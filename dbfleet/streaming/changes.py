"""Keep a table current from its change feed with Structured Streaming.

The feed is read as a stream of Parquet files in bounded micro-batches.  Each batch is
merged into a state that holds, per key, the last change with its sequence number and
values; deletions stay in it, so a change that arrives late with a lower sequence number
can't undo a newer one.  The state is kept in parts that are merged as they gather
(:mod:`dbfleet.streaming.parts`), so reading it costs about the same after thousands of
batches, and :func:`merge_changes` writes the table with the state applied as its next
version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dbfleet.operators.changes import apply_changes, latest_changes
from dbfleet.streaming.parts import Parts


def _state(spark: SparkSession, path: str, feed_schema: T.StructType, keys: Sequence[str], seq: str) -> Parts:
    return Parts(spark, path, feed_schema, lambda rows: latest_changes(rows, list(keys), seq))


def stream_changes(feed: DataFrame, feed_schema: T.StructType, state_path: str,
                   checkpoint: str, keys: Sequence[str], seq: str = "change_seq",
                   available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start the stream that merges the feed (a streaming DataFrame of change rows, read in
    bounded batches) into the state.

    A restart from the checkpoint repeats at most the last batch, which replaces only what
    it wrote before.  ``available_now`` processes what is there in bounded batches and
    stops; otherwise the stream keeps running and picks up new files.
    """
    state = _state(feed.sparkSession, state_path, feed_schema, keys, seq)
    writer = feed.writeStream.foreachBatch(state.add).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def current_table(spark: SparkSession, base: DataFrame, state_path: str, feed_schema: T.StructType,
                  keys: Sequence[str], seq: str = "change_seq") -> DataFrame:
    """The base table with the latest collected change of every key applied."""
    changes = _state(spark, state_path, feed_schema, keys, seq).read()
    return base if changes is None else apply_changes(base, changes, keys, seq)


def merge_changes(spark: SparkSession, base: DataFrame, state_path: str, feed_schema: T.StructType,
                  keys: Sequence[str], target: str, seq: str = "change_seq") -> DataFrame:
    """Write :func:`current_table` to ``target``, a new folder, and return it as read back."""
    current_table(spark, base, state_path, feed_schema, keys, seq).write.parquet(target)
    return spark.read.schema(base.schema).parquet(target)
