"""Windowed alerts over telemetry, in batch or as Structured Streaming.

Event times are stored without a zone; Spark watermarks need zoned timestamps,
so the event time is read as UTC (whatever the session zone) before windowing
and the window bounds are returned without a zone again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from dbfleet.functions.exprs import ntz_as_utc, utc_as_ntz
from dbfleet.operators.counters import memory_grants_pending
from dbfleet.operators.history import contains_all
from dbfleet.operators.pressure import scheduler_loads
from dbfleet.sources.catalog import read_if_written
from dbfleet.streaming.parts import Parts


def _window_start_offset(origin: dt.datetime, length: dt.timedelta) -> str:
    """``startTime`` for ``window()`` so that windows align to ``origin``."""
    since = origin - dt.datetime(1970, 1, 1)
    off = since % length
    return f"{int(off.total_seconds())} seconds"


def sustained_pressure(perf_counters: DataFrame, origin: dt.datetime = dt.datetime(2026, 3, 2),
                       window_days: int = 3, min_samples: int = 2, watermark: str | None = None) -> DataFrame:
    """Windows in which every memory-grants-pending sample of a server is above 0.

    Tumbling windows of ``window_days`` aligned to ``origin``; windows with fewer
    than ``min_samples`` samples are left out.  On a streaming input pass a
    ``watermark`` (for example ``"1 day"``): a window is emitted once the
    watermark passes its end, and rows later than the watermark are dropped.
    """
    m = memory_grants_pending(perf_counters).withColumn("_t", ntz_as_utc("captured_at"))
    if watermark:
        m = m.withWatermark("_t", watermark)
    length = dt.timedelta(days=window_days)
    w = F.window("_t", f"{window_days} days", startTime=_window_start_offset(origin, length))
    g = m.groupBy("server_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("samples"), F.min("grants_pending").alias("min_value"),
        F.max("grants_pending").alias("max_value"))
    return g.filter(F.col("samples") >= min_samples).select(
        "server_id", utc_as_ntz("w.start").alias("window_start"),
        utc_as_ntz("w.end").alias("window_end"), "samples", "min_value", "max_value",
        (F.col("min_value") > 0).alias("sustained"))


def failed_login_counts(error_log: DataFrame) -> DataFrame:
    """Failed logins per server and hour with the number of distinct user names
    (the text between the first pair of single quotes).  Identical re-read lines
    count once."""
    lines = (error_log.filter(contains_all("log_text", ["login", "failed"]))
             .dropDuplicates(["server_id", "archive", "log_date", "process_info", "log_text"])
             .withColumn("_t", ntz_as_utc("log_date")))
    user = F.when(F.col("log_text").rlike("'[^']*'"), F.regexp_extract("log_text", "'([^']*)'", 1))
    g = (lines.withColumn("_user", user)
         .groupBy("server_id", F.window("_t", "1 hour").alias("w"))
         .agg(F.count(F.lit(1)).alias("failed_logins"), F.count_distinct("_user").alias("distinct_users")))
    return g.select("server_id", utc_as_ntz("w.start").alias("hour_start"), "failed_logins", "distinct_users")


DAY = T.StructField("log_day", T.DateType())
HOURS = T.StructType([T.StructField("server_id", T.LongType()), T.StructField("hour_start", T.TimestampNTZType()),
                      T.StructField("failed_logins", T.LongType()), T.StructField("distinct_users", T.LongType()), DAY])


def _closed(hours: DataFrame | None) -> dt.date | None:
    """The last day whose hours are final."""
    return None if hours is None else hours.agg(F.max(DAY.name)).first()[0]


def failed_login_stream(error_log: DataFrame, output_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Stream the failed logins of the error log into hourly counts under ``output_path``.

    Lines are kept by day in ``lines``; each batch writes its own partitions, which a
    repeated batch replaces.  Once a line comes that is a full day younger, a day's hours are
    final and go to ``hours``, from that day's lines alone.  A line that comes later still has
    its day counted again, so none is lost however late it is."""
    spark, schema = error_log.sparkSession, T.StructType([*error_log.schema.fields, DAY])
    day = F.col(DAY.name)

    def write(rows: DataFrame, name: str, *partitions: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
         .parquet(f"{output_path}/{name}"))

    def add(batch: DataFrame, batch_id: int) -> None:
        failed = (batch.filter(contains_all("log_text", ["login", "failed"]) & F.col("log_date").isNotNull())
                  .withColumn(DAY.name, F.to_date("log_date")).dropDuplicates())
        write(failed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "lines", DAY.name, "batch_id")
        days = [r[0] for r in failed.select(day).distinct().collect()]  # calendar days
        if not days:
            return
        closed = _closed(read_if_written(spark, f"{output_path}/hours", HOURS))
        late = [d for d in days if closed and d <= closed]
        final = day <= max(days) - dt.timedelta(days=2)
        if closed:
            final = (final & (day > closed)) | day.isin(late)
        lines = spark.read.schema(schema).parquet(f"{output_path}/lines").where(final)
        write(failed_login_counts(lines).withColumn(DAY.name, F.to_date("hour_start")), "hours", DAY.name)

    w = error_log.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def failed_login_table(spark: SparkSession, output_path: str, schema: StructType) -> DataFrame:
    """Failed logins by server and hour: the final hours, and those of the last days as far
    as they have come.  ``schema`` is that of the error log."""
    hours = read_if_written(spark, f"{output_path}/hours", HOURS)
    lines = read_if_written(spark, f"{output_path}/lines", T.StructType([*schema.fields, DAY]))
    if lines is None:
        return spark.createDataFrame([], HOURS).drop(DAY.name)
    closed = _closed(hours)
    if closed is None:
        return failed_login_counts(lines)
    return hours.drop(DAY.name).unionByName(failed_login_counts(lines.where(F.col(DAY.name) > closed)))


LOADS = T.StructType([T.StructField("server_id", T.LongType()), T.StructField("captured_at", T.TimestampNTZType()),
                      T.StructField("metric", T.StringType()), T.StructField("load", T.LongType())])


def _loads(spark: SparkSession, path: str) -> Parts:
    return Parts(spark, path, LOADS, lambda rows: rows.dropDuplicates(["server_id", "captured_at", "metric"]))


def collect_loads(captures: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream the scheduler loads of captures into a store under ``path``.

    Captures may come in any order: ``pressure_runs`` forms the alerts from the stored
    loads, which are a few numbers per capture."""
    store = _loads(captures.sparkSession, path)
    w = scheduler_loads(captures).writeStream.foreachBatch(store.add).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def collected_loads(spark: SparkSession, path: str) -> DataFrame:
    """The loads that the stream has stored so far."""
    loads = _loads(spark, path).read()
    return spark.createDataFrame([], LOADS) if loads is None else loads
