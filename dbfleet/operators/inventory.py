"""Server inventory, CPU history and memory from collected instance views.

``instances`` has one row per capture with version, edition, start time, CPU
and memory figures and the scheduler tick counters; ``ring_buffers`` holds the
scheduler-monitor records as XML text, one per minute; ``memory`` merges the
system and process memory views; ``memory_clerks``, ``task_queues`` and
``log_segments`` are per-capture snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbfleet.functions.exprs import K, half_up, idiv, top_n

KD = (*K, "database_id")

SCHEDULER_MONITOR = "RING_BUFFER_SCHEDULER_MONITOR"

_RECORD = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("SchedulerMonitorEvent", T.StructType([
        T.StructField("SystemHealth", T.StructType([
            T.StructField("SystemIdle", T.LongType()),
            T.StructField("ProcessUtilization", T.LongType()),
        ])),
    ])),
])


def cpu_history(ring_buffers: DataFrame, instances: DataFrame, by: str = "recent") -> DataFrame:
    """Per-minute CPU use of the server process, idle and other processes.

    Records are parsed once with ``from_xml`` (a missing node gives NULL).  The
    event time is the capture time minus the record's age, where the current
    tick is ``cpu_ticks div (cpu_ticks div ms_ticks)``.  ``recent`` keeps the
    256 newest records per capture (those with a SystemHealth node); ``peaks``
    the 20 with the least idle time.
    """
    rb = ring_buffers.filter(F.col("ring_buffer_type") == SCHEDULER_MONITOR)
    if by == "recent":
        rb = rb.filter(F.col("record").contains("<SystemHealth>"))
    parsed = rb.withColumn("r", F.from_xml("record", _RECORD))
    now = instances.select(*K, idiv("cpu_ticks", idiv("cpu_ticks", "ms_ticks")).alias("_now_ms"))
    j = parsed.join(now, list(K), "inner")
    idle = F.col("r.SchedulerMonitorEvent.SystemHealth.SystemIdle")
    sql = F.col("r.SchedulerMonitorEvent.SystemHealth.ProcessUtilization")
    age_ms = (F.col("_now_ms") - F.col("timestamp")).cast("long")
    out = j.select(
        *K, F.col("r._id").alias("record_id"),
        sql.alias("sql_cpu_pct"), idle.alias("idle_pct"), (F.lit(100) - idle - sql).alias("other_cpu_pct"),
        F.timestamp_add("MILLISECOND", -age_ms, F.col("captured_at")).alias("event_time"))
    if by == "recent":
        return top_n(out, K, [F.col("record_id").desc()], 256)
    if by == "peaks":
        return top_n(out, K, [F.col("idle_pct").asc_nulls_last(), F.col("record_id").desc()], 20)
    raise ValueError(f"unknown preset {by!r}")


def task_queue_load(task_queues: DataFrame) -> DataFrame:
    """Integer averages of current, runnable and pending-I/O task counts over
    the visible schedulers (id below 255)."""
    q = task_queues.filter(F.col("scheduler_id") < 255)
    g = q.groupBy(*K).agg(F.sum("current_tasks_count").alias("c"), F.sum("runnable_tasks_count").alias("r"),
                          F.sum("pending_disk_io_count").alias("p"), F.count(F.lit(1)).alias("n"))
    return g.select(*K, idiv("c", "n").alias("avg_current_tasks"), idiv("r", "n").alias("avg_runnable_tasks"),
                    idiv("p", "n").alias("avg_pending_io"))


def log_segment_counts(log_segments: DataFrame) -> DataFrame:
    """Virtual log segments per database, most first."""
    g = log_segments.groupBy(*KD).agg(F.count(F.lit(1)).alias("segments"))
    return top_n(g, K, [F.col("segments").desc(), F.col("database_id").asc()], None)


def top_memory_clerks(memory_clerks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` clerk types holding the most memory per capture, in MB."""
    g = memory_clerks.groupBy(*K, "type").agg(F.sum("pages_kb").alias("_kb"))
    g = g.withColumn("memory_mb", half_up("_kb", 1024, 2, 18))
    r = top_n(g, K, [F.col("_kb").desc(), F.col("type").asc()], n)
    return r.select(*K, "rank", F.col("type").alias("clerk_type"), "memory_mb")


def _gb(c: str):
    return half_up(c, 1048576, 2, 18)


def memory_summary(memory: DataFrame, long: bool = True) -> DataFrame:
    """Eleven memory figures per capture: four system sizes in whole MB, the
    used percent (100 − 100 × available / total), the system memory state, four
    process sizes in GB and the page-fault count.  ``long`` gives
    (K, parameter, value) rows; otherwise one wide row per capture."""
    wide = memory.select(
        *K,
        idiv("total_physical_memory_kb", 1024).alias("physical_memory_mb"),
        idiv("available_physical_memory_kb", 1024).alias("available_memory_mb"),
        idiv("total_page_file_kb", 1024).alias("page_file_mb"),
        idiv("available_page_file_kb", 1024).alias("available_page_file_mb"),
        (F.lit(100).cast("decimal(5,2)")
         - half_up(F.col("available_physical_memory_kb").cast("decimal(38,0)") * 100,
                   "total_physical_memory_kb", 2, 5)).cast("decimal(5,2)").alias("memory_used_pct"),
        F.col("system_memory_state_desc").alias("memory_state"),
        _gb("physical_memory_in_use_kb").alias("process_memory_gb"),
        _gb("locked_page_allocations_kb").alias("locked_pages_gb"),
        _gb("virtual_address_space_committed_kb").alias("committed_gb"),
        _gb("available_commit_limit_kb").alias("commit_limit_gb"),
        F.col("page_fault_count").alias("page_faults"))
    if not long:
        return wide
    names = [c for c in wide.columns if c not in K]
    return wide.select(*K, *[F.col(c).cast("string").alias(c) for c in names]).unpivot(
        list(K), names, "parameter", "value")


def fleet_inventory(instances: DataFrame, services: DataFrame | None = None) -> DataFrame:
    """Per capture: version, edition, uptime in calendar days, sockets (CPUs
    divided by the hyperthread ratio), memory in MB and, with ``services``, one
    row per service with its state."""
    inv = instances.select(
        *K, "server_name", "version", "edition", "start_time",
        F.datediff(F.to_date("captured_at"), F.to_date("start_time")).alias("uptime_days"),
        "cpu_count", idiv("cpu_count", "hyperthread_ratio").alias("sockets"),
        idiv("physical_memory_kb", 1024).alias("memory_mb"))
    if services is None:
        return inv
    s = services.select(*K, "servicename", "startup_type_desc", "status_desc", "last_startup_time",
                        "service_account")
    return inv.join(s, list(K), "left")
