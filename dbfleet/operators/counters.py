"""Performance counters: log space, cache hit ratio, memory pressure.

``perf_counters`` holds one row per (K, object, counter, instance) with the names
right-padded with blanks.  Names are compared after trimming.  Object names
carry an instance prefix (``SQLServer:`` or ``MSSQL$<name>:``), so objects are
matched on the part after it.  Operators that need two counters of one object
pivot them with a single grouped ``max(when(...))`` pass, so each capture is
read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbfleet.functions.exprs import K, half_up, idiv, micros_between


def _object(name: str):
    return F.trim(F.col("object_name")).endswith(f":{name}")


def _counter(name: str):
    return F.trim(F.col("counter_name")) == name


def log_space(perf_counters: DataFrame) -> DataFrame:
    """Log size, used MB and used percent per database from the two log counters.

    Databases missing either counter, or with a zero log size, are left out.
    """
    size_c, used_c = "Log File(s) Size (KB)", "Log File(s) Used Size (KB)"
    df = (perf_counters
          .filter(_object("Databases") & F.trim("counter_name").isin(size_c, used_c))
          .withColumn("database_name", F.trim("instance_name"))
          .filter(F.col("database_name") != "_Total"))
    p = df.groupBy(*K, "database_name").agg(
        F.max(F.when(_counter(size_c), F.col("cntr_value"))).alias("size_kb"),
        F.max(F.when(_counter(used_c), F.col("cntr_value"))).alias("used_kb"))
    p = p.filter(F.col("size_kb").isNotNull() & F.col("used_kb").isNotNull() & (F.col("size_kb") > 0))
    return p.select(
        *K, "database_name",
        half_up("size_kb", 1024, 2, 18).alias("log_size_mb"),
        half_up("used_kb", 1024, 2, 18).alias("log_used_mb"),
        half_up(F.col("used_kb").cast("decimal(38,0)") * 100, "size_kb", 2, 9).alias("log_used_pct"),
    )


def cache_hit_ratio(perf_counters: DataFrame) -> DataFrame:
    """Buffer cache hit ratio per capture: the ratio counter over its base."""
    hit_c, base_c = "Buffer cache hit ratio", "Buffer cache hit ratio base"
    df = perf_counters.filter(_object("Buffer Manager") & F.trim("counter_name").isin(hit_c, base_c))
    p = df.groupBy(*K).agg(
        F.max(F.when(_counter(hit_c), F.col("cntr_value"))).alias("hit"),
        F.max(F.when(_counter(base_c), F.col("cntr_value"))).alias("base"))
    return p.select(*K, half_up(F.col("hit").cast("decimal(38,0)") * 100, "base", 2, 5).alias("hit_ratio_pct"))


def page_life_by_node(perf_counters: DataFrame) -> DataFrame:
    """Page life expectancy (seconds) per memory node."""
    df = perf_counters.filter(_object("Buffer Node") & _counter("Page life expectancy"))
    return df.select(*K, F.trim("instance_name").alias("node"), F.col("cntr_value").alias("page_life_s"))


def memory_grants_pending(perf_counters: DataFrame) -> DataFrame:
    """Queries waiting for a workspace memory grant at each capture."""
    df = perf_counters.filter(_object("Memory Manager") & _counter("Memory Grants Pending"))
    return df.select(*K, F.col("cntr_value").alias("grants_pending"))


# Counter type of the cumulative "per second" counters (batch requests, lazy
# writes, checkpoint pages...): the server's PERF_COUNTER_BULK_COUNT.
PER_SECOND_COUNTER_TYPE = 272696576


def counter_rates(perf_counters: DataFrame) -> DataFrame:
    """Per-second counters as true rates between consecutive captures.

    A "/sec" counter holds a running total since the server started, so one
    reading is not a rate.  Per (server, object, counter, instance) the rise
    since the server's previous capture of it is divided by the time between
    the two captures.  A fall means the server restarted in between: the rise
    since the restart is the new value (``delta``), but the restart time is not
    known, so ``per_second`` is NULL and ``reset`` is true.  A counter's first
    capture has no interval and is left out.

    One shuffle on the series key; the lag runs inside that partitioning, and a
    partition holds one series' captures, however many servers there are.
    """
    df = (perf_counters.filter(F.col("cntr_type") == PER_SECOND_COUNTER_TYPE)
          .select(*K, F.trim("object_name").alias("object_name"), F.trim("counter_name").alias("counter_name"),
                  F.trim("instance_name").alias("instance_name"), "cntr_value")
          .dropDuplicates())
    series = ["server_id", "object_name", "counter_name", "instance_name"]
    w = Window.partitionBy(*series).orderBy("captured_at")
    d = (df.withColumn("prev_captured_at", F.lag("captured_at").over(w))
         .withColumn("_prev", F.lag("cntr_value").over(w))
         .filter(F.col("prev_captured_at").isNotNull()))
    v, pv = F.col("cntr_value"), F.col("_prev")
    reset = v < pv
    micros = micros_between("prev_captured_at", "captured_at")
    delta = F.when(reset, v).otherwise(v - pv)
    return d.select(
        *K, "prev_captured_at", "object_name", "counter_name", "instance_name", "cntr_value",
        delta.alias("delta"),
        idiv(micros, 1_000_000).alias("interval_s"),
        F.when(~reset, half_up((v - pv).cast("decimal(38,0)") * 1_000_000, micros, 2, 20)).alias("per_second"),
        reset.alias("reset"),
    )


# How each reported counter is picked and rescaled: (object, counter, instance or
# None for any, unit of the reported value, divisor, multiplier by page size).
# Memory counters in KB become GB or MB, page counts become MB, the rest stay raw.
COUNTER_RULES = (
    ("Memory Manager", "Total Server Memory (KB)", None, "GB", 1048576, False),
    ("Memory Manager", "Target Server Memory (KB)", None, "GB", 1048576, False),
    ("Memory Manager", "Connection Memory (KB)", None, "MB", 1024, False),
    ("Memory Manager", "Lock Memory (KB)", None, "MB", 1024, False),
    ("Memory Manager", "SQL Cache Memory (KB)", None, "MB", 1024, False),
    ("Memory Manager", "Optimizer Memory (KB)", None, "MB", 1024, False),
    ("Memory Manager", "Granted Workspace Memory (KB)", None, "MB", 1024, False),
    ("Cursor Manager by Type", "Cursor memory usage", "_Total", "MB", 1024, False),
    ("Buffer Manager", "Total pages", None, "MB", 1048576, True),
    ("Buffer Manager", "Database pages", None, "MB", 1048576, True),
    ("Buffer Manager", "Free pages", None, "MB", 1048576, True),
    ("Buffer Manager", "Reserved pages", None, "MB", 1048576, True),
    ("Buffer Manager", "Stolen pages", None, "MB", 1048576, True),
    ("Plan Cache", "Cache Pages", "_Total", "MB", 1048576, True),
    ("Buffer Manager", "Page life expectancy", None, "count", 1, False),
    ("Buffer Manager", "Free list stalls/sec", None, "count", 1, False),
    ("Buffer Manager", "Checkpoint pages/sec", None, "count", 1, False),
    ("Buffer Manager", "Lazy writes/sec", None, "count", 1, False),
    ("Memory Manager", "Memory Grants Pending", None, "count", 1, False),
    ("Memory Manager", "Memory Grants Outstanding", None, "count", 1, False),
)

_RULE_SCHEMA = T.StructType([
    T.StructField("object", T.StringType()), T.StructField("counter", T.StringType()),
    T.StructField("instance", T.StringType()), T.StructField("unit", T.StringType()),
    T.StructField("divisor", T.LongType()), T.StructField("per_page", T.BooleanType()),
])


def counter_metrics(perf_counters: DataFrame, page_size: int = 8192, rules=COUNTER_RULES) -> DataFrame:
    """Twenty picked memory and buffer counters per capture, rescaled to GB, MB
    or left raw, as (K, metric, unit, value) rows.

    One scan joined to the rule table.  The rule table has a fixed, small number
    of rows, so it is broadcast; the counter table is never shuffled for it.
    """
    spark = perf_counters.sparkSession
    r = spark.createDataFrame(list(rules), _RULE_SCHEMA).withColumnRenamed("instance", "rule_instance")
    pc = perf_counters.select(
        *K,
        F.regexp_replace(F.trim("object_name"), r"^[^:]*:", "").alias("object"),
        F.trim("counter_name").alias("counter"),
        F.trim("instance_name").alias("instance"),
        "cntr_value")
    j = pc.join(F.broadcast(r), ["object", "counter"], "inner").filter(
        F.col("rule_instance").isNull() | (F.col("instance") == F.col("rule_instance")))
    value = F.when(F.col("per_page"), F.col("cntr_value").cast("decimal(38,0)") * page_size) \
        .otherwise(F.col("cntr_value").cast("decimal(38,0)"))
    return j.select(
        *K, "object", F.col("counter").alias("metric"), "instance", "unit",
        half_up(value, F.col("divisor"), 2, 20).alias("value"))


#: Server settings reported beside the memory counters, with their names there.
MEMORY_SETTINGS = {"max server memory (MB)": "Max_Server_Memory (MB)", "min server memory (MB)": "Min_Server_Memory (MB)"}
#: Address space that must stay available, as a percent of what can be committed.
LOW_COMMIT_PERCENT = 10


def memory_state(memory: DataFrame, configurations: DataFrame) -> DataFrame:
    """Low-memory flags (1 or 0) and memory settings of each capture, in the columns of
    :func:`counter_metrics`.

    Physical memory is low when the system says so; virtual memory when less than a tenth of
    the committed and available address space is available."""
    commit = F.col("available_commit_limit_kb") * 100
    limit = (F.col("available_commit_limit_kb") + F.col("virtual_address_space_committed_kb")) * LOW_COMMIT_PERCENT
    flags = {"process_physical_memory_low": F.contains(F.lower("system_memory_state_desc"), F.lit("memory is low")),
             "process_virtual_memory_low": commit < limit}
    columns = lambda metric, unit, value: [metric.alias("metric"), F.lit(None).cast("string").alias("instance"),
                                           F.lit(unit).alias("unit"), value.cast("decimal(20,2)").alias("value")]
    low = memory.select(*K, F.inline(F.array(*[F.struct(F.lit(n).alias("flag"), c.cast("int").alias("low"))
                                               for n, c in flags.items()])))
    name = F.create_map(*[F.lit(x) for pair in MEMORY_SETTINGS.items() for x in pair])[F.col("name")]
    settings = configurations.where(F.col("name").isin(*MEMORY_SETTINGS))
    return low.select(*K, F.lit("Memory").alias("object"), *columns(F.col("flag"), "flag", F.col("low"))).unionByName(
        settings.select(*K, F.lit("Configuration").alias("object"), *columns(name, "MB", F.col("value_in_use"))))
