"""Health-check jobs: findings table, scorecard, configuration audit and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dbfleet.functions.exprs import K
from dbfleet.functions.sqltext import sql_half_up
from dbfleet.operators import capacity, counters, health, history, sessions, waits
from dbfleet.plans import capacity as capacity_plans
from dbfleet.plans import waits as waits_plans
from dbfleet.session import new_work_dir
from dbfleet.sources.catalog import read_records, read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def _optional(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        df = _t(spark, root, name)
        df.schema
        return df
    except AnalysisException:
        return None


def health_findings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Daily health findings per capture, written as a table partitioned by
    capture date and returned as read back from it.  The write is rebalanced
    on the date, so adaptive execution splits a large day over several tasks
    and files instead of one task per day."""
    f = health.health_findings(_t(spark, root, "wait_stats"), _t(spark, root, "files"),
                               _t(spark, root, "file_io"), _t(spark, root, "perf_counters"))
    target = target or new_work_dir(spark, "health_findings")
    (f.withColumn("capture_date", F.to_date("captured_at"))
     .hint("rebalance", "capture_date")
     .write.mode("overwrite").partitionBy("capture_date").parquet(target))
    return spark.read.parquet(target).select(*health.FINDING_COLUMNS)


def server_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per server capture with wait, I/O, log, login and job health."""
    return health.server_scorecard(
        _t(spark, root, "wait_stats"), _t(spark, root, "file_io"), _t(spark, root, "files"),
        _t(spark, root, "perf_counters"), _t(spark, root, "error_log"), _t(spark, root, "job_history"))


def config_audit(spark: SparkSession, root: str) -> DataFrame:
    """Configuration checklist violations; settings and database options are
    checked when their tables are present."""
    return health.config_audit(_t(spark, root, "files"), _optional(spark, root, "configurations"),
                               _optional(spark, root, "databases"))


def health_report(spark: SparkSession, root: str) -> DataFrame:
    """One HTML health report per server capture, in sixteen sections: the
    findings, failed logins, restart since the previous capture, volumes,
    drive latency, tempdb files, signal waits, top waits, counters, failed
    jobs, backups, connections, log space, running jobs, blocking and open
    transactions.  Every capture has all sections, some of them without rows."""
    ws, fl, io = _t(spark, root, "wait_stats"), _t(spark, root, "files"), _t(spark, root, "file_io")
    pc, el = _t(spark, root, "perf_counters"), _t(spark, root, "error_log")
    ss, st = _t(spark, root, "sessions"), _t(spark, root, "sql_texts")
    jh, bk = _t(spark, root, "job_history"), _t(spark, root, "backups")
    captures = ws.select(*K).distinct()
    # failed logins are summarised per day and failed job steps per job step, so
    # no section grows with the names that clients try or with their retries
    per_moment = (el.filter(history.contains_all("log_text", ["login", "failed"])).distinct()
                  .groupBy("server_id", "log_date").agg(F.count(F.lit(1)).alias("_n")))
    login_summary = (health.lines_before_capture(per_moment, captures, 4)
                     .groupBy(*K, F.to_date("log_date").alias("log_day")).agg(
        F.sum("_n").alias("attempts"), F.min("log_date").alias("first_at"), F.max("log_date").alias("last_at")))
    jobs_failed = (jh.filter(~F.col("run_status").isin(1, 4) & (F.col("step_id") != 0))
                   .select("server_id", F.substring("job_name", 1, 40).alias("job_name"), "step_name",
                           history.run_timestamp().alias("log_date"),
                           F.substring("message", 1, 500).alias("message")))
    job_summary = (health.lines_before_capture(jobs_failed, captures, 1)
                   .groupBy(*K, "job_name", "step_name")
                   .agg(F.count(F.lit(1)).alias("failures"), F.max("log_date").alias("run_at"),
                        F.max_by("message", "log_date").alias("message")))
    sections = {
        "findings": health.health_findings(ws, fl, io, pc),
        "failed_logins": login_summary,
        "restarts": waits.server_restarts(ws),
        "volumes": capacity.volume_space(fl),
        "disks": capacity.drive_latency(io, fl),
        "temp_files": capacity.file_space_temp(fl),
        "cpu_pressure": waits.signal_wait_ratio(ws, ignore=None),
        "top_waits": waits.wait_pareto(ws),
        "counters": counters.counter_metrics(pc),
        "failed_jobs": job_summary,
        "backups": health.backups_before_capture(bk, captures),
        "connections": sessions.connection_counts_host(ss),
        "log_space": counters.log_space(pc),
        "running_jobs": sessions.running_jobs(ss, read_records(spark, root, "jobs"),
                                              read_records(spark, root, "job_activity")),
        "blocking": sessions.blocked_sessions(ss, st),
        "open_transactions": sessions.open_transactions(ss, st),
    }
    return health.health_report(sections, captures)


HEALTH_FINDINGS_SQL = f"""
WITH ws AS (SELECT DISTINCT * FROM wait_stats),
fl AS (SELECT DISTINCT * FROM files),
io AS (SELECT DISTINCT * FROM file_io),
pc AS (SELECT DISTINCT * FROM perf_counters),
sig AS (SELECT server_id, captured_at, sum(signal_wait_time_ms) AS s, sum(wait_time_ms) AS w
        FROM ws GROUP BY ALL HAVING sum(wait_time_ms) <> 0),
lg AS (
  SELECT server_id, captured_at, trim(instance_name) AS db,
         max(CASE WHEN trim(counter_name) = 'Log File(s) Size (KB)' THEN cntr_value END) AS size_kb,
         max(CASE WHEN trim(counter_name) = 'Log File(s) Used Size (KB)' THEN cntr_value END) AS used_kb
  FROM pc WHERE trim(object_name) LIKE '%:Databases' AND trim(instance_name) <> '_Total'
  GROUP BY ALL),
dr AS (
  SELECT f.server_id, f.captured_at, upper(substr(f.physical_name, 1, 2)) AS drive,
         sum(io.io_stall) AS s, sum(io.num_of_reads + io.num_of_writes) AS ops
  FROM io JOIN fl f USING (server_id, captured_at, database_id, file_id) GROUP BY ALL),
v AS (
  SELECT server_id, captured_at, 'signal_wait_pct' AS "check", '' AS subject,
         {sql_half_up('100 * s', 'w', 2, 18)} AS value, 25 AS thr FROM sig
  UNION ALL
  SELECT server_id, captured_at, 'temp_file_pct_full', trim(name),
         {sql_half_up('100 * used_pages', 'size', 2, 18)}, 80
  FROM fl WHERE database_id = 2 AND type_desc = 'ROWS' AND used_pages IS NOT NULL AND size > 0
  UNION ALL
  SELECT server_id, captured_at, 'log_used_pct', db, {sql_half_up('100 * used_kb', 'size_kb', 2, 18)}, 80
  FROM lg WHERE size_kb IS NOT NULL AND used_kb IS NOT NULL AND size_kb > 0
  UNION ALL
  SELECT server_id, captured_at, 'drive_latency_ms', drive, CAST(s // ops AS DECIMAL(18,2)), 25
  FROM dr WHERE ops <> 0)
SELECT server_id, captured_at, "check", subject, value, CAST(thr AS DECIMAL(18,2)) AS threshold,
       value > thr AS breached
FROM v
"""

CONFIG_AUDIT_SQL = """
SELECT server_id, captured_at, database_id, 'percent_growth' AS rule, name AS subject,
       CAST(growth AS VARCHAR) AS value, 'fixed growth' AS expected
FROM files WHERE database_id > 4 AND database_id <> 32767 AND is_percent_growth
"""

SERVER_SCORECARD_SQL = f"""
WITH caps AS (SELECT DISTINCT server_id, captured_at FROM wait_stats),
sig AS ({waits_plans.SIGNAL_WAIT_RATIO_SQL}),
top AS (SELECT * FROM ({waits_plans.WAIT_PARETO_SQL}) WHERE rank = 1),
lat AS (SELECT server_id, captured_at, max(latency_ms) AS m FROM ({capacity_plans.DRIVE_LATENCY_SQL}) GROUP BY ALL),
lg AS (SELECT server_id, captured_at, max(log_used_pct) AS m FROM ({capacity_plans.LOG_SPACE_SQL}) GROUP BY ALL),
lines AS (SELECT DISTINCT * FROM error_log
          WHERE contains(lower(log_text), 'login') AND contains(lower(log_text), 'failed')),
fl AS (SELECT c.server_id, c.captured_at, count(*) AS n FROM caps c JOIN lines l
         ON l.server_id = c.server_id AND l.log_date > c.captured_at - INTERVAL 24 HOUR
        AND l.log_date <= c.captured_at GROUP BY ALL),
js AS (SELECT c.server_id, c.captured_at, count(*) AS n FROM caps c JOIN job_history j
         ON j.server_id = c.server_id
        AND j.run_date = year(c.captured_at) * 10000 + month(c.captured_at) * 100 + day(c.captured_at)
       WHERE j.step_id <> 0 AND j.run_status = 0 GROUP BY ALL)
SELECT c.server_id, c.captured_at, sig.signal_pct, top.wait_type AS top_wait,
       lat.m AS worst_drive_latency_ms, lg.m AS max_log_used_pct,
       CAST(coalesce(fl.n, 0) AS BIGINT) AS failed_logins, CAST(coalesce(js.n, 0) AS BIGINT) AS failed_steps
FROM caps c
LEFT JOIN sig USING (server_id, captured_at) LEFT JOIN top USING (server_id, captured_at)
LEFT JOIN lat USING (server_id, captured_at) LEFT JOIN lg USING (server_id, captured_at)
LEFT JOIN fl USING (server_id, captured_at) LEFT JOIN js USING (server_id, captured_at)
"""
