"""Nightly jobs over the whole fleet: loading telemetry, planning restores and
capacity, and watching locks and pressure; with SQL stating each result.

Jobs that write keep their stores under the session's shared folder
(``spark.checkpoint.dir``), a fresh subfolder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbfleet.operators import anomalies, capacity, locks, patterns, pressure, recovery, retention, summaries
from dbfleet.plans.waits import WAIT_DELTAS_SQL
from dbfleet.session import new_work_dir
from dbfleet.sources import history
from dbfleet.sources.catalog import SCHEMAS, read_table, stream_table
from dbfleet.streaming import alerts

REPORT_TIME = dt.datetime(2026, 3, 16)
RESTORE_TIME = dt.datetime(2026, 3, 12, 12, 0, 0)
RETIRE_TIME = dt.datetime(2026, 3, 9)
COLLECTED = ("wait_stats", "file_io", "perf_counters")


def load_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Collected waits, file I/O and counters loaded into a new history store by day."""
    work = new_work_dir(spark, "history")
    return history.load_history(spark, {t: read_table(spark, root, t) for t in COLLECTED}, f"{work}/store",
                                f"{work}/quarantine")


def retire_history(spark: SparkSession, root: str, cut_off: dt.datetime = RETIRE_TIME) -> DataFrame:
    """Weekly totals of the wait statistics before ``cut_off``, whose detail leaves the history."""
    work, waits = new_work_dir(spark, "retired"), read_table(spark, root, "wait_stats")
    history.load_history(spark, {"wait_stats": waits}, f"{work}/store", f"{work}/quarantine")
    return retention.retire_waits(spark, f"{work}/store/wait_stats", f"{work}/weekly", waits.schema, cut_off)


def restore_plan(spark: SparkSession, root: str, as_of: dt.datetime = RESTORE_TIME) -> DataFrame:
    """The backups that bring every database back to ``as_of``, in order."""
    return recovery.restore_plan(read_table(spark, root, "backups"), as_of)


def storage_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every database's daily growth and its expected size in 90 days."""
    return capacity.storage_forecast(read_table(spark, root, "files"))


def lock_wait_graph(spark: SparkSession, root: str) -> DataFrame:
    """Deadlocks and head blockers of every capture, followed through lock waits."""
    return locks.lock_wait_graph(read_table(spark, root, "captures"))


def pressure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Runs of captures under pressure, from the captures read as a stream."""
    work = new_work_dir(spark, "pressure")
    schema = read_table(spark, root, "captures").schema
    alerts.collect_loads(stream_table(spark, root, "captures", schema=schema), f"{work}/loads",
                         f"{work}/checkpoint").awaitTermination()
    return pressure.pressure_runs(alerts.collected_loads(spark, f"{work}/loads"))


def kept_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of all statement figures: all days but the last are summarised first,
    then the last one is added to them."""
    stats, path = read_table(spark, root, "query_stats"), f"{new_work_dir(spark, 'statistics')}/days"
    newest = stats.agg(F.max("captured_at")).first()[0]
    if newest is not None:
        day = F.lit(newest.date()).cast("timestamp_ntz")
        for part in (stats.where(F.col("captured_at") < day), stats.where(F.col("captured_at") >= day)):
            summaries.keep_statistics(part, path, F.to_date("captured_at"))
    return summaries.kept_statistics(spark, path)


def workload_patterns(spark: SparkSession, root: str) -> DataFrame:
    """The fleet's workload by statement pattern."""
    return patterns.workload_patterns(read_table(spark, root, "query_stats"), read_table(spark, root, "sql_texts"))


def log_patterns(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_TIME) -> DataFrame:
    """The fleet's log lines by message pattern, with the last day against the usual one."""
    return patterns.log_patterns(read_table(spark, root, "error_log"), as_of)


def server_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Captures in which a server left its own and the fleet's range."""
    return anomalies.server_anomalies(anomalies.server_metrics(*[read_table(spark, root, t) for t in (
        "wait_stats", "file_io", "perf_counters")]))


def _load_sql(table: str) -> str:
    measures = [f.name for f in SCHEMAS[table].fields if f.dataType.simpleString() == "bigint" and f.name != "server_id"]
    broken = " OR ".join(f"coalesce({m} < 0, false)" for m in measures)
    return f"""
SELECT '{table}' AS table_name, capture_day, CAST(sum(n) AS BIGINT) AS rows_read,
       CAST(coalesce(sum(n) FILTER (WHERE broken), 0) AS BIGINT) AS rows_quarantined,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT broken), 0) AS BIGINT) AS rows_repeated,
       count(*) FILTER (WHERE NOT broken) AS rows_stored
FROM (SELECT *, CAST(captured_at AS DATE) AS capture_day, {broken} AS broken, count(*) AS n FROM {table} GROUP BY ALL)
GROUP BY capture_day"""


LOAD_TELEMETRY_SQL = "\nUNION ALL\n".join(_load_sql(t) for t in COLLECTED)

RETIRE_HISTORY_SQL = f"""
WITH d AS ({WAIT_DELTAS_SQL})
SELECT server_id, wait_type, CAST(date_trunc('week', captured_at) AS DATE) AS week_start, count(*) AS captures,
       CAST(sum(coalesce(tasks_delta, 0)) AS BIGINT) AS tasks, CAST(sum(coalesce(wait_ms_delta, 0)) AS BIGINT) AS wait_ms,
       CAST(sum(coalesce(signal_ms_delta, 0)) AS BIGINT) AS signal_ms
FROM d WHERE captured_at < TIMESTAMP '{RETIRE_TIME}'
GROUP BY ALL
"""

RESTORE_PLAN_SQL = f"""
WITH p AS (SELECT TIMESTAMP '{RESTORE_TIME:%Y-%m-%d %H:%M:%S}' AS as_of),
db AS (SELECT DISTINCT server_id, database_name FROM backups),
b AS (SELECT DISTINCT b.*, row(backup_finish_date, backup_set_id) AS moment
      FROM backups b WHERE is_copy_only IS NOT TRUE AND backup_finish_date IS NOT NULL),
base AS (SELECT b.* FROM b, p WHERE type = 'D' AND backup_finish_date < as_of
         QUALIFY row_number() OVER (PARTITION BY server_id, database_name ORDER BY moment DESC) = 1),
diff AS (SELECT b.* FROM b, p, base WHERE b.type = 'I' AND b.backup_finish_date < as_of AND b.moment > base.moment
           AND b.server_id = base.server_id AND b.database_name IS NOT DISTINCT FROM base.database_name
         QUALIFY row_number() OVER (PARTITION BY b.server_id, b.database_name ORDER BY b.moment DESC) = 1),
start AS (SELECT * FROM diff UNION ALL SELECT * FROM base),
logs AS (SELECT b.*, count(*) FILTER (WHERE b.backup_finish_date >= as_of) OVER (
             PARTITION BY b.server_id, b.database_name ORDER BY b.moment ROWS UNBOUNDED PRECEDING) AS past
         FROM b, p WHERE b.type = 'L' AND b.moment > (
             SELECT max(s.moment) FROM start s
             WHERE s.server_id = b.server_id AND s.database_name IS NOT DISTINCT FROM b.database_name)),
plan AS (SELECT * FROM start UNION ALL
         SELECT logs.* EXCLUDE (past) FROM logs, p WHERE past = 0 OR (past = 1 AND backup_finish_date >= as_of))
SELECT server_id, database_name,
       CAST(row_number() OVER (PARTITION BY server_id, database_name ORDER BY moment) AS INTEGER) AS step,
       backup_set_id, type, backup_finish_date, physical_device_name,
       max(backup_finish_date) OVER (PARTITION BY server_id, database_name) >= as_of AS reaches_as_of
FROM plan, p
UNION ALL
SELECT server_id, database_name, 0, NULL, NULL, NULL, NULL, false FROM db
WHERE NOT EXISTS (SELECT 1 FROM base WHERE base.server_id = db.server_id
                    AND base.database_name IS NOT DISTINCT FROM db.database_name)
"""

STORAGE_FORECAST_SQL = """
WITH s AS (SELECT server_id, database_id, captured_at, CAST(sum(size) AS HUGEINT) AS y,
                  CAST(epoch_us(captured_at) - 1577836800000000 AS HUGEINT) AS t
           FROM (SELECT DISTINCT server_id, database_id, file_id, captured_at, size FROM files) GROUP BY ALL),
g AS (SELECT server_id, database_id, max(captured_at) AS last_captured_at, count(*) AS captures,
             CAST(max_by(y, captured_at) AS DOUBLE) / 128 AS last_size_mb,
             CASE WHEN count(*) > 1 THEN CAST(count(*) * sum(t * y) - sum(t) * sum(y) AS DOUBLE)
                                         / CAST(count(*) * sum(t * t) - sum(t) * sum(t) AS DOUBLE) * 675000000.0 END AS growth
      FROM s GROUP BY ALL)
SELECT server_id, database_id, last_captured_at, captures, last_size_mb,
       CAST(round(growth, 3) AS DECIMAL(18,3)) AS growth_mb_per_day,
       CASE WHEN growth IS NOT NULL THEN greatest(last_size_mb + 90 * growth, 0) END AS forecast_mb
FROM g
"""

LOCK_WAIT_GRAPH_SQL = """
WITH RECURSIVE l AS (SELECT server_id, captured_at, unnest(locks) AS l FROM captures),
w AS (SELECT server_id, captured_at, unnest(waiting_tasks) AS w FROM captures),
e AS (SELECT server_id, captured_at, l.request_session_id AS s, w.blocking_session_id AS b, max(w.wait_duration_ms) AS ms
      FROM l JOIN w USING (server_id, captured_at)
      WHERE l.lock_owner_address = w.resource_address AND l.request_session_id <> w.blocking_session_id GROUP BY ALL),
r AS (SELECT server_id, captured_at, s, b FROM e
      UNION SELECT r.server_id, r.captured_at, r.s, e.b FROM r JOIN e
            ON r.server_id = e.server_id AND r.captured_at = e.captured_at AND r.b = e.s),
d AS (SELECT x.server_id, x.captured_at, x.s, min(x.b) AS deadlock_id FROM r x JOIN r y
      ON x.server_id = y.server_id AND x.captured_at = y.captured_at AND x.s = y.b AND x.b = y.s GROUP BY ALL),
h AS (SELECT server_id, captured_at, s, min(b) AS head_session_id FROM r
      WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.server_id = r.server_id AND e.captured_at = r.captured_at AND e.s = r.b)
      GROUP BY ALL)
SELECT server_id, captured_at, s AS session_id, count(*) AS waits_for, max(ms) AS longest_wait_ms,
       any_value(deadlock_id) AS deadlock_id, any_value(head_session_id) AS head_session_id
FROM e LEFT JOIN d USING (server_id, captured_at, s) LEFT JOIN h USING (server_id, captured_at, s)
GROUP BY server_id, captured_at, s
"""

PRESSURE_ALERTS_SQL = """
WITH q AS (SELECT server_id, captured_at, unnest(task_queues) AS q FROM (SELECT DISTINCT * FROM captures)),
a AS (SELECT server_id, captured_at, sum(q.current_tasks_count) // count(q.current_tasks_count) AS tasks,
             sum(q.runnable_tasks_count) // count(q.runnable_tasks_count) AS runnable,
             sum(q.pending_disk_io_count) // count(q.pending_disk_io_count) AS pending_io
      FROM q WHERE q.scheduler_id < 255 GROUP BY ALL),
m AS (SELECT server_id, captured_at, 'tasks' AS metric, tasks AS load, tasks > 10 AS breach FROM a
      UNION ALL SELECT server_id, captured_at, 'runnable', runnable, runnable > 1 FROM a
      UNION ALL SELECT server_id, captured_at, 'pending_io', pending_io, pending_io > 1 FROM a),
n AS (SELECT *, row_number() OVER (PARTITION BY server_id, metric ORDER BY captured_at)
                - row_number() OVER (PARTITION BY server_id, metric, breach ORDER BY captured_at) AS run,
             max(captured_at) OVER (PARTITION BY server_id, metric) AS newest
      FROM m WHERE load IS NOT NULL)
SELECT server_id, metric, min(captured_at) AS started_at, max(captured_at) AS last_at, count(*) AS captures,
       CAST(max(load) AS BIGINT) AS peak_load, max(captured_at) = any_value(newest) AS is_open
FROM n WHERE breach GROUP BY server_id, metric, run HAVING count(*) > 1
"""
