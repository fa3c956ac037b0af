"""Session, blocking and workload jobs over a table root, with SQL stating each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbfleet.functions.sqltext import sql_half_up
from dbfleet.operators import sessions as ses
from dbfleet.operators import workload as wl
from dbfleet.sources.catalog import read_records, read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def blocked_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions blocked at capture time, with their text cut to size."""
    return ses.blocked_sessions(_t(spark, root, "sessions"), _t(spark, root, "sql_texts"))


def head_blockers(spark: SparkSession, root: str) -> DataFrame:
    """The head of every blocking chain, with chain depth and cycles."""
    return ses.head_blockers(_t(spark, root, "sessions"))


def blocking_summary(spark: SparkSession, root: str) -> DataFrame:
    """Blocking per capture: blocked sessions, chain heads, cycles and the worst head."""
    return ses.blocking_summary(_t(spark, root, "sessions"))


def login_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every login seen connected to each server, with when, how often and from where."""
    return ses.login_activity(_t(spark, root, "sessions"))


def connection_counts_host(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per client host."""
    return ses.connection_counts_host(_t(spark, root, "sessions"))


def connection_counts_login(spark: SparkSession, root: str) -> DataFrame:
    """User sessions per login and program, ranked."""
    return ses.connection_counts_login(_t(spark, root, "sessions"))


def connection_counts_address(spark: SparkSession, root: str) -> DataFrame:
    """User sessions per client host, domain, program and login, ranked."""
    return ses.connection_counts_address(_t(spark, root, "sessions"))


def running_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Agent jobs running at capture time."""
    return ses.running_jobs(_t(spark, root, "sessions"), read_records(spark, root, "jobs"),
                            read_records(spark, root, "job_activity"))


def open_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Open transactions in user databases."""
    return ses.open_transactions(_t(spark, root, "sessions"), _t(spark, root, "sql_texts"))


def lock_blocking_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Waiter and blocker pairs with both statements."""
    return ses.lock_blocking_pairs(_t(spark, root, "sessions"), _t(spark, root, "sql_texts"))


def waiting_task_detail(spark: SparkSession, root: str) -> DataFrame:
    """Waiting user requests with blocker, wait and text."""
    return ses.waiting_task_detail(_t(spark, root, "sessions"), _t(spark, root, "sql_texts"))


def task_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """User requests per state at each capture."""
    return ses.task_state_counts(_t(spark, root, "sessions"))


def top_cpu_queries(spark: SparkSession, root: str) -> DataFrame:
    """The 50 statements with the most worker time per capture."""
    return wl.top_cpu_queries(_t(spark, root, "query_stats"), _t(spark, root, "sql_texts"))


def top_statements_executions(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most executed statements per capture."""
    return wl.top_statements(_t(spark, root, "query_stats"), _t(spark, root, "sql_texts"), "executions")


def top_statements_io(spark: SparkSession, root: str) -> DataFrame:
    """The 50 statements with most logical I/O per execution per database."""
    return wl.top_statements(_t(spark, root, "query_stats"), _t(spark, root, "sql_texts"), "io")


def cpu_share_by_database(spark: SparkSession, root: str) -> DataFrame:
    """Worker time per database, ranked with percent."""
    return wl.cpu_share_by_database(_t(spark, root, "query_stats"), _t(spark, root, "sql_texts"))


def single_use_plans(spark: SparkSession, root: str) -> DataFrame:
    """The largest single-use plans per capture."""
    return wl.single_use_plans(_t(spark, root, "query_stats"), _t(spark, root, "sql_texts"))


def top_procedures(spark: SparkSession, root: str) -> DataFrame:
    """Stored procedures ranked by executions per capture and database."""
    return wl.top_procedures(wl.procedure_stats(_t(spark, root, "query_stats"), _t(spark, root, "sql_texts")))


def procedure_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The 25 stored procedures that rank highest by time, variability, CPU, reads or writes."""
    return wl.procedure_rankings(_t(spark, root, "query_stats"), _t(spark, root, "sql_texts"))


def statement_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Cached statements at least twice as slow per execution since the previous capture."""
    return wl.statement_regressions(_t(spark, root, "query_stats"), _t(spark, root, "sql_texts"))


def plan_cache_churn(spark: SparkSession, root: str) -> DataFrame:
    """Cached plans per capture and the share created since the previous capture."""
    return wl.plan_cache_churn(_t(spark, root, "query_stats"))


BLOCKED_SESSIONS_SQL = """
SELECT s.server_id, s.captured_at, s.session_id, s.blocked AS blocked_by,
       substr(s.program_name, 1, 99) AS program_name, substr(s.login_name, 1, 99) AS login_name,
       s.database_id, substr(CAST(t.object_id AS VARCHAR), 1, 99) AS object,
       substr(t.text, 1, 255) AS query_text, s.last_wait_type AS wait_type
FROM sessions s JOIN sql_texts t
  ON t.server_id = s.server_id AND t.captured_at = s.captured_at AND t.handle = s.sql_handle
WHERE s.session_id > 50 AND s.blocked > 0
"""

HEAD_BLOCKERS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT server_id, captured_at, session_id, blocked FROM sessions),
e AS (SELECT * FROM s WHERE blocked > 0),
walk(server_id, captured_at, start, nxt, path) AS (
  SELECT server_id, captured_at, session_id, blocked, [session_id] FROM e
  UNION ALL
  SELECT w.server_id, w.captured_at, w.start, e.blocked, list_append(w.path, e.session_id)
  FROM walk w JOIN e ON e.server_id = w.server_id AND e.captured_at = w.captured_at
                    AND e.session_id = w.nxt
  WHERE NOT list_contains(w.path, e.session_id)),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (
           PARTITION BY server_id, captured_at, start ORDER BY len(path) DESC) = 1)
SELECT l.server_id, l.captured_at, l.start AS session_id,
       CASE WHEN list_contains(l.path, l.nxt) THEN list_min(l.path[list_position(l.path, l.nxt):])
            ELSE l.nxt END AS head_session_id,
       CAST(len(l.path) AS INTEGER) AS depth,
       list_contains(l.path, l.nxt) AS cycle,
       (NOT list_contains(l.path, l.nxt)) AND NOT EXISTS (
         SELECT 1 FROM s WHERE s.server_id = l.server_id AND s.captured_at = l.captured_at
                          AND s.session_id = l.nxt) AS head_absent
FROM last l
"""

CONNECTION_COUNTS_HOST_SQL = """
SELECT server_id, captured_at,
       CASE WHEN length(rtrim(host_name)) = 0 THEN 'Internal Process' ELSE rtrim(host_name) END AS host,
       count(*) AS session_count
FROM sessions GROUP BY ALL
"""

CONNECTION_COUNTS_LOGIN_SQL = """
WITH c AS (SELECT server_id, captured_at, login_name, program_name, count(*) AS session_count
           FROM sessions WHERE is_user_process GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY server_id, captured_at
          ORDER BY session_count DESC, login_name, program_name) AS INTEGER) AS rank
FROM c
"""

RUNNING_JOBS_SQL = """
WITH j AS (SELECT server_id, unnest(jobs, recursive := true) FROM agents),
a AS (SELECT server_id, captured_at, unnest(job_activity, recursive := true) FROM captures)
SELECT DISTINCT s.server_id, s.captured_at, s.session_id, j.job_id, j.name AS job_name
FROM sessions s
JOIN j ON j.server_id = s.server_id
 AND upper(substr(j.job_id, 1, 8)) = upper(substr(s.program_name, 38, 2) || substr(s.program_name, 36, 2)
                                        || substr(s.program_name, 34, 2) || substr(s.program_name, 32, 2))
JOIN a ON a.server_id = s.server_id AND a.captured_at = s.captured_at AND a.job_id = j.job_id
      AND a.stop_execution_date IS NULL
WHERE starts_with(s.program_name, 'SQLAgent - TSQL JobStep (Job 0x')
"""

TOP_CPU_QUERIES_SQL = """
WITH j AS (
  SELECT q.*, t.text,
         row_number() OVER (PARTITION BY q.server_id, q.captured_at
           ORDER BY q.total_worker_time DESC, q.plan_handle, q.statement_start_offset,
                    q.statement_end_offset) AS rn
  FROM query_stats q JOIN sql_texts t
    ON t.server_id = q.server_id AND t.captured_at = q.captured_at AND t.handle = q.plan_handle)
SELECT server_id, captured_at, CAST(rn AS INTEGER) AS rank, plan_handle, statement_start_offset,
       execution_count, total_worker_time,
       CASE WHEN execution_count <> 0 THEN total_worker_time // execution_count END AS avg_worker_time,
       CASE WHEN execution_count <> 0 THEN total_elapsed_time // execution_count END AS avg_elapsed_time,
       CASE WHEN execution_count <> 0 THEN total_logical_reads // execution_count END AS avg_logical_reads,
       CASE WHEN execution_count <> 0 THEN total_physical_reads // execution_count END AS avg_physical_reads,
       creation_time, text AS query_text
FROM j WHERE rn <= 50
"""

# Statements are cut from their batch in UTF-16 code units: each character of
# the text is placed at its code-unit offset (two units outside the basic plane).
_STATEMENTS = """
ch0 AS (
  SELECT server_id, captured_at, handle,
         unnest(string_split(text, '')) AS c, generate_subscripts(string_split(text, ''), 1) AS i
  FROM sql_texts),
ch AS (
  SELECT *, sum(CASE WHEN ord(c) > 65535 THEN 2 ELSE 1 END) OVER (
              PARTITION BY server_id, captured_at, handle ORDER BY i)
            - CASE WHEN ord(c) > 65535 THEN 2 ELSE 1 END AS u0,
         sum(CASE WHEN ord(c) > 65535 THEN 2 ELSE 1 END) OVER (
              PARTITION BY server_id, captured_at, handle) AS units
  FROM ch0),
tl AS (SELECT DISTINCT server_id, captured_at, handle, units FROM ch),
q AS (
  SELECT q.*, t.database_id AS text_database_id,
         q.statement_start_offset // 2 AS su,
         (CASE WHEN q.statement_end_offset = -1 THEN 2 * coalesce(tl.units, 0)
               ELSE q.statement_end_offset END - q.statement_start_offset) // 2 AS lu
  FROM query_stats q
  JOIN sql_texts t ON t.server_id = q.server_id AND t.captured_at = q.captured_at AND t.handle = q.sql_handle
  LEFT JOIN tl ON tl.server_id = q.server_id AND tl.captured_at = q.captured_at AND tl.handle = q.sql_handle),
st AS (
  SELECT q.server_id, q.captured_at, q.sql_handle, q.plan_handle, q.statement_start_offset,
         q.statement_end_offset, any_value(q.execution_count) AS execution_count,
         any_value(q.total_worker_time) AS total_worker_time,
         any_value(q.total_logical_reads) AS total_logical_reads,
         any_value(q.total_logical_writes) AS total_logical_writes,
         any_value(q.text_database_id) AS text_database_id,
         coalesce(string_agg(ch.c, '' ORDER BY ch.i), '') AS statement
  FROM q LEFT JOIN ch
    ON ch.server_id = q.server_id AND ch.captured_at = q.captured_at AND ch.handle = q.sql_handle
   AND ch.u0 >= q.su AND ch.u0 < q.su + q.lu
  GROUP BY q.server_id, q.captured_at, q.sql_handle, q.plan_handle, q.statement_start_offset,
           q.statement_end_offset)
"""

TOP_STATEMENTS_EXECUTIONS_SQL = f"""
WITH {_STATEMENTS},
r AS (SELECT *, row_number() OVER (PARTITION BY server_id, captured_at
        ORDER BY execution_count DESC, sql_handle, statement_start_offset, statement_end_offset,
                 plan_handle) AS rn FROM st)
SELECT server_id, captured_at, CAST(rn AS INTEGER) AS rank, sql_handle, statement_start_offset, statement,
       execution_count,
       CASE WHEN execution_count <> 0 THEN total_worker_time // execution_count END AS avg_worker_time,
       total_logical_reads
FROM r WHERE rn <= 100
"""

TOP_STATEMENTS_IO_SQL = f"""
WITH {_STATEMENTS},
a AS (SELECT *, text_database_id AS database_id,
             CASE WHEN execution_count <> 0
                  THEN (total_logical_reads + total_logical_writes) // execution_count END AS avg_io
      FROM st WHERE text_database_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY server_id, captured_at, database_id
        ORDER BY avg_io DESC NULLS LAST, sql_handle, statement_start_offset, statement_end_offset,
                 plan_handle) AS rn FROM a)
SELECT server_id, captured_at, database_id, CAST(rn AS INTEGER) AS rank, sql_handle, statement_start_offset,
       statement, avg_io, execution_count
FROM r WHERE rn <= 50
"""

CONNECTION_COUNTS_ADDRESS_SQL = """
WITH c AS (SELECT server_id, captured_at, trim(host_name) AS client_host, nt_domain, program_name, login_name,
                  count(*) AS session_count
           FROM sessions WHERE is_user_process GROUP BY ALL)
SELECT server_id, captured_at, client_host, nt_domain, program_name, login_name, session_count,
       CAST(row_number() OVER (PARTITION BY server_id, captured_at
            ORDER BY session_count DESC, client_host, nt_domain, program_name, login_name) AS INTEGER) AS rank
FROM c
"""

TASK_STATE_COUNTS_SQL = """
SELECT server_id, captured_at, status AS task_state, count(*) AS task_count
FROM sessions WHERE is_user_process GROUP BY ALL
"""

OPEN_TRANSACTIONS_SQL = """
SELECT s.server_id, s.captured_at, s.session_id, s.database_id, s.login_name, s.host_name, s.program_name,
       s.open_tran, CASE WHEN s.is_user_process THEN 'Yes' ELSE 'No' END AS is_user, s.login_time,
       date_diff('minute', s.login_time, s.captured_at) AS minutes_since_login,
       trim(t.text) AS query_text
FROM sessions s LEFT JOIN sql_texts t
  ON t.server_id = s.server_id AND t.captured_at = s.captured_at AND t.handle = s.sql_handle
WHERE s.open_tran > 0 AND s.database_id > 4 AND NOT s.is_collector
"""

LOCK_BLOCKING_PAIRS_SQL = """
SELECT w.server_id, w.captured_at, w.session_id AS waiter_session_id, w.blocked AS blocker_session_id,
       w.last_wait_type AS wait_type, w.database_id AS waiter_database_id, b.status AS blocker_status,
       wt.text AS waiter_text, bt.text AS blocker_text
FROM sessions w
JOIN sessions b ON b.server_id = w.server_id AND b.captured_at = w.captured_at AND b.session_id = w.blocked
LEFT JOIN sql_texts wt ON wt.server_id = w.server_id AND wt.captured_at = w.captured_at AND wt.handle = w.sql_handle
LEFT JOIN sql_texts bt ON bt.server_id = b.server_id AND bt.captured_at = b.captured_at AND bt.handle = b.sql_handle
WHERE w.blocked > 0
"""

WAITING_TASK_DETAIL_SQL = """
SELECT s.server_id, s.captured_at, s.session_id, s.last_wait_type AS wait_type,
       CASE WHEN s.blocked > 0 THEN s.blocked END AS blocking_session_id,
       s.last_wait_type IN ('CXPACKET', 'CXCONSUMER') AS is_parallel,
       s.database_id, s.login_name, s.program_name, s.cmd, t.text AS query_text
FROM sessions s LEFT JOIN sql_texts t
  ON t.server_id = s.server_id AND t.captured_at = s.captured_at AND t.handle = s.sql_handle
WHERE s.is_user_process AND s.status = 'suspended'
"""

CPU_SHARE_BY_DATABASE_SQL = """
WITH d AS (
  SELECT q.server_id, q.captured_at, t.database_id, sum(q.total_worker_time) AS cpu_time_us
  FROM query_stats q LEFT JOIN sql_texts t
    ON t.server_id = q.server_id AND t.captured_at = q.captured_at AND t.handle = q.plan_handle
  WHERE t.database_id IS NULL OR t.database_id <> 32767
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY server_id, captured_at
                ORDER BY cpu_time_us DESC, database_id NULLS LAST) AS rn,
             sum(cpu_time_us) OVER (PARTITION BY server_id, captured_at) AS total FROM d)
SELECT server_id, captured_at, database_id, CAST(rn AS INTEGER) AS rank, cpu_time_us,
       CASE WHEN total <> 0 THEN CAST(CAST((200 * 100 * CAST(cpu_time_us AS HUGEINT) + total) // (2 * total)
            AS DOUBLE) / 100 AS DECIMAL(5,2)) END AS cpu_pct
FROM r
"""

SINGLE_USE_PLANS_SQL = """
WITH p AS (SELECT server_id, captured_at, plan_handle, max(execution_count) AS usecounts
           FROM query_stats GROUP BY ALL HAVING max(execution_count) = 1),
j AS (SELECT p.*, t.database_id, t.text,
             (2 * (length(t.text) + len(list_filter(string_split(t.text, ''), lambda c: ord(c) > 65535))))
               // 1024 AS size_kb
      FROM p JOIN sql_texts t
        ON t.server_id = p.server_id AND t.captured_at = p.captured_at AND t.handle = p.plan_handle
      WHERE t.object_id IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY server_id, captured_at ORDER BY size_kb DESC, plan_handle) AS rn
      FROM j)
SELECT server_id, captured_at, CAST(rn AS INTEGER) AS rank, plan_handle,
       CASE WHEN database_id IS NULL THEN 'Adhoc' ELSE 'Prepared' END AS objtype, usecounts,
       CAST(size_kb AS BIGINT) AS size_kb, text AS query_text
FROM r WHERE rn <= 50
"""

PROCEDURE_RANKINGS_SQL = """
WITH t AS (SELECT DISTINCT server_id, captured_at, handle, database_id, object_id FROM sql_texts
           WHERE object_id IS NOT NULL AND database_id IS NOT NULL),
p AS (SELECT t.server_id, t.captured_at, t.database_id, t.object_id, t.handle, max(execution_count) AS e,
             sum(total_elapsed_time) AS el, sum(total_worker_time) AS cpu, sum(total_logical_reads) AS lr,
             sum(total_physical_reads) AS pr, sum(total_logical_writes) AS lw,
             min(min_elapsed_time) AS mn, max(max_elapsed_time) AS mx
      FROM query_stats q JOIN t ON t.server_id = q.server_id AND t.captured_at = q.captured_at
       AND t.handle = q.plan_handle GROUP BY ALL),
s AS (SELECT server_id, captured_at, database_id, object_id, sum(e) AS e, sum(el) AS el, sum(cpu) AS cpu,
             sum(lr) AS lr, sum(pr) AS pr, sum(lw) AS lw, min(mn) AS mn, max(mx) AS mx FROM p GROUP BY ALL),
m AS (SELECT *, 'avg_elapsed' AS ranking, el // e AS value, 0 AS tie FROM s
      UNION ALL SELECT *, 'variability', el // e, 0 FROM s
      UNION ALL SELECT *, 'cpu', cpu, 0 FROM s
      UNION ALL SELECT *, 'logical_reads', lr, 0 FROM s
      UNION ALL SELECT *, 'physical_reads', pr, lr FROM s WHERE pr > 0
      UNION ALL SELECT *, 'logical_writes', lw, 0 FROM s WHERE lw > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY server_id, captured_at, database_id, ranking
                                   ORDER BY value DESC, tie DESC, object_id) AS rn FROM m)
SELECT server_id, captured_at, database_id, ranking, CAST(rn AS INTEGER) AS rank, object_id,
       CAST(value AS BIGINT) AS value, CAST(e AS BIGINT) AS execution_count, CAST(el // e AS BIGINT) AS avg_elapsed_time,
       mn AS min_elapsed_time, mx AS max_elapsed_time
FROM r WHERE rn <= 25
"""

TOP_PROCEDURES_SQL = """
WITH p AS (
  SELECT q.server_id, q.captured_at, t.database_id, t.object_id, q.plan_handle, min(q.creation_time) AS cached_time,
         max(q.execution_count) AS executions, sum(q.total_worker_time) AS total_worker_time,
         sum(q.total_elapsed_time) AS total_elapsed_time, sum(q.total_logical_reads) AS total_logical_reads,
         sum(q.total_logical_writes) AS total_logical_writes, sum(q.total_physical_reads) AS total_physical_reads
  FROM query_stats q JOIN sql_texts t
    ON t.server_id = q.server_id AND t.captured_at = q.captured_at AND t.handle = q.sql_handle
  WHERE t.object_id IS NOT NULL
  GROUP BY ALL),
s AS (
  SELECT server_id, captured_at, database_id, object_id, min(cached_time) AS cached_time,
         CAST(sum(executions) AS BIGINT) AS execution_count, sum(total_worker_time) AS total_worker_time,
         sum(total_elapsed_time) AS total_elapsed_time, sum(total_logical_reads) AS total_logical_reads,
         sum(total_logical_writes) AS total_logical_writes, sum(total_physical_reads) AS total_physical_reads
  FROM p GROUP BY ALL),
m AS (SELECT *, date_diff('minute', cached_time, captured_at) AS minutes,
             row_number() OVER (PARTITION BY server_id, captured_at, database_id
                                ORDER BY execution_count DESC, object_id) AS rn FROM s)
SELECT server_id, captured_at, database_id, CAST(rn AS INTEGER) AS rank, object_id, execution_count,
       CAST(CASE WHEN minutes <> 0 THEN execution_count // minutes ELSE 0 END AS BIGINT) AS calls_per_minute,
       CASE WHEN execution_count <> 0 THEN total_worker_time // execution_count END AS avg_worker_time,
       total_worker_time,
       CASE WHEN execution_count <> 0 THEN total_elapsed_time // execution_count END AS avg_elapsed_time,
       CASE WHEN execution_count <> 0 THEN total_logical_reads // execution_count END AS avg_logical_reads,
       CASE WHEN execution_count <> 0 THEN total_physical_reads // execution_count END AS avg_physical_reads,
       CASE WHEN execution_count <> 0 THEN total_logical_writes // execution_count END AS avg_logical_writes,
       cached_time
FROM m WHERE rn <= 100
"""

STATEMENT_REGRESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM query_stats),
l AS (SELECT *, lag(captured_at) OVER w AS prev_captured_at, lag(execution_count) OVER w AS pe,
             lag(total_elapsed_time) OVER w AS pel, lag(total_worker_time) OVER w AS pw
      FROM d WINDOW w AS (PARTITION BY server_id, plan_handle, statement_start_offset, statement_end_offset,
                                       creation_time ORDER BY captured_at)),
r AS (SELECT *, execution_count - pe AS ie, total_elapsed_time - pel AS iel, total_worker_time - pw AS iw
      FROM l WHERE prev_captured_at IS NOT NULL),
g AS (SELECT * FROM r
      WHERE ie >= 10 AND pe >= 10 AND iel > 0 AND CAST(iel AS HUGEINT) * pe >= 2 * CAST(pel AS HUGEINT) * ie),
ch0 AS (
  SELECT t.server_id, t.captured_at, t.handle,
         unnest(string_split(t.text, '')) AS c, generate_subscripts(string_split(t.text, ''), 1) AS i
  FROM sql_texts t SEMI JOIN g ON g.server_id = t.server_id AND g.captured_at = t.captured_at
                              AND g.sql_handle = t.handle),
ch AS (
  SELECT *, sum(CASE WHEN ord(c) > 65535 THEN 2 ELSE 1 END) OVER (
              PARTITION BY server_id, captured_at, handle ORDER BY i)
            - CASE WHEN ord(c) > 65535 THEN 2 ELSE 1 END AS u0,
         sum(CASE WHEN ord(c) > 65535 THEN 2 ELSE 1 END) OVER (
              PARTITION BY server_id, captured_at, handle) AS units
  FROM ch0),
tl AS (SELECT DISTINCT server_id, captured_at, handle, units FROM ch),
has AS (SELECT DISTINCT server_id, captured_at, handle FROM sql_texts),
q AS (
  SELECT g.*, h.handle IS NOT NULL AS has_text, g.statement_start_offset // 2 AS su,
         (CASE WHEN g.statement_end_offset = -1 THEN 2 * coalesce(tl.units, 0)
               ELSE g.statement_end_offset END - g.statement_start_offset) // 2 AS lu
  FROM g
  LEFT JOIN has h ON h.server_id = g.server_id AND h.captured_at = g.captured_at AND h.handle = g.sql_handle
  LEFT JOIN tl ON tl.server_id = g.server_id AND tl.captured_at = g.captured_at AND tl.handle = g.sql_handle)
SELECT q.server_id, q.captured_at, any_value(q.prev_captured_at) AS prev_captured_at, q.sql_handle, q.plan_handle,
       q.statement_start_offset, q.statement_end_offset, any_value(q.creation_time) AS creation_time,
       any_value(q.ie) AS executions,
       any_value(q.pel) // any_value(q.pe) AS avg_elapsed_before,
       any_value(q.iel) // any_value(q.ie) AS avg_elapsed_interval,
       any_value(q.pw) // any_value(q.pe) AS avg_worker_before,
       any_value(q.iw) // any_value(q.ie) AS avg_worker_interval,
       {sql_half_up('any_value(q.iel) * any_value(q.pe)', 'any_value(q.pel) * any_value(q.ie)', 2, 20)} AS slowdown,
       CASE WHEN any_value(q.has_text) THEN coalesce(string_agg(ch.c, '' ORDER BY ch.i), '') END AS statement
FROM q LEFT JOIN ch
  ON ch.server_id = q.server_id AND ch.captured_at = q.captured_at AND ch.handle = q.sql_handle
 AND ch.u0 >= q.su AND ch.u0 < q.su + q.lu
GROUP BY q.server_id, q.captured_at, q.sql_handle, q.plan_handle, q.statement_start_offset,
         q.statement_end_offset
"""

BLOCKING_SUMMARY_SQL = f"""
SELECT server_id, captured_at, count(*) AS blocked_sessions,
       count(DISTINCT head_session_id) FILTER (WHERE NOT cycle) AS chain_heads,
       count(DISTINCT head_session_id) FILTER (WHERE cycle) AS cycles,
       count(DISTINCT head_session_id) FILTER (WHERE head_absent) AS absent_heads,
       max(depth) AS max_depth,
       arg_max(head_session_id, (n, -head_session_id)) AS top_head_session_id,
       max(n) AS top_head_blocked
FROM (SELECT *, count(*) OVER (PARTITION BY server_id, captured_at, head_session_id) AS n
      FROM ({HEAD_BLOCKERS_SQL}) hb) x
GROUP BY ALL
"""

PLAN_CACHE_CHURN_SQL = f"""
WITH p AS (SELECT server_id, captured_at, plan_handle, min(creation_time) AS created FROM query_stats GROUP BY ALL),
c AS (SELECT server_id, captured_at,
             lag(captured_at) OVER (PARTITION BY server_id ORDER BY captured_at) AS prev_captured_at
      FROM (SELECT DISTINCT server_id, captured_at FROM query_stats)),
g AS (SELECT p.server_id, p.captured_at, any_value(c.prev_captured_at) AS prev_captured_at, count(*) AS plans,
             count(*) FILTER (WHERE p.created > c.prev_captured_at) AS n
      FROM p JOIN c USING (server_id, captured_at) GROUP BY ALL)
SELECT server_id, captured_at, prev_captured_at, plans,
       CASE WHEN prev_captured_at IS NOT NULL THEN n END AS new_plans,
       CASE WHEN prev_captured_at IS NOT NULL THEN {sql_half_up('n * 100', 'plans', 2, 5)} END AS new_pct
FROM g
"""

LOGIN_ACTIVITY_SQL = """
WITH s AS (SELECT DISTINCT * FROM sessions WHERE is_user_process AND NOT is_collector),
pc AS (SELECT server_id, login_name, captured_at, count(*) AS n FROM s GROUP BY ALL)
SELECT pc.server_id, pc.login_name, min(pc.captured_at) AS first_seen, max(pc.captured_at) AS last_seen,
       count(*) AS captures, sum(pc.n) AS sessions, max(pc.n) AS peak_sessions,
       any_value(d.hosts) AS hosts, any_value(d.programs) AS programs
FROM pc JOIN (SELECT server_id, login_name,
                     count(DISTINCT CASE WHEN trim(host_name) <> '' THEN trim(host_name) END) AS hosts,
                     count(DISTINCT CASE WHEN trim(program_name) <> '' THEN trim(program_name) END) AS programs
              FROM s GROUP BY ALL) d USING (server_id, login_name)
GROUP BY pc.server_id, pc.login_name
"""
