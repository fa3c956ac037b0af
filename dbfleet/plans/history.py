"""Error-log, job and backup jobs over a table root, with SQL stating each result.

Jobs that need a point in time take it as a parameter; the defaults below are
the report times used for the collected history (it ends on 2026-03-15).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dbfleet.functions.sqltext import sql_half_up
from dbfleet.operators import history as h
from dbfleet.sources.catalog import read_table

REPORT_TIME = dt.datetime(2026, 3, 16, 0, 0, 0)
REPORT_DAY = dt.date(2026, 3, 15)

# A free search: lines mentioning an error during one week, over the seven newest archives.
SEARCH_TERMS = ("error",)
SEARCH_ARCHIVES = (0, 1, 2, 3, 4, 5, 6)
SEARCH_START = dt.datetime(2026, 3, 4, 0, 0, 0)
SEARCH_END = dt.datetime(2026, 3, 11, 0, 0, 0)


def log_search(spark: SparkSession, root: str, terms=SEARCH_TERMS, archives=SEARCH_ARCHIVES,
               start=SEARCH_START, end=SEARCH_END) -> DataFrame:
    """Error-log lines containing every term, optionally between two times."""
    return h.log_search(read_table(spark, root, "error_log"), list(terms), list(archives), start, end)


def log_search_failed_logins(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_TIME) -> DataFrame:
    """Failed logins in the four days before ``as_of``."""
    return h.log_search_failed_logins(read_table(spark, root, "error_log"), as_of)


def log_search_slow_io(spark: SparkSession, root: str) -> DataFrame:
    """Slow I/O warnings over the five newest archives."""
    return h.log_search_slow_io(read_table(spark, root, "error_log"))


def failed_job_steps(spark: SparkSession, root: str, as_of: dt.date = REPORT_DAY) -> DataFrame:
    """Job steps that did not succeed since the day before ``as_of``."""
    return h.failed_job_steps(read_table(spark, root, "job_history"), as_of)


def last_backups(spark: SparkSession, root: str) -> DataFrame:
    """Latest full, differential and log backup per database."""
    return h.last_backups(read_table(spark, root, "backups"))


def backup_history(spark: SparkSession, root: str) -> DataFrame:
    """The 30 latest full backups per database."""
    return h.backup_history(read_table(spark, root, "backups"), "D", 30)


def backup_gap_audit(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_TIME) -> DataFrame:
    """Databases whose full or log backups are overdue at ``as_of``."""
    return h.backup_gap_audit(read_table(spark, root, "backups"), as_of)


def job_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Agent jobs with their steps, last outcome and status."""
    return h.job_catalog(read_table(spark, root, "job_history"))


def job_duration_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Job step runs far slower than the step usually runs."""
    return h.job_duration_outliers(read_table(spark, root, "job_history"))


def failed_login_sources(spark: SparkSession, root: str) -> DataFrame:
    """Failed logins per server, user, client address and reason."""
    return h.failed_login_sources(read_table(spark, root, "error_log"))


def consistency_check_results(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of the integrity checks of every database, from the error log."""
    return h.consistency_check_results(read_table(spark, root, "error_log"))


def log_backup_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Largest and average gaps between log backups of every database."""
    return h.log_backup_gaps(read_table(spark, root, "backups"))


def job_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Failure rate, last outcomes and current failing streak of every agent job."""
    return h.job_reliability(read_table(spark, root, "job_history"))


def backup_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Backup speed and compression per server, database and backup type."""
    return h.backup_throughput(read_table(spark, root, "backups"))


def error_log_volume(spark: SparkSession, root: str) -> DataFrame:
    """Error-log lines per server and day by kind of message."""
    return h.error_log_volume(read_table(spark, root, "error_log"))


def _ts(t: dt.datetime) -> str:
    return f"TIMESTAMP '{t:%Y-%m-%d %H:%M:%S}'"


LOG_SEARCH_SQL = f"""
SELECT DISTINCT server_id, archive, log_date, process_info, log_text FROM error_log
WHERE archive IN ({', '.join(str(a) for a in SEARCH_ARCHIVES)})
  AND log_date >= {_ts(SEARCH_START)} AND log_date < {_ts(SEARCH_END)}
  AND {' AND '.join(f"contains(lower(log_text), '{t}')" for t in SEARCH_TERMS)}
"""

LOG_SEARCH_FAILED_LOGINS_SQL = f"""
SELECT DISTINCT server_id, log_date, process_info, log_text FROM error_log
WHERE archive = 0
  AND log_date >= CAST(CAST({_ts(REPORT_TIME)} AS DATE) - INTERVAL 4 DAY AS TIMESTAMP)
  AND log_date < CAST(CAST({_ts(REPORT_TIME)} AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)
  AND contains(lower(log_text), 'login') AND contains(lower(log_text), 'failed')
"""

LOG_SEARCH_SLOW_IO_SQL = """
SELECT DISTINCT server_id, archive, log_date, process_info, log_text FROM error_log
WHERE archive BETWEEN 0 AND 4 AND contains(lower(log_text), 'taking longer than 15 seconds')
"""

FAILED_JOB_STEPS_SQL = f"""
SELECT server_id, instance_id, substr(job_name, 1, 40) AS job_name, step_id, step_name, run_status,
       make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100,
                      run_time // 10000, (run_time // 100) % 100, run_time % 100) AS run_at,
       substr(message, 1, 500) AS message
FROM job_history
WHERE run_status NOT IN (1, 4) AND step_id <> 0
  AND run_date >= {int((REPORT_DAY - dt.timedelta(days=1)).strftime('%Y%m%d'))}
"""

LAST_BACKUPS_SQL = """
SELECT server_id, database_name,
       max(backup_finish_date) FILTER (WHERE type = 'D') AS last_full,
       max(backup_finish_date) FILTER (WHERE type = 'I') AS last_diff,
       max(backup_finish_date) FILTER (WHERE type = 'L') AS last_log
FROM backups WHERE database_name <> 'tempdb'
GROUP BY ALL
"""

BACKUP_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY server_id, database_name
                               ORDER BY backup_finish_date DESC, backup_set_id DESC) AS rn
  FROM backups
  WHERE type = 'D' AND backup_finish_date > backup_start_date AND backup_size > 0)
SELECT server_id, database_name, backup_set_id, backup_finish_date,
       backup_size // 1048576 AS size_mb, compressed_backup_size // 1048576 AS compressed_mb,
       {sql_half_up('backup_size', 'compressed_backup_size', 2, 10)} AS compression_ratio,
       (epoch_us(backup_finish_date) - epoch_us(backup_start_date)) // 1000000 AS duration_s,
       is_copy_only
FROM r WHERE rn <= 30
"""

BACKUP_GAP_AUDIT_SQL = f"""
WITH g AS (
  SELECT server_id, database_name,
         max(backup_finish_date) FILTER (WHERE type = 'D' AND backup_finish_date <= {_ts(REPORT_TIME)}) AS f,
         max(backup_finish_date) FILTER (WHERE type = 'L' AND backup_finish_date <= {_ts(REPORT_TIME)}) AS l
  FROM backups
  WHERE database_name <> 'tempdb'
  GROUP BY ALL),
hh AS (
  SELECT server_id, database_name, l,
         (epoch_us({_ts(REPORT_TIME)}) - epoch_us(f)) // 3600000000 AS hours_since_full,
         (epoch_us({_ts(REPORT_TIME)}) - epoch_us(l)) // 3600000000 AS hours_since_log
  FROM g)
SELECT server_id, database_name, hours_since_full, hours_since_log,
       coalesce(hours_since_full > 168, true) AS full_breach,
       CASE WHEN l IS NULL THEN false ELSE hours_since_log > 24 END AS log_breach
FROM hh
"""

JOB_CATALOG_SQL = """
WITH j AS (SELECT *, make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100,
                                    run_time // 10000, (run_time // 100) % 100, run_time % 100) AS run_at
           FROM job_history),
g AS (SELECT server_id, job_id, max(job_name) AS job_name,
             count(DISTINCT step_id) FILTER (WHERE step_id <> 0) AS steps,
             count(*) FILTER (WHERE step_id = 0) AS runs,
             arg_max(run_at, (run_at, instance_id)) FILTER (WHERE step_id = 0) AS last_at,
             arg_max(run_status, (run_at, instance_id)) FILTER (WHERE step_id = 0) AS last_st
      FROM j GROUP BY ALL)
SELECT server_id, job_id, job_name, steps, runs,
       CASE WHEN runs > 0 THEN last_at END AS last_run_at,
       CASE WHEN runs > 0 THEN ['Failed', 'Succeeded', 'Retry', 'Canceled', 'In Progress'][last_st + 1] END
         AS last_run_outcome,
       CASE WHEN runs = 0 THEN 'Idle' WHEN last_st = 4 THEN 'Running' ELSE 'Completed' END AS status
FROM g
"""

JOB_DURATION_OUTLIERS_SQL = """
WITH s AS (SELECT *, (run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100
                     AS duration_s
           FROM job_history WHERE step_id <> 0),
st AS (SELECT server_id, job_id, step_id, count(*) AS runs, avg(duration_s) AS avg_s,
              stddev_samp(duration_s) AS stddev_s
       FROM s GROUP BY ALL HAVING count(*) >= 5 AND stddev_samp(duration_s) > 0)
SELECT s.server_id, s.job_id, s.job_name, s.step_id, s.step_name, s.instance_id,
       make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100,
                      run_time // 10000, (run_time // 100) % 100, run_time % 100) AS run_at,
       s.run_status, CAST(s.duration_s AS BIGINT) AS duration_s, st.runs, st.avg_s, st.stddev_s
FROM s JOIN st USING (server_id, job_id, step_id)
WHERE s.duration_s > st.avg_s + 2.0 * st.stddev_s
"""

_LOGIN = r"'^Login failed for user ''(.*)''\. Reason: (.*) \[CLIENT: ([^\]]*)\]$'"

FAILED_LOGIN_SOURCES_SQL = f"""
WITH l AS (SELECT DISTINCT server_id, archive, log_date, process_info, log_text FROM error_log
           WHERE starts_with(log_text, 'Login failed for user ''') AND regexp_matches(log_text, {_LOGIN})),
p AS (SELECT server_id, log_date, regexp_extract(log_text, {_LOGIN}, 1) AS user_name,
             regexp_extract(log_text, {_LOGIN}, 3) AS client_address,
             regexp_extract(log_text, {_LOGIN}, 2) AS reason
      FROM l),
g AS (SELECT server_id, user_name, client_address, reason, count(*) AS attempts,
             min(log_date) AS first_at, max(log_date) AS last_at
      FROM p GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY server_id
                                  ORDER BY attempts DESC, user_name, client_address, reason) AS INTEGER) AS rank
FROM g
"""

_CHECKDB = r"'^DBCC CHECKDB \((.*)\) WITH .* found (\d+) errors and repaired (\d+) errors\.$'"

CONSISTENCY_CHECK_RESULTS_SQL = f"""
WITH l AS (SELECT DISTINCT server_id, archive, log_date, process_info, log_text FROM error_log
           WHERE starts_with(log_text, 'DBCC CHECKDB (') AND regexp_matches(log_text, {_CHECKDB})),
p AS (SELECT server_id, log_date, regexp_extract(log_text, {_CHECKDB}, 1) AS database_name,
             CAST(regexp_extract(log_text, {_CHECKDB}, 2) AS BIGINT) AS found,
             CAST(regexp_extract(log_text, {_CHECKDB}, 3) AS BIGINT) AS repaired
      FROM l)
SELECT server_id, database_name, count(*) AS checks,
       max(log_date) AS last_check_at,
       arg_max(found, (log_date, found, repaired)) AS last_errors_found,
       arg_max(repaired, (log_date, found, repaired)) AS last_errors_repaired,
       CAST(count(*) FILTER (WHERE found > 0) AS BIGINT) AS checks_with_errors,
       max(log_date) FILTER (WHERE found = 0) AS last_clean_at
FROM p GROUP BY ALL
"""

LOG_BACKUP_GAPS_SQL = f"""
WITH b AS (SELECT DISTINCT server_id, database_name, backup_set_id, backup_finish_date FROM backups
           WHERE type = 'L'),
l AS (SELECT *, epoch_us(backup_finish_date) - epoch_us(lag(backup_finish_date) OVER (
                  PARTITION BY server_id, database_name ORDER BY backup_finish_date, backup_set_id)) AS gap
      FROM b),
g AS (SELECT server_id, database_name, count(*) AS log_backups, min(backup_finish_date) AS first_at,
             max(backup_finish_date) AS last_at, max(gap) AS mg,
             max(backup_finish_date) FILTER (WHERE gap = (SELECT max(l2.gap) FROM l l2
                                                         WHERE l2.server_id = l.server_id
                                                           AND l2.database_name = l.database_name)) AS max_gap_end,
             CAST(count(*) FILTER (WHERE gap > CAST(240 AS BIGINT) * 60000000) AS BIGINT) AS gaps_over_allowed
      FROM l GROUP BY ALL HAVING count(*) >= 2)
SELECT server_id, database_name, log_backups, first_at, last_at, mg // 60000000 AS max_gap_min, max_gap_end,
       {sql_half_up('epoch_us(last_at) - epoch_us(first_at)', '(log_backups - 1) * 60000000', 2, 12)} AS avg_gap_min,
       gaps_over_allowed
FROM g
"""

JOB_RELIABILITY_SQL = f"""
WITH o AS (SELECT DISTINCT server_id, instance_id, job_id, job_name, run_status,
                  make_timestamp(run_date // 10000, (run_date // 100) % 100, run_date % 100,
                                 run_time // 10000, (run_time // 100) % 100, run_time % 100) AS run_at
           FROM job_history WHERE step_id = 0),
ok AS (SELECT server_id, job_id, max(run_at) AS ok_at, arg_max(instance_id, (run_at, instance_id)) AS ok_iid
       FROM o WHERE run_status = 1 GROUP BY ALL)
SELECT o.server_id, o.job_id, max(o.job_name) AS job_name, count(*) AS runs,
       count(*) FILTER (WHERE o.run_status = 0) AS failures,
       {sql_half_up('count(*) FILTER (WHERE o.run_status = 0) * 100', 'count(*)', 2, 5)} AS failure_pct,
       max(o.run_at) AS last_run_at,
       ['Failed', 'Succeeded', 'Retry', 'Canceled', 'In Progress'][
         arg_max(o.run_status, (o.run_at, o.instance_id, o.run_status)) + 1] AS last_run_outcome,
       max(ok.ok_at) AS last_success_at,
       max(o.run_at) FILTER (WHERE o.run_status = 0) AS last_failure_at,
       count(*) FILTER (WHERE o.run_status = 0 AND (ok.ok_at IS NULL OR o.run_at > ok.ok_at
                              OR (o.run_at = ok.ok_at AND o.instance_id > ok.ok_iid))) AS failing_streak
FROM o LEFT JOIN ok USING (server_id, job_id)
GROUP BY ALL
"""

_US = "(epoch_us(backup_finish_date) - epoch_us(backup_start_date))"

BACKUP_THROUGHPUT_SQL = f"""
WITH b AS (SELECT * FROM backups WHERE backup_finish_date > backup_start_date AND backup_size > 0)
SELECT server_id, database_name, type, count(*) AS backups,
       sum(backup_size) // 1048576 AS size_mb,
       sum({_US}) // 1000000 AS duration_s,
       {sql_half_up(f'sum(backup_size) * 1000000', f'sum({_US}) * 1048576', 2, 20)} AS mb_per_s,
       min({sql_half_up(f'backup_size * 1000000', f'{_US} * 1048576', 2, 20)}) AS slowest_mb_per_s,
       {sql_half_up('sum(backup_size) FILTER (WHERE compressed_backup_size IS NOT NULL)',
                    'sum(compressed_backup_size)', 2, 10)} AS compression_ratio,
       max(backup_finish_date) AS last_finish
FROM b GROUP BY ALL
"""

ERROR_LOG_VOLUME_SQL = """
WITH l AS (SELECT DISTINCT server_id, archive, log_date, process_info, log_text FROM error_log),
k AS (SELECT server_id, CAST(log_date AS DATE) AS log_day,
             starts_with(log_text, 'Login failed for user ''') AS fl,
             starts_with(log_text, 'Error: ') AS er,
             contains(log_text, 'backed up.') AS bk,
             contains(log_text, 'taking longer than 15 seconds') AS io,
             starts_with(log_text, 'DBCC CHECKDB (') AS ck
      FROM l)
SELECT server_id, log_day, count(*) AS lines,
       count(*) FILTER (WHERE fl) AS failed_logins, count(*) FILTER (WHERE er) AS error_lines,
       count(*) FILTER (WHERE bk) AS backup_lines, count(*) FILTER (WHERE io) AS io_warnings,
       count(*) FILTER (WHERE ck) AS integrity_checks,
       count(*) FILTER (WHERE NOT (fl OR er OR bk OR io OR ck)) AS other_lines
FROM k GROUP BY ALL
"""
