"""Jobs over the staff table and its change feed, table maintenance jobs, and
the streaming jobs, each over a table root.

Jobs that write take their output folder from the session's shared folder
(``spark.checkpoint.dir``), a fresh subfolder per run, and return what they
wrote as read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbfleet.operators import changes as ch
from dbfleet.operators import maintenance as mt
from dbfleet.operators import protection as pr
from dbfleet.operators import versions as vs
from dbfleet.session import new_work_dir
from dbfleet.sources import snapshots as snap
from dbfleet.sources.catalog import SCHEMAS, read_table, stream_table
from dbfleet.streaming import alerts
from dbfleet.streaming import changes as stream

REPORT_TIME = dt.datetime(2026, 3, 16, 0, 0, 0)
STAFF_KEY = ["staff_id"]

# The masking policy for staff: names, e-mail and dates hidden, leave days
# replaced by a stable random figure between 1 and 5.
STAFF_MASKS = {
    "first_name": pr.default(),
    "last_name": pr.partial(1, "XXX", 1),
    "email": pr.email(),
    "birth_date": pr.default(),
    "join_date": pr.default(),
    "leave_days": pr.random_int(1, 5),
}
MASK_SEED = 17


def _t(spark, root, name):
    return read_table(spark, root, name)


def apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """The current staff table: the change feed applied to staff, written as a
    new table version."""
    staff = _t(spark, root, "staff")
    out = ch.apply_changes(staff, _t(spark, root, "staff_changes"), STAFF_KEY)
    target = new_work_dir(spark, "staff_version")
    out.write.mode("overwrite").parquet(target)
    return spark.read.schema(staff.schema).parquet(target)


def staff_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every staff row.  The history is written with the changes up to
    the feed's last day first; that day's are then added to the existing history."""
    feed, work = _t(spark, root, "staff_changes"), new_work_dir(spark, "staff_history")
    history = vs.start_history(_t(spark, root, "staff"), STAFF_KEY)
    newest = feed.agg(F.max(F.to_date("changed_at"))).first()[0]
    last_day = F.coalesce(F.to_date("changed_at") == F.lit(newest), F.lit(False))
    for run, part in enumerate((feed.where(~last_day), feed.where(last_day))):
        vs.add_changes(history, part, STAFF_KEY).write.parquet(f"{work}/{run}")
        history = spark.read.schema(history.schema).parquet(f"{work}/{run}")
    return vs.versions(history)


def expire_changes(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_TIME,
                   retention_minutes: int = 14400) -> DataFrame:
    """The change feed without changes older than the retention window,
    written as the feed's replacement."""
    feed = _t(spark, root, "staff_changes")
    kept = ch.expire_changes(feed, as_of, retention_minutes)
    target = new_work_dir(spark, "staff_changes_kept")
    kept.write.mode("overwrite").parquet(target)
    return spark.read.schema(feed.schema).parquet(target)


def mask_columns(spark: SparkSession, root: str, unmask: bool = False) -> DataFrame:
    """Staff as a reader without the unmask right sees it."""
    return pr.mask_columns(_t(spark, root, "staff"), STAFF_MASKS, "staff_id", MASK_SEED, unmask)


def encrypt_columns(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Staff with an encrypted copy of the card number (a fresh key unless given)."""
    return pr.encrypt_columns(_t(spark, root, "staff"), ["card_number"], key or os.urandom(32))


def decrypt_columns(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Card numbers encrypted and recovered again under the same key."""
    key = key or os.urandom(32)
    enc = pr.encrypt_columns(_t(spark, root, "staff"), ["card_number"], key)
    dec = pr.decrypt_columns(enc, ["card_number"], key)
    return dec.select("staff_id", "card_number", "card_number_decrypted")


def column_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Exact statistics of every staff column."""
    return mt.column_statistics(_t(spark, root, "staff"))


def column_statistics_sampled(spark: SparkSession, root: str) -> DataFrame:
    """Sampled statistics of every line-item column."""
    return mt.column_statistics_sampled(_t(spark, root, "lineitem"), 10)


def column_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-bucket equal-depth histogram of staff salaries."""
    return mt.column_histogram(_t(spark, root, "staff"), "salary", 20)


STAFF_CONSTRAINTS = (
    mt.Constraint("staff", "staff_id", "unique"),
    mt.Constraint("staff", "first_name", "not_null"),
    mt.Constraint("staff", "last_name", "not_null"),
    mt.Constraint("staff", "card_number", "not_null"),
    mt.Constraint("staff", "last_name", "max_length", limit=60),
    mt.Constraint("staff", "manager_id", "reference", parent_table="staff", parent_column="staff_id"),
    mt.Constraint("staff_changes", "change_seq", "unique"),
    mt.Constraint("staff_changes", "staff_id", "reference", parent_table="staff", parent_column="staff_id",
                  exempt_first_insert_seq="change_seq"),
)


def integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Violated constraints of staff and its change feed, with counts."""
    tables = {"staff": _t(spark, root, "staff"), "staff_changes": _t(spark, root, "staff_changes")}
    return mt.integrity_check(tables, STAFF_CONSTRAINTS)


def copy_table(spark: SparkSession, root: str, repeat: int = 10) -> DataFrame:
    """Full backups copied into a new table, every row ``repeat`` times."""
    src = _t(spark, root, "backups").filter(F.col("type") == "D")
    return mt.copy_table(src, new_work_dir(spark, "full_backups"), "overwrite", repeat)


def cluster_table(spark: SparkSession, root: str) -> DataFrame:
    """The error log rewritten in (server_id, log_date) order."""
    return mt.cluster_table(_t(spark, root, "error_log"), ["server_id", "log_date"],
                            new_work_dir(spark, "error_log_clustered"))


LOOKUP_LAST_NAME = "Tanaka"


def covering_projection(spark: SparkSession, root: str, last_name: str = LOOKUP_LAST_NAME) -> DataFrame:
    """Staff looked up by last name through a narrow sorted projection, with the
    join date joined back from staff."""
    staff = _t(spark, root, "staff")
    proj = mt.covering_projection(staff, ["last_name", "first_name"], ["email"], "staff_id",
                                  new_work_dir(spark, "staff_by_name"))
    hits = mt.lookup(proj, staff, "last_name", last_name, "staff_id", ["join_date"])
    return hits.select("staff_id", "last_name", "first_name", "email", "join_date")


def snapshot_tables(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_TIME) -> DataFrame:
    """Copy-only snapshot of staff, backups and job history with its manifest."""
    tables = {n: _t(spark, root, n) for n in ("staff", "backups", "job_history")}
    return snap.snapshot_tables(spark, tables, new_work_dir(spark, "snapshot"), as_of)


def restore_tables(spark: SparkSession, root: str, as_of: dt.datetime = REPORT_TIME,
                   replace: bool = False, keep_changes: bool = False) -> DataFrame:
    """Snapshot staff and its change feed, then restore the snapshot to a new
    location and verify it."""
    tables = {n: _t(spark, root, n) for n in ("staff", "staff_changes")}
    snap_root = new_work_dir(spark, "snapshot")
    snap.snapshot_tables(spark, tables, snap_root, as_of)
    return snap.restore_tables(spark, snap_root, new_work_dir(spark, "restored"), replace, keep_changes)


def stream_changes(spark: SparkSession, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Staff kept current by streaming its change feed; returns the table with all
    changes merged once the stream has consumed the feed."""
    work = new_work_dir(spark, "staff_stream")
    feed = stream_table(spark, root, "staff_changes", max_files_per_trigger)
    q = stream.stream_changes(feed, SCHEMAS["staff_changes"], f"{work}/state", f"{work}/checkpoint", STAFF_KEY)
    q.awaitTermination()
    return stream.merge_changes(spark, _t(spark, root, "staff"), f"{work}/state", SCHEMAS["staff_changes"],
                                STAFF_KEY, f"{work}/staff")


def failed_login_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly failed logins per server from the error log read as a stream."""
    work = new_work_dir(spark, "failed_logins")
    q = alerts.failed_login_stream(stream_table(spark, root, "error_log", 100), f"{work}/counts",
                                   f"{work}/checkpoint")
    q.awaitTermination()
    return alerts.failed_login_table(spark, f"{work}/counts", SCHEMAS["error_log"])


def sustained_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Three-day windows in which every memory-grant sample of a server was
    above zero."""
    return alerts.sustained_pressure(_t(spark, root, "perf_counters"))


_STAFF_COLS = ("staff_id, first_name, last_name, email, phone, birth_date, join_date, card_number, salary, "
               "department_id, leave_days, manager_id, modified_at")

APPLY_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM staff_changes WHERE op <> 'update_before'),
last AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY change_seq DESC) = 1)
SELECT s.staff_id, s.first_name, s.last_name, s.email, s.phone, s.birth_date, s.join_date, s.card_number,
       s.salary, s.department_id, s.leave_days, s.manager_id, s.modified_at
FROM staff s WHERE s.staff_id NOT IN (SELECT staff_id FROM last)
UNION ALL
SELECT l.staff_id, l.first_name, l.last_name, l.email, l.phone, l.birth_date, l.join_date, l.card_number,
       l.salary, l.department_id, l.leave_days, s.manager_id, l.changed_at
FROM last l LEFT JOIN staff s ON s.staff_id = l.staff_id
WHERE l.op <> 'delete'
"""

STAFF_HISTORY_SQL = """
WITH first AS (SELECT DISTINCT * FROM staff),
e AS (SELECT staff_id, NULL AS seq, modified_at AS changed, 1 AS starts, first_name, last_name, email, phone,
             birth_date, join_date, card_number, salary, department_id, leave_days FROM first
      UNION ALL
      SELECT DISTINCT staff_id, change_seq, changed_at, CASE WHEN op = 'delete' THEN 0 ELSE 1 END, first_name,
             last_name, email, phone, birth_date, join_date, card_number, salary, department_id, leave_days
      FROM staff_changes WHERE op <> 'update_before'),
v AS (SELECT *, sum(starts) OVER w AS version, lead(seq) OVER w AS to_seq, lead(changed) OVER w AS valid_to
      FROM e WINDOW w AS (PARTITION BY staff_id ORDER BY seq NULLS FIRST))
SELECT v.staff_id, version, seq AS from_seq, to_seq, changed AS valid_from, valid_to, v.first_name, v.last_name,
       v.email, v.phone, v.birth_date, v.join_date, v.card_number, v.salary, v.department_id, v.leave_days, first.manager_id
FROM v LEFT JOIN first ON first.staff_id = v.staff_id
WHERE starts = 1
"""

STREAM_CHANGES_SQL = APPLY_CHANGES_SQL

EXPIRE_CHANGES_SQL = f"""
SELECT * FROM staff_changes
WHERE changed_at >= TIMESTAMP '{REPORT_TIME:%Y-%m-%d %H:%M:%S}' - INTERVAL 14400 MINUTE
"""


def _md5_int(expr: str) -> str:
    return f"CAST(('0x' || substr(md5({expr}), 1, 15)) AS BIGINT)"


MASK_COLUMNS_SQL = f"""
SELECT staff_id,
       CASE WHEN first_name IS NOT NULL THEN 'xxxx' END AS first_name,
       CASE WHEN last_name IS NULL THEN NULL
            WHEN length(last_name) < 3 THEN 'XXX'
            ELSE substr(last_name, 1, 1) || 'XXX' || right(last_name, 1) END AS last_name,
       CASE WHEN email IS NOT NULL THEN substr(email, 1, 1) || 'XXX@XXXX.com' END AS email,
       phone,
       CASE WHEN birth_date IS NOT NULL THEN DATE '1900-01-01' END AS birth_date,
       CASE WHEN join_date IS NOT NULL THEN DATE '1900-01-01' END AS join_date,
       card_number, salary, department_id,
       CASE WHEN leave_days IS NOT NULL
            THEN CAST(1 + ({_md5_int(f"'{MASK_SEED}' || ':' || CAST(staff_id AS VARCHAR)")} % 5) AS INTEGER)
       END AS leave_days,
       manager_id, modified_at
FROM staff
"""

DECRYPT_COLUMNS_SQL = "SELECT staff_id, card_number, card_number AS card_number_decrypted FROM staff"


def _stat_sql(col: str, text: str) -> str:
    return (f"SELECT '{col}' AS column_name, count(*) AS rows, count(*) AS rows_sampled, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS nulls, count(DISTINCT {col}) AS distinct_values, "
            f"CAST(min({col}) AS VARCHAR) AS min_value, CAST(max({col}) AS VARCHAR) AS max_value FROM staff")


COLUMN_STATISTICS_SQL = "\nUNION ALL\n".join(_stat_sql(c.strip(), c) for c in _STAFF_COLS.split(","))

COLUMN_HISTOGRAM_SQL = """
WITH v AS (SELECT salary AS v FROM staff WHERE salary IS NOT NULL),
n AS (SELECT count(*) AS n FROM v),
r AS (SELECT v, row_number() OVER (ORDER BY v) AS rn FROM v),
b AS (SELECT DISTINCT r.v AS ub FROM r, n, range(1, 21) k(k) WHERE r.rn = (k.k * n.n + 19) // 20),
bb AS (SELECT ub, row_number() OVER (ORDER BY ub) AS bucket, lag(ub) OVER (ORDER BY ub) AS prev FROM b)
SELECT CAST(bb.bucket AS INTEGER) AS bucket, bb.ub AS upper_bound, count(*) AS rows,
       count(*) FILTER (WHERE v.v = bb.ub) AS eq_rows, count(DISTINCT v.v) AS distinct_values,
       (SELECT count(*) FROM v v2 WHERE v2.v <= bb.ub) AS cumulative_rows
FROM bb JOIN v ON v.v <= bb.ub AND (bb.prev IS NULL OR v.v > bb.prev)
GROUP BY bb.bucket, bb.ub
"""

INTEGRITY_CHECK_SQL = """
WITH checks AS (
  SELECT 'staff.staff_id:unique' AS constraint_name, count(*) - count(DISTINCT staff_id) AS violations
  FROM staff WHERE staff_id IS NOT NULL
  UNION ALL SELECT 'staff.first_name:not_null', count(*) FILTER (WHERE first_name IS NULL) FROM staff
  UNION ALL SELECT 'staff.last_name:not_null', count(*) FILTER (WHERE last_name IS NULL) FROM staff
  UNION ALL SELECT 'staff.card_number:not_null', count(*) FILTER (WHERE card_number IS NULL) FROM staff
  UNION ALL SELECT 'staff.last_name:max_length', count(*) FILTER (WHERE length(last_name) > 60) FROM staff
  UNION ALL SELECT 'staff.manager_id:reference', count(*) FROM staff c
    WHERE c.manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.staff_id = c.manager_id)
  UNION ALL SELECT 'staff_changes.change_seq:unique', count(*) - count(DISTINCT change_seq)
    FROM staff_changes WHERE change_seq IS NOT NULL
  UNION ALL SELECT 'staff_changes.staff_id:reference', count(*) FROM staff_changes c
    WHERE c.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.staff_id = c.staff_id)
      AND c.staff_id NOT IN (SELECT staff_id FROM staff_changes
                             QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY change_seq) = 1
                                 AND op = 'insert'))
SELECT constraint_name, CAST(violations AS BIGINT) AS violations FROM checks WHERE violations > 0
"""

COPY_TABLE_SQL = "SELECT b.* FROM backups b, range(10) WHERE b.type = 'D'"

CLUSTER_TABLE_SQL = "SELECT * FROM error_log"

COVERING_PROJECTION_SQL = f"""
SELECT staff_id, last_name, first_name, email, join_date FROM staff WHERE last_name = '{LOOKUP_LAST_NAME}'
"""

RESTORE_TABLES_SQL = """
SELECT 'staff' AS table_name, count(*) AS restored_rows, 'restored' AS status FROM staff
UNION ALL SELECT 'staff_changes', NULL, 'skipped'
"""

FAILED_LOGIN_STREAM_SQL = """
WITH l AS (SELECT DISTINCT * FROM error_log
           WHERE contains(lower(log_text), 'login') AND contains(lower(log_text), 'failed'))
SELECT server_id, date_trunc('hour', log_date) AS hour_start, count(*) AS failed_logins,
       count(DISTINCT CASE WHEN regexp_matches(log_text, '''[^'']*''')
                           THEN regexp_extract(log_text, '''([^'']*)''', 1) END) AS distinct_users
FROM l GROUP BY ALL
"""

SUSTAINED_PRESSURE_SQL = """
WITH m AS (SELECT server_id, captured_at, cntr_value AS v FROM perf_counters
           WHERE trim(object_name) LIKE '%:Memory Manager' AND trim(counter_name) = 'Memory Grants Pending'),
w AS (SELECT *, TIMESTAMP '2026-03-02 00:00:00'
               + INTERVAL 3 DAY * CAST(floor(epoch(captured_at - TIMESTAMP '2026-03-02 00:00:00') / 259200) AS BIGINT)
               AS window_start FROM m)
SELECT server_id, window_start, window_start + INTERVAL 3 DAY AS window_end, count(*) AS samples,
       min(v) AS min_value, max(v) AS max_value, min(v) > 0 AS sustained
FROM w GROUP BY server_id, window_start HAVING count(*) >= 2
"""
