"""Jobs over the servers' catalog views: index usage and physical stats,
statistics, buffer pages, memory, CPU monitor records, principals, logins and
certificates.

The views lie as lists of records in the tables ``captures``, ``catalogs``,
``principals`` and ``agents``.  Each job takes ``(spark, root)`` like the other
jobs and reads only the lists that it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbfleet.operators import access, counters, health, indexes, inventory, sessions, tasks
from dbfleet.session import shared_dir
from dbfleet.sources.catalog import RECORD_LISTS, read_records, read_table

#: Object types as the operators name them.
OBJECT_TYPES = {"USER_TABLE": "U", "VIEW": "V", "SYSTEM_TABLE": "S", "INTERNAL_TABLE": "IT", "SQL_STORED_PROCEDURE": "P"}
#: Record fields that the operators know by the names of the servers' own views.
RENAMED = {
    "instances": {"machine_name": "server_name"},
    "services": {"service_name": "servicename", "startup_type": "startup_type_desc", "status": "status_desc"},
    "ring_buffers": {"timestamp_ms": "timestamp"},
    "missing_index_groups": {"group_handle": "index_group_handle"},
    "login_access": {"has_access": "hasaccess", "deny_login": "denylogin"},
}
_KD = ["server_id", "captured_at", "database_id"]


def _view(spark: SparkSession, root: str, name: str) -> DataFrame:
    if not any(name in lists for lists in RECORD_LISTS.values()):
        return read_table(spark, root, name)
    rows = read_records(spark, root, name).withColumnsRenamed(RENAMED.get(name, {}))
    if "sid" in rows.columns:
        rows = rows.withColumn("sid", F.unhex(F.substring("sid", 3, 1 << 20)))
    if name == "objects":
        types = F.create_map(*[F.lit(x) for pair in OBJECT_TYPES.items() for x in pair])
        schemas = read_records(spark, root, "schemas").select(*_KD, "schema_id", F.col("name").alias("schema_name"))
        rows = rows.withColumn("type", F.try_element_at(types, "type_desc")).join(schemas, [*_KD, "schema_id"], "left")
    if name == "index_physical":
        kinds = read_records(spark, root, "indexes").select(*_KD, "object_id", "index_id",
                                                            F.col("type_desc").alias("index_type_desc"))
        rows = rows.join(kinds, [*_KD, "object_id", "index_id"], "left")
    return rows


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [_view(spark, root, n) for n in names]


def cpu_history_recent(spark: SparkSession, root: str) -> DataFrame:
    """The 256 newest per-minute CPU records per capture."""
    return inventory.cpu_history(*_t(spark, root, "ring_buffers", "instances"), by="recent")


def cpu_history_peaks(spark: SparkSession, root: str) -> DataFrame:
    """The 20 monitor records with the least idle CPU per capture."""
    return inventory.cpu_history(*_t(spark, root, "ring_buffers", "instances"), by="peaks")


def task_queue_load(spark: SparkSession, root: str) -> DataFrame:
    """Average scheduler queue lengths per capture."""
    return inventory.task_queue_load(*_t(spark, root, "task_queues"))


def memory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Eleven memory figures per capture."""
    return inventory.memory_summary(*_t(spark, root, "memory"))


def top_memory_clerks(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest memory clerk types per capture."""
    return inventory.top_memory_clerks(*_t(spark, root, "memory_clerks"))


def log_segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Virtual log segments per database."""
    return inventory.log_segment_counts(*_t(spark, root, "log_segments"))


def fleet_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Version, edition, uptime, sockets, memory and services per capture."""
    return inventory.fleet_inventory(*_t(spark, root, "instances", "services"))


def missing_index_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Missing-index suggestions with table rows, by advantage."""
    return indexes.missing_index_ranking(*_t(spark, root, "missing_index_stats", "missing_index_groups",
                                             "missing_index_details", "partitions"))


def plans_missing_index(spark: SparkSession, root: str) -> DataFrame:
    """Most used plans per database that report a missing index."""
    return indexes.plans_missing_index(*_t(spark, root, "query_plans", "query_plans"))


def write_heavy_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Indexes written more than read."""
    return indexes.write_heavy_indexes(*_t(spark, root, "index_usage", "indexes", "objects"))


def index_activity(spark: SparkSession, root: str) -> DataFrame:
    """Index reads, writes and last use, most read first."""
    return indexes.index_activity(*_t(spark, root, "index_usage", "indexes", "objects"), by="reads")


def statistics_age(spark: SparkSession, root: str) -> DataFrame:
    """Last statistics update per non-empty index partition."""
    return indexes.statistics_age(*_t(spark, root, "objects", "indexes", "statistics", "partitions"))


def volatile_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Statistics modified since their last update."""
    return indexes.volatile_statistics(*_t(spark, root, "objects", "statistics"))


def fragmentation_plan(spark: SparkSession, root: str, preset: str = "default") -> DataFrame:
    """Rebuild or reorganize advice per index."""
    return indexes.fragmentation_plan(*_t(spark, root, "index_physical", "indexes", "objects"), preset=preset)


def lock_wait_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Row and page lock waits per table, index and partition."""
    return indexes.lock_wait_hotspots(*_t(spark, root, "index_operations", "objects", "indexes"))


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and compression per user table."""
    partitions, objects = _t(spark, root, "partitions", "objects")
    return indexes.table_sizes(partitions, objects.filter("type = 'U'"))


def buffer_share_by_database(spark: SparkSession, root: str) -> DataFrame:
    """Cached MB per database with rank and percent."""
    return indexes.buffer_share_by_database(*_t(spark, root, "buffer_pages"))


def buffer_by_object(spark: SparkSession, root: str) -> DataFrame:
    """Cached pages per object and index."""
    return indexes.buffer_by_object(*_t(spark, root, "buffer_pages", "allocation_units", "partitions"))


def role_membership(spark: SparkSession, root: str) -> DataFrame:
    """Database role and member name pairs."""
    return access.role_membership(*_t(spark, root, "role_members", "db_principals"))


def effective_permissions(spark: SparkSession, root: str) -> DataFrame:
    """Grants to users and roles, on objects and schemas, and the ownership of schemas
    expanded to member, object and permission."""
    shared_dir(spark)  # nested roles are followed in checkpointed steps
    grants, members, principals, objects, schemas = _t(spark, root, "grants", "role_members", "db_principals",
                                                       "objects", "schemas")
    g = grants.withColumnsRenamed({"grantee_principal_id": "role_principal_id", "permission_name": "permission"})
    columns = [*_KD, "role_principal_id", "schema_name", "object_name", "permission"]
    named = objects.select(*_KD, F.col("object_id").alias("major_id"), "schema_name", F.col("name").alias("object_name"))
    on_objects = g.filter("class_desc = 'OBJECT'").join(named, [*_KD, "major_id"]).select(*columns)
    whole = schemas.select(*_KD, F.col("schema_id").alias("major_id"), F.col("name").alias("schema_name"),
                           F.lit(None).cast("string").alias("object_name"))
    on_schemas = g.filter("class_desc = 'SCHEMA'").join(whole, [*_KD, "major_id"]).select(*columns)
    return access.effective_permissions(
        on_objects.union(on_schemas).union(access.owner_grants(schemas).select(*columns)),
        access.all_members(members, principals), principals, objects)


def orphaned_users(spark: SparkSession, root: str) -> DataFrame:
    """Database users without a login, with map or create advice."""
    return access.orphaned_users(*_t(spark, root, "db_principals", "logins"))


def login_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logins with hex sid, access, flags and server roles."""
    return access.login_audit(*_t(spark, root, "logins", "login_access"))


def encryption_status(spark: SparkSession, root: str) -> DataFrame:
    """Database encryption state decoded."""
    return access.encryption_status(*_t(spark, root, "encryption_keys", "databases"))


def valid_certificates(spark: SparkSession, root: str) -> DataFrame:
    """Dialog certificates of broker services valid at capture time."""
    return access.valid_certificates(*_t(spark, root, "broker_services", "certificates"))


def waiting_task_detail(spark: SparkSession, root: str) -> DataFrame:
    """Waiting tasks of user sessions with blocker, parallelism, node id, statement and plan."""
    return sessions.waiting_task_detail_full(*_t(spark, root, "waiting_tasks", "tasks", "sessions", "requests",
                                                 "memory_grants", "sql_texts", "query_plans"))


def task_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """User tasks per scheduler and state."""
    return tasks.task_state_counts(*_t(spark, root, "tasks", "sessions"))


def lock_blocking_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Waiters and blockers matched by lock address, with their statements."""
    return tasks.lock_blocking_pairs(*_t(spark, root, "locks", "waiting_tasks", "requests", "sessions", "sql_texts"))


def connection_counts_address(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per client address, program, host and login."""
    return tasks.connection_counts_address(*_t(spark, root, "sessions", "connections"))


def job_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Agent jobs with owner, category, schedules and status."""
    return tasks.job_catalog(*_t(spark, root, "jobs", "job_schedules", "schedules", "job_categories", "job_activity"))


def counter_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Memory and buffer counters with low-memory flags and memory settings."""
    found = counters.counter_metrics(read_table(spark, root, "perf_counters"))
    return found.unionByName(counters.memory_state(*_t(spark, root, "memory", "configurations")))


def compliance_audit(spark: SparkSession, root: str) -> DataFrame:
    """Settings, databases and files that break the checklist now, and since when."""
    return health.compliance_audit(*_t(spark, root, "configurations", "databases", "files", "captures"))


def fragmentation_plan_all_databases(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild or reorganize advice for indexes of any size, vendor objects left out."""
    return fragmentation_plan(spark, root, "all_databases")


def fragmentation_plan_report(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild or reorganize advice for large indexes, the worst first."""
    return fragmentation_plan(spark, root, "report")


def index_activity_writes(spark: SparkSession, root: str) -> DataFrame:
    """Index reads, writes and last use, most written first."""
    return indexes.index_activity(*_t(spark, root, "index_usage", "indexes", "objects"), by="writes")


def _list_sql(name: str, holder: str = "captures", keys: str = "server_id, captured_at") -> str:
    """A common table expression with the records of one list."""
    return f"{name}_ AS (SELECT DISTINCT * FROM (SELECT {keys}, unnest({name}, recursive := true) FROM {holder}))"


TASK_STATE_COUNTS_SQL = f"""
WITH {_list_sql("tasks")}
SELECT server_id, captured_at, scheduler_id, task_state, count(*) AS task_count
FROM tasks_ t SEMI JOIN (SELECT * FROM sessions WHERE is_user_process) s USING (server_id, captured_at, session_id)
GROUP BY ALL
"""

CONNECTION_COUNTS_ADDRESS_SQL = f"""
WITH {_list_sql("connections")}
SELECT server_id, captured_at, client_net_address, program_name, host_name, login_name, count(*) AS connections
FROM sessions JOIN connections_ USING (server_id, captured_at, session_id) GROUP BY ALL
"""

JOB_CATALOG_SQL = f"""
WITH {_list_sql("jobs", "agents", "server_id")}, {_list_sql("job_schedules", "agents", "server_id")},
{_list_sql("schedules", "agents", "server_id")}, {_list_sql("job_categories", "agents", "server_id")}, {_list_sql("job_activity")},
a AS (SELECT * FROM job_activity_ QUALIFY row_number() OVER (PARTITION BY server_id, job_id ORDER BY captured_at DESC) = 1)
SELECT j.server_id, j.job_id, j.name AS job_name, j.enabled AS job_enabled, j.owner_name, c.name AS category,
       s.name AS schedule_name, s.enabled AS schedule_enabled, s.freq_type, s.freq_interval, s.active_start_time,
       a.run_requested_date AS last_requested_at,
       CASE WHEN a.run_requested_date IS NULL AND a.stop_execution_date IS NULL THEN 'Idle'
            WHEN a.stop_execution_date IS NULL THEN 'Running'
            WHEN a.run_requested_date IS NOT NULL THEN 'Completed' END AS status
FROM jobs_ j LEFT JOIN job_categories_ c USING (server_id, category_id) LEFT JOIN job_schedules_ js USING (server_id, job_id)
LEFT JOIN schedules_ s ON s.server_id = j.server_id AND s.schedule_id = js.schedule_id
LEFT JOIN a ON a.server_id = j.server_id AND a.job_id = j.job_id
"""

_BREACHES_SQL = f"""
{_list_sql("configurations")}, {_list_sql("databases")},
b AS (SELECT server_id, captured_at, name AS rule, 0 AS database_id, 0 AS file_id, name AS subject,
             CAST(value_in_use AS VARCHAR) AS found
      FROM configurations_ WHERE (name IN ('backup compression default', 'optimize for ad hoc workloads') AND value_in_use <> 1)
                              OR (name IN ('lightweight pooling', 'priority boost') AND value_in_use <> 0)
      UNION SELECT server_id, captured_at, 'page_verify', database_id, 0, name, page_verify_option_desc FROM databases_
      WHERE page_verify_option_desc <> 'CHECKSUM'
      UNION SELECT server_id, captured_at, 'auto_shrink', database_id, 0, name, 'true' FROM databases_ WHERE is_auto_shrink_on
      UNION SELECT server_id, captured_at, 'auto_close', database_id, 0, name, 'true' FROM databases_ WHERE is_auto_close_on
      UNION SELECT server_id, captured_at, 'percent_growth', database_id, file_id, name, CAST(growth AS VARCHAR) FROM files
      WHERE is_percent_growth AND (database_id = 2 OR (database_id > 4 AND database_id <> 32767)))"""

COMPLIANCE_AUDIT_SQL = f"""
WITH {_BREACHES_SQL},
k AS (SELECT DISTINCT server_id, captured_at FROM captures),
now AS (SELECT b.* FROM b JOIN (SELECT server_id, max(captured_at) AS captured_at FROM k GROUP BY ALL)
        USING (server_id, captured_at)),
clean AS (SELECT n.server_id, n.rule, n.database_id, n.file_id, max(k.captured_at) AS at FROM now n JOIN k USING (server_id)
          WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.server_id = n.server_id AND b.captured_at = k.captured_at
                              AND b.rule = n.rule AND b.database_id = n.database_id AND b.file_id = n.file_id)
          GROUP BY ALL)
SELECT n.server_id, n.rule, n.database_id, n.file_id, n.subject, n.found,
       (SELECT min(k.captured_at) FROM k WHERE k.server_id = n.server_id AND (c.at IS NULL OR k.captured_at > c.at)) AS since
FROM now n LEFT JOIN clean c USING (server_id, rule, database_id, file_id)
"""
