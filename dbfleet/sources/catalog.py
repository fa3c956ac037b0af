"""Declared schemas of the collected telemetry and staff tables, and their reader.

Tables are folders (or single files) of Parquet named ``<root>/<name>.parquet``.
They are read with the declared schema, so no footer inference runs over a large
table and a column whose type drifts fails loudly instead of silently widening.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql import types as T

L, S, B, I = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType()
TS, D = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAFF_VALUE_COLUMNS = (
    "first_name", "last_name", "email", "phone", "birth_date", "join_date",
    "card_number", "salary", "department_id", "leave_days",
)

SCHEMAS: dict[str, T.StructType] = {
    "wait_stats": _schema(
        ("server_id", L), ("captured_at", TS), ("wait_type", S), ("waiting_tasks_count", L),
        ("wait_time_ms", L), ("signal_wait_time_ms", L), ("max_wait_time_ms", L)),
    "query_stats": _schema(
        ("server_id", L), ("captured_at", TS), ("sql_handle", S), ("plan_handle", S),
        ("statement_start_offset", L), ("statement_end_offset", L), ("creation_time", TS),
        ("last_execution_time", TS), ("execution_count", L), ("total_worker_time", L),
        ("min_worker_time", L), ("max_worker_time", L), ("total_elapsed_time", L),
        ("last_elapsed_time", L), ("min_elapsed_time", L), ("max_elapsed_time", L),
        ("total_rows", L), ("last_rows", L), ("total_logical_reads", L),
        ("total_logical_writes", L), ("total_physical_reads", L)),
    "sql_texts": _schema(
        ("server_id", L), ("captured_at", TS), ("handle", S), ("database_id", L),
        ("object_id", L), ("text", S)),
    "sessions": _schema(
        ("server_id", L), ("captured_at", TS), ("session_id", L), ("blocked", L),
        ("database_id", L), ("login_name", S), ("host_name", S), ("program_name", S),
        ("status", S), ("cmd", S), ("last_wait_type", S), ("nt_domain", S), ("open_tran", L),
        ("login_time", TS), ("last_batch", TS), ("sql_handle", S), ("is_user_process", B),
        ("is_collector", B)),
    "files": _schema(
        ("server_id", L), ("captured_at", TS), ("database_id", L), ("file_id", L), ("name", S),
        ("physical_name", S), ("type_desc", S), ("state_desc", S), ("size", L),
        ("used_pages", L), ("growth", L), ("is_percent_growth", B), ("data_space_id", L)),
    "file_io": _schema(
        ("server_id", L), ("captured_at", TS), ("database_id", L), ("file_id", L),
        ("num_of_reads", L), ("num_of_writes", L), ("num_of_bytes_read", L),
        ("num_of_bytes_written", L), ("io_stall_read_ms", L), ("io_stall_write_ms", L),
        ("io_stall", L), ("size_on_disk_bytes", L)),
    "perf_counters": _schema(
        ("server_id", L), ("captured_at", TS), ("object_name", S), ("counter_name", S),
        ("instance_name", S), ("cntr_value", L), ("cntr_type", L)),
    "error_log": _schema(
        ("server_id", L), ("archive", L), ("log_date", TS), ("process_info", S), ("log_text", S)),
    "backups": _schema(
        ("server_id", L), ("backup_set_id", L), ("database_name", S), ("type", S),
        ("backup_start_date", TS), ("backup_finish_date", TS), ("backup_size", L),
        ("compressed_backup_size", L), ("is_copy_only", B), ("physical_device_name", S)),
    "job_history": _schema(
        ("server_id", L), ("instance_id", L), ("job_id", S), ("job_name", S), ("step_id", L),
        ("step_name", S), ("message", S), ("run_status", L), ("run_date", I), ("run_time", I),
        ("run_duration", I)),
    "staff": _schema(
        ("staff_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
        ("birth_date", D), ("join_date", D), ("card_number", S), ("salary", T.DecimalType(10, 2)),
        ("department_id", L), ("leave_days", I), ("manager_id", L), ("modified_at", TS)),
    "staff_changes": _schema(
        ("change_seq", L), ("staff_id", L), ("op", S), ("changed_at", TS), ("first_name", S),
        ("last_name", S), ("email", S), ("phone", S), ("birth_date", D), ("join_date", D),
        ("card_number", S), ("salary", T.DecimalType(10, 2)), ("department_id", L),
        ("leave_days", I)),
}


#: Tables whose rows hold lists of records, with the names of the lists.
RECORD_LISTS = {
    "captures": ("connections", "requests", "memory_grants", "tasks", "waiting_tasks", "locks", "instances", "memory",
                 "services", "memory_clerks", "task_queues", "configurations", "databases", "query_plans",
                 "ring_buffers", "job_activity"),
    "catalogs": ("log_segments", "encryption_keys", "objects", "indexes", "index_usage", "partitions",
                 "index_physical", "index_operations", "statistics", "allocation_units", "buffer_pages",
                 "missing_index_details", "missing_index_groups", "missing_index_stats", "schemas", "certificates",
                 "broker_services"),
    "principals": ("logins", "login_access", "db_principals", "role_members", "grants"),
    "agents": ("jobs", "job_schedules", "schedules", "job_categories"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table root with its declared schema (any other Parquet
    table is read with the schema stored in its files)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The table under ``path``, or None before its first write; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_records(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The records of one list, as rows with the server (and capture time, if any)
    of the row that holds them.  Only this list is read from the files; records of
    a row that was delivered twice count once."""
    holder = next(table for table, lists in RECORD_LISTS.items() if name in lists)
    keys = ["server_id"] if holder == "agents" else ["server_id", "captured_at"]
    return read_table(spark, root, holder).select(*keys, F.inline(name)).distinct()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = 1,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read a table of a table root as a stream of its Parquet files, with its declared
    schema or the given one.

    A table stored as a folder is streamed file by file.  A table stored as a
    single file is streamed from its folder with a file-name filter, since a
    file stream source watches folders.
    """
    path = table_path(root, name)
    reader: DataStreamReader = (spark.readStream.schema(schema or SCHEMAS[name])
                                .option("maxFilesPerTrigger", max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)
