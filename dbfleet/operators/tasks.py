"""Tasks, locks and connections of a capture, from the servers' own lists of them.

Every table holds one row per server, capture and record; joins run within a capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbfleet.functions.exprs import K, utf16_substring


def task_state_counts(tasks: DataFrame, sessions: DataFrame) -> DataFrame:
    """User tasks per scheduler and state at each capture."""
    users = sessions.where("is_user_process").select(*K, "session_id")
    return (tasks.join(users, [*K, "session_id"], "left_semi")
            .groupBy(*K, "scheduler_id", "task_state").agg(F.count(F.lit(1)).alias("task_count")))


def lock_blocking_pairs(locks: DataFrame, waiting_tasks: DataFrame, requests: DataFrame, sessions: DataFrame,
                        sql_texts: DataFrame) -> DataFrame:
    """Each lock that a task waits for, with the waiting statement and the blocker's batch.

    A task waits for the lock whose owner address is the task's resource address.  The
    waiter's statement is cut out of its batch; a blocker that runs nothing shows the last
    batch of its session.  Texts that were not captured are NULL."""
    waits = waiting_tasks.where("resource_address is not null").select(
        *K, F.col("resource_address").alias("lock_owner_address"), "wait_type", "wait_duration_ms", "blocking_session_id")
    text = sql_texts.select(*K, F.col("handle").alias("sql_handle"), "text")
    statement = utf16_substring("text", "statement_start_offset", "statement_end_offset")
    waiters = requests.join(text, [*K, "sql_handle"], "left").select(
        *K, F.col("session_id").alias("request_session_id"), F.col("text").alias("waiter_batch"),
        statement.alias("waiter_statement"))
    blockers = sessions.join(text, [*K, "sql_handle"], "left").select(
        *K, F.col("session_id").alias("blocking_session_id"), F.col("text").alias("blocker_batch"))
    return (locks.join(waits, [*K, "lock_owner_address"])
            .join(waiters, [*K, "request_session_id"], "left").join(blockers, [*K, "blocking_session_id"], "left")
            .select(*K, F.col("request_session_id").alias("waiter_session_id"), "blocking_session_id", "resource_type",
                    "resource_database_id", "resource_associated_entity_id", "request_mode", "wait_type",
                    "wait_duration_ms", "waiter_batch", "waiter_statement", "blocker_batch"))


def connection_counts_address(sessions: DataFrame, connections: DataFrame) -> DataFrame:
    """Sessions per client address, program, host and login at each capture."""
    return (sessions.join(connections.select(*K, "session_id", "client_net_address"), [*K, "session_id"])
            .groupBy(*K, "client_net_address", "program_name", "host_name", "login_name")
            .agg(F.count(F.lit(1)).alias("connections")))


def job_status(requested: Column, stopped: Column) -> Column:
    """Idle before the first request, Running until it stops, then Completed."""
    return (F.when(requested.isNull() & stopped.isNull(), "Idle").when(stopped.isNull(), "Running")
            .when(requested.isNotNull(), "Completed"))


def job_catalog(jobs: DataFrame, job_schedules: DataFrame, schedules: DataFrame, job_categories: DataFrame,
                job_activity: DataFrame) -> DataFrame:
    """Agent jobs with owner, category, schedule and their status at the last capture that
    lists them.  A job with several schedules gives a row for each; owner, category and
    schedule are NULL where they are unknown."""
    named = lambda df, key, prefix, *more: df.select("server_id", key, F.col("name").alias(prefix), *more)
    last = job_activity.groupBy("server_id", "job_id").agg(
        F.max(F.struct("captured_at", "run_requested_date", "stop_execution_date")).alias("_last"))
    return (jobs.withColumnsRenamed({"name": "job_name", "enabled": "job_enabled"})
            .join(named(job_categories, "category_id", "category"), ["server_id", "category_id"], "left")
            .join(job_schedules, ["server_id", "job_id"], "left")
            .join(named(schedules, "schedule_id", "schedule_name", F.col("enabled").alias("schedule_enabled"), "freq_type",
                        "freq_interval", "active_start_time"), ["server_id", "schedule_id"], "left")
            .join(last, ["server_id", "job_id"], "left")
            .select("server_id", "job_id", "job_name", "job_enabled", "owner_name", "category", "schedule_name",
                    "schedule_enabled", "freq_type", "freq_interval", "active_start_time",
                    F.col("_last.run_requested_date").alias("last_requested_at"),
                    job_status(F.col("_last.run_requested_date"), F.col("_last.stop_execution_date")).alias("status")))
