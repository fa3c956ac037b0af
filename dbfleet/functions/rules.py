"""Fixed rule data: benign wait types, thresholds and counter choices.

These values must match the server's own diagnostic scripts for the reports to
agree with them, so they are kept here as plain data, in alphabetical order.
"""

from __future__ import annotations

# Idle and background wait types that the wait-statistics lab scripts ignore
# (25 names).
BENIGN_WAITS_LAB = (
    "BROKER_EVENTHANDLER", "BROKER_TASK_STOP", "BROKER_TO_FLUSH", "CHECKPOINT_QUEUE",
    "CLR_AUTO_EVENT", "CLR_MANUAL_EVENT", "CLR_SEMAPHORE", "DIRTY_PAGE_POLL",
    "DISPATCHER_QUEUE_SEMAPHORE", "FT_IFTSHC_MUTEX", "FT_IFTS_SCHEDULER_IDLE_WAIT",
    "HADR_FILESTREAM_IOMGR_IOCOMPLETION", "LAZYWRITER_SLEEP", "LOGMGR_QUEUE",
    "REQUEST_FOR_DEADLOCK_SEARCH", "RESOURCE_QUEUE", "SLEEP_SYSTEMTASK", "SLEEP_TASK",
    "SQLTRACE_BUFFER_FLUSH", "SQLTRACE_INCREMENTAL_FLUSH_SLEEP", "TRACEWRITE", "WAITFOR",
    "XE_DISPATCHER_JOIN", "XE_DISPATCHER_WAIT", "XE_TIMER_EVENT",
)

# Idle wait types ignored by the top-ten resource wait script (26 names).
BENIGN_WAITS_TOP10 = (
    "BROKER_EVENTHANDLER", "BROKER_TASK_STOP", "BROKER_TO_FLUSH", "CHECKPOINT_QUEUE",
    "CLR_AUTO_EVENT", "CLR_MANUAL_EVENT", "CLR_SEMAPHORE", "DIRTY_PAGE_POLL",
    "DISPATCHER_QUEUE_SEMAPHORE", "FT_IFTSHC_MUTEX", "FT_IFTS_SCHEDULER_IDLE_WAIT",
    "HADR_FILESTREAM_IOMGR_IOCOMPLETION", "LAZYWRITER_SLEEP", "LOGMGR_QUEUE",
    "REQUEST_FOR_DEADLOCK_SEARCH", "RESOURCE_QUEUE", "SLEEP_SYSTEMTASK", "SLEEP_TASK",
    "SP_SERVER_DIAGNOSTICS_SLEEP", "SQLTRACE_BUFFER_FLUSH", "SQLTRACE_INCREMENTAL_FLUSH_SLEEP",
    "TRACEWRITE", "WAITFOR", "XE_DISPATCHER_JOIN", "XE_DISPATCHER_WAIT", "XE_TIMER_EVENT",
)

# Idle wait types ignored by the diagnostic top-waits query (60 names).
BENIGN_WAITS_DIAGNOSTIC = (
    "BROKER_EVENTHANDLER", "BROKER_RECEIVE_WAITFOR", "BROKER_TASK_STOP", "BROKER_TO_FLUSH",
    "BROKER_TRANSMITTER", "CHECKPOINT_QUEUE", "CHKPT", "CLR_AUTO_EVENT", "CLR_MANUAL_EVENT",
    "CLR_SEMAPHORE", "DBMIRRORING_CMD", "DBMIRROR_DBM_EVENT", "DBMIRROR_EVENTS_QUEUE",
    "DBMIRROR_WORKER_QUEUE", "DIRTY_PAGE_POLL", "DISPATCHER_QUEUE_SEMAPHORE", "EXECSYNC",
    "FSAGENT", "FT_IFTSHC_MUTEX", "FT_IFTS_SCHEDULER_IDLE_WAIT", "HADR_CLUSAPI_CALL",
    "HADR_FILESTREAM_IOMGR_IOCOMPLETION", "HADR_LOGCAPTURE_WAIT", "HADR_NOTIFICATION_DEQUEUE",
    "HADR_TIMER_TASK", "HADR_WORK_QUEUE", "KSOURCE_WAKEUP", "LAZYWRITER_SLEEP", "LOGMGR_QUEUE",
    "ONDEMAND_TASK_QUEUE", "PWAIT_ALL_COMPONENTS_INITIALIZED",
    "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP", "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP",
    "REQUEST_FOR_DEADLOCK_SEARCH", "RESOURCE_QUEUE", "SERVER_IDLE_CHECK", "SLEEP_BPOOL_FLUSH",
    "SLEEP_DBSTARTUP", "SLEEP_DCOMSTARTUP", "SLEEP_MASTERDBREADY", "SLEEP_MASTERMDREADY",
    "SLEEP_MASTERUPGRADED", "SLEEP_MSDBSTARTUP", "SLEEP_SYSTEMTASK", "SLEEP_TASK",
    "SLEEP_TEMPDBSTARTUP", "SNI_HTTP_ACCEPT", "SP_SERVER_DIAGNOSTICS_SLEEP",
    "SQLTRACE_BUFFER_FLUSH", "SQLTRACE_INCREMENTAL_FLUSH_SLEEP", "SQLTRACE_WAIT_ENTRIES",
    "WAITFOR", "WAITFOR_TASKSHUTDOWN", "WAIT_FOR_RESULTS", "WAIT_XTP_CKPT_CLOSE",
    "WAIT_XTP_HOST_WAIT", "WAIT_XTP_OFFLINE_CKPT_NEW_LOG", "XE_DISPATCHER_JOIN",
    "XE_DISPATCHER_WAIT", "XE_TIMER_EVENT",
)

# Database ids: tempdb, the other system databases, and the resource database.
TEMPDB_ID = 2
SYSTEM_DATABASE_IDS = (1, 2, 3, 4)
RESOURCE_DATABASE_ID = 32767

# Health check thresholds; every breach is a strict "value > threshold".
HEALTH_THRESHOLDS = {
    "signal_wait_pct": 25,
    "temp_file_pct_full": 80,
    "log_used_pct": 80,
    "drive_latency_ms": 25,
}

# Agent job steps name their session's program like this, followed by the job id
# as 0x and 32 hex digits.
JOB_STEP_PROGRAM_PREFIX = "SQLAgent - TSQL JobStep (Job 0x"

# Server roles reported by the login audit.
SERVER_ROLES = (
    "sysadmin", "securityadmin", "serveradmin", "setupadmin",
    "processadmin", "diskadmin", "dbcreator", "bulkadmin",
)

# Database encryption states 0 to 6.
ENCRYPTION_STATES = (
    "No Encryption", "Unencrypted", "Encryption in Progress", "Encrypted",
    "Key Change in Progress", "Decryption in Progress", "Protection Changes in Progress",
)

# Wait categories, following the categories the server's query store publishes
# for its wait statistics.  A name ending in "%" is a prefix; exact names are
# listed before prefixes and the first matching rule wins, so for instance
# BROKER_RECEIVE_WAITFOR is a user wait and not a broker wait.  Benign types that no
# published rule names are idle; types that match no rule fall in "Other".
WAIT_CATEGORY_RULES = (
    ("SOS_SCHEDULER_YIELD", "CPU"),
    ("THREADPOOL", "Worker Thread"),
    ("RESOURCE_SEMAPHORE_QUERY_COMPILE", "Compilation"),
    ("TRANSACTION_MUTEX", "Transaction"),
    ("LAZYWRITER_SLEEP", "Idle"),
    ("SQLTRACE_BUFFER_FLUSH", "Idle"),
    ("SQLTRACE_INCREMENTAL_FLUSH_SLEEP", "Idle"),
    ("SQLTRACE_WAIT_ENTRIES", "Idle"),
    ("FT_IFTS_SCHEDULER_IDLE_WAIT", "Idle"),
    ("XE_DISPATCHER_WAIT", "Idle"),
    ("REQUEST_FOR_DEADLOCK_SEARCH", "Idle"),
    ("LOGMGR_QUEUE", "Idle"),
    ("ONDEMAND_TASK_QUEUE", "Idle"),
    ("CHECKPOINT_QUEUE", "Idle"),
    ("XE_TIMER_EVENT", "Idle"),
    ("LOGMGR", "Tran Log IO"),
    ("LOGBUFFER", "Tran Log IO"),
    ("LOGMGR_RESERVE_APPEND", "Tran Log IO"),
    ("LOGMGR_FLUSH", "Tran Log IO"),
    ("LOGMGR_PMM_LOG", "Tran Log IO"),
    ("CHKPT", "Tran Log IO"),
    ("WRITELOG", "Tran Log IO"),
    ("ASYNC_NETWORK_IO", "Network IO"),
    ("NET_WAITFOR_PACKET", "Network IO"),
    ("PROXY_NETWORK_IO", "Network IO"),
    ("EXTERNAL_SCRIPT_NETWORK_IOF", "Network IO"),
    ("CXPACKET", "Parallelism"),
    ("EXCHANGE", "Parallelism"),
    ("RESOURCE_SEMAPHORE", "Memory"),
    ("CMEMTHREAD", "Memory"),
    ("CMEMPARTITIONED", "Memory"),
    ("EE_PMOLOCK", "Memory"),
    ("MEMORY_ALLOCATION_EXT", "Memory"),
    ("RESERVED_MEMORY_ALLOCATION_EXT", "Memory"),
    ("MEMORY_GRANT_UPDATE", "Memory"),
    ("WAITFOR", "User Wait"),
    ("WAIT_FOR_RESULTS", "User Wait"),
    ("BROKER_RECEIVE_WAITFOR", "User Wait"),
    ("TRACEWRITE", "Tracing"),
    ("SQLTRACE_LOCK", "Tracing"),
    ("SQLTRACE_FILE_BUFFER", "Tracing"),
    ("SQLTRACE_FILE_WRITE_IO_COMPLETION", "Tracing"),
    ("SQLTRACE_FILE_READ_IO_COMPLETION", "Tracing"),
    ("SQLTRACE_PENDING_BUFFER_WRITERS", "Tracing"),
    ("SQLTRACE_SHUTDOWN", "Tracing"),
    ("QUERY_TRACEOUT", "Tracing"),
    ("TRACE_EVTNOTIFF", "Tracing"),
    ("FT_RESTART_CRAWL", "Full Text Search"),
    ("FULLTEXT GATHERER", "Full Text Search"),
    ("MSSEARCH", "Full Text Search"),
    ("FT_METADATA_MUTEX", "Full Text Search"),
    ("FT_IFTSHC_MUTEX", "Full Text Search"),
    ("FT_IFTSISM_MUTEX", "Full Text Search"),
    ("FT_IFTS_RWLOCK", "Full Text Search"),
    ("FT_COMPROWSET_RWLOCK", "Full Text Search"),
    ("FT_MASTER_MERGE", "Full Text Search"),
    ("FT_PROPERTYLIST_CACHE", "Full Text Search"),
    ("FT_MASTER_MERGE_COORDINATOR", "Full Text Search"),
    ("PWAIT_RESOURCE_SEMAPHORE_FT_PARALLEL_QUERY_SYNC", "Full Text Search"),
    ("ASYNC_IO_COMPLETION", "Other Disk IO"),
    ("IO_COMPLETION", "Other Disk IO"),
    ("BACKUPIO", "Other Disk IO"),
    ("WRITE_COMPLETION", "Other Disk IO"),
    ("IO_QUEUE_LIMIT", "Other Disk IO"),
    ("IO_RETRY", "Other Disk IO"),
    ("REPLICA_WRITES", "Replication"),
    ("FCB_REPLICA_WRITE", "Replication"),
    ("FCB_REPLICA_READ", "Replication"),
    ("PWAIT_HADRSIM", "Replication"),
    ("LOG_RATE_GOVERNOR", "Log Rate Governor"),
    ("POOL_LOG_RATE_GOVERNOR", "Log Rate Governor"),
    ("HADR_THROTTLE_LOG_RATE_GOVERNOR", "Log Rate Governor"),
    ("INSTANCE_LOG_RATE_GOVERNOR", "Log Rate Governor"),
    ("LCK_M_%", "Lock"),
    ("LATCH_%", "Latch"),
    ("PAGELATCH_%", "Buffer Latch"),
    ("PAGEIOLATCH_%", "Buffer IO"),
    ("CLR%", "SQL CLR"),
    ("SQLCLR%", "SQL CLR"),
    ("DBMIRROR%", "Mirroring"),
    ("XACT%", "Transaction"),
    ("DTC%", "Transaction"),
    ("TRAN_MARKLATCH_%", "Transaction"),
    ("MSQL_XACT_%", "Transaction"),
    ("SLEEP_%", "Idle"),
    ("PREEMPTIVE_%", "Preemptive"),
    ("BROKER_%", "Service Broker"),
    ("HT%", "Parallelism"),
    ("BMP%", "Parallelism"),
    ("BP%", "Parallelism"),
    ("SE_REPL_%", "Replication"),
    ("REPL_%", "Replication"),
    ("HADR_%", "Replication"),
    ("PWAIT_HADR_%", "Replication"),
    *((name, "Idle") for name in BENIGN_WAITS_DIAGNOSTIC),
)
