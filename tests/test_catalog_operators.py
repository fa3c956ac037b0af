"""Operators over catalog views the collected tables do not include yet, on
small rows built here (all names and ids are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from dbfleet.operators import access, indexes, inventory
from dbfleet.session import shared_dir

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
K = "server_id bigint, captured_at timestamp_ntz"
KD = f"{K}, database_id bigint"


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cpu_history_parses_monitor_records(spark):
    rec = ('<Record id="{i}"><SchedulerMonitorEvent><SystemHealth>{body}</SystemHealth>'
           '</SchedulerMonitorEvent></Record>')
    rb = spark.createDataFrame(
        [(1, T0, "RING_BUFFER_SCHEDULER_MONITOR", 9000,
          rec.format(i=7, body="<ProcessUtilization>20</ProcessUtilization><SystemIdle>70</SystemIdle>")),
         (1, T0, "RING_BUFFER_SCHEDULER_MONITOR", 9500,
          rec.format(i=8, body="<ProcessUtilization>5</ProcessUtilization>")),
         (1, T0, "RING_BUFFER_OTHER", 9500, "<Record id=\"9\"/>")],
        f"{K}, ring_buffer_type string, timestamp bigint, record string")
    inst = spark.createDataFrame([(1, T0, 30_000_000, 10_000)], f"{K}, cpu_ticks bigint, ms_ticks bigint")
    got = {r["record_id"]: r for r in inventory.cpu_history(rb, inst, "recent").collect()}
    assert (got[7]["sql_cpu_pct"], got[7]["idle_pct"], got[7]["other_cpu_pct"]) == (20, 70, 10)
    assert got[8]["idle_pct"] is None and got[8]["other_cpu_pct"] is None
    assert got[7]["event_time"] == T0 - dt.timedelta(milliseconds=1000)
    assert got[7]["rank"] == 2 and got[8]["rank"] == 1


def test_task_queue_load_truncates(spark):
    q = spark.createDataFrame([(1, T0, 0, 1, 1, 1), (1, T0, 1, 2, 2, 2), (1, T0, 255, 90, 90, 90)],
                              f"{K}, scheduler_id bigint, current_tasks_count bigint, runnable_tasks_count bigint, "
                              "pending_disk_io_count bigint")
    r = inventory.task_queue_load(q).first()
    assert (r["avg_current_tasks"], r["avg_runnable_tasks"], r["avg_pending_io"]) == (1, 1, 1)


def test_memory_summary_has_eleven_parameters(spark):
    m = spark.createDataFrame(
        [(1, T0, 8 * 1048576, 2 * 1048576, 4 * 1048576, 1048576, "Available physical memory is high",
          3 * 1048576, 0, 5 * 1048576, 7 * 1048576, 42)],
        f"{K}, total_physical_memory_kb bigint, available_physical_memory_kb bigint, total_page_file_kb bigint, "
        "available_page_file_kb bigint, system_memory_state_desc string, physical_memory_in_use_kb bigint, "
        "locked_page_allocations_kb bigint, virtual_address_space_committed_kb bigint, "
        "available_commit_limit_kb bigint, page_fault_count bigint")
    long = {r["parameter"]: r["value"] for r in inventory.memory_summary(m).collect()}
    assert len(long) == 11 and long["memory_used_pct"] == "75.00" and long["process_memory_gb"] == "3.00"
    assert long["physical_memory_mb"] == "8192"


def test_fragmentation_thresholds(spark):
    phys = spark.createDataFrame(
        [(1, T0, 5, 100 + i, 1, "CLUSTERED INDEX", f, 3, 11) for i, f in enumerate([4.9, 5.0, 29.9, 30.0])],
        f"{KD}, object_id bigint, index_id bigint, index_type_desc string, avg_fragmentation_in_percent double, "
        "fragment_count bigint, page_count bigint")
    objs = spark.createDataFrame([(1, T0, 5, 100 + i, f"t{i}", "dbo", "U", False) for i in range(4)],
                                 f"{KD}, object_id bigint, name string, schema_name string, type string, "
                                 "is_ms_shipped boolean")
    idx = spark.createDataFrame([(1, T0, 5, 100 + i, 1, f"ix{i}") for i in range(4)],
                                f"{KD}, object_id bigint, index_id bigint, name string")
    got = _rows(indexes.fragmentation_plan(phys, idx, objs), "table_name", "action")
    assert got == [("t1", "REORGANIZE"), ("t2", "REORGANIZE"), ("t3", "REBUILD")]
    assert indexes.fragmentation_plan(phys, idx, objs, "report").count() == 0


def test_write_heavy_and_activity(spark):
    use = spark.createDataFrame([(1, T0, 5, 100, 2, 1, 1, 0, 10, T0, None, None, T0),
                                 (1, T0, 5, 100, 3, 9, 0, 0, 2, T0, None, None, T0)],
                                f"{KD}, object_id bigint, index_id bigint, user_seeks bigint, user_scans bigint, "
                                "user_lookups bigint, user_updates bigint, last_user_seek timestamp_ntz, "
                                "last_user_scan timestamp_ntz, last_user_lookup timestamp_ntz, "
                                "last_user_update timestamp_ntz")
    idx = spark.createDataFrame([(1, T0, 5, 100, 2, "ix_a", "NONCLUSTERED", 0),
                                 (1, T0, 5, 100, 3, "ix_b", "NONCLUSTERED", 80)],
                                f"{KD}, object_id bigint, index_id bigint, name string, type_desc string, "
                                "fill_factor bigint")
    objs = spark.createDataFrame([(1, T0, 5, 100, "orders", "dbo", "U")],
                                 f"{KD}, object_id bigint, name string, schema_name string, type string")
    heavy = indexes.write_heavy_indexes(use, idx, objs).collect()
    assert [(r["index_name"], r["difference"]) for r in heavy] == [("ix_a", 8)]
    reads = indexes.index_activity(use, idx, objs, "reads").orderBy("rank").collect()
    assert [r["index_name"] for r in reads] == ["ix_b", "ix_a"]


def test_missing_index_advantage_and_rows(spark):
    st = spark.createDataFrame([(1, T0, 11, 100, 3, 2.5, 80.0, T0)],
                               f"{K}, group_handle bigint, user_seeks bigint, unique_compiles bigint, "
                               "avg_total_user_cost double, avg_user_impact double, last_user_seek timestamp_ntz")
    gr = spark.createDataFrame([(1, T0, 11, 21)], f"{K}, index_group_handle bigint, index_handle bigint")
    de = spark.createDataFrame([(1, T0, 21, 5, 100, "[db].[dbo].[orders]", "[a]", None, "[b]")],
                               f"{K}, index_handle bigint, database_id bigint, object_id bigint, statement string, "
                               "equality_columns string, inequality_columns string, included_columns string")
    parts = spark.createDataFrame([(1, T0, 5, 100, 1, 7, 500, 0, "NONE"), (1, T0, 5, 100, 1, 8, 500, 0, "NONE")],
                                  f"{KD}, object_id bigint, index_id bigint, hobt_id bigint, rows bigint, "
                                  "used_page_count bigint, data_compression_desc string")
    r = indexes.missing_index_ranking(st, gr, de, parts).collect()
    assert len(r) == 1 and r[0]["index_advantage"] == Decimal("200.00") and r[0]["table_rows"] == 1000


def test_table_sizes_skip_system_patterns(spark):
    objs = spark.createDataFrame([(1, T0, 5, 1, "orders", "dbo"), (1, T0, 5, 2, "sysrowsets", "sys"),
                                  (1, T0, 5, 3, "queue_x", "dbo"), (1, T0, 5, 4, "queuex", "dbo")],
                                 f"{KD}, object_id bigint, name string, schema_name string")
    parts = spark.createDataFrame([(1, T0, 5, i, 1, 10, "PAGE") for i in range(1, 5)],
                                  f"{KD}, object_id bigint, index_id bigint, rows bigint, data_compression_desc string")
    # "queue_%" matches any one character after "queue", so "queuex" is skipped too
    assert _rows(indexes.table_sizes(parts, objs), "table_name", "row_count") == [("orders", 10)]


def test_buffer_share_and_by_object(spark):
    pages = spark.createDataFrame([(1, T0, 5, 70)] * 3 + [(1, T0, 6, 71)] + [(1, T0, 32767, 1)],
                                  f"{KD}, allocation_unit_id bigint")
    share = {r["database_id"]: r for r in indexes.buffer_share_by_database(pages).collect()}
    assert set(share) == {5, 6} and share[5]["rank"] == 1 and share[5]["cached_mb"] == Decimal("0.02")
    au = spark.createDataFrame([(1, T0, 5, 70, 700)], f"{KD}, allocation_unit_id bigint, container_id bigint")
    parts = spark.createDataFrame([(1, T0, 5, 200, 1, 700, 42, "ROW")],
                                  f"{KD}, object_id bigint, index_id bigint, hobt_id bigint, rows bigint, "
                                  "data_compression_desc string")
    r = indexes.buffer_by_object(pages, au, parts).collect()
    assert [(x["object_id"], x["cached_pages"], x["rows"]) for x in r] == [(200, 3, 42)]


def test_statistics_views_and_lock_hotspots(spark):
    objs = spark.createDataFrame([(1, T0, 5, 200, "orders", "dbo", "U"), (1, T0, 5, 3, "sysx", "sys", "S")],
                                 f"{KD}, object_id bigint, name string, schema_name string, type string")
    stats = spark.createDataFrame([(1, T0, 5, 200, 1, "pk", 5, 10, 10, T0, False, False, False),
                                   (1, T0, 5, 3, 1, "s", 9, 10, 10, T0, False, False, False)],
                                  f"{KD}, object_id bigint, stats_id bigint, name string, modification_counter bigint, "
                                  "rows bigint, rows_sampled bigint, last_updated timestamp_ntz, auto_created boolean, "
                                  "user_created boolean, no_recompute boolean")
    assert _rows(indexes.volatile_statistics(objs, stats), "table_name", "modification_counter") == [("orders", 5)]
    idx = spark.createDataFrame([(1, T0, 5, 200, 1, "pk")], f"{KD}, object_id bigint, index_id bigint, name string")
    parts = spark.createDataFrame([(1, T0, 5, 200, 1, 10)], f"{KD}, object_id bigint, index_id bigint, rows bigint")
    assert _rows(indexes.statistics_age(objs, idx, stats, parts), "object_name", "rows") == [("dbo.orders", 10)]
    ops = spark.createDataFrame([(1, T0, 5, 200, 1, 1, 2, 30, 1, 0), (1, T0, 5, 200, 1, 2, 0, 0, 0, 0)],
                                f"{KD}, object_id bigint, index_id bigint, partition_number bigint, "
                                "row_lock_wait_count bigint, row_lock_wait_in_ms bigint, page_lock_wait_count bigint, "
                                "page_lock_wait_in_ms bigint")
    assert _rows(indexes.lock_wait_hotspots(ops, objs, idx), "partition_number", "total_wait_ms") == [(1, 30)]


def test_orphans_logins_roles_and_permissions(spark):
    sid_a, sid_b, sid_c = bytearray(b"\x01\x02"), bytearray(b"\xab"), bytearray(b"\x0f")
    princ = spark.createDataFrame(
        [(1, T0, 5, 10, sid_a, "app", "SQL_USER"), (1, T0, 5, 11, sid_b, "ghost", "SQL_USER"),
         (1, T0, 5, 12, sid_c, "lost", "SQL_USER"), (1, T0, 5, 20, None, "readers", "DATABASE_ROLE")],
        f"{KD}, principal_id bigint, sid binary, name string, type_desc string")
    logins = spark.createDataFrame(
        [(1, T0, sid_a, "app", "S", False, "master", "us_english", True, False),
         (1, T0, bytearray(b"\xee"), "ghost", "S", True, "master", "us_english", True, True),
         (1, T0, bytearray(b"\x00"), "sa", "S", False, "master", "us_english", True, False)],
        f"{K}, sid binary, name string, type string, is_disabled boolean, default_database_name string, "
        "default_language_name string, is_policy_checked boolean, is_expiration_checked boolean")
    assert _rows(access.orphaned_users(princ, logins), "user_name", "action", "sid_hex") == [
        ("ghost", "map", "0xAB"), ("lost", "create", "0x0F")]
    roles = {r: False for r in ("sysadmin", "securityadmin", "serveradmin", "setupadmin", "processadmin",
                                "diskadmin", "dbcreator", "bulkadmin")}
    acc = spark.createDataFrame(
        [(1, T0, "app", True, False, *{**roles, "sysadmin": True, "dbcreator": True}.values()),
         (1, T0, "ghost", False, True, *roles.values())],
        f"{K}, name string, hasaccess boolean, denylogin boolean, " + ", ".join(f"{r} boolean" for r in roles))
    audit = {r["name"]: r for r in access.login_audit(logins, acc).collect()}
    assert set(audit) == {"app", "ghost"}
    assert audit["app"]["server_roles"] == "sysadmin,dbcreator" and audit["app"]["sid_hex"] == "0x0102"
    assert audit["ghost"]["access"] == "DENY"
    members = spark.createDataFrame([(1, T0, 5, 20, 10)], f"{KD}, role_principal_id bigint, member_principal_id bigint")
    assert _rows(access.role_membership(members, princ), "role_name", "member_name") == [("readers", "app")]
    grants = spark.createDataFrame([(1, T0, 5, 20, "sales", None, "SELECT")],
                                   f"{KD}, role_principal_id bigint, schema_name string, object_name string, "
                                   "permission string")
    objs = spark.createDataFrame([(1, T0, 5, "sales", "orders"), (1, T0, 5, "sales", "lines"),
                                  (1, T0, 5, "hr", "pay")], f"{KD}, schema_name string, name string")
    got = _rows(access.effective_permissions(grants, members, princ, objs), "member_name", "object_name")
    assert got == [("app", "lines"), ("app", "orders")]


def test_encryption_and_certificates(spark):
    keys = spark.createDataFrame([(1, T0, 5, 3, "AES", 256, "CERTIFICATE", T0), (1, T0, 6, 9, "AES", 256, "X", T0)],
                                 f"{KD}, encryption_state bigint, key_algorithm string, key_length bigint, "
                                 "encryptor_type string, create_date timestamp_ntz")
    assert _rows(access.encryption_status(keys), "database_id", "encryption_state_desc") == [
        (5, "Encrypted"), (6, None)]
    svc = spark.createDataFrame([(1, T0, 5, 3, 7, "svc"), (1, T0, 5, 1, 8, "internal")],
                                f"{KD}, service_id bigint, principal_id bigint, name string")
    day = dt.timedelta(days=1)
    certs = spark.createDataFrame([(1, T0, 5, 7, "c_ok", T0 - day, T0, True), (1, T0, 5, 7, "c_old", T0 - 2 * day,
                                                                               T0 - day, True),
                                   (1, T0, 5, 8, "c_int", T0 - day, T0 + day, True)],
                                  f"{KD}, principal_id bigint, name string, start_date timestamp_ntz, "
                                  "expiry_date timestamp_ntz, is_active_for_begin_dialog boolean")
    assert _rows(access.valid_certificates(svc, certs), "certificate_name") == [("c_ok",)]


def test_inventory_clerks_and_segments(spark):
    inst = spark.createDataFrame([(1, T0, "db01", "16.0", "Enterprise", T0 - dt.timedelta(days=3), 16, 2,
                                   64 * 1048576)],
                                 f"{K}, server_name string, version string, edition string, start_time timestamp_ntz, "
                                 "cpu_count bigint, hyperthread_ratio bigint, physical_memory_kb bigint")
    r = inventory.fleet_inventory(inst).first()
    assert (r["uptime_days"], r["sockets"], r["memory_mb"]) == (3, 8, 65536)
    clerks = spark.createDataFrame([(1, T0, "CACHESTORE", 2048), (1, T0, "CACHESTORE", 1024), (1, T0, "LOCK", 100)],
                                   f"{K}, type string, pages_kb bigint")
    top = inventory.top_memory_clerks(clerks, 1).collect()
    assert [(x["clerk_type"], x["memory_mb"]) for x in top] == [("CACHESTORE", Decimal("3.00"))]
    seg = spark.createDataFrame([(1, T0, 5, 1)] * 3 + [(1, T0, 6, 1)], f"{KD}, file_id bigint")
    assert _rows(inventory.log_segment_counts(seg), "database_id", "segments", "rank") == [(5, 3, 1), (6, 1, 2)]


def test_plans_missing_index(spark):
    from dbfleet.operators import indexes as ix
    qp = spark.createDataFrame([(1, T0, "0xA", 5, 1, "<ShowPlanXML><MissingIndexes/></ShowPlanXML>"),
                                (1, T0, "0xB", 5, 1, "<ShowPlanXML/>")],
                               f"{K}, plan_handle string, database_id bigint, object_id bigint, query_plan string")
    cp = spark.createDataFrame([(1, T0, "0xA", 9, 100, "Proc"), (1, T0, "0xB", 99, 100, "Proc")],
                               f"{K}, plan_handle string, usecounts bigint, size_in_bytes bigint, objtype string")
    assert _rows(ix.plans_missing_index(cp, qp), "plan_handle", "usecounts") == [("0xA", 9)]


def test_agent_job_catalog_status(spark):
    from dbfleet.operators import history
    jobs = spark.createDataFrame([(1, T0, "J1", "idle job", True, "", bytearray(b"\x01"), 3),
                                  (1, T0, "J2", "busy job", True, "", bytearray(b"\x02"), 3),
                                  (1, T0, "J3", "done job", True, "", bytearray(b"\x03"), 3)],
                                 f"{K}, job_id string, name string, enabled boolean, description string, "
                                 "owner_sid binary, category_id bigint")
    js = spark.createDataFrame([(1, T0, "J1", 7)], f"{K}, job_id string, schedule_id bigint")
    sc = spark.createDataFrame([(1, T0, 7, "nightly", True, 4, 1)],
                               f"{K}, schedule_id bigint, name string, enabled boolean, freq_type bigint, "
                               "freq_interval bigint")
    act = spark.createDataFrame([(1, T0, "J2", T0, None), (1, T0, "J3", T0, T0)],
                                f"{K}, job_id string, run_requested_date timestamp_ntz, "
                                "stop_execution_date timestamp_ntz")
    cats = spark.createDataFrame([(1, T0, 3, "Database Maintenance")], f"{K}, category_id bigint, name string")
    got = _rows(history.agent_job_catalog(jobs, js, sc, act, cats), "job_name", "status", "schedule_name",
                "category")
    assert got == [("busy job", "Running", None, "Database Maintenance"),
                   ("done job", "Completed", None, "Database Maintenance"),
                   ("idle job", "Idle", "nightly", "Database Maintenance")]


def test_waiting_task_detail_node_id(spark):
    from dbfleet.operators import sessions as ses
    wt = spark.createDataFrame([(1, T0, 60, 1, "0xT1", "CXPACKET", 50, 0, "exchangeEvent id=Pipe1 nodeId=7"),
                                (1, T0, 61, 0, "0xT2", "LCK_M_X", 70, 60, "keylock hobtid=1")],
                               f"{K}, session_id bigint, exec_context_id bigint, waiting_task_address string, "
                               "wait_type string, wait_duration_ms bigint, blocking_session_id bigint, "
                               "resource_description string")
    tasks = spark.createDataFrame([(1, T0, "0xT1", 60, 2, "SUSPENDED"), (1, T0, "0xT2", 61, 3, "SUSPENDED")],
                                  f"{K}, task_address string, session_id bigint, scheduler_id bigint, task_state string")
    sess = spark.createDataFrame([(1, T0, 60, "u", "app", True), (1, T0, 61, "u", "app", True)],
                                 f"{K}, session_id bigint, login_name string, program_name string, "
                                 "is_user_process boolean")
    req = spark.createDataFrame([(1, T0, 60, 5, "0xS", "0xP", 0, -1), (1, T0, 61, 5, "0xS", "0xP", 2, 6)],
                                f"{K}, session_id bigint, database_id bigint, sql_handle string, plan_handle string, "
                                "statement_start_offset bigint, statement_end_offset bigint")
    grants = spark.createDataFrame([(1, T0, 60, 4)], f"{K}, session_id bigint, dop bigint")
    texts = spark.createDataFrame([(1, T0, "0xS", "abcdef")], f"{K}, handle string, text string")
    plans = spark.createDataFrame([], f"{K}, plan_handle string, query_plan string")
    detail = ses.waiting_task_detail_full(wt, tasks, sess, req, grants, texts, plans)
    got = _rows(detail, "session_id", "node_id", "dop", "statement")
    assert got == [(60, "7", 4, "abcdef"), (61, None, None, "bc")]
    assert "Broadcast" not in detail._jdf.queryExecution().executedPlan().toString()


def test_catalog_job_reads_exported_views(spark):
    import tempfile

    from dbfleet.plans import catalog
    root = tempfile.mkdtemp(prefix="dbfleet-test-")
    row = (1, T0, [(5, 100, 1, 45.0, 9, 50)], [(5, 100, 1, "pk", "CLUSTERED")],
           [(5, 100, 1, "orders", "USER_TABLE", False)], [(5, 1, "dbo")])
    spark.createDataFrame([row, row], """server_id bigint, captured_at timestamp_ntz,
        index_physical array<struct<database_id: bigint, object_id: bigint, index_id: bigint,
            avg_fragmentation_in_percent: double, fragment_count: bigint, page_count: bigint>>,
        indexes array<struct<database_id: bigint, object_id: bigint, index_id: bigint, name: string, type_desc: string>>,
        objects array<struct<database_id: bigint, object_id: bigint, schema_id: bigint, name: string,
            type_desc: string, is_ms_shipped: boolean>>,
        schemas array<struct<database_id: bigint, schema_id: bigint, name: string>>""") \
        .write.parquet(f"{root}/catalogs.parquet")
    got = _rows(catalog.fragmentation_plan(spark, root), "table_name", "action")
    assert got == [("orders", "REBUILD")]


def test_permissions_reach_through_nested_roles_and_ownership(spark):
    princ = spark.createDataFrame([(1, T0, 5, 1, "readers", "DATABASE_ROLE"), (1, T0, 5, 2, "staff", "DATABASE_ROLE"),
                                   (1, T0, 5, 3, "ana", "SQL_USER"), (1, T0, 5, 4, "bo", "SQL_USER")],
                                  f"{KD}, principal_id bigint, name string, type_desc string")
    roles = spark.createDataFrame([(1, T0, 5, 1, 2), (1, T0, 5, 2, 3), (1, T0, 5, 2, 1)],  # two roles in each other
                                  f"{KD}, role_principal_id bigint, member_principal_id bigint")
    schemas = spark.createDataFrame([(1, T0, 5, "dbo", 4)], f"{KD}, name string, principal_id bigint")
    objs = spark.createDataFrame([(1, T0, 5, "dbo", "orders")], f"{KD}, schema_name string, name string")
    grants = spark.createDataFrame([(1, T0, 5, 1, "dbo", "orders", "SELECT")],
                                   f"{KD}, role_principal_id bigint, schema_name string, object_name string, "
                                   "permission string").union(access.owner_grants(schemas))
    shared_dir(spark)
    got = access.effective_permissions(grants, access.all_members(roles, princ), princ, objs)
    assert _rows(got, "member_name", "permission") == [("ana", "SELECT"), ("bo", "OWNERSHIP")]
