"""Rates and regressions between captures, and reports parsed from error-log
lines, wait categories and blocking roll-ups, on small rows built here with
hand-computed results."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dbfleet.operators import capacity, counters, history, sessions, waits, workload
from dbfleet.operators.waits import wait_category

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
PC = ("server_id bigint, captured_at timestamp_ntz, object_name string, counter_name string, "
      "instance_name string, cntr_value bigint, cntr_type bigint")
BULK = counters.PER_SECOND_COUNTER_TYPE


def test_counter_rates_divide_the_rise_by_the_seconds_between_captures(spark):
    # a padded name, a redelivered row, a restart (fall) and a point-in-time counter
    t1, t2, t3 = T0 + dt.timedelta(seconds=100), T0 + dt.timedelta(seconds=400), T0 + dt.timedelta(seconds=500)
    b = ("SQLServer:SQL Statistics   ", "Batch Requests/sec   ", "   ")
    rows = [(1, T0, *b, 1000, BULK), (1, t1, *b, 1250, BULK), (1, t1, *b, 1250, BULK),
            (1, t2, *b, 1251, BULK), (1, t3, *b, 40, BULK),
            (1, t1, "SQLServer:Buffer Manager", "Page life expectancy", "", 300, 65792)]
    r = counters.counter_rates(spark.createDataFrame(rows, PC)).orderBy("captured_at").collect()
    assert [x["counter_name"] for x in r] == ["Batch Requests/sec"] * 3
    assert [x["delta"] for x in r] == [250, 1, 40]
    assert [x["interval_s"] for x in r] == [100, 300, 100]
    assert [x["per_second"] for x in r] == [Decimal("2.50"), Decimal("0.00"), None]
    assert [x["reset"] for x in r] == [False, False, True]


def test_counter_rates_keep_series_of_servers_and_instances_apart(spark):
    t1 = T0 + dt.timedelta(seconds=10)
    rows = [(s, t, "SQLServer:Buffer Manager", "Lazy writes/sec", "", v, BULK)
            for s, t, v in [(1, T0, 0), (1, t1, 30), (2, T0, 500), (2, t1, 510)]]
    r = {x["server_id"]: x["per_second"] for x in counters.counter_rates(spark.createDataFrame(rows, PC)).collect()}
    assert r == {1: Decimal("3.00"), 2: Decimal("1.00")}


QS = ("server_id bigint, captured_at timestamp_ntz, sql_handle string, plan_handle string, "
      "statement_start_offset bigint, statement_end_offset bigint, creation_time timestamp_ntz, "
      "execution_count bigint, total_worker_time bigint, total_elapsed_time bigint")
TX = "server_id bigint, captured_at timestamp_ntz, handle string, text string"


def test_statement_regression_compares_the_interval_with_the_time_before(spark):
    c1, c2, c3 = T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    born = T0 - dt.timedelta(hours=1)
    reborn = c2 + dt.timedelta(hours=1)
    rows = [
        # 10 runs at 100 us, then 10 more at 300 us: three times slower
        (1, c1, "0xS", "0xP", 0, -1, born, 10, 500, 1000),
        (1, c2, "0xS", "0xP", 0, -1, born, 20, 2500, 4000),
        (1, c2, "0xS", "0xP", 0, -1, born, 20, 2500, 4000),               # redelivered copy
        # left the cache and came back: a new instance, so no interval at c3
        (1, c3, "0xS", "0xP", 0, -1, reborn, 15, 9000, 90000),
        # slower, but too few runs in the interval
        (1, c1, "0xS", "0xQ", 0, -1, born, 10, 10, 1000),
        (1, c2, "0xS", "0xQ", 0, -1, born, 19, 90, 9000),
        # steady
        (1, c1, "0xT", "0xR", 0, -1, born, 50, 50, 5000),
        (1, c2, "0xT", "0xR", 0, -1, born, 100, 100, 10000),
    ]
    texts = [(1, c2, "0xS", "SELECT 1;")]
    r = workload.statement_regressions(spark.createDataFrame(rows, QS), spark.createDataFrame(texts, TX)).collect()
    assert len(r) == 1
    x = r[0]
    assert (x["plan_handle"], x["captured_at"], x["prev_captured_at"]) == ("0xP", c2, c1)
    assert (x["executions"], x["avg_elapsed_before"], x["avg_elapsed_interval"]) == (10, 100, 300)
    assert (x["avg_worker_before"], x["avg_worker_interval"]) == (50, 200)
    assert x["slowdown"] == Decimal("3.00") and x["statement"] == "SELECT 1;"


def test_statement_regression_without_batch_text_keeps_its_row(spark):
    rows = [(1, T0, "0xS", "0xP", 0, -1, T0, 10, 10, 100),
            (1, T0 + dt.timedelta(days=1), "0xS", "0xP", 0, -1, T0, 20, 20, 300)]
    r = workload.statement_regressions(spark.createDataFrame(rows, QS), spark.createDataFrame([], TX)).collect()
    assert len(r) == 1 and r[0]["statement"] is None and r[0]["slowdown"] == Decimal("2.00")


EL = "server_id bigint, archive bigint, log_date timestamp_ntz, process_info string, log_text string"


def _line(server, minute, text, archive=0):
    return (server, archive, T0 + dt.timedelta(minutes=minute), "Logon", text)


def test_failed_logins_grouped_by_user_client_and_reason(spark):
    # made-up user names and addresses for the test
    bad_pw = "Login failed for user '{}'. Reason: Password did not match that for the login provided. [CLIENT: {}]"
    rows = [_line(7, 1, bad_pw.format("sa", "10.0.0.1")), _line(7, 2, bad_pw.format("sa", "10.0.0.1")),
            _line(7, 2, bad_pw.format("sa", "10.0.0.1")),                    # read twice
            _line(7, 3, bad_pw.format("O'Brien", "10.0.0.2")),
            _line(7, 4, "Login failed for user 'sa'. Reason: Login is disabled. [CLIENT: 10.0.0.1]"),
            _line(7, 5, "Error: 18456, Severity: 14, State: 8."),
            _line(3, 6, bad_pw.format("李伟", "<local machine>"))]
    r = history.failed_login_sources(spark.createDataFrame(rows, EL)).orderBy("server_id", "rank").collect()
    got = [(x["server_id"], x["rank"], x["user_name"], x["client_address"], x["reason"], x["attempts"]) for x in r]
    assert got == [
        (3, 1, "李伟", "<local machine>", "Password did not match that for the login provided.", 1),
        (7, 1, "sa", "10.0.0.1", "Password did not match that for the login provided.", 2),
        (7, 2, "O'Brien", "10.0.0.2", "Password did not match that for the login provided.", 1),
        (7, 3, "sa", "10.0.0.1", "Login is disabled.", 1),
    ]
    assert r[1]["first_at"] == T0 + dt.timedelta(minutes=1) and r[1]["last_at"] == T0 + dt.timedelta(minutes=2)


def test_consistency_checks_report_the_last_outcome_and_the_last_clean_check(spark):
    line = "DBCC CHECKDB ({}) WITH no_infomsgs executed by CORP\\svc_maint found {} errors and repaired {} errors."
    rows = [_line(1, 0, line.format("Sales", 0, 0)), _line(1, 10, line.format("Sales", 3, 1)),
            _line(1, 10, line.format("Sales", 3, 1)),                          # read twice
            _line(1, 5, line.format("HR (old)", 2, 0)),
            _line(1, 20, "DBCC CHECKDB (Sales) is still running."),
            _line(2, 0, line.format("Sales", 0, 0))]
    r = history.consistency_check_results(spark.createDataFrame(rows, EL)).orderBy("server_id", "database_name")
    got = [(x["server_id"], x["database_name"], x["checks"], x["last_errors_found"], x["last_errors_repaired"],
            x["checks_with_errors"], x["last_clean_at"]) for x in r.collect()]
    assert got == [(1, "HR (old)", 1, 2, 0, 1, None),
                   (1, "Sales", 2, 3, 1, 1, T0),
                   (2, "Sales", 1, 0, 0, 0, T0)]


WS = ("server_id bigint, captured_at timestamp_ntz, wait_type string, waiting_tasks_count bigint, "
      "wait_time_ms bigint, signal_wait_time_ms bigint, max_wait_time_ms bigint")


def test_wait_category_rules_put_exact_names_before_prefixes(spark):
    names = ["BROKER_RECEIVE_WAITFOR", "BROKER_TASK_STOP", "LCK_M_X", "PAGEIOLATCH_SH", "PAGELATCH_EX",
             "LATCH_EX", "HADR_THROTTLE_LOG_RATE_GOVERNOR", "HADR_SYNC_COMMIT", "SLEEP_TASK", "CXPACKET",
             "RESOURCE_SEMAPHORE_QUERY_COMPILE", "RESOURCE_SEMAPHORE", "LOGMGR_QUEUE", "WRITELOG", "MADE_UP_WAIT"]
    df = spark.createDataFrame([(n,) for n in names], "wait_type string")
    got = dict(df.select("wait_type", wait_category().alias("c")).collect())
    assert got == {
        "BROKER_RECEIVE_WAITFOR": "User Wait", "BROKER_TASK_STOP": "Service Broker", "LCK_M_X": "Lock",
        "PAGEIOLATCH_SH": "Buffer IO", "PAGELATCH_EX": "Buffer Latch", "LATCH_EX": "Latch",
        "HADR_THROTTLE_LOG_RATE_GOVERNOR": "Log Rate Governor", "HADR_SYNC_COMMIT": "Replication",
        "SLEEP_TASK": "Idle", "CXPACKET": "Parallelism", "RESOURCE_SEMAPHORE_QUERY_COMPILE": "Compilation",
        "RESOURCE_SEMAPHORE": "Memory", "LOGMGR_QUEUE": "Idle", "WRITELOG": "Tran Log IO", "MADE_UP_WAIT": "Other"}
    assert df.select(wait_category(F.lit(None).cast("string"))).first()[0] == "Other"


def test_wait_categories_share_leaves_idle_out(spark):
    rows = [(1, T0, "LCK_M_X", 3, 3000, 300, 1), (1, T0, "LCK_M_S", 0, 0, 0, 0),
            (1, T0, "SOS_SCHEDULER_YIELD", 9, 1000, 1000, 1), (1, T0, "SLEEP_TASK", 5, 96000, 0, 1),
            (1, T0, "SLEEP_TASK", 5, 96000, 0, 1)]                             # a redelivered row
    got = waits.wait_categories(spark.createDataFrame(rows, WS)).orderBy("rank").collect()
    r = [(x["rank"], x["category"], x["wait_types"], x["wait_s"], x["wait_pct"]) for x in got]
    assert r == [(1, "Idle", 1, Decimal("96.00"), None),
                 (2, "Lock", 1, Decimal("3.00"), Decimal("75.00")),
                 (3, "CPU", 1, Decimal("1.00"), Decimal("25.00"))]


BK = ("server_id bigint, backup_set_id bigint, database_name string, type string, "
      "backup_start_date timestamp_ntz, backup_finish_date timestamp_ntz")


def test_log_backup_gaps(spark):
    def b(set_id, db, kind, minutes):
        at = T0 + dt.timedelta(minutes=minutes)
        return (1, set_id, db, kind, at, at)
    rows = [b(1, "Sales", "L", 0), b(2, "Sales", "L", 60), b(3, "Sales", "L", 360), b(3, "Sales", "L", 360),
            b(4, "Sales", "D", 400), b(5, "Sales", "L", 660), b(6, "HR", "L", 10)]
    r = history.log_backup_gaps(spark.createDataFrame(rows, BK)).collect()
    assert len(r) == 1                                   # HR has one log backup, hence no gap
    x = r[0]
    assert (x["database_name"], x["log_backups"], x["max_gap_min"]) == ("Sales", 4, 300)
    # two gaps of 300 minutes: the later one is reported; both exceed the 240-minute objective
    assert x["max_gap_end"] == T0 + dt.timedelta(minutes=660) and x["gaps_over_allowed"] == 2
    assert x["avg_gap_min"] == Decimal("220.00")


SS = ("server_id bigint, captured_at timestamp_ntz, session_id bigint, blocked bigint")


def test_blocking_summary_counts_heads_cycles_and_absent_heads(spark):
    # 60 <- 61 <- 62, 60 <- 63 (60 runs), 70 <-> 71 (a cycle), 80 blocked by 99 (not captured)
    rows = [(1, T0, s, b) for s, b in [(60, 0), (61, 60), (62, 61), (63, 60), (70, 71), (71, 70), (80, 99)]]
    rows.append((1, T0 + dt.timedelta(days=1), 60, 0))                 # a capture without blocking
    r = sessions.blocking_summary(spark.createDataFrame(rows, SS)).collect()
    assert len(r) == 1
    x = r[0].asDict()
    assert x == {"server_id": 1, "captured_at": T0, "blocked_sessions": 6, "chain_heads": 2, "cycles": 1,
                 "absent_heads": 1, "max_depth": 2, "top_head_session_id": 60, "top_head_blocked": 3}


JH = ("server_id bigint, instance_id bigint, job_id string, job_name string, step_id bigint, step_name string, "
      "message string, run_status bigint, run_date int, run_time int, run_duration int")


def test_job_reliability_counts_the_failing_streak_after_the_last_success(spark):
    def run(iid, job, status, hhmmss, step=0):
        return (1, iid, job, f"job {job}", step, "(Job outcome)", "", status, 20260302, hhmmss, 5)
    rows = [run(1, "A", 0, 10000), run(2, "A", 1, 20000), run(3, "A", 0, 30000), run(4, "A", 0, 40000),
            run(4, "A", 0, 40000),                                         # a redelivered row
            run(5, "A", 0, 50000, step=1),                                 # a step row, not an outcome
            run(10, "B", 0, 10000), run(11, "B", 0, 20000),                 # never succeeded
            run(20, "C", 0, 10000), run(21, "C", 1, 10000)]                 # same second: instance id decides
    r = {x["job_id"]: x for x in history.job_reliability(spark.createDataFrame(rows, JH)).collect()}
    a, b, c = r["A"], r["B"], r["C"]
    assert (a["runs"], a["failures"], a["failure_pct"], a["failing_streak"]) == (4, 3, Decimal("75.00"), 2)
    assert a["last_run_outcome"] == "Failed" and a["last_success_at"] == dt.datetime(2026, 3, 2, 2, 0, 0)
    assert a["last_failure_at"] == dt.datetime(2026, 3, 2, 4, 0, 0)
    assert (b["failing_streak"], b["last_success_at"], b["failure_pct"]) == (2, None, Decimal("100.00"))
    assert (c["failing_streak"], c["last_run_outcome"]) == (0, "Succeeded")


def test_head_blockers_same_when_captures_span_arrow_batches(spark):
    # chains, a cycle and an absent head in each of several captures; batches of
    # two rows split every capture across batches
    rows = []
    for day in range(4):
        at = T0 + dt.timedelta(days=day)
        rows += [(1, at, s, b) for s, b in [(60, 0), (61, 60), (62, 61), (63, 62), (70, 71), (71, 70),
                                            (72, 70), (80, 99 + day)]]
    df = spark.createDataFrame(rows, SS)
    whole = sorted(tuple(r) for r in sessions.head_blockers(df).collect())
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        split = sorted(tuple(r) for r in sessions.head_blockers(df).collect())
    finally:
        spark.conf.set(key, old)
    assert split == whole and len(whole) == 4 * 7
    first = {r[2]: r[3:] for r in whole if r[1] == T0}
    assert first[63] == (60, 3, False, False) and first[72] == (70, 3, True, False)
    assert first[80] == (99, 1, False, True)


BKT = ("server_id bigint, backup_set_id bigint, database_name string, type string, "
       "backup_start_date timestamp_ntz, backup_finish_date timestamp_ntz, backup_size bigint, "
       "compressed_backup_size bigint")


def test_backup_throughput_is_exact_and_skips_empty_backups(spark):
    mb = 1_048_576

    def b(set_id, kind, seconds, size_mb, comp_mb):
        return (1, set_id, "Sales", kind, T0, T0 + dt.timedelta(seconds=seconds), size_mb * mb,
                None if comp_mb is None else comp_mb * mb)
    rows = [b(1, "D", 10, 100, 50), b(2, "D", 30, 100, None), b(3, "D", 0, 100, 10), b(4, "D", 5, 0, 0),
            b(5, "L", 0.5, 1, 1)]
    r = {x["type"]: x for x in history.backup_throughput(spark.createDataFrame(rows, BKT)).collect()}
    d, log = r["D"], r["L"]
    assert (d["backups"], d["size_mb"], d["duration_s"]) == (2, 200, 40)
    assert (d["mb_per_s"], d["slowest_mb_per_s"], d["compression_ratio"]) == (
        Decimal("5.00"), Decimal("3.33"), Decimal("2.00"))
    # half a second: whole seconds round down to 0, the rate still comes from microseconds
    assert (log["duration_s"], log["mb_per_s"]) == (0, Decimal("2.00"))


def test_plan_cache_churn_counts_plans_created_since_the_previous_capture(spark):
    c1, c2 = T0, T0 + dt.timedelta(days=1)
    rows = [(1, c1, "0xS", "0xA", 0, -1, c1 - dt.timedelta(hours=5), 1, 1, 1),
            (1, c2, "0xS", "0xA", 0, -1, c1 - dt.timedelta(hours=5), 2, 2, 2),
            (1, c2, "0xS", "0xA", 10, -1, c1 - dt.timedelta(hours=5), 2, 2, 2),      # same plan, two statements
            (1, c2, "0xS", "0xB", 0, -1, c1 + dt.timedelta(hours=1), 1, 1, 1),
            (1, c2, "0xS", "0xC", 0, -1, c2 - dt.timedelta(hours=1), 1, 1, 1),
            (1, c2, "0xS", "0xD", 0, -1, c1, 1, 1, 1)]                                # created at the capture
    r = workload.plan_cache_churn(spark.createDataFrame(rows, QS)).orderBy("captured_at").collect()
    assert [(x["plans"], x["new_plans"], x["new_pct"]) for x in r] == [
        (1, None, None), (4, 2, Decimal("50.00"))]
    assert r[1]["prev_captured_at"] == c1


FIO = ("server_id bigint, captured_at timestamp_ntz, database_id bigint, file_id bigint, num_of_reads bigint, "
       "num_of_writes bigint, num_of_bytes_read bigint, num_of_bytes_written bigint, io_stall_read_ms bigint, "
       "io_stall_write_ms bigint, io_stall bigint, size_on_disk_bytes bigint")
FL = "server_id bigint, captured_at timestamp_ntz, database_id bigint, file_id bigint, physical_name string"


def test_drive_latency_interval_uses_the_activity_since_the_previous_capture(spark):
    c1, c2, c3 = T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    # a long quiet history (1000 reads at 1 ms), then 100 reads at 21 ms, then a restart
    io = [(1, c1, 5, 1, 1000, 0, 8_192_000, 0, 1000, 0, 1000, 0),
          (1, c2, 5, 1, 1100, 0, 9_011_200, 0, 3100, 0, 3100, 0),
          (1, c3, 5, 1, 10, 0, 81_920, 0, 50, 0, 50, 0)]
    files = [(1, c, 5, 1, "e:\\data\\sales.mdf") for c in (c1, c2, c3)]
    r = capacity.drive_latency_interval(spark.createDataFrame(io, FIO), spark.createDataFrame(files, FL)) \
        .orderBy("captured_at").collect()
    assert [(x["captured_at"], x["drive"], x["read_latency_ms"], x["bytes_per_read"]) for x in r] == [
        (c2, "E:", 21, 8192), (c3, "E:", 5, 8192)]
    whole = capacity.drive_latency(spark.createDataFrame(io, FIO), spark.createDataFrame(files, FL)) \
        .filter(F.col("captured_at") == c2).first()
    assert whole["read_latency_ms"] == 2                    # the uptime average hides the slowdown


def test_previous_in_order_matches_a_lag_window_with_a_hot_key(spark):
    from pyspark.sql import Window

    from dbfleet.functions.ordering import previous_in_order
    # key "hot" holds most rows and spans several range partitions; small keys sit between
    rows = [("hot", i, i * 10) for i in range(500)] + [(f"k{j}", i, j + i) for j in range(20) for i in range(3)]
    df = spark.createDataFrame(rows, "key string, seq bigint, v bigint")
    got = previous_in_order(df, ["key"], ["seq"], ["v", "seq"], partitions=9)
    w = Window.partitionBy("key").orderBy("seq")
    want = df.withColumn("prev_v", F.lag("v").over(w)).withColumn("prev_seq", F.lag("seq").over(w))
    cols = ["key", "seq", "v", "prev_v", "prev_seq"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in want.select(*cols).collect())
    assert got.filter(F.col("key") == "hot").filter(F.col("prev_seq").isNull()).count() == 1


FS = ("server_id bigint, captured_at timestamp_ntz, database_id bigint, file_id bigint, type_desc string, "
      "size bigint, growth bigint, is_percent_growth boolean")


def test_tempdb_file_balance_and_log_size_ratio(spark):
    rows = [(1, T0, 2, 1, "ROWS", 1280, 8192, False), (1, T0, 2, 3, "ROWS", 1280, 8192, False),
            (1, T0, 2, 4, "ROWS", 640, 10, True), (1, T0, 2, 2, "LOG", 99999, 10, True),
            (2, T0, 2, 1, "ROWS", 512, 64, False), (2, T0, 2, 3, "ROWS", 512, 64, False),
            (1, T0, 7, 1, "ROWS", 1280, 64, False), (1, T0, 7, 3, "ROWS", 1280, 64, False),
            (1, T0, 7, 2, "LOG", 3840, 64, False), (1, T0, 1, 1, "ROWS", 128, 0, False),
            (1, T0, 8, 2, "LOG", 128, 64, False)]
    df = spark.createDataFrame(rows, FS)
    t = {x["server_id"]: x for x in capacity.tempdb_file_balance(df).collect()}
    assert (t[1]["data_files"], t[1]["total_mb"], t[1]["smallest_mb"], t[1]["largest_mb"]) == (3, 25, 5, 10)
    assert (t[1]["spread_pct"], t[1]["equal_size"], t[1]["equal_growth"]) == (Decimal("50.00"), False, False)
    assert (t[2]["spread_pct"], t[2]["equal_size"], t[2]["equal_growth"]) == (Decimal("0.00"), True, True)
    r = {x["database_id"]: x for x in capacity.log_size_ratio(df).collect()}
    assert set(r) == {7, 8}                                   # tempdb and system databases are left out
    assert (r[7]["data_files"], r[7]["log_files"], r[7]["data_mb"], r[7]["log_mb"]) == (2, 1, 20, 30)
    assert r[7]["log_pct_of_data"] == Decimal("150.00")
    assert r[8]["log_pct_of_data"] is None                    # a log without data files


def test_error_log_volume_counts_each_kind_once_per_line(spark):
    rows = [_line(7, 1, "Login failed for user 'sa'. Reason: Login is disabled. [CLIENT: 10.0.0.1]"),
            _line(7, 1, "Login failed for user 'sa'. Reason: Login is disabled. [CLIENT: 10.0.0.1]"),  # read twice
            _line(7, 2, "Error: 18456, Severity: 14, State: 8."),
            _line(7, 3, "Log was backed up. Database: Sales, creation date(time): 2024/05/01(09:12:44)."),
            _line(7, 4, "SQL Server has encountered 3 occurrence(s) of I/O requests taking longer than 15 seconds"),
            _line(7, 5, "DBCC CHECKDB (Sales) WITH no_infomsgs executed by x found 0 errors and repaired 0 errors."),
            _line(7, 6, "Recovery is complete."),
            _line(7, 60 * 24, "Recovery is complete.")]                             # the next day
    r = history.error_log_volume(spark.createDataFrame(rows, EL)).orderBy("log_day").collect()
    got = [(x["lines"], x["failed_logins"], x["error_lines"], x["backup_lines"], x["io_warnings"],
            x["integrity_checks"], x["other_lines"]) for x in r]
    assert got == [(6, 1, 1, 1, 1, 1, 1), (1, 0, 0, 0, 0, 0, 1)]
    assert r[0]["log_day"] == T0.date()


SE = ("server_id bigint, captured_at timestamp_ntz, session_id bigint, login_name string, host_name string, "
      "program_name string, is_user_process boolean, is_collector boolean")


def test_login_activity_counts_captures_peaks_hosts_and_programs(spark):
    c1, c2 = T0, T0 + dt.timedelta(days=1)
    # made-up logins, hosts and programs for the test
    rows = [(1, c1, 51, "app", "web01 ", "api", True, False), (1, c1, 52, "app", "web02", "api", True, False),
            (1, c1, 52, "app", "web02", "api", True, False),                       # a redelivered row
            (1, c2, 51, "app", " web01", "batch", True, False), (1, c2, 53, "app", "", "", True, False),
            (1, c2, 60, "monitor", "ops", "collector", True, True),               # the collector itself
            (1, c2, 5, "sa", "", "", False, False)]                               # a system session
    r = {x["login_name"]: x for x in sessions.login_activity(spark.createDataFrame(rows, SE)).collect()}
    assert set(r) == {"app"}
    x = r["app"]
    assert (x["first_seen"], x["last_seen"], x["captures"], x["sessions"], x["peak_sessions"]) == (c1, c2, 2, 4, 2)
    assert (x["hosts"], x["programs"]) == (2, 2)
