"""Hand-computed cases and properties of the operators on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dbfleet.functions.exprs import half_up, utf16_substring
from dbfleet.functions.ordering import consecutive_number, running_total
from dbfleet.operators import capacity, changes, health, history, maintenance, protection, sessions, waits

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
WS = ("server_id bigint, captured_at timestamp_ntz, wait_type string, waiting_tasks_count bigint, "
      "wait_time_ms bigint, signal_wait_time_ms bigint, max_wait_time_ms bigint")


def _waits(spark, times, ts=T0, server=1):
    rows = [(server, ts, f"W{i}", 5, t, t // 10, t) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, WS)


def test_pareto_keeps_the_row_that_crosses_the_threshold(spark):
    df = _waits(spark, [600, 300, 90, 10])
    assert waits.wait_pareto(df, 99, ignore=[]).count() == 3
    assert waits.wait_pareto(df, 95, ignore=[]).count() == 3
    assert waits.wait_pareto(df, 90, ignore=[]).count() == 2


def test_pareto_single_type_is_all_of_the_time(spark):
    r = waits.wait_pareto(_waits(spark, [1234]), 99, ignore=[]).collect()
    assert len(r) == 1 and r[0]["wait_pct"] == Decimal("100.00") and r[0]["rank"] == 1


def test_pareto_counts_a_redelivered_capture_once_and_keys_by_server(spark):
    a = _waits(spark, [600, 300, 90, 10], server=1)
    b = _waits(spark, [5], server=2)
    both = waits.wait_pareto(a.unionByName(a).unionByName(b), 99, ignore=[])
    only_a = waits.wait_pareto(a, 99, ignore=[])
    assert both.filter("server_id = 1").collect() == only_a.collect()
    assert both.filter("server_id = 2").count() == 1


def test_pareto_drops_benign_and_zero_count_rows(spark):
    rows = [(1, T0, "SLEEP_TASK", 5, 1000, 0, 1), (1, T0, "PAGEIOLATCH_SH", 0, 500, 0, 1),
            (1, T0, "LCK_M_X", 3, 100, 10, 1)]
    r = waits.wait_pareto(spark.createDataFrame(rows, WS)).collect()
    assert [x["wait_type"] for x in r] == ["LCK_M_X"]


def test_counter_deltas_treat_a_fall_as_a_restart(spark):
    rows = [(1, T0 + dt.timedelta(days=i), "W", v, v, 0, 0) for i, v in enumerate([10, 25, 5])]
    d = waits.wait_deltas(spark.createDataFrame(rows, WS)).orderBy("captured_at").collect()
    assert [x["wait_ms_delta"] for x in d] == [None, 15, 5]
    assert [x["reset"] for x in d] == [None, False, True]


def test_half_up_is_exact(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (2, 3), (1, 0), (None, 5)], "a bigint, b bigint")
    got = [r[0] for r in df.select(half_up("a", "b", 2, 10)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.67"), None, None]


def test_statement_cut_by_utf16_offsets(spark):
    # offsets count UTF-16 code units; the emoji takes two of them
    df = spark.createDataFrame([("abcdef", 4, -1), ("abcdef", 0, 6), ("a😀bc", 6, -1), ("a😀bc", 2, 8)],
                               "t string, s bigint, e bigint")
    got = [r[0] for r in df.select(utf16_substring("t", "s", "e")).collect()]
    assert got == ["cdef", "abc", "bc", "😀b"]


FILES = ("server_id bigint, captured_at timestamp_ntz, database_id bigint, file_id bigint, name string, "
         "physical_name string, type_desc string, state_desc string, size bigint, used_pages bigint, "
         "growth bigint, is_percent_growth boolean, data_space_id bigint")
IO = ("server_id bigint, captured_at timestamp_ntz, database_id bigint, file_id bigint, num_of_reads bigint, "
      "num_of_writes bigint, num_of_bytes_read bigint, num_of_bytes_written bigint, io_stall_read_ms bigint, "
      "io_stall_write_ms bigint, io_stall bigint, size_on_disk_bytes bigint")


def test_stall_with_no_reads_and_latency_guarded_at_zero(spark):
    f = spark.createDataFrame([(1, T0, 5, 1, "d", "e:\\d.mdf", "ROWS", "ONLINE", 1280, 100, 128, False, 1)], FILES)
    io = spark.createDataFrame([(1, T0, 5, 1, 0, 0, 0, 0, 10, 0, 10, 0)], IO)
    st = capacity.file_io_stalls(io, f).first()
    assert st["avg_read_stall_ms"] == Decimal("10.0")
    lat = capacity.drive_latency(io, f).first()
    assert lat["drive"] == "E:" and lat["read_latency_ms"] == 0 and lat["latency_ms"] == 0


def test_percent_growth_is_not_converted_as_pages(spark):
    f = spark.createDataFrame([(1, T0, 5, 1, "d", "c:\\d", "ROWS", "ONLINE", 1280, 1, 10, True, 1),
                               (1, T0, 3, 1, "m", "c:\\m", "ROWS", "ONLINE", 1280, 1, 128, False, 1)], FILES)
    r = capacity.file_inventory(f).collect()
    assert len(r) == 1 and r[0]["growth_pct"] == 10 and r[0]["growth_mb"] is None


SESS = ("server_id bigint, captured_at timestamp_ntz, session_id bigint, blocked bigint, database_id bigint, "
        "login_name string, host_name string, program_name string, status string, cmd string, "
        "last_wait_type string, nt_domain string, open_tran bigint, login_time timestamp_ntz, "
        "last_batch timestamp_ntz, sql_handle string, is_user_process boolean, is_collector boolean")


def _session(sid, blocked, program="app", host="h"):
    return (1, T0, sid, blocked, 5, "u", host, program, "suspended", "SELECT", "LCK_M_X", "d", 0, T0, T0,
            None, True, False)


def test_head_blockers_follow_chains_cycles_and_absent_heads(spark):
    rows = [_session(60, 61), _session(61, 62), _session(62, 0),   # chain 60 -> 61 -> 62
            _session(70, 71), _session(71, 70),                   # cycle
            _session(80, 99)]                                     # blocker absent
    out = {r["session_id"]: r for r in sessions.head_blockers(spark.createDataFrame(rows, SESS)).collect()}
    assert (out[60]["head_session_id"], out[60]["depth"], out[60]["cycle"]) == (62, 2, False)
    assert (out[61]["head_session_id"], out[61]["depth"]) == (62, 1)
    assert (out[70]["head_session_id"], out[70]["cycle"], out[70]["depth"]) == (70, True, 2)
    assert (out[80]["head_session_id"], out[80]["head_absent"]) == (99, True)
    assert 62 not in out


def test_running_job_matches_byte_reversed_job_id(spark):
    prog = "SQLAgent - TSQL JobStep (Job 0x4D3C2B1A00000000000000000000000 : Step 1)"
    s = spark.createDataFrame([_session(90, 0, program=prog)], SESS)
    jh = spark.createDataFrame(
        [(1, 1, "1A2B3C4D-0000-0000-0000-000000000000", "nightly", 1, "s", "m", 1, 20260302, 10000, 5)],
        "server_id bigint, instance_id bigint, job_id string, job_name string, step_id bigint, "
        "step_name string, message string, run_status bigint, run_date int, run_time int, run_duration int")
    jobs = jh.select("server_id", "job_id", F.col("job_name").alias("name"))
    active = jobs.select("server_id", F.lit(T0).cast("timestamp_ntz").alias("captured_at"), "job_id",
                         F.lit(None).cast("timestamp_ntz").alias("stop_execution_date"))
    assert sessions.running_jobs(s, jobs, active.withColumn("stop_execution_date", F.col("captured_at"))).count() == 0
    r = sessions.running_jobs(s, jobs, active).collect()
    assert len(r) == 1 and r[0]["job_name"] == "nightly"


def test_blank_host_is_an_internal_process(spark):
    s = spark.createDataFrame([_session(60, 0, host="  "), _session(61, 0, host=" a "),
                               _session(62, 0, host=" a")], SESS)
    got = {r["host"]: r["session_count"] for r in sessions.connection_counts_host(s).collect()}
    assert got == {"Internal Process": 1, " a": 2}


BK = ("server_id bigint, backup_set_id bigint, database_name string, type string, "
      "backup_start_date timestamp_ntz, backup_finish_date timestamp_ntz, backup_size bigint, "
      "compressed_backup_size bigint, is_copy_only boolean, physical_device_name string")


def test_database_with_only_file_backups_keeps_its_row(spark):
    b = spark.createDataFrame([(1, 1, "db", "F", T0, T0, 1, 1, False, "x"),
                               (1, 2, "tempdb", "D", T0, T0, 1, 1, False, "x")], BK)
    r = history.last_backups(b).collect()
    assert len(r) == 1 and r[0]["last_full"] is None and r[0]["last_log"] is None


def test_health_breach_is_strict(spark):
    pc = spark.createDataFrame(
        [(1, T0, "SQLServer:Databases", "Log File(s) Size (KB)", "a", 10000, 0),
         (1, T0, "SQLServer:Databases", "Log File(s) Used Size (KB)", "a", 8000, 0),
         (1, T0, "SQLServer:Databases", "Log File(s) Size (KB)", "b", 10000, 0),
         (1, T0, "SQLServer:Databases", "Log File(s) Used Size (KB)", "b", 8001, 0)],
        "server_id bigint, captured_at timestamp_ntz, object_name string, counter_name string, "
        "instance_name string, cntr_value bigint, cntr_type bigint")
    empty_f = spark.createDataFrame([], FILES)
    empty_io = spark.createDataFrame([], IO)
    ws = _waits(spark, [100])
    got = {r["subject"]: r["breached"] for r in health.health_findings(ws, empty_f, empty_io, pc)
           .filter("check = 'log_used_pct'").collect()}
    assert got == {"a": False, "b": True}


def test_partial_mask(spark):
    df = spark.createDataFrame([(1, "Rivera"), (2, "Li"), (3, None)], "id bigint, last_name string")
    out = protection.mask_columns(df, {"last_name": protection.partial(1, "XXX", 1)}, "id")
    assert [r[1] for r in out.orderBy("id").collect()] == ["RXXXa", "XXX", None]
    assert protection.masked_columns(out) == {"last_name": "partial(1, 'XXX', 1)"}


def test_random_mask_stays_in_range_and_is_stable(spark):
    df = spark.range(200).select(F.col("id").alias("k"), F.lit(9).cast("int").alias("v"))
    a = protection.mask_columns(df, {"v": protection.random_int(1, 5)}, "k", seed=3)
    vals = [r["v"] for r in a.collect()]
    assert set(vals) == {1, 2, 3, 4, 5}
    assert vals == [r["v"] for r in protection.mask_columns(df, {"v": protection.random_int(1, 5)}, "k", 3)
                    .collect()]


def test_encryption_round_trip_and_wrong_key(spark):
    # card numbers and keys are made up for the test
    df = spark.createDataFrame([(1, "4111 1111 1111 1111"), (2, "4111 1111 1111 1111"), (3, None)],
                               "id bigint, card string")
    key, other = bytes(range(32)), bytes(range(1, 33))
    enc = protection.encrypt_columns(df, ["card"], key)
    rows = enc.orderBy("id").collect()
    assert rows[0]["card_encrypted"] != rows[1]["card_encrypted"] and rows[2]["card_encrypted"] is None
    ok = protection.decrypt_columns(enc, ["card"], key).orderBy("id").collect()
    assert [r["card_decrypted"] for r in ok] == [r["card"] for r in ok]
    bad = protection.decrypt_columns(enc, ["card"], other).collect()
    assert all(r["card_decrypted"] is None for r in bad)


def test_row_filter(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "id bigint, dept bigint")
    ent = spark.createDataFrame([("m", "Manager", 1), ("m", "Manager", 1), ("a", "Admin", None)],
                                "principal string, role string, key bigint")
    assert [r[0] for r in protection.row_filter(df, "dept", ent, "m").collect()] == [1]
    assert protection.row_filter(df, "dept", ent, "a").count() == 3
    assert protection.row_filter(df, "dept", ent, "nobody").count() == 0


CH = "id bigint, v string, modified_at timestamp_ntz"


def test_capture_then_apply_gives_the_new_version(spark):
    before = spark.createDataFrame([(1, "a", T0), (2, "b", T0), (3, None, T0)], CH)
    after = spark.createDataFrame([(1, "a", T0), (2, "B", T0), (3, None, T0), (4, "d", T0)], CH)
    feed = changes.capture_changes(before, after, ["id"], T0)
    got = [(r["op"], r["id"], r["seq"]) for r in feed.orderBy("seq").collect()]
    assert got == [("update_before", 2, 1), ("update_after", 2, 2), ("insert", 4, 3)]
    fed = feed.withColumnRenamed("seq", "change_seq")
    applied = changes.apply_changes(before, fed, ["id"])
    assert sorted(applied.collect()) == sorted(after.collect())
    again = changes.apply_changes(applied, fed, ["id"])
    assert sorted(again.collect()) == sorted(applied.collect())


def test_late_change_cannot_undo_a_delete(spark):
    base = spark.createDataFrame([(1, "a", T0)], CH)
    feed = spark.createDataFrame([(5, 1, "delete", T0, None), (4, 1, "update_after", T0, "late")],
                                 "change_seq bigint, id bigint, op string, changed_at timestamp_ntz, v string")
    assert changes.apply_changes(base, feed, ["id"]).count() == 0


def test_running_total_and_numbering_cross_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"), (F.col("id") % 13).alias("v"))
    out = running_total(df, ["k"], "v", "cum", partitions=7).orderBy("k").collect()
    expected, acc = [], 0
    for r in sorted(df.collect()):
        acc += r["v"]
        expected.append(acc)
    assert [r["cum"] for r in out] == expected
    nums = consecutive_number(df, ["k"], "n", partitions=5).orderBy("k").collect()
    assert [r["n"] for r in nums] == list(range(1, 1001))


def test_histogram_matches_brute_force(spark):
    values = [i % 17 for i in range(300)] + [None] * 5 + [100] * 40
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = [tuple(r) for r in maintenance.column_histogram(df, "x", 10).orderBy("bucket").collect()]
    vs = sorted(v for v in values if v is not None)
    n = len(vs)
    bounds = sorted({vs[-(-k * n // 10) - 1] for k in range(1, 11)})
    exp, prev = [], None
    for b, ub in enumerate(bounds, 1):
        inb = [v for v in vs if v <= ub and (prev is None or v > prev)]
        exp.append((b, ub, len(inb), inb.count(ub), len(set(inb)), sum(1 for v in vs if v <= ub)))
        prev = ub
    assert got == exp


def test_integrity_counts_each_violation(spark):
    staff = spark.createDataFrame([(1, None, None), (1, "x", 9), (2, "y", 1)], "id bigint, name string, mgr bigint")
    cons = [maintenance.Constraint("s", "id", "unique"), maintenance.Constraint("s", "name", "not_null"),
            maintenance.Constraint("s", "mgr", "reference", parent_table="s", parent_column="id")]
    got = {r[0]: r[1] for r in maintenance.integrity_check({"s": staff}, cons).collect()}
    assert got == {"s.id:unique": 1, "s.name:not_null": 1, "s.mgr:reference": 1}


def test_health_report_one_document_per_capture_with_breaches_and_escaping(spark):
    k = "server_id bigint, captured_at timestamp_ntz"
    findings = spark.createDataFrame(
        [(1, T0, "log_used_pct", "<db>", Decimal("91.00"), Decimal("80.00"), True),
         (1, T0, "log_used_pct", "ok", Decimal("10.00"), Decimal("80.00"), False),
         (2, T0, "signal_wait_pct", "", Decimal("5.00"), Decimal("25.00"), False)],
        f"{k}, check string, subject string, value decimal(18,2), threshold decimal(18,2), breached boolean")
    hosts = spark.createDataFrame([(1, T0, "app01", 3)], f"{k}, host string, session_count bigint")
    docs = {r["server_id"]: r for r in health.health_report({"findings": findings, "connections": hosts}, hosts.select("server_id", "captured_at").distinct())
            .collect()}
    assert set(docs) == {1, 2}
    one = docs[1]["html"]
    assert one.startswith("<html>") and one.endswith("</html>") and docs[1]["sections"] == 2
    assert "&lt;db&gt;" in one and "<db>" not in one
    assert one.count('class="breach"') == 1
    assert one.index("Health findings") < one.index("Connections per host")
    assert docs[2]["sections"] == 1 and 'class="breach"' not in docs[2]["html"]


def test_config_audit_checks_settings_and_options_when_present(spark):
    f = spark.createDataFrame([(1, T0, 5, 1, "d", "c:\\d", "ROWS", "ONLINE", 1280, 1, 10, True, 1)], FILES)
    conf = spark.createDataFrame([(1, T0, "priority boost", 1), (1, T0, "lightweight pooling", 0)],
                                 "server_id bigint, captured_at timestamp_ntz, name string, value_in_use bigint")
    dbs = spark.createDataFrame([(1, T0, 5, "sales", "TORN_PAGE_DETECTION", True, False)],
                                "server_id bigint, captured_at timestamp_ntz, database_id bigint, name string, "
                                "page_verify_option_desc string, is_auto_shrink_on boolean, is_auto_close_on boolean")
    rules = sorted((r["rule"], r["subject"]) for r in health.config_audit(f, conf, dbs).collect())
    assert rules == [("auto_shrink", "sales"), ("page_verify", "sales"), ("percent_growth", "d"),
                     ("server_setting", "priority boost")]


def test_zone_free_time_arithmetic_inside_a_daylight_saving_gap(spark):
    from dbfleet.functions.exprs import micros_between, ntz_as_utc, truncate_ntz, utc_as_ntz
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist on New York clocks; stored values carry no zone
        df = spark.createDataFrame([("2026-03-08 02:30:00.5", "2026-03-08 01:59:00")], "a string, b string") \
            .select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        r = df.select(micros_between("b", "a").alias("d"), truncate_ntz("a", 3_600_000_000).alias("h"),
                      utc_as_ntz(ntz_as_utc("a")).alias("rt")).first()
        assert r["d"] == 31 * 60_000_000 + 500_000
        assert r["h"] == dt.datetime(2026, 3, 8, 2, 0)
        assert r["rt"] == dt.datetime(2026, 3, 8, 2, 30, 0, 500000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_minutes_since_login_count_minute_boundaries(spark):
    row = list(_session(60, 0))
    row[2], row[12] = 60, 1                                   # session 60 holds an open transaction
    row[13] = dt.datetime(2026, 3, 2, 0, 0, 59)               # login
    row[1] = dt.datetime(2026, 3, 2, 0, 1, 0)                 # capture one second later
    s = spark.createDataFrame([tuple(row)], SESS)
    texts = spark.createDataFrame([], "server_id bigint, captured_at timestamp_ntz, handle string, "
                                      "database_id bigint, object_id bigint, text string")
    r = sessions.open_transactions(s, texts).first()
    assert r["minutes_since_login"] == 1 and r["is_user"] == "Yes"


@pytest.mark.parametrize("cached, captured, per_minute", [(15, 45, 0), (-30, 0, 12), (-90, 0, 6)])
def test_procedure_calls_per_minute_count_minute_boundaries(spark, cached, captured, per_minute):
    from dbfleet.operators import workload
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    procs = spark.createDataFrame(
        [(1, at(captured), 5, 77, at(cached), 12, 1200, 2400, 1, 500, 200, 100, 0, 3)],
        "server_id bigint, captured_at timestamp_ntz, database_id bigint, object_id bigint, "
        "cached_time timestamp_ntz, execution_count bigint, total_worker_time bigint, total_elapsed_time bigint, "
        "min_elapsed_time bigint, max_elapsed_time bigint, last_elapsed_time bigint, total_logical_reads bigint, "
        "total_logical_writes bigint, total_physical_reads bigint")
    r = workload.top_procedures(procs).first()
    assert r["calls_per_minute"] == per_minute and r["avg_worker_time"] == 100 and r["rank"] == 1


def test_job_duration_outliers(spark):
    rows = [(1, i, "J1", "nightly", 1, "load", "ok", 1, 20260302, 10000, d)
            for i, d in enumerate([10, 10, 10, 10, 10, 140])]            # 1 min 40 s, HHmmss 000140
    rows += [(1, 100 + i, "J2", "short", 1, "s", "ok", 1, 20260302, 10000, 10) for i in range(3)]
    jh = spark.createDataFrame(rows, "server_id bigint, instance_id bigint, job_id string, job_name string, "
                                     "step_id bigint, step_name string, message string, run_status bigint, "
                                     "run_date int, run_time int, run_duration int")
    r = history.job_duration_outliers(jh).collect()
    assert [(x["job_id"], x["duration_s"], x["runs"]) for x in r] == [("J1", 100, 6)]


def test_report_shows_backups_finished_by_the_capture(spark):
    day = dt.timedelta(days=1)
    b = spark.createDataFrame([(1, n, "db", kind, at, at, 1, 1, False, "x") for n, (kind, at) in enumerate([
        ("D", T0 - 3 * day), ("D", T0 - dt.timedelta(hours=1)), ("D", T0 + dt.timedelta(hours=1)), ("L", T0 - day),
        ("D", T0 + day)])], BK)
    captures = spark.createDataFrame([(1, T0), (1, T0 - 2 * day)], "server_id bigint, captured_at timestamp_ntz")
    got = {r["captured_at"]: (r["last_full"], r["last_log"]) for r in health.backups_before_capture(b, captures).collect()}
    assert got == {T0: (T0 - dt.timedelta(hours=1), T0 - day), T0 - 2 * day: (T0 - 3 * day, None)}
