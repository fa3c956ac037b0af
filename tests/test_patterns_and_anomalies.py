"""Patterns of statements and log lines against plain versions, and planted anomalies."""

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from dbfleet.operators import anomalies, patterns, tasks
from dbfleet.operators.health import backups_before_capture, compliance_audit

T0 = dt.datetime(2026, 3, 2, 8)
DAY = dt.timedelta(days=1)


def _literal_end(s, i):
    """Where the string that begins at ``s[i]`` ends."""
    i += 1
    while i < len(s) and (s[i] != "'" or s[i + 1:i + 2] == "'"):
        i += 1 + (s[i] == "'")
    return min(len(s), i + 1)


def _statement(s):
    out, i, part_of_name = "", 0, lambda c: c.isalnum() or c in "_@#$"
    while i < len(s):
        first = not i or not part_of_name(s[i - 1])
        if s.startswith(("--", "/*"), i):
            end = re.compile(r"[\r\n]|\Z" if s[i] == "-" else r"\*/|\Z").search(s, i + 2)
            i, out = (end.start() if s[i] == "-" else end.end()), out + " "
        elif s[i] == "'" or (first and s.startswith("N'", i)):
            i, out = _literal_end(s, i + (s[i] == "N")), out + "?"
        elif first and s[i] in "0123456789":
            i, out = re.compile(r"[\w.]*").match(s, i).end(), out + "?"
        else:
            i, out = i + 1, out + s[i]
    return re.sub(r"\?(?: ?, ?\?)+", "?", re.sub("[ \t\r\n]+", " ", out).strip(" ").lower())


def test_statement_patterns_equal_a_walk_from_left_to_right(spark):
    r = random.Random(6)
    bits = ["'", "''", "N'", "--", "/*", "*/", "\n", " ", ",", "5", "1.5e3", "a1", "@p2", "Select", "x", "(", ")", "-", "ß"]
    texts = ["", "'" + "a''" * 30_000 + "'", "IN (1, 2 ,'x',\n3)", "a--'\n'--'"]
    texts += ["".join(r.choices(bits, k=r.randrange(1, 14))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", patterns.statement_pattern("t").alias("p"))
    assert [x for x in df.collect() if x.p != _statement(x.t)] == []


def test_workload_patterns_take_each_cached_statement_once(spark):
    stats = [(1, T0 + i * DAY, "s", "p", 0, -1, T0, 10 * (i + 1), 100 * (i + 1), 5, 7) for i in range(3)]  # cumulative
    stats += [(2, T0, "s2", "p", 0, -1, T0, 1, 100, 5, 7), (2, T0, "gone", "q", 0, -1, T0, 1, 600, 5, 7)]
    names = ("server_id bigint, captured_at timestamp_ntz, sql_handle string, plan_handle string, statement_start_offset bigint, "
             "statement_end_offset bigint, creation_time timestamp_ntz, execution_count bigint, total_worker_time bigint, "
             "total_elapsed_time bigint, total_logical_reads bigint")
    texts = [(1, T0 + 2 * DAY, "s", "SELECT 1 -- a"), (2, T0, "s2", "select  2")]
    got = patterns.workload_patterns(spark.createDataFrame(stats, names),
                                     spark.createDataFrame(texts, "server_id bigint, captured_at timestamp_ntz, handle string, text string"))
    assert sorted(map(tuple, got.collect())) == [("", 1, 1, 1, 600, 5, 7, Decimal("60.00")), ("select ?", 2, 2, 31, 400, 10, 14, Decimal("40.00"))]


def test_log_patterns(spark):
    same = "Error: 18456, state 8. Login of 'it' from [10.0.0.1]"
    lines = [(1, 0, T0 - i * DAY, "x", same.replace("it", f"u{i}")) for i in range(9)]
    lines += [lines[0], (2, 0, T0, "x", same), (1, 0, T0 + DAY, "x", "later"),
              (1, 0, T0, "x", " dump of 0xAB1F\t\r\n * f00 \r\n * b4r\n * end"), (3, 0, T0, "x", None)]
    df = spark.createDataFrame(lines, "server_id bigint, archive bigint, log_date timestamp_ntz, process_info string, log_text string")
    got = {r.pattern: tuple(r)[1:] for r in patterns.log_patterns(df, T0).collect()}
    assert got == {"Error: 18456, state #. Login of '*' from [*]": (10, 2, T0 - 8 * DAY, T0, 2, Decimal("1.0")),
                   "dump of #\n* #\n* end": (1, 1, T0, T0, 1, Decimal("0.0")), None: (1, 1, T0, T0, 1, Decimal("0.0"))}


def test_a_sudden_change_is_an_anomaly_unless_the_whole_fleet_shares_it(spark):
    r = random.Random(3)
    rows = [(s, T0 + d * DAY, m, r.uniform(90, 110) * (20 if d == 6 else 1)) for s in range(12) for d in range(12) for m in ("a", "b")]
    rows = [(s, t, m, v * 15 if (s, t, m) == (5, T0 + 9 * DAY, "b") else v) for s, t, m, v in rows]
    df = spark.createDataFrame(rows, "server_id bigint, captured_at timestamp_ntz, metric string, value double")
    got = anomalies.server_anomalies(df).collect()
    assert [(x.server_id, x.captured_at, [m.metric for m in x.metrics]) for x in got] == [(5, T0 + 9 * DAY, ["b"])]
    assert anomalies.server_anomalies(df.where(F.col("captured_at") < T0 + 4 * DAY)).count() == 0  # too short a history


def test_backups_before_a_capture(spark):
    hour = dt.timedelta(hours=1)
    backups = [(1, "a", "D", T0), (1, "a", "L", T0 + 2 * hour), (1, "a", "L", T0 + 5 * hour), (1, "b", "I", T0 + 9 * hour), (2, "c", "D", T0)]
    captures = [(1, T0 - hour), (1, T0 + 2 * hour), (1, T0 + 30 * hour)]
    got = backups_before_capture(
        spark.createDataFrame(backups, "server_id bigint, database_name string, type string, backup_finish_date timestamp_ntz"),
        spark.createDataFrame(captures, "server_id bigint, captured_at timestamp_ntz")).collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, T0 + 2 * hour, "a", T0, None, T0 + 2 * hour), (1, T0 + 30 * hour, "a", T0, None, T0 + 5 * hour),
        (1, T0 + 30 * hour, "b", None, T0 + 9 * hour, None)]


def test_compliance_since_the_first_capture_of_an_unbroken_run(spark):
    k = "server_id bigint, captured_at timestamp_ntz, "
    days = {"broken since 1": [1, 0, 0, 0], "mended": [0, 0, 0, 1], "once unlisted": [0, None, 0, 0], "always": [0] * 4}
    name = {"broken since 1": "backup compression default", "once unlisted": "optimize for ad hoc workloads"}
    settings = [(1, T0 + i * DAY, name[n], v) for n, vs in days.items() if n in name for i, v in enumerate(vs) if v is not None]
    databases = [(1, T0 + i * DAY, 5, "db", "NONE", v == 0, None) for i, v in enumerate(days["mended"])]
    files = [(1, T0 + i * DAY, d, 1, "f", 10, True) for i in range(4) for d in (1, 2, 5, 32767)]
    got = compliance_audit(
        spark.createDataFrame(settings, k + "name string, value_in_use bigint"),
        spark.createDataFrame(databases, k + "database_id bigint, name string, page_verify_option_desc string, "
                                             "is_auto_shrink_on boolean, is_auto_close_on boolean"),
        spark.createDataFrame(files, k + "database_id bigint, file_id bigint, name string, growth bigint, is_percent_growth boolean"),
        spark.createDataFrame([(1, T0 + i * DAY) for i in range(4)], k[:-2]))
    assert sorted((r.rule, r.database_id, r.found, (r.since - T0).days) for r in got.collect()) == [
        ("backup compression default", 0, "0", 1), ("optimize for ad hoc workloads", 0, "0", 2), ("page_verify", 5, "NONE", 0),
        ("percent_growth", 2, "10", 0), ("percent_growth", 5, "10", 0)]


def test_locks_pair_waiters_with_the_blockers_last_batch(spark):
    k = "server_id bigint, captured_at timestamp_ntz, "
    table = lambda columns, *rows: spark.createDataFrame([(1, T0, *r) for r in rows], k + columns)
    got = tasks.lock_blocking_pairs(
        table("lock_owner_address string, resource_type string, resource_database_id bigint, resource_associated_entity_id bigint, "
              "request_mode string, request_session_id bigint", ("A", "KEY", 5, 9, "X", 60), ("B", "KEY", 5, 9, "X", 61)),
        table("resource_address string, wait_type string, wait_duration_ms bigint, blocking_session_id bigint", ("A", "LCK_M_X", 7, 70)),
        table("session_id bigint, sql_handle string, statement_start_offset bigint, statement_end_offset bigint", (60, "h", 4, 8)),
        table("session_id bigint, sql_handle string", (60, "h"), (70, "idle")), table("handle string, text string", ("h", "ab😀cd"), ("idle", "x")))
    assert [tuple(r)[2:] for r in got.collect()] == [(60, 70, "KEY", 5, 9, "X", "LCK_M_X", 7, "ab😀cd", "😀", "x")]
