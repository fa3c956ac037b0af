"""Nightly fleet jobs on rows built for the tests: every rule, and every rerun."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dbfleet.operators import capacity, copies, locks, maintenance, pressure, recovery, summaries, upkeep
from dbfleet.sources import history
from dbfleet.streaming import alerts, changes, parts

T0 = dt.datetime(2026, 3, 2, 8)
DAY = dt.timedelta(days=1)


def _files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
            for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


WAITS = "server_id bigint, captured_at timestamp_ntz, wait_type string, wait_time_ms bigint"


def _load(spark, rows, root):
    deliveries = {"waits": spark.createDataFrame(rows, WAITS)}
    report = history.load_history(spark, deliveries, f"{root}/store", f"{root}/aside").collect()
    return {r.capture_day: (r.rows_read, r.rows_quarantined, r.rows_repeated, r.rows_stored) for r in report}


def test_loads_store_sound_rows_once_and_set_broken_ones_aside(spark, tmp_path):
    rows = [(1, T0, "A ", 5), (1, T0, "A ", 5), (1, T0, "A", 5), (1, T0, None, None), (1, T0, "B", -1), (1, T0, "B", -1),
            (-9, T0 + DAY, "C", 0), (2, None, "D", 1)]
    day = T0.date()
    first = _load(spark, rows, tmp_path)
    assert first == {day: (6, 2, 1, 3), day + DAY: (1, 0, 0, 1), None: (1, 0, 0, 1)}
    before = _files(tmp_path)
    assert _load(spark, rows[::-1], tmp_path) == first and _files(tmp_path) == before

    # A later delivery overlaps the first: only its new row is added, and other days stay untouched.
    assert _load(spark, [rows[0], (1, T0, "E", 7), (1, T0, "B", -1)], tmp_path) == {day: (3, 1, 0, 4)}
    new = {os.path.basename(os.path.dirname(f)) for f in set(_files(tmp_path)) - set(before)}
    assert new == {f"capture_day={day}"}
    assert history.read_days(spark, f"{tmp_path}/aside/waits", spark.createDataFrame([], WAITS).schema).count() == 2


def test_a_load_that_failed_halfway_is_completed_by_the_next(spark, tmp_path):
    rows = [(i, T0 + i * DAY, "A", i) for i in range(4)]
    _load(spark, rows[:2], tmp_path)  # what a failed load of all four had written
    assert {d: r[3] for d, r in _load(spark, rows, tmp_path).items()} == {(T0 + i * DAY).date(): 1 for i in range(4)}


BACKUPS = ("server_id bigint, database_name string, backup_set_id bigint, type string, backup_finish_date timestamp_ntz, "
           "is_copy_only boolean, physical_device_name string")


def _plan(spark, backups, as_of=100):
    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    rows = [(1, "db", i, kind, at(minute), copy, f"file{i}") for i, kind, minute, copy in backups]
    got = recovery.restore_plan(spark.createDataFrame(rows, BACKUPS), at(as_of)).collect()
    steps = sorted((r.step, r.backup_set_id) for r in got)
    assert [s for s, _ in steps] == (list(range(1, len(steps) + 1)) if steps[0][0] else [0])
    assert len({r.reaches_as_of for r in got}) == 1
    return [i for _, i in steps], got[0].reaches_as_of


@pytest.mark.parametrize("backups, chain, reaches", [
    # the last full backup, the last differential after it, then logs up to the first at or after the time
    ([(1, "D", 0, False), (2, "L", 5, False), (3, "D", 10, False), (4, "I", 20, False), (5, "L", 25, False),
      (6, "I", 30, False), (7, "L", 40, False), (8, "L", 100, False), (9, "L", 110, False)], [3, 6, 7, 8], True),
    # a differential of an older full backup has no place
    ([(1, "D", 0, False), (2, "I", 5, False), (3, "D", 10, False), (4, "L", 20, False)], [3, 4], False),
    # backups that end exactly at the time are too late to start from
    ([(1, "D", 50, False), (2, "D", 100, False), (3, "I", 100, False), (4, "L", 120, False)], [1, 4], True),
    # copy-only and file backups are no part of the chain
    ([(1, "D", 0, False), (2, "D", 50, True), (3, "F", 60, False), (4, "L", 70, True)], [1], False),
    # of equal finish times the higher set is later
    ([(5, "D", 10, False), (4, "D", 10, False), (6, "L", 10, False), (3, "L", 10, False)], [5, 6], False),
    # nothing to start from
    ([(1, "L", 10, False), (2, "D", 20, True), (3, "D", 200, False)], [None], False),
])
def test_restore_plans(spark, backups, chain, reaches):
    assert _plan(spark, backups) == (chain, reaches)


def test_storage_forecast_follows_the_least_squares_line(spark):
    sizes = {(1, 5): [100, 110, 130, 140], (1, 6): [500, 300, 100], (2, 5): [64]}
    rows = [(s, T0 + i * DAY, d, f, mb * 64) for (s, d), series in sizes.items() for i, mb in enumerate(series)
            for f in (1, 2)]
    files = spark.createDataFrame(rows + rows[:3], "server_id bigint, captured_at timestamp_ntz, database_id bigint, "
                                                   "file_id bigint, size bigint")
    got = {(r.server_id, r.database_id): tuple(r)[3:] for r in capacity.storage_forecast(files).collect()}
    assert got[1, 5][:3] == (4, 140.0, Decimal("14.000")) and got[1, 5][3] == pytest.approx(140 + 90 * 14)
    assert got[1, 6] == (3, 100.0, Decimal("-200.000"), 0.0) and got[2, 5] == (1, 64.0, None, None)


def test_maintenance_compacts_what_needs_it_and_goes_on_after_a_failure(spark, tmp_path):
    for name, n in (("many", 12), ("one", 1), ("left_out", 12)):
        spark.range(1000).repartition(n).write.parquet(str(tmp_path / name))
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    tables = {p.name: str(p) for p in tmp_path.iterdir()}
    before = {name: _files(path) for name, path in tables.items()}

    dry = upkeep.maintain_tables(spark, tables, 1 << 20, include=["many"], apply=False).collect()
    assert [(r.table_name, r.advice, r.files_before, r.files_after) for r in dry] == [("many", "rebuild", 12, 12)]
    assert _files(tables["many"]) == before["many"]

    got = {r.table_name: r for r in upkeep.maintain_tables(spark, tables, 1 << 20, exclude=["left_out"]).collect()}
    assert set(got) == {"many", "one", "broken"}
    r = got["many"]
    assert (r.row_count, r.files_before, r.fragmentation_pct, r.files_after, r.status) == (1000, 12, Decimal("91.7"), 1, "ok")
    assert sorted(x.id for x in spark.read.parquet(tables["many"]).collect()) == list(range(1000))
    assert (got["one"].advice, got["one"].files_after) == ("none", 1)
    failed = got["broken"]
    assert failed.status == "failed" and "Parquet" in failed.error and set(failed[1:7]) == {None}
    assert all(_files(tables[n]) == before[n] for n in ("one", "broken", "left_out"))


def test_compaction_counts_files_without_rows(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(9).repartition(3).write.parquet(source)
    for _ in range(6):
        spark.range(0).coalesce(1).write.mode("append").parquet(source)
    r = maintenance.compact_table(spark, source, str(tmp_path / "target"), 1 << 20).first()
    assert tuple(r) == (9, 1, Decimal("88.9"), "rebuild") and spark.read.parquet(str(tmp_path / "target")).count() == 9


def _reach(waits, start):
    found, todo = set(), [start]
    while todo:
        for b in waits.get(todo.pop(), ()):
            if b not in found:
                found.add(b)
                todo.append(b)
    return found


def test_lock_waits_equal_a_plain_walk(spark):
    r, captures, want = random.Random(4), [], {}
    for server in range(30):
        held = [(f"a{i}", r.choice([None, *range(51, 51 + server)])) for i in range(server)]
        waiting = [(r.choice([None, "zz", *(a for a, _ in held)]), r.choice([None, -2, *range(51, 51 + server)]), r.randrange(99))
                   for _ in range(server)] if server else []
        captures += [(server, T0, held, waiting)] * (1 + server % 2)
        waits, longest = {}, {}
        for address, s in held:
            for a, b, ms in waiting:
                if a == address and None not in (a, s, b) and s != b:
                    waits.setdefault(s, set()).add(b)
                    longest[s] = max(longest.get(s, 0), ms)
        for s in waits:
            ahead = _reach(waits, s)
            circle = [b for b in ahead if s in _reach(waits, b)] if s in ahead else []
            want[server, s] = (len(waits[s]), longest[s], min(circle, default=None),
                               min((b for b in ahead if b not in waits), default=None))
    df = spark.createDataFrame(captures, (
        "server_id bigint, captured_at timestamp_ntz, locks array<struct<lock_owner_address: string, request_session_id: bigint>>, "
        "waiting_tasks array<struct<resource_address: string, blocking_session_id: bigint, wait_duration_ms: bigint>>"))
    rows = locks.lock_wait_graph(df).collect()
    assert {(x.server_id, x.session_id): tuple(x)[3:] for x in rows} == want and len(rows) == len(want)
    assert any(w[2] for w in want.values())


def test_a_long_chain_of_lock_waits_is_followed_to_its_head(spark):
    n = 20_000
    df = spark.range(1).select(
        F.lit(1).cast("bigint").alias("server_id"), F.lit(T0).cast("timestamp_ntz").alias("captured_at"),
        F.expr(f"transform(sequence(1L, {n}L), i -> struct(string(i) as lock_owner_address, i as request_session_id))").alias("locks"),
        F.expr(f"transform(sequence(1L, {n}L), i -> struct(string(i) as resource_address, i + 1 as blocking_session_id, "
               "1L as wait_duration_ms))").alias("waiting_tasks"))
    assert locks.lock_wait_graph(df).agg(F.count("*"), F.min("head_session_id"), F.max("deadlock_id")).first()[:] == (n, n + 1, None)


QUEUES = ("server_id bigint, captured_at timestamp_ntz, task_queues array<struct<scheduler_id: bigint, current_tasks_count: bigint, "
          "runnable_tasks_count: bigint, pending_disk_io_count: bigint>>")


def test_pressure_runs_are_the_same_in_batch_and_in_a_stopped_stream_in_any_order(spark, tmp_path):
    loads = {1: [11, 12, None, 30, 3, 50, 2, 11, 11], 2: [40], 3: [11, 11]}
    rows = [(s, T0 + i * DAY, [(0, x, 0, 0), (1, x, 5, None), (255, 999, 999, 999)] if x is not None else [])
            for s, series in loads.items() for i, x in enumerate(series)]
    batch = pressure.pressure_runs(pressure.scheduler_loads(spark.createDataFrame(rows, QUEUES)))
    tasks = sorted((r.server_id, (r.started_at - T0).days, (r.last_at - T0).days, r.captures, r.peak_load, r.is_open)
                   for r in batch.where("metric = 'tasks'").collect())
    assert tasks == [(1, 0, 3, 3, 30, False), (1, 7, 8, 2, 11, True), (3, 0, 1, 2, 11, True)]
    assert {r.metric for r in batch.collect()} == {"tasks", "runnable"}  # 5 div 2 is above the limit of 1

    random.Random(1).shuffle(rows)
    for half in (rows[:7], rows[7:]):  # stopped after each half
        for row in half:
            spark.createDataFrame([row], QUEUES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/captures")
        stream = spark.readStream.schema(QUEUES).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/captures")
        alerts.collect_loads(stream, f"{tmp_path}/loads", f"{tmp_path}/checkpoint").awaitTermination()
    streamed = pressure.pressure_runs(alerts.collected_loads(spark, f"{tmp_path}/loads"))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_state_parts_cover_every_batch_once_and_stay_few():
    for n in (0, 1, 9, 10, 11, 99, 100, 1000, 1234):
        held = [b for level, part in parts.covering(n) for b in range(part * 10**level, (part + 1) * 10**level)]
        assert sorted(held) == list(range(n)) and len(parts.covering(n)) <= 9 * len(str(n))


def test_merged_state_equals_all_batches_and_repeats_change_nothing(spark, tmp_path):
    schema = spark.createDataFrame([], "k bigint, change_seq bigint, op string").schema
    state = changes._state(spark, str(tmp_path / "state"), schema, ["k"], "change_seq")
    r, last = random.Random(2), {}
    for batch in range(23):
        rows = [(r.randrange(6), r.randrange(10_000), r.choice(["insert", "delete", "update_before"])) for _ in range(3)]
        for _ in range(1 + (batch in (9, 12, 19))):  # batches that a restart repeats
            state.add(spark.createDataFrame(rows, schema), batch)
        for k, seq, op in rows:
            if op != "update_before" and seq > last.get(k, (-1,))[0]:
                last[k] = (seq, op)
    assert {x.k: (x.change_seq, x.op) for x in state.read().collect()} == last
    # 23 batches are read as two merged parts and three single ones
    assert {os.path.basename(os.path.dirname(os.path.dirname(f))) for f in _files(tmp_path)} == {"level=0", "level=1"}
    assert len(parts.covering(23)) == 5


def test_final_hours_of_failed_logins_count_late_lines_and_repeated_ones(spark, tmp_path):
    schema = "server_id bigint, archive bigint, log_date timestamp_ntz, process_info string, log_text string"
    line = lambda day, user: (1, 0, T0 + day * DAY, "Logon", f"Login failed for user '{user}'.")
    batches = [[line(0, "a"), line(0, "a"), line(1, "b")], [line(3, "c"), line(0, "a")], [line(0, "late"), line(4, "d")],
               [(1, 0, T0 + 9 * DAY, "Backup", "Database backed up.")]]
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/log")
        alerts.failed_login_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    days = lambda df: {(r.hour_start - T0).days: (r.failed_logins, r.distinct_users) for r in df.collect()}
    log = spark.read.parquet(f"{tmp_path}/log")
    every = {0: (2, 2), 1: (1, 1), 3: (1, 1), 4: (1, 1)}
    assert days(alerts.failed_login_table(spark, f"{tmp_path}/out", log.schema)) == every == days(alerts.failed_login_counts(log))
    assert days(spark.read.parquet(f"{tmp_path}/out/hours")) == {0: (2, 2), 1: (1, 1)}


def test_statistics_kept_per_day(spark, tmp_path):
    df = spark.range(30_000).select(
        (F.col("id") % 3).alias("d"), F.pmod(F.xxhash64("id"), F.lit(5000)).alias("v"),
        F.when(F.col("id") % 4 > 0, F.col("id") * 7).alias("w"), F.lit(None).cast("bigint").alias("none"), F.lit("x").alias("t"))
    day, path = F.date_add(F.lit(T0.date()), F.col("d").cast("int")), str(tmp_path / "kept")
    summaries.keep_statistics(df.where("d < 2"), path, day)
    before = _files(path)
    summaries.keep_statistics(df.where("d = 2").union(df.where("d = 2")), path, day)  # replaced by the next call
    summaries.keep_statistics(df.where("d = 2"), path, day)
    assert before.items() <= _files(path).items()  # other days were not written again
    got = {r.column_name: r for r in summaries.kept_statistics(spark, path).collect()}
    assert set(got) == {"d", "v", "w", "none"}
    for name in ("d", "v", "w"):
        values = sorted(x[0] for x in df.select(name).where(F.col(name).isNotNull()).collect())
        r, n, exact = got[name], len(values), len(set(values))
        assert (r.rows, r.nulls, r.min_value, r.max_value) == (30_000, 30_000 - n, values[0], values[-1])
        assert abs(r.distinct_values - exact) <= max(2, 0.05 * exact)
        for value, q in ((r.median, 0.5), (r.p95, 0.95)):
            below, upto = sum(v < value for v in values) / n, sum(v <= value for v in values) / n
            assert value in values and below <= q + 0.01 and upto >= q - 0.01
    assert tuple(got["none"])[1:] == (30_000, 30_000, 0, None, None, None, None)


def test_copies_are_compared_by_key_range(spark, tmp_path):
    schema = "id bigint, a string, b double"
    rows = [(i, f"v{i}", None if i % 7 else i / 2) for i in range(1000)]
    original = spark.createDataFrame(rows, schema)
    assert copies.compare_copies(original, original.repartition(7), "id").count() == 0
    damaged = [r for r in rows if r[0] not in (105, 106)] + [rows[107], rows[107], (5000, "new", None)]
    damaged[300] = (damaged[300][0], damaged[300][1].upper(), damaged[300][2])
    got = copies.compare_copies(original, spark.createDataFrame(damaged, schema).select("b", "id", "a"), "id").collect()
    assert sorted(map(tuple, got)) == [(100, 100, 100, 2, 2, 0), (300, 100, 100, 0, 0, 1), (5000, 0, 1, 0, 1, 0)]


def test_rows_of_an_index_are_those_of_all_its_partitions(spark):
    from dbfleet.operators.indexes import buffer_by_object
    k = "server_id bigint, captured_at timestamp_ntz, database_id bigint, "
    pages = spark.createDataFrame([(1, T0, 5, 1, 1, 10), (1, T0, 5, 1, 2, 10), (1, T0, 5, 1, 3, 12)],
                                  k + "file_id bigint, page_id bigint, allocation_unit_id bigint")
    units = spark.createDataFrame([(1, T0, 5, 10, 100), (1, T0, 5, 11, 101), (1, T0, 5, 12, 100)],
                                  k + "allocation_unit_id bigint, container_id bigint")
    partitions = spark.createDataFrame([(1, T0, 5, 100, 700, 1, 1402, "NONE"), (1, T0, 5, 101, 700, 1, 701, "NONE")],
                                       k + "hobt_id bigint, object_id bigint, index_id bigint, rows bigint, "
                                           "data_compression_desc string")
    r = buffer_by_object(pages, units, partitions).collect()
    assert [(x.rows, x.cached_pages) for x in r] == [(2103, 3)]
