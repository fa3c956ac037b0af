"""Row histories kept from change feeds, retention of stored wait statistics, and damaged snapshots."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dbfleet.operators import retention, versions, waits
from dbfleet.sources import history, snapshots

T0 = dt.datetime(2026, 3, 2, 8)
STAFF = "staff_id bigint, name string, manager_id bigint, modified_at timestamp_ntz"
FEED = "change_seq bigint, staff_id bigint, op string, changed_at timestamp_ntz, name string"


def _change(seq, key, op, name=None):
    return seq, key, op, T0 + dt.timedelta(minutes=seq % 977), name


def _plain(staff, feed):
    out = []
    for key in {r[0] for r in staff} | {r[1] for r in feed}:
        mine = [[key, 1, None, None, m, None, n, boss] for k, n, boss, m in staff if k == key]
        boss = mine[0][-1] if mine else None
        for seq, _, op, at, name in sorted({r for r in feed if r[1] == key and r[2] != "update_before"}):
            if mine and mine[-1][3] is None:
                mine[-1][3], mine[-1][5] = seq, at
            if op != "delete":
                mine.append([key, len(mine) + 1, seq, None, at, None, name, boss])
        out += mine
    return sorted(map(tuple, out), key=str)


def test_history_is_the_same_in_whatever_order_and_portions_changes_arrive(spark, tmp_path):
    r = random.Random(4)
    staff = [(k, f"n{k}", k - 1 if k else None, T0) for k in range(4)]
    ops = ["insert", "update_before", "update_after", "delete", "delete"]
    # Sequence numbers lie far apart, so that one key's changes fall into several blocks.
    feed = [_change(1 + i * 60_000, r.choice([0, 0, 0, 1, 2, 8, 9]), op, None if op == "delete" else f"v{r.randrange(3)}")
            for i, op in enumerate(r.choices(ops, k=40))]
    want = _plain(staff, feed)
    shuffled = r.sample(feed + feed[:9], len(feed) + 9)
    for portions in ([shuffled], [shuffled[:20], shuffled[20:], shuffled[:5]], [feed[25:], feed[:25], []]):
        state = versions.start_history(spark.createDataFrame(staff, STAFF), ["staff_id"])
        for i, part in enumerate(portions):
            path = f"{tmp_path}/{len(portions)}-{len(portions[0])}-{i}"
            versions.add_changes(state, spark.createDataFrame(part, FEED), ["staff_id"]).write.parquet(path)
            state = spark.read.parquet(path)
        assert sorted(map(tuple, versions.versions(state).collect()), key=str) == want


WAITS = ("server_id bigint, captured_at timestamp_ntz, wait_type string, waiting_tasks_count bigint, "
         "wait_time_ms bigint, signal_wait_time_ms bigint")


def test_retired_waits_leave_totals_and_the_same_later_deltas(spark, tmp_path):
    r, rows = random.Random(5), []
    for server, kind in [(1, "A"), (1, "B"), (2, "A")]:
        tasks = ms = 0
        for day in range(21):
            if r.random() < 0.15:
                tasks = ms = 0  # a restart
            tasks, ms = tasks + r.randrange(9), ms + r.randrange(99)
            if (server, day) != (2, 20):
                rows.append((server, T0 + dt.timedelta(days=day, hours=server), kind, tasks, ms, ms // 2))
    rows += [(3, T0, "C", 5, 5, 5), *rows[:7]]
    delivery = spark.createDataFrame(rows, WAITS)
    first, second = T0 + dt.timedelta(days=5, hours=1, minutes=30), T0 + dt.timedelta(days=16)

    def store(name):
        history.load_history(spark, {"waits": delivery}, f"{tmp_path}/{name}", f"{tmp_path}/{name}-aside")
        return f"{tmp_path}/{name}/waits", f"{tmp_path}/{name}-weekly", delivery.schema

    held = lambda s: sorted(map(tuple, history.read_days(spark, s[0], s[2]).drop(history.DAY).collect()))
    steps, once = store("steps"), store("once")
    totals = lambda s, cut: sorted(map(tuple, retention.retire_waits(spark, *s, cut).collect()))
    early = totals(steps, first)
    kept = held(steps)
    assert totals(steps, first) == early and held(steps) == kept
    assert sum(t[3] for t in early) == len({x for x in rows if x[1] < first})
    assert {x for x in kept if x[1] >= first} == {x for x in rows if x[1] >= first}
    assert sorted((x[0], x[2]) for x in kept if x[1] < first) == [(1, "A"), (1, "B"), (2, "A"), (3, "C")]
    assert totals(steps, second) == totals(once, second) and held(steps) == held(once)
    later = F.col("captured_at") >= F.lit(second).cast("timestamp_ntz")
    deltas = lambda df: sorted(map(tuple, waits.wait_deltas(df).where(later).collect()))
    assert deltas(history.read_days(spark, once[0], once[2])) == deltas(delivery)
    assert totals((f"{tmp_path}/none", f"{tmp_path}/none-weekly", delivery.schema), first) == []


def test_only_missing_and_damaged_copies_count_as_unreadable(spark, tmp_path):
    tables = {name: spark.range(9).coalesce(1) for name in ("whole", "damaged", "missing")}
    snapshots.snapshot_tables(spark, tables, str(tmp_path), T0)
    copy = lambda name: tmp_path / snapshots.copy_path(str(tmp_path), name, T0)
    for file in copy("damaged").glob("*.parquet"):
        (copy("damaged") / f".{file.name}.crc").unlink(missing_ok=True)
        file.write_bytes(b"not a table")
    copy("missing").rename(tmp_path / "elsewhere")
    found = {r.table_name: r.status for r in snapshots.verify_snapshot(spark, str(tmp_path)).collect()}
    assert found == {"whole": "ok", "damaged": "unreadable", "missing": "unreadable"}
    with pytest.MonkeyPatch.context() as patch:
        def lost(_):
            raise PySparkException("executor lost")
        patch.setattr(snapshots, "table_fingerprint", lost)
        with pytest.raises(PySparkException):
            snapshots.verify_snapshot(spark, str(tmp_path))
