"""Writers and streams, each run in a fresh folder: rows survive every rewrite,
a damaged snapshot is caught, and a stream restarted from its checkpoint ends
where an uninterrupted run ends."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dbfleet.operators import changes, maintenance
from dbfleet.sources import delimited, snapshots
from dbfleet.sources.catalog import SCHEMAS, read_table
from dbfleet.streaming import alerts
from dbfleet.streaming import changes as stream

AS_OF = dt.datetime(2026, 3, 16)


def _fresh():
    return tempfile.mkdtemp(prefix="dbfleet-test-")


def _same_rows(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_cluster_table_orders_files_by_key(spark, sf001):
    log = read_table(spark, sf001, "error_log")
    out = _fresh() + "/clustered"
    back = maintenance.cluster_table(log, ["server_id", "log_date"], out, partitions=6)
    assert _same_rows(back, log)
    ranges = sorted(maintenance.file_key_ranges(spark, out, ["server_id", "log_date"]).collect(),
                    key=lambda r: tuple(r["first_key"]))
    assert len(ranges) > 1
    for a, b in zip(ranges, ranges[1:]):
        assert tuple(a["last_key"]) <= tuple(b["first_key"])


def test_compaction_keeps_rows(spark, sf001):
    d = _fresh()
    read_table(spark, sf001, "error_log").repartition(40).write.parquet(f"{d}/src")
    res = maintenance.compact_table(spark, f"{d}/src", f"{d}/dst", 8 * 1024 * 1024).first()
    assert res["files_before"] == 40 and res["action"] == "rebuild" and res["files_after"] == 1
    assert _same_rows(spark.read.parquet(f"{d}/dst"), spark.read.parquet(f"{d}/src"))


def test_copy_table_repeats_and_appends(spark, sf001):
    d = _fresh() + "/t"
    src = read_table(spark, sf001, "backups").filter("type = 'D'")
    n = src.count()
    assert maintenance.copy_table(src, d, "overwrite", 3).count() == 3 * n
    assert maintenance.copy_table(src, d, "append", 1).count() == 4 * n


def test_snapshot_verify_and_restore(spark, sf001):
    root = _fresh()
    tables = {"staff": read_table(spark, sf001, "staff").repartition(3),
              "staff_changes": read_table(spark, sf001, "staff_changes")}
    man = snapshots.snapshot_tables(spark, tables, root, AS_OF).collect()
    assert {m["table_name"]: m["row_count"] for m in man} == {"staff": 1000, "staff_changes": 2822}
    ok = {r["table_name"]: r["status"] for r in snapshots.verify_snapshot(spark, root).collect()}
    assert ok == {"staff": "ok", "staff_changes": "ok"}

    target = _fresh()
    first = {r["table_name"]: r["status"] for r in snapshots.restore_tables(spark, root, target).collect()}
    assert first == {"staff": "restored", "staff_changes": "skipped"}
    assert _same_rows(spark.read.parquet(f"{target}/staff"), tables["staff"])
    again = {r["table_name"]: r["status"] for r in snapshots.restore_tables(spark, root, target).collect()}
    assert again == {"staff": "skipped", "staff_changes": "skipped"}
    full = {r["table_name"]: r["status"] for r in
            snapshots.restore_tables(spark, root, target, replace=True, keep_changes=True).collect()}
    assert full == {"staff": "restored", "staff_changes": "restored"}

    # damage made up for the test: one data file of the staff copy goes missing
    copy = snapshots.copy_path(root, "staff", AS_OF)
    victim = sorted(f for f in os.listdir(copy) if f.endswith(".parquet"))[0]
    os.remove(os.path.join(copy, victim))
    bad = {r["table_name"]: r["status"] for r in snapshots.verify_snapshot(spark, root).collect()}
    assert bad == {"staff": "mismatch", "staff_changes": "ok"}


def test_checksum_tells_null_positions_apart(spark):
    a = spark.createDataFrame([("x", None)], "a string, b string")
    b = spark.createDataFrame([(None, "x")], "a string, b string")
    assert snapshots.table_fingerprint(a).first()["checksum"] != snapshots.table_fingerprint(b).first()["checksum"]


def test_delimited_round_trip_keeps_blanks_and_marks_bad_lines(spark, sf001):
    d = _fresh()
    staff = read_table(spark, sf001, "staff")
    delimited.write_csv(staff, f"{d}/csv")
    loaded = delimited.bulk_load_csv(spark, f"{d}/csv", SCHEMAS["staff"], target=f"{d}/loaded")
    good, bad = delimited.quarantine(loaded)
    assert bad.count() == 0 and _same_rows(good, staff)
    # a broken line made up for the test: a letter in the salary field
    with open(f"{d}/broken.csv", "w") as fh:
        fh.write("1, Ann ,Lee,,,1970-01-01,2000-01-01,1,12x.00,3,4,,2025-01-01 00:00:00\n")
    r = delimited.bulk_load_csv(spark, f"{d}/broken.csv", SCHEMAS["staff"], target=f"{d}/broken").first()
    assert r["first_name"] == " Ann " and r["salary"] is None and r["bad_record"].startswith("1, Ann ,")


def test_stream_restart_ends_where_one_run_ends(spark, sf001):
    d = _fresh()
    feed = read_table(spark, sf001, "staff_changes")
    # the feed is split into many files, in change order, and arrives in two parts
    parts = feed.withColumn("_part", F.pmod(F.col("change_seq"), F.lit(8)))
    for p in range(8):
        target = f"{d}/feed_a" if p < 4 else f"{d}/feed_b"
        parts.filter(F.col("_part") == p).drop("_part").write.mode("append").parquet(target)
    os.makedirs(f"{d}/feed", exist_ok=True)
    for f in os.listdir(f"{d}/feed_a"):
        if f.endswith(".parquet"):
            os.rename(f"{d}/feed_a/{f}", f"{d}/feed/a-{f}")
    src = spark.readStream.schema(SCHEMAS["staff_changes"]).option("maxFilesPerTrigger", 1).parquet(f"{d}/feed")
    stream.stream_changes(src, SCHEMAS["staff_changes"], f"{d}/state", f"{d}/ck", ["staff_id"]).awaitTermination()
    for f in os.listdir(f"{d}/feed_b"):
        if f.endswith(".parquet"):
            os.rename(f"{d}/feed_b/{f}", f"{d}/feed/b-{f}")
    src = spark.readStream.schema(SCHEMAS["staff_changes"]).option("maxFilesPerTrigger", 1).parquet(f"{d}/feed")
    stream.stream_changes(src, SCHEMAS["staff_changes"], f"{d}/state", f"{d}/ck", ["staff_id"]).awaitTermination()
    staff = read_table(spark, sf001, "staff")
    got = stream.current_table(spark, staff, f"{d}/state", SCHEMAS["staff_changes"], ["staff_id"])
    assert _same_rows(got, changes.apply_changes(staff, feed, ["staff_id"]))


def test_sustained_pressure_stream_equals_batch_for_closed_windows(spark, sf001):
    d = _fresh()
    pc = read_table(spark, sf001, "perf_counters")
    batch = alerts.sustained_pressure(pc)
    src = (spark.readStream.schema(SCHEMAS["perf_counters"]).option("pathGlobFilter", "perf_counters.parquet")
           .parquet(sf001))
    q = (alerts.sustained_pressure(src, watermark="1 day").writeStream.format("parquet")
         .option("path", f"{d}/out").option("checkpointLocation", f"{d}/ck").outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = spark.read.parquet(f"{d}/out")
    assert streamed.count() > 0
    closed = batch.join(streamed.select("server_id", "window_start"), ["server_id", "window_start"], "left_semi")
    assert _same_rows(streamed.select(*batch.columns), closed)


def test_compaction_below_the_limit_writes_nothing(spark):
    d = _fresh()
    spark.range(100_000).repartition(20).write.parquet(f"{d}/src")
    size = min(os.path.getsize(f"{d}/src/{f}") for f in os.listdir(f"{d}/src") if f.endswith(".parquet"))
    res = maintenance.compact_table(spark, f"{d}/src", f"{d}/dst", size).first()
    assert res["action"] == "none" and res["files_before"] == res["files_after"] == 20
    assert not os.path.exists(f"{d}/dst")


def test_reorganizing_merges_small_files_only(spark):
    d = _fresh()
    spark.range(900_000).repartition(9).write.parquet(f"{d}/src")
    size = max(os.path.getsize(f"{d}/src/{f}") for f in os.listdir(f"{d}/src") if f.endswith(".parquet"))
    spark.range(900_000, 902_000).repartition(2).write.mode("append").parquet(f"{d}/src")
    res = maintenance.compact_table(spark, f"{d}/src", f"{d}/dst", size).first()
    assert res["action"] == "reorganize" and res["files_before"] == 11 and res["files_after"] == 10
    assert spark.read.parquet(f"{d}/dst").distinct().count() == 902_000


def test_restore_takes_the_newest_snapshot(spark):
    root, target = _fresh(), _fresh()
    snapshots.snapshot_tables(spark, {"t": spark.range(10)}, root, dt.datetime(2026, 3, 1))
    snapshots.snapshot_tables(spark, {"t": spark.range(1000)}, root, dt.datetime(2026, 3, 2))
    assert snapshots.restore_tables(spark, root, target, replace=True).first()["restored_rows"] == 1000
    assert spark.read.parquet(f"{target}/t").count() == 1000
    old = snapshots.restore_tables(spark, root, target, replace=True, as_of=dt.datetime(2026, 3, 1))
    assert old.first()["restored_rows"] == 10


def test_failed_logins_do_not_depend_on_the_number_of_files(spark, sf001):
    d = _fresh()
    log = read_table(spark, sf001, "error_log")
    log.repartition(60).write.parquet(f"{d}/log")
    src = spark.readStream.schema(SCHEMAS["error_log"]).option("maxFilesPerTrigger", 15).parquet(f"{d}/log")
    alerts.failed_login_stream(src, f"{d}/lines", f"{d}/ck").awaitTermination()
    got = alerts.failed_login_table(spark, f"{d}/lines", SCHEMAS["error_log"])
    assert got.count() > 0 and _same_rows(got, alerts.failed_login_counts(log))


def test_a_damaged_change_store_is_an_error(spark):
    d = _fresh()
    os.makedirs(f"{d}/state")
    with open(f"{d}/state/part-0.parquet", "w") as f:
        f.write("made up for the test: not a Parquet file")
    base = spark.createDataFrame([], SCHEMAS["staff"])
    assert stream.current_table(spark, base, f"{d}/none", SCHEMAS["staff_changes"], ["staff_id"]) is base
    with pytest.raises(Exception, match="(?i)parquet"):
        stream.current_table(spark, base, f"{d}/state", SCHEMAS["staff_changes"], ["staff_id"]).collect()


def test_usage_counts_files_without_rows(spark, tmp_path):
    path = tmp_path / "table"
    spark.range(5).coalesce(1).write.parquet(str(path))
    spark.range(0).write.mode("append").parquet(str(path))
    files = list(path.glob("part-*"))
    assert len(files) > 1
    used = maintenance.file_usage(spark, str(path)).first()
    assert (used["rows"], used["files"], used["bytes"]) == (5, len(files), sum(f.stat().st_size for f in files))
