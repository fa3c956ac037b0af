"""Capacity and I/O: file sizes, free space, latency and each database's share.

Inputs are the ``files`` and ``file_io`` snapshots, both keyed by
(server_id, captured_at, database_id, file_id).  Sizes are in 8 KB pages, so
``pages div 128`` is whole megabytes.  Joins between the two are equi-joins on
the full file key, which Spark plans as a co-partitioned sort-merge (or hash)
join; neither side is broadcast because both grow with the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.exprs import K, half_up, idiv, idiv_or_zero, micros_since_epoch, top_n
from dbfleet.functions.rules import RESOURCE_DATABASE_ID, TEMPDB_ID
from dbfleet.operators.waits import counter_deltas

FILE_KEY = (*K, "database_id", "file_id")


def _user_or_tempdb(c="database_id"):
    d = F.col(c)
    return ((d > 4) & (d != RESOURCE_DATABASE_ID)) | (d == TEMPDB_ID)


def file_inventory(files: DataFrame) -> DataFrame:
    """Files of user databases and tempdb with size and growth in whole MB.

    Growth is in pages unless ``is_percent_growth``; a percent is reported as a
    percent and never converted as if it were pages.
    """
    pct = F.col("is_percent_growth")
    return files.filter(_user_or_tempdb()).select(
        *FILE_KEY, "name", "physical_name", "type_desc", "state_desc",
        idiv("size", 128).alias("size_mb"),
        F.when(~pct, idiv("growth", 128)).alias("growth_mb"),
        F.when(pct, F.col("growth")).alias("growth_pct"),
        "is_percent_growth",
    )


def file_space(files: DataFrame) -> DataFrame:
    """Total, available and used share of every database file."""
    size, used = F.col("size"), F.col("used_pages")
    return files.select(
        *FILE_KEY, "name", "data_space_id",
        half_up(size, 128, 2, 18).alias("total_mb"),
        half_up(size - used, 128, 2, 18).alias("available_mb"),
        half_up(used.cast("decimal(38,0)") * 100, size, 2, 5).alias("pct_used"),
    )


def file_space_temp(files: DataFrame) -> DataFrame:
    """tempdb files with whole-MB size and free space and percent full."""
    size, used = F.col("size"), F.col("used_pages")
    return files.filter((F.col("database_id") == TEMPDB_ID) & used.isNotNull()).select(
        *K, "file_id", "name", "type_desc",
        idiv(size, 128).alias("total_mb"),
        (idiv(size, 128) - idiv(used, 128)).alias("free_mb"),
        half_up(used.cast("decimal(38,0)") * 100, size, 2, 5).alias("pct_full"),
    )


def _io_with_files(file_io: DataFrame, files: DataFrame, file_cols) -> DataFrame:
    return file_io.join(files.select(*FILE_KEY, *file_cols), list(FILE_KEY), "inner")


def drive_of(physical_name="physical_name"):
    """The drive: the first two characters of the path, upper-cased."""
    return F.upper(F.substring(F.col(physical_name), 1, 2))


def drive_totals(file_io: DataFrame, files: DataFrame) -> DataFrame:
    """Per (K, drive) sums of the cumulative I/O counters of its files."""
    j = _io_with_files(file_io, files, ["physical_name"]).withColumn("drive", drive_of())
    return j.groupBy(*K, "drive").agg(
        F.sum("num_of_reads").alias("r"), F.sum("num_of_writes").alias("w"),
        F.sum("io_stall_read_ms").alias("sr"), F.sum("io_stall_write_ms").alias("sw"),
        F.sum("io_stall").alias("s"), F.sum("num_of_bytes_read").alias("br"),
        F.sum("num_of_bytes_written").alias("bw"))


def drive_latency(file_io: DataFrame, files: DataFrame) -> DataFrame:
    """Read, write and overall latency and bytes per transfer per drive.

    Integer division throughout; a figure whose divisor is 0 is 0.
    """
    t = drive_totals(file_io, files)
    r, w = F.col("r"), F.col("w")
    return t.select(
        *K, "drive",
        idiv_or_zero("sr", r).alias("read_latency_ms"),
        idiv_or_zero("sw", w).alias("write_latency_ms"),
        idiv_or_zero("s", r + w).alias("latency_ms"),
        idiv_or_zero("br", r).alias("bytes_per_read"),
        idiv_or_zero("bw", w).alias("bytes_per_write"),
        idiv_or_zero(F.col("br") + F.col("bw"), r + w).alias("bytes_per_transfer"),
    )


def file_io_stalls(file_io: DataFrame, files: DataFrame) -> DataFrame:
    """Average stall per operation of every file; the 1 added to each divisor
    keeps a file with no operations (but a recorded stall) defined."""
    j = _io_with_files(file_io, files, ["physical_name", "size"])
    r, w = F.col("num_of_reads"), F.col("num_of_writes")
    return j.select(
        *FILE_KEY, "physical_name",
        idiv("size", 128).alias("size_mb"),
        "num_of_reads", "num_of_writes", "io_stall",
        half_up("io_stall_read_ms", r + 1, 1, 18).alias("avg_read_stall_ms"),
        half_up("io_stall_write_ms", w + 1, 1, 18).alias("avg_write_stall_ms"),
        half_up("io_stall", r + w + 1, 1, 18).alias("avg_io_stall_ms"),
    )


def _share(a: str, b: str):
    return (half_up(F.col(a).cast("decimal(38,0)") * 100, F.col(a) + F.col(b), 1, 4),
            half_up(F.col(b).cast("decimal(38,0)") * 100, F.col(a) + F.col(b), 1, 4))


def file_io_profile(file_io: DataFrame, files: DataFrame) -> DataFrame:
    """Read and write shares of stall time, operations and bytes per file."""
    j = _io_with_files(file_io, files, ["type_desc"])
    rs, ws = _share("io_stall_read_ms", "io_stall_write_ms")
    ro, wo = _share("num_of_reads", "num_of_writes")
    rb, wb = _share("num_of_bytes_read", "num_of_bytes_written")
    return j.select(
        *FILE_KEY, "type_desc",
        rs.alias("read_stall_pct"), ws.alias("write_stall_pct"),
        ro.alias("read_ops_pct"), wo.alias("write_ops_pct"),
        rb.alias("read_bytes_pct"), wb.alias("write_bytes_pct"),
        half_up("num_of_bytes_read", 1048576, 2, 20).alias("mb_read"),
        half_up("num_of_bytes_written", 1048576, 2, 20).alias("mb_written"),
    )


def io_share_by_database(file_io: DataFrame) -> DataFrame:
    """Each database's read plus written MB and its share of the capture's total.

    Bytes are summed first and then truncated to whole MB; rank and share use the
    truncated figure.
    """
    per_db = file_io.groupBy(*K, "database_id").agg(
        F.sum(F.col("num_of_bytes_read") + F.col("num_of_bytes_written")).alias("_bytes"))
    per_db = per_db.withColumn("io_mb", idiv("_bytes", 1048576))
    ranked = top_n(per_db, K, [F.col("io_mb").desc(), F.col("database_id").asc()], None)
    total = F.sum("io_mb").over(Window.partitionBy(*K))
    return ranked.select(
        *K, "database_id", "rank", "io_mb",
        half_up(F.col("io_mb").cast("decimal(38,0)") * 100, total, 2, 5).alias("io_pct"),
    )


def volume_of(physical_name="physical_name"):
    """The volume a file lives on: ``\\\\host\\share`` for a UNC path, the drive
    letter for a drive path, otherwise the first path segment of a mount point."""
    p = F.col(physical_name)
    unc = F.regexp_extract(p, r"^(\\\\[^\\]+\\[^\\]+)", 1)
    mount = F.regexp_extract(p, r"^(/[^/]*)", 1)
    return (F.when(unc != "", F.upper(unc))
            .when(p.rlike(r"^[A-Za-z]:"), F.upper(F.substring(p, 1, 2)))
            .when(mount != "", mount)
            .otherwise(p))


def volume_space(files: DataFrame) -> DataFrame:
    """Distinct volumes holding database files, with the space their files hold.

    The collected tables carry no volume-level capacity, so ``total_gb`` is the
    space allocated to database files on the volume and ``free_gb`` the part of
    it not yet used by data (offline files count as fully used).
    """
    f = files.withColumn("volume", volume_of())
    agg = f.groupBy(*K, "volume").agg(
        F.count("*").alias("files"),
        F.sum("size").alias("_pages"),
        F.sum(F.col("size") - F.coalesce(F.col("used_pages"), F.col("size"))).alias("_free"))
    return agg.select(
        *K, "volume", "files",
        half_up("_pages", 128 * 1024, 2, 18).alias("total_gb"),
        half_up("_free", 128 * 1024, 2, 18).alias("free_gb"),
        half_up(F.col("_free").cast("decimal(38,0)") * 100, "_pages", 2, 5).alias("free_pct"),
    )


def file_growth(files: DataFrame) -> DataFrame:
    """Size change of every database file since the server's previous capture
    of it, in whole MB; the first capture of a file has no previous size.

    Copies are folded map-side by the deduplication; the lag window then
    shuffles on (server_id, database_id, file_id), and a file's captures are
    bounded by the history kept, not by the fleet.
    """
    w = Window.partitionBy("server_id", "database_id", "file_id").orderBy("captured_at")
    f = (files.dropDuplicates(list(FILE_KEY))
         .withColumn("prev_captured_at", F.lag("captured_at").over(w))
         .withColumn("_prev_size", F.lag("size").over(w)))
    return f.select(
        *FILE_KEY, "name", "type_desc", "prev_captured_at",
        idiv("size", 128).alias("size_mb"),
        idiv("_prev_size", 128).alias("prev_size_mb"),
        (idiv("size", 128) - idiv("_prev_size", 128)).alias("growth_mb"),
    )


IO_COUNTERS = ("num_of_reads", "num_of_writes", "num_of_bytes_read", "num_of_bytes_written",
               "io_stall_read_ms", "io_stall_write_ms", "io_stall")


def drive_latency_interval(file_io: DataFrame, files: DataFrame) -> DataFrame:
    """Drive latency over the activity since each file's previous capture
    rather than since the server started, so a recent slowdown is not hidden
    behind the whole uptime's average.

    Each file's cumulative counters become deltas (a fall in any counter
    means a restart, and the new values are the deltas); a file's first
    capture has no interval and is left out.  The deltas then go through the
    same per-drive sums and integer ratios as ``drive_latency``.
    """
    d = counter_deltas(file_io, ["database_id", "file_id"], IO_COUNTERS)
    interval = d.filter(F.col("prev_captured_at").isNotNull()).select(
        *FILE_KEY, *[F.col(f"{c}_delta").alias(c) for c in IO_COUNTERS])
    return drive_latency(interval, files)


def tempdb_file_balance(files: DataFrame) -> DataFrame:
    """Whether tempdb's data files are sized and grown alike, per capture.

    Allocations are spread over the data files in proportion to their free
    space, so an unequal file draws more of them and its allocation pages
    become a point of contention.  Per capture: the number of data files, their
    total, smallest and largest size in whole MB, the spread between the
    smallest and largest as a percent of the largest, and whether all files
    have the same size and the same growth setting.
    """
    t = (files.filter((F.col("database_id") == TEMPDB_ID) & (F.col("type_desc") == "ROWS"))
         .dropDuplicates(list(FILE_KEY)))
    g = t.groupBy(*K).agg(
        F.count(F.lit(1)).alias("data_files"),
        F.sum("size").alias("_size"), F.min("size").alias("_min"), F.max("size").alias("_max"),
        F.count_distinct("growth", "is_percent_growth").alias("_growths"))
    return g.select(
        *K, "data_files",
        idiv("_size", 128).alias("total_mb"), idiv("_min", 128).alias("smallest_mb"),
        idiv("_max", 128).alias("largest_mb"),
        half_up((F.col("_max") - F.col("_min")).cast("decimal(38,0)") * 100, "_max", 2, 5).alias("spread_pct"),
        (F.col("_min") == F.col("_max")).alias("equal_size"),
        (F.col("_growths") == 1).alias("equal_growth"))


def log_size_ratio(files: DataFrame) -> DataFrame:
    """Each user database's log size against its data size, per capture: data
    and log files, whole MB of each, and the log as a percent of the data.  A
    log far larger than its data usually means log backups are not running or
    a long transaction holds the log.
    """
    d = files.filter(_user_or_tempdb() & (F.col("database_id") != TEMPDB_ID)).dropDuplicates(list(FILE_KEY))
    rows, log = F.col("type_desc") == "ROWS", F.col("type_desc") == "LOG"
    g = d.groupBy(*K, "database_id").agg(
        F.count(F.when(rows, 1)).alias("data_files"), F.count(F.when(log, 1)).alias("log_files"),
        F.sum(F.when(rows, F.col("size")).otherwise(0)).alias("_data"),
        F.sum(F.when(log, F.col("size")).otherwise(0)).alias("_log"))
    return g.select(
        *K, "database_id", "data_files", "log_files",
        idiv("_data", 128).alias("data_mb"), idiv("_log", 128).alias("log_mb"),
        half_up(F.col("_log").cast("decimal(38,0)") * 100, "_data", 2, 12).alias("log_pct_of_data"))


#: Times are counted from 2020 on, which keeps the sums of their squares small.
_ORIGIN_MICROS = 1_577_836_800_000_000
#: One 8 KB page per microsecond, in MB per day.
_MB_PER_DAY = 675_000_000.0


def storage_forecast(files: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Daily growth of every database and its expected size after ``horizon_days``.

    The size of a capture is that of all files, log files and offline ones included,
    in MB.  Growth is the slope of the least-squares line through all captures; it and
    the forecast are NULL with a single one.  A shrinking database is expected to reach 0
    at the least.  The slope comes from whole-number sums that fold before the shuffle, so
    it doesn't depend on the order of the rows.
    """
    database = ["server_id", "database_id"]
    whole = lambda c: c.cast("decimal(38,0)")
    size = (files.groupBy(*FILE_KEY).agg(F.max("size").alias("size"))  # copies of a row count once
            .groupBy(*database, "captured_at").agg(F.sum("size").alias("pages")))
    t, y = whole(micros_since_epoch("captured_at") - _ORIGIN_MICROS), whole(F.col("pages"))
    n, total = whole(F.count(F.lit(1))), lambda c: whole(F.sum(c))
    rise, run = n * total(t * y) - total(t) * total(y), n * total(t * t) - total(t) * total(t)
    slope = F.when(run > 0, rise.cast("double") / run.cast("double") * _MB_PER_DAY)
    growth, last = F.col("_growth"), F.col("last_size_mb")
    return (size.groupBy(*database).agg(
        F.max("captured_at").alias("last_captured_at"), F.count(F.lit(1)).alias("captures"),
        (F.max_by("pages", "captured_at") / 128).alias("last_size_mb"), slope.alias("_growth"))
        .select(*database, "last_captured_at", "captures", "last_size_mb",
                F.round(growth, 3).cast("decimal(18,3)").alias("growth_mb_per_day"),
                F.when(growth.isNotNull(), F.greatest(last + horizon_days * growth, F.lit(0.0))).alias("forecast_mb")))
