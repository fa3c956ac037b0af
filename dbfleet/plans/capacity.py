"""Capacity, I/O and counter jobs over a table root, with SQL stating each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbfleet.functions.sqltext import sql_half_up
from dbfleet.operators import capacity, counters
from dbfleet.sources.catalog import read_table


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """User-database and tempdb files with size and growth in whole MB."""
    return capacity.file_inventory(read_table(spark, root, "files"))


def file_space(spark: SparkSession, root: str) -> DataFrame:
    """Total, available and used space of every database file."""
    return capacity.file_space(read_table(spark, root, "files"))


def file_space_temp(spark: SparkSession, root: str) -> DataFrame:
    """Space in the tempdb files of each capture."""
    return capacity.file_space_temp(read_table(spark, root, "files"))


def drive_latency(spark: SparkSession, root: str) -> DataFrame:
    """I/O latency and bytes per transfer per drive."""
    return capacity.drive_latency(read_table(spark, root, "file_io"), read_table(spark, root, "files"))


def drive_latency_interval(spark: SparkSession, root: str) -> DataFrame:
    """Drive latency over the activity since each file's previous capture."""
    return capacity.drive_latency_interval(read_table(spark, root, "file_io"), read_table(spark, root, "files"))


def tempdb_file_balance(spark: SparkSession, root: str) -> DataFrame:
    """Size and growth balance of tempdb's data files per capture."""
    return capacity.tempdb_file_balance(read_table(spark, root, "files"))


def log_size_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Log size against data size of every user database per capture."""
    return capacity.log_size_ratio(read_table(spark, root, "files"))


def file_io_stalls(spark: SparkSession, root: str) -> DataFrame:
    """Average I/O stall per operation of every file."""
    return capacity.file_io_stalls(read_table(spark, root, "file_io"), read_table(spark, root, "files"))


def file_io_profile(spark: SparkSession, root: str) -> DataFrame:
    """Read and write shares of stalls, operations and bytes of every file."""
    return capacity.file_io_profile(read_table(spark, root, "file_io"), read_table(spark, root, "files"))


def io_share_by_database(spark: SparkSession, root: str) -> DataFrame:
    """Each database's share of read and written bytes."""
    return capacity.io_share_by_database(read_table(spark, root, "file_io"))


def file_growth(spark: SparkSession, root: str) -> DataFrame:
    """Size change of every database file since its previous capture."""
    return capacity.file_growth(read_table(spark, root, "files"))


def counter_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-second performance counters as rates between consecutive captures."""
    return counters.counter_rates(read_table(spark, root, "perf_counters"))


def volume_space(spark: SparkSession, root: str) -> DataFrame:
    """Volumes holding database files with the space their files hold."""
    return capacity.volume_space(read_table(spark, root, "files"))


def log_space(spark: SparkSession, root: str) -> DataFrame:
    """Transaction log size and use per database from performance counters."""
    return counters.log_space(read_table(spark, root, "perf_counters"))


def cache_hit_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Buffer cache hit ratio per capture."""
    return counters.cache_hit_ratio(read_table(spark, root, "perf_counters"))


def page_life_by_node(spark: SparkSession, root: str) -> DataFrame:
    """Page life expectancy per memory node."""
    return counters.page_life_by_node(read_table(spark, root, "perf_counters"))


def memory_grants_pending(spark: SparkSession, root: str) -> DataFrame:
    """Queries waiting for a memory grant per capture."""
    return counters.memory_grants_pending(read_table(spark, root, "perf_counters"))


def counter_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Twenty memory and buffer counters per capture, rescaled."""
    return counters.counter_metrics(read_table(spark, root, "perf_counters"))


FILE_INVENTORY_SQL = """
SELECT server_id, captured_at, database_id, file_id, name, physical_name, type_desc, state_desc,
       size // 128 AS size_mb,
       CASE WHEN NOT is_percent_growth THEN growth // 128 END AS growth_mb,
       CASE WHEN is_percent_growth THEN growth END AS growth_pct,
       is_percent_growth
FROM files
WHERE (database_id > 4 AND database_id <> 32767) OR database_id = 2
"""

FILE_SPACE_SQL = f"""
SELECT server_id, captured_at, database_id, file_id, name, data_space_id,
       {sql_half_up('size', '128', 2, 18)} AS total_mb,
       {sql_half_up('size - used_pages', '128', 2, 18)} AS available_mb,
       {sql_half_up('100 * used_pages', 'size', 2, 5)} AS pct_used
FROM files
"""

FILE_SPACE_TEMP_SQL = f"""
SELECT server_id, captured_at, file_id, name, type_desc,
       size // 128 AS total_mb,
       size // 128 - used_pages // 128 AS free_mb,
       {sql_half_up('100 * used_pages', 'size', 2, 5)} AS pct_full
FROM files
WHERE database_id = 2 AND used_pages IS NOT NULL
"""

DRIVE_LATENCY_SQL = """
WITH t AS (
  SELECT f.server_id, f.captured_at, upper(substr(f.physical_name, 1, 2)) AS drive,
         sum(num_of_reads) AS r, sum(num_of_writes) AS w, sum(io_stall_read_ms) AS sr,
         sum(io_stall_write_ms) AS sw, sum(io_stall) AS s, sum(num_of_bytes_read) AS br,
         sum(num_of_bytes_written) AS bw
  FROM file_io i JOIN files f USING (server_id, captured_at, database_id, file_id)
  GROUP BY ALL)
SELECT server_id, captured_at, drive,
       CAST(CASE WHEN r = 0 THEN 0 ELSE sr // r END AS BIGINT) AS read_latency_ms,
       CAST(CASE WHEN w = 0 THEN 0 ELSE sw // w END AS BIGINT) AS write_latency_ms,
       CAST(CASE WHEN r + w = 0 THEN 0 ELSE s // (r + w) END AS BIGINT) AS latency_ms,
       CAST(CASE WHEN r = 0 THEN 0 ELSE br // r END AS BIGINT) AS bytes_per_read,
       CAST(CASE WHEN w = 0 THEN 0 ELSE bw // w END AS BIGINT) AS bytes_per_write,
       CAST(CASE WHEN r + w = 0 THEN 0 ELSE (br + bw) // (r + w) END AS BIGINT) AS bytes_per_transfer
FROM t
"""

FILE_IO_STALLS_SQL = f"""
SELECT i.server_id, i.captured_at, i.database_id, i.file_id, f.physical_name,
       f.size // 128 AS size_mb, num_of_reads, num_of_writes, io_stall,
       {sql_half_up('io_stall_read_ms', '1 + num_of_reads', 1, 18)} AS avg_read_stall_ms,
       {sql_half_up('io_stall_write_ms', '1 + num_of_writes', 1, 18)} AS avg_write_stall_ms,
       {sql_half_up('io_stall', '1 + num_of_reads + num_of_writes', 1, 18)} AS avg_io_stall_ms
FROM file_io i JOIN files f
  ON f.server_id = i.server_id AND f.captured_at = i.captured_at
 AND f.database_id = i.database_id AND f.file_id = i.file_id
"""


def _pct(a: str, b: str) -> str:
    return sql_half_up(f"100 * {a}", f"{a} + {b}", 1, 4)


FILE_IO_PROFILE_SQL = f"""
SELECT i.server_id, i.captured_at, i.database_id, i.file_id, f.type_desc,
       {_pct('io_stall_read_ms', 'io_stall_write_ms')} AS read_stall_pct,
       {_pct('io_stall_write_ms', 'io_stall_read_ms')} AS write_stall_pct,
       {_pct('num_of_reads', 'num_of_writes')} AS read_ops_pct,
       {_pct('num_of_writes', 'num_of_reads')} AS write_ops_pct,
       {_pct('num_of_bytes_read', 'num_of_bytes_written')} AS read_bytes_pct,
       {_pct('num_of_bytes_written', 'num_of_bytes_read')} AS write_bytes_pct,
       {sql_half_up('num_of_bytes_read', '1048576', 2, 20)} AS mb_read,
       {sql_half_up('num_of_bytes_written', '1048576', 2, 20)} AS mb_written
FROM file_io i JOIN files f
  ON f.server_id = i.server_id AND f.captured_at = i.captured_at
 AND f.database_id = i.database_id AND f.file_id = i.file_id
"""

IO_SHARE_BY_DATABASE_SQL = f"""
WITH d AS (
  SELECT server_id, captured_at, database_id,
         CAST(sum(CAST(num_of_bytes_read AS HUGEINT) + num_of_bytes_written) // 1048576 AS BIGINT) AS io_mb
  FROM file_io GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY server_id, captured_at ORDER BY io_mb DESC, database_id) AS rn,
             sum(io_mb) OVER (PARTITION BY server_id, captured_at) AS total FROM d)
SELECT server_id, captured_at, database_id, CAST(rn AS INTEGER) AS rank, io_mb,
       {sql_half_up('100 * io_mb', 'total', 2, 5)} AS io_pct
FROM r
"""

LOG_SPACE_SQL = f"""
WITH c AS (
  SELECT server_id, captured_at, trim(instance_name) AS database_name,
         max(CASE WHEN trim(counter_name) = 'Log File(s) Size (KB)' THEN cntr_value END) AS size_kb,
         max(CASE WHEN trim(counter_name) = 'Log File(s) Used Size (KB)' THEN cntr_value END) AS used_kb
  FROM perf_counters
  WHERE trim(object_name) LIKE '%:Databases' AND trim(instance_name) <> '_Total'
  GROUP BY ALL)
SELECT server_id, captured_at, database_name,
       {sql_half_up('size_kb', '1024', 2, 18)} AS log_size_mb,
       {sql_half_up('used_kb', '1024', 2, 18)} AS log_used_mb,
       {sql_half_up('100 * used_kb', 'size_kb', 2, 9)} AS log_used_pct
FROM c WHERE size_kb IS NOT NULL AND used_kb IS NOT NULL AND size_kb > 0
"""

CACHE_HIT_RATIO_SQL = f"""
WITH c AS (
  SELECT server_id, captured_at,
         max(CASE WHEN trim(counter_name) = 'Buffer cache hit ratio' THEN cntr_value END) AS hit,
         max(CASE WHEN trim(counter_name) = 'Buffer cache hit ratio base' THEN cntr_value END) AS base
  FROM perf_counters
  WHERE trim(object_name) LIKE '%:Buffer Manager'
    AND trim(counter_name) IN ('Buffer cache hit ratio', 'Buffer cache hit ratio base')
  GROUP BY ALL)
SELECT server_id, captured_at, {sql_half_up('100 * hit', 'base', 2, 5)} AS hit_ratio_pct FROM c
"""

PAGE_LIFE_BY_NODE_SQL = """
SELECT server_id, captured_at, trim(instance_name) AS node, cntr_value AS page_life_s
FROM perf_counters
WHERE trim(object_name) LIKE '%:Buffer Node' AND trim(counter_name) = 'Page life expectancy'
"""

MEMORY_GRANTS_PENDING_SQL = """
SELECT server_id, captured_at, cntr_value AS grants_pending
FROM perf_counters
WHERE trim(object_name) LIKE '%:Memory Manager' AND trim(counter_name) = 'Memory Grants Pending'
"""

FILE_GROWTH_SQL = """
WITH f AS (SELECT DISTINCT * FROM files),
l AS (SELECT *, lag(captured_at) OVER w AS prev_captured_at, lag(size) OVER w AS prev_size
      FROM f WINDOW w AS (PARTITION BY server_id, database_id, file_id ORDER BY captured_at))
SELECT server_id, captured_at, database_id, file_id, name, type_desc, prev_captured_at,
       size // 128 AS size_mb, prev_size // 128 AS prev_size_mb, size // 128 - prev_size // 128 AS growth_mb
FROM l
"""

COUNTER_RATES_SQL = f"""
WITH d AS (SELECT DISTINCT server_id, captured_at, trim(object_name) AS object_name,
                  trim(counter_name) AS counter_name, trim(instance_name) AS instance_name, cntr_value
           FROM perf_counters WHERE cntr_type = 272696576),
l AS (SELECT *, lag(captured_at) OVER w AS prev_captured_at, lag(cntr_value) OVER w AS pv,
             epoch_us(captured_at) - epoch_us(lag(captured_at) OVER w) AS us
      FROM d WINDOW w AS (PARTITION BY server_id, object_name, counter_name, instance_name ORDER BY captured_at))
SELECT server_id, captured_at, prev_captured_at, object_name, counter_name, instance_name, cntr_value,
       CASE WHEN cntr_value < pv THEN cntr_value ELSE cntr_value - pv END AS delta,
       us // 1000000 AS interval_s,
       CASE WHEN cntr_value >= pv THEN {sql_half_up('(cntr_value - pv) * 1000000', 'us', 2, 20)} END AS per_second,
       cntr_value < pv AS reset
FROM l WHERE prev_captured_at IS NOT NULL
"""

# the volume of a file: a UNC share, a drive letter, or a mount point's first segment
_VOLUME = r"""CASE WHEN regexp_matches(physical_name, '^\\\\[^\\]+\\[^\\]+')
                   THEN upper(regexp_extract(physical_name, '^(\\\\[^\\]+\\[^\\]+)', 1))
                 WHEN regexp_matches(physical_name, '^[A-Za-z]:') THEN upper(substr(physical_name, 1, 2))
                 WHEN regexp_matches(physical_name, '^/') THEN regexp_extract(physical_name, '^(/[^/]*)', 1)
                 ELSE physical_name END"""

VOLUME_SPACE_SQL = f"""
WITH f AS (SELECT *, {_VOLUME} AS volume FROM files),
g AS (SELECT server_id, captured_at, volume, count(*) AS files, sum(size) AS pages,
             sum(size - coalesce(used_pages, size)) AS free_pages FROM f GROUP BY ALL)
SELECT server_id, captured_at, volume, files,
       {sql_half_up('pages', '131072', 2, 18)} AS total_gb,
       {sql_half_up('free_pages', '131072', 2, 18)} AS free_gb,
       {sql_half_up('100 * free_pages', 'pages', 2, 5)} AS free_pct
FROM g
"""


def _rule_rows() -> str:
    rows = []
    for obj, counter, inst, unit, divisor, per_page in counters.COUNTER_RULES:
        i = "NULL" if inst is None else f"'{inst}'"
        rows.append(f"('{obj}', '{counter}', {i}, '{unit}', {divisor}, {str(per_page).upper()})")
    return ",\n  ".join(rows)


COUNTER_METRICS_SQL = f"""
WITH rules(object, counter, rule_instance, unit, divisor, per_page) AS (VALUES
  {_rule_rows()}),
pc AS (SELECT server_id, captured_at, regexp_replace(trim(object_name), '^[^:]*:', '') AS object,
              trim(counter_name) AS counter, trim(instance_name) AS instance, cntr_value FROM perf_counters)
SELECT pc.server_id, pc.captured_at, pc.object, pc.counter AS metric, pc.instance, r.unit,
       {sql_half_up('CASE WHEN r.per_page THEN CAST(pc.cntr_value AS HUGEINT) * 8192 ELSE pc.cntr_value END',
                    'r.divisor', 2, 20)} AS value
FROM pc JOIN rules r ON r.object = pc.object AND r.counter = pc.counter
WHERE r.rule_instance IS NULL OR r.rule_instance = pc.instance
"""


def _io_deltas_sql() -> str:
    cs = ("num_of_reads", "num_of_writes", "num_of_bytes_read", "num_of_bytes_written",
          "io_stall_read_ms", "io_stall_write_ms", "io_stall")
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in cs)
    fell = " OR ".join(f"{c} < p_{c}" for c in cs)
    picks = ", ".join(f"CASE WHEN {fell} THEN {c} ELSE {c} - p_{c} END AS {c}" for c in cs)
    return f"""
l AS (SELECT *, lag(captured_at) OVER w AS prev_captured_at, {lags}
      FROM file_io WINDOW w AS (PARTITION BY server_id, database_id, file_id ORDER BY captured_at)),
d AS (SELECT server_id, captured_at, database_id, file_id, {picks} FROM l WHERE prev_captured_at IS NOT NULL)"""


DRIVE_LATENCY_INTERVAL_SQL = "WITH " + _io_deltas_sql().strip() + ",\n" + DRIVE_LATENCY_SQL.strip()[
    len("WITH "):].replace("FROM file_io i JOIN files f", "FROM d i JOIN files f", 1) + "\n"

TEMPDB_FILE_BALANCE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM files WHERE database_id = 2 AND type_desc = 'ROWS'),
g AS (SELECT server_id, captured_at, count(*) AS data_files, sum(size) AS s, min(size) AS mn, max(size) AS mx,
             count(DISTINCT (growth, is_percent_growth)) AS gr
      FROM t GROUP BY ALL)
SELECT server_id, captured_at, data_files, s // 128 AS total_mb, mn // 128 AS smallest_mb, mx // 128 AS largest_mb,
       {sql_half_up('(mx - mn) * 100', 'mx', 2, 5)} AS spread_pct,
       mn = mx AS equal_size, gr = 1 AS equal_growth
FROM g
"""

LOG_SIZE_RATIO_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM files WHERE database_id > 4 AND database_id <> 32767),
g AS (SELECT server_id, captured_at, database_id,
             count(*) FILTER (WHERE type_desc = 'ROWS') AS data_files,
             count(*) FILTER (WHERE type_desc = 'LOG') AS log_files,
             sum(CASE WHEN type_desc = 'ROWS' THEN size ELSE 0 END) AS dt,
             sum(CASE WHEN type_desc = 'LOG' THEN size ELSE 0 END) AS lg
      FROM d GROUP BY ALL)
SELECT server_id, captured_at, database_id, data_files, log_files, dt // 128 AS data_mb, lg // 128 AS log_mb,
       {sql_half_up('lg * 100', 'dt', 2, 12)} AS log_pct_of_data
FROM g
"""
