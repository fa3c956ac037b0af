"""Wait-statistics jobs over a table root, with SQL stating each result.

Each job takes ``(spark, root)`` where ``root`` holds ``wait_stats.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dbfleet.functions.rules import (BENIGN_WAITS_DIAGNOSTIC, BENIGN_WAITS_LAB, BENIGN_WAITS_TOP10,
                                     WAIT_CATEGORY_RULES)
from dbfleet.functions.sqltext import sql_half_up, sql_list
from dbfleet.operators import waits
from dbfleet.sources.catalog import read_table


def wait_pareto(spark: SparkSession, root: str) -> DataFrame:
    """Top waits per capture up to 99 percent of wait time (the flagship report)."""
    return waits.wait_pareto(read_table(spark, root, "wait_stats"))


def wait_pareto_lab(spark: SparkSession, root: str) -> DataFrame:
    """Top waits up to 95 percent, ignoring the lab scripts' benign list."""
    return waits.wait_pareto_lab(read_table(spark, root, "wait_stats"))


def top_resource_waits(spark: SparkSession, root: str) -> DataFrame:
    """Ten largest resource waits per capture."""
    return waits.top_resource_waits(read_table(spark, root, "wait_stats"))


def signal_wait_ratio(spark: SparkSession, root: str) -> DataFrame:
    """CPU (signal) versus resource share of wait time, benign types excluded."""
    return waits.signal_wait_ratio(read_table(spark, root, "wait_stats"))


def signal_wait_ratio_health(spark: SparkSession, root: str) -> DataFrame:
    """The health-check form of the signal ratio, over every wait type."""
    return waits.signal_wait_ratio(read_table(spark, root, "wait_stats"), ignore=None)


def wait_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Wait activity between consecutive captures, restarts taken into account."""
    return waits.wait_deltas(read_table(spark, root, "wait_stats"))


def wait_pareto_interval(spark: SparkSession, root: str) -> DataFrame:
    """Top waits per capture over the activity since the previous capture."""
    return waits.wait_pareto_interval(read_table(spark, root, "wait_stats"))


def server_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Restarts detected from falling cumulative wait counters."""
    return waits.server_restarts(read_table(spark, root, "wait_stats"))


def wait_categories(spark: SparkSession, root: str) -> DataFrame:
    """Wait time per capture and wait category, with each category's share."""
    return waits.wait_categories(read_table(spark, root, "wait_stats"))


def _pareto_sql(threshold: int, ignore) -> str:
    # The running share is taken by a self-join on rank, as the original script does.
    return f"""
WITH d AS (SELECT DISTINCT * FROM wait_stats),
w AS (
  SELECT server_id, captured_at, wait_type, waiting_tasks_count AS c,
         wait_time_ms AS w, signal_wait_time_ms AS s,
         SUM(wait_time_ms) OVER (PARTITION BY server_id, captured_at) AS total,
         ROW_NUMBER() OVER (PARTITION BY server_id, captured_at
                            ORDER BY wait_time_ms DESC, wait_type) AS rn
  FROM d
  WHERE wait_type NOT IN ({sql_list(ignore)}) AND waiting_tasks_count <> 0)
SELECT w1.server_id, w1.captured_at, CAST(w1.rn AS INTEGER) AS rank, w1.wait_type,
       {sql_half_up('w1.w', '1000', 2, 16)} AS wait_s,
       {sql_half_up('w1.w - w1.s', '1000', 2, 16)} AS resource_s,
       {sql_half_up('w1.s', '1000', 2, 16)} AS signal_s,
       w1.c AS wait_count,
       {sql_half_up('100 * w1.w', 'w1.total', 2, 5)} AS wait_pct,
       {sql_half_up('w1.w', '1000 * w1.c', 4, 16)} AS avg_wait_s,
       {sql_half_up('w1.w - w1.s', '1000 * w1.c', 4, 16)} AS avg_resource_s,
       {sql_half_up('w1.s', '1000 * w1.c', 4, 16)} AS avg_signal_s
FROM w w1 JOIN w w2
  ON w2.server_id = w1.server_id AND w2.captured_at = w1.captured_at AND w2.rn <= w1.rn
GROUP BY ALL
HAVING w1.rn = 1 OR 100 * (SUM(CAST(w2.w AS HUGEINT)) - w1.w) < {threshold} * w1.total
"""


WAIT_PARETO_SQL = _pareto_sql(99, BENIGN_WAITS_DIAGNOSTIC)
WAIT_PARETO_LAB_SQL = _pareto_sql(95, BENIGN_WAITS_LAB)

TOP_RESOURCE_WAITS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM wait_stats WHERE wait_type NOT IN ({sql_list(BENIGN_WAITS_TOP10)})),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY server_id, captured_at
              ORDER BY wait_time_ms - signal_wait_time_ms DESC, wait_type) AS rn FROM d)
SELECT server_id, captured_at, CAST(rn AS INTEGER) AS rank, wait_type,
       {sql_half_up('wait_time_ms - signal_wait_time_ms', '1000', 2, 16)} AS resource_s,
       {sql_half_up('wait_time_ms', '1000', 2, 16)} AS wait_s,
       {sql_half_up('signal_wait_time_ms', '1000', 2, 16)} AS signal_s,
       waiting_tasks_count AS wait_count
FROM r WHERE rn <= 10
"""


def _signal_sql(ignore) -> str:
    where = f"WHERE wait_type NOT IN ({sql_list(ignore)})" if ignore else ""
    return f"""
WITH d AS (SELECT DISTINCT * FROM wait_stats {where}),
t AS (SELECT server_id, captured_at, SUM(CAST(signal_wait_time_ms AS HUGEINT)) AS ss,
             SUM(CAST(wait_time_ms AS HUGEINT)) AS sw FROM d GROUP BY ALL)
SELECT server_id, captured_at,
       {sql_half_up('100 * ss', 'sw', 2, 5)} AS signal_pct,
       {sql_half_up('100 * (sw - ss)', 'sw', 2, 5)} AS resource_pct
FROM t
"""


SIGNAL_WAIT_RATIO_SQL = _signal_sql(BENIGN_WAITS_DIAGNOSTIC)
SIGNAL_WAIT_RATIO_HEALTH_SQL = _signal_sql(None)

WAIT_DELTAS_SQL = """
WITH d AS (SELECT DISTINCT server_id, captured_at, wait_type, waiting_tasks_count AS t,
                  wait_time_ms AS w, signal_wait_time_ms AS s FROM wait_stats),
p AS (SELECT *, lag(captured_at) OVER w AS prev_captured_at, lag(t) OVER w AS pt,
             lag(w) OVER w AS pw, lag(s) OVER w AS ps
      FROM d WINDOW w AS (PARTITION BY server_id, wait_type ORDER BY captured_at))
SELECT server_id, captured_at, wait_type, prev_captured_at,
       CASE WHEN prev_captured_at IS NULL THEN NULL WHEN t < pt OR w < pw OR s < ps THEN t ELSE t - pt END AS tasks_delta,
       CASE WHEN prev_captured_at IS NULL THEN NULL WHEN t < pt OR w < pw OR s < ps THEN w ELSE w - pw END AS wait_ms_delta,
       CASE WHEN prev_captured_at IS NULL THEN NULL WHEN t < pt OR w < pw OR s < ps THEN s ELSE s - ps END AS signal_ms_delta,
       (t < pt OR w < pw OR s < ps) AS reset
FROM p
"""

SERVER_RESTARTS_SQL = """
WITH d AS (SELECT DISTINCT server_id, captured_at, wait_type, waiting_tasks_count AS t,
                  wait_time_ms AS w FROM wait_stats),
c AS (SELECT DISTINCT server_id, captured_at FROM d),
pc AS (SELECT c.server_id, c.captured_at,
              (SELECT max(c2.captured_at) FROM c c2 WHERE c2.server_id = c.server_id
                 AND c2.captured_at < c.captured_at) AS prev_captured_at FROM c)
SELECT pc.server_id, pc.captured_at, pc.prev_captured_at,
       CAST(count(cur.wait_type) FILTER (WHERE cur.w < prev.w OR cur.t < prev.t) AS BIGINT) AS falling_types,
       count(cur.wait_type) FILTER (WHERE cur.w < prev.w OR cur.t < prev.t) > 0 AS restarted
FROM pc
LEFT JOIN d cur ON cur.server_id = pc.server_id AND cur.captured_at = pc.captured_at
LEFT JOIN d prev ON prev.server_id = pc.server_id AND prev.captured_at = pc.prev_captured_at
               AND prev.wait_type = cur.wait_type
WHERE pc.prev_captured_at IS NOT NULL
GROUP BY ALL
"""

WAIT_PARETO_INTERVAL_SQL = _pareto_sql(99, BENIGN_WAITS_DIAGNOSTIC).replace(
    "WITH d AS (SELECT DISTINCT * FROM wait_stats),",
    "WITH d AS (SELECT server_id, captured_at, wait_type, tasks_delta AS waiting_tasks_count, "
    "wait_ms_delta AS wait_time_ms, signal_ms_delta AS signal_wait_time_ms FROM ("
    + WAIT_DELTAS_SQL + ") WHERE prev_captured_at IS NOT NULL),")


def _category_sql() -> str:
    arms = []
    for pattern, category in WAIT_CATEGORY_RULES:
        cond = (f"starts_with(wait_type, '{pattern[:-1]}')" if pattern.endswith("%")
                else f"wait_type = '{pattern}'")
        arms.append(f"WHEN {cond} THEN '{category}'")
    return "CASE " + " ".join(arms) + " ELSE 'Other' END"


WAIT_CATEGORIES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM wait_stats),
g AS (SELECT server_id, captured_at, {_category_sql()} AS category,
             CAST(count(*) FILTER (WHERE waiting_tasks_count > 0) AS BIGINT) AS wait_types,
             sum(wait_time_ms) AS wait_ms, sum(signal_wait_time_ms) AS signal_ms,
             sum(CASE WHEN {_category_sql()} <> 'Idle' AND wait_type NOT IN ({sql_list(BENIGN_WAITS_DIAGNOSTIC)})
                      THEN wait_time_ms ELSE 0 END) AS busy_ms
      FROM d GROUP BY ALL),
t AS (SELECT *, sum(busy_ms) OVER (PARTITION BY server_id, captured_at) AS busy,
             row_number() OVER (PARTITION BY server_id, captured_at ORDER BY wait_ms DESC, category) AS rn
      FROM g)
SELECT server_id, captured_at, CAST(rn AS INTEGER) AS rank, category, wait_types,
       {sql_half_up('wait_ms', 1000, 2, 16)} AS wait_s,
       {sql_half_up('signal_ms', 1000, 2, 16)} AS signal_s,
       CASE WHEN category <> 'Idle' THEN {sql_half_up('busy_ms * 100', 'busy', 2, 5)} END AS wait_pct
FROM t
"""
