"""Wait statistics: where server time goes, and what changed between captures.

Input is ``wait_stats``: one row per (server_id, captured_at, wait_type) with
cumulative counters since the server's last restart.  Redelivered captures
arrive as identical copies; every operator counts them once.

Partitioning: copies are dropped first, by an aggregate that Spark folds on
the map side, so even a capture sent many times reaches the shuffle about once
per map task.  The per-capture operators then shuffle on K = (server_id,
captured_at) and rank and sum inside that partitioning.  A capture holds one
row per wait type, so a partition is bounded by the server's wait-type
catalogue (about a thousand names) however large the fleet grows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.exprs import K, half_up, top_n
from dbfleet.functions.rules import (BENIGN_WAITS_DIAGNOSTIC, BENIGN_WAITS_LAB, BENIGN_WAITS_TOP10,
                                     WAIT_CATEGORY_RULES)

WAIT_KEY = (*K, "wait_type")


def _per_capture(wait_stats: DataFrame, ignore: Iterable[str] | None) -> DataFrame:
    """Drop ignored types and redelivered copies.

    The deduplication is an aggregate, so Spark folds copies on the map side
    before its shuffle: a capture sent many times costs one row per map task,
    not one task holding every copy.  The per-capture ranking or sum that
    follows shuffles the deduplicated rows on K.
    """
    df = wait_stats
    if ignore:
        df = df.filter(~F.col("wait_type").isin(list(ignore)))
    return df.dropDuplicates(list(WAIT_KEY))


def _seconds(ms: Column) -> Column:
    return half_up(ms, 1000, 2, 16)


def wait_pareto(wait_stats: DataFrame, threshold: float = 99,
                ignore: Iterable[str] | None = BENIGN_WAITS_DIAGNOSTIC) -> DataFrame:
    """The wait types that together make up ``threshold`` percent of wait time.

    Per capture, benign types and types never waited on are dropped, the rest is
    ranked by wait time (ties by name), and a row is kept while the share of the
    rows ranked before it is under the threshold, so the row that crosses it
    stays.  The cut is tested in integers: ``100 × before < threshold × total``.
    """
    # copies are whole-row identical, so the count filter can run before the
    # deduplication and reach the Parquet scan
    df = _per_capture(wait_stats.filter(F.col("waiting_tasks_count") != 0), ignore)
    by_k = Window.partitionBy(*K)
    ordered = by_k.orderBy(F.col("wait_time_ms").desc(), F.col("wait_type").asc())
    before = Window.partitionBy(*K).orderBy(F.col("wait_time_ms").desc(), F.col("wait_type").asc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    w, s, c = F.col("wait_time_ms"), F.col("signal_wait_time_ms"), F.col("waiting_tasks_count")
    ranked = (df
              .withColumn("_total", F.sum(w).over(by_k))
              .withColumn("rank", F.row_number().over(ordered))
              .withColumn("_before", F.coalesce(F.sum(w).over(before), F.lit(0))))
    thr = F.lit(threshold).cast("decimal(38,6)")
    kept = ranked.filter((F.col("rank") == 1)
                         | (F.col("_before").cast("decimal(38,0)") * 100 < thr * F.col("_total")))
    den = c * F.lit(1000)
    return kept.select(
        *K, "rank", "wait_type",
        _seconds(w).alias("wait_s"),
        _seconds(w - s).alias("resource_s"),
        _seconds(s).alias("signal_s"),
        c.alias("wait_count"),
        half_up(w.cast("decimal(38,0)") * 100, F.col("_total"), 2, 5).alias("wait_pct"),
        half_up(w, den, 4, 16).alias("avg_wait_s"),
        half_up(w - s, den, 4, 16).alias("avg_resource_s"),
        half_up(s, den, 4, 16).alias("avg_signal_s"),
    )


def wait_pareto_lab(wait_stats: DataFrame) -> DataFrame:
    """The lab form: a 95 percent cut over the lab scripts' shorter benign list."""
    return wait_pareto(wait_stats, threshold=95, ignore=BENIGN_WAITS_LAB)


def top_resource_waits(wait_stats: DataFrame, n: int = 10,
                       ignore: Iterable[str] | None = BENIGN_WAITS_TOP10) -> DataFrame:
    """Per capture, the ``n`` wait types with the most resource (non-signal) wait."""
    df = _per_capture(wait_stats, ignore)
    w, s = F.col("wait_time_ms"), F.col("signal_wait_time_ms")
    ranked = top_n(df, K, [(w - s).desc(), F.col("wait_type").asc()], n)
    return ranked.select(
        *K, "rank", "wait_type",
        _seconds(w - s).alias("resource_s"),
        _seconds(w).alias("wait_s"),
        _seconds(s).alias("signal_s"),
        F.col("waiting_tasks_count").alias("wait_count"),
    )


def signal_wait_ratio(wait_stats: DataFrame,
                      ignore: Iterable[str] | None = BENIGN_WAITS_DIAGNOSTIC) -> DataFrame:
    """Share of wait time spent waiting for a CPU (signal) versus for a resource.

    Two aggregation levels, both with map-side partial aggregation: copies
    collapse on (K, wait_type), then sums roll up to K.  A hot capture is
    pre-aggregated before it is shuffled.
    """
    df = wait_stats
    if ignore:
        df = df.filter(~F.col("wait_type").isin(list(ignore)))
    once = df.groupBy(*WAIT_KEY).agg(F.max("wait_time_ms").alias("w"), F.max("signal_wait_time_ms").alias("s"))
    tot = once.groupBy(*K).agg(F.sum("w").alias("sw"), F.sum("s").alias("ss"))
    return tot.select(
        *K,
        half_up(F.col("ss").cast("decimal(38,0)") * 100, "sw", 2, 5).alias("signal_pct"),
        half_up((F.col("sw") - F.col("ss")).cast("decimal(38,0)") * 100, "sw", 2, 5).alias("resource_pct"),
    )


def counter_deltas(df: DataFrame, keys: Iterable[str], counters: Iterable[str],
                   suffix: str = "_delta") -> DataFrame:
    """Activity between consecutive captures of cumulative counters.

    Rows are ordered by ``captured_at`` within (server_id, *keys).  When any
    counter fell, the server restarted (or its counters were cleared) in between,
    so the deltas are the new values themselves.  The first capture has NULL
    deltas and NULL ``reset``.
    """
    keys, counters = list(keys), list(counters)
    w = Window.partitionBy("server_id", *keys).orderBy("captured_at")
    out = df.withColumn("prev_captured_at", F.lag("captured_at").over(w))
    for c in counters:
        out = out.withColumn(f"_prev_{c}", F.lag(c).over(w))
    fell = None
    for c in counters:
        cond = F.col(c) < F.col(f"_prev_{c}")
        fell = cond if fell is None else (fell | cond)
    out = out.withColumn("reset", fell)
    for c in counters:
        out = out.withColumn(
            f"{c}{suffix}",
            F.when(F.col("prev_captured_at").isNull(), F.lit(None).cast("bigint"))
             .when(F.col("reset"), F.col(c))
             .otherwise(F.col(c) - F.col(f"_prev_{c}")))
    return out.drop(*[f"_prev_{c}" for c in counters])


def wait_deltas(wait_stats: DataFrame) -> DataFrame:
    """Per (server, wait type), the wait activity since the previous capture.

    Copies are folded map-side by the deduplication; the lag window then
    shuffles the single rows on (server_id, wait_type).
    """
    once = wait_stats.dropDuplicates(list(WAIT_KEY))
    d = counter_deltas(once, ["wait_type"],
                       ["waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms"])
    return d.select(
        *K, "wait_type", "prev_captured_at",
        F.col("waiting_tasks_count_delta").alias("tasks_delta"),
        F.col("wait_time_ms_delta").alias("wait_ms_delta"),
        F.col("signal_wait_time_ms_delta").alias("signal_ms_delta"),
        "reset",
    )


def server_restarts(wait_stats: DataFrame) -> DataFrame:
    """Restarts between consecutive captures of a server, seen as falling counters.

    Each capture is compared with the server's previous capture over the wait
    types present in both.  The per-type previous value comes from a ``lag`` over
    (server, wait type); it counts only when it belongs to the server's previous
    capture, which a small per-server window over distinct captures supplies.
    """
    once = wait_stats.dropDuplicates(list(WAIT_KEY))
    by_type = Window.partitionBy("server_id", "wait_type").orderBy("captured_at")
    typed = (once
             .withColumn("_type_prev_at", F.lag("captured_at").over(by_type))
             .withColumn("_fell", (F.col("wait_time_ms") < F.lag("wait_time_ms").over(by_type))
                         | (F.col("waiting_tasks_count") < F.lag("waiting_tasks_count").over(by_type))))
    captures = once.select(*K).distinct()
    by_server = Window.partitionBy("server_id").orderBy("captured_at")
    captures = (captures.withColumn("prev_captured_at", F.lag("captured_at").over(by_server))
                .filter(F.col("prev_captured_at").isNotNull()))
    falls = (typed.filter(F.col("_type_prev_at").isNotNull())
             .groupBy(*K, "_type_prev_at")
             .agg(F.sum(F.when(F.col("_fell"), 1).otherwise(0)).alias("_n")))
    joined = captures.join(
        falls, (captures.server_id == falls.server_id) & (captures.captured_at == falls.captured_at)
        & (captures.prev_captured_at == falls._type_prev_at), "left")
    return joined.select(
        captures.server_id, captures.captured_at, captures.prev_captured_at,
        F.coalesce(falls._n, F.lit(0)).cast("bigint").alias("falling_types"),
        (F.coalesce(falls._n, F.lit(0)) > 0).alias("restarted"),
    )


def wait_pareto_interval(wait_stats: DataFrame, threshold: float = 99,
                         ignore: Iterable[str] | None = BENIGN_WAITS_DIAGNOSTIC) -> DataFrame:
    """The wait Pareto over the activity since each server's previous capture
    rather than since its last restart: the counters are first turned into
    deltas (a fall means a restart, and the new value is the delta), and the
    first capture of every wait type, which has no interval, is left out."""
    d = wait_deltas(wait_stats).filter(F.col("prev_captured_at").isNotNull())
    interval = d.select(*K, "wait_type", F.col("tasks_delta").alias("waiting_tasks_count"),
                        F.col("wait_ms_delta").alias("wait_time_ms"),
                        F.col("signal_ms_delta").alias("signal_wait_time_ms"))
    return wait_pareto(interval, threshold, ignore)


def wait_category(wait_type: str | Column = "wait_type", rules=WAIT_CATEGORY_RULES) -> Column:
    """The category of a wait type: the first rule that matches, exact names
    before prefixes, else ``Other``.  A chain of built-in comparisons, so it
    stays inside generated code."""
    t = F.col(wait_type) if isinstance(wait_type, str) else wait_type
    out = None
    for pattern, category in rules:
        cond = t.startswith(pattern[:-1]) if pattern.endswith("%") else t == pattern
        out = F.when(cond, category) if out is None else out.when(cond, category)
    return out.otherwise("Other")


def wait_categories(wait_stats: DataFrame) -> DataFrame:
    """Wait time per capture and wait category since the server's restart.

    Each category row gives the number of its wait types that were waited on,
    its wait and signal time in seconds, and its share of the capture's busy
    time (NULL for ``Idle``), ranked by wait time.  Busy time leaves out ``Idle``
    and the benign types of other categories, which only wait for work.  One
    shuffle on K: copies are dropped, summed and ranked there.
    """
    df = _per_capture(wait_stats, None).withColumn("category", wait_category())
    works = (F.col("category") != "Idle") & ~F.col("wait_type").isin(*BENIGN_WAITS_DIAGNOSTIC)
    g = df.groupBy(*K, "category").agg(
        F.sum(F.when(F.col("waiting_tasks_count") > 0, 1).otherwise(0)).cast("bigint").alias("wait_types"),
        F.sum("wait_time_ms").alias("wait_ms"), F.sum("signal_wait_time_ms").alias("signal_ms"),
        F.sum(F.when(works, F.col("wait_time_ms")).otherwise(0)).alias("busy_ms"))
    busy = F.sum("busy_ms").over(Window.partitionBy(*K))
    ranked = top_n(g, K, [F.col("wait_ms").desc(), F.col("category").asc()], None)
    return ranked.select(
        *K, "rank", "category", "wait_types",
        _seconds(F.col("wait_ms")).alias("wait_s"),
        _seconds(F.col("signal_ms")).alias("signal_s"),
        F.when(F.col("category") != "Idle",
               half_up(F.col("busy_ms").cast("decimal(38,0)") * 100, busy, 2, 5)).alias("wait_pct"),
    )
