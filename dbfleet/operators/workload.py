"""Query workload: the costliest cached statements and procedures.

``query_stats`` has one row per cached statement per capture, keyed by the plan
handle and the statement's byte offsets into its batch; ``sql_texts`` maps a SQL
or plan handle of the same capture to the batch text.  Rankings are per capture
(or per capture and database) through ``row_number`` windows, which Spark runs
as a partial per-group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.exprs import K, half_up, idiv, micros_since_epoch, top_n, utf16_substring
from dbfleet.functions.rules import RESOURCE_DATABASE_ID


def _with_text(query_stats: DataFrame, sql_texts: DataFrame, handle_col: str, how: str = "inner") -> DataFrame:
    t = sql_texts.select(*K, F.col("handle").alias(handle_col),
                         F.col("database_id").alias("text_database_id"),
                         F.col("object_id").alias("text_object_id"), "text")
    return query_stats.join(t, [*K, handle_col], how)


def top_cpu_queries(query_stats: DataFrame, sql_texts: DataFrame, n: int = 50) -> DataFrame:
    """Per capture, the ``n`` statements with the most total worker time, of those
    whose plan has a text.  Only the ranked statements meet the texts."""
    known = sql_texts.select(*K, F.col("handle").alias("plan_handle"))
    r = top_n(query_stats.join(known, [*K, "plan_handle"], "left_semi"), K,
              [F.col("total_worker_time").desc(), F.col("plan_handle").asc(),
               F.col("statement_start_offset").asc(), F.col("statement_end_offset").asc()], n)
    r = _with_text(r, sql_texts, "plan_handle")
    e = F.col("execution_count")
    return r.select(
        *K, "rank", "plan_handle", "statement_start_offset", "execution_count", "total_worker_time",
        idiv("total_worker_time", e).alias("avg_worker_time"),
        idiv("total_elapsed_time", e).alias("avg_elapsed_time"),
        idiv("total_logical_reads", e).alias("avg_logical_reads"),
        idiv("total_physical_reads", e).alias("avg_physical_reads"),
        "creation_time", F.col("text").alias("query_text"),
    )


def _statements(ranked: DataFrame, sql_texts: DataFrame) -> DataFrame:
    j = _with_text(ranked, sql_texts, "sql_handle")
    return j.withColumn("statement", utf16_substring("text", "statement_start_offset", "statement_end_offset"))


def _ties():
    return [F.col("sql_handle").asc(), F.col("statement_start_offset").asc(),
            F.col("statement_end_offset").asc(), F.col("plan_handle").asc()]


def top_statements(query_stats: DataFrame, sql_texts: DataFrame, by: str = "executions") -> DataFrame:
    """The most executed statements per capture (``executions``, top 100), or
    the most logical I/O per execution per capture and database (``io``, top 50).

    Each ranked statement is cut out of its batch by its UTF-16 byte offsets.
    """
    known = sql_texts.select(*K, F.col("handle").alias("sql_handle"), "database_id")
    e = F.col("execution_count")
    if by == "executions":
        s = query_stats.join(known, [*K, "sql_handle"], "left_semi")
        r = _statements(top_n(s, K, [e.desc(), *_ties()], 100), sql_texts)
        return r.select(*K, "rank", "sql_handle", "statement_start_offset", "statement", "execution_count",
                        idiv("total_worker_time", e).alias("avg_worker_time"), "total_logical_reads")
    if by == "io":
        s = (query_stats.join(known.filter(F.col("database_id").isNotNull()), [*K, "sql_handle"])
             .withColumn("avg_io", idiv(F.col("total_logical_reads") + F.col("total_logical_writes"), e)))
        r = top_n(s, [*K, "database_id"], [F.col("avg_io").desc_nulls_last(), *_ties()], 50)
        r = _statements(r, sql_texts)
        return r.select(*K, "database_id", "rank", "sql_handle", "statement_start_offset", "statement",
                        "avg_io", "execution_count")
    raise ValueError(f"unknown ranking {by!r}")


def cpu_share_by_database(query_stats: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """Worker time per database with rank and percent of the capture's total.

    A statement's database is that of its plan's text.  The resource database
    is dropped before the total is taken; statements whose plan has no text or
    no database fall under a NULL database.  Worker time is in microseconds.
    """
    j = _with_text(query_stats, sql_texts, "plan_handle", "left")
    per_db = (j.withColumn("database_id", F.col("text_database_id"))
              .filter(F.col("database_id").isNull() | (F.col("database_id") != RESOURCE_DATABASE_ID))
              .groupBy(*K, "database_id").agg(F.sum("total_worker_time").alias("cpu_time_us")))
    r = top_n(per_db, K, [F.col("cpu_time_us").desc(), F.col("database_id").asc_nulls_last()], None)
    total = F.sum("cpu_time_us").over(Window.partitionBy(*K))
    return r.select(*K, "database_id", "rank", "cpu_time_us",
                    half_up(F.col("cpu_time_us").cast("decimal(38,0)") * 100, total, 2, 5).alias("cpu_pct"))


def single_use_plans(query_stats: DataFrame, sql_texts: DataFrame, n: int = 50) -> DataFrame:
    """The largest cached plans used exactly once, per capture.

    A plan's use count is the largest execution count of its statements; its size is
    the stored (UTF-16) size of its batch text in whole KB.  Plans with a
    database but no object are prepared statements, those without a database
    ad hoc batches.
    """
    plans = query_stats.groupBy(*K, "plan_handle").agg(F.max("execution_count").alias("usecounts"))
    plans = plans.filter(F.col("usecounts") == 1)
    t = sql_texts.filter(F.col("object_id").isNull()).select(
        *K, F.col("handle").alias("plan_handle"), "database_id", "text")
    j = plans.join(t, [*K, "plan_handle"], "inner").withColumn(
        "size_kb", idiv(F.octet_length(F.encode("text", "UTF-16LE")), 1024))
    r = top_n(j, K, [F.col("size_kb").desc(), F.col("plan_handle").asc()], n)
    return r.select(*K, "rank", "plan_handle",
                    F.when(F.col("database_id").isNull(), "Adhoc").otherwise("Prepared").alias("objtype"),
                    "usecounts", "size_kb", F.col("text").alias("query_text"))


def procedure_stats(query_stats: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """Per-procedure totals: statements whose batch belongs to a stored object,
    summed per (K, database_id, object_id).  ``cached_time`` is the earliest plan
    creation time of the procedure.  A plan runs as often as its most executed
    statement, a procedure as often as its plans together."""
    j = _with_text(query_stats, sql_texts, "sql_handle").filter(F.col("text_object_id").isNotNull())
    plans = j.groupBy(*K, F.col("text_database_id").alias("database_id"),
                      F.col("text_object_id").alias("object_id"), "plan_handle").agg(
        F.min("creation_time").alias("creation_time"), F.max("execution_count").alias("execution_count"),
        F.min("min_elapsed_time").alias("min_elapsed_time"), F.max("max_elapsed_time").alias("max_elapsed_time"),
        *[F.sum(c).alias(c) for c in ("total_worker_time", "total_elapsed_time", "last_elapsed_time",
                                      "total_logical_reads", "total_logical_writes", "total_physical_reads")])
    return plans.groupBy(*K, "database_id", "object_id").agg(
        F.min("creation_time").alias("cached_time"),
        F.sum("execution_count").alias("execution_count"),
        F.sum("total_worker_time").alias("total_worker_time"),
        F.sum("total_elapsed_time").alias("total_elapsed_time"),
        F.min("min_elapsed_time").alias("min_elapsed_time"),
        F.max("max_elapsed_time").alias("max_elapsed_time"),
        F.sum("last_elapsed_time").alias("last_elapsed_time"),
        F.sum("total_logical_reads").alias("total_logical_reads"),
        F.sum("total_logical_writes").alias("total_logical_writes"),
        F.sum("total_physical_reads").alias("total_physical_reads"))


_PROCEDURE_ORDER = {
    "executions": ("execution_count", 100),
    "avg_elapsed": ("avg_elapsed_time", 25),
    "variability": ("avg_elapsed_time", 25),
    "cpu": ("total_worker_time", 25),
    "logical_reads": ("total_logical_reads", 25),
    "physical_reads": ("total_physical_reads", 25),
    "logical_writes": ("total_logical_writes", 25),
}


def top_procedures(procedures: DataFrame, by: str = "executions") -> DataFrame:
    """Stored procedures ranked per capture and database with per-call averages
    and calls per minute since the procedure was cached, counted in minute boundaries."""
    key, n = _PROCEDURE_ORDER[by]
    e = F.col("execution_count")
    minutes = idiv(micros_since_epoch("captured_at"), 60_000_000) - idiv(micros_since_epoch("cached_time"), 60_000_000)
    p = (procedures
         .withColumn("avg_worker_time", idiv("total_worker_time", e))
         .withColumn("avg_elapsed_time", idiv("total_elapsed_time", e))
         .withColumn("avg_logical_reads", idiv("total_logical_reads", e))
         .withColumn("avg_physical_reads", idiv("total_physical_reads", e))
         .withColumn("avg_logical_writes", idiv("total_logical_writes", e))
         .withColumn("calls_per_minute", F.coalesce(idiv(e, minutes), F.lit(0).cast("bigint"))))
    if by == "physical_reads":
        p = p.filter(F.col("total_physical_reads") > 0)
    if by == "logical_writes":
        p = p.filter(F.col("total_logical_writes") > 0)
    order = [F.col(key).desc()]
    if by == "physical_reads":
        order.append(F.col("total_logical_reads").desc())
    order.append(F.col("object_id").asc())
    r = top_n(p, [*K, "database_id"], order, n)
    cols = [*K, "database_id", "rank", "object_id", "execution_count", "calls_per_minute",
            "avg_worker_time", "total_worker_time", "avg_elapsed_time", "avg_logical_reads",
            "avg_physical_reads", "avg_logical_writes", "cached_time"]
    if by == "variability":
        cols += ["min_elapsed_time", "max_elapsed_time", "last_elapsed_time"]
    return r.select(*cols)


def procedure_rankings(query_stats: DataFrame, sql_texts: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` stored procedures per capture and database that rank highest by
    each of six measures, with the measured ``value``.

    A procedure's plans are found by their handle; its executions are summed over
    the plans, its times, reads and writes over all their statements."""
    texts = (sql_texts.where("object_id is not null and database_id is not null")
             .select(*K, F.col("handle").alias("plan_handle"), "database_id", "object_id").distinct())
    sums = ("total_elapsed_time", "total_worker_time", "total_logical_reads", "total_physical_reads",
            "total_logical_writes")
    plans = query_stats.join(texts, [*K, "plan_handle"]).groupBy(*K, "database_id", "object_id", "plan_handle").agg(
        F.max("execution_count").alias("execution_count"), F.min("min_elapsed_time").alias("min_elapsed_time"),
        F.max("max_elapsed_time").alias("max_elapsed_time"), *[F.sum(c).alias(c) for c in sums])
    procedures = plans.groupBy(*K, "database_id", "object_id").agg(
        F.sum("execution_count").alias("execution_count"), F.min("min_elapsed_time").alias("min_elapsed_time"),
        F.max("max_elapsed_time").alias("max_elapsed_time"), *[F.sum(c).alias(c) for c in sums])
    procedures = procedures.withColumn("avg_elapsed_time", idiv("total_elapsed_time", "execution_count"))
    # The last column breaks ties; only positive reads and writes are ranked.
    measures = {"avg_elapsed": "avg_elapsed_time", "variability": "avg_elapsed_time", "cpu": "total_worker_time",
                "logical_reads": "total_logical_reads", "physical_reads": "total_physical_reads",
                "logical_writes": "total_logical_writes"}
    entries = F.explode(F.array(*[F.struct(
        F.lit(name).alias("ranking"), F.col(c).alias("value"),
        (F.col("total_logical_reads") if name == "physical_reads" else F.lit(0).cast("bigint")).alias("_tie"))
        for name, c in measures.items()]))
    ranked = procedures.select("*", entries.alias("_e")).select(*procedures.columns, "_e.*").where(
        "ranking not in ('physical_reads', 'logical_writes') or value > 0")
    top = top_n(ranked, [*K, "database_id", "ranking"],
                [F.col("value").desc(), F.col("_tie").desc(), F.col("object_id").asc()], n)
    return top.select(*K, "database_id", "ranking", "rank", "object_id", "value", "execution_count",
                      "avg_elapsed_time", "min_elapsed_time", "max_elapsed_time")


def statement_regressions(query_stats: DataFrame, sql_texts: DataFrame, factor: float = 2.0,
                          min_executions: int = 10) -> DataFrame:
    """Cached statements that ran markedly slower since the previous capture.

    A statement's plan instance is (server, plan handle, byte offsets, creation
    time): a plan that leaves the cache and comes back has a new creation time
    and counters from zero, so intervals are only taken within one instance.
    For each capture with a previous capture of the same instance, the average
    elapsed time per execution over the interval is compared with the average
    up to the previous capture; a statement is reported when the interval's
    average is at least ``factor`` times the earlier one and both sides have at
    least ``min_executions`` executions.  The comparison is made in integers
    (``interval_elapsed · before_execs ≥ factor · before_elapsed · interval_execs``).

    Copies are folded map-side by the deduplication before the lag's shuffle
    on the statement; only the reported rows meet the batch texts, from which
    the statement is cut by its offsets.
    """
    inst = ["server_id", "plan_handle", "statement_start_offset", "statement_end_offset", "creation_time"]
    stmt = ["server_id", "plan_handle", "statement_start_offset", "statement_end_offset"]
    qs = query_stats.dropDuplicates([*stmt, "captured_at"])
    w = Window.partitionBy(*inst).orderBy("captured_at")
    d = (qs.withColumn("prev_captured_at", F.lag("captured_at").over(w))
         .withColumn("_pe", F.lag("execution_count").over(w))
         .withColumn("_pel", F.lag("total_elapsed_time").over(w))
         .withColumn("_pw", F.lag("total_worker_time").over(w))
         .filter(F.col("prev_captured_at").isNotNull()))
    ie = F.col("execution_count") - F.col("_pe")
    iel = F.col("total_elapsed_time") - F.col("_pel")
    iw = F.col("total_worker_time") - F.col("_pw")
    slower = (iel.cast("decimal(38,0)") * F.col("_pe")
              >= F.lit(factor).cast("decimal(38,6)") * F.col("_pel").cast("decimal(38,0)") * ie)
    r = d.filter((ie >= min_executions) & (F.col("_pe") >= min_executions) & (iel > 0) & slower)
    r = r.select(
        *K, "prev_captured_at", "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset",
        "creation_time", ie.alias("executions"),
        idiv("_pel", "_pe").alias("avg_elapsed_before"),
        idiv(iel, ie).alias("avg_elapsed_interval"),
        idiv("_pw", "_pe").alias("avg_worker_before"),
        idiv(iw, ie).alias("avg_worker_interval"),
        half_up(iel.cast("decimal(38,0)") * F.col("_pe"), F.col("_pel").cast("decimal(38,0)") * ie, 2, 20)
        .alias("slowdown"))
    t = sql_texts.dropDuplicates([*K, "handle"]).select(*K, F.col("handle").alias("sql_handle"), "text")
    j = r.join(t, [*K, "sql_handle"], "left")
    return j.select(*r.columns, utf16_substring("text", "statement_start_offset", "statement_end_offset")
                    .alias("statement"))


def plan_cache_churn(query_stats: DataFrame) -> DataFrame:
    """How much of the plan cache is new at each capture: cached plans, plans
    created since the server's previous capture, and their percent.  Many new
    plans between daily captures point at recompilation or cache pressure.
    A server's first capture has no previous one, so its new-plan figures are
    NULL.

    Plans are formed by a partial aggregate, which folds a plan's statements
    and any copies on the map side; one row per plan then meets the small
    table of captures, and the counts per capture follow.
    """
    plans = (query_stats.select(*K, "plan_handle", "creation_time")
             .groupBy(*K, "plan_handle").agg(F.min("creation_time").alias("created")))
    captures = query_stats.select(*K).distinct().withColumn(
        "prev_captured_at", F.lag("captured_at").over(Window.partitionBy("server_id").orderBy("captured_at")))
    j = plans.join(captures, list(K), "inner")
    has_prev = F.col("prev_captured_at").isNotNull()
    g = j.groupBy(*K).agg(
        F.max("prev_captured_at").alias("prev_captured_at"),
        F.count(F.lit(1)).alias("plans"),
        F.count(F.when(F.col("created") > F.col("prev_captured_at"), 1)).alias("_new"))
    return g.select(*K, "prev_captured_at", "plans",
                    F.when(has_prev, F.col("_new")).alias("new_plans"),
                    F.when(has_prev, half_up(F.col("_new") * 100, F.col("plans"), 2, 5)).alias("new_pct"))
