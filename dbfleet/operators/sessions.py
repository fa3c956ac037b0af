"""Sessions, blocking and connections at capture time.

``sessions`` holds one row per (server_id, captured_at, session_id); sessions 1
to 50 are system sessions.  ``blocked`` names the blocking session (0 none,
negative for special owners such as an orphaned distributed transaction).
Text lookups are left or inner joins to ``sql_texts`` on (K, handle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbfleet.functions.exprs import K, first_chars, micros_since_epoch, rtrim_len, top_n, utf16_substring
from dbfleet.functions.rules import JOB_STEP_PROGRAM_PREFIX


def _texts(sql_texts: DataFrame, prefix: str) -> DataFrame:
    return sql_texts.select(
        *K, F.col("handle").alias(f"{prefix}handle"),
        F.col("database_id").alias(f"{prefix}text_database_id"),
        F.col("object_id").alias(f"{prefix}object_id"),
        F.col("text").alias(f"{prefix}text"))


def blocked_sessions(sessions: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """User sessions blocked by another session, with their text cut to size."""
    s = sessions.filter((F.col("session_id") > 50) & (F.col("blocked") > 0))
    t = _texts(sql_texts, "").withColumnRenamed("handle", "sql_handle")
    j = s.join(t, [*K, "sql_handle"], "inner")
    return j.select(
        *K, "session_id", F.col("blocked").alias("blocked_by"),
        first_chars("program_name", 99).alias("program_name"),
        first_chars("login_name", 99).alias("login_name"),
        "database_id",
        first_chars(F.col("object_id").cast("string"), 99).alias("object"),
        first_chars("text", 255).alias("query_text"),
        F.col("last_wait_type").alias("wait_type"),
    )


_HEAD_SCHEMA = T.StructType([
    T.StructField("server_id", T.LongType()), T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("session_id", T.LongType()), T.StructField("head_session_id", T.LongType()),
    T.StructField("depth", T.IntegerType()), T.StructField("cycle", T.BooleanType()),
    T.StructField("head_absent", T.BooleanType()),
])


def _walk_chains(session_ids, blocked, target_present):
    """Follow the blocking edges of one capture to their heads.

    The inputs hold the capture's blocked sessions: each session, the session
    blocking it, and whether that session is present in the capture.  A walk
    stops at the first session whose end is known and hands that back along its
    way, so every session is visited once.  Returns (session, head, depth, cycle,
    head_absent) rows; depth counts the sessions on the way, a cycle's included.
    """
    nxt = dict(zip(session_ids, blocked))
    present = dict(zip(session_ids, target_present))
    ends = {}
    for start in nxt:
        path, place, cur = [], {}, start
        while cur in nxt and cur not in ends and cur not in place:
            place[cur] = len(path)
            path.append(cur)
            cur = nxt[cur]
        if cur in place:
            loop = path[place[cur]:]
            ends.update(dict.fromkeys(loop, (min(loop), len(loop), True, False)))
            del path[place[cur]:]
        elif cur not in nxt:
            # cur is not blocked: either an unblocked session or absent from the capture
            last = path.pop()
            ends[last] = (cur, 1, False, not present[last])
        for s in reversed(path):
            head, depth, cycle, absent = ends[nxt[s]]
            ends[s] = (head, depth + 1, cycle, absent)
    return [(s, *ends[s]) for s in nxt]


def _heads_of_batches(batches):
    """Walk the captures of one partition, sorted by K, batch by batch.

    A capture's rows are contiguous but may run past the end of an Arrow batch,
    so the last capture of each batch waits for the next batch (or the end).
    One Python call handles a whole batch of captures.
    """
    import pandas as pd

    columns = [f.name for f in _HEAD_SCHEMA.fields]

    def walk(pdf):
        rows = []
        for (server_id, captured_at), g in pdf.groupby(["server_id", "captured_at"], sort=False):
            for r in _walk_chains(g["session_id"].tolist(), g["blocked"].tolist(),
                                  g["target_present"].tolist()):
                rows.append((server_id, captured_at, *r))
        res = pd.DataFrame(rows, columns=columns)
        res["depth"] = res["depth"].astype("int32")
        return res

    pending = None
    for pdf in batches:
        if pending is not None:
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf.iloc[-1]
        tail = (pdf["server_id"] == last["server_id"]) & (pdf["captured_at"] == last["captured_at"])
        pending = pdf[tail]
        if (~tail).any():
            yield walk(pdf[~tail])
    if pending is not None and not pending.empty:
        yield walk(pending)


def head_blockers(sessions: DataFrame) -> DataFrame:
    """For every blocked session, the session at the head of its blocking chain.

    A join first marks whether each edge's target is present in the capture.
    Only the blocked sessions then shuffle on K and are sorted by it, so each
    capture's edges are contiguous in one partition; the chains are walked
    there in Python, one call per Arrow batch rather than per capture.  A
    capture holds at most the server's session limit (32,767), so the rows a
    walk holds are bounded however many servers and captures the fleet has.
    """
    edges = sessions.filter(F.col("blocked") > 0).select(*K, "session_id", "blocked").dropDuplicates(
        [*K, "session_id"])
    targets = sessions.select(*K, F.col("session_id").alias("blocked")).distinct() \
        .withColumn("target_present", F.lit(True))
    marked = edges.join(targets, [*K, "blocked"], "left").withColumn(
        "target_present", F.coalesce(F.col("target_present"), F.lit(False)))
    grouped = marked.repartition(*K).sortWithinPartitions(*K)
    return grouped.mapInPandas(_heads_of_batches, _HEAD_SCHEMA)


def connection_counts_host(sessions: DataFrame) -> DataFrame:
    """Sessions per client host; a blank host is an internal process."""
    host = F.when(rtrim_len("host_name") == 0, F.lit("Internal Process")).otherwise(F.rtrim("host_name"))
    return sessions.groupBy(*K, host.alias("host")).agg(F.count("*").alias("session_count"))


def connection_counts_login(sessions: DataFrame) -> DataFrame:
    """User sessions per login and program, most first."""
    c = (sessions.filter(F.col("is_user_process"))
         .groupBy(*K, "login_name", "program_name").agg(F.count("*").alias("session_count")))
    r = top_n(c, K, [F.col("session_count").desc(), F.col("login_name").asc(), F.col("program_name").asc()],
              None)
    return r.select(*K, "login_name", "program_name", "session_count", "rank")


def connection_counts_address(sessions: DataFrame) -> DataFrame:
    """Sessions per client host, domain, program and login, most first.

    The collected sessions carry the client's host and domain but no network
    address, so the host (blanks trimmed) stands for the address.
    """
    c = (sessions.filter(F.col("is_user_process"))
         .groupBy(*K, F.trim("host_name").alias("client_host"), "nt_domain", "program_name", "login_name")
         .agg(F.count("*").alias("session_count")))
    r = top_n(c, K, [F.col("session_count").desc(), F.col("client_host").asc(), F.col("nt_domain").asc(),
                     F.col("program_name").asc(), F.col("login_name").asc()], None)
    return r.select(*K, "client_host", "nt_domain", "program_name", "login_name", "session_count", "rank")


def job_key_from_program(program_name="program_name"):
    """The first four bytes of the job id named in a job-step program name.

    Characters 32 to 39 are the id's first eight hex digits in reversed byte
    order; swapping the byte pairs back gives the leading eight digits of the
    job id as the job catalogue writes it.
    """
    hex8 = F.substring(F.col(program_name), 32, 8)
    return F.upper(F.concat(F.substring(hex8, 7, 2), F.substring(hex8, 5, 2),
                            F.substring(hex8, 3, 2), F.substring(hex8, 1, 2)))


def running_jobs(sessions: DataFrame, jobs: DataFrame, job_activity: DataFrame) -> DataFrame:
    """Agent jobs running at capture time: those that their sessions' program names
    point to and whose activity at that capture has no end yet."""
    s = (sessions.filter(F.col("program_name").startswith(JOB_STEP_PROGRAM_PREFIX))
         .select(*K, "session_id", job_key_from_program().alias("_key")))
    known = jobs.select("server_id", "job_id", F.col("name").alias("job_name"),
                        F.upper(F.substring("job_id", 1, 8)).alias("_key"))
    active = job_activity.filter(F.col("stop_execution_date").isNull()).select(*K, "job_id")
    j = s.join(known, ["server_id", "_key"], "inner").join(active, [*K, "job_id"], "left_semi")
    return j.select(*K, "session_id", "job_id", "job_name").distinct()


def open_transactions(sessions: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """Sessions holding open transactions in user databases, with their text.

    The collector's own session is left out.  ``minutes_since_login`` counts
    minute boundaries from login to capture, as the server's ``DATEDIFF`` does.
    """
    s = sessions.filter((F.col("open_tran") > 0) & (F.col("database_id") > 4) & ~F.col("is_collector"))
    t = _texts(sql_texts, "")
    j = s.join(t.withColumnRenamed("handle", "sql_handle"), [*K, "sql_handle"], "left")
    minutes = (F.call_function("div", micros_since_epoch("captured_at"), F.lit(60_000_000))
               - F.call_function("div", micros_since_epoch("login_time"), F.lit(60_000_000)))
    return j.select(
        *K, "session_id", "database_id", "login_name", "host_name", "program_name", "open_tran",
        F.when(F.col("is_user_process"), F.lit("Yes")).otherwise(F.lit("No")).alias("is_user"),
        "login_time", minutes.alias("minutes_since_login"),
        F.trim("text").alias("query_text"),
    )


def lock_blocking_pairs(sessions: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """Waiter and blocker session pairs of a capture, with both sessions' text.

    The blocker must be present in the same capture; each side's text is a left
    join, so a session without captured text keeps its pair.
    """
    w = sessions.filter(F.col("blocked") > 0).select(
        *K, F.col("session_id").alias("waiter_session_id"), F.col("blocked").alias("blocker_session_id"),
        F.col("last_wait_type").alias("wait_type"), F.col("database_id").alias("waiter_database_id"),
        F.col("sql_handle").alias("waiter_handle"))
    b = sessions.select(
        *K, F.col("session_id").alias("blocker_session_id"), F.col("status").alias("blocker_status"),
        F.col("sql_handle").alias("blocker_handle"))
    p = w.join(b, [*K, "blocker_session_id"], "inner")
    wt = sql_texts.select(*K, F.col("handle").alias("waiter_handle"), F.col("text").alias("waiter_text"))
    bt = sql_texts.select(*K, F.col("handle").alias("blocker_handle"), F.col("text").alias("blocker_text"))
    p = p.join(wt, [*K, "waiter_handle"], "left").join(bt, [*K, "blocker_handle"], "left")
    return p.select(*K, "waiter_session_id", "blocker_session_id", "wait_type", "waiter_database_id",
                    "blocker_status", "waiter_text", "blocker_text")


def waiting_task_detail(sessions: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """Waiting requests of user sessions with blocker, wait type and text.

    A session counts as waiting when it is suspended.  Parallel waits
    (``CXPACKET`` and ``CXCONSUMER``) are flagged.
    """
    s = sessions.filter(F.col("is_user_process") & (F.col("status") == "suspended"))
    t = sql_texts.select(*K, F.col("handle").alias("sql_handle"), "text")
    j = s.join(t, [*K, "sql_handle"], "left")
    return j.select(
        *K, "session_id", F.col("last_wait_type").alias("wait_type"),
        F.when(F.col("blocked") > 0, F.col("blocked")).alias("blocking_session_id"),
        F.col("last_wait_type").isin("CXPACKET", "CXCONSUMER").alias("is_parallel"),
        "database_id", "login_name", "program_name", "cmd",
        F.col("text").alias("query_text"),
    )


def task_state_counts(sessions: DataFrame) -> DataFrame:
    """User requests per state at each capture (running, runnable, suspended...)."""
    return (sessions.filter(F.col("is_user_process"))
            .groupBy(*K, F.col("status").alias("task_state"))
            .agg(F.count("*").alias("task_count")))


def waiting_task_detail_full(waiting_tasks: DataFrame, tasks: DataFrame, sessions: DataFrame,
                             requests: DataFrame, memory_grants: DataFrame, sql_texts: DataFrame,
                             query_plans: DataFrame) -> DataFrame:
    """Waiting tasks of user sessions from the task views, with blocker,
    degree of parallelism, the parallel node id, statement text and plan.

    For parallel waits (``CXPACKET``) the node id is the text after the last
    ``=`` of the resource description.  Tasks, sessions and requests are inner
    joins; the grant, text and plan are left joins, so a task without them
    keeps its row.

    All inputs grow with the captures, and texts and plans take far more memory
    than their compressed files suggest, so every join is a merge join: none
    passes through the driver as a broadcast table would.
    """
    wt = waiting_tasks.select(*K, "session_id", "exec_context_id", "waiting_task_address", "wait_type",
                              "wait_duration_ms", "blocking_session_id", "resource_description")
    t = tasks.select(*K, F.col("task_address").alias("waiting_task_address"), "scheduler_id", "task_state")
    s = sessions.filter(F.col("is_user_process")).select(*K, "session_id", "login_name", "program_name")
    r = requests.select(*K, "session_id", "database_id", "sql_handle", "plan_handle", "statement_start_offset",
                        "statement_end_offset")
    g = memory_grants.select(*K, "session_id", "dop")
    txt = sql_texts.select(*K, F.col("handle").alias("sql_handle"), "text")
    qp = query_plans.select(*K, "plan_handle", "query_plan")
    j = (wt.join(t.hint("merge"), [*K, "waiting_task_address"], "inner")
         .join(s.hint("merge"), [*K, "session_id"], "inner").join(r.hint("merge"), [*K, "session_id"], "inner")
         .join(g.hint("merge"), [*K, "session_id"], "left").join(txt.hint("merge"), [*K, "sql_handle"], "left")
         .join(qp.hint("merge"), [*K, "plan_handle"], "left"))
    node = F.when(F.col("wait_type") == "CXPACKET", F.substring_index("resource_description", "=", -1))
    return j.select(
        *K, "session_id", "exec_context_id", "scheduler_id", "task_state", "wait_type", "wait_duration_ms",
        "blocking_session_id", "dop", node.alias("node_id"), "database_id", "login_name", "program_name",
        utf16_substring("text", "statement_start_offset", "statement_end_offset").alias("statement"),
        "query_plan")


def blocking_summary(sessions: DataFrame) -> DataFrame:
    """Per capture with blocking: how many sessions were blocked, by how many
    chain heads, how many chains were cycles, how many heads were absent from
    the capture, the longest chain, and the head blocking the most sessions
    (the lowest session id on a tie) with its count.

    Built on ``head_blockers``: the roll-up reads one row per blocked session
    only, and both groupings are partial aggregates, so what is shuffled for
    them is at most one row per chain head.
    """
    hb = head_blockers(sessions)
    per_head = hb.groupBy(*K, "head_session_id", "cycle", "head_absent").agg(
        F.count(F.lit(1)).alias("_n"), F.max("depth").alias("_d"))
    s = per_head.groupBy(*K).agg(
        F.sum("_n").alias("blocked_sessions"),
        F.count(F.when(~F.col("cycle"), 1)).alias("chain_heads"),
        F.count(F.when(F.col("cycle"), 1)).alias("cycles"),
        F.count(F.when(F.col("head_absent"), 1)).alias("absent_heads"),
        F.max("_d").alias("max_depth"),
        F.max(F.struct("_n", (-F.col("head_session_id")).alias("_h"))).alias("_top"))
    return s.select(*K, "blocked_sessions", "chain_heads", "cycles", "absent_heads", "max_depth",
                    (-F.col("_top._h")).alias("top_head_session_id"), F.col("_top._n").alias("top_head_blocked"))


def login_activity(sessions: DataFrame) -> DataFrame:
    """Every login seen connected to each server over the captures: first and
    last capture it was seen in, the number of captures, its sessions in all
    and at the busiest capture, and the distinct client hosts and programs it
    came from (blank names not counted).  User sessions only, the collector's
    own left out.

    Two grouped passes, both partial aggregates: sessions per login and
    capture, then per login; the distinct hosts and programs are counted from
    (login, host) and (login, program) pairs, so a login with a third of all
    sessions is folded on the map side.
    """
    s = (sessions.filter(F.col("is_user_process") & ~F.col("is_collector"))
         .dropDuplicates([*K, "session_id"]))
    per_capture = s.groupBy("server_id", "login_name", "captured_at").agg(F.count(F.lit(1)).alias("_n"))
    a = per_capture.groupBy("server_id", "login_name").agg(
        F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"),
        F.count(F.lit(1)).alias("captures"), F.sum("_n").alias("sessions"), F.max("_n").alias("peak_sessions"))
    host, program = F.trim("host_name"), F.trim("program_name")
    b = s.groupBy("server_id", "login_name").agg(
        F.count_distinct(F.when(host != "", host)).alias("hosts"),
        F.count_distinct(F.when(program != "", program)).alias("programs"))
    return a.join(b, ["server_id", "login_name"], "inner").select(
        "server_id", "login_name", "first_seen", "last_seen", "captures", "sessions", "peak_sessions", "hosts",
        "programs")
