"""Error logs, agent jobs and backups: event histories keyed by server.

These tables are histories rather than snapshots: ``error_log`` lines (read
twice at times, so exact copies are dropped), ``job_history`` step rows with
integer-coded dates and ``backups`` sets.  Filters are plain column predicates,
so dates, archives and types reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbfleet.functions.exprs import first_chars, half_up, idiv, micros_between, ntz_literal, top_n
from dbfleet.functions.ordering import previous_in_order

LOG_COLUMNS = ("server_id", "archive", "log_date", "process_info", "log_text")


def contains_all(text: str | Column, terms: Iterable[str]) -> Column:
    """True when the text contains every term, case ignored."""
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    cond = F.lit(True)
    for term in terms:
        cond = cond & t.contains(term.lower())
    return cond


def log_search(error_log: DataFrame, terms: Sequence[str], archives: Sequence[int] | None = None,
               start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Log lines containing every term (case ignored), in the given archives and
    in ``[start, end)``.  Exact copies of a line count once."""
    df = error_log
    if archives is not None:
        df = df.filter(F.col("archive").isin(list(archives)))
    if start is not None:
        df = df.filter(F.col("log_date") >= ntz_literal(start))
    if end is not None:
        df = df.filter(F.col("log_date") < ntz_literal(end))
    return df.filter(contains_all("log_text", terms)).select(*LOG_COLUMNS).distinct()


def log_search_failed_logins(error_log: DataFrame, as_of: dt.datetime, days: int = 4) -> DataFrame:
    """Failed logins in the current log from midnight ``days`` days back to the
    midnight after ``as_of``."""
    day = as_of.date()
    start = dt.datetime.combine(day - dt.timedelta(days=days), dt.time())
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    return log_search(error_log, ["login", "failed"], [0], start, end).drop("archive")


def log_search_slow_io(error_log: DataFrame) -> DataFrame:
    """Slow I/O warnings (requests over 15 seconds) in the five newest archives."""
    return log_search(error_log, ["taking longer than 15 seconds"], [0, 1, 2, 3, 4])


def run_timestamp(run_date: str = "run_date", run_time: str = "run_time") -> Column:
    """A timestamp from the agent's integer ``yyyyMMdd`` date and ``HHmmss`` time."""
    d, t = F.col(run_date), F.col(run_time)
    return F.make_timestamp_ntz(
        idiv(d, 10000), F.pmod(idiv(d, 100), F.lit(100)), F.pmod(d, F.lit(100)),
        idiv(t, 10000), F.pmod(idiv(t, 100), F.lit(100)), F.pmod(t, F.lit(100)).cast("decimal(8,6)"))


def yyyymmdd(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def failed_job_steps(job_history: DataFrame, as_of: dt.date) -> DataFrame:
    """Job steps that failed, were retried or canceled since the day before
    ``as_of``; names cut to 40 characters and messages to 500."""
    since = yyyymmdd(as_of - dt.timedelta(days=1))
    df = job_history.filter(~F.col("run_status").isin(1, 4) & (F.col("step_id") != 0)
                            & (F.col("run_date") >= since))
    return df.select(
        "server_id", "instance_id", first_chars("job_name", 40).alias("job_name"), "step_id", "step_name",
        "run_status", run_timestamp().alias("run_at"), first_chars("message", 500).alias("message"))


def last_backups(backups: DataFrame) -> DataFrame:
    """Latest full, differential and log backup per server and database.

    One grouped pass with conditional maxima; databases that only have file
    backups still appear, with NULLs.
    """
    df = backups.filter(F.col("database_name") != "tempdb")
    fin = F.col("backup_finish_date")
    return df.groupBy("server_id", "database_name").agg(
        F.max(F.when(F.col("type") == "D", fin)).alias("last_full"),
        F.max(F.when(F.col("type") == "I", fin)).alias("last_diff"),
        F.max(F.when(F.col("type") == "L", fin)).alias("last_log"))


def _seconds_between(a: str, b: str) -> Column:
    return idiv(micros_between(a, b), 1_000_000)


def backup_history(backups: DataFrame, backup_type: str = "D", n: int = 30) -> DataFrame:
    """The ``n`` latest backups of one type per server and database, with whole-MB
    sizes, compression ratio and duration."""
    df = backups.filter((F.col("type") == backup_type)
                        & (F.col("backup_finish_date") > F.col("backup_start_date"))
                        & (F.col("backup_size") > 0))
    r = top_n(df, ["server_id", "database_name"],
              [F.col("backup_finish_date").desc(), F.col("backup_set_id").desc()], n)
    comp = F.col("compressed_backup_size")
    return r.select(
        "server_id", "database_name", "backup_set_id", "backup_finish_date",
        idiv("backup_size", 1048576).alias("size_mb"),
        idiv(comp, 1048576).alias("compressed_mb"),
        half_up("backup_size", comp, 2, 10).alias("compression_ratio"),
        _seconds_between("backup_start_date", "backup_finish_date").alias("duration_s"),
        "is_copy_only",
    )


def backup_gap_audit(backups: DataFrame, as_of: dt.datetime, full_hours: int = 168,
                     log_hours: int = 24) -> DataFrame:
    """Databases whose latest full or log backup is older than allowed at ``as_of``.

    Every database with backups appears; only backups finished by ``as_of``
    count toward its latest ones.  A database that never had a full backup is in
    breach of the full rule; one without any log backup is not in
    breach of the log rule (it may be in simple recovery).
    """
    cut = ntz_literal(as_of)
    df = backups.filter(F.col("database_name") != "tempdb")
    fin = F.col("backup_finish_date")
    counted = fin <= cut
    g = df.groupBy("server_id", "database_name").agg(
        F.max(F.when(counted & (F.col("type") == "D"), fin)).alias("_full"),
        F.max(F.when(counted & (F.col("type") == "L"), fin)).alias("_log"))

    def hours(c: str) -> Column:
        return idiv(micros_between(c, cut), 3_600_000_000)

    g = g.withColumn("hours_since_full", hours("_full")).withColumn("hours_since_log", hours("_log"))
    return g.select(
        "server_id", "database_name", "hours_since_full", "hours_since_log",
        F.coalesce(F.col("hours_since_full") > full_hours, F.lit(True)).alias("full_breach"),
        F.when(F.col("_log").isNull(), F.lit(False)).otherwise(F.col("hours_since_log") > log_hours)
        .alias("log_breach"),
    )


RUN_STATUS_NAMES = ("Failed", "Succeeded", "Retry", "Canceled", "In Progress")


def job_catalog(job_history: DataFrame) -> DataFrame:
    """One row per agent job of each server with its steps and latest outcome.

    Status is ``Running`` when the latest outcome row is in progress,
    ``Completed`` when it finished, and ``Idle`` when the job has never run to an
    outcome row.
    """
    outcome = F.col("step_id") == 0
    at = run_timestamp()
    last = F.max_by(F.struct(at.alias("at"), F.col("run_status").alias("st")),
                    F.when(outcome, F.struct(at, F.col("instance_id"))))
    g = job_history.groupBy("server_id", "job_id").agg(
        F.max("job_name").alias("job_name"),
        F.count_distinct(F.when(~outcome, F.col("step_id"))).alias("steps"),
        F.count(F.when(outcome, 1)).alias("runs"),
        last.alias("_last"))
    status_name = F.element_at(F.array(*[F.lit(s) for s in RUN_STATUS_NAMES]),
                               (F.col("_last.st") + 1).cast("int"))
    return g.select(
        "server_id", "job_id", "job_name", "steps", "runs",
        F.when(F.col("runs") > 0, F.col("_last.at")).alias("last_run_at"),
        F.when(F.col("runs") > 0, status_name).alias("last_run_outcome"),
        F.when(F.col("runs") == 0, "Idle").when(F.col("_last.st") == 4, "Running").otherwise("Completed")
        .alias("status"),
    )


def agent_job_catalog(jobs: DataFrame, job_schedules: DataFrame, schedules: DataFrame,
                      job_activity: DataFrame, job_categories: DataFrame | None = None) -> DataFrame:
    """Agent jobs per capture with their schedules and status from the job
    catalogue views: Idle (no request, no stop), Running (requested, not
    stopped), Completed (both), else NULL.  With ``job_categories`` the owner
    and category are added.  A job with several schedules or activity rows
    gives one row per combination, as the catalogue joins do.
    """
    j = jobs.select("server_id", "captured_at", "job_id", F.col("name").alias("job_name"), "enabled",
                    "description", "owner_sid", "category_id")
    js = job_schedules.select("server_id", "captured_at", "job_id", "schedule_id")
    sc = schedules.select("server_id", "captured_at", "schedule_id", F.col("name").alias("schedule_name"),
                          F.col("enabled").alias("schedule_enabled"), "freq_type", "freq_interval")
    act = job_activity.select("server_id", "captured_at", "job_id", "run_requested_date", "stop_execution_date")
    k = ["server_id", "captured_at"]
    out = (j.join(js, [*k, "job_id"], "left").join(sc, [*k, "schedule_id"], "left")
           .join(act, [*k, "job_id"], "left"))
    req, stop = F.col("run_requested_date"), F.col("stop_execution_date")
    status = (F.when(req.isNull() & stop.isNull(), F.lit("Idle"))
              .when(req.isNotNull() & stop.isNull(), F.lit("Running"))
              .when(req.isNotNull() & stop.isNotNull(), F.lit("Completed")))
    out = out.withColumn("status", status)
    if job_categories is not None:
        cat = job_categories.select(*k, "category_id", F.col("name").alias("category"))
        out = out.join(cat, [*k, "category_id"], "inner").withColumn(
            "owner_sid_hex", F.concat(F.lit("0x"), F.hex("owner_sid")))
    return out.drop("owner_sid")


def run_seconds(run_duration: str = "run_duration") -> Column:
    """Seconds from the agent's integer ``HHmmss`` duration."""
    d = F.col(run_duration).cast("long")
    return idiv(d, 10000) * 3600 + F.pmod(idiv(d, 100), F.lit(100)) * 60 + F.pmod(d, F.lit(100))


def job_duration_outliers(job_history: DataFrame, sigmas: float = 2.0, min_runs: int = 5) -> DataFrame:
    """Runs of a job step that took far longer than the step usually does:
    more than ``sigmas`` standard deviations above the step's average duration,
    for steps with at least ``min_runs`` runs in the history.

    The average and deviation are exact, distributive aggregates (map-side
    partial sums), so a job step run every minute is folded before the shuffle;
    the per-step figures, one row per step, are then joined back to the runs.
    """
    steps = job_history.filter(F.col("step_id") != 0).withColumn("duration_s", run_seconds())
    stats = steps.groupBy("server_id", "job_id", "step_id").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("duration_s").alias("avg_s"),
        F.stddev_samp("duration_s").alias("stddev_s"))
    stats = stats.filter((F.col("runs") >= min_runs) & (F.col("stddev_s") > 0))
    j = steps.join(stats, ["server_id", "job_id", "step_id"], "inner")
    out = j.filter(F.col("duration_s") > F.col("avg_s") + F.lit(sigmas) * F.col("stddev_s"))
    return out.select("server_id", "job_id", "job_name", "step_id", "step_name", "instance_id",
                      run_timestamp().alias("run_at"), "run_status", "duration_s", "runs", "avg_s", "stddev_s")


# A failed login line: the user in quotes, the reason, and the client address.
FAILED_LOGIN_PATTERN = r"^Login failed for user '(.*)'\. Reason: (.*) \[CLIENT: ([^\]]*)\]$"
# The closing line of an integrity check: database, errors found, errors repaired.
CHECKDB_PATTERN = r"^DBCC CHECKDB \((.*)\) WITH .* found (\d+) errors and repaired (\d+) errors\.$"


def failed_login_sources(error_log: DataFrame) -> DataFrame:
    """Failed logins per server, user, client address and reason: attempts and
    the first and last attempt, most attempts first within a server.

    Exact copies of a line count once.  Counting, minimum and maximum are
    partial aggregates, so a server flooded with failed logins is folded on
    the map side before the shuffle on the group.
    """
    lines = (error_log.filter(F.col("log_text").startswith("Login failed for user '"))
             .select(*LOG_COLUMNS).distinct()
             .filter(F.col("log_text").rlike(FAILED_LOGIN_PATTERN)))
    parsed = lines.select(
        "server_id", "log_date",
        F.regexp_extract("log_text", FAILED_LOGIN_PATTERN, 1).alias("user_name"),
        F.regexp_extract("log_text", FAILED_LOGIN_PATTERN, 3).alias("client_address"),
        F.regexp_extract("log_text", FAILED_LOGIN_PATTERN, 2).alias("reason"))
    g = parsed.groupBy("server_id", "user_name", "client_address", "reason").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("log_date").alias("first_at"), F.max("log_date").alias("last_at"))
    return top_n(g, ["server_id"], [F.col("attempts").desc(), F.col("user_name").asc(),
                                    F.col("client_address").asc(), F.col("reason").asc()], None)


def consistency_check_results(error_log: DataFrame) -> DataFrame:
    """Integrity checks per server and database, from the lines a check writes
    to the error log when it ends: number of checks, the last check's time and
    its errors found and repaired, checks that found errors, and the last check
    that found none.  Exact copies of a line count once.
    """
    lines = (error_log.filter(F.col("log_text").startswith("DBCC CHECKDB ("))
             .select(*LOG_COLUMNS).distinct()
             .filter(F.col("log_text").rlike(CHECKDB_PATTERN)))
    parsed = lines.select(
        "server_id", "log_date",
        F.regexp_extract("log_text", CHECKDB_PATTERN, 1).alias("database_name"),
        F.regexp_extract("log_text", CHECKDB_PATTERN, 2).cast("bigint").alias("found"),
        F.regexp_extract("log_text", CHECKDB_PATTERN, 3).cast("bigint").alias("repaired"))
    last = F.max(F.struct("log_date", "found", "repaired"))
    g = parsed.groupBy("server_id", "database_name").agg(
        F.count(F.lit(1)).alias("checks"), last.alias("_last"),
        F.sum(F.when(F.col("found") > 0, 1).otherwise(0)).cast("bigint").alias("checks_with_errors"),
        F.max(F.when(F.col("found") == 0, F.col("log_date"))).alias("last_clean_at"))
    return g.select("server_id", "database_name", "checks",
                    F.col("_last.log_date").alias("last_check_at"),
                    F.col("_last.found").alias("last_errors_found"),
                    F.col("_last.repaired").alias("last_errors_repaired"),
                    "checks_with_errors", "last_clean_at")


def log_backup_gaps(backups: DataFrame, allowed_minutes: int = 240) -> DataFrame:
    """How well log backups kept up, per server and database, over the whole
    history: the number of log backups, the first and last, the largest gap
    between the finishes of consecutive log backups in whole minutes and when
    that gap ended (the latest such gap on a tie), the average gap, and how many
    gaps were longer than ``allowed_minutes`` (the recovery point objective).
    Databases with fewer than two log backups have no gap and are left out.

    Copies of a backup set are identical rows and are dropped first.  The
    previous backup of each log backup comes from ``previous_in_order``, which
    range-partitions the backups, so a database backed up every minute is
    spread over many tasks instead of being sorted in one; the per-database
    figures are partial aggregates.
    """
    logs = (backups.filter(F.col("type") == "L")
            .select("server_id", "database_name", "backup_set_id", "backup_finish_date")
            .dropDuplicates(["server_id", "backup_set_id"]))
    ordered = previous_in_order(logs, ["server_id", "database_name"], ["backup_finish_date", "backup_set_id"],
                                ["backup_finish_date"])
    gaps = ordered.withColumn("_gap", micros_between("prev_backup_finish_date", "backup_finish_date"))
    g = gaps.groupBy("server_id", "database_name").agg(
        F.count(F.lit(1)).alias("log_backups"),
        F.min("backup_finish_date").alias("first_at"), F.max("backup_finish_date").alias("last_at"),
        F.max(F.struct("_gap", "backup_finish_date")).alias("_max"),
        F.sum(F.when(F.col("_gap") > allowed_minutes * 60_000_000, 1).otherwise(0)).cast("bigint")
        .alias("gaps_over_allowed"))
    g = g.filter(F.col("log_backups") >= 2)
    return g.select(
        "server_id", "database_name", "log_backups", "first_at", "last_at",
        idiv(F.col("_max._gap"), 60_000_000).alias("max_gap_min"),
        F.col("_max.backup_finish_date").alias("max_gap_end"),
        half_up(micros_between("first_at", "last_at"), (F.col("log_backups") - 1) * 60_000_000, 2, 12)
        .alias("avg_gap_min"),
        "gaps_over_allowed")


def job_reliability(job_history: DataFrame) -> DataFrame:
    """How reliably each agent job runs, from its outcome rows (step 0): runs,
    failures and failure percent over the history, the last run and its
    outcome, the last success and the last failure, and the current failing
    streak (failed outcomes after the last success; all of them when the job
    never succeeded).  Runs are ordered by start time, then instance id.

    Two passes of partial aggregation: the last success per job, then every
    figure per job with the last success joined in.  A job that runs every
    minute is folded on the map side in both passes; the join carries one row
    per job, broadcast only when Spark's size check allows.
    """
    key = F.struct(F.col("run_at"), F.col("instance_id"))
    outcomes = (job_history.filter(F.col("step_id") == 0)
                .select("server_id", "instance_id", "job_id", "job_name", "run_status",
                        run_timestamp().alias("run_at"))
                .dropDuplicates(["server_id", "instance_id"]))
    last_ok = (outcomes.filter(F.col("run_status") == 1).groupBy("server_id", "job_id")
               .agg(F.max(key).alias("_ok")))
    j = outcomes.join(last_ok, ["server_id", "job_id"], "left")
    failed = F.col("run_status") == 0
    after_ok = F.col("_ok").isNull() | (key > F.col("_ok"))
    g = j.groupBy("server_id", "job_id").agg(
        F.max("job_name").alias("job_name"),
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(failed, 1)).alias("failures"),
        F.max(F.struct("run_at", "instance_id", "run_status")).alias("_last"),
        F.max("_ok").alias("_ok"),
        F.max(F.when(failed, F.col("run_at"))).alias("last_failure_at"),
        F.count(F.when(failed & after_ok, 1)).alias("failing_streak"))
    status_name = F.element_at(F.array(*[F.lit(s) for s in RUN_STATUS_NAMES]),
                               (F.col("_last.run_status") + 1).cast("int"))
    return g.select(
        "server_id", "job_id", "job_name", "runs", "failures",
        half_up(F.col("failures") * 100, F.col("runs"), 2, 5).alias("failure_pct"),
        F.col("_last.run_at").alias("last_run_at"), status_name.alias("last_run_outcome"),
        F.col("_ok.run_at").alias("last_success_at"), "last_failure_at", "failing_streak")


def backup_throughput(backups: DataFrame) -> DataFrame:
    """Backup speed per server, database and backup type, over the backups
    that took time and wrote data: count, whole MB written, whole seconds
    spent, the overall rate in MB per second, the slowest single backup's
    rate, the overall compression ratio (where the compressed size is known)
    and the last finish.  Rates are exact decimals from microsecond durations.

    Every figure is a partial aggregate, so a database backed up every few
    minutes is folded on the map side before the shuffle.
    """
    df = backups.filter((F.col("backup_finish_date") > F.col("backup_start_date")) & (F.col("backup_size") > 0))
    us = micros_between("backup_start_date", "backup_finish_date")
    rate = half_up(F.col("backup_size").cast("decimal(38,0)") * 1_000_000, us * 1_048_576, 2, 20)
    comp = F.col("compressed_backup_size")
    g = df.groupBy("server_id", "database_name", "type").agg(
        F.count(F.lit(1)).alias("backups"),
        F.sum("backup_size").alias("_bytes"),
        F.sum(us).alias("_us"),
        F.min(rate).alias("slowest_mb_per_s"),
        F.sum(F.when(comp.isNotNull(), F.col("backup_size"))).alias("_cb"),
        F.sum(comp).alias("_c"),
        F.max("backup_finish_date").alias("last_finish"))
    return g.select(
        "server_id", "database_name", "type", "backups",
        idiv("_bytes", 1_048_576).alias("size_mb"),
        idiv("_us", 1_000_000).alias("duration_s"),
        half_up(F.col("_bytes").cast("decimal(38,0)") * 1_000_000, F.col("_us").cast("decimal(38,0)") * 1_048_576,
                2, 20).alias("mb_per_s"),
        "slowest_mb_per_s",
        half_up("_cb", "_c", 2, 10).alias("compression_ratio"),
        "last_finish")


def error_log_volume(error_log: DataFrame) -> DataFrame:
    """Error-log lines per server and day by kind: failed logins, error
    number lines, backup messages, slow I/O warnings, integrity-check results
    and the rest.  A server whose log suddenly fills with one kind of line
    stands out.  Exact copies of a line count once; the counts are partial
    aggregates, so a noisy server is folded on the map side.
    """
    t = F.col("log_text")
    kinds = {
        "failed_logins": t.startswith("Login failed for user '"),
        "error_lines": t.startswith("Error: "),
        "backup_lines": t.contains("backed up."),
        "io_warnings": t.contains("taking longer than 15 seconds"),
        "integrity_checks": t.startswith("DBCC CHECKDB ("),
    }
    other = ~F.coalesce(F.greatest(*kinds.values()), F.lit(False))
    lines = error_log.select(*LOG_COLUMNS).distinct()
    return lines.groupBy("server_id", F.to_date("log_date").alias("log_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in kinds.items()],
        F.count(F.when(other, 1)).alias("other_lines"))
