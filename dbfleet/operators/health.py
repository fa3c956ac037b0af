"""Daily health check: findings, a per-capture scorecard and the HTML report.

Each check is a small DataFrame of (K, check, subject, value, threshold); they
are unioned by name, so every capture's findings come out of one plan.  The
report renders each section's rows to HTML on the executors and assembles one
document per capture with an ordered string aggregation; nothing passes
through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.exprs import K, half_up, idiv
from dbfleet.functions.rules import HEALTH_THRESHOLDS, TEMPDB_ID
from dbfleet.operators import capacity, counters, waits
from dbfleet.operators.history import contains_all

FINDING_COLUMNS = ("server_id", "captured_at", "check", "subject", "value", "threshold", "breached")


def _finding(df: DataFrame, check: str, subject: Column, value: Column) -> DataFrame:
    thr = F.lit(HEALTH_THRESHOLDS[check]).cast("decimal(18,2)")
    v = value.cast("decimal(18,2)")
    return df.select(*K, F.lit(check).alias("check"), subject.alias("subject"), v.alias("value"),
                     thr.alias("threshold")).withColumn("breached", F.col("value") > F.col("threshold"))


def health_findings(wait_stats: DataFrame, files: DataFrame, file_io: DataFrame,
                    perf_counters: DataFrame) -> DataFrame:
    """One row per capture, check and subject, with value, threshold and breach.

    Checks: signal wait share over all wait types, tempdb data files' percent
    full, log space used per database, and overall latency per drive.  Values
    are rounded half up to 2 places and a breach is ``value > threshold``.
    Redelivered copies count once.
    """
    ws = wait_stats.dropDuplicates([*K, "wait_type"])
    fl = files.dropDuplicates(list(capacity.FILE_KEY))
    io = file_io.dropDuplicates(list(capacity.FILE_KEY))
    pc = perf_counters.dropDuplicates([*K, "object_name", "counter_name", "instance_name"])

    sig = (ws.groupBy(*K).agg(F.sum("signal_wait_time_ms").alias("s"), F.sum("wait_time_ms").alias("w"))
           .filter(F.col("w") != 0))
    signal = _finding(sig, "signal_wait_pct", F.lit(""), half_up(F.col("s").cast("decimal(38,0)") * 100, "w", 2))

    temp = fl.filter((F.col("database_id") == TEMPDB_ID) & (F.col("type_desc") == "ROWS")
                     & F.col("used_pages").isNotNull() & (F.col("size") > 0))
    temp_f = _finding(temp, "temp_file_pct_full", F.trim("name"),
                      half_up(F.col("used_pages").cast("decimal(38,0)") * 100, "size", 2))

    logs = counters.log_space(pc)
    log_f = _finding(logs, "log_used_pct", F.col("database_name"), F.col("log_used_pct"))

    drives = capacity.drive_totals(io, fl).filter((F.col("r") + F.col("w")) != 0)
    drive_f = _finding(drives, "drive_latency_ms", F.col("drive"), idiv("s", F.col("r") + F.col("w")))

    return signal.unionByName(temp_f).unionByName(log_f).unionByName(drive_f)


def _failed_login_counts(error_log: DataFrame, captures: DataFrame) -> DataFrame:
    """Distinct failed-login lines in the 24 hours up to each capture.

    Lines are deduplicated, then counted per (server, timestamp) so a noisy
    server is folded before the join.  The range join is done as an
    equi-join: each timestamp is offered to the capture days it can belong to
    (its own day and the next), joined on (server, day), and only then tested
    against the exact window.  No line meets every capture of its server.
    """
    lines = (error_log.filter(contains_all("log_text", ["login", "failed"]))
             .select("server_id", "archive", "log_date", "process_info", "log_text").distinct()
             .groupBy("server_id", "log_date").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("day", F.explode(F.array(F.to_date("log_date"),
                                                  F.date_add(F.to_date("log_date"), 1)))))
    caps = captures.withColumn("day", F.to_date("captured_at"))
    j = caps.join(lines, ["server_id", "day"], "inner").filter(
        (F.col("log_date") > F.col("captured_at") - F.expr("INTERVAL 24 HOURS"))
        & (F.col("log_date") <= F.col("captured_at")))
    return j.groupBy(*K).agg(F.sum("_n").alias("failed_logins"))


def server_scorecard(wait_stats: DataFrame, file_io: DataFrame, files: DataFrame,
                     perf_counters: DataFrame, error_log: DataFrame, job_history: DataFrame) -> DataFrame:
    """One row per server capture combining wait, I/O, log, login and job health."""
    captures = wait_stats.select(*K).distinct()
    sig = waits.signal_wait_ratio(wait_stats).select(*K, "signal_pct")
    top = waits.wait_pareto(wait_stats).filter(F.col("rank") == 1).select(*K, F.col("wait_type").alias("top_wait"))
    lat = (capacity.drive_latency(file_io, files).groupBy(*K)
           .agg(F.max("latency_ms").alias("worst_drive_latency_ms")))
    logs = counters.log_space(perf_counters).groupBy(*K).agg(F.max("log_used_pct").alias("max_log_used_pct"))
    logins = _failed_login_counts(error_log, captures)
    day_int = (F.year("captured_at") * 10000 + F.month("captured_at") * 100 + F.dayofmonth("captured_at"))
    steps = (job_history.filter((F.col("step_id") != 0) & (F.col("run_status") == 0))
             .groupBy("server_id", "run_date").agg(F.count("*").alias("failed_steps")))
    caps = captures.withColumn("run_date", day_int.cast("int"))
    out = (caps.join(sig, list(K), "left").join(top, list(K), "left").join(lat, list(K), "left")
           .join(logs, list(K), "left").join(logins, list(K), "left")
           .join(steps, ["server_id", "run_date"], "left"))
    return out.select(
        *K, "signal_pct", "top_wait", "worst_drive_latency_ms", "max_log_used_pct",
        F.coalesce("failed_logins", F.lit(0)).cast("bigint").alias("failed_logins"),
        F.coalesce("failed_steps", F.lit(0)).cast("bigint").alias("failed_steps"),
    )


def config_audit(files: DataFrame, configurations: DataFrame | None = None,
                 databases: DataFrame | None = None) -> DataFrame:
    """Violations of the configuration checklist.

    Files of user databases with percent growth always apply.  With a
    ``configurations`` table (K, name, value_in_use), the server settings are
    checked: backup compression and ad hoc optimization on, lightweight pooling
    and priority boost off.  With a ``databases`` table (K, database_id, name,
    page_verify_option_desc, is_auto_shrink_on, is_auto_close_on), page
    verification must be CHECKSUM and auto-shrink and auto-close off.
    """
    f = files.filter((F.col("database_id") > 4) & (F.col("database_id") != 32767) & F.col("is_percent_growth"))
    out = f.select(*K, "database_id", F.lit("percent_growth").alias("rule"), F.col("name").alias("subject"),
                   F.col("growth").cast("string").alias("value"), F.lit("fixed growth").alias("expected"))
    if configurations is not None:
        expected = {"backup compression default": 1, "optimize for ad hoc workloads": 1,
                    "lightweight pooling": 0, "priority boost": 0}
        rules = F.create_map(*[x for k, v in expected.items() for x in (F.lit(k), F.lit(v))])
        c = configurations.withColumn("_exp", F.try_element_at(rules, F.lower(F.trim("name"))))
        c = c.filter(F.col("_exp").isNotNull() & (F.col("value_in_use") != F.col("_exp")))
        out = out.unionByName(c.select(
            *K, F.lit(None).cast("bigint").alias("database_id"), F.lit("server_setting").alias("rule"),
            F.trim("name").alias("subject"), F.col("value_in_use").cast("string").alias("value"),
            F.col("_exp").cast("string").alias("expected")))
    if databases is not None:
        d = databases
        checks = [
            ("page_verify", F.col("page_verify_option_desc") != "CHECKSUM", F.col("page_verify_option_desc"),
             "CHECKSUM"),
            ("auto_shrink", F.col("is_auto_shrink_on"), F.lit("on"), "off"),
            ("auto_close", F.col("is_auto_close_on"), F.lit("on"), "off"),
        ]
        for rule, bad, value, exp in checks:
            out = out.unionByName(d.filter(bad).select(
                *K, "database_id", F.lit(rule).alias("rule"), F.col("name").alias("subject"),
                value.cast("string").alias("value"), F.lit(exp).alias("expected")))
    return out


def _esc(c: Column) -> Column:
    """HTML-escape a value rendered as text; NULL renders as an empty cell."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        s = F.replace(s, F.lit(a), F.lit(b))
    return s


def _section(df: DataFrame, order: int, title: str, cols: Sequence[str], sort: Sequence[str],
             breach: Column | None = None) -> DataFrame:
    """Render one section as one row per capture: (K, section, block).

    Each row becomes an HTML table row; the rows of a capture are collected
    with their sort keys, sorted and joined inside the aggregate, so a section
    costs one shuffle on K.  The sort keys are the section's order columns
    followed by every shown column, all ascending, which makes the order total.
    """
    cells = [F.concat(F.lit("<td>"), _esc(F.col(c)), F.lit("</td>")) for c in cols]
    style = F.lit("") if breach is None else F.when(breach, F.lit(' class="breach"')).otherwise(F.lit(""))
    html = F.concat(F.lit("<tr"), style, F.lit(">"), *cells, F.lit("</tr>"))
    keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate([*sort, *cols])]
    body = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*keys, html.alias("_html")))),
                                    lambda x: x["_html"]), "")
    header = "".join(f"<th>{c}</th>" for c in cols)
    block = F.concat(F.lit(f"<h2>{title}</h2><table><tr>{header}</tr>"), body, F.lit("</table>"))
    return df.groupBy(*K).agg(block.alias("block")).select(*K, F.lit(order).alias("section"), "block")


def backups_before_capture(backups: DataFrame, captures: DataFrame) -> DataFrame:
    """The last full, differential and log backup of each database that had
    finished by each capture.

    An as-of join: the backups of a database and its server's captures are merged in
    order of time, and each capture takes the latest backup of each kind before it.  The
    work grows with the backups and the rows of the result."""
    kinds = {"D": "last_full", "I": "last_diff", "L": "last_log"}
    database, at = ["server_id", "database_name"], F.col("backup_finish_date")
    moments = backups.filter(F.col("type").isin(*kinds) & at.isNotNull()).groupBy(*database, at.alias("at")).agg(
        *[F.max(F.when(F.col("type") == k, at)).alias(name) for k, name in kinds.items()])
    asked = captures.select(*K).join(moments.select(*database).distinct(), "server_id").select(
        *database, F.col("captured_at").alias("at"), *[F.lit(None).cast("timestamp_ntz").alias(n) for n in kinds.values()],
        "captured_at")
    merged = moments.withColumn("captured_at", F.lit(None).cast("timestamp_ntz")).unionByName(asked)
    # A backup that finished at the moment of a capture comes first.
    so_far = Window.partitionBy(*database).orderBy("at", F.asc_nulls_first("captured_at")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (merged.withColumns({n: F.last(n, ignorenulls=True).over(so_far) for n in kinds.values()})
            .where(F.col("captured_at").isNotNull() & F.coalesce(*kinds.values()).isNotNull())
            .select(*K, "database_name", *kinds.values()))


def health_report(sections: dict[str, DataFrame], captures: DataFrame) -> DataFrame:
    """One HTML document per (server_id, captured_at) from the section DataFrames.

    ``sections`` maps a section name to its rows; every section carries K.  The
    rows are rendered on the executors; each section is collected, sorted and
    joined per capture in one aggregate, and the section blocks, one small row
    per capture and section, are then joined in section order.  Breaching rows
    get ``class="breach"``, and cells are escaped.  Each of the ``captures`` gets
    every section; one without rows has its heading only.
    """
    order = 0
    spec = [
        ("findings", "Health findings", ["check", "subject", "value", "threshold", "breached"],
         ["check", "subject"], F.col("breached")),
        ("failed_logins", "Failed logins (4 days)", ["log_day", "attempts", "first_at", "last_at"], ["log_day"], None),
        ("restarts", "Restart since the previous capture", ["prev_captured_at", "restarted", "falling_types"],
         ["prev_captured_at"], F.col("restarted")),
        ("volumes", "Volumes", ["volume", "files", "total_gb", "free_gb", "free_pct"], ["volume"], None),
        ("disks", "Drive latency", ["drive", "read_latency_ms", "write_latency_ms", "latency_ms"], ["drive"],
         F.col("latency_ms") > HEALTH_THRESHOLDS["drive_latency_ms"]),
        ("temp_files", "tempdb files", ["file_id", "name", "total_mb", "free_mb", "pct_full"], ["file_id"],
         F.col("pct_full") > HEALTH_THRESHOLDS["temp_file_pct_full"]),
        ("cpu_pressure", "Signal waits", ["signal_pct", "resource_pct"], ["signal_pct"],
         F.col("signal_pct") > HEALTH_THRESHOLDS["signal_wait_pct"]),
        ("top_waits", "Top waits", ["rank", "wait_type", "wait_s", "wait_pct"], ["rank"], None),
        ("counters", "Memory and buffer counters", ["metric", "instance", "unit", "value"],
         ["metric", "instance"], None),
        ("failed_jobs", "Failed job steps", ["job_name", "step_name", "failures", "run_at", "message"],
         ["job_name", "step_name"], None),
        ("backups", "Last backups", ["database_name", "last_full", "last_diff", "last_log"],
         ["database_name"], None),
        ("connections", "Connections per host", ["host", "session_count"], ["host"], None),
        ("log_space", "Log space", ["database_name", "log_size_mb", "log_used_mb", "log_used_pct"],
         ["database_name"], F.col("log_used_pct") > HEALTH_THRESHOLDS["log_used_pct"]),
        ("running_jobs", "Running jobs", ["session_id", "job_id", "job_name"], ["session_id", "job_id"], None),
        ("blocking", "Blocked sessions", ["session_id", "blocked_by", "login_name", "wait_type", "query_text"],
         ["session_id"], None),
        ("open_transactions", "Open transactions",
         ["session_id", "database_id", "login_name", "is_user", "minutes_since_login"], ["session_id"], None),
    ]
    parts, headings = [], []
    for name, title, cols, sort, breach in spec:
        if name in sections:
            order += 1
            parts.append(_section(sections[name], order, title, cols, sort, breach))
            headings.append(F.struct(F.lit(order).alias("section"), F.lit(f"<h2>{title}</h2>").alias("block")))
    blocks = parts[0]
    for p in parts[1:]:
        blocks = blocks.unionByName(p)
    blocks = (blocks.unionByName(captures.select(*K, F.inline(F.array(*headings))))
              .groupBy(*K, "section").agg(F.max_by("block", F.length("block")).alias("block")))
    doc = blocks.groupBy(*K).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("section", "block"))),
                                 lambda x: x["block"]), "").alias("_body"),
        F.count("*").alias("sections"))
    head = F.concat(F.lit("<html><head><style>.breach{color:red}</style></head><body><h1>Health report: server "),
                    F.col("server_id").cast("string"), F.lit(" at "), F.col("captured_at").cast("string"),
                    F.lit("</h1>"))
    return doc.select(*K, "sections", F.concat(head, F.col("_body"), F.lit("</body></html>")).alias("html"))


def lines_before_capture(lines: DataFrame, captures: DataFrame, days: int) -> DataFrame:
    """Attach log lines to the captures of their server whose window, from
    midnight ``days`` days before the capture's day up to the capture, holds
    them.  Done as an equi-join on (server, day): a line is offered only to the
    ``days + 1`` capture days it can belong to."""
    offered = lines.withColumn(
        "day", F.explode(F.sequence(F.to_date("log_date"), F.date_add(F.to_date("log_date"), days))))
    caps = captures.withColumn("day", F.to_date("captured_at"))
    j = caps.join(offered, ["server_id", "day"], "inner")
    return j.filter((F.col("log_date") >= F.date_sub(F.col("day"), days).cast("timestamp_ntz"))
                    & (F.col("log_date") <= F.col("captured_at"))).drop("day")


#: The written checklist: settings with their required value in use, and what each database
#: and file must be.
REQUIRED_SETTINGS = {"backup compression default": 1, "optimize for ad hoc workloads": 1, "lightweight pooling": 0,
                     "priority boost": 0}
REQUIRED_OF_DATABASES = {"page_verify": ("page_verify_option_desc", "CHECKSUM"), "auto_shrink": ("is_auto_shrink_on", False),
                         "auto_close": ("is_auto_close_on", False)}


def compliance_audit(configurations: DataFrame, databases: DataFrame, files: DataFrame, captures: DataFrame) -> DataFrame:
    """Every setting, database and file that breaks the checklist in its server's latest
    capture, with the value found and since when it does.

    ``since`` is the first capture of the unbroken run of breaches that reaches the latest
    one; a capture that doesn't list the setting, database or file ends a run, and so does a
    NULL.  Per subject, only the latest capture without a breach matters, which a count of the
    server's captures gives: a run is unbroken while its captures are numbered without a gap.
    """
    none, text = F.lit(0).cast("bigint"), lambda c: F.col(c).cast("string")
    required = F.create_map(*[F.lit(x) for pair in REQUIRED_SETTINGS.items() for x in pair])
    settings = configurations.where(F.col("name").isin(*REQUIRED_SETTINGS)).where(
        F.col("value_in_use") != required[F.col("name")]).select(
        *K, F.col("name").alias("rule"), none.alias("database_id"), none.alias("file_id"), F.col("name").alias("subject"),
        text("value_in_use").alias("found"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), text(column).alias("found"), (F.col(column) != wanted).alias("broken"))
                      for rule, (column, wanted) in REQUIRED_OF_DATABASES.items()])
    of_databases = databases.select(*K, "database_id", F.col("name").alias("subject"), F.inline(rules)).where("broken").select(
        *K, "rule", "database_id", none.alias("file_id"), "subject", "found")
    growing = files.where(((F.col("database_id") > 4) & (F.col("database_id") != 32767)) | (F.col("database_id") == 2)).where(
        "is_percent_growth").select(*K, F.lit("percent_growth").alias("rule"), "database_id", "file_id",
                                    F.col("name").alias("subject"), text("growth").alias("found"))
    breaches = settings.unionByName(of_databases).unionByName(growing)

    server = Window.partitionBy("server_id")
    numbered = (captures.select(*K).distinct().withColumn("n", F.row_number().over(server.orderBy(F.desc("captured_at")))))
    subject = ["server_id", "rule", "database_id", "file_id"]
    # From the latest capture back, a run goes on while the k-th breach lies in the k-th capture.
    place = F.row_number().over(Window.partitionBy(*subject).orderBy("n"))
    latest = lambda c: F.min_by(c, "n").alias(c)
    return (breaches.dropDuplicates([*subject, "captured_at"]).join(numbered, list(K)).withColumn("place", place)
            .where("place = n").groupBy(*subject).agg(latest("subject"), latest("found"), F.min("captured_at").alias("since")))
