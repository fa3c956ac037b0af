"""Group statements and log lines that differ only in their particulars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbfleet.functions.exprs import K, half_up, ntz_literal, utf16_substring

_MARK = "\ue000"  # stands for a literal while comments are removed


def statement_pattern(statement: str | Column) -> Column:
    """A statement without its particulars: comments are dropped, strings and numbers become
    ``?``, lists of them a single one, and letter case and layout don't count.

    Strings and comments can hold each other's signs, so both are found in one pass from left
    to right.  It puts a mark behind each comment and in the place of each string; the second
    pass then removes the comments, in which no string is left that could hide their end."""
    comment = r"--[^\r\n]*|/\*(?s:.*?)(?:\*/|\z)"
    string = r"(?:(?<![\p{L}\p{Nd}_@#$])N)?'[^']*+(?:''[^']*+)*+(?:'|\z)"
    rules = [(f"({comment})|{string}", f"$1{_MARK}"),
             (rf"--[^\r\n]*|/\*(?s:.*?)(?:\*/{_MARK}|\z)", " "),
             (_MARK, "?"),
             (r"(?<![\p{L}\p{Nd}_@#$])[0-9][\p{L}\p{Nd}_.]*", "?"),
             (r"[ \t\r\n]+", " "), (r"^ | \z", "")]
    out = F.col(statement) if isinstance(statement, str) else statement
    for found, new in rules:
        out = F.regexp_replace(out, F.lit(found), F.lit(new))
    return F.regexp_replace(F.lower(out), r"\?(?: ?, ?\?)+", "?")


def workload_patterns(query_stats: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """The fleet's workload by statement pattern: cached statements, servers, executions, CPU
    and elapsed time, reads, and the share of all CPU time.

    Counters are cumulative, so each cached statement counts with its latest capture.  One
    without a captured text has the empty pattern."""
    entry = ["server_id", "plan_handle", "statement_start_offset", "statement_end_offset", "creation_time"]
    counters = ["execution_count", "total_worker_time", "total_elapsed_time", "total_logical_reads"]
    latest = (query_stats.groupBy(*entry).agg(F.max(F.struct("captured_at", "sql_handle", *counters)).alias("_last"))
              .select(*entry, "_last.*"))
    texts = sql_texts.select(*K, F.col("handle").alias("sql_handle"), "text")
    statement = F.coalesce(utf16_substring("text", "statement_start_offset", "statement_end_offset"), F.lit(""))
    # Servers that share a pattern are counted apart first, so a common one folds before it meets.
    per_server = (latest.join(texts, [*K, "sql_handle"], "left").withColumn("pattern", statement_pattern(statement))
                  .groupBy("pattern", "server_id").agg(F.count(F.lit(1)).alias("entries"), *[F.sum(c).alias(c) for c in counters]))
    patterns = per_server.groupBy("pattern").agg(
        F.sum("entries").alias("entries"), F.count(F.lit(1)).alias("servers"), *[F.sum(c).alias(c) for c in counters])
    one = F.lit(1).alias("_one")  # the total is a single row
    total = latest.agg(F.sum("total_worker_time").alias("_total")).select(one, "_total")
    share = half_up(F.col("total_worker_time").cast("decimal(38,0)") * 100, "_total", 2, 5)
    return (patterns.select("*", one).join(F.broadcast(total), "_one")
            .select("pattern", "entries", "servers", *counters, share.alias("cpu_pct")))


def log_pattern(text: str | Column) -> Column:
    """A log message without names, numbers and addresses; error numbers stay.

    Repeated lines of one message, such as those of a stack dump, become one."""
    rules = [("'[^']*'", "'*'"), (r"\[[^\]]*\]", "[*]"),
             (r"(?<![A-Za-z0-9_])(?<!Error: )[A-Za-z_]*[0-9][A-Za-z0-9_]*", "#")]
    out = F.col(text) if isinstance(text, str) else text
    for found, new in rules:
        out = F.regexp_replace(out, F.lit(found), F.lit(new))
    lines = F.transform(F.split(F.regexp_replace(out, r"(?:\r\n|\r|\n)\z", ""), r"\r\n|\r|\n", -1),
                        lambda line: F.regexp_replace(line, r"^[ \t]+|[ \t]+\z", ""))
    start = F.struct(F.lit(None).cast("string").alias("last"), F.array().cast("array<string>").alias("kept"))
    kept = F.aggregate(lines, start, lambda seen, line: F.struct(
        line.alias("last"), F.when(seen["last"].eqNullSafe(line), seen["kept"]).otherwise(
            F.concat(seen["kept"], F.array(line))).alias("kept")), lambda seen: seen["kept"])
    return F.array_join(kept, "\n")


def log_patterns(error_log: DataFrame, as_of: dt.datetime, usual_days: int = 7) -> DataFrame:
    """Log lines by message pattern: how many, on how many servers, first and last seen, and the
    lines of the day before ``as_of`` against the daily average of the ``usual_days`` before it.

    Lines after ``as_of`` don't count, and lines that were read twice count once."""
    at, day = F.col("log_date"), dt.timedelta(days=1)
    recent = at > ntz_literal(as_of - day)
    usual = (at > ntz_literal(as_of - (usual_days + 1) * day)) & ~recent
    per_server = (error_log.where(at <= ntz_literal(as_of)).distinct().withColumn("pattern", log_pattern("log_text"))
                  .groupBy("pattern", "server_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min(at).alias("first_seen"), F.max(at).alias("last_seen"),
        F.count_if(recent).alias("recent_lines"), F.count_if(usual).alias("usual")))
    return per_server.groupBy("pattern").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("servers"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.sum("recent_lines").alias("recent_lines"),
        half_up(F.sum("usual"), usual_days, 1).alias("usual_lines"))
