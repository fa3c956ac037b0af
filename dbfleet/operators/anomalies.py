"""Servers that suddenly behave unlike their own past and unlike the rest of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.functions.exprs import K, micros_between
from dbfleet.functions.rules import BENIGN_WAITS_DIAGNOSTIC
from dbfleet.operators.capacity import IO_COUNTERS
from dbfleet.operators.counters import counter_rates
from dbfleet.operators.waits import counter_deltas, wait_deltas

#: Scales a median absolute deviation to a standard deviation of normal values.
_TO_SIGMA = 1.4826
#: The least spread of a metric's logarithm, about 10 percent: smaller changes never stand out.
_LEAST_SPREAD = 0.1


def server_metrics(wait_stats: DataFrame, file_io: DataFrame, perf_counters: DataFrame) -> DataFrame:
    """What each server did since its previous capture, as (K, metric, value) rows: waits per
    second, I/O latency and volume, and its per-second counters.  Intervals with a restart
    are left out, as their length is unknown."""
    seconds = micros_between("prev_captured_at", "captured_at") / 1e6
    per_second = lambda c: F.sum(c / seconds)
    whole = ~F.bool_or("reset")  # one counter that fell shows the restart
    waits = wait_deltas(wait_stats.where(~F.col("wait_type").isin(*BENIGN_WAITS_DIAGNOSTIC)))
    waited = waits.groupBy(*K).agg(per_second(F.col("wait_ms_delta")).alias("wait_ms_per_s"),
                                   per_second(F.col("signal_ms_delta")).alias("signal_wait_ms_per_s"), whole.alias("whole"))
    io = counter_deltas(file_io.dropDuplicates([*K, "database_id", "file_id"]), ["database_id", "file_id"], IO_COUNTERS)
    both = lambda a, b: F.col(f"{a}_delta") + F.col(f"{b}_delta")
    done = io.groupBy(*K).agg(
        F.try_divide(F.sum("io_stall_delta"), F.sum(both("num_of_reads", "num_of_writes"))).alias("io_latency_ms"),
        per_second(both("num_of_bytes_read", "num_of_bytes_written")).alias("io_bytes_per_s"), whole.alias("whole"))
    rows = lambda df: df.where("whole").drop("whole").unpivot(
        list(K), [c for c in df.columns if c not in (*K, "whole")], "metric", "value")
    rates = (counter_rates(perf_counters).groupBy(*K, F.col("counter_name").alias("metric"))
             .agg(F.sum("per_second").cast("double").alias("value"), whole.alias("whole")).where("whole").drop("whole"))
    return rows(waited).unionByName(rows(done)).unionByName(rates).where("value is not null")


def server_anomalies(metrics: DataFrame, sigmas: float = 4.0, least_history: int = 4) -> DataFrame:
    """Captures in which a server's metrics leave their range, and the metrics that show it.

    A metric's logarithm is compared with the median of the server's other captures, in units
    of its usual deviation.  Such a change counts only as far as it also differs from the
    changes of all servers on that day, so a busy day of the whole fleet is no anomaly.  One
    row per capture with a metric beyond ``sigmas``: the ``score`` joins all metrics, and
    ``metrics`` lists those beyond, the most unusual first.
    """
    log, day = F.log1p(F.greatest("value", F.lit(0.0))), F.to_date("captured_at")
    own = Window.partitionBy("server_id", "metric")  # one server's captures
    change = (metrics.withColumn("level", log).withColumn("usual", F.median("level").over(own))
              .withColumn("change", F.col("level") - F.col("usual"))
              .withColumn("spread", F.greatest(_TO_SIGMA * F.median(F.abs("change")).over(own), F.lit(_LEAST_SPREAD)))
              .withColumn("captures", F.count(F.lit(1)).over(own)).where(F.col("captures") > least_history)
              .withColumn("day", day))
    # The fleet's median change of a day comes from a mergeable summary of bounded size.
    fleet = change.groupBy("metric", "day").agg(F.percentile_approx("change", 0.5, 1000).alias("fleet_change"))
    apart = F.col("change") - F.col("fleet_change")
    least = F.least(F.abs("change"), F.abs(apart)) / F.col("spread")
    scored = change.join(fleet, ["metric", "day"]).withColumn(
        "deviation", F.when(F.signum("change") == F.signum(apart), F.signum("change") * least).otherwise(0.0))
    beyond = F.abs("deviation") > sigmas
    shown = F.array_sort(F.collect_list(F.when(beyond, F.struct(
        (-F.abs("deviation")).alias("_order"), "metric", "value", F.expm1("usual").alias("usual_value"), "deviation"))))
    return (scored.groupBy(*K).agg(F.sqrt(F.sum(F.pow("deviation", F.lit(2)))).alias("score"), shown.alias("_shown"))
            .where(F.size("_shown") > 0)
            .select(*K, F.round("score", 2).alias("score"), F.transform("_shown", lambda m: F.struct(
                m["metric"].alias("metric"), m["value"].alias("value"), m["usual_value"].alias("usual_value"),
                F.round(m["deviation"], 2).alias("deviation"))).alias("metrics")))
