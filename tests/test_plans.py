"""Plan checks: no row-at-a-time Python, no product of two inputs, filters
reach the scan, and every ranking or window is partitioned."""

import importlib
import inspect
import re

import pytest

MODULES = ["waits", "capacity", "activity", "history", "health"]
DATA_JOBS = ["mask_columns", "encrypt_columns", "decrypt_columns", "column_statistics",
             "column_statistics_sampled", "integrity_check", "sustained_pressure"]
# the jobs with a Python step: the blocking-chain walk over captures sorted
# within their partition (each capture bounded by the server's session limit),
# and the per-capture roll-up built on it
GROUPED_PYTHON = {"head_blockers", "blocking_summary"}


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"dbfleet.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                out.append((m, name))
    out += [("data", n) for n in DATA_JOBS]
    return out


JOBS = _jobs()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job", JOBS, ids=[f"{m}.{j}" for m, j in JOBS])
def test_plan_shape(spark, sf001, module, job):
    df = getattr(importlib.import_module(f"dbfleet.plans.{module}"), job)(spark, sf001)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if job not in GROUPED_PYTHON:
        assert "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan
    for w in re.findall(r"Window \[[^\n]*", plan):
        assert "windowspecdefinition(" in w
        assert re.search(r"windowspecdefinition\([a-z_]", w), f"unpartitioned window in {job}: {w[:200]}"


def _formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_reach_the_scan(spark, sf001):
    from dbfleet.plans import history
    plan = _formatted(history.log_search_failed_logins(spark, sf001))
    assert "PushedFilters: [IsNotNull(archive), IsNotNull(log_date)" in plan or "EqualTo(archive,0)" in plan
    assert "GreaterThanOrEqual(log_date" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    from dbfleet.plans import waits
    plan = _formatted(waits.signal_wait_ratio(spark, sf001))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "max_wait_time_ms" not in read and "waiting_tasks_count" not in read
