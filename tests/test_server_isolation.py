"""Adding a server's telemetry never changes another server's results: every
job keyed by server gives the same rows for the other servers whether or not
the noisiest server (the one with the most error-log lines) is in the input."""

import importlib
import inspect
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import norm

MODULES = ["waits", "capacity", "activity", "history", "health"]
TELEMETRY = ["wait_stats", "query_stats", "sql_texts", "sessions", "files", "file_io", "perf_counters",
             "error_log", "backups", "job_history", "agents", "captures"]


def _jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"dbfleet.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                out.append((m, name))
    return out


JOBS = _jobs()


@pytest.fixture(scope="module")
def roots(spark, odd, tmp_path_factory):
    counts = spark.read.parquet(f"{odd}/error_log.parquet").groupBy("server_id").count()
    noisy = counts.orderBy(F.desc("count"), "server_id").first()["server_id"]
    without = str(tmp_path_factory.mktemp("without-noisiest-server"))
    for t in TELEMETRY:
        (spark.read.parquet(f"{odd}/{t}.parquet").filter(F.col("server_id") != noisy)
         .write.parquet(f"{without}/{t}.parquet"))
    return odd, without, noisy


def _rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("module,job", JOBS, ids=[f"{m}.{j}" for m, j in JOBS])
def test_other_servers_keep_their_rows(spark, roots, module, job):
    full_root, without_root, noisy = roots
    fn = getattr(importlib.import_module(f"dbfleet.plans.{module}"), job)
    full = fn(spark, full_root)
    if "server_id" not in full.columns:
        pytest.skip("not keyed by server")
    assert _rows(full.filter(F.col("server_id") != noisy)) == _rows(fn(spark, without_root))
