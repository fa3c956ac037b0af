"""Every job that has SQL stating its result agrees with that SQL run by DuckDB
over the same tables, at scale 0.01 and on the small table copy with NULLs,
repeated rows and repeated keys."""

import importlib

import pytest

from oracle import assert_same

MODULES = ["waits", "capacity", "activity", "history", "health", "data", "fleet", "catalog"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"dbfleet.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and isinstance(getattr(mod, name), str):
                job = name[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    out.append((m, job))
    return out


CASES = _cases()


@pytest.mark.parametrize("module,job", CASES, ids=[f"{m}.{j}" for m, j in CASES])
def test_job_matches_sql(spark, sf001, module, job):
    mod = importlib.import_module(f"dbfleet.plans.{module}")
    assert_same(getattr(mod, job)(spark, sf001), getattr(mod, f"{job.upper()}_SQL"), sf001, min_rows=1)


@pytest.mark.parametrize("module,job", CASES, ids=[f"{m}.{j}" for m, j in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, module, job):
    mod = importlib.import_module(f"dbfleet.plans.{module}")
    assert_same(getattr(mod, job)(spark, odd), getattr(mod, f"{job.upper()}_SQL"), odd, min_rows=0)
