"""Plan checks: every batch report plans without pairs, Python evaluation or single-partition windows."""

import inspect

import pytest

from carecall import queries as q

REPORTS = sorted(name for name, f in inspect.getmembers(q, inspect.isfunction)
                 if f.__module__ == q.__name__ and not name.startswith(("_", "stream_"))
                 and list(inspect.signature(f).parameters)[:2] == ["spark", "root"])
FORBIDDEN = ["CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
             "MapInPandas", "Exchange SinglePartition"]


@pytest.fixture(scope="module")
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, data_dir, static_plans, name):
    df = getattr(q, name)(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert [op for op in FORBIDDEN if op in plan] == []
