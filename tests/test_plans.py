"""Physical plans stay JVM-side and pair-free: no cartesian product, no nested-loop join,
no row-at-a-time Python UDF; Python runs only in the landed-object decoder."""

import pytest

from conftest import data_dir
from test_empty import JOBS

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
PYTHON = ("MapInPandas", "PythonMapInArrow", "ArrowEvalPython", "FlatMapGroupsInPandas")
DECODES_OBJECTS = {"landed_rows_customers", "landed_rows_account", "landed_rows_transactions", "landed_schema_drift",
                   "file_preview", "apply_defaults", "late_landed_changes"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, name):
    df = JOBS[name](spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    if name not in DECODES_OBJECTS:
        assert not any(op in plan for op in PYTHON), f"{name} runs Python"
