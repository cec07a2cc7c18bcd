"""Plan properties: every job stays on the JVM (no Python evaluation nodes)."""

import os

import pytest

from beatline.cli import available_jobs
from beatline.plans.strategies import physical_plan

PYTHON_NODES = ("EvalPython", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "FlatMapGroupsInArrow")


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_no_python_evaluation(spark, data_root, name):
    plan = physical_plan(available_jobs()[name](spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name
