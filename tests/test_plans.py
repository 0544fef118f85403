"""Plan shape: no Python in the relational jobs, and no window over the whole table."""

from __future__ import annotations

import inspect
import re

import pytest

from demandplan.plans import features, planning, prompts, quality

PYTHON_NODES = ("FlatMapGroupsInPandas", "MapInPandas", "ArrowEvalPython", "BatchEvalPython", "PythonUDF")
WRITES = {"commentary_batch", "llm_forecast_batch"}


def jobs():
    for module in (features, planning, quality, prompts):
        for name, fn in sorted(vars(module).items()):
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and name not in WRITES:
                yield pytest.param(fn, id=name)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", list(jobs()))
def test_plan_shape(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in PYTHON_NODES:
        assert node not in text, f"{job.__name__} runs Python ({node})"
    # a window node prints its partition keys as the second bracket; [] means one partition for everything
    assert not re.search(r"\bWindow \[[^\n]*\], \[\], \[", text), f"{job.__name__} has an unpartitioned window"


def test_scan_prunes_columns(spark, sf001):
    text = plan_text(features.weekly_units_by_category(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"line_id", "week", "category", "units"}
