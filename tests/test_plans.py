"""Plan shape: Python runs only in the model tiers, and no window spans a whole table."""

import re

import pytest

from ordersight.plans import detection, forecasting, governance, insight, reports, warehouse

PYTHON_NODES = re.compile(r"(InPandas|EvalPython|InArrow)")
# a window whose specification starts with a sort order (or a frame) has no partition columns
UNPARTITIONED = re.compile(r"windowspecdefinition\((?:[^,()]+ (?:ASC|DESC)|specifiedwindowframe)")

# Jobs allowed to rank a bounded top-k with a single window (k rows, never a table).
BOUNDED_TOP_K = {"top_categories", "forecast_leaderboard"}
# Jobs whose models run in Python workers.
MODEL_JOBS = {"forecast_holt_winters", "forecast_trend_seasonal"}
# Jobs that write as they run; their plans are covered by the stage tests.
EAGER = {
    "quality_gate_run",
    "quality_matrix",
    "governed_access_audit",
    "promote_order_items",
    "load_warehouse",
    "verify_warehouse",
    "forecast_tier_comparison",
}


def _lazy_jobs():
    for module in (reports, detection, forecasting, governance, insight, warehouse):
        for name in sorted(vars(module)):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(fn.__code__.co_varnames[: fn.__code__.co_argcount])
            if params[:2] != ["spark", "data_dir"] or name in EAGER:
                continue
            yield pytest.param(name, fn, id=f"{module.__name__.split('.')[-1]}.{name}")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name, job", list(_lazy_jobs()))
def test_plan_shape(spark, data_root, name, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    if name not in MODEL_JOBS:
        assert not PYTHON_NODES.search(plan), f"{name} evaluates Python"
    if name not in BOUNDED_TOP_K:
        assert not UNPARTITIONED.search(plan), f"{name} has an unpartitioned window"
