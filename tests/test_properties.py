import datetime as dt

from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from marketpulse.plans import catalog

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 7200)), min_size=1, max_size=40)


def test_batch_plans_run_no_python(spark, sf_small):
    for name, job in catalog.jobs().items():
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
            assert marker not in plan, f"{name} runs Python: {marker}"
