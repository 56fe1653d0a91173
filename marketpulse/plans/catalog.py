"""Every batch job by name, for the command line."""

from __future__ import annotations

import inspect

from . import history, ingest, marketing, metrics, orders, pages, security, traffic, trending

MODULES = (trending, history, ingest, traffic, pages, marketing, security, orders, metrics)


def _thresholds_optional(func) -> bool:
    params = list(inspect.signature(func).parameters.values())[2:]
    return all(p.default is not inspect.Parameter.empty for p in params)


def jobs() -> dict:
    """Public ``(spark, data_dir, **thresholds) -> DataFrame`` functions of the job modules."""
    found = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__:
                code = getattr(value, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "data_dir") and _thresholds_optional(value):
                    found[name] = value
    for name in ("ingest_behavior_lines", "ingest_ad_click_lines", "ingest_login_lines", "ingest_order_lines",
                 "ingest_receipt_lines", "ingest_marketing_lines"):
        found[name] = getattr(ingest, name)
    return found
