"""Catalog of the banking jobs that take ``(spark, folder)``, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyedflow.plans import counts, history, joins, movements, records, repairs, routing, streams, tables, upkeep, windowed

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (records, routing, counts, movements, windowed, tables, joins, streams, history, repairs, upkeep)

# Helpers in the plan modules that take (spark, folder) but are building
# blocks of other jobs rather than jobs of their own.
_BUILDING_BLOCKS = {
    "fanned_balances",
    "eligible_customers",
    "staged_table",
    "materialize_window_store",
    "counted_fanned_rows",
    "stage_customers",
}


def jobs() -> dict[str, Job]:
    """Every public ``name(spark, folder, ...)`` function of the plan modules."""
    import inspect

    found: dict[str, Job] = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name.endswith("_job") or name in _BUILDING_BLOCKS:
                continue
            if not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))
