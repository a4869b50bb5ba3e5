"""Predefined pipelines that run on a folder of input tables.

A plan is a function ``(spark, tables) -> DataFrame`` that passes the tables defined in
``tillcast.sources.tables`` to an operator, model or job with the default rules. Plans write to a temporary
folder that exists for the lifetime of the Spark application. To persist results, call the job directly with
your own output folders, or write out the returned DataFrame.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans import (
    application,
    intake,
    maintenance,
    matching,
    models,
    quality,
    reports,
    streams,
    words,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: member
        for module in (
            application,
            intake,
            matching,
            quality,
            maintenance,
            reports,
            streams,
            words,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
