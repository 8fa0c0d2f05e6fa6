"""Discovery of the library's named queries, for the CLI and external tools."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyroute.models import queries as models
from tallyroute.plans import queries as plans
from tallyroute.plans import step_queries as steps
from tallyroute.quality import queries as quality
from tallyroute.reports import queries as reports
from tallyroute.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name. Each takes (spark, data_dir)."""
    return {
        name: member
        for module in (plans, steps, quality, reports, streaming, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
