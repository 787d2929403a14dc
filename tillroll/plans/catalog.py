"""Registry of all jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans import (
    customers,
    ingestion,
    live,
    predictions,
    products,
    reporting,
    sales,
    upkeep,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingestion,
        reporting,
        sales,
        customers,
        products,
        upkeep,
        live,
        predictions,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
