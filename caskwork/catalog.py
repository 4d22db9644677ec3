"""Registry of named queries. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caskwork.plans.crime import queries as crime
from caskwork.plans.estimates import queries as estimates
from caskwork.plans.ingest import queries as ingest
from caskwork.plans.models import queries as models
from caskwork.plans.quotes import queries as quotes
from caskwork.plans.sales import queries as sales
from caskwork.plans.study import queries as study
from caskwork.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (sales, ingest, crime, study, quotes, estimates, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
