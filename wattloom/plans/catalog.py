"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattloom.plans import (
    correlations,
    deliveries,
    features,
    market,
    modelling,
    quality,
    scoping,
    steps,
    streams,
    totals,
)

TOPICS = (
    totals,
    scoping,
    features,
    correlations,
    quality,
    market,
    modelling,
    deliveries,
    streams,
    steps,
)


@dataclass(frozen=True)
class Query:
    """A public function of a topic module and its reference SQL, if any."""

    topic: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: Query(
        module.__name__.rpartition(".")[2],
        member,
        getattr(module, f"{name.upper()}_SQL", None),
    )
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
