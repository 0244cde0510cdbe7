"""Catalog of predefined queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimbook.plans import (
    discovery,
    ingestion,
    ledger,
    market,
    models,
    quality,
    registry,
    reports,
    streams,
    summary,
    trends,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    discovery,
    ingestion,
    registry,
    ledger,
    quality,
    summary,
    warehouse,
    reports,
    trends,
    market,
    models,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of every topic module, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }
