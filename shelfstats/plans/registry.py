"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfstats.plans import (
    audits,
    backups,
    branches,
    changes,
    estimates,
    graph,
    holdings,
    loans,
    lookups,
    publishing,
    store,
    streams,
)

_MODULES = (
    holdings,
    loans,
    changes,
    store,
    backups,
    lookups,
    publishing,
    graph,
    branches,
    audits,
    streams,
    estimates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
