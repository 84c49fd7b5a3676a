"""Reference implementations of the queries in DuckDB SQL, used as their specification and test oracle.

Statements read from views named after the tables. A ``{{name}}`` placeholder expands to the statement in ``name.sql``
as a subquery. Statements whose names end in ``_at_cycle`` read their timestamp from the one-row table ``cycle(as_of)``.
"""

import re
from importlib import resources

_SQL_FILES = resources.files(__name__)


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for ``name``. Estimate queries have none."""
    return (_SQL_FILES / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    return expand_sql((_SQL_FILES / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql(template: str) -> str:
    """Replace every ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
