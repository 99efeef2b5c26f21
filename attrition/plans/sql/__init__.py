"""DuckDB SQL reference implementations of the exact queries, over views named after the input tables.

The statements favour clarity over performance and share no code with the Spark plans, so tests can
cross-check the two. A `{{name}}` placeholder inlines another SQL file from this package as a subquery.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load a SQL file from this package and expand its placeholders."""
    return expand_placeholders(
        (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_placeholders(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the named file's SQL as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
