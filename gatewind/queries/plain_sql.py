"""DuckDB SQL equivalents of the queries, written against views named after the input tables."""

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of the available SQL statements."""
    files = resources.files(__package__).joinpath("sql").iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` and expand its subquery placeholders."""
    return expand_subqueries(
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
