"""Load and render the DuckDB reference SQL stored in the query packages."""

import re
from functools import cache
from importlib import resources


@cache
def _load_sql_files() -> dict[str, str]:
    packages = (
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in packages
        for entry in package.iterdir()
        if entry.name.endswith(".sql")
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, including those used only as subqueries."""
    return sorted(_load_sql_files())


def render_duckdb_statement(name: str) -> str:
    """Return executable SQL, recursively inlining statement ``other`` for each ``${other}``."""
    template = _load_sql_files()[name]
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: f"(\n{render_duckdb_statement(match[1])})",
        template,
    )
