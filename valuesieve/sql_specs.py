"""Reference DuckDB queries over the input tables that define each job's expected output.

The statements are stored in each package's ``sql`` folder, and tests compare job output against
them. A file declares its dependencies in comments, which are expanded into CTEs::

    -- uses: current_periods, quoted_days = day_prices(daily_prices)

The second form instantiates a template, replacing ``$input`` with a table or another statement.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

from valuesieve.sources.tables import SCHEMAS

_PACKAGES = ("operators", "plans", "streaming")
_USES_LINE = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?: = (\w+)\((\w+)\))?")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _PACKAGES
        for path in files(f"valuesieve.{package}").joinpath("sql").iterdir()
    }


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    """Add the transitive dependencies of ``sql`` to ``ctes`` in topological order."""
    for name, template, argument in _DEPENDENCY_PATTERN.findall(
        ", ".join(_USES_LINE.findall(sql))
    ):
        if name in ctes or name in SCHEMAS:
            continue
        body = _load_statements()[template or name]
        if template:
            body = f"-- uses: {argument}\n{body.replace('$input', argument)}"
        _collect_dependencies(body, ctes)
        ctes[name] = body


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL statement called ``name`` exists."""
    return name in _load_statements()


def sql_spec(name: str) -> str:
    """Build a self-contained query for the statement ``name``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(f"-- uses: {name}", ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
