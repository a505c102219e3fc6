"""Independent DuckDB SQL reference implementations of the plans, over views of the input tables.

Each file is one SELECT. It may query the dependencies listed on its ``-- uses:`` line as tables.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all SQL statements in this package."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in filenames if name.endswith(".sql")}


def load_statement(name: str) -> str:
    """Load the SQL file ``name`` as a self-contained statement, with its dependencies as CTEs."""
    ctes = _resolve_dependencies(name, {})
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                _resolve_dependencies(dependency, resolved)
        resolved[name] = sql
    return resolved
