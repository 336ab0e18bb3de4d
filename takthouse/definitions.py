"""Reference SQL implementations of the jobs.

Each package stores its reference queries in its `sql` directory. They are written for readability in the DuckDB
dialect and run on the raw tables. Tests compare each job's output with its reference query. A query declares its
dependencies in a `-- uses:` line and references them as tables.
"""

import re
from importlib.resources import files


def get_definition(name: str) -> str:
    """Return the named SQL statement with its dependencies inlined."""
    return resolve_statement(_get_statement_text(name))


def resolve_statement(statement: str) -> str:
    """Return `statement` with its transitive dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_get_statement_text(name)})"
        for name in _find_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _find_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name
        for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE)
        for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_find_dependencies(_get_statement_text(name)), name)
        )
    )


def _get_statement_text(name: str) -> str:
    for package in files("takthouse").iterdir():
        if (path := package / "sql" / f"{name}.sql").is_file():
            return path.read_text()
    raise KeyError(f"No statement is named {name}.")
