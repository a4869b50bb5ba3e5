"""Reference DuckDB queries that the tests compare plan results against. They are not optimized for scale.

Each ``<name>.sql`` is a single SELECT over the input tables and can depend on other queries in two ways:

* a ``-- uses: a, b`` line exposes ``a.sql`` and ``b.sql`` as CTEs with those names;
* ``${a}`` inlines all of ``a.sql``, so it can run against input tables shadowed by a WITH clause.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether a reference query exists. Estimates and open-ended models have no SQL equivalent."""
    return (files(__name__) / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build the named query with all its dependencies, to run against views of the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_ctes(name: str) -> dict[str, str]:
    query = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    ctes = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
        for dependency in dependencies.split(", "):
            ctes |= _resolve_ctes(dependency)
    return ctes | {
        name: re.sub(r"\$\{(\w+)\}", lambda match: build_statement(match[1]), query)
    }
