"""Reference SQL definitions of the entry points' results.

Each package has a `sql` directory with one DuckDB query per result, written for clarity rather than
speed. Analysts can read them as definitions, and the tests validate the Spark jobs against them.

A query may reference the input tables and other queries by name. The directive `-- swap: a = b`
substitutes query `b` for `a` in that query and its transitive dependencies. If `a` is an input
table, `b` reads the original as `main.a`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named result has a SQL definition. Only results that can be expressed exactly have one."""
    return name in _SQL_FILES


def build_standalone_sql(name: str) -> str:
    """Build the named query with its dependencies as CTEs. It expects views named after the input tables."""
    substitutions = _parse_substitutions(name)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in (name, *substitutions) and _parse_substitutions(cte_name):
            ctes[cte_name] = build_standalone_sql(cte_name)
            return
        sql = _SQL_FILES[substitutions.get(cte_name, cte_name)].read_text(
            encoding="utf-8"
        )
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if (
                has_sql_definition(dependency) or dependency in substitutions
            ) and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _parse_substitutions(name: str) -> dict[str, str]:
    return dict(
        re.findall(
            r"^-- swap: (\w+) = (\w+)$",
            _SQL_FILES[name].read_text(encoding="utf-8"),
            re.MULTILINE,
        )
    )
