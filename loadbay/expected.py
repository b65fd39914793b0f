"""Reference SQL for each query's expected result, used to validate the Spark jobs with DuckDB.

Each package keeps these statements in its ``sql`` folder, one file per result. They are written as
plain relational queries, without the optimizations that let the jobs scale. A line such as
``-- uses: stage_accounts, stage_addresses`` makes other results available as named CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_expected_sql(name: str) -> str:
    """Load the named reference query, which reads from views named after the source tables."""
    return build_standalone_sql(_read_statement(name))


def build_standalone_sql(statement: str) -> str:
    """Return the statement with its transitive dependencies included as CTEs."""
    ctes = [
        f"{name} AS (\n{_read_statement(name)})"
        for name in _resolve_dependencies(statement)
    ]
    ctes.append(f"result AS (\n{statement}\n)")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name.strip()
        for line in _USES_PATTERN.findall(statement)
        for name in line.split(",")
    ]
    all_deps = [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_statement(name)), name)
    ]
    return list(dict.fromkeys(all_deps))


@cache
def _read_statement(name: str) -> str:
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"expected one SQL file named {name}, found {len(paths)}")
    return paths[0].read_text(encoding="utf-8")
