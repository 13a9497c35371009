"""Reference SQL definitions of the tables and reports.

Each package's `sql` directory contains DuckDB queries that define the expected output of its jobs.
The queries are not designed to scale; they document the results and serve as the reference in the
Spark job tests. A `-- uses: a, b` line declares the other definitions that a query depends on.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_statement(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL definition is named {name!r}")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = _USES_PATTERN.search(_read_statement(name))
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return [
        *(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep)
        ),
        name,
    ]


def build_sql_definition(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_statement(cte_name)})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
