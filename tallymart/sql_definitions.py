"""Reference DuckDB SQL that defines each query's expected result, independently of its Spark implementation.

Each statement is stored in the ``sql`` folder of its query's package and may reference the raw tables and, by
file name, other statements. The tests compare every query with its statement. For an approximate query
or a model, the statements return the exact answer or the rows to be scored.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the unmodified text of every SQL statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def get_sql(name: str) -> str:
    """Return the named statement as a query that depends only on the raw tables."""
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in statements() and name not in ctes:
                collect_dependencies(statements()[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{statements()[name]})"

    collect_dependencies(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM ({query})" if ctes else query
    )
