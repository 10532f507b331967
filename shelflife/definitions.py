"""Reference SQL definitions for queries with exact results.

Each package stores them in `sql/<name>.sql`, in the DuckDB dialect. They prioritize readability over
scalability, and the tests validate the Spark jobs against them. A definition may select from other definitions.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def names() -> list[str]:
    """Return the sorted names of all definitions."""
    return sorted(_SQL_FILES)


def steps(name: str) -> dict[str, str]:
    """Return the SQL for a definition and its transitive dependencies, keyed by name in topological order."""
    sql = _SQL_FILES[name].read_text()
    dependencies = {}
    for table_name in _TABLE_REF_PATTERN.findall(sql):
        if table_name in _SQL_FILES and table_name not in dependencies:
            dependencies |= steps(table_name)
    return dependencies | {name: sql}


def build_sql_statement(name: str) -> str:
    """Build a single SQL statement for a definition, with its dependencies as CTEs over the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
