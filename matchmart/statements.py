"""DuckDB reference statements for validating query results without Spark.

Each is stored as `<package>/sql/<name>.sql` next to the code it validates, and reads the input
tables as views. A `-- uses: a, b` line declares dependencies on other statements, which are included as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, keyed by name, in dependency order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    sql_by_name = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            sql_by_name |= _load_with_dependencies(dependency)
    return sql_by_name | {name: sql}


def has_statement(name: str) -> bool:
    """Check whether a statement with this name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the named statement as a standalone query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
