"""Reference SQL statements that define each job's expected output, in the DuckDB dialect.

The statements live in a `sql` directory next to the jobs and favour clarity over scalability. Jobs never
run them; the tests compare each job's output with its statement. A statement can reference others as
tables by listing them in a `-- uses:` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def list_statement_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/**/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query over the input tables."""
    return prepend_dependencies(
        list_statement_files()[name].read_text(encoding="utf-8")
    )


def prepend_dependencies(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as CTEs."""
    files, ctes = list_statement_files(), {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            if name not in ctes:
                dependency_sql = files[name].read_text(encoding="utf-8")
                resolve_dependencies(dependency_sql)
                ctes[name] = f"{name} AS (\n{dependency_sql})"

    resolve_dependencies(query)
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
