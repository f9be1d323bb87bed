"""Reference DuckDB SQL queries that define the expected output of jobs with exact results.

The queries are in the `sql` directory next to each job's code. They favour readability, using plain joins
and window functions, and the tests compare the Spark jobs against them. A first line of `-- uses: a, b`
makes the queries `a` and `b` available as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def definition_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by query name."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def load_definition(name: str) -> str:
    """Load a reference query by name, including its dependencies."""
    return with_dependencies(definition_files()[name].read_text(encoding="utf-8"))


def with_dependencies(query: str) -> str:
    """Prepend a CTE for each dependency listed in the query's `-- uses:` header."""
    header_match = re.match(r"-- uses: (.+)", query)
    if not header_match:
        return query
    ctes = ",\n".join(
        f"{name} AS (\n{load_definition(name)})" for name in header_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
