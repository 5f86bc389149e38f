"""DuckDB reference queries for validating job results on small datasets.

Each query is stored next to its job, in a file named after its result. A ``${name}`` placeholder expands to
another file's query as a subquery.
"""

import re
from pathlib import Path


def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def equivalent_sql(name: str) -> str:
    """Return the named query with placeholders expanded recursively, so it references only the source tables."""
    template = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)}", lambda match: f"(\n{equivalent_sql(match[1])})", template
    )
