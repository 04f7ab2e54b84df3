"""Reference SQL definitions for the queries that have an exact result.

Each definition is a DuckDB SQL file in the `sql` folder next to its query, and reads views named after the input
tables. The definitions favor simplicity over scalability, and the tests validate the Spark jobs against them.
Files whose names start with `_` contain common table expressions that other files include as `{{name}}`.
"""

import re
from pathlib import Path


def sql_definitions() -> dict[str, str]:
    """Return each query's SQL statement with all includes expanded, keyed by query name."""
    templates = {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }

    def expand_includes(template: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: expand_includes(templates[f"_{match[1]}"]),
            template,
        )

    return {
        name: expand_includes(template)
        for name, template in sorted(templates.items())
        if not name.startswith("_")
    }
