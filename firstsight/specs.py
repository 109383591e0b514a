"""Load the reference DuckDB queries that specify each job's output with default arguments.

Each query is stored in the ``sql`` folder next to its job's code and favors readability over performance. A
``-- uses: a, b`` directive on the first line includes the CTEs from ``a.cte.sql`` and ``b.cte.sql``.
"""

import re
from pathlib import Path

LIBRARY_ROOT = Path(__file__).parent
SHARED_SUFFIX = ".cte"
USES_DIRECTIVE_PATTERN = re.compile(r"\A-- uses: (.+)\n")


def load_specs(*roots: Path) -> dict[str, str]:
    """Return the full query for each job under ``roots``, keyed by job name."""
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for root in roots
        for path in sorted(root.glob("*/sql/*.sql"))
    }

    def get_body(name: str) -> str:
        return USES_DIRECTIVE_PATTERN.sub("", sql_by_name[name]).strip()

    def resolve_dependencies(name: str) -> list[str]:
        directive = USES_DIRECTIVE_PATTERN.match(sql_by_name[name])
        direct_deps = (
            [dep + SHARED_SUFFIX for dep in directive[1].split(", ")]
            if directive
            else []
        )
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in [*resolve_dependencies(dep), dep]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(get_body(dep) for dep in resolve_dependencies(name))
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{get_body(name)}\n)"
            if ctes
            else get_body(name)
        )

    return {
        name: build_query(name)
        for name in sql_by_name
        if not name.endswith(SHARED_SUFFIX)
    }
