"""Reference implementations of the queries in plain DuckDB SQL, written for clarity rather than scale.

Each file contains one SELECT. A `-- uses: a, b` line declares the files it depends on and references as tables.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlRegistry:
    """Registry of the SQL files in this directory and any `extra_dirs`, keyed by file stem."""

    def __init__(self, *extra_dirs: Path):
        sql_dirs = (Path(__file__).parent, *extra_dirs)
        self._texts = {
            path.stem: path.read_text("utf-8")
            for sql_dir in sql_dirs
            for path in sql_dir.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def _in_dependency_order(self, name: str) -> list[str]:
        direct_deps = (
            dep
            for line in _USES_PATTERN.findall(self._texts[name])
            for dep in line.split(", ")
        )
        return [
            *(
                upstream
                for dep in direct_deps
                for upstream in self._in_dependency_order(dep)
            ),
            name,
        ]

    def __getitem__(self, name: str) -> str:
        """Return the query as a self-contained statement, with all its dependencies inlined as CTEs."""
        ctes = (
            f"{cte} AS (\n{self._texts[cte]})"
            for cte in dict.fromkeys(self._in_dependency_order(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
