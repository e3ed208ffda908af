"""Reference DuckDB SQL for each query, used to validate the Spark implementation independently.

Each statement is stored in the `sql` directory next to its query. It references input tables by name and declares
dependencies on other statements with a `-- uses: a, b` line.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping of statement names to SQL file paths."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Return a statement with its dependencies inlined as CTEs, ready to run against the input tables."""
    sql_by_name, dependencies, queue = {}, {}, [name]
    for cte in queue:
        sql_by_name[cte] = statement_files()[cte].read_text(encoding="utf-8")
        dependencies[cte] = [
            dep
            for line in USES_DIRECTIVE_PATTERN.findall(sql_by_name[cte])
            for dep in line.split(", ")
        ]
        queue.extend(dep for dep in dependencies[cte] if dep not in queue)
    cte_definitions = (
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(cte_definitions) + f"\nSELECT * FROM {name}"
