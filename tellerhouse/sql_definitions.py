"""Reference implementations of the queries in DuckDB SQL, used to verify results on small datasets.

Each package stores these definitions in its ``sql`` folder, one statement per file. They favour
readability over performance and share no code with the Spark jobs. A statement references the
landed inputs and other definitions by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Load the SQL text of every definition, keyed by name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_definition_sql(name: str, **input_overrides: str) -> str:
    """Build a single statement for the named definition, with dependencies as CTEs so it needs only landed inputs.

    ``input_overrides`` maps landed input names to the definitions that replace them.
    """
    ctes = {
        table: build_definition_sql(replacement)
        for table, replacement in input_overrides.items()
    }
    ctes |= {
        cte_name: statements()[cte_name] for cte_name in _resolve_dependencies(name)
    }
    ctes_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in _TABLE_NAME.findall(statements()[name])
        if table in statements()
    ]
    return list(
        dict.fromkeys(
            [dep for table in direct_deps for dep in _resolve_dependencies(table)]
            + [name]
        )
    )
