"""Reference SQL implementations of the jobs, written for clarity rather than scale. The tests run them in DuckDB.

Each `.sql` file in the package defines the relation that it is named after. It can query the source tables and any
other such relation. Relations shared by several jobs are in `definitions`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def relations() -> dict[str, str]:
    """Return the contents of every `.sql` file, keyed by relation name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parents[1].rglob("*.sql")
    }


def build_plain_sql(name: str) -> str:
    """Build a self-contained query over the source tables for the named relation, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dependency} AS (\n{relations()[dependency]})"
        for dependency in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    references = [
        ref
        for ref in re.findall(r"\b(?:FROM|JOIN) (\w+)", relations()[name])
        if ref in relations()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dependency
                    for ref in references
                    for dependency in _resolve_dependencies(ref)
                ),
                name,
            ]
        )
    )
