"""Reference DuckDB SQL definitions that the tests compare exact results against.

Each statement is stored in the `sql` directory of the package that implements it, and runs on the exported
tables registered under their names. A statement can select from another by its file name, or inline it with
`{{name}}` to evaluate it against tables that the enclosing statement has redefined.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Load statement `name` and its dependencies from this package or the packages under `extra_roots`."""
    roots = (Path(__file__).parent, *extra_roots)
    return _build_statement_with_ctes(
        name, {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
    )


def _build_statement_with_ctes(name: str, sql_files: Mapping[str, Path]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"({_build_statement_with_ctes(match[1], sql_files)})",
            sql,
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
