"""Reference implementations of the jobs in plain DuckDB SQL.

The statements live in a ``sql`` directory next to the jobs, one per file, and can reference each
other by name. They use brute-force pairwise comparisons, so they are only suitable for small tables.
They serve as an independent check of the Spark jobs, which never use them.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def statements() -> dict[str, str]:
    sql_dirs = (
        files("emberline") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def build_definition_sql(name: str, **overrides: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies as CTEs.

    ``overrides`` replace statements by name, such as ``parameters``.
    """
    sql_by_name, ctes = statements() | overrides, {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[cte_name]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]}\n)"

    add_cte(name)
    return "WITH {}\nSELECT * FROM {}".format(",\n".join(ctes.values()), name)
