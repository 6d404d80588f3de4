"""Reference SQL for the named queries, in the DuckDB dialect.

Each statement lives in the ``sql`` directory next to its query and defines the expected result
without regard to scalability, so tests can validate the Spark plan against it. Shared CTEs have
their own files; a statement declares its dependencies in a line like ``-- uses: cleaned, closes``.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the query has reference SQL. SQL cannot express estimates or ML models."""
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Build a query's reference SQL, which reads views named after the input tables."""
    sql_files = _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
