"""Reference DuckDB SQL for the queries, used to cross-check the Spark jobs.

``sql/<query>.sql`` references the input tables by name. Its first line may declare dependencies on
other SQL files, as in ``-- uses: top_routes``, which it can then also reference by name.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_equivalent_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_equivalent_sql(name: str) -> str:
    """Build a single SQL statement for the query, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    ctes: dict[str, str] = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
            ctes |= _steps(dependency.strip())
    return ctes | {name: sql}
