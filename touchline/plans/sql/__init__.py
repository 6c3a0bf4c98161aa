"""Reference implementations of the jobs in plain DuckDB SQL, used by the tests to verify job output.

Each file contains one query over the input tables. An optional first line ``-- uses: a, b`` lists the
query files it depends on; ``a as raw_matches`` substitutes a query for an input table.
"""

from __future__ import annotations

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def list_query_names() -> set[str]:
    """Return the names of all reference queries."""
    return {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str) -> None:
        sql = (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            for dependency in (
                sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
            ):
                tokens = dependency.split()
                add_cte(tokens[0], tokens[-1])
        ctes.setdefault(alias, sql)

    add_cte(name, name)
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
