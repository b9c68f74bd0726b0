"""Reference SQL, one `.sql` file per query in a `sql` folder beside the query's module, stating what
each query returns.

The SQL is written for DuckDB over the five raw tables registered as views under their names. It uses
correlated subqueries and plain set logic, so it shares no shape with the Spark plans it checks. A file that begins
with `-- uses <name>` goes on from the definitions in `shared/<name>.sql`.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent.parent
USES = "-- uses "
SQL_DIRS = (PACKAGE / "plans" / "sql", PACKAGE / "streaming" / "sql")


def sql_files() -> dict[str, Path]:
    return {p.stem: p for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}


def with_shared(sql: str, folder: Path) -> str:
    """SQL with the shared definitions that its first line names put before it."""
    first = sql.split("\n", 1)[0]
    if not first.startswith(USES):
        return sql
    return (folder / "shared" / f"{first[len(USES):].strip()}.sql").read_text() + sql


def sql_for(name: str) -> str:
    path = sql_files()[name]
    return with_shared(path.read_text(), path.parent)


def all_sql() -> dict[str, str]:
    return {name: sql_for(name) for name in sql_files()}
