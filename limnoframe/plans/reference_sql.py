"""Reference SQL of the queries whose result SQL can state.

Each ``sql/{name}.sql`` file is a final SELECT over the raw tables (registered
as views under their table names) and the shared clean tables of
``sql/base.sql``. The SQL is written independently of the DataFrame code and
serves as a DuckDB cross-check of it.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    files = resources.files(__package__).joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name != "base.sql")


def reference_sql(name: str) -> str:
    """Complete SQL text of query ``name``: shared tables, then its SELECT.

    A query that starts with its own WITH list continues the shared one."""
    lines = _read(name).lstrip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    body = "\n".join(lines).lstrip()
    head = "WITH "
    if body[:15].upper() == "WITH RECURSIVE ":
        head, body = "WITH RECURSIVE ", ",\n" + body[15:]
    elif body[:5].upper() == "WITH ":
        body = ",\n" + body[5:]
    return head + _read("base") + "\n" + body
