"""Reports and jobs composed from the operators.

``sql/`` holds, for the reports whose result can be stated in SQL, a DuckDB
query over the raw tables (``visit_batch_01`` ...) that computes the same
result; the tests compare each report with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB query stating what report ``name`` returns, or None when there is none."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
