"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the query it states and runs over the landed tables
registered as views under their table names. Tests run the SQL and the job on
the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
