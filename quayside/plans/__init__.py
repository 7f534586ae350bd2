"""The jobs: reports, warehouse loads, the movie refinement pipeline and file jobs.

Reports that can be stated as a query have a DuckDB SQL text of the same result in
``plans/sql/<name>.sql``; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    """The SQL statement (DuckDB dialect) of what job ``name`` returns."""
    return (_SQL_DIR / f"{name}.sql").read_text()
