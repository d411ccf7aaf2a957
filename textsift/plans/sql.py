"""DuckDB SQL that states what some jobs return, read from the .sql files beside this module.

Each file ``sql/<job>.sql`` is a query over the input tables, registered as
views under their names; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL of its expected result."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
