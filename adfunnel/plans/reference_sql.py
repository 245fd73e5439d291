"""DuckDB statements that state what some jobs return, used to test them.

Each `sql/<job>.sql` file reads the input tables as views named after them
(`ods_release_session`, `ods_release_users`, `release_status_codes`, `age_range_codes`)
and pins ages to 2025 and day ranges to 2025-05-01 .. 2025-05-31.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
