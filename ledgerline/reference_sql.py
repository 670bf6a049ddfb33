"""DuckDB statements of what the jobs return, one `.sql` file per query in jobs/sql/.

Each statement reads the data folder's tables as views under their own names. They are
written independently of the Spark plans and serve as reference results in tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "jobs" / "sql"


def load(name: str) -> str:
    """The statement for one query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    """Every statement, by query name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
