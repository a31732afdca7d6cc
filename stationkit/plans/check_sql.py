"""Check SQL for the named jobs, for checking them against another engine.

Each job with an exactly stated result has a ``sql/<job>.sql`` file: one
SELECT over the archive's stored tables (``country_lines``,
``state_lines``, ``station_lines``, ``inventory_lines``, ``daily``,
``map_regions``), written in portable SQL as run by DuckDB. The parsed
tables they share are defined once in ``sql/_tables.sql``. Approximate
jobs and jobs whose output depends on file layout have no check SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_SHARED = "_tables.sql"


def _shared_tables() -> str:
    return (SQL_DIR / _SHARED).read_text()


def with_shared_tables(body: str) -> str:
    """A complete statement: ``body`` (one SELECT) over the shared parsed tables."""
    body = body.rstrip().rstrip(";")
    return f"WITH {_shared_tables()}\nSELECT * FROM (\n{body}\n) AS result"


def check_sql(name: str) -> str:
    """The complete check statement for job ``name``."""
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        raise KeyError(f"no check SQL for {name!r}")
    return with_shared_tables(path.read_text())


def checked_names() -> list[str]:
    """Names of all jobs that have check SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != _SHARED)


def all_check_sql() -> dict[str, str]:
    return {name: check_sql(name) for name in checked_names()}
