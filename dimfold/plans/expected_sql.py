"""DuckDB SQL stating what jobs return, written the direct way (self-joins, calendars) so that
it checks the Spark plans independently.  Each ``<job>.sql`` file beside the jobs holds one
query over views that carry the raw table names."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


EXPECTED_SQL: dict[str, str] = load_sql()
