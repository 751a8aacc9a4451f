"""Reference SQL for DuckDB, one ``<query>.sql`` file beside the plan modules.

Each text reads the landed tables as views named ``packets``, ``devices``,
``telemetry`` and ``capture_files`` and states what the query of that name
returns.  The tests compare every query that has such a file with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
