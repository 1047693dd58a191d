"""DuckDB reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is an independent formulation of what the
query of that name returns, over views named after the tables. The tests run
both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
