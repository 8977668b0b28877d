"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is named after the result it computes and reads the raw tables as views of the same name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of the reference SQL for result ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
