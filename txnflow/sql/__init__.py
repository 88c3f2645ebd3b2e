"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file computes one query's result from the tables registered as views under
their own names; the tests run it next to the Spark query and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The reference SQL named ``name`` (without the .sql suffix)."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
