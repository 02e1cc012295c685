"""Reference SQL kept beside the query code.

Some queries ship an independent DuckDB formulation (``<query>.sql`` next to
the operator module) that states what the query returns over the source
tables registered as views under their own names. The test suite compares
each query with it.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Query name -> path of its reference SQL file."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    return sql_files()[name].read_text()
