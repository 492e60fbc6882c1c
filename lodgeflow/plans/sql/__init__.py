"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named for the query it describes and reads the tables as views
under their own names. Tests run them on DuckDB and compare with Spark.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
