"""Independent SQL statements of what some jobs return.

Each ``<job>.sql`` file sits beside the job's code and is written for DuckDB
over the raw tables registered as views under their names.  Tests run them and
compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.rglob("*.sql"))}
