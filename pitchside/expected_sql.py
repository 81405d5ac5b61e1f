"""Expected results as SQL: independent statements of what some jobs return, for testing.

Each ``<job>.sql`` file beside the job's code states the job's result over the
input tables registered as views under their own names, in DuckDB's dialect.
They share no code with the Spark jobs, so a match is real evidence.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text of its expected result, for every ``.sql`` file in the package."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(PACKAGE.rglob("*.sql"))}
