"""DuckDB statements that state what some jobs return, for checking the Spark jobs.

Each ``sql/NAME.sql`` file holds one statement over the tables registered as views under their
own names (``state_vectors``, ...). They are plain set-based definitions without any concern for
scale; the Spark jobs compute the same rows with balanced, distributed plans.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def sql_definitions() -> dict[str, str]:
    """Statement text by job name."""
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
