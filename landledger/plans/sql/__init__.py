"""SQL statements that state what some jobs return, for checking them with another engine.

Each ``<job>.sql`` file here is a plain DuckDB query over the tables,
registered as views under their own names, with the job's default
parameters. They read only base columns and never parse HTML, so they are an
independent statement of each job's result.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name → SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}
