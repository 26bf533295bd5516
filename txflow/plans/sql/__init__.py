"""SQL statements (DuckDB dialect) stating what some jobs return, one file per job; tests compare the jobs with them."""

from __future__ import annotations

import os

FOLDER = os.path.dirname(os.path.abspath(__file__))


def statement(name: str) -> str:
    with open(os.path.join(FOLDER, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def names() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(FOLDER) if n.endswith(".sql"))
