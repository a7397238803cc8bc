"""SQL restatements of some queries, for checking them with another engine.

Each ``sql/<query>.sql`` file states what a query returns in plain SQL over
the shop's tables (DuckDB dialect, tables as views under their own names).
``{{<query>}}`` stands for the rows of another query's statement.
They are written from the query definitions, not derived from the Spark
code, so running both and comparing catches mistakes in either.
"""
from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"({statement(m[1])})", text)


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
