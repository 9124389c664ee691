"""DuckDB SQL stating exactly what some jobs return, over the input tables
registered as views under their own names. Tests compare the Spark jobs
with these statements."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
