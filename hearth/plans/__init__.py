"""Jobs: each reads the stored tables of a data folder, runs one report or
load with its documented defaults, and returns the result DataFrame."""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str | None:
    """The DuckDB statement stating what job ``name`` returns at its default
    parameters, if one is kept beside the job's code."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def sql_statement_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
