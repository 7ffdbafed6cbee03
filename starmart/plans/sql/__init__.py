"""DuckDB SQL stating what the mart's tables and reports contain.

``star_schema.sql`` defines the first-load star schema as common table
expressions over the source tables; each report file is a ``SELECT`` over
those names.  ``statement(name)`` joins the two into one runnable query.
Tests run these statements in DuckDB over the same Parquet files and compare
them with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def over_star_schema(select_sql: str) -> str:
    """A ``SELECT`` over the star schema's table names, made self-contained."""
    body = "\n".join(line for line in text("star_schema").splitlines() if not line.startswith("--"))
    return f"WITH {body}\n{select_sql}"


def statement(name: str) -> str:
    """The runnable statement for report ``name``."""
    return over_star_schema(text(name))


def available() -> list[str]:
    """Names of the statements shipped with the package."""
    names = []
    for entry in resources.files(__package__).iterdir():
        name = entry.name
        if name.endswith(".sql") and name != "star_schema.sql":
            names.append(name[:-4])
    return sorted(names)
