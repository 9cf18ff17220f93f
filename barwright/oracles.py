"""Reference SQL for DuckDB that states what some jobs return.

Each ``plans/reference_sql/<job>.sql`` runs over the input tables registered
as views under their own names; the tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("barwright.plans") / "reference_sql"
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}


ORACLES: dict[str, str] = reference_sql()
