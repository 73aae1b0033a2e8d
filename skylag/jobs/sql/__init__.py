"""DuckDB-dialect SQL stating what each exactly defined job returns.

Each file reads the tables as views named after them (``flights``,
``raw_flight_data``, ``airports``, ``scheduled_flights``) and is used by the
tests as an independent statement of the job's result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of the job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
