"""DuckDB SQL stating what several jobs return, one file per job, over
views named after the logs.  Used to test the Spark jobs against an
independent formulation; times are returned as UTC wall-clock values."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
