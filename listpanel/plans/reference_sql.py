"""Plain SQL statements of what each job returns, kept beside the jobs.

Each ``sql/<job>.sql`` file states a job's result directly (with the
straightforward fan-out joins and windows), over views named after the
input tables.  Tests run them in DuckDB and compare with the Spark jobs,
which compute the same result with a plan suited to large inputs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return (resources.files("listpanel.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("listpanel.plans") / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
