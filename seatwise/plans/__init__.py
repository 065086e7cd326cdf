"""Query plans: the silver, gold, maintenance and reporting layers.

Next to the plans, ``sql/<name>.sql`` states in plain SQL what some jobs
return. The statements read the raw tables by name and serve as an
independent statement of the result, used by the test suite.
"""

from __future__ import annotations

from importlib import resources


def statement_names() -> list[str]:
    """Names of the jobs that have a SQL statement of their result."""
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def result_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()
