"""Reference SQL for the queries whose result can be stated in plain SQL.

Each ``sql/<name>.sql`` file computes what the query of the same name in
``airlens.plans.queries`` returns, written independently in DuckDB's dialect
over the stored tables registered as views under their own names. The test
suite compares the two.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    return (resources.files("airlens.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("airlens.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
