"""HR models and jobs built from the operators: staging, dimensions, facts, marts, features,
history, metrics, quality checks, statistics and spell rules.

Some queries have a reference statement in DuckDB SQL next to their code (``<query>.sql``), written
in the plain, naive form (for example a months x employees cross join for headcount) so that it is
independent of the Spark plan; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement of query ``name`` stored beside the models."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
