"""SQL statements of job results, for jobs whose result a plain query can state, one ``<job>.sql`` file per job.

The statements read the tables as views named after them (``sales_fact``,
``product_dim``, ...), and serve as an independent statement of each job's
result in tests.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def result_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
