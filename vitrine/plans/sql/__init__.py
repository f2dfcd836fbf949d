"""Reference SQL of the report queries, one file per query, named for what it computes.

Each statement reads the stored tables as views named after them (``wh_product``,
``wh_shop``, ``wh_brand``, the message and response tables) and states the
query's result declaratively; tests compare the Spark plans with it.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
