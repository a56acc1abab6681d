"""Reference SQL for DuckDB, used to test the Spark queries.

``warehouse_layers.sql`` derives bronze, silver and gold from the six raw
extracts as common table expressions; each other file holds the final
statement of one query.  :func:`reference_sql` joins the two into one
statement that runs against the raw tables registered under their names.

Files ending in ``_without_load_time`` state a query's result except for
its load-time column, which differs on every run; they are left out of
:func:`available`.
"""

from __future__ import annotations

from importlib import resources

LAYERS = "warehouse_layers"
PARTIAL_SUFFIX = "_without_load_time"


def _text(name: str) -> str:
    raw = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in raw.splitlines() if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != LAYERS and not n.endswith(PARTIAL_SUFFIX))


def without_load_time() -> list[str]:
    """Names of the queries whose reference SQL leaves out the load-time column."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(PARTIAL_SUFFIX + ".sql")]
    return sorted(n[: -len(PARTIAL_SUFFIX)] for n in names)


def reference_sql(name: str) -> str:
    """One complete DuckDB statement computing query ``name``."""
    layers = _text(LAYERS)
    body = _text(name)
    if body[:4].upper() == "WITH":
        return f"WITH {layers},\n{body[4:].lstrip()}"
    return f"WITH {layers}\n{body}"
