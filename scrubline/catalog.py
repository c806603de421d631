"""Job registry, plus reference SQL that defines the expected output of most jobs.

The SQL uses the DuckDB dialect and lives in ``sql/`` next to each job's module. It is written for
clarity rather than scale, and the tests compare job output against it. A first line such as
``-- uses: a, b`` declares other queries that it references as tables.
"""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from scrubline import streaming
from scrubline.plans import cafe, companies, datasets, learning, ledger, postings

_PACKAGES = (cafe, ledger, postings, companies, learning, datasets, streaming)
_USES_PREFIX = "-- uses: "

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}


def get_standalone_sql(name: str) -> str | None:
    """Return the named query with its dependencies inlined as CTEs, or None if it does not exist."""
    paths = [resources.files(package) / "sql" / f"{name}.sql" for package in _PACKAGES]
    sql = next((path.read_text("utf-8") for path in paths if path.is_file()), None)
    if sql is None or not sql.startswith(_USES_PREFIX):
        return sql
    dependencies, query = sql.removeprefix(_USES_PREFIX).split("\n", 1)
    ctes = ",\n".join(
        f"{dep} AS (\n{get_standalone_sql(dep)})" for dep in dependencies.split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
