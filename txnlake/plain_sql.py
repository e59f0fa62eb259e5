"""Plain SQL equivalents of queries, used as documentation and to validate results with DuckDB.

Each query's SQL is stored in `sql/<query name>.sql` next to its module. It runs against the archive's
tables and may use the feed views defined in `feed_views.sql`.
"""

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def _get_sql_file(query: Callable) -> Traversable:
    return (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )


def has_plain_sql(query: Callable) -> bool:
    """Return whether `query` has a SQL equivalent. Estimates, samples and fitted models do not."""
    return "." in query.__module__ and _get_sql_file(query).is_file()


def load_plain_sql(query: Callable) -> str:
    """Return a self-contained SQL statement that produces the same result as `query`."""
    views_sql = (resources.files("txnlake") / "feed_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{views_sql}\nSELECT * FROM (\n{_get_sql_file(query).read_text(encoding='utf-8')})"
