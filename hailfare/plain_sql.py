"""Reference DuckDB SQL for the queries, written for clarity rather than scale.

Each statement is stored next to its query's code as ``<query>.sql``. It reads the input tables by
name and may use the CTEs in ``transforms/common_terms.sql``. Tests check the queries against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_SQL_PATH = Path(__file__).parent / "transforms" / "common_terms.sql"


def get_query_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or ``None`` if it has no equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    ctes, statement = (
        source.read_text(encoding="utf-8") for source in (_COMMON_SQL_PATH, path)
    )
    return f"{ctes}SELECT * FROM (\n{statement})"
