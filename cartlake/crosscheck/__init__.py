"""Reference implementations of the named queries in DuckDB SQL, for independent validation.

Each query's SQL is stored next to its module as ``sql/<function name>.sql``. It is written to be
easy to verify rather than to scale. It references the export tables by name, and ``$name`` is a
placeholder for the shared fragment ``name.sql`` in this package.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_FRAGMENTS_DIR = Path(__file__).parent


def get_query_sql(query: Callable) -> str | None:
    """Return a named query's reference SQL, or None if it has no exact SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_fragments(_read_sql(path)) if path.exists() else None


def expand_fragments(sql: str) -> str:
    """Recursively replace ``$name`` placeholders with the shared SQL fragments."""
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: expand_fragments(_read_sql(_FRAGMENTS_DIR / f"{match[1]}.sql")),
        sql,
    )


def _read_sql(path: Path) -> str:
    return path.read_text(encoding="utf-8").rstrip()
