"""Reference DuckDB SQL that the tests use to verify the results of the named queries.

Each file is named after the result it computes and may use the relations in ``_shared.sql``.
The statements expect a dataset's tables as views, and use the queries' default parameters.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the available reference statements."""
    return sorted(path.stem for path in _SQL_DIR.glob("[a-z]*.sql"))


def build_statement(name: str) -> str:
    """Build the full SQL statement for ``name``, including the shared relations."""
    shared_sql = (_SQL_DIR / "_shared.sql").read_text(encoding="utf-8")
    query_sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
