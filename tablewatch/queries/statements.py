"""Independent DuckDB SQL reference implementations used to test each query, stored as ``sql/<query>.sql``.

The statements expect each table to be registered as a view of the same name, and a UTC session time zone. A ``${name}``
placeholder expands to a subquery containing the statement or shared fragment (``sql/shared``) with that name.
"""

import re
from importlib.resources import files

_FOLDER = files(__package__) / "sql"


def load(name: str) -> str:
    """Load a SQL statement and recursively expand its placeholders."""
    query_path = _FOLDER / f"{name}.sql"
    fragment_path = _FOLDER / "shared" / f"{name}.sql"
    template = (query_path if query_path.is_file() else fragment_path).read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load(match[1])})", template)


def load_all() -> dict[str, str]:
    """Load all SQL statements, keyed by query name."""
    names = sorted(
        entry.name.removesuffix(".sql")
        for entry in _FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )
    return {name: load(name) for name in names}
