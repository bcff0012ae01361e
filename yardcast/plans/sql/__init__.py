"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify results.

The statements reference the input tables by name and favor readability over performance.
A ``{{name}}`` placeholder expands to the statement in the file of that name, as a subquery.
"""

import re
from importlib import resources

_SQL_FILES = resources.files(__name__)


def names() -> set[str]:
    """Return the names of all SQL statements."""
    file_names = (file.name for file in _SQL_FILES.iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def load_statement(name: str) -> str:
    """Load a SQL statement and recursively expand its placeholders."""
    template = (_SQL_FILES / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
