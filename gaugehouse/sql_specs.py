"""Reference SQL statements that specify each job's output, in DuckDB's dialect.

A job's statement is the ``.sql`` file of the same name next to its code. The statements are
written for clarity rather than scale, and the tests compare each job's output against them. In a
statement, a ``{name}`` placeholder inlines another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_SUBQUERY_PATTERN = re.compile(r"\{([a-z_]+)\}")


def has_statement(name: str) -> bool:
    """Return whether the package has a SQL statement with this name."""
    return name in _files()


def render_statement(name: str) -> str:
    """Return the named statement with its subquery placeholders expanded recursively."""
    template = _files()[name].read_text("utf-8")
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1])})", template
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
