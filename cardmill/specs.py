"""Reference SQL specs that define each job's expected output.

Every job with an exact result has a DuckDB query next to its code, written for clarity rather than scale:
either the file `<job>.sql` or, for short queries, the constant `<JOB>_SQL`. The tests compare the job to its spec.
`${name}` in a query includes the contents of `name.sql`.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_sql_spec(job: Callable) -> str | None:
    """Return the fully expanded SQL spec for a job run with default arguments, or None if it has no spec."""
    if job.__name__ in _find_spec_files():
        return _read_spec(job.__name__)
    query = getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
    return None if query is None else expand_includes(query)


def expand_includes(query: str) -> str:
    """Recursively inline each `${name}` include as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{_read_spec(match[1])})", query)


def _read_spec(name: str) -> str:
    return expand_includes(_find_spec_files()[name].read_text(encoding="utf-8"))


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
