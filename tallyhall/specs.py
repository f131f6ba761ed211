"""Plain SQL statements of what the jobs compute, in DuckDB's dialect.

Each lies beside its job's code as NAME.sql and reads the input tables by their names. They ignore scale
and serve as a second opinion in tests. One may build on another by writing {{NAME}} in place of a table.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_spec_names() -> set[str]:
    return set(_find_spec_files())


def load_spec(name: str) -> str:
    """The complete SQL text of NAME.sql."""
    text = _find_spec_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda used: f"(\n{load_spec(used[1])})", text)
