"""Load the DuckDB ``.sql`` files that specify the expected output of the adjacent Spark jobs.

The statements are written for clarity, not scale, and share no code with the Spark jobs; the tests
compare the two. A statement can read others as tables by naming them in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements in the package."""
    return sorted(_load_statements())


def _resolve_dependencies(sql: str) -> list[str]:
    declared_names = " ".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
    dependencies = []
    for name in re.findall(r"\w+", declared_names):
        dependencies += [*_resolve_dependencies(_load_statements()[name]), name]
    return list(dict.fromkeys(dependencies))


def inline_dependencies(sql: str) -> str:
    """Inline the dependencies of ``sql`` as CTEs, producing one query over the dataset's tables."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(sql)
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )


def get_statement(name: str) -> str:
    """Return the statement in ``<name>.sql`` with its dependencies inlined."""
    return inline_dependencies(_load_statements()[name])
