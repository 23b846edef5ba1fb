"""What each query returns, stated independently in DuckDB SQL. The tests compare the two.

A file is named after what it computes. Its `-- uses:` line names the other files, here or in `shared/`,
that it reads as relations.
"""

import re
from importlib.resources import files
from textwrap import indent

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_query_names() -> list[str]:
    """The queries that have a statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """One self-contained statement over the export's tables."""
    relations = ",\n".join(
        f"{used} AS (\n{indent(_read_sql_file(used), '    ')})"
        for used in _resolve_dependencies(name)
    )
    return (
        f"WITH {relations}\nSELECT * FROM (\n{indent(_read_sql_file(name), '    ')})"
        if relations
        else _read_sql_file(name)
    )


def _read_sql_file(name: str) -> str:
    own = files(__name__) / f"{name}.sql"
    return (
        own if own.is_file() else files(__name__) / "shared" / f"{name}.sql"
    ).read_text("utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct = [
        used
        for line in _USES_DIRECTIVE_PATTERN.findall(_read_sql_file(name))
        for used in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            needed for used in direct for needed in (*_resolve_dependencies(used), used)
        )
    )
