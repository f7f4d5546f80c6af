"""What the queries return, stated a second time in DuckDB SQL so that tests can compare the two.

The statements read the tables as views of the same names and are written for clarity, not scale.
Sub-queries that several of them need are in `shared/`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def _load_statements(folder_name: str = "") -> dict[str, str]:
    entries = sorted((_SQL_DIR / folder_name).iterdir(), key=lambda entry: entry.name)
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def _resolve_dependencies(statement: str, shared: dict[str, str]) -> list[str]:
    """The shared sub-queries that a statement reads, each after those that it reads itself."""
    direct = [name for name in shared if re.search(rf"\b{name}\b", statement)]
    chains = [[*_resolve_dependencies(shared[name], shared), name] for name in direct]
    return list(dict.fromkeys(name for chain in chains for name in chain))


def duckdb_statements() -> dict[str, str]:
    """A complete statement for each query that has one, by the query's name."""
    shared, complete = _load_statements("shared"), {}
    for name, statement in _load_statements().items():
        parts = ",\n".join(
            f"{part} AS (\n{shared[part]})"
            for part in _resolve_dependencies(statement, shared)
        )
        complete[name] = (
            f"WITH {parts}\nSELECT * FROM (\n{statement})" if parts else statement
        )
    return complete
