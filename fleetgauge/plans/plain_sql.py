"""DuckDB SQL reference implementations that the tests compare the named queries against.

These statements are written for clarity, not for scale. ``sql/<query>.sql`` defines the expected
result and may select from the relations defined in ``sql/shared``.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """Return the names of the queries that have an exact SQL equivalent."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build the named query's SQL as a single statement over the dataset's tables."""
    return with_shared_relations((_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_relations(query: str) -> str:
    """Prepend the shared relations that ``query`` depends on as CTEs."""
    shared_paths = {path.stem: path for path in (_FOLDER / "shared").glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for relation in _RELATION_PATTERN.findall(sql):
            if relation in shared_paths and relation not in ctes:
                add_cte(relation, shared_paths[relation].read_text(encoding="utf-8"))
        ctes[name] = f"{name} AS (\n{sql}\n)"

    add_cte("answer", query)
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM answer"
