"""Reference DuckDB SQL that defines each query's expected result, for testing the Spark jobs.

Each statement is stored in the ``sql`` directory next to the code it describes. Within a statement,
``{dim_teams}`` expands to the statement or input table of that name, and
``{dim_teams: raw_deliveries=later}`` expands to the same statement reading ``later`` instead.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_PLACEHOLDER = re.compile(r"\{([a-z_]+)(?::([^}]*))?\}")


def has_sql_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _SQL_FILES


def statement(name: str, relations: Mapping[str, str] | None = None) -> str:
    """Return the SQL for ``name`` with all placeholders expanded, applying any overrides in ``relations``."""
    relations = relations or {}

    def expand_placeholder(placeholder: re.Match) -> str:
        relation_name = placeholder[1]
        if relation_name in relations or relation_name not in _SQL_FILES:
            return f"(FROM {relations.get(relation_name, relation_name)})"
        overrides = dict(re.findall(r"(\w+)=(\w+)", placeholder[2] or ""))
        return f"(\n{statement(relation_name, {**relations, **overrides})}\n)"

    return _PLACEHOLDER.sub(
        expand_placeholder, _SQL_FILES[name].read_text(encoding="utf-8").strip()
    )
