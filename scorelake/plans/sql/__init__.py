"""DuckDB SQL equivalents of the relational queries, written against views named after the input tables.

Each file is named after the query it implements and assumes that query's default arguments. A ``{{name}}``
placeholder expands to one of the column lists below or to another file's query. Files prefixed with an
underscore contain SQL fragments shared by several queries.
"""

import re
from importlib.resources import files

from scorelake.schema import AVERAGES, FACT_COLUMNS, FACT_FIELDS, FEATURES, STATS

_COLUMN_LISTS = {
    "facts": FACT_COLUMNS,
    "stats": STATS,
    "features": FEATURES,
    "averages": AVERAGES,
    "facts_descending": [f"{name} DESC NULLS LAST" for name in FACT_COLUMNS],
    "feature_names": [f"'{name}'" for name in FEATURES],
    "stat_names": [f"'{name}'" for name in STATS],
    "features_from_averages": [
        f"{name.removeprefix('ff_')} AS {name}" for name in FEATURES
    ],
    "finite_rates": [
        f"if(isfinite({f.name}), {f.name}, NULL) AS {f.name}"
        for f in FACT_FIELDS
        if f.type == "double"
    ],
}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the SQL queries in this package, excluding shared fragments."""
    names = (
        file.name for file in files(__name__).iterdir() if not file.name.startswith("_")
    )
    return sorted(name.removesuffix(".sql") for name in names)


def expand_placeholders(sql: str) -> str:
    """Expand all ``{{name}}`` placeholders in ``sql``."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: _resolve_placeholder(match[1]), sql)


def _resolve_placeholder(name: str) -> str:
    if name in _COLUMN_LISTS:
        return ", ".join(_COLUMN_LISTS[name])
    return load_query_sql(name) if name.startswith("_") else f"({load_query_sql(name)})"


def load_query_sql(name: str) -> str:
    return expand_placeholders(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
