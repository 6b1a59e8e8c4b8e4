"""Helpers for validating required columns and handling dynamic column names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row

_COLUMN_LIMIT_SETTING = "spark.sql.pivotMaxValues"


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    if missing_cols := [name for name in names if name not in df.columns]:
        raise ValueError(f"Absent columns: {', '.join(missing_cols)}")


def resolve_column(df: DataFrame, *candidates: str) -> str:
    """Return the first candidate column name that exists in ``df``."""
    for name in candidates:
        if name in df.columns:
            return name
    raise ValueError(f"None of these columns is there: {', '.join(candidates)}")


def collect_column_specs(specs_df: DataFrame, long_format_name: str) -> list[Row]:
    """Collect one spec row per column of a dynamic schema, raising if the count exceeds Spark's pivot limit."""
    max_columns = int(specs_df.sparkSession.conf.get(_COLUMN_LIMIT_SETTING))
    if len(specs := specs_df.take(max_columns + 1)) > max_columns:
        raise ValueError(
            f"There are over {max_columns} column names. Use {long_format_name}, or raise {_COLUMN_LIMIT_SETTING}"
        )
    return specs


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str]
) -> list[str]:
    """Append underscores to duplicate, reserved or empty names until they are unique, ignoring case as Spark does."""
    seen = {"", *(name.lower() for name in reserved)}
    unique_names = []
    for candidate in names:
        while candidate.lower() in seen:
            candidate += "_"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
