"""Literal, identifier and array helpers for composing SQL expressions."""

from collections.abc import Iterable, Mapping


def literal(value: str | float) -> str:
    """Render a string or finite double as a SQL literal, without loss of precision."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D"


def quoted(name: str) -> str:
    """Quote a column name that may contain special characters, such as ``Attend./G``."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, str]) -> list[str]:
    return [f"{value} AS {name}" for name, value in columns.items()]


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals, typed as ``array<string>`` even when empty."""
    return f"CAST({array(map(literal, values))} AS array<string>)"


def struct(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def bind_variable(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so ``value`` is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def expand_struct_once(struct_expr: str) -> str:
    """Expand a struct into columns, using a select expression that the optimizer will not copy into later filters."""
    return f"inline(array({struct_expr}))"


def lookup_first(keys: str, values: str, key: str) -> str:
    """Return the element of ``values`` at the first index of ``key`` in ``keys``, or null if not found."""
    return f"get({values}, int(array_position({keys}, {key})) - 1)"


def lookup_last(keys: str, values: str, key: str) -> str:
    """Return the element of ``values`` at the last index of ``key`` in ``keys``, or null if not found."""
    return f"get({values}, size({keys}) - int(array_position(reverse({keys}), {key})))"


def lookup_last_many(keys: str, values: str, lookup_keys: str) -> str:
    """Apply ``lookup_last`` to each key in the array ``lookup_keys``, evaluating ``keys`` and ``values`` only once."""
    reversed_arrays = struct(keys=f"reverse({keys})", items=f"reverse({values})")
    lookup_expr = lookup_first("backwards.keys", "backwards.items", "key")
    return bind_variable(
        "backwards", reversed_arrays, f"transform({lookup_keys}, key -> {lookup_expr})"
    )


def deduplicate_keep_last(items: str, field: str) -> str:
    """Deduplicate an array of structs by ``field``, keeping the last occurrence and dropping null keys."""
    keys = f"{items}.{field}"
    is_last = f"array_position(reverse({keys}), item.{field}) = size({keys}) - i"
    deduplicated = f"filter({items}, (item, i) -> item.{field} IS NOT NULL AND (no_repeats OR {is_last}))"
    return bind_variable(
        "no_repeats", f"size(array_distinct({keys})) = size({keys})", deduplicated
    )
