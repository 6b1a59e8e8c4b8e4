"""SQL expressions for trimming text and parsing numbers."""

from scorelake.functions.expressions import literal

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER_PATTERN = r"(?U)^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\s*+\z"
_INTEGER_PATTERN = r"(?U)^\s*+[+-]?(?:[0-9]++\.?0*+|\.0++)\s*+\z"
# Upper bound on the decimal places needed to round-trip a double.
_MAX_DECIMALS = 330


def strip_text(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def extract(text: str, pattern: str) -> str:
    """Extract the first capture group from the first match of ``pattern``, or null if there is no match."""
    return f"CASE WHEN {text} RLIKE {literal(pattern)} THEN regexp_extract({text}, {literal(pattern)}, 1) END"


def is_number(text: str) -> str:
    """Check whether the stripped text consists of an optional sign, ASCII digits and at most one decimal point."""
    return f"({text} RLIKE {literal(_NUMBER_PATTERN)})"


def to_number(text: str, sql_type: str = "double") -> str:
    """Parse ``text`` as a ``double`` or an ``int``.

    Accepts ``.456``, ``+5.2`` and ``41.0``; returns null for ``N/A``, ``NaN``, ``1e3`` and ``18,064``. For ``int``,
    fractional and out-of-range values also return null.
    """
    value = f"double({strip_text(text)})"
    if sql_type == "int":
        return f"CASE WHEN {text} RLIKE {literal(_INTEGER_PATTERN)} THEN try_cast({value} AS int) END"
    return f"CASE WHEN {is_number(text)} THEN {value} END"


def is_finite(value: str) -> str:
    """Check that a number is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return f"({value} IS NOT NULL AND abs(double({value})) < double('Infinity'))"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN {is_finite(value)} THEN {value} END"


def format_plain_decimal(value: str) -> str:
    """Format a double without an exponent so that it round-trips through ``to_number``; null if it is not finite."""
    return (
        f"format_number({finite(value)}, concat('0.0', repeat('#', {_MAX_DECIMALS})))"
    )
