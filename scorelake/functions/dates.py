"""SQL expressions for parsing and formatting dates and mapping them to seasons."""

from datetime import date

from scorelake.functions.expressions import literal
from scorelake.functions.text import extract

SEASON_START_MONTH = 10

_MONTHS = "January February March April May June July August September October November December".split()
_YEAR = "(?!0000)[0-9]{4}"
_LONG_DATE_PATTERN = f"((?:{'|'.join(_MONTHS)}) [0-9]{{1,2}}, {_YEAR})"
_SHORT_DATE_PATTERN = (
    f"((?:{'|'.join(month[:3] for month in _MONTHS)}) [0-9]{{1,2}}, {_YEAR})"
)


def date_literal(value: date) -> str:
    return f"DATE '{value:%Y-%m-%d}'"


def _parse_date(text: str, pattern: str, date_format: str) -> str:
    return f"try_to_date({extract(text, pattern)}, {literal(date_format)})"


def parse_game_date(text: str, compat: bool = False) -> str:
    """The date that ends a text such as ``7:30 PM, April 1, 2001``; null if it is absent or impossible.

    ``compat`` is the old loader's reading: it takes whatever precedes the first comma for the time of day, and
    so loses dates that have none.
    """
    prefix_pattern = "(?s)^(?>.*?, )" if compat else ""
    return _parse_date(text, rf"{prefix_pattern}{_LONG_DATE_PATTERN}\z", "MMMM d, yyyy")


def parse_schedule_date(text: str) -> str:
    """A date such as ``Wed, Mar 5, 2025``. The day may be padded, and the weekday need not be the right one."""
    return _parse_date(
        text,
        rf"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), {_SHORT_DATE_PATTERN}\z",
        "MMM d, yyyy",
    )


def parse_iso_date(text: str) -> str:
    """Parse a strict ``YYYY-MM-DD`` date; null for any other input."""
    return _parse_date(text, rf"^({_YEAR}-[0-9]{{2}}-[0-9]{{2}})\z", "yyyy-MM-dd")


def format_iso_date(date_expr: str) -> str:
    return f"string({date_expr})"


def season_end_year(date_expr: str) -> str:
    """Return the end year of the season that contains ``date_expr``."""
    return f"(year({date_expr}) + int(month({date_expr}) >= {SEASON_START_MONTH}))"


def season_label(date_expr: str) -> str:
    """Return the season label, e.g. ``2000-2001`` for October 2000 through September 2001; null for a null date."""
    end_year = season_end_year(date_expr)
    return f"CASE WHEN {date_expr} IS NOT NULL THEN format_string('%04d-%04d', {end_year} - 1, {end_year}) END"
