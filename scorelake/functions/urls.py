"""SQL expressions for parsing and resolving URLs and building league page URLs."""

import re

from scorelake.functions.dates import season_end_year
from scorelake.functions.expressions import bind_variable, literal
from scorelake.functions.text import extract, strip_text

_ORIGIN_PATTERN = r"(?s)^(.*?://[^/?#]*)"
_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_WEB_URL_PATTERN = r"(?U)^https?://\S++\z"
# Capture groups: scheme and authority, path without its leading slash, query and fragment.
_URL_PARTS_PATTERN = r"(?s)^([^:]*+:(?://[^/?#]*+)?+)/([^?#]*+)(.*)"
# Matches the file name of a season summary page and captures the season's end year.
_SEASON_PAGE_PATTERN = r"(?:NBA|ABA)_([0-9]{4})\.html"


def extract_origin(url: str) -> str:
    """Extract the scheme and host without normalising them, or null if the URL has no ``://``."""
    return f"CASE WHEN contains({url}, '://') THEN regexp_extract({url}, {literal(_ORIGIN_PATTERN)}, 1) END"


def is_web_url(text: str) -> str:
    """Check whether ``text`` is an HTTP or HTTPS URL with no whitespace."""
    return f"({text} RLIKE {literal(_WEB_URL_PATTERN)})"


def resolve_url(page_url: str, href: str) -> str:
    """Resolve the stripped ``href`` against the site root per RFC 3986; null if ``page_url`` has no origin."""
    absolute_url = f"""CASE
        WHEN site IS NULL THEN NULL
        WHEN startswith(target, '//') THEN concat(substring_index(site, '://', 1), ':', target)
        WHEN startswith(target, '/') THEN concat(site, target)
        WHEN target RLIKE {literal(_SCHEME_PATTERN)} THEN target
        ELSE concat(site, '/', target) END"""
    absolute_url = bind_variable(
        "target",
        strip_text(href),
        bind_variable("site", extract_origin(page_url), absolute_url),
    )
    return bind_variable("joined", absolute_url, _remove_dot_segments("joined"))


def _remove_dot_segments(url: str) -> str:
    origin, path, query_and_fragment = (
        f"regexp_extract({url}, {literal(_URL_PARTS_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    # A path that ends in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = f"split(regexp_replace({path}, '(^|/)[.][.]?$', '$0/'), '/')"
    resolved_segments = f"""aggregate({segments}, CAST(array() AS array<string>), (kept, segment) -> CASE segment
        WHEN '.' THEN kept
        WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
        ELSE array_append(kept, segment) END)"""
    return f"""CASE WHEN contains({url}, '/.') AND {url} RLIKE {literal(_URL_PARTS_PATTERN)}
        THEN concat({origin}, '/', array_join({resolved_segments}, '/'), {query_and_fragment}) ELSE {url} END"""


def path_basename(path: str, suffix: str = "") -> str:
    """Return the last ``/``-separated path segment, with ``suffix`` removed if present."""
    basename = f"substring_index({path}, '/', -1)"
    suffix_pattern = literal(re.escape(suffix) + r"\z")
    return f"regexp_replace({basename}, {suffix_pattern}, '')" if suffix else basename


def extract_league_year(href: str) -> str:
    """The year in a link to a season's page, such as ``/leagues/NBA_2001.html``; null for other links."""
    return f"int({extract(href, _SEASON_PAGE_PATTERN)})"


def month_url(page_url: str, season_href: str, month: str) -> str:
    """Build a monthly schedule URL from a season link: ``X.html`` becomes ``X_games-<month>.html``."""
    games_url = resolve_url(page_url, f"replace({season_href}, '.html', '_games.html')")
    return bind_variable(
        "games",
        games_url,
        f"concat(left(games, length(games) - length('.html')), '-', {month}, '.html')",
    )


def schedule_path(date_expr: str) -> str:
    """Build the root-relative path of the monthly schedule page that covers ``date_expr``."""
    return f"concat('/leagues/NBA_', {season_end_year(date_expr)}, '_games-', lower(date_format({date_expr}, 'MMMM')), '.html')"
