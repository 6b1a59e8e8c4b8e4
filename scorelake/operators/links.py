"""Extract crawl links (seasons, monthly schedules and box scores) from stored pages.

Input pages must have ``url`` and ``html`` columns; any other columns are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.expressions import literal, struct, string_array
from scorelake.functions.html_readers import anchor_reader
from scorelake.functions.text import strip_text
from scorelake.functions.urls import resolve_url, extract_league_year, month_url
from scorelake.operators.fetches import newest, get_recent_pages
from scorelake.operators.pages import parse_pages

# End year of the earliest season to crawl, and the months to crawl for each season.
FIRST_SEASON_YEAR = 1977
SEASON_MONTHS = (
    "october",
    "november",
    "december",
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
)
BOX_SCORE_LINK_TEXT = "Box Score"


def extract_page_links(
    pages: DataFrame, condition: str = "true", parent_attributes: Sequence[str] = ()
) -> DataFrame:
    """Return one row per anchor that has an ``href`` and satisfies the SQL ``condition`` on ``anchor``.

    Adds ``link_no`` (1-based, in page order), ``first_text``, the stripped ``href`` and the absolute ``target_url``.
    """
    return _explode_links(_parse_anchors(pages, condition, parent_attributes))


def _parse_anchors(
    pages: DataFrame, condition: str, parent_attributes: Sequence[str]
) -> DataFrame:
    link_struct = struct(first_text="anchor.first_text", href="anchor.href")
    anchors_expr = f"transform(filter(page, anchor -> {condition}), anchor -> {link_struct}) AS anchors"
    return parse_pages(pages, anchor_reader(parent_attributes), anchors_expr)


def _explode_links(anchors: DataFrame) -> DataFrame:
    # With plain posexplode, Spark would add a filter on the array and evaluate it twice.
    exploded = anchors.selectExpr(
        "* EXCEPT (anchors)", "posexplode_outer(anchors) AS (place, anchor)"
    )
    return exploded.filter("place IS NOT NULL").selectExpr(
        "* EXCEPT (place, anchor)",
        "place + 1 AS link_no",
        "anchor.first_text",
        f"{strip_text('anchor.href')} AS href",
        f"{resolve_url('url', 'anchor.href')} AS target_url",
    )


def extract_links_by_text(
    pages: DataFrame, text: str = BOX_SCORE_LINK_TEXT
) -> DataFrame:
    """Return the links whose first direct text node contains ``text`` (case-sensitive)."""
    return extract_page_links(pages, f"contains(anchor.first_text, {literal(text)})")


def season_links(pages: DataFrame) -> DataFrame:
    """Extract the links in the season column of a league index."""
    return _explode_links(_parse_season_anchors(pages))


def get_latest_season_links(index_fetches: DataFrame) -> DataFrame:
    """Return the ``season_links`` from the latest successful fetch of each league index."""
    return _explode_links(
        newest(_parse_season_anchors(get_recent_pages(index_fetches)))
    )


def _parse_season_anchors(pages: DataFrame) -> DataFrame:
    in_season_cell = """anchor.parent_tag = 'th' AND anchor.parent['scope'] = 'row'
        AND anchor.parent['data-stat'] = 'season' AND contains(anchor.parent['class'], 'left')"""
    return _parse_anchors(pages, in_season_cell, ("scope", "data-stat", "class"))


def flag_seasons(links: DataFrame, min_year: int = FIRST_SEASON_YEAR) -> DataFrame:
    """Add the season's end ``year`` and a ``kept`` flag that is true when it is ``min_year`` or later."""
    with_year = links.withColumn("year", F.expr(extract_league_year("href")))
    return with_year.withColumn(
        "kept", F.col("year").isNotNull() & (F.col("year") >= min_year)
    )


def filter_seasons(links: DataFrame, min_year: int = FIRST_SEASON_YEAR) -> DataFrame:
    """Return the links that ``flag_seasons`` marks as ``kept``."""
    return flag_seasons(links, min_year).filter("kept").drop("kept")


def expand_months(
    seasons: DataFrame, months: Sequence[str] = SEASON_MONTHS
) -> DataFrame:
    """Return one row per season link and ``month``, with that month's ``schedule_url``."""
    by_month = seasons.selectExpr("*", f"explode({string_array(months)}) AS month")
    return by_month.withColumn(
        "schedule_url", F.expr(month_url("url", "href", "month"))
    )
