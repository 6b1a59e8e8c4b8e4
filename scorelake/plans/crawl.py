"""Discover URLs to crawl and monitor crawl progress."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.operators import fetches, links
from scorelake.runtime import run_concurrently
from scorelake.schema import FETCH_LOGS
from scorelake.sources.lake import Lake, read_input
from scorelake.sources.text_tables import UrlList

log = logging.getLogger(__name__)


def _get_selected_seasons(
    index_fetches: DataFrame, min_year: int = links.FIRST_SEASON_YEAR
) -> DataFrame:
    seasons = links.get_latest_season_links(index_fetches)
    return links.filter_seasons(seasons, min_year).select(
        "url", "link_no", "href", "year"
    )


def extract_box_score_links(schedule_fetches: DataFrame) -> DataFrame:
    """Extract the box-score links from every successful fetch as ``game_url``."""
    pages = fetches.filter_successful(schedule_fetches).select(
        "fetch_id", "url", "html"
    )
    return links.extract_links_by_text(pages).selectExpr(
        "fetch_id", "url", "link_no", "target_url AS game_url"
    )


def season_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each season link in every stored league index, with its year and whether it is selected for crawling."""
    pages = fetches.filter_successful(
        read_input(spark, input_dir, "index_pages")
    ).select("fetch_id", "url", "html")
    flagged_links = links.flag_seasons(links.season_links(pages))
    return flagged_links.select(
        "fetch_id", "link_no", "href", "target_url", "year", "kept"
    )


def discover_schedule_urls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_year: int = links.FIRST_SEASON_YEAR,
) -> DataFrame:
    """Generate the monthly schedule URLs to crawl from each site's league index.

    Overwrites the ``schedule_urls`` list, the selected ``season_links`` and the ``indexes_without_seasons`` report.
    """
    lake = Lake(spark, input_dir, output_dir)
    index_fetches = lake.read("index_pages")
    seasons = lake.table("season_links").replace(
        _get_selected_seasons(index_fetches, min_year)
    )
    months = links.expand_months(seasons)
    indexes_without_seasons = (
        fetches.filter_successful(index_fetches)
        .select("url")
        .subtract(seasons.select("url"))
    )
    season_count, *_ = run_concurrently(
        spark,
        seasons.count,
        lambda: lake.table("schedule_urls", UrlList).replace(
            months.select("schedule_url")
        ),
        lambda: lake.table("indexes_without_seasons").replace(indexes_without_seasons),
    )
    log.info("Kept %d season links from %d on", season_count, min_year)
    return months.selectExpr(
        "url AS index_url", "link_no", "month", "year", "schedule_url"
    )


def discover_boxscore_urls(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the box-score links from all stored schedule pages.

    Appends them to the ``boxscore_urls`` list and writes the pages that need a retry to ``throttled_pages``.
    """
    lake = Lake(spark, input_dir, output_dir)
    schedule_fetches = lake.read("schedule_pages")
    box_score_links, _ = run_concurrently(
        spark,
        lambda: lake.table("boxscore_links").replace(
            extract_box_score_links(schedule_fetches).drop("url")
        ),
        lambda: lake.table("throttled_pages").replace(
            fetches.throttled(schedule_fetches)
        ),
    )
    lake.table("boxscore_urls", UrlList).append(box_score_links.select("game_url"))
    return box_score_links


def resolve_page_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the links from arbitrary stored web pages, with their leading text and absolute target URL."""
    return links.extract_page_links(read_input(spark, input_dir, "pages")).drop("url")


def schedule_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the fetch state, request count and number of linked games for each expected schedule URL."""
    schedule_fetches = read_input(spark, input_dir, "schedule_pages")
    months = links.expand_months(
        _get_selected_seasons(read_input(spark, input_dir, "index_pages"))
    )
    expected_urls = months.selectExpr("schedule_url AS url").distinct().dropna()
    game_counts = (
        extract_box_score_links(schedule_fetches)
        .groupBy("url")
        .agg(F.count_distinct("game_url").alias("games"))
    )
    coverage = expected_urls.join(
        fetches.get_fetch_states(schedule_fetches), "url", "left"
    ).join(game_counts, "url", "left")
    return coverage.selectExpr(
        "url AS schedule_url",
        "coalesce(state, 'never_fetched') AS state",
        "coalesce(requests, 0) AS requests",
        "coalesce(games, 0) AS games",
    )


def classify_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count successful, throttled and failed requests per fetch log and site."""
    logs = (
        read_input(spark, input_dir, name).selectExpr(
            f"'{name}' AS log", "url", "status"
        )
        for name in FETCH_LOGS
    )
    return fetches.classify_responses(reduce(DataFrame.union, logs), "log")


def resolve_fetch_attempts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each box-score URL's outcome and page, using the first successful fetch within three attempts."""
    return fetches.resolve_attempts(read_input(spark, input_dir, "box_fetches"))


def approx_most_retried_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate which box-score URLs consume the most crawl requests through repeated failures."""
    return fetches.find_most_retried_urls(read_input(spark, input_dir, "box_fetches"))
