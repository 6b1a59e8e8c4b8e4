"""Queries that extract data from stored box-score and schedule pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorelake.operators import box_scores, fetches, schedules
from scorelake.operators.table_functions import register_table_functions
from scorelake.plans.defaults import GAME_DAY
from scorelake.runtime import spread
from scorelake.sources.lake import Lake, read_input

_PAGE_ROW_COUNTS_SQL = """
    WITH yielded (log, fetch_id, is_row, name) AS (
        SELECT 'box_fetches', fetch_id, true, team FROM {box_fetches}, LATERAL box_score_rows(html)
        UNION ALL SELECT 'schedule_pages', fetch_id, true, home FROM {schedule_pages}, LATERAL schedule_rows(html)
        UNION ALL SELECT 'season_pages', fetch_id, true, team_name FROM {season_pages}, LATERAL per_game_rows(html)
        UNION ALL SELECT 'box_fetches', fetch_id, false, NULL FROM {box_fetches}
        UNION ALL SELECT 'schedule_pages', fetch_id, false, NULL FROM {schedule_pages}
        UNION ALL SELECT 'season_pages', fetch_id, false, NULL FROM {season_pages}
    )
    SELECT log, fetch_id, int(count_if(is_row)) AS n_rows, sort_array(collect_list(name)) AS names
    FROM yielded
    GROUP BY log, fetch_id
"""


def _read_successful_pages(
    spark: SparkSession, input_dir: str, table_name: str, *extra_columns: str
) -> DataFrame:
    return fetches.filter_successful(read_input(spark, input_dir, table_name)).select(
        "fetch_id", *extra_columns, "html"
    )


def _read_all_box_scores(
    spark: SparkSession, input_dir: str, *extra_columns: str
) -> DataFrame:
    return box_scores.read_box_scores(
        _read_successful_pages(spark, input_dir, "box_fetches", *extra_columns)
    )


def _read_game_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    return fetches.filter_accepted(read_input(spark, input_dir, "box_fetches"))


def game_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract both clubs, the date and the season from each stored box-score page."""
    return box_scores.extract_game_headers(
        _read_all_box_scores(spark, input_dir, "url")
    )


def footer_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract all basic and advanced team totals from each box-score page, including stats not in the fact table."""
    return box_scores.footer_totals(_read_all_box_scores(spark, input_dir))


def commented_html(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the markup embedded in HTML comments on box-score pages."""
    return box_scores.commented_html(
        _read_successful_pages(spark, input_dir, "box_fetches")
    )


def four_factors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract pace and the four factors per box-score page and team."""
    return box_scores.four_factors(_read_all_box_scores(spark, input_dir))


def line_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each team's points per quarter, per overtime period and in total from each box-score page."""
    return box_scores.line_score(_read_all_box_scores(spark, input_dir))


def box_page_errors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the stored box-score pages and overwrite ``broken_pages`` with the invalid pages and their HTML."""
    lake = Lake(spark, input_dir, output_dir)
    validated_pages = box_scores.validate_pages(
        _read_successful_pages(spark, input_dir, "box_fetches", "url")
    )
    return (
        lake.table("broken_pages")
        .replace(box_scores.broken_pages(validated_pages))
        .drop("html")
    )


def extract_team_games(
    spark: SparkSession, input_dir: str, compat: bool = False
) -> DataFrame:
    """Extract one typed fact row per game and team from each URL's accepted page."""
    return box_scores.explode_fact_rows(
        fetches.earliest(
            box_scores.validate_pages(_read_game_pages(spark, input_dir), compat)
        )
    )


def extract_compat_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the dates and totals parsed by the current and legacy loaders to show the impact of a migration."""
    return box_scores.compare_with_legacy_loader(
        fetches.earliest(box_scores.read_box_scores(_read_game_pages(spark, input_dir)))
    )


def extract_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the date and both clubs of every game on the stored schedule pages."""
    return schedules.extract_schedule(
        _read_successful_pages(spark, input_dir, "schedule_pages")
    )


def todays_games(
    spark: SparkSession, input_dir: str, as_of: date = GAME_DAY
) -> DataFrame:
    """Return the games on ``as_of`` from each site's current monthly schedule."""
    return schedules.get_games_for_day(
        read_input(spark, input_dir, "schedule_pages"), as_of
    )


def sql_page_extractors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the extracted row count and club names for each stored page, using the SQL table functions."""
    register_table_functions(spark)
    fetch_tables = ("box_fetches", "schedule_pages", "season_pages")
    return spark.sql(
        _PAGE_ROW_COUNTS_SQL,
        **{
            name: spread(_read_successful_pages(spark, input_dir, name), "fetch_id")
            for name in fetch_tables
        }
    )
