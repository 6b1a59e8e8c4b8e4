"""Extract games from stored monthly schedule pages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.dates import date_literal, parse_schedule_date
from scorelake.functions.expressions import lookup_first, bind_variable, struct
from scorelake.functions.html_readers import row_reader
from scorelake.functions.text import strip_text
from scorelake.functions.urls import schedule_path, extract_origin
from scorelake.operators.fetches import IS_OK, newest, get_recent_pages
from scorelake.operators.pages import parse_pages

# Tag and data-stat of the three cells a table row must have to count as a game.
_GAME_CELLS = {
    "date_text": ("th", "date_game"),
    "visitor": ("td", "visitor_team_name"),
    "home": ("td", "home_team_name"),
}

SCHEDULE_READER = row_reader(frozenset(stat for _, stat in _GAME_CELLS.values()))


def schedule_games_expr(page_expr: str) -> str:
    """Build a SQL array of a page's games as ``(row_no, date_text, game_date, game_seq, visitor, home)`` structs."""
    cell_exprs = {
        name: strip_text(
            f"get(filter(cells, cell -> cell.tag = '{tag}' AND cell.stat = '{stat}'), 0).text"
        )
        for name, (tag, stat) in _GAME_CELLS.items()
    }
    is_complete = " AND ".join(f"game.{name} IS NOT NULL" for name in cell_exprs)
    games_expr = f"filter(transform({page_expr}, cells -> {struct(**cell_exprs)}), game -> {is_complete})"
    sort_struct = struct(
        game_date=parse_schedule_date("game.date_text"), row_no="i + 1", texts="game"
    )
    sorted_games = f"sort_array(transform({games_expr}, (game, i) -> {sort_struct}))"

    # Games are sorted by date, so game_seq is the 1-based position relative to that date's first game.
    day_start = f"if(game.game_date <=> get(games, i - 1).game_date, NULL, {struct(day='game.game_date', place='i')})"
    day_starts = f"array_compact(transform(games, (game, i) -> {day_start}))"
    game_struct = struct(
        row_no="game.row_no",
        date_text="game.texts.date_text",
        game_date="game.game_date",
        game_seq=f"i + 1 - {lookup_first('starts.day', 'starts.place', 'game.game_date')}",
        visitor="game.texts.visitor",
        home="game.texts.home",
    )
    return bind_variable(
        "games",
        sorted_games,
        bind_variable(
            "starts", day_starts, f"transform(games, (game, i) -> {game_struct})"
        ),
    )


def extract_schedule(pages: DataFrame) -> DataFrame:
    """Return one row per listed game. ``game_seq`` numbers games per page and date, and is null if the date is null."""
    return parse_pages(pages, SCHEDULE_READER, f"inline({schedule_games_expr('page')})")


def _is_schedule_for_day(day: date) -> str:
    """Build a predicate matching each site's schedule ``url`` for the month of ``day``. ``endswith`` is pushed down."""
    path = schedule_path(date_literal(day))
    return (
        f"(endswith(url, {path}) AND url <=> concat({extract_origin('url')}, {path}))"
    )


def get_games_for_day(schedule_fetches: DataFrame, day: date) -> DataFrame:
    """Return each site's games on ``day`` from that month's latest successful fetch. Other months are not parsed."""
    games_expr = f"filter({schedule_games_expr('page')}, game -> game.game_date = {date_literal(day)}) AS games"
    parsed = parse_pages(
        get_recent_pages(schedule_fetches.filter(_is_schedule_for_day(day))),
        SCHEDULE_READER,
        games_expr,
    )
    games = newest(parsed).selectExpr("url", "inline(games)")
    return games.selectExpr(
        f"{extract_origin('url')} AS site",
        "game_seq",
        "url AS schedule_url",
        "game_date",
        "visitor",
        "home",
    )


def sites_without_schedule(schedule_fetches: DataFrame, day: date) -> DataFrame:
    """Return the crawled sites with no successful schedule fetch for the month of ``day``."""
    by_site = schedule_fetches.groupBy(F.expr(f"{extract_origin('url')} AS site"))
    coverage = by_site.agg(
        F.expr(f"bool_or({IS_OK} AND {_is_schedule_for_day(day)}) AS covered")
    )
    return coverage.filter("site IS NOT NULL AND NOT covered").selectExpr(
        "site", f"{date_literal(day)} AS game_date"
    )
