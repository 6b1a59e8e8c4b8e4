"""Check that every query with a SQL equivalent returns the same rows as that SQL."""

from datetime import date

import pytest

from scorelake.plans.sql import load_query_sql, list_sql_queries
from tests.support import (
    START_TIME,
    assert_same_rows,
    make_fetch,
    read_table,
    submit_selected_queries,
    run_sql,
    without_broadcasts,
    write_inputs,
)

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(scope="module")
def sample_results(request, spark, data_dir):
    return submit_selected_queries(request, spark, data_dir)


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_sql_on_sample_data(sample_results, data_dir, name):
    assert_same_rows(
        sample_results[name].result(), run_sql(data_dir, load_query_sql(name))
    )


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory, tiny_dir):
    """Write the smallest sample tables with additional edge cases that the samples do not cover."""
    games = read_table(tiny_dir, "team_games")
    recent_games = [row for row in games if row["season"] == "2024-2025"]
    overrides = [
        {"pace": NAN},
        {"pace": -INFINITY, "loaded_at": START_TIME.replace(2030)},
        {"pace": None, "drtg": INFINITY},
        {"fg": 2**31 - 1, "orb": 2**31 - 1, "q1_pts": 2**31 - 1, "pace": NAN},
        {"team": "THIRD"},
        {
            "game_url": "alone",
            "season": None,
            "home_team": ' "N/A", \r\n',
            "away_team": "N/A",
        },
        {
            "game_url": "no shots",
            "team_name": "",
            "fga": 0,
            "fta": None,
            "game_date": date(2024, 10, 1),
        },
    ]
    fetches = [
        make_fetch(1, "no-site", status=None),
        make_fetch(2, "no-site", status=204, attempt=3),
        make_fetch(3, "https://a.example/late", minute=9),
        make_fetch(4, "https://a.example/late", minute=1, attempt=3),
        make_fetch(5, "https://a.example/fourth", attempt=4),
        make_fetch(6, "https://a.example?open", status=429),
    ]
    url_lists = [
        "",
        "\r\n \N{NO-BREAK SPACE}\n",
        "http://x\rhttp://x\r\nhttp://\nHTTP://x\nhttp://a b\nhttps://known",
    ]
    snapshot = read_table(tiny_dir, "team_average")
    valid_row = next(
        row for row in snapshot if all(row.values()) and row["g"].isdigit()
    )
    teams = ["A (x)", "A (x)_score_b", "Nine\N{BASKETBALL AND HOOP} " * 8 + "Owls"]
    slate = [
        dict(
            site="s", game_date=date(2025, 4, 1), game_seq=1, visitor=visitor, home=home
        )
        for visitor in teams
        for home in (*teams, "")
    ]
    return write_inputs(
        tmp_path_factory.mktemp("odd"),
        **dict.fromkeys(["index_pages", "schedule_pages", "box_fetches"], fetches),
        season_pages=[],
        url_files=[
            dict(path=f"f{i}", content=content, modified_at=START_TIME)
            for i, content in enumerate(url_lists * 2)
        ],
        game_urls=[
            dict(game_url=url, scraped_status=i % 2)
            for i, url in enumerate(["https://known"] * 2 + ["x"])
        ],
        team_games=games
        + [row | override for row, override in zip(recent_games, overrides)],
        team_average=snapshot
        + [
            valid_row | dict(row_id=-i, team_name=f"{team} *")
            for i, team in enumerate(teams)
        ],
        slate_games=slate * 2,
        model_store=read_table(tiny_dir, "model_store"),
    )


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with without_broadcasts(spark):
        return submit_selected_queries(request, spark, odd_dir)


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_sql_on_edge_cases_with_shuffle_joins(odd_results, odd_dir, name):
    assert_same_rows(odd_results[name].result(), run_sql(odd_dir, load_query_sql(name)))
