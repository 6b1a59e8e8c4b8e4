from datetime import date

from scorelake.operators import schedules
from scorelake.operators.fetches import newest, get_recent_pages
from scorelake.plans import crawl
from scorelake.sources.lake import Lake
from scorelake.sources.text_tables import UrlList
from tests.markup import schedule_page
from tests.support import make_fetch, create_input_df, values, write_inputs

SITE = "https://a.example"


def index_page(*hrefs):
    return "<table>" + "".join(
        f'<tr><th scope=row class="x left" data-stat=season><a href="{href}">'
        for href in hrefs
    )


def test_overwrites_schedule_urls_and_reports_indexes_without_seasons(
    spark, tmp_path, out
):
    pages = [
        make_fetch(
            1,
            f"{SITE}/leagues/",
            index_page("NBA_1976.html", "BAA_1990.html", "/l/ABA_1977.html"),
        ),
        make_fetch(2, "https://b.example/leagues/", None, minute=9),
        make_fetch(3, "https://b.example/leagues/", index_page("NBA_2000.html")),
        make_fetch(4, f"{SITE}/leagues/", index_page("NBA_2001.html"), status=500),
        make_fetch(5, "no-site", index_page("NBA_2002.html")),
    ]
    lake = Lake(spark, write_inputs(tmp_path, index_pages=pages), out)
    crawl.discover_schedule_urls(spark, lake.input_dir, out, min_year=1900)
    discovered_df = crawl.discover_schedule_urls(spark, lake.input_dir, out).filter(
        "month = 'june'"
    )

    june_url = f"{SITE}/l/ABA_1977_games-june.html"
    assert values(discovered_df, "link_no", "year", "schedule_url") == [
        (1, 2002, None),
        (3, 1977, june_url),
    ]
    stored_urls = values(lake.table("schedule_urls", UrlList).read(), "schedule_url")
    assert len(stored_urls) == 9 and june_url in stored_urls
    assert values(lake.table("indexes_without_seasons").read(), "url") == [
        "https://b.example/leagues/"
    ]
    season_links_df = crawl.season_links(spark, lake.input_dir).filter("fetch_id = 1")
    assert values(season_links_df, "link_no", "year", "kept") == [
        (1, 1976, False),
        (2, None, False),
        (3, 1977, True),
    ]


def test_appends_box_score_urls_and_reports_throttled_pages(spark, tmp_path, out):
    html = """<a href=1>Box Score</a><a>Box Score</a><a href=2><b>Box Score</b></a><a href=3>Box&nbsp;Score</a>
        <a href=4>Final<br>Box Score</a><a href=5><b>Final</b> Box Scores</a><a href=6>box score</a>"""
    pages = [
        make_fetch(1, f"{SITE}/leagues/may.html", html),
        make_fetch(2, f"{SITE}/leagues/june.html", html, status=429),
    ]
    lake = Lake(spark, write_inputs(tmp_path, schedule_pages=pages), out)
    for _ in range(2):
        discovered_df = crawl.discover_boxscore_urls(spark, lake.input_dir, out)

    assert values(discovered_df, "link_no", "game_url") == [
        (1, f"{SITE}/1"),
        (2, f"{SITE}/5"),
    ]
    assert (
        values(lake.table("boxscore_urls", UrlList).read(), "game_url")
        == [f"{SITE}/1"] * 2 + [f"{SITE}/5"] * 2
    )
    assert values(lake.table("throttled_pages").read(), "fetch_id") == [2]


def test_large_fetch_log_drops_older_fetches_before_parsing(spark, no_broadcasts):
    repeated_fetches = [make_fetch(i, SITE, minute=-i) for i in range(500)] + [
        make_fetch(500, SITE, status=503)
    ]
    null_key_fetches = [
        make_fetch(None, "https://b.example", minute=9),
        make_fetch(501, None),
    ]
    recent_df = get_recent_pages(
        create_input_df(
            spark, "index_pages", repeated_fetches + null_key_fetches + null_key_fetches
        )
    )
    assert recent_df.count() == 5 and values(newest(recent_df), "fetch_id") == [
        None,
        0,
        501,
    ]


def test_games_are_numbered_per_date(spark):
    games = [
        ("Wed, Mar 5, 2025", "A", "B"),
        ("soon", "C", "D"),
        ("Thu, Mar 6, 2025", "E", ""),
        ("Wed, Mar 05, 2025", "A", "B"),
    ]
    html = (
        "<table><tr><th data-stat=date_game>Date<th data-stat=home_team_name>Home</table>"
        + schedule_page(*games)
    )
    schedule_df = schedules.extract_schedule(
        create_input_df(spark, "schedule_pages", [make_fetch(1, SITE, html)])
    )
    assert values(schedule_df, "row_no", "game_seq", "home") == [
        (1, 1, "B"),
        (2, None, "D"),
        (3, 1, ""),
        (4, 2, "B"),
    ]


def test_get_games_for_day_uses_latest_successful_fetch_of_month_page(spark):
    def make_page(visitor):
        return schedule_page(("Wed, Oct 1, 2025", visitor, "Home"))

    path = "/leagues/NBA_2026_games-october.html"
    fetches = [
        make_fetch(1, SITE + path, make_page("newest"), minute=5),
        make_fetch(2, SITE + path, make_page("older")),
        make_fetch(9, SITE + path, make_page("failed"), status=503),
        make_fetch(3, "https://b.example/mirror" + path, make_page("elsewhere")),
    ]
    fetch_log_df = create_input_df(spark, "schedule_pages", fetches)
    day = date(2025, 10, 1)
    assert values(
        schedules.get_games_for_day(fetch_log_df, day), "site", "visitor"
    ) == [(SITE, "newest")]
    assert values(schedules.sites_without_schedule(fetch_log_df, day), "site") == [
        "https://b.example"
    ]
