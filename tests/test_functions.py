import csv
import io
from datetime import date

import pytest

from scorelake.functions import dates, expressions, labels, text, urls
from scorelake.runtime import create_small_df

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, inputs, sql_type="string"):
        inputs = list(inputs)
        df = create_small_df(spark, ({"x": value} for value in inputs), f"x {sql_type}")
        return dict(
            zip(inputs, (row[0] for row in df.selectExpr(expression).collect()))
        )

    return evaluate_expression


def test_strip_text_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    cases = {
        f"{NBSP}\t a {NBSP}b\r\n{WIDE_SPACE}": f"a {NBSP}b",
        " ": "",
        "\N{ZWSP}a": "\N{ZWSP}a",
        None: None,
    }
    assert evaluate(text.strip_text("x"), cases) == cases


def test_to_number_parses_only_plain_decimals(evaluate):
    cases = {".456": 0.456, "+5.2": 5.2, "-3": -3.0, "41.": 41.0, f"{NBSP}7\n": 7.0}
    cases |= dict.fromkeys(
        [
            "",
            ".",
            "-",
            "N/A",
            "NaN",
            "Infinity",
            "1e3",
            "1d",
            "18,064",
            "1.2.3",
            "1 2",
            "٣",
            None,
        ]
    )
    assert evaluate(text.to_number("x"), cases) == cases


def test_to_number_as_int_rejects_fractions_and_overflow(evaluate):
    cases = {"41.0": 41, "+7": 7, ".0": 0, "5.": 5, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(
        ["41.5", "41.00000000000000000001", "2147483648", "9" * 400, ""]
    )
    assert evaluate(text.to_number("x", "int"), cases) == cases


def test_literal_round_trips_quotes_backslashes_and_floats(evaluate):
    for value in ("it's a \\d 'test'", -1.5e-300, 0.1 + 0.2):
        assert evaluate(expressions.literal(value), [""]) == {"": value}


def test_parses_game_dates_in_default_and_compat_modes(evaluate):
    with_time = "7:30 PM, April 01, 2001"
    date_only = "October 21, 1976"
    invalid_cases = dict.fromkeys(
        [
            "7:00 PM, February 30, 2001",
            "april 1, 2001",
            "Apr 1, 2001",
            "May 1, 2001 x",
            "",
            None,
        ]
    )
    shared_cases = {with_time: date(2001, 4, 1), **invalid_cases}
    assert evaluate(dates.parse_game_date("x"), [*shared_cases, date_only]) == {
        **shared_cases,
        date_only: date(1976, 10, 21),
    }
    compat_cases = {date_only: None, "Sunday, 7:30 PM, April 1, 2001": None}
    assert evaluate(
        dates.parse_game_date("x", compat=True), [*shared_cases, *compat_cases]
    ) == {**shared_cases, **compat_cases}


def test_parses_schedule_and_iso_dates(evaluate):
    expected_date = date(2025, 3, 5)
    cases = {"Wed, Mar 5, 2025": expected_date, "Mon, Mar 05, 2025": expected_date}
    cases |= dict.fromkeys(
        ["Mar 5, 2025", "Wed, March 5, 2025", "Sat, Feb 29, 2025", "Day, Mar 5, 2025"]
    )
    assert evaluate(dates.parse_schedule_date("x"), cases) == cases
    cases = {"2025-03-05": expected_date} | dict.fromkeys(
        ["2025-3-5", "2025-02-30", " 2025-03-05", "2025", "0000-01-01"]
    )
    assert evaluate(dates.parse_iso_date("x"), cases) == cases


def test_new_season_starts_in_october(evaluate):
    september = date(2000, 9, 30)
    october = date(2000, 10, 1)
    cases = {september: "1999-2000", october: "2000-2001", None: None}
    assert evaluate(dates.season_label("x"), cases, "date") == cases
    cases = {
        september: "/leagues/NBA_2000_games-september.html",
        october: "/leagues/NBA_2001_games-october.html",
    }
    assert evaluate(urls.schedule_path("x"), cases, "date") == cases


def test_extracts_url_origin(evaluate):
    cases = {
        "https://A.example:8/x/y": "https://A.example:8",
        "http://a?b/c": "http://a",
        "a.example/x": None,
    }
    assert evaluate(urls.extract_origin("x"), cases) == cases


def test_links_resolve_against_site_root(evaluate):
    cases = {
        " g.html\n": "https://a.example/g.html",
        "": "https://a.example/",
        "?y#s": "https://a.example/?y#s",
        "../../g": "https://a.example/g",
        "/b/./c/../d": "https://a.example/b/d",
        "/b/c/..": "https://a.example/b/",
        "/b/.": "https://a.example/b/",
        "/b//c/../.g/g..": "https://a.example/b//.g/g..",
        "g?y/../x#s/./t": "https://a.example/g?y/../x#s/./t",
        "//b.example/x/../É": "https://b.example/É",
        "HTTP://B.example/./x": "HTTP://B.example/x",
        "mailto:desk@example.com": "mailto:desk@example.com",
    }
    assert (
        evaluate(urls.resolve_url("'https://a.example/deep/page.html?q'", "x"), cases)
        == cases
    )
    assert evaluate(
        urls.resolve_url("x", "'https://b.example/'"), ["no-site", None]
    ) == {"no-site": None, None: None}


def test_league_year_month_url_and_path_basename(evaluate):
    cases = {
        "/x/ABA_1976.html?NBA_2000.html": 1976,
        "BAA_1981.html": None,
        "nba_2001.html": None,
        "NBA_20011.html": None,
    }
    assert evaluate(urls.extract_league_year("x"), cases) == cases
    cases = {
        "leagues/NBA_2001.html": "https://a.example/leagues/NBA_2001_games-may.html"
    }
    assert (
        evaluate(urls.month_url("'https://a.example/leagues/'", "x", "'may'"), cases)
        == cases
    )
    cases = {"a/b.html/7.html": "7", "7xhtml": "7xhtml"}
    assert evaluate(urls.path_basename("x", ".html"), cases) == cases


def test_cleans_club_names_and_formats_model_titles(evaluate):
    cases = {f" Owls *{NBSP}": "Owls", "Owls**": "Owls*", "*": ""}
    assert evaluate(labels.clean_club_name("x"), cases) == cases
    slugs = ["multi-layer_perceptron", "sgdregressor", "my2nd_MODEL"]
    assert evaluate(labels.format_model_title("x"), slugs) == {
        slug: slug.replace("_", " ").title() for slug in slugs
    }


@pytest.mark.parametrize(
    ("align", "mark"), [("left", "<"), ("right", ">"), ("centre", "^")]
)
def test_fixed_width_counts_code_points_and_never_truncates(evaluate, align, mark):
    inputs = ["", "abc", "青鷺\N{BASKETBALL AND HOOP}", "longer than six"]
    assert evaluate(labels.fixed_width("x", 6, align), inputs) == {
        value: f"{value:{mark}6}" for value in inputs
    }
