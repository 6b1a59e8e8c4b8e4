"""Fact table columns, model feature sets and input table schemas."""

from typing import NamedTuple


class Field(NamedTuple):
    """A fact column's name, SQL type, header in files and pages, and HTML ``data-stat`` attribute."""

    name: str
    type: str
    header: str
    data_stat: str | None = None


# The 49 fact columns in game file order, grouped by box-score page section.
IDENTITY_FIELDS = (
    Field("game_url", "string", "Game URL"),
    Field("game_date", "date", "Game Date"),
    Field("season", "string", "NBA Season"),
    Field("home_team", "string", "Home Team"),
    Field("away_team", "string", "Away Team"),
    Field("team", "string", "Team"),
)
BASIC_FIELDS = (
    Field("fg", "int", "FG", "fg"),
    Field("fga", "int", "FGA", "fga"),
    Field("fg_pct", "double", "FG%", "fg_pct"),
    Field("fg3", "int", "3P", "fg3"),
    Field("fg3a", "int", "3PA", "fg3a"),
    Field("fg3_pct", "double", "3P%", "fg3_pct"),
    Field("ft", "int", "FT", "ft"),
    Field("fta", "int", "FTA", "fta"),
    Field("ft_pct", "double", "FT%", "ft_pct"),
    Field("orb", "int", "ORB", "orb"),
    Field("drb", "int", "DRB", "drb"),
    Field("trb", "int", "TRB", "trb"),
    Field("ast", "int", "AST", "ast"),
    Field("stl", "int", "STL", "stl"),
    Field("blk", "int", "BLK", "blk"),
    Field("tov", "int", "TOV", "tov"),
    Field("pf", "int", "PF", "pf"),
    Field("pts", "int", "PTS", "pts"),
)
ADVANCED_FIELDS = (
    Field("ts_pct", "double", "TS%", "ts_pct"),
    Field("efg_pct", "double", "eFG%", "efg_pct"),
    Field("fg3a_rate", "double", "3PAr", "fg3a_per_fga_pct"),
    Field("fta_rate", "double", "FTr", "fta_per_fga_pct"),
    Field("orb_pct", "double", "ORB%", "orb_pct"),
    Field("drb_pct", "double", "DRB%", "drb_pct"),
    Field("trb_pct", "double", "TRB%", "trb_pct"),
    Field("ast_pct", "double", "AST%", "ast_pct"),
    Field("stl_pct", "double", "STL%", "stl_pct"),
    Field("blk_pct", "double", "BLK%", "blk_pct"),
    Field("tov_pct", "double", "TOV%", "tov_pct"),
    Field("usg_pct", "double", "USG%", "usg_pct"),
    Field("ortg", "double", "ORtg", "off_rtg"),
    Field("drtg", "double", "DRtg", "def_rtg"),
)
FOUR_FACTORS_FIELDS = (
    Field("pace", "double", "Pace", "pace"),
    Field("ff_efg_pct", "double", "eFG% (FF)", "efg_pct"),
    Field("ff_tov_pct", "double", "TOV% (FF)", "tov_pct"),
    Field("ff_orb_pct", "double", "ORB% (FF)", "orb_pct"),
    Field("ft_per_fga", "double", "FT/FGA", "ft_rate"),
    Field("ff_ortg", "double", "ORtg (FF)", "off_rtg"),
)
LINE_SCORE_FIELDS = (
    Field("q1_pts", "int", "Q1 Points"),
    Field("q2_pts", "int", "Q2 Points"),
    Field("q3_pts", "int", "Q3 Points"),
    Field("q4_pts", "int", "Q4 Points"),
    Field("total_pts", "int", "Total Points"),
)

FACT_FIELDS = (
    IDENTITY_FIELDS
    + BASIC_FIELDS
    + ADVANCED_FIELDS
    + FOUR_FACTORS_FIELDS
    + LINE_SCORE_FIELDS
)
FACT_COLUMNS = tuple(field.name for field in FACT_FIELDS)
FACT_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in FACT_FIELDS)
FACT_KEY = ("game_url", "team")
HEADERS = {field.name: field.header for field in FACT_FIELDS}
STATS = FACT_COLUMNS[len(IDENTITY_FIELDS) :]
QUARTERS = ("q1_pts", "q2_pts", "q3_pts", "q4_pts")

# The null marker used in game files.
MISSING_TEXT = "N/A"

# The label column and the 27 feature columns, ordered to match the model weights.
LABEL = "pts"
FEATURES = tuple(
    """fga fg_pct fg3 fg3a fg3_pct ft fta ft_pct orb drb trb ast stl blk tov pf efg_pct fg3a_rate fta_rate
    orb_pct tov_pct drtg pace ff_efg_pct ff_tov_pct ff_orb_pct ft_per_fga""".split()
)
WIDE_FEATURES = tuple(name for name in STATS if name not in (LABEL, "total_pts"))
# Season pages list the three ``ff_`` features only under their unprefixed names.
AVERAGES = tuple(name for name in FEATURES if not name.startswith("ff_"))

# Headers for the team name column of a season table, in order of preference.
CLUB_HEADERS = ("Tm", "Team")

# An upcoming game is keyed on all of its columns. Side 0 is the visitor and side 1 is the home team.
GAME_KEY = ("site", "game_date", "game_seq", "visitor", "home")
SIDES = ("visitor", "home")

FETCH_LOGS = ("index_pages", "schedule_pages", "box_fetches", "season_pages")
FETCH_SCHEMA = "fetch_id bigint, url string, attempt int, status int, html string, fetched_at timestamp_ntz"
FILE_SCHEMA = "path string, content string, modified_at timestamp_ntz"

INPUT_SCHEMAS = {
    **dict.fromkeys(FETCH_LOGS, FETCH_SCHEMA),
    "pages": "page_id bigint, url string, html string",
    "url_files": FILE_SCHEMA,
    "game_csv_files": FILE_SCHEMA,
    "game_urls": "game_url string, scraped_status int",
    "team_games": f"{FACT_SCHEMA}, side int, team_name string, loaded_at timestamp_ntz",
    "team_average": "row_id bigint, "
    + ", ".join(f"{n} string" for n in ("team_name", "g", *AVERAGES, "net_rtg")),
    "slate_games": "site string, game_date date, game_seq int, visitor string, home string",
    "model_store": (
        "path string, run_id string, model string, kind string, features array<string>, mean array<double>, "
        "scale array<double>, layers array<int>, weights array<double>, intercept double, saved_at timestamp_ntz"
    ),
}
