"""Pure-Python reference implementations of page parsing, used to verify the Spark jobs.

No parsing code is shared with the library: pages are read into a tree with the standard library's HTML parser.
"""

import re
from collections import Counter
from datetime import datetime
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin

from scorelake.schema import (
    ADVANCED_FIELDS,
    AVERAGES,
    BASIC_FIELDS,
    FOUR_FACTORS_FIELDS,
    HEADERS,
    QUARTERS,
)
from tests.support import read_table

MONTHS = "october november december january february march april may june".split()
TABLE_LEVEL = {
    "td": 3,
    "th": 3,
    "tr": 2,
    "thead": 1,
    "tbody": 1,
    "tfoot": 1,
    "table": 0,
}


class Node:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    def all(self, *tags, stat=None):
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                if child.tag in tags and stat in (
                    None,
                    child.attributes.get("data-stat"),
                ):
                    matches.append(child)
                matches += child.all(*tags, stat=stat)
        return matches

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def is_div(self, css_class):
        return (
            self.tag == "div" and css_class in self.attributes.get("class", "").split()
        )

    def table(self, table_id):
        return first(
            table
            for table in self.all("table")
            if table.attributes.get("id") == table_id
        )

    @property
    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )


class Page(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Node("")
        self.comments = []
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attributes):
        if TABLE_LEVEL.get(tag):
            while (
                self.current.parent
                and TABLE_LEVEL.get(self.current.tag, 9) >= TABLE_LEVEL[tag]
            ):
                self.current = self.current.parent
            if tag == "tr" and self.current.tag == "table":
                self.handle_starttag("tbody", [])
        node = Node(tag, attributes, self.current)
        self.current.children.append(node)
        if tag not in ("br", "meta", "img", "hr"):
            self.current = node

    def handle_endtag(self, tag):
        if node := first(
            node
            for node in [self.current, *self.current.ancestors()]
            if node.tag == tag
        ):
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)

    def handle_comment(self, data):
        self.comments.append(data)


parse = cache(Page)


def first(items):
    return next(iter(items), None)


def number(text, data_type="double"):
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text.strip()
    ):
        return None
    value = float(text)
    if data_type == "int":
        return int(value) if value.is_integer() and -(2**31) <= value < 2**31 else None
    return value


def day(text, date_format):
    try:
        return datetime.strptime(text or "", date_format).date()
    except ValueError:
        return None


def season(game_date):
    start_year = game_date and game_date.year - (game_date.month < 10)
    return game_date and f"{start_year}-{start_year + 1}"


def site(url):
    match = re.match(r".*?://[^/?#]*", url or "")
    return match and match[0]


def resolve(url, href):
    return site(url) and urljoin(site(url) + "/", href.strip())


def good(folder, log_table):
    return [row for row in read_table(folder, log_table) if row["status"] == 200]


def sort_by_fetch_time(fetches):
    return sorted(fetches, key=lambda row: (row["fetched_at"], row["fetch_id"]))


def newest(folder, log_table):
    return {
        row["url"]: row for row in sort_by_fetch_time(good(folder, log_table))
    }.values()


def get_accepted_fetches(folder):
    fetches = [row for row in good(folder, "box_fetches") if row["attempt"] <= 3]
    return {row["url"]: row for row in reversed(sort_by_fetch_time(fetches))}.values()


def anchors(html):
    links = [a for a in parse(html).root.all("a") if "href" in a.attributes]
    return [
        (
            a,
            a.attributes["href"],
            first(text for text in a.children if isinstance(text, str)),
        )
        for a in links
    ]


def resolve_page_links(folder):
    for row in read_table(folder, "pages"):
        for link_no, (_, href, text) in enumerate(anchors(row["html"]), 1):
            target = resolve(row["url"], href)
            yield dict(
                page_id=row["page_id"],
                link_no=link_no,
                first_text=text,
                href=href.strip(),
                target_url=target,
            )


def discover_schedule_urls(folder):
    def is_season_cell(cell):
        signature = (
            cell.tag,
            cell.attributes.get("scope"),
            cell.attributes.get("data-stat"),
        )
        return signature == ("th", "row", "season") and "left" in cell.attributes.get(
            "class", ""
        )

    for row in newest(folder, "index_pages"):
        for link_no, href in enumerate(
            (href for a, href, _ in anchors(row["html"]) if is_season_cell(a.parent)), 1
        ):
            match = re.search(r"(?:NBA|ABA)_([0-9]{4})\.html", href)
            for month in MONTHS if match and int(match[1]) >= 1977 else []:
                url = resolve(row["url"], href.replace(".html", "_games.html"))
                url = url and f"{url[:-5]}-{month}.html"
                yield dict(
                    index_url=row["url"],
                    link_no=link_no,
                    month=month,
                    year=int(match[1]),
                    schedule_url=url,
                )


def discover_boxscore_urls(folder):
    for row in good(folder, "schedule_pages"):
        hrefs = [
            href
            for _, href, text in anchors(row["html"])
            if "Box Score" in (text or "")
        ]
        for link_no, href in enumerate(hrefs, 1):
            yield dict(
                fetch_id=row["fetch_id"],
                link_no=link_no,
                game_url=resolve(row["url"], href),
            )


class BoxScore:
    def __init__(self, html):
        self.page = parse(html)
        root = self.page.root
        strong_nodes = [
            node
            for node in root.all("strong")
            if any(ancestor.is_div("scorebox") for ancestor in node.ancestors())
        ]
        self.clubs = [
            a.text.strip()
            for a in root.all("a")
            if any(ancestor in strong_nodes for ancestor in a.ancestors())
        ]
        self.away, self.home = (*self.clubs, None, None)[:2]
        meta_divs = [
            node
            for node in root.all("div")
            if any(ancestor.is_div("scorebox_meta") for ancestor in node.ancestors())
        ]
        self.date_text = meta_divs[0].text.strip() if meta_divs else None
        self.date = day(" ".join((self.date_text or "").split(" ")[-3:]), "%B %d, %Y")

        self.codes = []
        self.totals = {}
        self.keyed_cells = []
        for table in root.all("table"):
            id_parts = table.attributes.get("id", "").split("-")
            if id_parts[0] == "box" and id_parts[-2:] in (
                ["game", "basic"],
                ["game", "advanced"],
            ):
                team, block = id_parts[1].upper(), id_parts[-1]
                if block == "basic" and team not in self.codes:
                    self.codes.append(team)
                if footer := first(
                    row for tfoot in table.all("tfoot") for row in tfoot.all("tr")
                ):
                    self.totals[team, block] = self._stats(footer)

        self.factors, self.lines = {}, {}
        if table := self.hidden_table("four_factors"):
            for row in (row for tbody in table.all("tbody") for row in tbody.all("tr")):
                link = first(a for th in row.all("th")[:1] for a in th.all("a"))
                self.factors[link.text.strip() if link else "Unknown"] = self._stats(
                    row
                )
        if table := self.hidden_table("line_score"):
            for row in table.all("tr"):
                if (team := first(row.all("th", stat="team"))) and len(
                    row.all("td")
                ) >= 5:
                    self.lines[team.text.strip()] = [
                        number(cell.text, "int") for cell in row.all("td")
                    ]

    def _stats(self, row):
        self.keyed_cells += row.all("td")
        return {
            td.attributes["data-stat"]: td.text
            for td in row.all("td")
            if "data-stat" in td.attributes
        }

    def comment(self, marker):
        return first(
            (comment_no, text)
            for comment_no, text in enumerate(self.page.comments, 1)
            if marker in text
        )

    def hidden_table(self, marker):
        return self.comment(marker) and parse(self.comment(marker)[1]).root.table(
            marker
        )

    @property
    def error(self):
        if len(self.clubs) == 1:
            return "one_team"
        if any("data-stat" not in cell.attributes for cell in self.keyed_cells):
            return "unkeyed_cell"
        return (
            None if any(block == "basic" for _, block in self.totals) else "no_totals"
        )

    def rows(self):
        for side, team in enumerate([] if self.error else self.codes):
            if (team, "basic") in self.totals:
                points = self.lines.get(team, [None] * 5)
                yield {
                    **dict(
                        game_date=self.date,
                        season=season(self.date),
                        home_team=self.home,
                        away_team=self.away,
                    ),
                    "team": team,
                    **cast_stats(self.totals[team, "basic"], BASIC_FIELDS),
                    **cast_stats(
                        self.totals.get((team, "advanced"), {}), ADVANCED_FIELDS
                    ),
                    **cast_stats(self.factors.get(team, {}), FOUR_FACTORS_FIELDS),
                    **dict(zip(QUARTERS, points), total_pts=points[-1]),
                    "side": side if side < 2 else None,
                    "team_name": (self.away, self.home)[side] if side < 2 else None,
                }


parse_box_score = cache(BoxScore)


def cast_stats(stats, fields):
    return {
        field.name: number(stats.get(field.data_stat), field.type) for field in fields
    }


def read_box_scores(folder):
    return [
        (row["fetch_id"], row["url"], parse_box_score(row["html"]))
        for row in good(folder, "box_fetches")
    ]


def game_headers(folder):
    for fetch_id, url, box in read_box_scores(folder):
        team_fields = dict(
            club_links=len(box.clubs), away_team=box.away, home_team=box.home
        )
        yield dict(
            fetch_id=fetch_id,
            url=url,
            **team_fields,
            date_text=box.date_text,
            game_date=box.date,
            season=season(box.date),
        )


def footer_totals(folder):
    for fetch_id, _, box in read_box_scores(folder):
        for (team, block), stats in box.totals.items():
            for stat, text in stats.items():
                yield dict(
                    fetch_id=fetch_id,
                    team=team,
                    block=block,
                    stat=stat,
                    cell_text=text,
                    value=number(text),
                )


def commented_html(folder):
    for fetch_id, _, box in read_box_scores(folder):
        for marker in filter(box.comment, ("four_factors", "line_score")):
            comment = dict(zip(("comment_no", "fragment"), box.comment(marker)))
            yield dict(
                fetch_id=fetch_id,
                marker=marker,
                **comment,
                has_table=bool(box.hidden_table(marker)),
            )


def four_factors(folder):
    for fetch_id, _, box in read_box_scores(folder):
        for team, stats in box.factors.items():
            yield dict(
                fetch_id=fetch_id, team=team, **cast_stats(stats, FOUR_FACTORS_FIELDS)
            )


def line_scores(folder):
    for fetch_id, _, box in read_box_scores(folder):
        for team, points in box.lines.items():
            quarters = dict(zip(QUARTERS, points))
            yield dict(
                fetch_id=fetch_id,
                team=team,
                **quarters,
                overtime_pts=points[4:-1],
                total_pts=points[-1],
            )


def box_page_errors(folder):
    return [
        dict(fetch_id=fetch_id, url=url, error=box.error)
        for fetch_id, url, box in read_box_scores(folder)
        if box.error
    ]


def extract_team_games(folder):
    return [
        {"game_url": page["url"], **row}
        for page in get_accepted_fetches(folder)
        for row in parse_box_score(page["html"]).rows()
    ]


def extract_compat_values(folder):
    for page in get_accepted_fetches(folder):
        box = parse_box_score(page["html"])
        legacy_date = day((box.date_text or "").partition(", ")[2], "%B %d, %Y")
        for row in box.rows():
            legacy = dict(
                game_date=legacy_date,
                season=season(legacy_date),
                total_pts=box.lines.get(row["team"], [None] * 5)[4],
            )
            comparison = {
                key: value
                for name in legacy
                for key, value in ((name, row[name]), (f"old_{name}", legacy[name]))
            }
            yield dict(
                game_url=page["url"],
                team=row["team"],
                **comparison,
                differs=any(row[name] != legacy[name] for name in legacy),
            )


def parse_scheduled_games(html):
    games, counts_by_date = [], Counter()
    for row in parse(html).root.all("tr"):
        selectors = (
            ("th", "date_game"),
            ("td", "visitor_team_name"),
            ("td", "home_team_name"),
        )
        cells = [first(row.all(tag, stat=stat)) for tag, stat in selectors]
        if all(cells):
            date_text, visitor, home = (cell.text.strip() for cell in cells)
            game_date = day(date_text, "%a, %b %d, %Y")
            counts_by_date[game_date] += 1
            date_fields = dict(
                date_text=date_text,
                game_date=game_date,
                game_seq=game_date and counts_by_date[game_date],
            )
            games.append(
                dict(row_no=len(games) + 1, **date_fields, visitor=visitor, home=home)
            )
    return games


def extract_schedule(folder):
    pages = good(folder, "schedule_pages")
    return [
        {"fetch_id": page["fetch_id"], **game}
        for page in pages
        for game in parse_scheduled_games(page["html"])
    ]


def todays_games(folder):
    for page in newest(folder, "schedule_pages"):
        if page["url"] == f"{site(page['url'])}/leagues/NBA_2025_games-march.html":
            for game in parse_scheduled_games(page["html"]):
                if str(game["game_date"]) == "2025-03-05":
                    source_fields = dict(
                        site=site(page["url"]),
                        game_seq=game["game_seq"],
                        schedule_url=page["url"],
                    )
                    yield source_fields | {
                        name: game[name] for name in ("game_date", "visitor", "home")
                    }


def parse_table(html, table_id):
    """Return a table's data-stat keys, column names and rows of cell text; all empty if the table is missing."""
    table = parse(html).root.table(table_id)
    stats, names, name_counts = [], [], Counter()
    for th in (
        th
        for thead in (table.all("thead")[:1] if table else [])
        for th in thead.all("th")
    ):
        if stat := th.attributes.get("data-stat", "").strip():
            name = th.text.strip()
            name_counts[name] += 1
            stats.append(stat)
            names.append(
                f"{name}_{name_counts[name]}"
                if name and name_counts[name] > 1
                else name
            )
    rows = []
    for row in (
        row
        for tbody in (table.all("tbody")[:1] if table else [])
        for row in tbody.all("tr")
    ):
        texts = {
            cell.attributes.get("data-stat", "").strip(): cell.text.strip()
            for cell in row.all("th", "td")
        }
        rows.append([texts.get(stat) for stat in stats])
    return stats, names, rows


def html_table_cells(folder):
    for page in good(folder, "season_pages"):
        for table_id in ("per_game-team", "advanced-team"):
            stats, names, rows = parse_table(page["html"], table_id)
            for row_no, texts in enumerate(rows, 1):
                for col_no, cell in enumerate(zip(stats, names, texts), 1):
                    cell_key = dict(
                        fetch_id=page["fetch_id"],
                        table_id=table_id,
                        row_no=row_no,
                        col_no=col_no,
                    )
                    yield cell_key | dict(
                        zip(("data_stat", "column_name", "cell_text"), cell)
                    )


def html_table_wide(folder):
    for page in good(folder, "season_pages"):
        _, names, rows = parse_table(page["html"], "per_game-team")
        headers = dict(
            rk="Rk", team_name="Tm" if "Tm" in names else "Team", g="G", mp="MP"
        )
        headers |= {field.name: field.header for field in BASIC_FIELDS}
        for row_no, texts in enumerate(rows, 1):
            cells = {
                name: dict(zip(names, texts)).get(header)
                for name, header in headers.items()
            }
            yield dict(fetch_id=page["fetch_id"], row_no=row_no, **cells)


def join_season_tables(html):
    (_, left_names, left), (_, right_names, right) = parse_table(
        html, "per_game-team"
    ), parse_table(html, "advanced-team")
    join_key = first(
        name for name in ("Tm", "Team") if name in left_names and name in right_names
    )
    if join_key is None:
        return
    shared_names = set(left_names) & set(right_names) - {"", join_key}
    names = [name + "_PerGame" * (name in shared_names) for name in left_names]
    names += [
        name + "_Advanced" * (name in shared_names)
        for name in right_names
        if name != join_key
    ]
    for per_game_row, left_row in enumerate(left, 1):
        for advanced_row, right_row in enumerate(right, 1):
            team_name = left_row[left_names.index(join_key)]
            if team_name == right_row[right_names.index(join_key)]:
                texts = left_row + [
                    text
                    for name, text in zip(right_names, right_row)
                    if name != join_key
                ]
                row_numbers = dict(per_game_row=per_game_row, advanced_row=advanced_row)
                yield dict(
                    **row_numbers,
                    key_name=join_key,
                    team_name=team_name,
                    column_names=names,
                    cell_texts=texts,
                )


def merge_season_tables(folder):
    pages = good(folder, "season_pages")
    return [
        {"fetch_id": page["fetch_id"], **row}
        for page in pages
        for row in join_season_tables(page["html"])
    ]


def select_tidy_columns(rows):
    """Select the columns to retain from a page's joined rows, as (column name, cell texts) pairs."""
    # Exclude ranks, group headers and arena statistics.
    excluded_columns = [
        "Rk_PerGame",
        "Rk_Advanced",
        "Offense Four Factors",
        "Defense Four Factors",
        "Arena",
        "Attend.",
        "Attend./G",
    ]
    columns = (
        zip(rows[0]["column_names"], zip(*(row["cell_texts"] for row in rows)))
        if rows
        else []
    )
    columns = [
        (name, texts)
        for name, texts in columns
        if name not in excluded_columns and set(texts) != {None}
    ]
    return [
        (name or f"Unnamed_{position}", texts)
        for position, (name, texts) in enumerate(columns)
    ][:-5]


def tidy_snapshot_columns(folder):
    for page in good(folder, "season_pages"):
        for position, (name, texts) in enumerate(
            select_tidy_columns(list(join_season_tables(page["html"])))
        ):
            yield dict(
                fetch_id=page["fetch_id"],
                position=position,
                column_name=name,
                filled_rows=sum(map(bool, texts)),
            )


def refresh_team_averages(folder):
    for page in newest(folder, "season_pages"):
        for row in (
            join_season_tables(page["html"])
            if page["url"].endswith("_2025.html")
            else []
        ):
            texts = dict(zip(row["column_names"], row["cell_texts"]))
            id_fields = {
                name: row[name]
                for name in ("per_game_row", "advanced_row", "team_name")
            }
            yield {
                "url": page["url"],
                **id_fields,
                **{name: number(texts.get(HEADERS[name])) for name in AVERAGES},
            }


def sql_page_extractors(folder):
    team_rows = list(html_table_wide(folder))
    extractors = {
        "box_fetches": lambda page: [
            row["team"] for row in parse_box_score(page["html"]).rows()
        ],
        "schedule_pages": lambda page: [
            game["home"] for game in parse_scheduled_games(page["html"])
        ],
        "season_pages": lambda page: [
            row["team_name"] for row in team_rows if row["fetch_id"] == page["fetch_id"]
        ],
    }
    for log_table, extract in extractors.items():
        for page in good(folder, log_table):
            names = extract(page)
            sorted_names = sorted(name for name in names if name is not None)
            yield dict(
                log=log_table,
                fetch_id=page["fetch_id"],
                n_rows=len(names),
                names=sorted_names,
            )


def schedule_coverage(folder):
    links = list(discover_boxscore_urls(folder))
    for url in {row["schedule_url"] for row in discover_schedule_urls(folder)} - {None}:
        fetches = sort_by_fetch_time(
            row for row in read_table(folder, "schedule_pages") if row["url"] == url
        )
        statuses, fetch_ids = [row["status"] for row in fetches], {
            row["fetch_id"] for row in fetches
        }
        state_by_status = {
            200: "stored",
            404: "absent",
            403: "throttled",
            429: "throttled",
        }
        state = (
            state_by_status.get(200 if 200 in statuses else statuses[-1], "failed")
            if fetches
            else "never_fetched"
        )
        game_urls = {
            link["game_url"] for link in links if link["fetch_id"] in fetch_ids
        } - {None}
        yield dict(
            schedule_url=url, state=state, requests=len(fetches), games=len(game_urls)
        )
