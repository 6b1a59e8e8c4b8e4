"""Parse stored box-score pages into headers, stat blocks and typed fact rows.

``read_box_scores`` parses each page once into a ``box`` column. All other transformations are expressions over
that column, so a page's blocks are matched within a single row, without a shuffle.
"""

from pyspark.sql import DataFrame

from scorelake.functions.dates import parse_game_date, season_label
from scorelake.functions.expressions import (
    alias_columns,
    array,
    lookup_last,
    lookup_last_many,
    deduplicate_keep_last,
    bind_variable,
    literal,
    struct,
    string_array,
)
from scorelake.functions.html_readers import box_score_reader
from scorelake.functions.labels import extract_team_code
from scorelake.functions.text import strip_text, to_number
from scorelake.operators.pages import parse_pages
from scorelake.schema import (
    ADVANCED_FIELDS,
    BASIC_FIELDS,
    FOUR_FACTORS_FIELDS,
    QUARTERS,
    Field,
)

# Totals are in the footers of tables such as ``box-BOS-game-basic``; two more tables are embedded in HTML comments.
BOX_SCORE_READER = box_score_reader(
    "(?s)box(-.*)?-game-(basic|advanced)", markers=("four_factors", "line_score")
)

_FOOTER_BLOCKS = ("basic", "advanced")


def _data_cells(cells: str) -> str:
    return f"filter({cells}, cell -> cell.tag = 'td')"


def _first_header_cell(row: str, condition: str = "true") -> str:
    return f"get(filter({row}.cells, cell -> cell.tag = 'th' AND {condition}), 0)"


def box_score_expr(page: str) -> str:
    """Build a struct expression with a page's club names, date text and four stat blocks.

    Each block is an array of ``(team, cells)`` in page order. ``codes`` lists the team codes of the basic tables,
    with or without a footer; the away team comes first.
    """

    def filter_tables(block: str) -> str:
        return f"filter({page}.tables, tbl -> endswith(tbl.id, '{block}'))"

    footer = struct(
        team=extract_team_code("tbl.id"), cells=_data_cells("get(tbl.rows, 0).cells")
    )
    factors = struct(
        team=f"coalesce({strip_text(_first_header_cell('tr') + '.link_text')}, 'Unknown')",
        cells=_data_cells("tr.cells"),
    )
    line = struct(
        team=strip_text(_first_header_cell("tr", "cell.stat = 'team'") + ".text"),
        cells=_data_cells("tr.cells"),
    )
    factor_rows = (
        f"filter({page}.comments['four_factors'].rows, tr -> tr.section = 'tbody')"
    )
    line_scores = f"transform({page}.comments['line_score'].rows, tr -> {line})"
    return struct(
        clubs=f"transform({page}.clubs, club -> {strip_text('club')})",
        date_text=strip_text(f"get({page}.details, 0)"),
        codes=f"array_distinct(transform({filter_tables('basic')}, tbl -> {extract_team_code('tbl.id')}))",
        **{
            block: f"filter(transform({filter_tables(block)}, tbl -> {footer}), totals -> totals.cells IS NOT NULL)"
            for block in _FOOTER_BLOCKS
        },
        factors=f"coalesce(transform({factor_rows}, tr -> {factors}), array())",
        lines=f"filter({line_scores}, line -> line.team IS NOT NULL AND size(line.cells) > {len(QUARTERS)})",
    )


def page_error_expr(box: str) -> str:
    """Build a page's error code expression: ``one_team``, ``unkeyed_cell``, ``no_totals``, or null if valid."""
    keyed_cells = "flatten(concat(checked.basic.cells, checked.advanced.cells, checked.factors.cells))"
    error_expr = f"""CASE WHEN size(checked.clubs) = 1 THEN 'one_team'
        WHEN exists({keyed_cells}, cell -> cell.stat IS NULL) THEN 'unkeyed_cell'
        WHEN size(checked.basic) = 0 THEN 'no_totals' END"""
    return bind_variable("checked", box, error_expr)


def _stat_texts(cells: str, fields: tuple[Field, ...]) -> str:
    """Build an expression that looks up the text of the last cell matching each field's ``data-stat``."""
    return bind_variable(
        "keyed",
        cells,
        lookup_last_many(
            "keyed.stat", "keyed.text", string_array(f.data_stat for f in fields)
        ),
    )


def _cast_fields(texts: str, fields: tuple[Field, ...]) -> dict[str, str]:
    return {
        field.name: to_number(f"{texts}[{index}]", field.type)
        for index, field in enumerate(fields)
    }


def _period_points(cells: str, compat: bool = False) -> dict[str, str]:
    """Build expressions for quarter and total points.

    ``compat`` matches the legacy loader, which read the fifth cell as the total even for overtime games.
    """
    positions = {name: position for position, name in enumerate(QUARTERS, 1)}
    positions["total_pts"] = len(QUARTERS) + 1 if compat else -1
    return {
        name: to_number(f"try_element_at({cells}, {position}).text", "int")
        for name, position in positions.items()
    }


def team_rows(box: str, compat: bool = False) -> str:
    """Build an array-of-structs expression for a page's fact rows, without ``game_url``; empty for an invalid page.

    Each team with basic totals gets one row. Missing blocks or cells produce nulls.
    """

    def lookup_team_cells(block: str) -> str:
        return lookup_last(f"{box}.{block}.team", f"{box}.{block}.cells", "totals.team")

    blocks = struct(
        team="totals.team",
        side=f"CASE array_position({box}.codes, totals.team) WHEN 1 THEN 0 WHEN 2 THEN 1 END",
        game_date=parse_game_date(f"{box}.date_text", compat),
        basic=_stat_texts("totals.cells", BASIC_FIELDS),
        advanced=_stat_texts(lookup_team_cells("advanced"), ADVANCED_FIELDS),
        factors=_stat_texts(lookup_team_cells("factors"), FOUR_FACTORS_FIELDS),
        lines=lookup_team_cells("lines"),
    )
    fact_row = struct(
        game_date="own.game_date",
        season=season_label("own.game_date"),
        home_team=f"get({box}.clubs, 1)",
        away_team=f"get({box}.clubs, 0)",
        team="own.team",
        **_cast_fields("own.basic", BASIC_FIELDS),
        **_cast_fields("own.advanced", ADVANCED_FIELDS),
        **_cast_fields("own.factors", FOUR_FACTORS_FIELDS),
        **_period_points("own.lines", compat),
        side="own.side",
        team_name=f"get({box}.clubs, own.side)",
    )
    valid_totals = f"if({page_error_expr(box)} IS NULL, {deduplicate_keep_last(f'{box}.basic', 'team')}, array())"
    return (
        f"transform(transform({valid_totals}, totals -> {blocks}), own -> {fact_row})"
    )


def read_box_scores(pages: DataFrame, keep_html: bool = False) -> DataFrame:
    """Parse ``html`` into the ``box`` column used throughout this module, dropping ``html`` unless ``keep_html``."""
    return parse_pages(
        pages, BOX_SCORE_READER, f"{box_score_expr('page')} AS box", keep_html
    )


def extract_game_headers(box_scores: DataFrame) -> DataFrame:
    """Extract both club names, the game date and the season from each page."""
    headers_df = box_scores.selectExpr(
        "* EXCEPT (box)",
        "size(box.clubs) AS club_links",
        "get(box.clubs, 0) AS away_team",
        "get(box.clubs, 1) AS home_team",
        "box.date_text",
        f"{parse_game_date('box.date_text')} AS game_date",
    )
    return headers_df.selectExpr("*", f"{season_label('game_date')} AS season")


def footer_totals(
    box_scores: DataFrame, blocks: tuple[str, ...] = _FOOTER_BLOCKS
) -> DataFrame:
    """Return one row per team, block (``basic`` or ``advanced``) and stat, including stats not in the fact table."""
    blocks_expr = array(
        struct(
            block=literal(block), teams=deduplicate_keep_last(f"box.{block}", "team")
        )
        for block in blocks
    )
    cells_df = (
        box_scores.selectExpr("* EXCEPT (box)", f"inline({blocks_expr})")
        .selectExpr("* EXCEPT (teams)", "inline(teams)")
        .selectExpr(
            "* EXCEPT (block, cells)",
            "block",
            f"explode({deduplicate_keep_last('cells', 'stat')}) AS cell",
        )
    )
    return cells_df.selectExpr(
        "* EXCEPT (cell)",
        "cell.stat",
        "cell.text AS cell_text",
        f"{to_number('cell.text')} AS value",
    )


def _explode_block(box_scores: DataFrame, block: str) -> DataFrame:
    return box_scores.selectExpr(
        "* EXCEPT (box)", f"inline({deduplicate_keep_last(f'box.{block}', 'team')})"
    )


def four_factors(box_scores: DataFrame) -> DataFrame:
    """Extract pace and the four factors for each page and team."""
    texts_expr = _stat_texts("cells", FOUR_FACTORS_FIELDS)
    teams_df = _explode_block(box_scores, "factors").selectExpr(
        "* EXCEPT (cells)", f"{texts_expr} AS texts"
    )
    return teams_df.selectExpr(
        "* EXCEPT (texts)", *alias_columns(_cast_fields("texts", FOUR_FACTORS_FIELDS))
    )


def line_score(box_scores: DataFrame) -> DataFrame:
    """Extract quarter, overtime and total points for each page and team."""
    point_exprs = _period_points("cells")
    total_expr = point_exprs.pop("total_pts")
    overtime_cells = (
        f"slice(cells, {len(QUARTERS) + 1}, size(cells) - {len(QUARTERS) + 1})"
    )
    overtime_expr = (
        f"transform({overtime_cells}, cell -> {to_number('cell.text', 'int')})"
    )
    columns = alias_columns(
        {**point_exprs, "overtime_pts": overtime_expr, "total_pts": total_expr}
    )
    return _explode_block(box_scores, "lines").selectExpr("* EXCEPT (cells)", *columns)


def commented_html(pages: DataFrame) -> DataFrame:
    """Return the first matching HTML comment per page and marker, and whether it contains the marker's table."""
    comments_df = parse_pages(
        pages, BOX_SCORE_READER, "explode(page.comments) AS (marker, found)"
    )
    return comments_df.filter("found IS NOT NULL").selectExpr(
        "* EXCEPT (found)",
        "found.comment_no",
        "found.fragment",
        "found.rows IS NOT NULL AS has_table",
    )


def validate_pages(pages: DataFrame, compat: bool = False) -> DataFrame:
    """Add each page's ``error`` and its fact rows as the ``teams`` array. Only invalid pages keep their ``html``."""
    box_scores = read_box_scores(pages, keep_html=True)
    error_expr = page_error_expr("box")
    teams_expr = team_rows("box", compat)
    validated_df = box_scores.selectExpr(
        "* EXCEPT (box)", f"{error_expr} AS error", f"{teams_expr} AS teams"
    )
    return validated_df.selectExpr(
        "* EXCEPT (html)", "if(error IS NULL, NULL, html) AS html"
    )


def broken_pages(validated_df: DataFrame) -> DataFrame:
    """Return the pages that failed ``validate_pages`` and should be quarantined."""
    return validated_df.filter("error IS NOT NULL").select(
        "fetch_id", "url", "error", "html"
    )


def explode_fact_rows(validated_df: DataFrame) -> DataFrame:
    """Explode ``validate_pages`` output into fact rows: the 49 fact columns, ``side`` and ``team_name``."""
    return validated_df.selectExpr("url AS game_url", "inline_outer(teams)").filter(
        "team IS NOT NULL"
    )


def extract_team_games(pages: DataFrame, compat: bool = False) -> DataFrame:
    """Extract one fact row per valid page and team. ``compat`` parses dates and totals like the legacy loader."""
    return explode_fact_rows(validate_pages(pages, compat))


def compare_with_legacy_loader(box_scores: DataFrame) -> DataFrame:
    """Compare each fact row's date, season and total with the legacy loader's values for the same page."""
    compare_cols = ("game_date", "season", "total_pts")
    pairs_expr = f"zip_with({team_rows('box')}, {team_rows('box', compat=True)}, (new, old) -> struct(new, old))"
    differs_expr = " OR ".join(
        f"new.{name} IS DISTINCT FROM old.{name}" for name in compare_cols
    )
    return box_scores.selectExpr("url", f"inline({pairs_expr})").selectExpr(
        "url AS game_url",
        "new.team",
        *(
            column
            for name in compare_cols
            for column in (f"new.{name}", f"old.{name} AS old_{name}")
        ),
        f"{differs_expr} AS differs",
    )
