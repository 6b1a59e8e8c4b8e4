"""From the two team tables of a season page to a snapshot of team averages.

Every page has its own columns, so the key, the suffixes and the columns to keep are worked out page by page.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.expressions import (
    array,
    expand_struct_once,
    lookup_first,
    literal,
    quoted,
    struct,
)
from scorelake.functions.text import to_number
from scorelake.operators.columns import collect_column_specs, deduplicate_column_names
from scorelake.operators.fetches import newest, get_recent_pages
from scorelake.operators.html_tables import read_grids
from scorelake.operators.rows import lookup_join
from scorelake.runtime import materialize
from scorelake.schema import AVERAGES, BASIC_FIELDS, CLUB_HEADERS, HEADERS

# The ids of a season page's two team tables.
PER_GAME_TABLE = "per_game-team"
ADVANCED_TABLE = "advanced-team"
# What is appended to a header that both tables have.
SUFFIXES = ("_PerGame", "_Advanced")
# Ranks, group headings and arena figures say nothing about how a club plays.
UNWANTED_COLUMNS = (
    "Rk_PerGame",
    "Rk_Advanced",
    "Offense Four Factors",
    "Defense Four Factors",
    "Arena",
    "Attend.",
    "Attend./G",
)
# After those are gone, a page ends with the four defensive factors and a spacer.
TRAILING_COLUMNS = 5

# The per-game table's columns, each with the headers that it may have.
PER_GAME_COLUMNS = {
    "rk": ("Rk",),
    "team_name": CLUB_HEADERS,
    "g": ("G",),
    "mp": ("MP",),
    **{field.name: (field.header,) for field in BASIC_FIELDS},
}
SNAPSHOT_KEY = ("url", "per_game_row", "advanced_row")


def resolve_key(*column_names: str) -> str:
    """The first club header that all the given arrays of names hold, or null."""
    choices = (
        f"WHEN {' AND '.join(f'array_contains({names}, {header})' for names in column_names)} THEN {header}"
        for header in map(literal, CLUB_HEADERS)
    )
    return f"CASE {' '.join(choices)} END"


def _drop_join_key(items: str) -> str:
    """An array in the advanced table's column order, without the key's item."""
    place = "int(array_position(advanced.names, key_name))"
    return f"concat(slice({items}, 1, {place} - 1), slice({items}, {place} + 1, size({items})))"


def _suffix_shared_names(names: str, other_names: str, suffix: str) -> str:
    shared = f"name NOT IN ('', key_name) AND array_contains({other_names}, name)"
    return f"transform({names}, name -> if({shared}, concat(name, {literal(suffix)}), name))"


def _keyed_rows(grid: str, texts: str) -> str:
    """A grid's rows, each with its number, its key's text and the given ``texts``."""
    row = struct(
        row_no="i + 1",
        team_name=lookup_first(f"{grid}.names", "texts", "key_name"),
        texts=texts,
    )
    return f"if(key_name IS NULL, NULL, transform({grid}.rows, (texts, i) -> {row}))"


def parse_season_tables(pages: DataFrame, compat: bool = False) -> DataFrame:
    """Parse each page once into its ``key_name``, the joined ``column_names`` and the rows of both tables.

    ``problem`` is ``missing_table`` or ``no_common_key`` for a page that cannot be joined.
    """
    return materialize(_parse_table_pair(pages, compat))


def parse_latest_season_tables(
    season_fetches: DataFrame, compat: bool = False
) -> DataFrame:
    """``pair_season_tables`` for the newest good copy of each URL in a fetch log."""
    return materialize(
        newest(_parse_table_pair(get_recent_pages(season_fetches), compat))
    )


def _parse_table_pair(pages: DataFrame, compat: bool) -> DataFrame:
    per_game_names = _suffix_shared_names(
        "per_game.names", "advanced.names", SUFFIXES[0]
    )
    advanced_names = _suffix_shared_names(
        _drop_join_key("advanced.names"), "per_game.names", SUFFIXES[1]
    )
    tables = struct(
        per_game=f"grids['{PER_GAME_TABLE}']", advanced=f"grids['{ADVANCED_TABLE}']"
    )
    problem = """CASE WHEN per_game IS NULL OR advanced IS NULL THEN 'missing_table'
        WHEN key_name IS NULL THEN 'no_common_key' END"""
    return (
        read_grids(pages, (PER_GAME_TABLE, ADVANCED_TABLE), compat)
        .selectExpr("* EXCEPT (grids)", expand_struct_once(tables))
        .selectExpr(
            "*", f"{resolve_key('per_game.names', 'advanced.names')} AS key_name"
        )
        .selectExpr(
            "* EXCEPT (per_game, advanced)",
            f"{problem} AS problem",
            f"concat({per_game_names}, {advanced_names}) AS column_names",
            f"{_keyed_rows('per_game', 'texts')} AS per_game_rows",
            f"{_keyed_rows('advanced', _drop_join_key('texts'))} AS advanced_rows",
        )
    )


def find_invalid_pages(paired: DataFrame, page: str) -> DataFrame:
    """The pages of ``pair_season_tables`` that give no rows because of a ``problem``."""
    return paired.filter("problem IS NOT NULL").select(page, "problem")


def merge_with_suffixes(paired: DataFrame, page: str) -> DataFrame:
    """The inner join of each ``page``'s two tables: null keys match each other and repeated keys multiply."""
    per_game = paired.selectExpr(
        page, "key_name", "column_names", "explode(per_game_rows) AS per_game"
    )
    advanced = paired.selectExpr(
        f"{page} AS same_page", "explode(advanced_rows) AS advanced"
    )
    same_club = F.expr(
        f"{page} = same_page AND per_game.team_name <=> advanced.team_name"
    )
    return per_game.join(advanced, same_club).selectExpr(
        page,
        "per_game.row_no AS per_game_row",
        "advanced.row_no AS advanced_row",
        "key_name",
        "per_game.team_name",
        "column_names",
        "concat(per_game.texts, advanced.texts) AS cell_texts",
    )


def extract_averages(merged: DataFrame) -> DataFrame:
    """Per joined row: the club as the page writes it, and the 24 averages that the models need."""
    texts = (
        f"{lookup_first('column_names', 'cell_texts', literal(HEADERS[name]))} AS {name}"
        for name in AVERAGES
    )
    kept = (*SNAPSHOT_KEY, "team_name")
    return merged.selectExpr(*kept, *texts).selectExpr(
        *kept, *(f"{to_number(name)} AS {name}" for name in AVERAGES)
    )


def diff_averages(new: DataFrame, old: DataFrame) -> DataFrame:
    """One row for each value on which two readings of the same ``typed_averages`` disagree."""
    both = new.join(
        old.selectExpr(*SNAPSHOT_KEY, f"struct({', '.join(AVERAGES)}) AS old"),
        list(SNAPSHOT_KEY),
    )
    pairs = array(
        struct(stat=literal(name), value=name, old_value=f"old.{name}")
        for name in AVERAGES
    )
    return both.selectExpr(*SNAPSHOT_KEY, "team_name", f"inline({pairs})").filter(
        "value IS DISTINCT FROM old_value"
    )


def describe_columns(merged: DataFrame, page: str) -> DataFrame:
    """One row per ``page`` and column: its ``source_position`` and in how many rows it is present and filled."""
    cells = merged.selectExpr(
        page, "column_names", "posexplode_outer(cell_texts) AS (source_position, text)"
    )
    return cells.groupBy(
        page, "source_position", F.expr("column_names[source_position] AS column_name")
    ).agg(
        F.expr("count(text) AS present_rows"),
        F.expr("count_if(text <> '') AS filled_rows"),
    )


def drop_columns(columns: DataFrame, names: Sequence[str]) -> DataFrame:
    """Described columns without those of the given names; absent names are no error."""
    return columns.filter(~F.col("column_name").isin(*names))


def drop_null_columns(columns: DataFrame) -> DataFrame:
    """Described columns without those that no row has. Empty text counts as a value."""
    return columns.filter("present_rows > 0")


def normalize_column_names(columns: DataFrame, page: str) -> DataFrame:
    """Number each page's columns from 0 as ``position``, and call the nameless ones ``Unnamed_<position>``."""
    position = (
        F.row_number().over(Window.partitionBy(page).orderBy("source_position")) - 1
    )
    name = F.expr("if(column_name = '', concat('Unnamed_', position), column_name)")
    return columns.withColumn("position", position).withColumn("column_name", name)


def slice_columns(columns: DataFrame, page: str, drop_last: int) -> DataFrame:
    """Numbered columns without each page's last ``drop_last``."""
    counted = columns.withColumn("width", F.count("*").over(Window.partitionBy(page)))
    return counted.filter(F.col("position") < F.col("width") - drop_last).drop("width")


def resolve_output_columns(merged: DataFrame, page: str) -> DataFrame:
    """The columns that each page's joined table keeps, under their final names."""
    return (
        describe_columns(merged, page)
        .transform(drop_columns, UNWANTED_COLUMNS)
        .transform(drop_null_columns)
        .transform(normalize_column_names, page)
        .transform(slice_columns, page, TRAILING_COLUMNS)
    )


def build_full_snapshot(merged: DataFrame) -> DataFrame:
    """The joined rows with one text column for every name that any page keeps; null where a page lacks it.

    The schema depends on the pages, so this runs a job to learn it.
    """
    columns = materialize(resolve_output_columns(merged, "url"))
    described = collect_column_specs(
        columns.groupBy("column_name").agg(F.avg("position").alias("place")),
        "snapshot_cells",
    )
    names = [
        name
        for _, name in sorted(
            (column.place, column.column_name) for column in described
        )
    ]
    fixed = (*SNAPSHOT_KEY, "team_name")
    cells = (
        f"get(cell_texts, {lookup_first('kept.column_name', 'kept.source_position', literal(name))}) AS {quoted(label)}"
        for name, label in zip(names, deduplicate_column_names(names, fixed))
    )
    return _join_output_columns(merged, columns).selectExpr(*fixed, *cells)


def snapshot_cells(merged: DataFrame) -> DataFrame:
    """``full_snapshot`` in long form, whose columns do not depend on the pages: a row for each kept cell."""
    rows = _join_output_columns(
        merged, materialize(resolve_output_columns(merged, "url"))
    )
    cells = rows.selectExpr(
        *SNAPSHOT_KEY, "team_name", "cell_texts", "posexplode(kept) AS (position, own)"
    )
    text = "get(cell_texts, own.source_position) AS text"
    return cells.selectExpr(
        *SNAPSHOT_KEY, "team_name", "position", "own.column_name", text
    )


def _join_output_columns(merged: DataFrame, columns: DataFrame) -> DataFrame:
    kept = columns.groupBy("url").agg(
        F.expr("array_sort(collect_list(struct(source_position, column_name))) AS kept")
    )
    return lookup_join(
        merged.select(*SNAPSHOT_KEY, "team_name", "cell_texts"), kept, ["url"], "left"
    )
