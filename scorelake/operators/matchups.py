"""Look up both clubs in each upcoming game and predict their scores.

A club's predicted score depends only on its own averages, so each club is scored once and then joined to its games.
"""

from pyspark.sql import DataFrame

from scorelake.functions.expressions import literal, quoted
from scorelake.functions.labels import clean_club_name
from scorelake.functions.text import finite, to_number
from scorelake.ml.models import Bundle
from scorelake.operators.columns import resolve_column
from scorelake.operators.rows import lookup_join, one_per_key
from scorelake.operators.snapshots import SNAPSHOT_KEY
from scorelake.runtime import materialize_measured
from scorelake.schema import AVERAGES, CLUB_HEADERS, FEATURES, GAME_KEY, HEADERS, SIDES

_TEAM_NAME_EXPR = "if(side = 0, visitor, home) AS team_name"


def resolve_club_column(snapshot: DataFrame) -> str:
    return resolve_column(snapshot, "team_name", *CLUB_HEADERS)


def get_club_name_variants(slate: DataFrame) -> DataFrame:
    """Return the slate's club names as they may appear in a snapshot, ignoring padding: with and without a ``*``."""
    return slate.selectExpr(
        "explode(array(visitor, home, concat(visitor, '*'), concat(home, '*'))) AS name"
    )


def build_serving_features(snapshot: DataFrame) -> DataFrame:
    """Return one row per cleaned club name with the 27 features and a ``complete`` flag.

    Club names are read from ``team_name``, ``Tm`` or ``Team``. Averages may be string or numeric columns, named by
    their schema names or page headers. Deduplication keeps each club's first row, by ``row_id`` or by page and row.
    """
    dtypes = dict(snapshot.dtypes)
    order_cols = [name for name in ("row_id", *SNAPSHOT_KEY) if name in dtypes]
    club_col = quoted(resolve_club_column(snapshot))

    def cast_average(name: str) -> str:
        source_col = resolve_column(snapshot, name, HEADERS[name])
        converter = to_number if dtypes[source_col] == "string" else finite
        return f"double({converter(quoted(source_col))}) AS {name}"

    averages = snapshot.selectExpr(
        f"{clean_club_name(club_col)} AS team_name",
        *order_cols,
        *map(cast_average, AVERAGES),
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in AVERAGES)
    clubs = averages.filter("team_name <> ''").selectExpr(
        "*", f"{is_complete} AS complete"
    )
    feature_exprs = (f"{name.removeprefix('ff_')} AS {name}" for name in FEATURES)
    return one_per_key(clubs, ["team_name"], order_cols, keep="first").selectExpr(
        "team_name", *order_cols, "complete", *feature_exprs
    )


def filter_complete_clubs(clubs: DataFrame) -> DataFrame:
    """Return the rows of ``build_serving_features`` that have every feature required for scoring."""
    return clubs.filter("complete").select("team_name", *FEATURES)


def get_distinct_games(slate: DataFrame) -> DataFrame:
    return slate.select(*GAME_KEY).distinct()


def lookup_team_stats(slate: DataFrame, clubs: DataFrame) -> DataFrame:
    """Return one row per game and side, left-joined to ``clubs``. Club names must match exactly."""
    sides = get_distinct_games(slate).selectExpr(
        "*", f"posexplode(array({', '.join(SIDES)})) AS (side, team_name)"
    )
    return lookup_join(sides, clubs, ["team_name"], "left")


def skipped_games(slate: DataFrame, clubs: DataFrame) -> DataFrame:
    """Return each game and side whose club has ``no_stats`` or ``incomplete_stats`` in ``build_serving_features``."""
    skipped_sides = lookup_team_stats(
        slate, clubs.select("team_name", "complete")
    ).filter("complete IS NOT TRUE")
    reason_expr = "if(complete IS NULL, 'no_stats', 'incomplete_stats') AS reason"
    return skipped_sides.selectExpr(*GAME_KEY, "side", "team_name", reason_expr)


def join_club_features(slate: DataFrame, clubs: DataFrame) -> DataFrame:
    """Return one row per game and side with that club's columns, for games where both clubs are in ``clubs``."""
    value_cols = ", ".join(name for name in clubs.columns if name != "team_name")
    games = get_distinct_games(slate)
    for side in SIDES:
        lookup = clubs.selectExpr(
            f"team_name AS {side}", f"struct({value_cols}) AS {side}_club"
        )
        games = lookup_join(games, lookup, [side])
    sides = games.selectExpr(
        *GAME_KEY, "posexplode(array(visitor_club, home_club)) AS (side, club)"
    )
    return sides.selectExpr(*GAME_KEY, "side", _TEAM_NAME_EXPR, "club.*")


def score_matchups(slate: DataFrame, clubs: DataFrame, bundle: Bundle) -> DataFrame:
    """Predict a score per game, side and model. ``clubs`` needs one row per ``team_name`` with all bundle features."""
    scored_clubs = materialize_measured(
        bundle.with_predictions(clubs, keep=["team_name"])
    )
    scores = bundle.by_model(join_club_features(slate, scored_clubs))
    run_id_expr = f"{literal(bundle.run_id)} AS run_id"
    return scores.selectExpr(
        *GAME_KEY,
        "side",
        "model",
        "team_name",
        run_id_expr,
        "predicted AS predicted_score",
    )
