"""Profile fact tables using mergeable sketches for approximate quantiles and distinct counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.expressions import array, literal, struct

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# These sketch sizes give a worst-case rank error of about 0.2% and a typical distinct count error of 0.8%.
_QUANTILE_SKETCH_SIZE = 1600
_COUNT_SKETCH_LOG2_SIZE = 14


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], group_col: str = "season"
) -> DataFrame:
    """Compute the exact row count and approximate ``QUANTILES`` for each group and column."""
    probabilities = array(map(literal, QUANTILES.values()))
    sketches = (
        F.expr(f"kll_sketch_agg_double({name}, {_QUANTILE_SKETCH_SIZE}) AS {name}")
        for name in columns
    )
    aggregated = df.groupBy(group_col).agg(F.expr("count(*) AS n_rows"), *sketches)
    stats_expr = array(struct(stat=literal(name), sketch=name) for name in columns)
    return (
        aggregated.selectExpr(group_col, "n_rows", f"inline({stats_expr})")
        .selectExpr(
            group_col,
            "stat",
            "n_rows",
            f"kll_sketch_get_quantile_double(sketch, {probabilities}) AS found",
        )
        .selectExpr(
            group_col,
            "stat",
            "n_rows",
            *(f"found[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def approx_counts(team_games: DataFrame) -> DataFrame:
    """Count rows and estimate distinct games and clubs per season, then merge the sketches for an overall total."""
    columns_by_alias = {"games": "game_url", "clubs": "team_name"}
    # Hash the values first: HLL sketches ignore empty strings, which must be counted here.
    sketches = (
        F.expr(
            f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_COUNT_SKETCH_LOG2_SIZE}) AS {name}"
        )
        for name, column in columns_by_alias.items()
    )
    by_season = team_games.groupBy("season").agg(
        F.expr("count(*) AS n_rows"), *sketches
    )
    overall = by_season.selectExpr(
        "'all' AS level",
        "string(NULL) AS season",
        "coalesce(sum(n_rows), 0) AS n_rows",
        *(f"hll_union_agg({name}) AS {name}" for name in columns_by_alias),
    )
    rollup = by_season.selectExpr("'season' AS level", "*").union(overall)
    return rollup.selectExpr(
        "level",
        "season",
        "n_rows",
        *(f"hll_sketch_estimate({n}) AS {n}" for n in columns_by_alias),
    )
