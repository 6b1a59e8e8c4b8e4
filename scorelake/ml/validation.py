"""Model evaluation: feature set comparison, per-season models, walk-forward validation and backtesting."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions.expressions import string_array
from scorelake.ml.least_squares import fit_ridge
from scorelake.ml.metrics import METRICS, compute_regression_metrics
from scorelake.ml.models import Bundle
from scorelake.ml.moments import Moments, compute_moments_by_group, compute_moments
from scorelake.operators.rows import lookup_join
from scorelake.runtime import create_small_df
from scorelake.schema import AVERAGES, FEATURES, LABEL

RIDGE = "ridge_regression"


def _fit_ridge_bundle(moments: Moments, run_id: str = "") -> Bundle:
    return Bundle(moments.scaler(), {RIDGE: fit_ridge(moments)}, run_id)


def _predict_by_group(
    df: DataFrame,
    by: str,
    group_moments: Mapping[str, Moments],
    features: Sequence[str],
) -> DataFrame:
    """Fit a ridge model per group in ``group_moments`` and return those groups' rows with a ``predicted`` column.

    Coefficients are joined as a lookup table, so the query plan does not grow with the number of models. A model
    may use a subset of ``features``.
    """
    models = []
    for group, moments in group_moments.items():
        scaler, model = moments.scaler(), fit_ridge(moments)
        means, slopes = (
            dict(zip(scaler.features, values))
            for values in (scaler.mean, model.weights / scaler.scale)
        )
        models.append(
            {
                by: group,
                "train_rows": moments.count,
                "intercept": model.intercept,
                "means": [means.get(name, 0.0) for name in features],
                "slopes": [slopes.get(name, 0.0) for name in features],
            }
        )
    schema = f"{by} string, train_rows bigint, intercept double, means array<double>, slopes array<double>"
    terms = " + ".join(
        f"slopes[{i}] * ({name} - means[{i}])" for i, name in enumerate(features)
    )
    joined_df = lookup_join(df, create_small_df(df.sparkSession, models, schema), [by])
    return joined_df.selectExpr(
        *df.columns, "train_rows", f"intercept + {terms} AS predicted"
    )


def compare_feature_sets(
    matrix_df: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute holdout metrics for a ridge model per feature set, fitting all in one pass over the training rows."""
    features = list(
        dict.fromkeys(name for names in feature_sets.values() for name in names)
    )
    moments = compute_moments(matrix_df.filter("NOT is_test"), features)
    moments_by_set = (
        {name: moments.select(names) for name, names in feature_sets.items()}
        if moments
        else {}
    )

    holdout_df = matrix_df.filter("is_test").selectExpr(
        "*", f"explode({string_array(feature_sets)}) AS feature_set"
    )
    metrics_df = compute_regression_metrics(
        _predict_by_group(holdout_df, "feature_set", moments_by_set, features),
        "feature_set",
    )
    feature_sets_df = create_small_df(
        matrix_df.sparkSession,
        (
            {"feature_set": name, "n_features": len(names)}
            for name, names in feature_sets.items()
        ),
        "feature_set string, n_features int",
    )
    train_rows = moments.count if moments else 0
    count_exprs = (
        f"{train_rows}L AS train_rows",
        f"{matrix_df.count() - train_rows}L AS test_rows",
    )
    return feature_sets_df.join(metrics_df, "feature_set", "left").selectExpr(
        "feature_set", "n_features", *count_exprs, *METRICS
    )


def season_models(matrix_df: DataFrame) -> tuple[list[Bundle], DataFrame]:
    """Return a ridge model per season, and each season's holdout RMSE for that model and for a pooled model."""
    moments = compute_moments_by_group(
        matrix_df.filter("NOT is_test"), FEATURES, "season"
    )
    season_moments = {
        season: stats for season, stats in moments.items() if season is not None
    }
    pooled_bundle = (
        _fit_ridge_bundle(reduce(operator.add, moments.values()))
        if moments
        else Bundle.empty(FEATURES)
    )

    season_scored_df = _predict_by_group(
        matrix_df, "season", season_moments, FEATURES
    ).withColumnRenamed("predicted", "own")
    scored_df = pooled_bundle.predict(
        season_scored_df, keep=["season", "train_rows", "is_test", LABEL, "own"]
    )
    metrics_df = scored_df.groupBy("season", "train_rows").agg(
        F.expr("count_if(is_test) AS test_rows"),
        F.expr(f"sqrt(avg(pow(own - {LABEL}, 2)) FILTER (WHERE is_test)) AS rmse"),
        F.expr(
            f"sqrt(avg(pow(predicted - {LABEL}, 2)) FILTER (WHERE is_test)) AS pooled_rmse"
        ),
    )
    return [
        _fit_ridge_bundle(stats, f"season_{season}")
        for season, stats in season_moments.items()
    ], metrics_df


def evaluate_walk_forward(matrix_df: DataFrame) -> DataFrame:
    """Compute metrics for each season after the first, using a ridge model fitted on all prior seasons.

    All models are fitted from cumulative sums of the per-season moments, so the data is scanned twice regardless
    of the number of seasons.
    """
    df = matrix_df.filter("season IS NOT NULL")
    moments = compute_moments_by_group(df, FEATURES, "season")
    seasons = sorted(moments)
    prior_moments = dict(
        zip(seasons[1:], accumulate(moments[season] for season in seasons))
    )
    metrics_df = compute_regression_metrics(
        _predict_by_group(df, "season", prior_moments, FEATURES), "season", "train_rows"
    )
    return metrics_df.withColumnRenamed("n_rows", "test_rows")


def backtest(pregame_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Compute error metrics per season and model for forecasts based on each club's pregame averages.

    As in the daily job, a game is included only if it has exactly two clubs and neither has a null average.
    """
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in AVERAGES)
    feature_exprs = (f"{name.removeprefix('ff_')} AS {name}" for name in FEATURES)
    features_df = pregame_df.selectExpr(
        "game_url", "season", LABEL, f"{is_complete} AS complete", *feature_exprs
    )
    scored_df = bundle.with_predictions(
        features_df, keep=["game_url", "season", LABEL, "complete"]
    )

    # With exactly two rows per game, min and max return both, which avoids a collect_list.
    club_expr = f"struct(season, {LABEL}, predictions)"
    clubs_expr = f"if(count(*) = 2 AND bool_and(complete), array(min({club_expr}), max({club_expr})), NULL)"
    games_df = scored_df.groupBy("game_url").agg(F.expr(f"{clubs_expr} AS clubs"))
    labeled_df = games_df.selectExpr("inline(clubs)").filter(f"{LABEL} IS NOT NULL")
    return compute_regression_metrics(bundle.by_model(labeled_df), "season", "model")
