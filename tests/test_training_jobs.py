"""Test the training jobs on the sample tables against NumPy reference models fitted on SQL query results."""

import numpy as np
import pandas as pd
import pytest

from scorelake.ml.models import LinearModel
from scorelake.ml.suite import NAME_BY_SLUG, STANDARD_MODELS
from scorelake.plans import models, training
from scorelake.plans.sql import expand_placeholders, load_query_sql
from scorelake.schema import FEATURES, WIDE_FEATURES
from scorelake.sources.lake import Lake
from scorelake.sources.model_store import ModelStore, load_models
from scorelake.sources.text_tables import TextReport
from tests.support import (
    assert_same_rows,
    read_table,
    records,
    run_sql,
    values,
    write_inputs,
)


@pytest.fixture(scope="module")
def matrix(data_dir):
    return pd.DataFrame(run_sql(data_dir, load_query_sql("training_matrix")))


def ridge(train_df, eval_df, alpha=1.0, features=FEATURES):
    """Fit ridge regression (least squares if ``alpha`` is 0) on ``train_df`` and predict on ``eval_df``."""
    x_train = train_df[list(features)].to_numpy(float)
    mean = x_train.mean(axis=0)
    scale = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), 1)
    x_augmented = np.vstack(
        [(x_train - mean) / scale, np.sqrt(alpha) * np.eye(len(features))]
    )
    weights = np.linalg.lstsq(
        x_augmented,
        np.append(train_df.pts - train_df.pts.mean(), np.zeros(len(features))),
    )[0]
    return (
        eval_df[list(features)].to_numpy(float) - mean
    ) / scale @ weights + train_df.pts.mean()


def compute_metrics(predictions, eval_df):
    if eval_df.empty:
        return dict.fromkeys(["mae", "mse", "rmse", "r2"])
    mse = np.square(predictions - eval_df.pts).mean()
    r2 = (
        1 - mse / eval_df.pts.var(ddof=0)
        if eval_df.pts.nunique() > 1
        else float(mse == 0)
    )
    return dict(
        mae=np.abs(predictions - eval_df.pts).mean(), mse=mse, rmse=mse**0.5, r2=r2
    )


def with_predictions(matrix, predictions):
    return (
        matrix[["game_url", "team", "is_test", "pts"]]
        .assign(predicted=predictions)
        .to_dict("records")
    )


@pytest.mark.parametrize(
    ("job", "alpha"), [(training.fit_linear, 0.0), (training.fit_ridge, 1.0)]
)
def test_closed_form_fits_match_numpy(spark, data_dir, matrix, job, alpha):
    assert_same_rows(
        job(spark, data_dir),
        with_predictions(matrix, ridge(matrix[~matrix.is_test], matrix, alpha)),
        1e-7,
    )


@pytest.mark.parametrize(
    "job", [training.fit_lasso, training.fit_sgd, training.fit_svr, training.fit_mlp]
)
def test_iterative_fits_match_saved_model_and_meet_holdout_baseline(
    spark, data_dir, matrix, out, job
):
    result_df = job(spark, data_dir, out)
    bundle = load_models(ModelStore(spark, f"{out}/experiments").read())
    (model,) = bundle.models.values()
    predictions = model.predict(
        bundle.scaler.transform(matrix[list(FEATURES)].to_numpy())
    )
    assert_same_rows(result_df, with_predictions(matrix, predictions))
    test_df = matrix[matrix.is_test]
    baseline_metrics = compute_metrics(ridge(matrix[~matrix.is_test], test_df), test_df)
    assert (
        compute_metrics(predictions[matrix.is_test], test_df)["r2"]
        > baseline_metrics["r2"] - 0.01
    )


def test_holdout_rows_do_not_leak_into_scaler_or_model(spark, tiny_dir, tmp_path):
    before_df = training.fit_sgd(spark, tiny_dir)
    holdout_keys = set(values(before_df.where("is_test"), "game_url", "team"))
    perturbed_games = [
        (
            row | {"pts": 0, "fga": 999}
            if (row["game_url"], row["team"]) in holdout_keys
            else row
        )
        for row in read_table(tiny_dir, "team_games")
    ]
    after_df = training.fit_sgd(
        spark, write_inputs(tmp_path, team_games=perturbed_games)
    )
    assert_same_rows(after_df.where("NOT is_test"), before_df.where("NOT is_test"))


def test_suite_saves_one_run_that_reproduces_reported_metrics(
    spark, data_dir, matrix, out
):
    suite_df = training.train_model_suite(spark, data_dir, out)
    rows = sorted(records(suite_df), key=lambda row: row["position"])
    train_df = matrix[~matrix.is_test]
    test_df = matrix[matrix.is_test]
    assert [(row["slug"], row["model"]) for row in rows] == list(NAME_BY_SLUG.items())
    assert {(row["train_rows"], row["test_rows"]) for row in rows} == {
        (len(train_df), len(test_df))
    }
    assert rows[0]["rmse"] == pytest.approx(
        compute_metrics(ridge(train_df, test_df, 0), test_df)["rmse"]
    )
    assert all(row["r2"] > rows[0]["r2"] - 0.01 for row in rows)

    reported_metrics_df = suite_df.selectExpr(
        "slug AS model", "test_rows AS n_rows", "mae", "mse", "rmse", "r2"
    )
    lake = Lake(spark, data_dir, out)
    lake.adopt("team_games")
    assert_same_rows(reported_metrics_df, models.regression_metrics(spark, out))
    assert_same_rows(
        lake.table("training_report", TextReport).read(),
        models.metrics_report(spark, out),
    )


def test_failed_models_are_excluded_without_fallback_to_older_versions(
    spark, tiny_dir, out
):
    trainers = {
        "Lasso Regression": lambda _: 1 / 0,
        "SGDRegressor": lambda _: LinearModel(np.full(27, np.nan), 0.0),
        "Ridge Regression": STANDARD_MODELS["Ridge Regression"],
        "Plain Mean": lambda train_data: LinearModel(
            np.zeros(27),
            train_data.scaled_rows().selectExpr("avg(pts + fga)").first()[0],
        ),
    }
    result_df = training.retrain_models(spark, tiny_dir, out, trainers)
    assert values(
        result_df.where("served AND status = 'trained' AND rmse > 0"), "position"
    ) == [3, 4]
    assert values(
        result_df.where(
            "NOT served AND status = 'failed' AND error <> '' AND rmse IS NULL"
        ),
        "position",
    ) == [
        1,
        2,
    ]

    store_df = Lake(spark, tiny_dir, out).read("model_store")
    bundle = load_models(store_df)
    assert list(bundle.models) == ["plain_mean", "ridge_regression"]
    assert bundle.models["plain_mean"].intercept == pytest.approx(
        bundle.models["ridge_regression"].intercept
    )
    assert_same_rows(
        store_df.where(f"run_id <> '{bundle.run_id}'").drop("archive"),
        read_table(tiny_dir, "model_store"),
    )


def test_feature_sets_are_compared_on_the_same_rows(spark, data_dir):
    sql = """SELECT games.*, is_test FROM {{current_team_games}} AS games
        JOIN {{training_matrix}} USING (game_url, team)"""
    games_df = pd.DataFrame(run_sql(data_dir, expand_placeholders(sql))).dropna(
        subset=WIDE_FEATURES
    )
    train_df = games_df[~games_df.is_test]
    test_df = games_df[games_df.is_test]
    expected = (
        dict(
            feature_set=name,
            n_features=len(features),
            train_rows=len(train_df),
            test_rows=len(test_df),
        )
        | compute_metrics(ridge(train_df, test_df, features=features), test_df)
        for name, features in (("reduced", FEATURES), ("wide", WIDE_FEATURES))
    )
    assert_same_rows(training.compare_feature_sets(spark, data_dir), expected, 1e-7)


def test_trains_one_model_per_season(spark, data_dir, matrix, out):
    expected = []
    for season, train_df in matrix[~matrix.is_test].groupby("season"):
        test_df = matrix[matrix.is_test & (matrix.season == season)]
        rmse, pooled_rmse = (
            compute_metrics(ridge(df, test_df), test_df)["rmse"]
            for df in (train_df, matrix[~matrix.is_test])
        )
        expected.append(
            dict(
                season=season,
                train_rows=len(train_df),
                test_rows=len(test_df),
                rmse=rmse,
                pooled_rmse=pooled_rmse,
            )
        )
    assert_same_rows(training.season_models(spark, data_dir, out), expected, 1e-7)
    saved_models_df = Lake(spark, data_dir, out).table("season_models").read()
    assert values(saved_models_df, "kind") == ["linear"] * len(expected) + [
        "scaler"
    ] * len(expected)


def test_walk_forward_validation_trains_on_earlier_seasons_only(
    spark, data_dir, matrix
):
    valid_df = matrix.dropna(subset="season")
    expected = []
    for season, test_df in list(valid_df.groupby("season"))[1:]:
        train_df = valid_df[valid_df.season < season]
        expected.append(
            dict(
                season=season,
                train_rows=len(train_df),
                test_rows=len(test_df),
                **compute_metrics(ridge(train_df, test_df), test_df),
            )
        )
    assert_same_rows(training.walk_forward_validation(spark, data_dir), expected, 1e-7)
