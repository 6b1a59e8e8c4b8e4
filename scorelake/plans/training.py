"""Jobs that train models on the fact table.

Full runs are appended to ``model_store``, which is used for scoring. Single-model fits are saved to
``experiments`` in the same layout, so they never replace the run being served.
"""

from collections.abc import Mapping

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession

from scorelake.ml import validation
from scorelake.ml.metrics import METRICS
from scorelake.ml.models import Bundle
from scorelake.ml.moments import compute_moments
from scorelake.ml.suite import (
    DATASET,
    STANDARD_MODELS,
    Regressor,
    describe_run,
    train_suite,
)
from scorelake.operators import facts, features, reports
from scorelake.plans.facts import read_latest_games
from scorelake.runtime import run_concurrently, materialize, create_small_df
from scorelake.schema import FACT_KEY, FEATURES, LABEL, WIDE_FEATURES
from scorelake.sources.lake import Lake
from scorelake.sources.model_store import ModelStore, build_artefact_rows, load_models
from scorelake.sources.text_tables import TextReport


def _build_training_matrix(lake: Lake) -> DataFrame:
    return features.training_matrix(facts.get_latest_games(lake.read("team_games")))


def training_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 27 features and label of each complete, deduplicated fact row, with a deterministic 80/20 split."""
    return features.training_matrix(read_latest_games(spark, input_dir))


def split_exact_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Randomly split the complete rows into a training set and a holdout set of exactly 20%."""
    return features.split_exact_fraction(
        facts.drop_incomplete(read_latest_games(spark, input_dir))
    )


def fit_scaler(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a scaler on the training set, save it, and return each feature's mean and scale."""
    lake = Lake(spark, input_dir, output_dir)
    moments = compute_moments(
        _build_training_matrix(lake).filter("NOT is_test"), FEATURES
    )
    rows = []
    if moments:
        scaler = moments.scaler()
        ModelStore(spark, lake.path("experiments")).save(Bundle(scaler, {}))
        rows = [
            {
                "feature": feature,
                "position": position,
                "n_rows": moments.count,
                "mean": mean,
                "scale": scale,
            }
            for position, (feature, mean, scale) in enumerate(
                zip(FEATURES, scaler.mean, scaler.scale), 1
            )
        ]
    return create_small_df(
        spark,
        rows,
        "feature string, position int, n_rows bigint, mean double, scale double",
    )


def scale_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardise the training and test sets with a scaler fitted on the training set."""
    matrix = materialize(training_matrix(spark, input_dir).drop("game_date", "season"))
    moments = compute_moments(matrix.filter("NOT is_test"), FEATURES)
    return moments.scaler().apply(matrix) if moments else matrix.limit(0)


def _run_experiment(lake: Lake, model_name: str) -> DataFrame:
    """Fit one standard model, save it with its scaler, and score every row of the training matrix."""
    matrix = materialize(_build_training_matrix(lake))
    bundle = train_suite(
        matrix, {model_name: STANDARD_MODELS[model_name]}
    ).complete_bundle()
    if bundle.models:
        ModelStore(lake.spark, lake.path("experiments")).save(bundle)
    return bundle.predict(matrix, keep=[*FACT_KEY, "is_test", LABEL]).drop("model")


def fit_linear(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ordinary least squares regression on the scaled features and predict points for every row."""
    return _run_experiment(Lake(spark, input_dir, output_dir), "Linear Regression")


def fit_ridge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ridge regression on the scaled features and predict points for every row."""
    return _run_experiment(Lake(spark, input_dir, output_dir), "Ridge Regression")


def fit_lasso(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit lasso regression on the scaled features and predict points for every row."""
    return _run_experiment(Lake(spark, input_dir, output_dir), "Lasso Regression")


def fit_sgd(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model with stochastic gradient descent and predict points for every row."""
    return _run_experiment(Lake(spark, input_dir, output_dir), "SGDRegressor")


def fit_svr(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit linear support vector regression and predict points for every row."""
    return _run_experiment(
        Lake(spark, input_dir, output_dir), "Support Vector Regression"
    )


def fit_mlp(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a multi-layer perceptron with one hidden layer and predict points for every row."""
    return _run_experiment(Lake(spark, input_dir, output_dir), "Multi-Layer Perceptron")


def retrain_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    models: Mapping[str, Regressor] = STANDARD_MODELS,
) -> DataFrame:
    """Train ``models`` as a new run in ``model_store`` and return each model's training and serving status.

    A model that fails to fit is reported with its error and excluded from the run, with no fallback to an older
    version. The holdout set is scored after reloading the run from the store. Appends the results to
    ``training_metrics`` and overwrites ``training_report`` with the formatted report.
    """
    lake = Lake(spark, input_dir, output_dir)
    return _train_and_evaluate(lake, materialize(_build_training_matrix(lake)), models)[
        0
    ]


def train_with_own_estimator(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    custom_models: Mapping[str, Regressor] | None = None,
) -> DataFrame:
    """Train ``custom_models`` (default: a depth-5 decision tree) alongside the six standard models and score every row.

    The run is saved and evaluated as in ``retrain_models``, so it can be published and served like any other.
    Predictions are made after reloading the run from the store.
    """
    lake = Lake(spark, input_dir, output_dir)
    custom_models = (
        {"Decision Tree": DecisionTreeRegressor(maxDepth=5, maxBins=256, seed=42)}
        if custom_models is None
        else custom_models
    )
    matrix = materialize(_build_training_matrix(lake))
    _, bundle = _train_and_evaluate(lake, matrix, {**STANDARD_MODELS, **custom_models})
    predictions = bundle.predict(matrix, keep=[*FACT_KEY, "is_test", LABEL])
    return predictions.select(*FACT_KEY, "model", "is_test", LABEL, "predicted")


def _train_and_evaluate(
    lake: Lake, matrix: DataFrame, models: Mapping[str, Regressor]
) -> tuple[DataFrame, Bundle]:
    """Train, save, reload and evaluate a run. Return its ``training_metrics`` rows and the reloaded bundle."""
    suite, store = run_concurrently(
        lake.spark, lambda: train_suite(matrix, models), lake.model_store
    )
    bundle = suite.bundle
    if bundle.models:
        run_id = store.save(bundle)
        bundle = load_models(store.read(), run_id)

    run_summary = describe_run(suite, bundle, matrix.filter("is_test"))
    holdout_metrics = run_summary.filter("test_rows > 0").selectExpr(
        "slug AS model", *METRICS
    )
    report = reports.format_metrics_report(holdout_metrics, suite.names, DATASET)
    saved_metrics, _ = run_concurrently(
        lake.spark,
        lambda: lake.table("training_metrics").append(run_summary),
        lambda: lake.table("training_report", TextReport).replace(report),
    )
    return saved_metrics, bundle


def train_model_suite(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the six standard models, and return holdout metrics for those that trained successfully.

    These metrics use each game's own stats as features. Use ``forecast_backtest`` to measure actual forecast error.
    """
    model_metrics = (
        retrain_models(spark, input_dir, output_dir)
        .filter("served")
        .orderBy("position")
    )
    return model_metrics.select(
        "model", "slug", "position", "dataset", "train_rows", "test_rows", *METRICS
    )


def compare_feature_sets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare ridge regression holdout metrics for the reduced (27) and wide (41) feature sets on the same rows."""
    matrix = materialize(
        features.training_matrix(read_latest_games(spark, input_dir), WIDE_FEATURES)
    )
    return validation.compare_feature_sets(
        matrix, {"reduced": FEATURES, "wide": WIDE_FEATURES}
    )


def season_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``season_models`` with one ridge model per season and compare each with the all-seasons model."""
    lake = Lake(spark, input_dir, output_dir)
    bundles, season_metrics = validation.season_models(
        materialize(_build_training_matrix(lake))
    )
    lake.table("season_models").replace(build_artefact_rows(spark, bundles))
    return season_metrics


def walk_forward_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each season with a model trained on all earlier seasons to measure degradation over time."""
    return validation.evaluate_walk_forward(
        materialize(
            features.select_training_features(read_latest_games(spark, input_dir))
        )
    )
