"""Test distributed model fitting against NumPy results, optimality conditions and known synthetic targets."""

import numpy as np
import pyarrow as pa
import pytest

from scorelake.ml import pooling
from scorelake.ml.least_squares import fit_lasso, fit_linear, fit_ridge
from scorelake.ml.metrics import compute_regression_metrics
from scorelake.ml.mlp import fit_mlp, squared_error_gradient
from scorelake.ml.models import Network
from scorelake.ml.moments import Moments, compute_moments_by_group, compute_moments
from scorelake.ml.sgd import fit_sgd
from scorelake.ml.svr import fit_svr
from scorelake.ml.training_set import TrainingSet
from scorelake.runtime import create_small_df
from tests.support import setting, values

FEATURE_NAMES = ("a", "b", "a_plus_b", "b_again", "constant", "far")


def generate_regression_data(size, target_fn=lambda x: 100 + 3 * x[:, 0] - 2 * x[:, 1]):
    """Generate a matrix of collinear, constant and large-mean features, plus a label with heavy-tailed noise."""
    rng = np.random.default_rng(size)
    a, b, c = rng.normal(size=(3, size))
    features = np.column_stack([a, b, a + b, b, np.full(size, 0.1), 1e6 + c])
    return np.column_stack(
        [features, target_fn(features) + 0.3 * rng.standard_t(3, size)]
    )


def matrix_to_df(spark, matrix):
    key_columns = {
        "game_url": [str(i) for i in range(len(matrix))],
        "team": ["OWL"] * len(matrix),
    }
    return spark.createDataFrame(
        pa.table(key_columns | dict(zip((*FEATURE_NAMES, "pts"), matrix.T)))
    )


def training_set(df, block_rows=500):
    return TrainingSet(df, compute_moments(df, FEATURE_NAMES), block_rows)


def errors(model, matrix):
    return (
        model.predict(
            Moments.of(FEATURE_NAMES, matrix).scaler().transform(matrix[:, :-1])
        )
        - matrix[:, -1]
    )


def r2(model, matrix):
    return 1 - np.square(errors(model, matrix)).mean() / matrix[:, -1].var()


MATRIX = generate_regression_data(2000)
MOMENTS = Moments.of(FEATURE_NAMES, MATRIX)
SCALED = MOMENTS.scaler().transform(MATRIX[:, :-1])
CENTRED = MATRIX[:, -1] - MATRIX[:, -1].mean()


@pytest.mark.parametrize(
    "direct_bytes", [pooling.DIRECT_POOLING_BYTES, 0], ids=["direct", "in_levels"]
)
def test_pooled_moments_match_full_dataset_moments(spark, monkeypatch, direct_bytes):
    monkeypatch.setattr(pooling, "DIRECT_POOLING_BYTES", direct_bytes)
    df = (
        matrix_to_df(spark, MATRIX)
        .repartition(40)
        .selectExpr("*", "if(a > 0, 'high', NULL) AS level")
    )
    group_moments = compute_moments_by_group(df, FEATURE_NAMES, "level")
    assert group_moments["high"].count == (MATRIX[:, 0] > 0).sum()
    for pooled in (
        group_moments["high"] + group_moments[None],
        compute_moments(df, FEATURE_NAMES),
    ):
        np.testing.assert_allclose(pooled.pack(), MOMENTS.pack(), rtol=1e-7, atol=1e-7)


def test_scaler_uses_population_std_and_maps_constant_features_to_zero():
    np.testing.assert_allclose(SCALED.std(axis=0), [1, 1, 1, 1, 0, 1])
    assert MOMENTS.scaler().scale[4] == 1 and not SCALED[:, 4].any()


def test_least_squares_returns_minimum_norm_solution():
    np.testing.assert_allclose(
        fit_linear(MOMENTS).weights, np.linalg.lstsq(SCALED, CENTRED)[0], atol=1e-8
    )


def test_ridge_objective_uses_sum_not_mean_of_squared_errors():
    expected = np.linalg.solve(
        SCALED.T @ SCALED + 50 * np.eye(len(FEATURE_NAMES)), SCALED.T @ CENTRED
    )
    np.testing.assert_allclose(
        fit_ridge(MOMENTS, alpha=50).weights, expected, atol=1e-8
    )


@pytest.mark.parametrize("alpha", [0.01, 1.0, 100.0])
def test_lasso_satisfies_kkt_conditions(alpha):
    model = fit_lasso(MOMENTS, alpha)
    neg_gradient = -SCALED.T @ errors(model, MATRIX) / len(MATRIX)
    active_mask = model.weights != 0
    np.testing.assert_allclose(
        neg_gradient[active_mask],
        alpha * np.sign(model.weights[active_mask]),
        atol=1e-8,
    )
    assert (np.abs(neg_gradient[~active_mask]) <= alpha + 1e-8).all()


@pytest.mark.parametrize("size", [12, 2000])
def test_svr_objective_is_within_half_a_percent_of_irls(spark, size):
    matrix = generate_regression_data(size)
    design_matrix = np.column_stack(
        [
            Moments.of(FEATURE_NAMES, matrix).scaler().transform(matrix[:, :-1]),
            np.ones(size),
        ]
    )
    epsilon_bounds = matrix[:, -1] + [[0.1], [-0.1]]
    irls_params = np.zeros(len(FEATURE_NAMES) + 1)
    for _ in range(3000):
        weights = 50 / np.maximum(
            np.abs(design_matrix @ irls_params - epsilon_bounds), 1e-9
        )
        hessian = (design_matrix.T * weights.sum(axis=0)) @ design_matrix + np.diag(
            [1] * len(FEATURE_NAMES) + [0]
        )
        irls_params = np.linalg.solve(
            hessian, (weights * epsilon_bounds).sum(axis=0) @ design_matrix
        )

    def objective(params):
        return (
            params[:-1] @ params[:-1] / 2
            + 100
            * np.maximum(np.abs(design_matrix @ params - matrix[:, -1]) - 0.1, 0).sum()
        )

    with training_set(matrix_to_df(spark, matrix)) as train_set:
        model = fit_svr(train_set)
    assert objective(np.append(model.weights, model.intercept)) <= 1.005 * objective(
        irls_params
    )


@pytest.mark.parametrize("size", [12, 2000])
def test_sgd_approaches_least_squares_despite_outlier(spark, size):
    matrix = generate_regression_data(size)
    matrix[3, 2] = 500
    with training_set(matrix_to_df(spark, matrix)) as train_set:
        assert (
            r2(fit_sgd(train_set), matrix)
            >= r2(fit_linear(train_set.moments), matrix) - 0.01
        )


def test_mlp_learns_nonlinear_target(spark):
    matrix = generate_regression_data(2000, lambda x: 100 + 5 * x[:, 0] * x[:, 1])
    with training_set(matrix_to_df(spark, matrix)) as train_set:
        assert (
            r2(fit_linear(train_set.moments), matrix) < 0.1
            and r2(fit_mlp(train_set), matrix) > 0.95
        )


def test_mlp_gradient_matches_finite_differences():
    base_params = np.random.default_rng(0).normal(size=(len(FEATURE_NAMES) + 2) * 4 + 1)
    features, labels = SCALED[:50], CENTRED[:50]

    def build_network(params):
        return Network((len(FEATURE_NAMES), 4, 1), params[:-1], params[-1])

    def loss(params):
        return np.square(build_network(params).predict(features) - labels).sum() / 2

    expected = [
        (loss(base_params + step) - loss(base_params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(base_params))
    ]
    np.testing.assert_allclose(
        squared_error_gradient(build_network(base_params), features, labels),
        expected,
        atol=1e-4,
    )


@pytest.mark.parametrize("fit", [fit_sgd, fit_svr, fit_mlp])
def test_iterative_fits_are_independent_of_input_partitioning(spark, fit):
    with training_set(matrix_to_df(spark, MATRIX)) as original, training_set(
        matrix_to_df(spark, MATRIX).repartition(5)
    ) as repartitioned:
        np.testing.assert_allclose(
            errors(fit(original), MATRIX), errors(fit(repartitioned), MATRIX), atol=1e-5
        )


def test_regression_metrics_handle_varying_and_constant_labels(spark):
    cases = {
        "varied": [(1, 2), (3, 0)],
        "exact": [(0.1, 0.1)] * 3,
        "off": [(0.1, 0.1), (0.1, 2.1)],
    }
    rows = (
        dict(model=model, pts=pts, predicted=prediction)
        for model, pairs in cases.items()
        for pts, prediction in pairs
    )
    metrics_df = compute_regression_metrics(
        create_small_df(spark, rows, "model string, pts double, predicted double"),
        "model",
    )
    assert values(metrics_df, "model", "mae", "mse", "r2") == [
        ("exact", 0, 0, 1),
        ("off", 1, 2, 0),
        ("varied", 2, 5, -4),
    ]


def test_lasso_raises_when_not_converged():
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_lasso(MOMENTS, max_steps=3)


def test_training_blocks_are_read_in_bounded_batches(spark, monkeypatch):
    def pool_in_single_partition(blocks_df, summarize, merge):
        def summarize_with_size_check(batch):
            if batch.nbytes > 8 << 20:
                raise MemoryError(f"{batch.num_rows} blocks came at once")
            return summarize(batch)

        return pooling.pool_summaries(
            blocks_df.coalesce(1), summarize_with_size_check, merge
        )

    monkeypatch.setattr(
        "scorelake.ml.training_set.pool_summaries", pool_in_single_partition
    )
    size = 400_000
    numeric_exprs = (f"double(id) AS {name}" for name in (*FEATURE_NAMES, "pts"))
    df = spark.range(size).selectExpr(
        "string(id) AS game_url", "'OWL' AS team", *numeric_exprs
    )
    with setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", "64m"
    ), training_set(df) as train_set:
        sums = train_set.sum_over_blocks(
            lambda block: np.array([len(block.labels), block.labels.sum()])
        )
    assert list(sums) == [size, sum(range(size))]
