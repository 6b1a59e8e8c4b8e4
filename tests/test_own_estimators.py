"""Test custom estimators alongside the standard models."""

import io
import zipfile

import numpy as np
import pytest
from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import functions as F

from scorelake.ml.estimators import FittedEstimator, PastingEstimator
from scorelake.ml.suite import NAME_BY_SLUG, STANDARD_MODELS, train_suite
from scorelake.plans import daily, models, training
from scorelake.plans.sql import load_query_sql
from scorelake.schema import FACT_KEY, FEATURES
from scorelake.sources.lake import Lake
from scorelake.sources.model_store import load_published
from tests.support import assert_same_rows, read_table, run_sql, values


def greedy_tree_error(features, labels, depth):
    """Return the sum of squared errors of a greedy tree that searches all splits at each node."""
    splits = (
        [
            column <= threshold
            for column in features.T
            for threshold in np.unique(column)[:-1]
        ]
        if depth
        else []
    )
    if not splits:
        return labels.var() * len(labels)
    best_split = max(
        splits,
        key=lambda split: sum(
            labels[mask].sum() ** 2 / mask.sum() for mask in (split, ~split)
        ),
    )
    return sum(
        greedy_tree_error(features[mask], labels[mask], depth - 1)
        for mask in (best_split, ~best_split)
    )


def make_array_regressor(fit_fn, predict_fn):
    """Create a regressor with fit and predict methods. Its class is local, so it is pickled by value for executors."""

    class Regressor:
        def fit(self, features, labels):
            self.state = fit_fn(features, labels)

        def predict(self, features):
            return predict_fn(self.state, features)

    return Regressor()


def test_custom_tree_is_trained_saved_published_and_served_with_standard_models(
    spark, tiny_dir, out
):
    predictions_pdf = training.train_with_own_estimator(spark, tiny_dir, out).toPandas()
    lake = Lake(spark, tiny_dir, out)
    matrix_rows = run_sql(tiny_dir, load_query_sql("training_matrix"))
    slugs = {*NAME_BY_SLUG, "decision_tree"}
    assert predictions_pdf.groupby("model").size().to_dict() == dict.fromkeys(
        slugs, len(matrix_rows)
    )
    tree_pdf = predictions_pdf.query("model == 'decision_tree' and not is_test")
    leaf_means = tree_pdf.groupby("predicted").pts.mean()
    assert 16 < len(leaf_means) <= 32 and leaf_means.to_numpy() == pytest.approx(
        leaf_means.index.to_numpy()
    )
    train_matrix = np.array(
        [
            [row[name] for name in (*FEATURES, "pts")]
            for row in matrix_rows
            if not row["is_test"]
        ]
    )
    tolerance = 0.05 * train_matrix[:, -1].var() * len(train_matrix)
    assert ((tree_pdf.pts - tree_pdf.predicted) ** 2).sum() <= greedy_tree_error(
        train_matrix[:, :-1], train_matrix[:, -1], 5
    ) + tolerance

    assert (
        set(values(lake.read("training_metrics").where("served AND rmse > 0"), "slug"))
        == slugs
    )
    previous_models = read_table(tiny_dir, "model_store")
    retained_df = lake.read("model_store").where(
        f"run_id <= '{max(row['run_id'] for row in previous_models)}'"
    )
    assert_same_rows(retained_df.drop("archive"), previous_models)
    assert "estimator" in values(models.publish_models(spark, tiny_dir, out), "kind")
    outbox_df = daily.daily_predictions(spark, tiny_dir, serving_dir=f"{out}/serving")
    assert "Decision Tree" in outbox_df.first().body


def test_custom_regressors_round_trip_and_invalid_ones_are_excluded(
    spark, tiny_dir, out
):
    class Unsaveable(Estimator, Transformer):
        def _fit(self, dataset):
            return self

        def _transform(self, dataset):
            return dataset.selectExpr("*", "1D AS prediction")

    slicer = VectorSlicer(inputCol="features", outputCol="team", indices=[0, 1])
    estimators = {
        "Forest": RandomForestRegressor(numTrees=3, maxDepth=3, labelCol="elsewhere"),
        "Linear Regression": STANDARD_MODELS["Linear Regression"],
        "Two Stats": Pipeline(
            stages=[slicer, LinearRegression(featuresCol="team", regParam=0.1)]
        ),
        "Arrays": make_array_regressor(
            lambda x, y: (np.linalg.lstsq(x, y - y.mean(), rcond=1e-8)[0], y.mean()),
            lambda state, x: x @ state[0] + state[1],
        ),
        "Not A Number": make_array_regressor(
            lambda x, y: None, lambda _, x: np.where(x[:, 0] > 2, np.nan, 1.0)
        ),
        "Unsaveable": Unsaveable(),
    }
    matrix_df = training.training_matrix(spark, tiny_dir).checkpoint()
    suite = train_suite(matrix_df, estimators)
    assert list(suite.errors) == [
        "not_a_number",
        "unsaveable",
    ] and "finite" in suite.failure("not_a_number")
    Lake(spark, tiny_dir, out).model_store().save(suite.bundle)
    models.publish_models(spark, tiny_dir, out)
    predictions_df = suite.bundle.predict(matrix_df, FACT_KEY).checkpoint()
    assert_same_rows(
        load_published(spark, f"{out}/serving").predict(matrix_df, FACT_KEY),
        predictions_df,
        tolerance=1e-12,
    )
    arrays_df, linear_df = (
        predictions_df.where(f"model = '{slug}'").drop("model")
        for slug in ("arrays", "linear_regression")
    )
    assert_same_rows(arrays_df, linear_df, tolerance=1e-6)


def test_pasting_estimator_fits_each_copy_on_bounded_subsample(spark):
    counting_regressor = make_array_regressor(
        lambda x, y: len(y), lambda row_count, x: np.full(len(x), row_count)
    )
    df = spark.range(6000).selectExpr("double(if(id % 3 = 0, 0, id)) AS x", "0D AS y")
    model = FittedEstimator.fit(
        PastingEstimator(counting_regressor, rows_per_copy=500, max_copies=4),
        df,
        ["x"],
        "y",
    )
    (ensemble,) = model.pipeline.stages
    assert len(ensemble.getOrDefault("copies")) == 4
    assert model.add_prediction(df, F.array("x"), "seen").first().seen == pytest.approx(
        500, rel=0.1
    )


def test_unpack_rejects_path_traversal(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        # Synthetic entry that simulates a path traversal (Zip Slip) attack.
        archive.writestr("../escaped", "")
    with pytest.raises(ValueError, match="outside its folder"):
        FittedEstimator.unpack(spark, buffer.getvalue())
