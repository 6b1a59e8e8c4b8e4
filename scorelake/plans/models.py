"""Listing, publishing and evaluating the stored models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from scorelake.ml import metrics, validation
from scorelake.ml.suite import DATASET, NAME_BY_SLUG
from scorelake.operators import reports
from scorelake.plans.facts import pregame_averages
from scorelake.plans.training import training_matrix
from scorelake.runtime import materialize, create_small_df
from scorelake.schema import FACT_KEY, LABEL
from scorelake.sources.lake import Lake, read_input
from scorelake.sources.model_store import (
    flag_usable,
    load_models,
    select_servable_models,
    get_serving_artefacts,
)
from scorelake.sources.tables import Table

log = logging.getLogger(__name__)


def list_models(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all stored artefacts with a ``usable`` flag."""
    return flag_usable(read_input(spark, input_dir, "model_store")).select(
        "path", "run_id", "model", "kind", "usable"
    )


def load_model_bundle(
    spark: SparkSession, input_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return each model and its scaler for ``run_id``, defaulting to the latest servable run."""
    return select_servable_models(
        read_input(spark, input_dir, "model_store"), run_id
    ).drop("archive")


def publish_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    serving_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replace the published run with ``run_id``, defaulting to the latest usable run, and list its artefacts.

    Publishes to ``serving_dir``, which defaults to ``serving`` in the output directory. The swap is atomic, so readers
    never see a mix of runs. The location is left unchanged if the run is already published or no run is usable. A
    requested run that cannot be served is recorded in ``unservable_runs``.
    """
    lake = Lake(spark, input_dir, output_dir)
    serving = Table(spark, serving_dir or lake.path("serving"))
    artefacts = materialize(get_serving_artefacts(lake.read("model_store"), run_id))
    if not artefacts.isEmpty():
        unchanged = serving.exists() and _dataframes_equal(serving.read(), artefacts)
        artefacts = serving.read() if unchanged else serving.publish(artefacts)
    elif run_id is not None:
        log.warning(
            "Run %s has no usable scaler and model, so %s is left as it is",
            run_id,
            serving.path,
        )
        lake.table("unservable_runs").append(
            create_small_df(spark, [{"run_id": run_id}], "run_id string"), part=run_id
        )
    return artefacts.drop("model", "path", "archive")


def _dataframes_equal(left: DataFrame, right: DataFrame) -> bool:
    return (
        left.columns == right.columns
        and left.exceptAll(right).union(right.exceptAll(left)).isEmpty()
    )


def predict_stored_models(
    spark: SparkSession, input_dir: str, run_id: str | None = None
) -> DataFrame:
    """Score all complete historical fact rows with each stored model."""
    bundle = load_models(read_input(spark, input_dir, "model_store"), run_id)
    predictions = bundle.predict(
        training_matrix(spark, input_dir), keep=[*FACT_KEY, "is_test", LABEL]
    )
    return predictions.select(*FACT_KEY, "model", "is_test", LABEL, "predicted")


def regression_metrics(
    spark: SparkSession, input_dir: str, run_id: str | None = None
) -> DataFrame:
    """Compute regression metrics for the stored models on the holdout set."""
    return metrics.compute_regression_metrics(
        predict_stored_models(spark, input_dir, run_id).filter("is_test"), "model"
    )


def metrics_report(
    spark: SparkSession, input_dir: str, run_id: str | None = None
) -> DataFrame:
    """Format the stored models' holdout metrics as the lines of a fixed-width table."""
    return reports.format_metrics_report(
        regression_metrics(spark, input_dir, run_id), NAME_BY_SLUG, DATASET
    )


def forecast_backtest(
    spark: SparkSession, input_dir: str, run_id: str | None = None
) -> DataFrame:
    """Backtest daily scoring on historical games and return the forecast error per season and model."""
    bundle = load_models(read_input(spark, input_dir, "model_store"), run_id)
    return validation.backtest(pregame_averages(spark, input_dir), bundle)
