"""The model store, which holds one row per scaler or model for each training run.

Built-in model parameters are stored as numeric arrays, and a custom estimator is stored as an ``archive`` of its
files. Run IDs increase over time, and a model is always served with the scaler from the same run.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorelake.functions.expressions import deduplicate_keep_last, string_array
from scorelake.functions.text import is_finite
from scorelake.functions.urls import path_basename
from scorelake.ml.estimators import FittedEstimator
from scorelake.ml.models import Bundle, LinearModel, Model, Network, Scaler
from scorelake.operators.rows import one_per_key
from scorelake.runtime import fits_broadcast, create_small_df
from scorelake.schema import FEATURES, INPUT_SCHEMAS
from scorelake.sources.filesystem import Folder
from scorelake.sources.tables import Table

# The name reserved for a run's scaler, and the prefix of every artefact's path.
SCALER_NAME = "feature_scaler"
PATH_PREFIX = "saved_models/"
# Runs scanned per batch when searching for the latest servable run in a store larger than a few megabytes.
RUNS_PER_BATCH = 8

_SCHEMA = f"{INPUT_SCHEMAS['model_store']}, archive binary"
_PARAMETER_COLUMNS = ("features", "mean", "scale", "layers", "weights", "intercept")
_MODEL_COLUMNS = ("layers", "weights", "intercept", "archive")


class ModelStore:
    """An append-only Parquet store, partitioned by ``run_id`` to allow partition pruning by run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return Folder(self.spark, self.path).holds("_SUCCESS")

    def read(self) -> DataFrame:
        # Spark reads an empty partition value as null.
        df = self.spark.read.schema(_SCHEMA).parquet(self.path).fillna({"run_id": ""})
        return df.select(*StructType.fromDDL(_SCHEMA).names)

    def create(self, seed_df: DataFrame | None = None) -> None:
        """Create the store if missing, empty or from ``seed_df``. Skip runs copied by an interrupted attempt."""
        if not self.exists():
            Folder(self.spark, self.path).create()
            existing_df = self.read()
            self._add(
                existing_df.limit(0)
                if seed_df is None
                else _ensure_archive_column(seed_df).join(existing_df, "run_id", "anti")
            )

    def save(self, bundle: Bundle) -> str:
        """Append a run atomically and return its ID, which sorts after all existing run IDs."""
        if SCALER_NAME in bundle.models:
            raise ValueError(f"No model may be called {SCALER_NAME}")
        run_id = f"run_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
        latest_run_id = (
            self.read().selectExpr("max(run_id)").first()[0] if self.exists() else None
        )
        if latest_run_id is not None and run_id <= latest_run_id:
            run_id = f"{latest_run_id}_1"
        self._add(build_artefact_rows(self.spark, [replace(bundle, run_id=run_id)]))
        return run_id

    def _add(self, runs: DataFrame) -> None:
        """Append each run as a single file, so that it becomes visible atomically."""
        runs.to(StructType.fromDDL(_SCHEMA)).repartition("run_id").write.parquet(
            self.path, "append", "run_id"
        )


def _ensure_archive_column(store: DataFrame) -> DataFrame:
    return (
        store
        if "archive" in store.columns
        else store.selectExpr("*", "binary(NULL) AS archive")
    )


def _finite_array_condition(column: str, size: str | int) -> str:
    return (
        f"size({column}) = {size} AND forall({column}, value -> {is_finite('value')})"
    )


def flag_usable(store: DataFrame) -> DataFrame:
    """Add a ``usable`` column that flags scalers and models with complete, finite parameters for the 27 features."""
    num_features = len(FEATURES)
    model_condition = f"model <> '{SCALER_NAME}' AND {is_finite('intercept')}"
    is_usable = f"""features = {string_array(FEATURES)} AND CASE kind
        WHEN 'scaler' THEN model = '{SCALER_NAME}' AND array_min(scale) > 0
            AND {_finite_array_condition("mean", num_features)} AND {_finite_array_condition("scale", num_features)}
        WHEN 'linear' THEN {model_condition} AND {_finite_array_condition("weights", num_features)}
        WHEN 'mlp' THEN {model_condition} AND layers = array({num_features}, get(layers, 1), 1) AND get(layers, 1) > 0
            AND {_finite_array_condition("weights", f"{num_features + 2}L * get(layers, 1)")}
        WHEN '{FittedEstimator.kind}' THEN model <> '{SCALER_NAME}' AND archive IS NOT NULL END"""
    return _ensure_archive_column(store).selectExpr(
        "*", f"coalesce({is_usable}, false) AS usable"
    )


def select_servable_models(store: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return the usable models and their scaler from the latest run that has both, or from ``run_id`` if given.

    Artefacts with the same name in a run are deduplicated, keeping the one whose path sorts last.
    """
    for models, is_last in _scan_run_batches(store, run_id):
        if is_last or not models.isEmpty():
            return models


def load_models(store: DataFrame, run_id: str | None = None) -> Bundle:
    """Load the run chosen by ``select_servable_models`` for inference. Return an empty bundle if none qualifies."""
    for models, _ in _scan_run_batches(store, run_id):
        if rows := sorted(models.collect(), key=lambda row: row.model):
            scaler = Scaler(FEATURES, np.array(rows[0].mean), np.array(rows[0].scale))
            return Bundle(
                scaler,
                {row.model: _model_from_row(store.sparkSession, row) for row in rows},
                rows[0].run_id,
            )
    return Bundle.empty(FEATURES)


def _scan_run_batches(
    store: DataFrame, run_id: str | None
) -> Iterator[tuple[DataFrame, bool]]:
    """Yield (latest servable models, is last batch) for each batch of runs, newest first, or only for ``run_id``."""
    if run_id is not None:
        yield _select_latest_servable(store.filter(F.col("run_id") == run_id)), True
        return
    while not fits_broadcast(store):
        run_ids = (
            store.select("run_id")
            .distinct()
            .orderBy(F.desc("run_id"))
            .take(RUNS_PER_BATCH)
        )
        if len(run_ids) < RUNS_PER_BATCH:
            break
        yield _select_latest_servable(
            store.filter(F.col("run_id") >= run_ids[-1].run_id)
        ), False
        store = store.filter(F.col("run_id") < run_ids[-1].run_id)
    yield _select_latest_servable(store), True


def _select_latest_servable(runs: DataFrame) -> DataFrame:
    model_struct = f"struct(path, model, kind, {', '.join(_MODEL_COLUMNS)})"
    usable_by_run = flag_usable(runs).filter("usable").groupBy("run_id")
    run_artefacts = usable_by_run.agg(
        F.expr(
            "max(struct(path, mean, scale)) FILTER (WHERE kind = 'scaler') AS scaler"
        ),
        F.expr(
            f"sort_array(collect_list({model_struct}) FILTER (WHERE kind <> 'scaler')) AS models"
        ),
    )
    latest_run = (
        run_artefacts.filter("scaler IS NOT NULL AND size(models) > 0")
        .orderBy(F.desc("run_id"))
        .limit(1)
    )
    models = latest_run.selectExpr(
        "run_id", "scaler", f"inline({deduplicate_keep_last('models', 'model')})"
    )
    return models.selectExpr(
        "model", "run_id", "kind", "scaler.mean", "scaler.scale", *_MODEL_COLUMNS
    )


def _model_from_row(spark: SparkSession, row: Row) -> Model:
    if row.kind == FittedEstimator.kind:
        return FittedEstimator.unpack(spark, bytes(row.archive))
    weights = np.array(row.weights)
    if row.kind == "mlp":
        return Network(tuple(row.layers), weights, row.intercept)
    return LinearModel(weights, row.intercept)


def build_artefact_rows(spark: SparkSession, bundles: Iterable[Bundle]) -> DataFrame:
    """Convert ``bundles`` to model store rows, one per scaler or model."""
    saved_at = datetime.now(UTC).replace(tzinfo=None)
    rows = (
        {
            **parameters,
            "path": f"{PATH_PREFIX}{bundle.run_id}/{parameters['model']}",
            "run_id": bundle.run_id,
            "features": bundle.scaler.features,
            "saved_at": saved_at,
        }
        for bundle in bundles
        for parameters in _iter_artefact_parameters(bundle)
    )
    return create_small_df(spark, rows, _SCHEMA)


def _iter_artefact_parameters(bundle: Bundle) -> Iterator[dict]:
    yield {
        "model": SCALER_NAME,
        "kind": "scaler",
        "mean": bundle.scaler.mean,
        "scale": bundle.scaler.scale,
    }
    for slug, model in bundle.models.items():
        yield {
            "model": slug,
            "kind": model.kind,
            **{name: getattr(model, name, None) for name in _MODEL_COLUMNS},
        }


def get_serving_artefacts(store: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return the artefacts of the run chosen by ``select_servable_models``, each with a flattened ``object_key``."""
    candidates = (
        models.select("run_id").first()
        for models, _ in _scan_run_batches(store, run_id)
    )
    run_df = _ensure_archive_column(store).filter(
        F.col("run_id") == next((row.run_id for row in candidates if row), None)
    )
    keyed_df = run_df.withColumn(
        "object_key", F.expr(f"concat('{PATH_PREFIX}', {path_basename('path')})")
    )
    deduplicated_df = one_per_key(keyed_df, ["object_key"], ["path"])
    return deduplicated_df.select(
        "object_key", "run_id", "kind", *_PARAMETER_COLUMNS, "model", "path", "archive"
    )


def load_published(spark: SparkSession, serving_dir: str) -> Bundle:
    """Load the run published to ``serving_dir`` for inference. Return an empty bundle if nothing is published."""
    serving_table = Table(spark, serving_dir)
    return (
        load_models(serving_table.read())
        if serving_table.exists()
        else Bundle.empty(FEATURES)
    )
