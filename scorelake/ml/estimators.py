"""Support for custom regressors: any ``pyspark.ml`` estimator or pipeline, or an object with fit and predict."""

import base64
import io
import pickle
import zipfile
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.functions.expressions import quoted
from scorelake.runtime import temporary_work_dir
from scorelake.sources.filesystem import Folder

# Input and output column names, keyed by the estimator param that sets them.
_COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "label",
    "predictionCol": "prediction",
}


@dataclass(frozen=True, eq=False)
class FittedEstimator:
    """A fitted ``pyspark.ml`` model and a ZIP ``archive`` of the files saved by its ML writer."""

    pipeline: PipelineModel
    archive: bytes

    kind = "estimator"

    @classmethod
    def fit(
        cls, estimator: Estimator, df: DataFrame, features: Sequence[str], label: str
    ) -> "FittedEstimator":
        """Fit the estimator, then save and reload the model to fail fast if it cannot be serialised.

        A pipeline must read the ``features`` vector and ``label``, and add ``prediction``. Other estimators have
        their column params set to these names.
        """
        params = {
            estimator.getParam(name): column
            for name, column in _COLUMN_PARAMS.items()
            if estimator.hasParam(name)
        }
        train_df = df.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col(label).alias("label"),
        )
        model = Pipeline(stages=[estimator.copy(params)]).fit(train_df)
        buffer = io.BytesIO()
        with temporary_work_dir(df.sparkSession) as path, zipfile.ZipFile(
            buffer, "w"
        ) as archive:
            model.save(path)
            folder = Folder(df.sparkSession, path)
            for name in folder.files():
                archive.writestr(
                    zipfile.ZipInfo(name), folder.read_bytes(name), zipfile.ZIP_DEFLATED
                )
        return cls.unpack(df.sparkSession, buffer.getvalue())

    @classmethod
    def unpack(cls, spark: SparkSession, archive_bytes: bytes) -> "FittedEstimator":
        with temporary_work_dir(spark) as path, zipfile.ZipFile(
            io.BytesIO(archive_bytes)
        ) as archive:
            for name in archive.namelist():
                if {"", ".."} & set(name.split("/")) or ":" in name:
                    raise ValueError(
                        f"A model's archive names a file outside its folder: {name}"
                    )
                Folder(spark, path).create_bytes(name, archive.read(name))
            return cls(PipelineModel.load(path), archive_bytes)

    def add_prediction(
        self, df: DataFrame, scaled_features: Column, output_col: str
    ) -> DataFrame:
        """Return ``df`` with the model's prediction for the ``scaled_features`` array added as ``output_col``."""
        row_struct = F.struct(*map(quoted, df.columns)).alias("_row")
        scored_df = self.pipeline.transform(
            df.select(row_struct, array_to_vector(scaled_features).alias("features"))
        )
        return scored_df.select(
            "_row.*", F.col("prediction").cast("double").alias(output_col)
        )


@runtime_checkable
class ArrayRegressor(Protocol):
    """A single-node regressor with a scikit-learn-style interface."""

    def fit(self, features: np.ndarray, labels: np.ndarray) -> object: ...

    def predict(self, features: np.ndarray) -> np.ndarray: ...


class PastingEstimator(Estimator):
    """Fits copies of an ``ArrayRegressor`` on the executors, each on a disjoint random subset (Breiman 1999).

    Each subset has about ``rows_per_copy`` rows, so a dataset within that size gives a single ordinary fit. Rows
    beyond ``max_copies`` subsets are dropped to bound the model size. The model averages the copies' predictions.
    """

    def __init__(
        self,
        regressor: ArrayRegressor,
        rows_per_copy: int = 500_000,
        max_copies: int = 32,
    ):
        super().__init__()
        self._regressor = regressor
        self._rows_per_copy = rows_per_copy
        self._max_copies = max_copies

    def _fit(self, dataset: DataFrame) -> "PastingModel":
        pickled_regressor = cloudpickle.dumps(self._regressor)

        def fit_copy(subset: pa.Table) -> pa.Table:
            regressor = pickle.loads(pickled_regressor)
            subset = subset.sort_by("draw")
            regressor.fit(
                _to_matrix(subset["features"].combine_chunks()),
                subset["label"].to_numpy().copy(),
            )
            return pa.table(
                {"fitted": [base64.b64encode(cloudpickle.dumps(regressor)).decode()]}
            )

        df = dataset.select(vector_to_array("features").alias("features"), "label")
        df = df.withColumn(
            "draw", F.xxhash64("features", "label", F.monotonically_increasing_id())
        )
        df = df.withColumn(
            "share", F.pmod("draw", F.lit(-(-dataset.count() // self._rows_per_copy)))
        )
        copies_df = (
            df.filter(F.col("share") < self._max_copies)
            .groupBy("share")
            .applyInArrow(fit_copy, "fitted string")
        )
        return PastingModel()._set(
            copies=sorted(row.fitted for row in copies_df.collect())
        )


class PastingModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """An ensemble of pickled regressors. Unpickling can execute arbitrary code, so load only from trusted storage."""

    copies = Param(
        Params._dummy(), "copies", "the fitted regressors as pickles in Base64"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pickles = self.getOrDefault(self.copies)
        models = []

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            models[:] = models or [
                pickle.loads(base64.b64decode(encoded)) for encoded in pickles
            ]
            return pa.array(
                np.mean(
                    [np.ravel(model.predict(_to_matrix(features))) for model in models],
                    0,
                    float,
                )
            )

        return dataset.withColumn("prediction", predict(vector_to_array("features")))


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return (
        rows.flatten()
        .to_numpy(zero_copy_only=False, writable=True)
        .reshape(len(rows), -1)
    )
