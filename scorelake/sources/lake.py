"""Resolve a job's input tables and output locations."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorelake.functions.expressions import quoted
from scorelake.runtime import new_work_dir
from scorelake.schema import INPUT_SCHEMAS
from scorelake.sources.database import DatabaseTable
from scorelake.sources.filesystem import Folder
from scorelake.sources.jdbc import Database, embedded_database_url
from scorelake.sources.model_store import ModelStore
from scorelake.sources.tables import Table

_MODEL_STORE = "model_store"
_INPUT_LINEAGE_DIR = "_inputs"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``folder``, falling back to plain Parquet at ``<name>.parquet``.

    If an output folder lacks the table, its upstream input folders are searched, most recent first.
    Plain Parquet is read with its own schema, because an explicit one would silently fill missing columns with null.
    """
    folder = _resolve_table_folder(spark, folder, name)
    table = _open_table(spark, folder, name)
    if table.exists():
        return table.read()
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    # Spark moves partition columns to the end, so restore the declared column order.
    declared = StructType.fromDDL(INPUT_SCHEMAS[name]).names
    ordered = sorted(
        df.columns,
        key=lambda column: (
            declared.index(column) if column in declared else len(declared)
        ),
    )
    return df if ordered == df.columns else df.selectExpr(*map(quoted, ordered))


def _open_table(spark: SparkSession, folder: str, name: str) -> Table | ModelStore:
    return (ModelStore if name == _MODEL_STORE else Table)(spark, f"{folder}/{name}")


def _table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    return (
        Folder(spark, folder).holds(f"{name}.parquet")
        or _open_table(spark, folder, name).exists()
    )


def _read_upstream_dirs(spark: SparkSession, folder: str) -> list[str]:
    lineage_dir = Folder(spark, f"{folder}/{_INPUT_LINEAGE_DIR}")
    return [
        lineage_dir.read_text(name)
        for name in sorted(filter(str.isdigit, lineage_dir.names()))
    ]


def _resolve_table_folder(spark: SparkSession, folder: str, name: str) -> str:
    """Search ``folder`` and its upstream folders breadth-first for the table, defaulting to ``folder``."""
    candidates = [folder]
    for candidate in candidates:
        if _table_exists(spark, candidate, name):
            return candidate
        candidates += [
            path
            for path in reversed(_read_upstream_dirs(spark, candidate))
            if path not in candidates
        ]
    return folder


class Lake:
    """Table access for a job that reads from ``input_dir`` and writes only under ``output_dir``.

    A table in ``output_dir`` takes precedence over the input of the same name, so jobs that share an output folder
    build on each other's results. The output folder records ``input_dir`` as lineage, so it can be used as the input
    of any query. ``output_dir`` defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir or new_work_dir(spark)
        if output_dir:
            self._note_input()

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def table(self, name: str, table_class: type[Table] = Table) -> Table:
        return table_class(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        table = _open_table(self.spark, self.output_dir, name)
        return (
            table.read()
            if table.exists()
            else read_input(self.spark, self.input_dir, name)
        )

    def adopt(self, name: str, **added_columns: str) -> Table:
        """Return the output table that extends the input ``name``, for jobs that append to it.

        On first use the table references the input's files without copying or modifying them, or starts empty if
        there is no such input. ``added_columns`` maps extra columns to their types; they are null in the input's rows.
        """
        table = self.table(name)
        if not table.exists():
            paths = self._input_paths(name)
            schema = (
                self.read(name).schema
                if paths
                else StructType.fromDDL(INPUT_SCHEMAS[name])
            )
            new_fields = (
                f"{column} {dtype}"
                for column, dtype in added_columns.items()
                if column not in schema.names
            )
            table.create(
                StructType.fromDDL(", ".join((schema.toDDL(), *new_fields))), paths
            )
        return table

    def model_store(self, empty: bool = False) -> ModelStore:
        """Return the output model store. On first use, copy the input's store, if any, unless ``empty`` is set."""
        store = ModelStore(self.spark, self.path(_MODEL_STORE))
        if not store.exists():
            should_copy = not empty and _table_exists(
                self.spark,
                _resolve_table_folder(self.spark, self.input_dir, _MODEL_STORE),
                _MODEL_STORE,
            )
            store.create(self.read(_MODEL_STORE) if should_copy else None)
        return store

    def database(
        self, name: str, url: str | None, properties: Mapping[str, str] | None
    ) -> DatabaseTable:
        """Return a table at the JDBC ``url``. Local sessions default to an embedded database in the output folder."""
        url = url or embedded_database_url(self.spark, self.path("database"))
        return DatabaseTable(Database(self.spark, url, properties), name)

    def _note_input(self) -> None:
        lineage = _read_upstream_dirs(self.spark, self.output_dir)
        path = Folder(self.spark, self.input_dir).full_path()
        if lineage[-1:] != [path]:
            # Concurrent jobs on the same folders write the same lineage entry, so the conflict is safe to ignore.
            with suppress(FileExistsError):
                Folder(self.spark, self.path(_INPUT_LINEAGE_DIR)).create_text(
                    f"{len(lineage):06d}", path
                )

    def _input_paths(self, name: str) -> list[str]:
        folder = _resolve_table_folder(self.spark, self.input_dir, name)
        table = Table(self.spark, f"{folder}/{name}")
        parquet_path = f"{folder}/{name}.parquet"
        if table.exists():
            return table.folders()
        return [parquet_path] if Folder(self.spark, parquet_path).exists() else []
