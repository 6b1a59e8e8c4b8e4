"""Output tables of batch jobs: ordinary Spark files, with one ``write=`` partition per write.

An append is a plain Spark write. It moves no files, so it does not affect readers or concurrent appends. A replace
behaves like Spark's overwrite mode but deletes nothing: the new partition is staged next to the table, in
``_<table>.history``, and then swapped with the partitions it supersedes. Replacing requires a single writer at a time.
"""

import json
import re
import uuid
from collections.abc import Sequence
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorelake.runtime import run_concurrently
from scorelake.sources.filesystem import Folder

# The partition's schema, which text formats do not store. It is written last, so it doubles as the commit marker.
_SCHEMA_FILE = "_schema.json"
# The initial schema and external paths passed to ``Table.create``.
_START_FILE = "_start.json"
_PARTITION_PATTERN = re.compile(r"write=([0-9]+)-([0-9a-f]+)(?:-(.+))?")
_SAFE_NAME_PATTERN = re.compile(r"[0-9A-Za-z_-]{1,100}")


class _Write(NamedTuple):
    """A parsed partition name. A write with an empty ``part`` overwrites the whole table."""

    number: int
    attempt: str
    part: str

    @classmethod
    def named(cls, folder_name: str) -> "_Write":
        number, attempt, part = _PARTITION_PATTERN.fullmatch(folder_name).groups("")
        return cls(int(number), attempt, part)

    @property
    def folder_name(self) -> str:
        return "-".join(
            filter(None, (f"write={self.number:06d}", self.attempt, self.part))
        )

    def supersedes(self, other: "_Write") -> bool:
        """Return whether this write replaces ``other``. An uncommitted attempt shares the next write's number."""
        return self.number >= other.number and self.part in ("", other.part)


class Table:
    """A table of Parquet files. Subclasses store other formats."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _history(self) -> Folder:
        return Folder(self.spark, self._folder.hidden_sibling(".history"))

    @cached_property
    def _published(self) -> Folder:
        return Folder(self.spark, f"{self._history.path}/published")

    def exists(self) -> bool:
        return self._folder.holds(_START_FILE) or bool(self._current())

    def parts(self) -> list[str]:
        """Return the names of the table's active writes, oldest first. Names that are not path-safe appear hashed."""
        active_writes = self._current()
        return [
            *self._continued(active_writes),
            *(write.part or write.attempt for write in active_writes),
        ]

    def folders(self) -> list[str]:
        """Return the folders that contain the table's current files."""
        active_writes = self._current()
        return [*self._continued(active_writes), *active_writes.values()]

    def read(self) -> DataFrame:
        active_writes = self._current()
        if (schema := self._schema(active_writes)) is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        # External paths may have their own partition layouts, so scan each one separately.
        path_groups = [
            *([folder] for folder in self._continued(active_writes)),
            list(active_writes.values()),
        ]
        dfs = [
            self._read_files(paths, schema).to(schema) for paths in path_groups if paths
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def create(self, schema: StructType, external_paths: Sequence[str] = ()) -> None:
        """Create the table if it does not exist, either empty or referencing the files at ``external_paths`` in place.

        Columns missing from those files are read as null.
        """
        if not self.exists():
            full_paths = [
                Folder(self.spark, path).full_path() for path in external_paths
            ]
            metadata = {
                "schema": schema.toNullable().jsonValue(),
                "continues": list(dict.fromkeys(full_paths)),
            }
            self._folder.create_text(_START_FILE, json.dumps(metadata))

    def append(self, df: DataFrame, part: str | None = None) -> DataFrame:
        """Append ``df``, creating the table if needed, and return the appended rows as stored.

        Rewriting a named ``part`` overwrites that part's rows, which makes reruns idempotent.
        """
        return self._write(df, part or uuid.uuid4().hex)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite all rows and the schema, and return the new rows as stored. ``df`` may derive from this table."""
        return self._write(df, "")

    def publish(self, df: DataFrame, part: str | None = None) -> DataFrame:
        """Overwrite the table, or one ``part``, while allowing concurrent reads. The data is written twice.

        A DataFrame that reads published rows is a snapshot and survives later writes. With other write methods it
        is valid only until its rows are superseded, as with Spark's overwrite mode.
        """
        return self._write(df, part or "", published=True)

    def _write(self, df: DataFrame, part: str, published: bool = False) -> DataFrame:
        """Write ``df`` as one ``part`` or as the whole table. If ``published``, also write a snapshot for readers."""
        active_writes = self._current()
        schema = df.schema.toNullable()
        table_schema = self._schema(active_writes) if part else None
        if (
            table_schema is not None
            and table_schema.simpleString() != schema.simpleString()
        ):
            raise ValueError(
                f"Cannot append {schema.simpleString()} to {self.path}, a {table_schema.simpleString()}"
            )
        if part and not _SAFE_NAME_PATTERN.fullmatch(part):
            part = uuid.uuid5(uuid.NAMESPACE_OID, part).hex
        write = _Write(
            max(active_writes).number + 1 if active_writes else 1,
            uuid.uuid4().hex[:12],
            part,
        )
        target_dir = (
            self._history if any(map(write.supersedes, self._shown())) else self._folder
        )
        base_dirs = [self._published, target_dir] if published else [target_dir]
        folders = [f"{base_dir.path}/{write.folder_name}" for base_dir in base_dirs]
        run_concurrently(
            self.spark, *(partial(self._write_files, df, folder) for folder in folders)
        )
        for base_dir in base_dirs:
            base_dir.create_text(f"{write.folder_name}/{_SCHEMA_FILE}", schema.json())
        self._swap()
        return self._read_files(
            [folders[0] if published else f"{self.path}/{write.folder_name}"], schema
        )

    def _swap(self) -> None:
        """Swap superseded partitions with their replacements. This also completes an interrupted swap."""
        active_writes = self._current().keys()
        visible_writes = self._shown()
        for old in visible_writes - active_writes:
            if any(new.supersedes(old) for new in active_writes):
                self._history.create()
                self._folder.move(old.folder_name, self._history)
        for new in active_writes - visible_writes:
            self._history.move(new.folder_name, self._folder)

    def _shown(self) -> set[_Write]:
        return set(
            map(
                _Write.named, filter(_PARTITION_PATTERN.fullmatch, self._folder.names())
            )
        )

    def _current(self) -> dict[_Write, str]:
        """Map each active (committed and not superseded) write to the folder to read it from, oldest first."""
        committed, latest_by_part = {}, {}
        for base_dir in (self._history, self._folder, self._published):
            names = (
                marker.split("/")[-2]
                for marker in base_dir.matches(f"write=*/{_SCHEMA_FILE}")
            )
            committed |= {
                _Write.named(name): f"{base_dir.path}/{name}" for name in names
            }
        for write in sorted(committed):
            if not write.part:
                latest_by_part.clear()
            latest_by_part[write.part] = write
        return {write: committed[write] for write in sorted(latest_by_part.values())}

    def _start(self) -> dict:
        return (
            json.loads(self._folder.read_text(_START_FILE))
            if self._folder.holds(_START_FILE)
            else {}
        )

    def _continued(self, active_writes: dict[_Write, str]) -> list[str]:
        """Return the external paths the table was created from, or an empty list after a full overwrite."""
        return (
            self._start().get("continues", [])
            if all(write.part for write in active_writes)
            else []
        )

    def _schema(self, writes: dict[_Write, str]) -> StructType | None:
        if writes:
            return StructType.fromJson(
                json.loads(
                    Folder(self.spark, writes[max(writes)]).read_text(_SCHEMA_FILE)
                )
            )
        return (
            StructType.fromJson(metadata["schema"])
            if (metadata := self._start())
            else None
        )

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _read_files(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)
