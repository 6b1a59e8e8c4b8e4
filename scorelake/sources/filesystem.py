"""Read and write small metadata files on any file system available through the session's Hadoop configuration."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder that may not exist yet. Its methods never delete or overwrite files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def full_path(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI for non-Hadoop libraries."""
        return self._files.makeQualified(self._path).toUri().toString()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path_class(self._path, name))

    def names(self) -> set[str]:
        return (
            {entry.getPath().getName() for entry in self._files.listStatus(self._path)}
            if self.exists()
            else set()
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the fully qualified paths of the entries under this folder that match a glob pattern."""
        entries = self._files.globStatus(
            self._path_class(escape_glob(self.full_path()), pattern)
        )
        return [entry.getPath().toString() for entry in entries or ()]

    def hidden_sibling(self, suffix: str) -> str:
        """Return a hidden sibling path that readers of the parent folder ignore, or a child path if this is a root."""
        qualified = self._files.makeQualified(self._path)
        return self._path_class(
            qualified.getParent() or qualified, f"_{qualified.getName()}{suffix}"
        ).toString()

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another folder on the same file system. The name must not already exist there."""
        source, destination = (
            self._path_class(folder._path, name) for folder in (self, target)
        )
        if self._files.exists(destination) or not self._files.rename(
            source, destination
        ):
            raise OSError(
                f"Cannot move {name} from {self.full_path()} to {target.full_path()}"
            )

    def files(self) -> list[str]:
        """List all files recursively, as sorted paths relative to this folder."""
        paths = []
        entries = self._files.listFiles(self._path, True)
        prefix_length = len(self.full_path()) + 1
        while entries.hasNext():
            paths.append(entries.next().getPath().toString()[prefix_length:])
        return sorted(paths)

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        target = self._path_class(self._path, name)
        temp_path = self._path_class(target.getParent(), f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(
                f"Another job has just written {self.full_path()}/{name}"
            )

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())
