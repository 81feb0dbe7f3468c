"""File operations on any storage that Spark supports: local disk, HDFS or an object store."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession

from scorebook.errors import WriteError

_CHECKSUM_FS_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"


class FileSystem:
    """Wrapper for the Hadoop file system at `location`; `options` override the session's config."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        options: Mapping[str, str] | None = None,
    ):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        for name, value in (options or {}).items():
            self._settings.set(name, value)
        self._files = self._path(location).getFileSystem(self._settings)
        self._own_folders: set[str] = set()
        self._is_local = self._files.getScheme() == "file"
        if is_instance_of(spark.sparkContext._gateway, self._files, _CHECKSUM_FS_CLASS):
            # Use the raw file system to avoid hidden checksum files next to moved files.
            self._files = self._files.getRawFileSystem()

    def absolute(self, path: str) -> str:
        """Return `path` qualified with its scheme, without relative parts or a trailing slash."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.isDirectory(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._files.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under `path`."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        if not self._files.mkdirs(self._path(path)):
            raise WriteError(f"Cannot make the folder {path}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, overwriting any existing file in the same operation."""
        if self.is_folder(target):
            raise WriteError(f"Cannot write {target}: a folder has that name")
        source_path = self._path(source)
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        if self._is_local or not self._files.exists(target_path):
            if not self._files.rename(source_path, target_path):
                raise WriteError(f"Cannot move {source} to {target}")
            return
        # On non-local file systems, only FileContext can rename over an existing file.
        overwrite = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename").OVERWRITE
        file_context_class = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            self._files.getUri(), self._settings
        )
        file_context.rename(source_path, target_path, self._array([overwrite]))

    def can_concatenate(self, directory: str) -> bool:
        """Return whether the file system supports concat.

        HDFS (by relinking blocks) and the local disk do; object stores don't.
        """
        return self._files.hasPathCapability(
            self._path(directory), "fs.capability.paths.concat"
        )

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Merge `parts` into a new file `target` in the same directory, using native concat."""
        self.write_text(target, "")
        non_empty_parts = [self._path(part) for part in parts if self.size(part) > 0]
        self._files.concat(self._path(target), self._array(non_empty_parts))

    def make_own_folder(self, prefix: str) -> str:
        """Create a directory with a unique path starting with `prefix`, and return that path."""
        directory = f"{prefix}{uuid.uuid4().hex}"
        self.make_folder(directory)
        self._own_folders.add(directory)
        return directory

    def remove_own_folder(self, directory: str) -> None:
        """Delete a directory created by this instance's `make_own_folder`; reject any other."""
        if directory not in self._own_folders:
            raise ValueError(f"{directory} was not made in this run")
        self._own_folders.remove(directory)
        self._files.delete(self._path(directory), True)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Yield a temporary directory that is deleted on exit."""
        directory = self.make_own_folder(prefix)
        try:
            yield directory
        finally:
            self.remove_own_folder(directory)

    def _array(self, items: Sequence[JavaObject]) -> JavaObject:
        array = self._jvm.java.lang.reflect.Array.newInstance(
            items[0].getClass(), len(items)
        )
        for index, item in enumerate(items):
            array[index] = item
        return array
