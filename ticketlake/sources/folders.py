"""File and directory operations on any Hadoop file system available to the Spark session."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopPath:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, which resolves to the same location in every process."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self._files.isDirectory(self._path)

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.is_folder():
            return []
        # Concatenate the paths in the JVM, since fetching thousands of entries individually over Py4J takes seconds.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this path."""
        return self._files.exists(self._path.suffix(f"/{relative_path}"))

    def read_note(self, name: str) -> str:
        """Read a small text file from the directory."""
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file in the directory."""
        stream = self._files.create(self._path.suffix(f"/{name}.draft"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(f"{name}.draft", name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a directory entry. ``new_name`` must not already exist."""
        if not self._files.rename(
            self._path.suffix(f"/{name}"), self._path.suffix(f"/{new_name}")
        ):
            raise OSError(f"Could not write {new_name} in {self._path}")

    def remove(self, name: str) -> None:
        """Recursively delete a directory entry. Use only on entries the caller created."""
        self._files.delete(self._path.suffix(f"/{name}"), True)
