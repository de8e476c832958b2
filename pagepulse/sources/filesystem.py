"""File and folder operations on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names_in(self, folder: str) -> list[str]:
        """List a folder's non-hidden entries, or return an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        names = (
            entry.rpartition("/")[2]
            for entry in self._paths(self._system.listStatus(path))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        return self._paths(self._system.globStatus(self._path(pattern)))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(folder))

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        dst_path = self._path(dst)
        if self._system.exists(dst_path) or not self._system.rename(
            self._path(src), dst_path
        ):
            raise OSError(f"cannot rename {src} to {dst}")

    def make_temporary_folder(self, folder: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        path = self._path(folder)
        if self._system.exists(path):
            raise FileExistsError(folder)
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)

    def remove_temporary_folder(self, folder: str) -> None:
        """Immediately delete a folder created by ``make_temporary_folder``; ignore other paths."""
        path = self._path(folder)
        if self._system.cancelDeleteOnExit(path):
            self._system.delete(path, True)

    def _paths(self, statuses) -> list[str]:
        """Fetch the paths of a Java ``FileStatus`` array in bulk to avoid a Py4J call per entry."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        serialized = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        # The format is "{first,second}". Paths may contain commas, so split only before a scheme.
        return re.split(
            f",(?={re.escape(serialized[1:].partition('/')[0])}/)", serialized[1:-1]
        )


def to_exact_glob(path: str) -> str:
    """Build a glob matching only ``path``. Spark requires this form to stream a single file."""
    parent, slash, name = re.sub(
        r"([\\*?\[\]{},])", r"\\\1", path.rstrip("/")
    ).rpartition("/")
    return f"{parent}{slash}{{{name}}}"
