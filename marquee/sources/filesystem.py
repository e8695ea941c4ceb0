"""Path operations on any Hadoop-compatible file system configured for Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme and with relative segments resolved."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def holds_data_files(self) -> bool:
        """Return whether this is a file, or a directory whose first non-hidden entry is a file."""
        if not self.exists():
            return False
        statuses = self._filesystem.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            if not status.getPath().getName().startswith(("_", ".")):
                return status.isFile()
        return False

    def change_times(self) -> dict[str, int]:
        """Return the modification time of each path matching this glob pattern."""
        statuses = self._filesystem.globStatus(self._path) or []
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in statuses
        }

    def size(self) -> int:
        return self._filesystem.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        if not self._filesystem.rename(self._path, target._path):
            raise OSError(f"could not move {self._path} to {target._path}")

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._filesystem.deleteOnExit(self._path)


def reserve_output_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Mark `<output_dir>/<name>` as an export path that is safe to overwrite, and return it.

    Raises:
        FileExistsError: If the path exists and was not created by a previous export.
    """
    path = f"{output_dir}/{name}"
    marker = StoragePath(spark, f"{output_dir}/_exports/{name}")
    if StoragePath(spark, path).exists() and not marker.exists():
        raise FileExistsError(f"{path} exists and is not an earlier export")
    marker.make_folder()
    return path
